"""Rankings: edge cases with known answers, and reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from postlens.operators import rankings
from postlens.plans import report
from tests.conftest import as_set, duck


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_languages_edge(edge_posts):
    got = rows(rankings.top_languages(edge_posts), "lang", "post_count")
    assert got == [("es", 4), ("en", 2), ("fr", 1), (None, 1)]


def test_top_zone_days_edge(edge_posts):
    got = rows(rankings.top_zone_days(edge_posts), "time_zone", "day_prefix", "post_count")
    assert got == [("Madrid", "Jan 5, 20", 3), ("London", "Jan 15, 2", 2), ("Quito", "Jan 15, 2", 1), ("Quito", None, 1)]


def test_top_users_by_favourites_edge(edge_posts):
    got = rows(rankings.top_users_by_favourites(edge_posts), "screen_name", "time_zone", "total_favourites", "distinct_texts")
    assert got == [("ana", "Madrid", 25, 2), ("ana", "London", 14, 1), ("cy", None, 7, 1), ("ed", "Quito", None, 1)]


def test_top_users_by_followers_edge(edge_posts):
    got = rows(rankings.top_users_by_followers(edge_posts), "screen_name", "time_zone", "total_followers", "distinct_texts")
    assert got == [("cy", None, 500, 1), ("ana", "Madrid", 210, 2), ("ana", "London", 120, 1), ("ed", "Quito", None, 1)]


def test_top_first_hashtags_edge(edge_posts):
    got = rows(rankings.top_first_hashtags(edge_posts), "hashtag", "post_count")
    assert got == [("Food", 2), ("apple", 1), ("food", 1)]


def test_doubling_rows_doubles_counts_and_keeps_influence(edge_posts):
    doubled = edge_posts.unionByName(edge_posts)
    assert rows(rankings.top_languages(doubled), "lang", "post_count") == [("es", 8), ("en", 4), ("fr", 2), (None, 2)]
    assert rows(rankings.top_users_by_favourites(doubled), "screen_name", "total_favourites") == rows(
        rankings.top_users_by_favourites(edge_posts), "screen_name", "total_favourites"
    )


def test_repartitioning_changes_nothing(edge_posts):
    a = rows(rankings.top_zone_days(edge_posts), "time_zone", "day_prefix", "post_count")
    b = rows(rankings.top_zone_days(edge_posts.repartition(5)), "time_zone", "day_prefix", "post_count")
    assert a == b


def test_report_equals_individual_rankings(edge_posts):
    stacked = report.report_rankings(edge_posts).collect()
    by = {}
    for r in stacked:
        by.setdefault(r["analysis"], []).append((r["rank"], r["label"], r["detail"], r["value"]))
    assert [x[1:] for x in sorted(by["languages"])] == [("es", None, 4), ("en", None, 2), ("fr", None, 1), (None, None, 1)]
    assert [x[1:] for x in sorted(by["users_by_followers"])] == [
        ("cy", None, 500), ("ana", "Madrid", 210), ("ana", "London", 120), ("ed", "Quito", None)]
    assert [x[1:] for x in sorted(by["first_hashtags"])] == [("Food", None, 2), ("apple", None, 1), ("food", None, 1)]


def test_report_lines_layout(edge_posts):
    lines = report.report_lines(report.report_rankings(edge_posts)).collect()
    got = {(r["folder"], r["line_no"]): r["line"] for r in lines}
    assert got[("Idiomas", 1)] == '{"idioma":"es","cantidad":"4"},'
    assert got[("Lugares", 1)] == '{"lugar":"Madrid","hora":"Jan 5, 20","cantidad":"3"},'
    assert got[("InfluenciaFavoritos", 4)] == '{"identificador":"ed","lugar":"Quito","numero":"null"},'
    assert got[("InfluenciaSeguidores", 1)] == '{"identificador":"cy","lugar":"null","numero":"500"},'
    assert got[("Hashtags", 1)] == '{"hashtag":"Food","cantidad":"2"},'


CASES = [
    ("top_languages", rankings.TOP_LANGUAGES_SQL),
    ("top_post_languages", rankings.TOP_POST_LANGUAGES_SQL),
    ("top_zone_days", rankings.TOP_ZONE_DAYS_SQL),
    ("top_users_by_favourites", rankings.TOP_USERS_BY_FAVOURITES_SQL),
    ("top_users_by_followers", rankings.TOP_USERS_BY_FOLLOWERS_SQL),
    ("top_users_by_retweets", rankings.TOP_USERS_BY_RETWEETS_SQL),
    ("top_first_hashtags", rankings.TOP_FIRST_HASHTAGS_SQL),
    ("top_mentioned_users", rankings.TOP_MENTIONED_USERS_SQL),
    ("language_counts", rankings.LANGUAGE_COUNTS_SQL),
    ("zone_day_counts", rankings.ZONE_DAY_COUNTS_SQL),
    ("user_text_peaks", rankings.USER_TEXT_PEAKS_SQL),
    ("user_zone_totals", rankings.USER_ZONE_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    from postlens.sources.tables import read_posts

    got = getattr(rankings, name)(read_posts(spark, sf001)).collect()
    assert as_set(got) == as_set(duck(sf001, sql))


def test_report_matches_reference_sql(spark, sf001):
    from postlens.sources.tables import read_posts

    got = report.report_rankings(read_posts(spark, sf001)).collect()
    assert as_set(got) == as_set(duck(sf001, report.ANALYSIS_REPORT_SQL))
