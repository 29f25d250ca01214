"""The report rankings and the full counts behind them.

The five report rankings keep the original analysis' semantics on purpose:

* language and time zone are the author's, not the post's;
* "influence" adds an author's counter once per distinct non-empty text, so an
  author with 100 followers and 3 texts scores 300, and an author seen in two
  time zones gets two rows;
* the zone ranking's day is the first nine characters of the creation text,
  so the same day of different years merges;
* only the first hashtag counts, case-sensitively.

Ties are broken on the grouping keys, ascending, nulls last, so the rows at
the cut-off are deterministic.  Every reference SQL constant here states the
same result for DuckDB over a ``posts`` view and serves as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import client_name, first_hashtag, link_host, occurrences_and_presence, tokens
from postlens.functions.time import day_prefix
from postlens.operators.aggregates import (
    top_k_per_group,
    collapse_repeats,
    count_by_composite_key,
    count_by_key,
    top_k,
    total_over_collapsed,
)
from postlens.operators.projections import filter_nonempty_text


def language_counts(posts: DataFrame) -> DataFrame:
    """Posts per author language over the whole archive; null is one group."""
    return count_by_key(posts.select(F.col("user.lang").alias("lang")), "lang")


def top_languages(posts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` author languages with most posts: rank, lang, post_count."""
    return top_k(language_counts(posts), "post_count", ["lang"], k)


def top_post_languages(posts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` post languages (the post's own ``lang``, ``und`` included) with most posts."""
    counts = count_by_key(posts.select("lang"), "lang")
    return top_k(counts, "post_count", ["lang"], k)


def zone_day_counts(posts: DataFrame) -> DataFrame:
    """Posts per non-null author time zone and nine-character creation-text prefix."""
    zoned = posts.where(F.col("user.timeZone").isNotNull()).select(
        F.col("user.timeZone").alias("time_zone"), day_prefix("createdAt").alias("day_prefix")
    )
    return count_by_composite_key(zoned, "time_zone", "day_prefix")


def top_zone_days(posts: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` (time zone, day prefix) pairs with most posts."""
    return top_k(zone_day_counts(posts), "post_count", ["time_zone", "day_prefix"], k)


def user_text_peaks(posts: DataFrame) -> DataFrame:
    """One row per (author, zone, exact text) with the largest author counters seen.

    Texts that are null or empty are skipped; blank texts stay.  Nulls form
    their own groups.
    """
    kept = filter_nonempty_text(posts).select(
        F.col("user.screenName").alias("screen_name"),
        F.col("user.timeZone").alias("time_zone"),
        "text",
        F.col("user.favouritesCount").alias("favourites"),
        F.col("user.followersCount").alias("followers"),
    )
    return collapse_repeats(
        kept,
        ["screen_name", "time_zone", "text"],
        {"peak_favourites": "favourites", "peak_followers": "followers"},
    )


def user_zone_totals(posts: DataFrame) -> DataFrame:
    """Per (author, zone): sums of per-text peaks and the number of distinct texts."""
    return zone_totals_from_peaks(user_text_peaks(posts))


def zone_totals_from_peaks(peaks: DataFrame) -> DataFrame:
    """Sum a table of per-text peaks on (screen_name, time_zone)."""
    return total_over_collapsed(
        peaks,
        ["screen_name", "time_zone"],
        {"total_favourites": "peak_favourites", "total_followers": "peak_followers"},
    )


def _influence(posts: DataFrame, counter: str, total: str, k: int) -> DataFrame:
    kept = filter_nonempty_text(posts).select(
        F.col("user.screenName").alias("screen_name"),
        F.col("user.timeZone").alias("time_zone"),
        "text",
        F.col(counter).alias("counter"),
    )
    peaks = collapse_repeats(kept, ["screen_name", "time_zone", "text"], {"peak": "counter"})
    totals = total_over_collapsed(peaks, ["screen_name", "time_zone"], {total: "peak"})
    return top_k(totals, total, ["screen_name", "time_zone"], k)


def top_users_by_favourites(posts: DataFrame, k: int = 10) -> DataFrame:
    """(author, zone) pairs by favourites counter summed once per distinct text."""
    return _influence(posts, "user.favouritesCount", "total_favourites", k)


def top_users_by_followers(posts: DataFrame, k: int = 10) -> DataFrame:
    """(author, zone) pairs by follower counter summed once per distinct text."""
    return _influence(posts, "user.followersCount", "total_followers", k)


def top_users_by_retweets(posts: DataFrame, k: int = 10) -> DataFrame:
    """(author, zone) pairs by the post's retweet count summed once per distinct text."""
    return _influence(posts, "retweetCount", "total_retweets", k)


def top_first_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Hashtags by the number of posts they open; untagged posts are dropped."""
    tagged = posts.select(first_hashtag("hashtagEntities").alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )
    return top_k(count_by_key(tagged, "hashtag"), "post_count", ["hashtag"], k)


def first_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Posts per first hashtag, every tag included."""
    tagged = posts.select(first_hashtag("hashtagEntities").alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )
    return count_by_key(tagged, "hashtag")


def client_counts(posts: DataFrame) -> DataFrame:
    """Posts per publishing client, read out of the stored HTML anchor; null is a group."""
    return count_by_key(posts.select(client_name("source").alias("client")), "client")


def top_mentioned_users(posts: DataFrame, k: int = 10) -> DataFrame:
    """Screen names by the number of posts mentioning them at least once."""
    names = F.array_distinct(
        F.filter(
            F.transform("userMentionEntities", lambda m: m["screenName"]), lambda n: n.isNotNull()
        )
    )
    mentioned = posts.select(F.explode(names).alias("screen_name"))
    return top_k(count_by_key(mentioned, "screen_name"), "post_count", ["screen_name"], k)


def top_linked_domains(posts: DataFrame, k: int = 10) -> DataFrame:
    """Web hosts by the number of posts linking to them at least once."""
    hosts = F.array_distinct(
        F.filter(F.transform("urlEntities", lambda u: link_host(u["expandedURL"])), lambda h: h.isNotNull())
    )
    linked = posts.select(F.explode(hosts).alias("host"))
    return top_k(count_by_key(linked, "host"), "post_count", ["host"], k)


def term_counts(posts: DataFrame) -> DataFrame:
    """Per case-folded word token: occurrences and rows containing it."""
    per_row = posts.select(F.inline(occurrences_and_presence(tokens("text"))))
    return per_row.groupBy(F.col("value").alias("term")).agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("present").cast("long").alias("post_count")
    )


def top_terms_per_run(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent case-folded words of each capture run.

    Shows what each keyword actually pulled in.  Per-run ranks use a window
    with a per-task group limit before its shuffle, so a run holding a third
    of all rows still sends at most ``k`` rows per task.
    """
    per_row = posts.select("run_id", F.inline(occurrences_and_presence(tokens("text"))))
    counts = per_row.groupBy("run_id", F.col("value").alias("term")).agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("present").cast("long").alias("post_count")
    )
    ranked = top_k_per_group(counts, ["run_id"], "occurrences", ["term"], k)
    return ranked.select("run_id", "rank", "term", "occurrences", "post_count")


def top_terms(posts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-folded word tokens across all texts."""
    ranked = top_k(term_counts(posts), "occurrences", ["term"], k)
    return ranked.select("rank", "term", "occurrences", "post_count")


# DuckDB reference SQL over a ``posts`` view, one per ranking above.

TOP_LANGUAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, lang ASC NULLS LAST) AS INTEGER) AS rank,
       lang, post_count
FROM (SELECT p."user".lang AS lang, count(*) AS post_count FROM posts p GROUP BY 1
      ORDER BY post_count DESC, lang ASC NULLS LAST LIMIT 15)
"""

LANGUAGE_COUNTS_SQL = """
SELECT p."user".lang AS lang, count(*) AS post_count FROM posts p GROUP BY 1
"""

TOP_POST_LANGUAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, lang ASC NULLS LAST) AS INTEGER) AS rank,
       lang, post_count
FROM (SELECT lang, count(*) AS post_count FROM posts GROUP BY 1
      ORDER BY post_count DESC, lang ASC NULLS LAST LIMIT 15)
"""

ZONE_DAY_COUNTS_SQL = """
SELECT p."user".timeZone AS time_zone, substring(p.createdAt, 1, 9) AS day_prefix, count(*) AS post_count
FROM posts p WHERE p."user".timeZone IS NOT NULL GROUP BY 1, 2
"""

TOP_ZONE_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, time_zone ASC NULLS LAST,
                                        day_prefix ASC NULLS LAST) AS INTEGER) AS rank,
       time_zone, day_prefix, post_count
FROM (""" + ZONE_DAY_COUNTS_SQL + """
      ORDER BY post_count DESC, time_zone ASC NULLS LAST, day_prefix ASC NULLS LAST LIMIT 15)
"""

USER_TEXT_PEAKS_SQL = """
SELECT p."user".screenName AS screen_name, p."user".timeZone AS time_zone, p.text,
       max(p."user".favouritesCount) AS peak_favourites, max(p."user".followersCount) AS peak_followers,
       count(*) AS rows
FROM posts p WHERE p.text IS NOT NULL AND p.text <> '' GROUP BY 1, 2, 3
"""

USER_ZONE_TOTALS_SQL = """
SELECT screen_name, time_zone, CAST(sum(peak_favourites) AS BIGINT) AS total_favourites,
       CAST(sum(peak_followers) AS BIGINT) AS total_followers, count(*) AS distinct_texts
FROM (""" + USER_TEXT_PEAKS_SQL + """) GROUP BY 1, 2
"""


def _influence_sql(counter: str, total: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {total} DESC NULLS LAST, screen_name ASC NULLS LAST,
                                        time_zone ASC NULLS LAST) AS INTEGER) AS rank,
       screen_name, time_zone, {total}, distinct_texts
FROM (SELECT screen_name, time_zone, CAST(sum(peak) AS BIGINT) AS {total}, count(*) AS distinct_texts
      FROM (SELECT p."user".screenName AS screen_name, p."user".timeZone AS time_zone, p.text,
                   max({counter}) AS peak
            FROM posts p WHERE p.text IS NOT NULL AND p.text <> '' GROUP BY 1, 2, 3)
      GROUP BY 1, 2
      ORDER BY {total} DESC NULLS LAST, screen_name ASC NULLS LAST, time_zone ASC NULLS LAST LIMIT 10)
"""


TOP_USERS_BY_FAVOURITES_SQL = _influence_sql('p."user".favouritesCount', "total_favourites")
TOP_USERS_BY_FOLLOWERS_SQL = _influence_sql('p."user".followersCount', "total_followers")
TOP_USERS_BY_RETWEETS_SQL = _influence_sql("p.retweetCount", "total_retweets")

TOP_FIRST_HASHTAGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, hashtag ASC) AS INTEGER) AS rank,
       hashtag, post_count
FROM (SELECT p.hashtagEntities[1].text AS hashtag, count(*) AS post_count FROM posts p
      WHERE p.hashtagEntities[1].text IS NOT NULL GROUP BY 1
      ORDER BY post_count DESC, hashtag ASC LIMIT 10)
"""

TOP_MENTIONED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, screen_name ASC) AS INTEGER) AS rank,
       screen_name, post_count
FROM (SELECT screen_name, count(*) AS post_count
      FROM (SELECT unnest(list_distinct(list_filter(list_transform(p.userMentionEntities, lambda m: m.screenName),
                                                    lambda n: n IS NOT NULL))) AS screen_name
            FROM posts p)
      GROUP BY 1 ORDER BY post_count DESC, screen_name ASC LIMIT 10)
"""

CLIENT_COUNTS_SQL = """
SELECT CASE WHEN regexp_matches(source, '(?s)^<a[^>]*>.*?</a>')
            THEN regexp_extract(source, '(?s)^<a[^>]*>(.*?)</a>', 1) ELSE source END AS client,
       count(*) AS post_count
FROM posts GROUP BY 1
"""

TOP_LINKED_DOMAINS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY post_count DESC, host ASC) AS INTEGER) AS rank, host, post_count
FROM (SELECT host, count(*) AS post_count
      FROM (SELECT unnest(list_distinct(list_filter(
                list_transform(p.urlEntities, lambda u: CASE WHEN contains(u.expandedURL, '://')
                               THEN lower(regexp_extract(u.expandedURL, '://([^/?#:]*)', 1)) END),
                lambda h: h IS NOT NULL))) AS host
            FROM posts p)
      GROUP BY 1 ORDER BY post_count DESC, host ASC LIMIT 10)
"""
