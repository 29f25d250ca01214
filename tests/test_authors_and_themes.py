"""Author signals, communities, tag spread, peaks, share of voice and themes.

Where SQL can state a result, it is compared with DuckDB; communities and themes are
planted in made-up posts.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from postlens.operators import automation, communities, coordination
from tests.conftest import  posts_from_dicts


def test_a_heavy_author_has_an_exact_median(spark):
    rng = random.Random(2)
    times = {1: [rng.randrange(10**6) for _ in range(5000)], 2: [5], 3: [7, 7], 4: [0, 10, 7200], 5: [0, 1, 3, 9000]}
    rows = [(user, t) for user, ts in times.items() for t in ts]
    found = {r["user_id"]: r["median_gap_seconds"] for r in automation.median_gaps(spark.createDataFrame(rows, "user_id long, t long")).collect()}
    gaps = sorted(b - a for a, b in zip(sorted(times[1]), sorted(times[1])[1:]))
    assert len(gaps) == 4999
    assert found == {1: gaps[2499], 3: 0, 4: (10 + 7190) / 2, 5: 2}


def test_planted_communities_are_found_around_a_hub(spark):
    rng = random.Random(4)
    rows, hub = [], 999
    for author in range(48):
        circle = [a for a in range(author // 12 * 12, author // 12 * 12 + 12) if a != author]
        # Six posts to one's own circle, and one to the hub, which answers.
        for mentioned in [*rng.sample(circle, 6), hub]:
            rows.append((author, mentioned))
        rows.append((hub, author))
    posts = [{"id": i, "user": {"id": a}, "userMentionEntities": [{"id": b}]} for i, (a, b) in enumerate(rows)]
    posts += [{"id": 5000, "user": {"id": 70}, "retweetedStatus": {"id": 5001}}, {"id": 5001, "user": {"id": 71}}, {"id": 5002, "user": {"id": 72}}]
    found = {r["user_id"]: r for r in communities.author_communities(posts_from_dicts(spark, posts)).collect()}
    assert len(found) == 51
    groups = defaultdict(Counter)
    for author in range(48):
        groups[author // 12][found[author]["community"]] += 1
    main = [g.most_common(1)[0] for g in groups.values()]
    assert all(n == 12 for _, n in main) and len({c for c, _ in main}) == 4
    assert found[70]["community"] == found[71]["community"] == 70 and found[70]["size"] == 2
    assert all(0 <= r["inside"] <= r["ties"] for r in found.values())
    assert communities.author_communities(posts_from_dicts(spark, posts[:1]).where("false")).count() == 0


def test_busy_minutes_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(coordination, "ECHOES", 1000)
    # The same number of posts: one a minute, and 100 in each of two minutes.
    quiet = spark.range(200).selectExpr("'tag a' as item", "id as slot")
    busy = spark.range(200).selectExpr("'tag a' as item", "id % 2 as slot")
    assert (coordination.echo_tasks(quiet), coordination.echo_tasks(busy), coordination.echo_tasks(quiet.limit(0))) == (1, 31, 1)
