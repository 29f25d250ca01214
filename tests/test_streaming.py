"""Streams equal batch: multi-batch replays, restarts from checkpoints, replayed batches."""

from __future__ import annotations

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from postlens.functions.time import created_time
from postlens.operators import timeline
from postlens.sources.tables import read_posts
from postlens.streaming import live
from postlens.streaming.keyed_table import KeyedTable

ONCE = {"availableNow": True}


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def staged(spark, sf001, tmp_path_factory):
    """The sf0.01 posts as five Parquet files in arrival order, plus the batch table."""
    posts = read_posts(spark, sf001)
    folder = str(tmp_path_factory.mktemp("stream") / "posts")
    stage_in_arrival_order(posts, folder, 5)
    return posts, folder


def stage_in_arrival_order(posts, folder, parts):
    """Write posts as ``parts`` files, one write each, so file times follow arrival order."""
    cuts = posts.select(F.unix_micros("received_at").alias("u")).approxQuantile(
        "u", [i / parts for i in range(1, parts)], 0.0
    )
    bounds = [None] + cuts + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        u = F.unix_micros("received_at")
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (u >= F.lit(int(lo)))
        if hi is not None:
            cond = cond & (u < F.lit(int(hi)))
        posts.where(cond).coalesce(1).sortWithinPartitions("received_at").write.mode("append").parquet(folder)


def test_windowed_hashtags_parse_times_once_and_leave_out_odd_posts(spark, scratch, capsys):
    # Made-up posts: missing and odd times, a time before 1970, missing, empty and nameless tags.
    one = "Jan 5, 2016 1:59:59 PM"
    posts = [("Jan 5, 2016 1:00:00 PM", ["a"]), (one, ["a", "b"]), (one, ["A"]), ("Dec 31, 1969 11:30:00 PM", ["a"])]
    posts += [(None, ["a"]), ("05-ene-2016 13:30:00", ["a"]), ("", ["b"]), (one, None), (one, []), (one, [None])]
    schema = "createdAt string, hashtagEntities array<struct<text: string>>"
    rows_in = [(t, tags if tags is None else [(tag,) for tag in tags]) for t, tags in posts]
    for _ in range(2):
        spark.createDataFrame(rows_in, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    query = live.windowed_first_hashtag_counts(source, f"{scratch}/t", f"{scratch}/c", ONCE)
    got = live.read_counts(spark, f"{scratch}/t", ["window_start", "hashtag"]).withColumn("s", F.unix_seconds("window_start"))
    assert rows(got, "s", "hashtag", "post_count") == sorted([(-3600, "a", 2), (1451998800, "a", 4), (1451998800, "A", 2)], key=repr)
    # One file for a batch's few rows, however many partitions hold the state.
    for batch in range(2):
        assert len([name for name in os.listdir(f"{scratch}/t/delta/batch_id={batch}") if name.endswith(".parquet")]) == 1
    capsys.readouterr()
    query.explain()
    assert capsys.readouterr().out.count("gettimestamp") == 1


def test_upsert_keeps_no_state_and_a_replayed_batch_changes_nothing(spark, scratch):
    # Made-up deliveries: an older one that comes late, an exact repeat, grown counters, missing ids, times and counters.
    batches = [
        [(1, 20, 5, 1), (2, 10, 0, 0), (2, 10, 0, 0), (None, 10, 1, 1), (3, None, 2, 2)],
        [(1, 10, 9, 9), (2, 10, 0, 3), (None, 11, None, None), (3, None, 2, None), (4, 30, None, 7)],
    ]
    columns = "id long, received_at timestamp, retweetCount long, favoriteCount long"

    def land(batch):
        df = spark.createDataFrame(batch, "id long, s long, retweetCount long, favoriteCount long")
        df = df.select("id", F.timestamp_seconds("s").alias("received_at"), "retweetCount", "favoriteCount")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    def upsert(checkpoint):
        return live.upsert_posts_by_id(spark.readStream.schema(columns).parquet(f"{scratch}/in"), f"{scratch}/t", checkpoint, ONCE)

    def table():
        got = live.read_posts_by_id(spark, f"{scratch}/t").withColumn("s", F.unix_seconds("received_at"))
        return rows(got, "id", "s", "retweetCount", "favoriteCount")

    land(batches[0])
    upsert(f"{scratch}/c")
    shutil.copytree(f"{scratch}/c", f"{scratch}/before")
    land(batches[1])
    query = upsert(f"{scratch}/c")
    assert query.lastProgress["numInputRows"] == 5 and query.lastProgress["stateOperators"] == []
    want = sorted([(1, 20, 5, 1), (2, 10, 0, 3), (None, 11, None, None), (3, None, 2, 2), (4, 30, None, 7)], key=repr)
    assert table() == want
    upsert(f"{scratch}/before")
    assert table() == want


def test_keyed_table_replay_changes_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/k", ["k"])
    first = spark.createDataFrame([(1, 5), (2, 7)], "k int, v int")
    second = spark.createDataFrame([(1, 9), (3, 1)], "k int, v int")

    def combine(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    table.merge(first, 0, combine)
    table.merge(second, 1, combine)
    before = rows(table.read(), "k", "v")
    table.merge(second, 1, combine)
    assert rows(table.read(), "k", "v") == before == [(1, 9), (2, 7), (3, 1)]


def test_thinning_stream_emits_closed_windows(spark, scratch):
    # Made-up posts in creation order, one file each, over three hours.
    times = ["Jan 5, 2016 9:00:00 AM", "Jan 5, 2016 9:30:00 AM", "Jan 5, 2016 10:10:00 AM", "Jan 5, 2016 11:20:00 AM"]
    base = f"{scratch}/thin"
    for i, t in enumerate(times):
        df = spark.createDataFrame([(i + 1, t)], "id long, createdAt string").withColumn(
            "received_at", F.current_timestamp()
        )
        df.write.mode("append").parquet(f"{base}/in")
    src = spark.readStream.schema("id long, createdAt string, received_at timestamp").option(
        "maxFilesPerTrigger", 1
    ).parquet(f"{base}/in")
    live.last_post_per_interval_stream(src, f"{base}/out", f"{base}/ck", interval="1 hour", delay="0 seconds", trigger=ONCE)
    got = {r["window_start"].hour: r["id"] for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {9: 2, 10: 3}


# Made-up capture lines for one run: matching posts, other posts, junk and blanks.
CAPTURE_LINES = [
    {"id": 1, "text": "Apple pie for lunch", "user": {"screenName": "ana"}},
    {"id": 2, "text": "pineapple only", "user": {"screenName": "bo"}},
    "not json at all",
    "",
    {"id": 3, "text": "PIE and apple!", "user": {"screenName": "cy"}},
    {"id": 4, "text": None},
]
MORE_LINES = [{"id": 5, "text": "apple pie again", "user": {"screenName": "di"}}, '{"id":6,"text":"apple pie cut']


def write_lines(folder, name, items):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        for item in items:
            fh.write((item if isinstance(item, str) else json.dumps(item)) + "\n")


def test_sessions_stream_free_batch_matches_session_window(spark, sf001):
    posts = read_posts(spark, sf001)
    timed = posts.select(F.col("user.id").alias("user_id"), created_time("createdAt").alias("t")).where(
        "user_id IS NOT NULL AND t IS NOT NULL"
    )
    sw = timed.groupBy("user_id", F.session_window("t", "30 minutes").alias("s")).count()
    want = rows(sw.select("user_id", F.col("s.start").alias("a"), F.col("s.end").alias("b"), "count"), "user_id", "a", "b", "count")
    got = rows(timeline.user_activity_sessions(posts), "user_id", "session_start", "session_end", "posts")
    assert got == want


def test_delta_table_compacts_and_replays(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/dt", ["id"])
    a = spark.createDataFrame([(1, 5), (2, 7)], "id int, v int")
    b = spark.createDataFrame([(1, 9), (3, 1)], "id int, v int")

    def combine(df):
        return df.groupBy("id").agg(F.max("v").alias("v"))

    table.write_delta(a, 0)
    table.write_delta(b, 1)
    table.write_delta(b, 1)
    assert rows(table.read_merged(combine), "id", "v") == [(1, 9), (2, 7), (3, 1)]
    table.compact(combine, 1)
    table.write_delta(spark.createDataFrame([(2, 8)], "id int, v int"), 2)
    assert rows(table.read_merged(combine), "id", "v") == [(1, 9), (2, 8), (3, 1)]


def test_deltas_fold_into_a_base_every_few_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/ct", ["id"])

    def combine(df):
        return df.groupBy("id").agg(F.max("v").alias("v"))

    def batch(b):
        return spark.createDataFrame([(b % 2, b), (10 + b, 1)], "id int, v int")

    for b in range(5):
        table.write_delta(batch(b), b, combine, compact_every=2)
    assert table.versions() == [2, 4]
    want = [(0, 4), (1, 3)] + [(10 + b, 1) for b in range(5)]
    assert rows(table.read_merged(combine), "id", "v") == want
    table.write_delta(batch(4), 4, combine, compact_every=2)
    assert rows(table.read_merged(combine), "id", "v") == want
