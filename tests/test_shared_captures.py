"""Many captures from one stream, totals that are corrected, and one report over all captures.

All posts, keywords and lines are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F
from postlens.plans import report, series
from postlens.schema import CAPTURE_LINE_SCHEMA, POST_SCHEMA
from tests.conftest import EDGE_POSTS, as_set, posts_from_dicts

RUNS = "run_id long, keyword string, started_at timestamp, stopped_at timestamp"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2016, 1, 5, 9, minute)


def feed(spark, rows):
    """Posts of (id, minute of arrival, text)."""
    frame = spark.createDataFrame([(i, at(m), text) for i, m, text in rows], "id long, received_at timestamp, text string")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in POST_SCHEMA.fields if f.name not in frame.columns]
    return frame.select("*", *missing).select(*POST_SCHEMA.names)


FIRST = [(1, 1, "Apple pie for lunch"), (1, 1, "Apple pie for lunch"), (2, 2, "pineapple #Food"), (3, 3, None)]
SECOND = [(4, 10, "PIE, food and apple"), (5, 11, "nothing"), (6, 30, "food")]
OPEN_RUNS = [
    (1, "apple pie, food", at(0), None),
    (2, "Food", at(2), at(10)),
    (3, "#!", at(0), None),
    (4, "food, food , FOOD apple", at(3), at(11)),
    (5, None, at(0), None),
]
CAPTURED = [(1, 1), (1, 1), (1, 2), (1, 4), (1, 6), (2, 2), (2, 4), (4, 4)]


def forget_last_commit(checkpoint: str) -> None:
    """Leave a stream as if it had stopped just before its last batch was committed."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def captured(spark, scratch):
    archive = spark.read.schema(POST_SCHEMA).parquet(f"{scratch}/archive")
    return sorted((r["run_id"], r["id"]) for r in archive.collect())


TOTALS_SQL = """
WITH newest AS (
  SELECT id, arg_max_null(struct_pack(c := createdAt, z := "user".timeZone, r := retweetCount, f := favoriteCount),
         (received_at, retweetCount, favoriteCount, coalesce(createdAt, ''), coalesce("user".timeZone, ''))) AS p
  FROM posts GROUP BY id)
SELECT CAST(try_strptime(p.c, '%b %-d, %Y %-I:%M:%S %p') AS DATE), p.z, count(*), CAST(sum(p.r) AS BIGINT), CAST(sum(p.f) AS BIGINT)
FROM newest GROUP BY 1, 2
"""


def line_table(spark, values):
    return spark.createDataFrame([(7, "f", i, v) for i, v in enumerate(values, 1)], CAPTURE_LINE_SCHEMA)


def test_all_captures_count_each_post_once(spark, scratch):
    posts = posts_from_dicts(spark, EDGE_POSTS).withColumn("received_at", F.lit(None).cast("timestamp"))
    more = {"id": 9, "text": "new", "user": {"screenName": "ana", "lang": "fr", "timeZone": "Quito", "followersCount": 1}}
    lines = line_table(spark, [json.dumps(p) for p in [*EDGE_POSTS, more]] + ["junk", "", '{"text":"no id"}'])
    once = report.all_captures_report(posts, lines, f"{scratch}/once").collect()
    twice = report.all_captures_report(posts.unionByName(posts), lines.unionByName(lines), f"{scratch}/twice").collect()
    assert as_set(once) == as_set(twice)
    languages = [(r["label"], r["value"]) for r in once if r["analysis"] == "languages"]
    assert languages == [("es", 4), ("en", 2), ("fr", 2), (None, 1)]
    assert [(r["label"], r["value"]) for r in once if r["analysis"] == "first_hashtags"] == [("Food", 2), ("apple", 1), ("food", 1)]
    followers = {(r["label"], r["detail"]): r["value"] for r in once if r["analysis"] == "users_by_followers"}
    assert followers[("ana", "Madrid")] == 210 and followers[("ana", "Quito")] == 1
    assert spark.read.parquet(f"{scratch}/once/archive").count() == spark.read.parquet(f"{scratch}/twice/archive").count()
    assert [r["value"] for r in spark.read.parquet(f"{scratch}/once/malformed").collect()] == ["junk"]
    assert os.path.isdir(f"{scratch}/once/rankings/Idiomas")


WRONG = ['{"text":5}', '{"text":true}', '{"text":{"a":1}}', '{"user":{"lang":["en"]}}', '{"hashtagEntities":[{"text":1}]}', '{"id":"x"}']
RIGHT = ['{"text":"\\"text\\":5"}', '{"text":null}', '{"extra":{"text":5},"id":1}', "{}", '{"text" : "a"}', '{"lang":"name","id":2}']


def test_a_ranking_line_without_keys_has_no_label(spark):
    lines = spark.createDataFrame([(1, "d", "Idiomas", 1, "{},"), (1, "d", "Idiomas", 2, '{"idioma":"es","cantidad":"3"},')], "report_id long, report_dir string, ranking string, line_no int, line string")
    assert [tuple(r) for r in series.report_chart_series(lines).orderBy("rank").collect()] == [(1, "Idiomas", 1, None, 0), (1, "Idiomas", 2, "es", 3)]
