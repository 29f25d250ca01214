"""Column functions: tokens, keyword rule, time parsing, records, capture lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions import records, text, time
from postlens.operators.projections import filter_keyword


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_tokens_split_on_punctuation_and_lowercase(spark):
    got = one(spark, text.tokens("v"), "  Apple!! pie, #Food @ana año_2016 ")
    assert got == ["apple", "pie", "food", "ana", "año_2016"]
    assert one(spark, text.tokens("v"), None) is None


@pytest.mark.parametrize(
    "keyword,ids",
    [("apple", [1, 2, 3, 8]), ("apple pie", [1, 2, 8]), ("pineapple,año", [4, 8]), ("PIE  APPLE", [1, 2, 8])],
)
def test_keyword_filter_on_edge_posts(edge_posts, keyword, ids):
    got = sorted(r["id"] for r in filter_keyword(edge_posts, keyword).collect())
    assert got == ids


def test_created_time_is_utc_and_strict(spark):
    rows = spark.createDataFrame(
        [("Jan 5, 2016 1:30:00 PM",), ("05-ene-2016 13:30:00",), ("Feb 30, 2016 1:00:00 AM",), (None,)], "v string"
    ).select(time.created_time("v").alias("t"), time.utc_day(time.created_time("v")).alias("d")).collect()
    assert rows[0]["t"] == dt.datetime(2016, 1, 5, 13, 30)
    assert rows[0]["d"] == dt.date(2016, 1, 5)
    assert [r["t"] for r in rows[1:]] == [None, None, None]


def test_day_prefix_is_text(spark):
    assert one(spark, time.day_prefix("v"), "Jan 15, 2016 12:00:00 AM") == "Jan 15, 2"
    assert one(spark, time.day_prefix("v"), "Jan 5") == "Jan 5"


@pytest.mark.parametrize(
    "raw,want",
    [("4", 4), (" 7 ", 7), ("-3", -3), ("null", 0), ("", 0), ("NaN", 0), ("1.5", 0), ("1e3", 0), (None, 0),
     ("99999999999999999999", 0)],
)
def test_number_or_zero(spark, raw, want):
    assert one(spark, records.number_or_zero("v"), raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [('{"a":"1"},', '{"a":"1"}'), ('{"a":"1"},\r', '{"a":"1"}'), ('{"a":"1"}, ', '{"a":"1"}'), ('{"a":"1"}', '{"a":"1"}')],
)
def test_strip_record_separator(spark, raw, want):
    assert one(spark, records.strip_record_separator("v"), raw) == want


def test_client_and_host(spark):
    assert one(spark, text.client_name("v"), '<a href="http://x" rel="nofollow">Client "Pro"</a>') == 'Client "Pro"'
    assert one(spark, text.client_name("v"), "web") == "web"
    assert one(spark, text.link_host("v"), "HTTPS://News.Example.org:8080/a?b") == "news.example.org"
    assert one(spark, text.link_host("v"), "news.example.org/a") is None


def test_ranking_line_escapes(spark):
    line = one(spark, records.ranking_line(["hashtag", "cantidad"], [F.col("v"), F.lit(3)]), 'say "hi"\n')
    assert line == '{"hashtag":"say \\"hi\\"\\n","cantidad":"3"},'


# Made-up capture lines: blank, junk, non-objects, a lone byte-order mark, a
# wrongly typed field, trailing garbage and a line cut off mid-write.
LINES = [
    (1, '{"id":1,"text":"apple \\u003cb\\u003e","user":{"screenName":"ana","lang":"es"},"hashtagEntities":[{"text":"Food"}]}'),
    (2, ""),
    (3, " \t\r"),
    (4, "java.lang.IllegalStateException: stream closed"),
    (5, "null"),
    (6, "{}"),
    (7, "[]"),
    (8, "﻿"),
    (9, '{"id":"abc"}'),
    (10, '{"id":5} trailing'),
    (11, '{"id":6,"hashtagEntities":[]}'),
    (12, '{"id":9,"text":"cut'),
]
