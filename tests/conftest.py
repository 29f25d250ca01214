"""Shared fixtures: a local Spark session, the data folders and small post tables."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postlens.schema import FEED_POST_SCHEMA, POST_SCHEMA


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("postlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Eight made-up posts with known rankings: repeated texts with rising and
# falling counters, the same day in another year, a tag differing only in case,
# a user in two zones, empty, blank and missing texts, and a post with no date
# or counters.
EDGE_POSTS = [
    {"id": 1, "createdAt": "Jan 5, 2016 9:00:00 AM", "text": "apple pie #Food #yum",
     "user": {"screenName": "ana", "lang": "es", "timeZone": "Madrid", "favouritesCount": 10, "followersCount": 100},
     "hashtagEntities": [{"text": "Food"}, {"text": "yum"}]},
    {"id": 2, "createdAt": "Jan 5, 2016 9:00:00 AM", "text": "apple pie #Food #yum",
     "user": {"screenName": "ana", "lang": "es", "timeZone": "Madrid", "favouritesCount": 12, "followersCount": 90},
     "hashtagEntities": [{"text": "Food"}, {"text": "yum"}]},
    {"id": 3, "createdAt": "Jan 5, 2017 1:30:00 PM", "text": "Apple! #food",
     "user": {"screenName": "ana", "lang": "es", "timeZone": "Madrid", "favouritesCount": 13, "followersCount": 110},
     "hashtagEntities": [{"text": "food"}]},
    {"id": 4, "createdAt": "Jan 15, 2016 12:00:00 AM", "text": "pineapple",
     "user": {"screenName": "ana", "lang": "es", "timeZone": "London", "favouritesCount": 14, "followersCount": 120},
     "hashtagEntities": []},
    {"id": 5, "createdAt": "Jan 15, 2016 12:00:01 PM", "text": "",
     "user": {"screenName": "bo", "lang": "en", "timeZone": "London", "favouritesCount": 999, "followersCount": 999},
     "hashtagEntities": []},
    {"id": 6, "createdAt": "Jan 15, 2016 12:00:02 PM", "text": " ",
     "user": {"screenName": "cy", "lang": "en", "favouritesCount": 7, "followersCount": 500}, "hashtagEntities": []},
    {"id": 7, "createdAt": "Jan 15, 2016 12:00:03 PM",
     "user": {"screenName": "di", "timeZone": "Quito", "favouritesCount": 888, "followersCount": 888}},
    {"id": 8, "text": "pie de #apple #año", "user": {"screenName": "ed", "lang": "fr", "timeZone": "Quito"},
     "hashtagEntities": [{"text": "apple"}, {"text": "año"}]},
]


def posts_from_dicts(spark, rows, with_archive_fields=True):
    """Build a posts DataFrame from JSON-like dicts, with the declared schema."""
    lines = [(json.dumps(r, ensure_ascii=False),) for r in rows]
    raw = spark.createDataFrame(lines, "value string")
    schema = POST_SCHEMA if with_archive_fields else FEED_POST_SCHEMA
    parsed = raw.select(F.from_json("value", schema).alias("p")).select("p.*")
    if with_archive_fields:
        parsed = parsed.withColumn("run_id", F.coalesce("run_id", F.lit(1).cast("long")))
    return parsed


@pytest.fixture()
def edge_posts(spark):
    return posts_from_dicts(spark, EDGE_POSTS)


def duck(data_dir: str, sql: str, tables=("posts",)):
    """Run reference SQL in DuckDB over the named Parquet tables of a data folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def as_set(rows):
    return sorted((tuple(r) for r in rows), key=repr)
