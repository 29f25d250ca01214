"""Archive rewrites: by creation day, JSON to Parquet, one row per post, JSON lines.

Each plan writes its folder in one pass and returns its summary by reading
the written files back, so the returned rows describe what is on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import created_time, utc_day
from postlens.operators.deliveries import latest_rows_per_post
from postlens.schema import POST_SCHEMA
from postlens.sources.capture_files import malformed_lines, parsed_posts

# Micro-second timestamps keep received_at exact through JSON.
_JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def archive_by_creation_day(posts: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite posts partitioned by UTC creation day; rows without a time get their own partition.

    Returns (created_day, rows) per written partition, null for the no-time
    partition.  The input arrives roughly in time order, so each task writes
    only a few day folders and no shuffle is needed.
    """
    dated = posts.withColumn("created_day", utc_day(created_time("createdAt")))
    dated.write.partitionBy("created_day").parquet(out_dir)
    back = posts.sparkSession.read.schema(dated.schema).parquet(out_dir)
    return back.groupBy(F.col("created_day").cast("date").alias("created_day")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def archive_json_to_parquet(
    lines: DataFrame, runs: DataFrame, out_dir: str, malformed_dir: str | None = None
) -> DataFrame:
    """Convert the capture lines of JSON runs into the Parquet archive layout, by run.

    Blank lines are skipped; malformed lines are set aside in ``malformed_dir``
    with their position (when given); arrival time is unknown (null).  The file
    name and line number are kept as provenance columns.
    Returns (run_id, line_no, id, createdAt, text, screen_name) read back.
    """
    json_runs = runs.where(F.col("archive_format") == "json").select("run_id")
    kept = lines.join(json_runs, "run_id", "left_semi")
    if malformed_dir:
        malformed_lines(kept).write.parquet(malformed_dir)
    posts = parsed_posts(kept).withColumn("received_at", F.lit(None).cast("timestamp"))
    cols = [f.name for f in POST_SCHEMA.fields] + ["file_name", "line_no"]
    posts.select(*cols).write.partitionBy("run_id").parquet(out_dir)
    back = lines.sparkSession.read.schema(posts.select(*cols).schema).parquet(out_dir)
    return back.select(
        F.col("run_id").cast("long").alias("run_id"),
        "line_no",
        "id",
        "createdAt",
        "text",
        F.col("user.screenName").alias("screen_name"),
    )


def write_latest_deliveries(posts: DataFrame, out_dir: str, buckets: int | None = None) -> DataFrame:
    """Write one current row per post id, hash-partitioned and sorted by id.

    Returns (id, received_at, retweetCount, favoriteCount, deliveries).
    """
    latest = latest_rows_per_post(posts, with_deliveries=True)
    keyed = latest.repartition(buckets, "id") if buckets else latest.repartition("id")
    keyed.sortWithinPartitions("id").write.parquet(out_dir)
    back = posts.sparkSession.read.schema(keyed.schema).parquet(out_dir)
    return back.select("id", "received_at", "retweetCount", "favoriteCount", "deliveries")


def encode_posts_json(posts: DataFrame) -> DataFrame:
    """(id, received_at, value): every post as one single-line JSON object."""
    value = F.to_json(F.struct(*[F.col(c) for c in posts.columns]), _JSON_TIME)
    return posts.select("id", "received_at", value.alias("value"))


def write_posts_json(posts: DataFrame, out_dir: str) -> DataFrame:
    """Write every post as a JSON-lines folder; returns the encoded rows read back."""
    encoded = encode_posts_json(posts)
    encoded.select("value").write.text(out_dir)
    back = posts.sparkSession.read.text(out_dir)
    parsed = back.select(F.from_json("value", POST_SCHEMA, _JSON_TIME).alias("p"), "value")
    return parsed.select(F.col("p.id").alias("id"), F.col("p.received_at").alias("received_at"), "value")
