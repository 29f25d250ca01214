"""Validation of archived posts: a reason for the first broken rule, or none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.time import created_time

# Rules in the order they are checked; a row reports the first it breaks.
RULES = ["no_user", "no_screen_name", "bad_created_at", "no_text", "negative_counter"]


def failed_rule() -> Column:
    """The first rule a posts row breaks, or null when it is valid.

    Empty and blank texts are valid; only a null text breaks ``no_text``.
    """
    negative = (
        (F.col("retweetCount") < 0)
        | (F.col("favoriteCount") < 0)
        | F.coalesce(F.col("user.followersCount") < 0, F.lit(False))
        | F.coalesce(F.col("user.favouritesCount") < 0, F.lit(False))
    )
    return (
        F.when(F.col("user").isNull(), "no_user")
        .when(F.col("user.screenName").isNull() | F.col("user.screenName").rlike(r"^\s*$"), "no_screen_name")
        .when(created_time("createdAt").isNull(), "bad_created_at")
        .when(F.col("text").isNull(), "no_text")
        .when(F.coalesce(negative, F.lit(False)), "negative_counter")
    )


def check_posts(posts: DataFrame) -> DataFrame:
    """Every posts row with a ``reason`` column (null for valid rows)."""
    return posts.withColumn("reason", failed_rule())


def validate_posts(posts: DataFrame) -> DataFrame:
    """Failing rows only: id, received_at and the first broken rule."""
    return check_posts(posts).where(F.col("reason").isNotNull()).select("id", "received_at", "reason")


def write_checked(posts: DataFrame, out_dir: str) -> tuple[str, str]:
    """Split posts into a clean and a quarantine table in one pass over the archive.

    Rows are written once, partitioned by ``table`` (``clean`` or
    ``quarantine``); quarantined rows keep their reason.  Returns both paths.
    """
    checked = check_posts(posts).withColumn(
        "table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    checked.write.partitionBy("table").parquet(out_dir)
    return f"{out_dir}/table=clean", f"{out_dir}/table=quarantine"


def quarantined(posts: DataFrame, out_dir: str) -> DataFrame:
    """Write the checked tables and return the failing rows, none for a clean archive."""
    write_checked(posts, out_dir)
    written = check_posts(posts).schema.add("table", "string")
    failing = posts.sparkSession.read.schema(written).parquet(out_dir).where("table = 'quarantine'")
    return failing.select("id", "received_at", "reason")
