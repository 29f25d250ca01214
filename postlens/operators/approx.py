"""Approximate aggregates with bounded memory per group.

* distinct authors per language: HyperLogLog++ (``approx_count_distinct``);
* follower quantiles per language: Greenwald-Khanna (``percentile_approx``);
* heavy-hitter hashtags: a frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.hashtags import tag_occurrences


def approx_distinct_users_per_language(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct non-null authors per author language (null a value)."""
    return posts.groupBy(F.col("user.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user.id", rsd).cast("double").alias("approx_users"),
    )


def approx_follower_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the author follower counter per language.

    The rank error is at most ``rows / accuracy`` per group.
    """
    counted = posts.where(F.col("user.followersCount").isNotNull())
    q = F.percentile_approx("user.followersCount", [0.5, 0.9, 0.99], accuracy)
    agg = counted.groupBy(F.col("user.lang").alias("lang")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "lang",
        "rows",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_hashtag_heavy_hitters(posts: DataFrame, support: float = 0.01, counters: int = 10000) -> DataFrame:
    """Case-folded tags making up at least ``support`` of all ``N`` tag occurrences.

    One aggregate keeps a frequent-items sketch of at most ``counters`` tags a
    task, whatever the number of distinct tags.  Its counts are off by at most
    ``3.5 N / counters``; tags are reported when theirs reaches ``support * N``
    minus that bound.
    """
    # At most 2 / support tags reach half of the support, so none that counts is cut off.
    found = tag_occurrences(posts).agg(
        F.count("tag").alias("total"), F.expr(f"approx_top_k(tag, {math.ceil(2 / support)}, {counters})").alias("top")
    )
    return (
        found.select("total", F.inline("top").alias("tag", "approx_count"))
        .where(F.col("approx_count") >= (support - 3.5 / counters) * F.col("total"))
        .select("tag", "approx_count")
    )


def hashtag_occurrence_totals(posts: DataFrame) -> DataFrame:
    """Exact occurrences per case-folded tag, for checking the estimates."""
    return tag_occurrences(posts).groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))
