"""Hashtag analyses over every tag of a post, case-folded.

A tag is the lower-cased text of a hashtag entity (Unicode default case
mapping, no normalisation), null texts skipped.  Per-post work stays inside
one row with higher-order array functions; only (tag, count) pairs are
shuffled, after partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.text import casefolded_tags, occurrences_and_presence
from postlens.functions.time import created_time, utc_day, utc_hour


def all_hashtags_casefolded(posts: DataFrame) -> DataFrame:
    """Per tag: rows containing it (post_count) and elements with it (occurrences)."""
    per_row = posts.select(F.inline(occurrences_and_presence(casefolded_tags())))
    return per_row.groupBy(F.col("value").alias("tag")).agg(
        F.sum("present").cast("long").alias("post_count"), F.sum("occ").cast("long").alias("occurrences")
    )


def hashtag_daily_trend(posts: DataFrame) -> DataFrame:
    """Rows per (UTC creation day, tag); rows without a creation time are dropped."""
    dated = posts.select(utc_day(created_time("createdAt")).alias("created_day"), casefolded_tags().alias("tags"))
    per_row = dated.where(F.col("created_day").isNotNull()).select(
        "created_day", F.explode(F.array_distinct("tags")).alias("tag")
    )
    return per_row.groupBy("created_day", "tag").agg(F.count(F.lit(1)).alias("post_count"))


def hashtag_spread_by_zone(posts: DataFrame) -> DataFrame:
    """(tag, time_zone, first_seen, lag_seconds, posts): when each time zone picked a tag up.

    ``lag_seconds`` is how long after its first sighting in any zone; ``posts``
    counts distinct ids.  Rows without a zone or a creation time are left out.
    """
    seen = (
        posts.select("id", F.col("user.timeZone").alias("time_zone"), created_time("createdAt").alias("t"), F.array_distinct(casefolded_tags()).alias("tags"))
        .where(F.col("time_zone").isNotNull() & F.col("t").isNotNull())
        .select("id", "time_zone", "t", F.explode("tags").alias("tag"))
    )
    zones = seen.groupBy("tag", "time_zone").agg(F.min("t").alias("first_seen"), F.countDistinct("id").alias("posts"))
    # A tag has at most one row per zone here.
    earliest = F.min("first_seen").over(Window.partitionBy("tag"))
    lag = F.unix_seconds("first_seen") - F.unix_seconds(earliest)
    return zones.select("tag", "time_zone", "first_seen", lag.alias("lag_seconds"), "posts")


def hashtag_hourly_bursts(
    posts: DataFrame, trailing_hours: int = 24, min_ratio: float = 3.0
) -> DataFrame:
    """Hours in which a case-folded tag jumps well above its own recent level.

    Per (tag, creation hour): rows containing the tag, and the average hourly
    count over the ``trailing_hours`` before it (hours without the tag count
    as zero).  A burst is an hour with at least ``min_ratio`` times that average.  The window per tag spans hours, so its
    size is bounded by the captured time span, not by the tag's volume.
    """
    hourly = (
        posts.select(utc_hour(created_time("createdAt")).alias("hour_start"), F.array_distinct(casefolded_tags()).alias("tags"))
        .where(F.col("hour_start").isNotNull())
        .select("hour_start", F.explode("tags").alias("tag"))
        .groupBy("tag", "hour_start")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )
    span = trailing_hours * 3600
    w = Window.partitionBy("tag").orderBy(F.unix_seconds("hour_start")).rangeBetween(-span, -1)
    trailing = F.coalesce(F.sum("post_count").over(w), F.lit(0)) / F.lit(float(trailing_hours))
    scored = hourly.withColumn("trailing_avg", trailing.cast("double"))
    ratio = F.when(F.col("trailing_avg") > 0, F.col("post_count") / F.col("trailing_avg"))
    return scored.withColumn("ratio", ratio.cast("double")).where(
        F.col("ratio").isNull() | (F.col("ratio") >= min_ratio)
    )


def tag_pairs(tags) -> F.Column:
    """Every unordered pair of distinct tags of one row, (tag_a < tag_b) by code point."""
    t = F.array_sort(F.array_distinct(tags))
    return F.flatten(
        F.transform(
            t,
            lambda a, i: F.transform(
                F.slice(t, i + 2, F.greatest(F.size(t), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def hashtag_cooccurrence_pairs(posts: DataFrame) -> DataFrame:
    """Rows containing both tags, for every pair of different tags seen together."""
    pairs = posts.select(F.explode(tag_pairs(casefolded_tags())).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("post_count")
    )


def tag_occurrences(posts: DataFrame) -> DataFrame:
    """One row per case-folded tag element of every post."""
    return posts.select(F.explode(casefolded_tags()).alias("tag"))


# DuckDB reference SQL over a ``posts`` view.
ALL_HASHTAGS_CASEFOLDED_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid,
                  list_filter(list_transform(p.hashtagEntities, lambda e: lower(e.text)),
                              lambda x: x IS NOT NULL) AS tags FROM posts p),
e AS (SELECT rid, unnest(tags) AS tag FROM t)
SELECT tag, count(DISTINCT rid) AS post_count, count(*) AS occurrences FROM e GROUP BY tag
"""

HASHTAG_COOCCURRENCE_PAIRS_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter(list_transform(p.hashtagEntities, lambda e: lower(e.text)),
                                            lambda x: x IS NOT NULL)) AS tags FROM posts p),
e AS (SELECT rid, unnest(tags) AS tag FROM t)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS post_count
FROM e a JOIN e b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
"""

HASHTAG_SPREAD_BY_ZONE_SQL = """
WITH z AS (
  SELECT lower(tag.text) AS tag, time_zone, min(t) AS first_seen, count(DISTINCT id) AS posts
  FROM (SELECT id, p."user".timeZone AS time_zone, unnest(hashtagEntities) AS tag,
               try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p') AS t FROM posts p)
  WHERE time_zone IS NOT NULL AND t IS NOT NULL AND tag.text IS NOT NULL GROUP BY 1, 2)
SELECT tag, time_zone, first_seen,
       CAST(epoch(first_seen) - epoch(min(first_seen) OVER (PARTITION BY tag)) AS BIGINT) AS lag_seconds, posts
FROM z
"""
