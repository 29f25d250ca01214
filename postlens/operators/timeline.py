"""Analyses over true creation time.

Creation time is the ``createdAt`` text parsed as ``MMM d, yyyy h:mm:ss a``
in UTC (see ``postlens.functions.time``); rows whose text has another shape or
is null have no time and are dropped where a time is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.time import created_time, utc_day, utc_hour


def with_created_time(posts: DataFrame, name: str = "created_time") -> DataFrame:
    return posts.withColumn(name, created_time("createdAt"))


def hourly_post_counts(posts: DataFrame) -> DataFrame:
    """Rows and distinct non-null authors per UTC creation hour."""
    timed = posts.select(utc_hour(created_time("createdAt")).alias("hour_start"), F.col("user.id").alias("user_id"))
    return (
        timed.where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("post_count"), F.countDistinct("user_id").alias("distinct_authors"))
    )


def zone_activity_by_day(posts: DataFrame) -> DataFrame:
    """Rows per (author time zone, UTC creation day); the same day of other years never merges."""
    dated = posts.select(
        F.col("user.timeZone").alias("time_zone"), utc_day(created_time("createdAt")).alias("created_day")
    )
    return (
        dated.where(F.col("time_zone").isNotNull() & F.col("created_day").isNotNull())
        .groupBy("time_zone", "created_day")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def zone_day_peaks(posts: DataFrame) -> DataFrame:
    """(time_zone, created_day, peak_hour, peak_posts, day_posts, share): the busiest UTC hour of each zone and day.

    Rows are counted, repeats too; of equally busy hours the earliest counts.
    """
    hours = (
        posts.select(F.col("user.timeZone").alias("time_zone"), created_time("createdAt").alias("t"))
        .where(F.col("time_zone").isNotNull() & F.col("t").isNotNull())
        .groupBy("time_zone", utc_day("t").alias("created_day"), F.pmod(F.floor(F.unix_seconds("t") / 3600), F.lit(24)).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    days = hours.groupBy("time_zone", "created_day").agg(
        F.max(F.struct("n", (-F.col("hour")).alias("early"))).alias("peak"), F.sum("n").alias("day_posts")
    )
    return days.select(
        "time_zone",
        "created_day",
        (-F.col("peak.early")).alias("peak_hour"),
        F.col("peak.n").alias("peak_posts"),
        "day_posts",
        (F.col("peak.n") / F.col("day_posts")).alias("share"),
    )


def last_post_per_interval(posts: DataFrame, interval: str = "1 second") -> DataFrame:
    """The last-created row of each epoch-aligned interval: window_start, id, received_at.

    Ties on creation time go to the largest id, then the latest arrival.  On a
    stream, pair it with a watermark on ``created_time`` (see
    ``postlens.streaming.live.last_post_per_interval_stream``).
    """
    timed = posts.select(created_time("createdAt").alias("created_time"), "id", "received_at").where(
        F.col("created_time").isNotNull()
    )
    picked = timed.groupBy(F.window("created_time", interval).start.alias("window_start")).agg(
        F.max_by(
            F.struct("id", "received_at"), F.struct("created_time", "id", "received_at")
        ).alias("last")
    )
    return picked.select("window_start", F.col("last.id").alias("id"), F.col("last.received_at").alias("received_at"))


def late_arrival_report(posts: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: rows, rows with a creation time, rows arriving over an hour late, worst delay."""
    delay = F.floor(
        (F.unix_micros("received_at") - F.unix_micros(created_time("createdAt"))) / F.lit(1_000_000)
    ).cast("long")
    timed = posts.select("run_id", delay.alias("delay"))
    return timed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay").alias("timed_rows"),
        F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )


def user_activity_sessions(posts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per author, sessions of posts separated by at least ``gap_minutes`` of silence.

    One row per session: user_id, session_start (first post), session_end
    (last post plus the gap) and posts (rows, repeats counted).

    Time is cut into epoch-aligned chunks as long as the gap.  Two posts in one
    chunk are less than a gap apart, so a chunk never splits a session: the
    first step is a plain partial aggregate per (author, chunk), which stays
    balanced even when one author writes a third of all rows.  Only the chunk
    summaries, at most one per gap-length of captured time and author, are
    ordered per author to find where sessions break.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    timed = posts.select(
        F.col("user.id").alias("user_id"), F.unix_micros(created_time("createdAt")).alias("t")
    ).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    chunks = timed.groupBy("user_id", F.floor(F.col("t") / gap_us).alias("chunk")).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("posts")
    )
    w = Window.partitionBy("user_id").orderBy("chunk")
    prev_last = F.lag("last_t").over(w)
    breaks = chunks.withColumn(
        "new", F.when(prev_last.isNull() | (F.col("first_t") - prev_last >= gap_us), 1).otherwise(0)
    )
    numbered = breaks.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("posts").alias("posts")
    )
    return sessions.select(
        "user_id",
        F.timestamp_micros("first_t").alias("session_start"),
        F.timestamp_micros(F.col("last_t") + gap_us).alias("session_end"),
        F.col("posts").cast("long").alias("posts"),
    )


def author_reach_by_zone(posts: DataFrame) -> DataFrame:
    """Per (author time zone, UTC creation day): distinct authors and their summed followers.

    Each author counts once per zone and day, with the follower counter of
    their latest delivery that day (latest received_at, then largest post id);
    missing counters add nothing.  A rough reach estimate per region and day.
    """
    dated = posts.select(
        F.col("user.timeZone").alias("time_zone"),
        utc_day(created_time("createdAt")).alias("created_day"),
        F.col("user.id").alias("user_id"),
        F.col("user.followersCount").alias("followers"),
        "received_at",
        "id",
    ).where(F.col("time_zone").isNotNull() & F.col("created_day").isNotNull() & F.col("user_id").isNotNull())
    per_author = dated.groupBy("time_zone", "created_day", "user_id").agg(
        F.max_by("followers", F.struct("received_at", "id")).alias("followers")
    )
    return per_author.groupBy("time_zone", "created_day").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("followers").alias("follower_reach")
    )


# DuckDB reference SQL over a ``posts`` view.
ZONE_DAY_PEAKS_SQL = """
WITH h AS (
  SELECT time_zone, CAST(t AS DATE) AS created_day, CAST(hour(t) AS INTEGER) AS hour, count(*) AS n
  FROM (SELECT p."user".timeZone AS time_zone, try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p') AS t FROM posts p)
  WHERE time_zone IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2, 3)
SELECT time_zone, created_day, arg_max(hour, (n, -hour)) AS peak_hour, max(n) AS peak_posts,
       CAST(sum(n) AS BIGINT) AS day_posts, max(n) / sum(n) AS share
FROM h GROUP BY 1, 2
"""
