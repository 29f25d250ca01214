"""How machine-like an author posts: volume, repetition, hours awake and the usual gap between posts.

An account may hold a large part of all posts, so no step sorts an author's posts
as a whole.  Gaps are found within hours and between neighbouring hours, and
their median comes from a count per gap length: the gaps of an author add up to no more than
the captured time, so only few lengths differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.time import created_time

HOUR = 3600


def gap_counts(times: DataFrame) -> DataFrame:
    """(user_id, gap, n): how often each number of seconds lies between an author's neighbouring posts.

    ``times`` has ``user_id`` and ``t``, in seconds, a row for each post.
    """
    seconds = times.groupBy("user_id", "t").agg(F.count(F.lit(1)).alias("posts"))
    together = seconds.where("posts > 1").select("user_id", F.lit(0).cast("long").alias("gap"), (F.col("posts") - 1).alias("n"))
    hour = F.floor(F.col("t") / HOUR)
    seconds = seconds.select("user_id", "t", hour.alias("hour"))
    within = F.col("t") - F.lag("t").over(Window.partitionBy("user_id", "hour").orderBy("t"))
    hours = seconds.groupBy("user_id", "hour").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    between = F.col("first") - F.lag("last").over(Window.partitionBy("user_id").orderBy("hour"))
    apart = seconds.select("user_id", within.alias("gap")).unionByName(hours.select("user_id", between.alias("gap")))
    apart = apart.where("gap is not null").groupBy("user_id", "gap").agg(F.count(F.lit(1)).alias("n"))
    return apart.unionByName(together).groupBy("user_id", "gap").agg(F.sum("n").alias("n"))


def median_gaps(times: DataFrame) -> DataFrame:
    """(user_id, median_gap_seconds), exact; the mean of the middle two where their number is even."""
    order = Window.partitionBy("user_id").orderBy("gap")
    counted = gap_counts(times).select(
        "user_id",
        "gap",
        F.sum("n").over(order).alias("up_to"),
        F.sum("n").over(Window.partitionBy("user_id")).alias("total"),
    )
    lower = F.min(F.when(2 * F.col("up_to") >= F.col("total"), F.col("gap")))
    upper = F.min(F.when(2 * F.col("up_to") > F.col("total"), F.col("gap")))
    return counted.groupBy("user_id").agg(((lower + upper) / 2).alias("median_gap_seconds"))


def author_automation_signals(posts: DataFrame) -> DataFrame:
    """(user_id, posts, distinct_texts, retweet_share, active_hours, median_gap_seconds), one row per author.

    Posts are distinct ids, each at the earliest creation time of its rows;
    posts without one count, but not for hours and gaps.
    """
    authored = posts.select(
        F.col("user.id").alias("user_id"),
        "id",
        "text",
        F.unix_seconds(created_time("createdAt")).alias("t"),
        F.col("retweetedStatus.id").isNotNull().alias("retweet"),
    ).where(F.col("user_id").isNotNull())
    each = authored.groupBy("user_id", "id").agg(F.min("t").alias("t"), F.max("retweet").alias("retweet"))
    hour = F.floor(F.pmod("t", F.lit(24 * HOUR)) / HOUR).cast("int")
    signals = each.groupBy("user_id").agg(
        F.count("id").alias("posts"),
        F.avg(F.col("retweet").cast("int")).alias("retweet_share"),
        F.coalesce(F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour))), F.lit(0)).alias("active_hours"),
    )
    texts = authored.groupBy("user_id").agg(F.countDistinct("text").alias("distinct_texts"))
    gaps = median_gaps(each.where("t is not null").select("user_id", "t"))
    return signals.join(texts, "user_id").join(gaps, "user_id", "left").select(
        "user_id", "posts", "distinct_texts", "retweet_share", "active_hours", "median_gap_seconds"
    )


# DuckDB reference SQL over a ``posts`` view.
AUTHOR_AUTOMATION_SIGNALS_SQL = """
WITH p AS (
  SELECT p."user".id AS user_id, id, text, retweetedStatus.id IS NOT NULL AS retweet,
         epoch(try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p'))::BIGINT AS t
  FROM posts p WHERE p."user".id IS NOT NULL),
each AS (SELECT user_id, id, min(t) AS t, max(retweet::INT) AS retweet FROM p GROUP BY 1, 2),
gaps AS (SELECT user_id, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM each WHERE t IS NOT NULL)
SELECT user_id, posts, distinct_texts, retweet_share, active_hours, median_gap_seconds
FROM (SELECT user_id, count(*) AS posts, avg(retweet) AS retweet_share,
             CAST(count(DISTINCT (t % 86400) // 3600) AS INTEGER) AS active_hours FROM each GROUP BY 1)
JOIN (SELECT user_id, count(DISTINCT text) AS distinct_texts FROM p GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT user_id, median(gap) AS median_gap_seconds FROM gaps GROUP BY 1) USING (user_id)
"""
