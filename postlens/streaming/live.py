"""Live results maintained from the post stream while a capture runs.

Each function starts a checkpointed streaming query over a post stream and
keeps a result table up to date.  Counting queries keep their running totals
in Spark's state store and push every batch's output into a ``KeyedTable``:
the per-language table (bounded by the number of languages) is rewritten per
batch; tables that grow with the feed or with time (per hashtag, per window,
per text, per post id) receive only the keys a batch changed, as deltas.  The
table per post id needs no state: its deltas are merged by a maximum.  All of
them give the same final table whatever the batch sizes, and a batch replayed
after a restart changes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.text import first_hashtag
from postlens.functions.time import created_time, utc_day, utc_hour
from postlens.operators.projections import filter_nonempty_text
from postlens.operators.rankings import zone_totals_from_peaks
from postlens.streaming.keyed_table import KeyedTable

DELTA_FILE_ROWS = 250_000


def _run(writer, trigger: dict | None, wait: bool) -> StreamingQuery:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if wait:
        query.awaitTermination()
    return query


def _foreach(stream: DataFrame, fn, checkpoint_dir: str, mode: str = "update"):
    return stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(fn)


def live_language_counts(
    posts: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Running posts per author language; the complete table is replaced after every batch."""
    counts = posts.groupBy(F.col("user.lang").alias("lang")).agg(F.count(F.lit(1)).alias("post_count"))
    table = KeyedTable(posts.sparkSession, table_dir, ["lang"])
    return _run(_foreach(counts, lambda df, bid: table.replace(df, bid), checkpoint_dir, "complete"), trigger, wait)


def live_first_hashtag_counts(
    posts: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Running posts per first hashtag; every batch records the counts it changed (``read_counts``)."""
    tagged = posts.select(first_hashtag("hashtagEntities").alias("hashtag")).where(F.col("hashtag").isNotNull())
    counts = tagged.groupBy("hashtag").agg(F.count(F.lit(1)).alias("post_count"))
    table = KeyedTable(posts.sparkSession, table_dir, ["hashtag"])
    combine = _latest_counts(["hashtag"])
    return _run(_foreach(counts, lambda df, bid: table.write_delta(df, bid, combine), checkpoint_dir), trigger, wait)


def windowed_first_hashtag_counts(
    posts: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Posts per first hashtag in tumbling one-hour event-time windows; no row dropped as late.

    Posts without a creation time are counted under a missing hour, which stays
    out of the table: a filter ahead of the counts would parse every time twice.
    """
    tagged = posts.select("createdAt", first_hashtag("hashtagEntities").alias("hashtag")).where(F.col("hashtag").isNotNull())
    counts = tagged.groupBy(utc_hour(created_time("createdAt")).alias("window_start"), "hashtag").agg(
        F.count(F.lit(1)).alias("post_count")
    )
    table = KeyedTable(posts.sparkSession, table_dir, ["window_start", "hashtag"])
    combine = _latest_counts(["window_start", "hashtag"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_counts(table, batch.where(F.col("window_start").isNotNull()), batch_id, combine)

    return _run(_foreach(counts, on_batch, checkpoint_dir), trigger, wait)


def sliding_language_counts(
    posts: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    length: str = "60 minutes",
    slide: str = "15 minutes",
    trigger: dict | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Posts per author language in sliding event-time windows; no row dropped as late."""
    timed = posts.select(created_time("createdAt").alias("t"), F.col("user.lang").alias("lang")).where(
        F.col("t").isNotNull()
    )
    counts = timed.groupBy(F.window("t", length, slide).start.alias("window_start"), "lang").agg(
        F.count(F.lit(1)).alias("post_count")
    )
    table = KeyedTable(posts.sparkSession, table_dir, ["window_start", "lang"])
    combine = _latest_counts(["window_start", "lang"])
    return _run(_foreach(counts, lambda df, bid: table.write_delta(df, bid, combine), checkpoint_dir), trigger, wait)


def _write_counts(table: KeyedTable, changed: DataFrame, batch_id: int, combine) -> None:
    """Write a batch's delta in as many files as its rows need, not one for each partition of the state store.

    The counts are brought up to date first, by one task for each of those partitions
    where its state lies; each task that writes files costs more than a batch's few counts.
    """
    changed = changed.persist()
    try:
        parts = max(1, math.ceil(changed.count() / DELTA_FILE_ROWS))
        table.write_delta(changed.coalesce(parts), batch_id, combine)
    finally:
        changed.unpersist()


def _latest_counts(keys: list[str]):
    """Merge rule of a running-count table: counts only grow, so the latest is the largest."""

    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("post_count").alias("post_count"))

    return latest


def read_counts(spark, table_dir: str, keys: list[str]) -> DataFrame | None:
    """A running-count table written as deltas: the latest count per key."""
    return KeyedTable(spark, table_dir, keys).read_merged(_latest_counts(keys))


def max_peaks(rows: DataFrame) -> DataFrame:
    """Merge rule of the per-text peak table: the largest counters per (author, zone, text)."""
    return rows.groupBy("screen_name", "time_zone", "text").agg(
        F.max("peak_favourites").alias("peak_favourites"), F.max("peak_followers").alias("peak_followers")
    )


def live_user_influence(
    posts: DataFrame, peaks_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Keep per-(author, zone, text) counter peaks up to date from the stream.

    The running peaks live in Spark's state store; every batch writes the
    peaks it changed as a delta of the peak table, and a peak only ever grows,
    so replaying a batch changes nothing.  ``read_peaks`` merges the table and
    ``user_influence_totals`` turns it into both influence rankings' totals.
    """
    kept = filter_nonempty_text(posts).select(
        F.col("user.screenName").alias("screen_name"),
        F.col("user.timeZone").alias("time_zone"),
        "text",
        F.col("user.favouritesCount").alias("peak_favourites"),
        F.col("user.followersCount").alias("peak_followers"),
    )
    table = KeyedTable(posts.sparkSession, peaks_dir, ["screen_name", "time_zone", "text"])
    return _run(
        _foreach(max_peaks(kept), lambda df, bid: table.write_delta(df, bid, max_peaks), checkpoint_dir), trigger, wait
    )


def read_peaks(spark, peaks_dir: str) -> DataFrame | None:
    """The merged per-text peak table."""
    return KeyedTable(spark, peaks_dir, ["screen_name", "time_zone", "text"]).read_merged(max_peaks)


def user_influence_totals(peaks: DataFrame) -> DataFrame:
    """(screen_name, time_zone, total_favourites, total_followers, distinct_texts) from stored peaks."""
    return zone_totals_from_peaks(peaks)


def best_delivery(rows: DataFrame) -> DataFrame:
    """Merge rule of the post-id table: latest received_at, then largest counters."""
    best = rows.groupBy("id").agg(F.max(F.struct("received_at", "retweetCount", "favoriteCount")).alias("b"))
    return best.select("id", "b.*")


def upsert_posts_by_id(
    posts: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Merge each micro-batch into a table keyed by post id; newer deliveries replace older.

    Newer means a later received_at, or the same and larger (retweetCount,
    favoriteCount).  Each batch is reduced to one row per id and written as a
    delta; ``read_posts_by_id`` merges base and deltas.  The merge rule is a max,
    so no state is kept between batches and a replayed batch changes nothing.
    """
    rows = posts.select("id", "received_at", "retweetCount", "favoriteCount")
    table = KeyedTable(posts.sparkSession, table_dir, ["id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_delta(best_delivery(batch), batch_id, best_delivery)

    return _run(_foreach(rows, on_batch, checkpoint_dir, "append"), trigger, wait)


def read_posts_by_id(spark, table_dir: str) -> DataFrame | None:
    """The merged post-id table."""
    return KeyedTable(spark, table_dir, ["id"]).read_merged(best_delivery)


def newest_deliveries(rows: DataFrame) -> DataFrame:
    """Merge rule of the current deliveries: the newest per post id, with nothing to take back."""
    newest = rows.groupBy("id").agg(F.max("delivery").alias("delivery"))
    return newest.withColumn("replaced", F.lit(None).cast(newest.schema["delivery"].dataType))


def engagement_changes(delivered: DataFrame) -> DataFrame:
    """What (id, delivery, replaced) rows add to each (created_day, time_zone), less what their posts added before."""

    def signed(delivery: str, sign: int) -> DataFrame:
        d = F.col(delivery)
        return delivered.where(d.isNotNull()).select(
            utc_day(created_time(d["createdAt"])).alias("created_day"),
            d["timeZone"].alias("time_zone"),
            F.lit(sign).cast("long").alias("posts"),
            (sign * d["retweetCount"]).alias("retweets"),
            (sign * d["favoriteCount"]).alias("favorites"),
        )

    return summed_engagement(signed("delivery", 1).unionByName(signed("replaced", -1)))


def summed_engagement(rows: DataFrame) -> DataFrame:
    """Merge rule of the engagement totals: figures add up per (created_day, time_zone)."""
    figures = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("posts", "retweets", "favorites")]
    return rows.groupBy("created_day", "time_zone").agg(*figures)


def live_engagement_totals(
    posts: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Totals of posts, retweets and favourites per creation day and zone, corrected when a post is delivered again.

    Each post counts once, by its newest delivery: the latest ``received_at``,
    then the largest counters, creation text and zone.  A batch looks its posts up in
    the table of current deliveries, records those that are newer together with
    what they replace, and adds the difference to the totals.  Both tables are
    read as they were before the batch, so a replayed batch changes nothing.
    Ids rise with time, so the look-up only reads the range of ids that a batch has.
    ``read_engagement_totals`` reads the result.
    """
    current = KeyedTable(posts.sparkSession, f"{table_dir}/deliveries", ["id"])
    totals = KeyedTable(posts.sparkSession, f"{table_dir}/totals", ["created_day", "time_zone"])
    delivery = F.struct("received_at", "retweetCount", "favoriteCount", "createdAt", F.col("user.timeZone").alias("timeZone"))

    def by_id(rows: DataFrame) -> DataFrame:
        return newest_deliveries(rows).repartitionByRange("id").sortWithinPartitions("id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        newest = newest_deliveries(batch.where(F.col("id").isNotNull()).select("id", delivery.alias("delivery"))).persist()
        try:
            low, high = newest.agg(F.min("id"), F.max("id")).first()
            if low is None:
                return
            known = current.read_merged(lambda rows: newest_deliveries(rows.where(F.col("id").between(low, high))), before=batch_id)
            if known is not None:
                known = known.select("id", F.col("delivery").alias("before"))
                changed = newest.join(known, "id", "left").where("before is null or delivery > before")
                newest_here = changed.select("id", "delivery", F.col("before").alias("replaced"))
            else:
                newest_here = newest
            current.write_delta(newest_here, batch_id, by_id)
        finally:
            newest.unpersist()
        totals.merge(engagement_changes(current.read_delta(batch_id)), batch_id, summed_engagement)

    return _run(_foreach(posts, on_batch, checkpoint_dir, "append"), trigger, wait)


def read_engagement_totals(spark, table_dir: str) -> DataFrame | None:
    """(created_day, time_zone, posts, retweets, favorites) of the pairs that hold a post."""
    table = KeyedTable(spark, f"{table_dir}/totals", ["created_day", "time_zone"]).read()
    return None if table is None else table.where("posts > 0")


def dedup_first_arrival(
    posts: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None, wait: bool = True
) -> StreamingQuery:
    """Pass on only the first arrival of each post id, as an append-only output.

    A streaming aggregate per id keeps, in Spark's checkpointed state store,
    the earliest delivery and the first and last micro-batch time it was seen
    in (``current_timestamp()`` is fixed per batch and restored on replay).
    In update mode every emitted id was touched by the current batch, so an id
    is new exactly when its first batch time equals its last; only those rows
    are passed on.  Each batch therefore costs only its own rows, and within a
    batch the earliest received_at wins (``dropDuplicates`` would keep an
    arbitrary row).  Output goes to ``batch_id=<id>`` folders written with
    overwrite, so a replayed batch replaces its own rows.
    """
    firsts = (
        posts.select("id", "received_at", "run_id", F.current_timestamp().alias("batch_time"))
        .groupBy("id")
        .agg(
            F.min(F.struct("received_at", "run_id")).alias("first"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_batch") == F.col("last_batch"))
        new.select("id", "first.received_at", "first.run_id").write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}"
        )

    return _run(_foreach(firsts, on_batch, checkpoint_dir, "update"), trigger, wait)


def last_post_per_interval_stream(
    posts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    interval: str = "1 second",
    delay: str = "10 minutes",
    trigger: dict | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """The last-created post per event-time interval, emitted once the watermark closes it.

    Rows arriving later than ``delay`` behind the newest creation time seen
    are dropped, as a live thinning would.
    """
    timed = posts.select(created_time("createdAt").alias("created_time"), "id", "received_at").where(
        F.col("created_time").isNotNull()
    )
    picked = (
        timed.withWatermark("created_time", delay)
        .groupBy(F.window("created_time", interval))
        .agg(F.max_by(F.struct("id", "received_at"), F.struct("created_time", "id", "received_at")).alias("last"))
        .select(F.col("window.start").alias("window_start"), "last.id", "last.received_at")
    )
    writer = (
        picked.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, trigger, wait)
