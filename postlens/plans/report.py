"""The five-ranking report: one read, one shared aggregate, one file per ranking.

All five rankings come from a single ``GROUPING SETS`` aggregate over a
projection of the archive: (lang), (zone, day prefix), (first hashtag) and
(author, zone, text), followed in the same plan by the per-(author, zone)
sums of the per-text peaks.  The archive is scanned once; every set is
partially aggregated before its shuffle.  The resulting group table holds no
texts, is checkpointed to the shared checkpoint folder, and the five top-k
branches read that checkpoint instead of the archive.

The stacked result holds at most 60 rows per report (per run for
``report_per_run``); it is checkpointed too before it is written, so writing
five folders never recomputes anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.records import ranking_line
from postlens.functions.text import first_hashtag
from postlens.functions.time import day_prefix
from postlens.operators.aggregates import top_k, top_k_per_group
from postlens.schema import POST_SCHEMA, RANKINGS, REPORT_COLUMNS
from postlens.sources import files
from postlens.sources.capture_files import malformed_lines, parsed_posts

_FOLDERS = {key: folder for key, folder, _, _ in RANKINGS}
_LINE_KEYS = {key: keys for key, _, keys, _ in RANKINGS}
_LIMITS = {key: limit for key, _, _, limit in RANKINGS}

_SET_COLUMNS = ["lang", "time_zone", "day_prefix", "hashtag", "screen_name", "text"]
_SETS = {
    "languages": ["lang"],
    "zone_days": ["time_zone", "day_prefix"],
    "first_hashtags": ["hashtag"],
    "user_texts": ["screen_name", "time_zone", "text"],
}


def _grouping_id(by: Sequence[str], members: Sequence[str]) -> int:
    cols = list(by) + _SET_COLUMNS
    n = len(cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in set(by) | set(members))


def ranking_groups(posts: DataFrame, by: Sequence[str] = (), once_per: str | None = None) -> DataFrame:
    """Every group the five rankings rank, in one small table without texts.

    One ``GROUPING SETS`` aggregate over a single scan produces counts per
    (lang), (zone, day prefix) and (first hashtag), and per-text peaks per
    (author, zone, text).  A second aggregate in the same plan sums the
    per-text peaks per (author, zone) and passes the other groups through, so
    the result no longer holds any text: its size is bounded by the number of
    authors, zones, days, languages and tags, not by the archive.
    Columns: ``*by``, gid, lang, time_zone, day_prefix, hashtag, screen_name,
    n (rows, or distinct texts for author groups), total_favourites,
    total_followers.  With ``once_per``, a column such as the post id, ``n`` counts its
    distinct values in place of rows.
    """
    by, each = list(by), [once_per] if once_per else []
    base = posts.select(
        *by,
        *each,
        F.col("user.lang").alias("lang"),
        F.col("user.timeZone").alias("time_zone"),
        day_prefix("createdAt").alias("day_prefix"),
        first_hashtag("hashtagEntities").alias("hashtag"),
        F.col("user.screenName").alias("screen_name"),
        "text",
        F.col("user.favouritesCount").alias("favourites"),
        F.col("user.followersCount").alias("followers"),
    )
    sets = [by + members + (each if name != "user_texts" else []) for name, members in _SETS.items()]
    # The counted column comes first, so that it only adds a leading bit to the grouping id.
    first = base.groupingSets(sets, *(each + by + _SET_COLUMNS)).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("favourites").alias("peak_favourites"),
        F.max("followers").alias("peak_followers"),
        F.grouping_id().bitwiseAND(F.lit((1 << len(by + _SET_COLUMNS)) - 1)).alias("gid"),
    )
    user_gid = _grouping_id(by, _SETS["user_texts"])
    kept = first.where((F.col("gid") != user_gid) | (F.col("text").isNotNull() & (F.col("text") != "")))
    is_user = F.col("gid") == user_gid
    return kept.groupBy(*by, "gid", "lang", "time_zone", "day_prefix", "hashtag", "screen_name").agg(
        F.sum(F.when(is_user | F.lit(bool(once_per)), F.lit(1)).otherwise(F.col("n"))).alias("n"),
        F.sum("peak_favourites").alias("total_favourites"),
        F.sum("peak_followers").alias("total_followers"),
    )


def rankings_from_groups(groups: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five rankings stacked as (``*by``, analysis, rank, label, detail, value)."""
    by = list(by)

    def of_set(name: str) -> DataFrame:
        return groups.where(F.col("gid") == _grouping_id(by, _SETS[name]))

    languages = of_set("languages").select(*by, "lang", F.col("n").alias("value"))
    zone_days = (
        of_set("zone_days")
        .where(F.col("time_zone").isNotNull())
        .select(*by, "time_zone", "day_prefix", F.col("n").alias("value"))
    )
    hashtags = (
        of_set("first_hashtags")
        .where(F.col("hashtag").isNotNull())
        .select(*by, "hashtag", F.col("n").alias("value"))
    )
    users = of_set("user_texts")

    def ranked(df: DataFrame, metric: str, keys: list[str], k: int) -> DataFrame:
        if by:
            return top_k_per_group(df, by, metric, keys, k)
        return top_k(df, metric, keys, k)

    def stacked(name: str, df: DataFrame, label: str, detail: Column, value: str) -> DataFrame:
        return df.select(
            *by,
            F.lit(name).alias("analysis"),
            F.col("rank").cast("int").alias("rank"),
            F.col(label).alias("label"),
            detail.cast("string").alias("detail"),
            F.col(value).cast("long").alias("value"),
        )

    parts = [
        stacked(
            "languages",
            ranked(languages, "value", ["lang"], _LIMITS["languages"]),
            "lang",
            F.lit(None),
            "value",
        ),
        stacked(
            "zone_days",
            ranked(zone_days, "value", ["time_zone", "day_prefix"], _LIMITS["zone_days"]),
            "time_zone",
            F.col("day_prefix"),
            "value",
        ),
        stacked(
            "users_by_favourites",
            ranked(
                users.select(*by, "screen_name", "time_zone", "total_favourites"),
                "total_favourites",
                ["screen_name", "time_zone"],
                _LIMITS["users_by_favourites"],
            ),
            "screen_name",
            F.col("time_zone"),
            "total_favourites",
        ),
        stacked(
            "users_by_followers",
            ranked(
                users.select(*by, "screen_name", "time_zone", "total_followers"),
                "total_followers",
                ["screen_name", "time_zone"],
                _LIMITS["users_by_followers"],
            ),
            "screen_name",
            F.col("time_zone"),
            "total_followers",
        ),
        stacked(
            "first_hashtags",
            ranked(hashtags, "value", ["hashtag"], _LIMITS["first_hashtags"]),
            "hashtag",
            F.lit(None),
            "value",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_rankings(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The five rankings stacked as (``*by``, analysis, rank, label, detail, value).

    With ``by`` (e.g. ``["run_id"]``) every ranking is computed separately per
    group, with the same filters, ties and limits.  The shared group table is
    checkpointed (one scan of the archive), and the five rankings read it.
    """
    return rankings_from_groups(ranking_groups(posts, by).checkpoint(eager=True), by)


def report_lines(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Result lines of a stacked report: (``*by``, folder, line_no, line).

    Each line is ``{"key":"value",...},`` with the ranking's keys in order;
    the influence rankings do not write their distinct-text count.
    """
    folder = F.create_map(*[x for k, f in _FOLDERS.items() for x in (F.lit(k), F.lit(f))])[
        F.col("analysis")
    ]
    label, detail, value = F.col("label"), F.col("detail"), F.col("value")
    line = (
        F.when(F.col("analysis") == "languages", ranking_line(_LINE_KEYS["languages"], [label, value]))
        .when(F.col("analysis") == "zone_days", ranking_line(_LINE_KEYS["zone_days"], [label, detail, value]))
        .when(
            F.col("analysis") == "first_hashtags",
            ranking_line(_LINE_KEYS["first_hashtags"], [label, value]),
        )
        .otherwise(ranking_line(_LINE_KEYS["users_by_favourites"], [label, detail, value]))
    )
    return report.select(*by, folder.alias("folder"), F.col("rank").alias("line_no"), line.alias("line"))


def write_report_folders(report: DataFrame, result_dir: str, fmt: str = "lines") -> None:
    """Write each ranking of a stacked (single) report as one file in its own folder.

    ``fmt="lines"`` writes the chart-page text layout (``Idiomas/part-...``);
    ``fmt="parquet"`` writes typed rows under the analysis name.  The five
    small writes are submitted together so they run as concurrent jobs.
    """
    result_dir = result_dir.rstrip("/")
    lines = report_lines(report) if fmt == "lines" else None

    def write_one(ranking: tuple) -> None:
        key, folder, _, _ = ranking
        if fmt == "lines":
            one = lines.where(F.col("folder") == folder).repartition(1).sortWithinPartitions("line_no")
            one.select("line").write.mode("errorifexists").text(f"{result_dir}/{folder}")
        else:
            one = report.where(F.col("analysis") == key).repartition(1).sortWithinPartitions("rank")
            one.write.mode("errorifexists").parquet(f"{result_dir}/{key}")

    with ThreadPoolExecutor(max_workers=len(RANKINGS)) as pool:
        list(pool.map(write_one, RANKINGS))


def write_ranking(ranking: DataFrame, keys: Sequence[str], columns: Sequence[str], path: str, order: str = "rank") -> None:
    """Write one ranking as a single text file of result lines, in ranking order.

    ``keys`` are the JSON keys of a line and ``columns`` the ranking columns
    that fill them, e.g. ``("idioma", "cantidad")`` and ``("lang", "post_count")``.
    Meant for rankings already cut to their top rows.
    """
    line = ranking_line(list(keys), [F.col(c) for c in columns])
    ranking.select(F.col(order).alias("_order"), line.alias("line")).repartition(1).sortWithinPartitions(
        "_order"
    ).select("line").write.mode("errorifexists").text(path)


def capture_then_report_run(spark, lines: DataFrame, keyword: str, run_dir: str) -> DataFrame:
    """Capture one keyword from a line stream until the source is drained, then report on it.

    The archive and checkpoint go to ``run_dir/archive`` and ``run_dir/checkpoint``
    and the five rankings to ``run_dir/results``; the run folder must be new,
    so no earlier capture or report is ever replaced.  Returns the stacked
    rankings.
    """
    from postlens.schema import FEED_POST_SCHEMA
    from postlens.streaming import capture

    run_dir = run_dir.rstrip("/")
    files.require_new_or_empty(spark, run_dir)
    capture.capture_run(spark, lines, keyword, f"{run_dir}/archive", f"{run_dir}/checkpoint")
    if files.exists(spark, f"{run_dir}/archive"):
        posts = spark.read.parquet(f"{run_dir}/archive")
    else:
        posts = spark.createDataFrame([], FEED_POST_SCHEMA)
    return analysis_report(posts, f"{run_dir}/results")


def write_run_report_folders(report: DataFrame, result_dir: str) -> None:
    """Write a per-run stacked report as ranking files, one folder per run and ranking.

    One job writes ``run_id=<run>/folder=<ranking>/`` with one file each.
    """
    lines = report_lines(report, by=["run_id"])
    (
        lines.repartition("run_id", "folder")
        .sortWithinPartitions("run_id", "folder", "line_no")
        .select("run_id", "folder", "line")
        .write.mode("errorifexists")
        .partitionBy("run_id", "folder")
        .text(result_dir)
    )


def analysis_report(posts: DataFrame, result_dir: str, fmt: str = "lines") -> DataFrame:
    """Compute the five rankings in one pass and write each to its own folder.

    The result folder must be new or empty.  Returns the stacked rankings
    (analysis, rank, label, detail, value), read from their checkpoint.
    """
    spark = posts.sparkSession
    files.require_new_or_empty(spark, result_dir)
    report = report_rankings(posts).checkpoint(eager=True)
    write_report_folders(report, result_dir, fmt)
    return report.select(*REPORT_COLUMNS)


def all_captures_report(posts: DataFrame, lines: DataFrame, work_dir: str) -> DataFrame:
    """Merge captures of both formats into one archive and rank all of it, each post once.

    ``work_dir`` gets the archive in the posts layout without exact repeats, the
    malformed lines with their position, and a folder per ranking.  Languages, zones
    and tags count distinct post ids, so a post that several captures hold counts once
    under each label.  Rows without an id are left out.
    """
    spark, work_dir = posts.sparkSession, work_dir.rstrip("/")
    files.require_new_or_empty(spark, work_dir)
    malformed_lines(lines).write.parquet(f"{work_dir}/malformed")
    parsed = parsed_posts(lines, keep=("run_id",)).withColumn("received_at", F.lit(None).cast("timestamp"))
    merged = posts.select(*POST_SCHEMA.names).unionByName(parsed.select(*POST_SCHEMA.names))
    merged.where(F.col("id").isNotNull()).distinct().write.parquet(f"{work_dir}/archive")
    archive = spark.read.schema(POST_SCHEMA).parquet(f"{work_dir}/archive")
    report = rankings_from_groups(ranking_groups(archive, once_per="id").checkpoint()).checkpoint()
    write_report_folders(report, f"{work_dir}/rankings")
    return report.select(*REPORT_COLUMNS)


def report_from_location(
    spark, input_path: str, result_dir: str, input_format: str = "parquet", fmt: str = "lines"
) -> DataFrame:
    """Read an archive from ``input_path`` and write its five rankings under ``result_dir``.

    ``input_format`` is ``parquet`` (the archive layout) or ``json`` (capture
    files of JSON lines, read with the declared schema; malformed lines are
    left out).
    """
    from postlens.schema import POST_SCHEMA
    from postlens.sources.capture_files import scan_posts_json

    if input_format == "json":
        posts = scan_posts_json(spark, input_path).where(F.col("_corrupt_record").isNull()).drop("_corrupt_record")
    else:
        posts = spark.read.schema(POST_SCHEMA).parquet(input_path)
    return analysis_report(posts, result_dir, fmt)


def report_per_run(posts: DataFrame, result_dir: str) -> DataFrame:
    """The five rankings of every capture run in one pass, written partitioned by run."""
    spark = posts.sparkSession
    files.require_new_or_empty(spark, result_dir)
    report = report_rankings(posts, by=["run_id"]).checkpoint(eager=True)
    report.repartition("run_id").write.partitionBy("run_id").parquet(result_dir)
    return report.select("run_id", *REPORT_COLUMNS)


def reports_per_capture(posts: DataFrame, result_dir: str) -> DataFrame:
    """The five rankings of each captured run in one pass, written to a new folder per run.

    ``posts`` holds the captured posts of all runs with their ``run_id``.
    Returns (run_id, analysis, rank, label, detail, value).
    """
    spark = posts.sparkSession
    files.require_new_or_empty(spark, result_dir)
    report = report_rankings(posts, by=["run_id"]).checkpoint(eager=True)
    write_run_report_folders(report, result_dir)
    return report.select("run_id", *REPORT_COLUMNS)


def write_ranking_files(posts: DataFrame, result_dir: str) -> DataFrame:
    """Write the five rankings as chart-page text files; return (folder, line_no, line)."""
    spark = posts.sparkSession
    files.require_new_or_empty(spark, result_dir)
    report = report_rankings(posts).checkpoint(eager=True)
    write_report_folders(report, result_dir, "lines")
    return report_lines(report).select("folder", F.col("line_no").cast("int"), "line")


# DuckDB reference SQL for the stacked report over a ``posts`` view.
ANALYSIS_REPORT_SQL = """
WITH p AS (SELECT p."user".lang AS lang, p."user".timeZone AS time_zone,
                  substring(p.createdAt, 1, 9) AS day_prefix, p.hashtagEntities[1].text AS hashtag,
                  p."user".screenName AS screen_name, p.text,
                  p."user".favouritesCount AS fav, p."user".followersCount AS fol FROM posts p),
lang AS (SELECT lang, count(*) AS v FROM p GROUP BY 1),
zone AS (SELECT time_zone, day_prefix, count(*) AS v FROM p WHERE time_zone IS NOT NULL GROUP BY 1, 2),
tag AS (SELECT hashtag, count(*) AS v FROM p WHERE hashtag IS NOT NULL GROUP BY 1),
peaks AS (SELECT screen_name, time_zone, text, max(fav) AS fav, max(fol) AS fol FROM p
          WHERE text IS NOT NULL AND text <> '' GROUP BY 1, 2, 3),
users AS (SELECT screen_name, time_zone, CAST(sum(fav) AS BIGINT) AS fav, CAST(sum(fol) AS BIGINT) AS fol
          FROM peaks GROUP BY 1, 2)
SELECT * FROM (
  SELECT 'languages' AS analysis, CAST(row_number() OVER (ORDER BY v DESC, lang NULLS LAST) AS INTEGER) AS rank,
         lang AS label, CAST(NULL AS VARCHAR) AS detail, v AS value FROM lang) WHERE rank <= 15
UNION ALL SELECT * FROM (
  SELECT 'zone_days' AS analysis, CAST(row_number() OVER (ORDER BY v DESC, time_zone NULLS LAST,
         day_prefix NULLS LAST) AS INTEGER) AS rank, time_zone, day_prefix, v FROM zone) WHERE rank <= 15
UNION ALL SELECT * FROM (
  SELECT 'users_by_favourites' AS analysis, CAST(row_number() OVER (ORDER BY fav DESC NULLS LAST,
         screen_name NULLS LAST, time_zone NULLS LAST) AS INTEGER) AS rank, screen_name, time_zone, fav FROM users) WHERE rank <= 10
UNION ALL SELECT * FROM (
  SELECT 'users_by_followers' AS analysis, CAST(row_number() OVER (ORDER BY fol DESC NULLS LAST,
         screen_name NULLS LAST, time_zone NULLS LAST) AS INTEGER) AS rank, screen_name, time_zone, fol FROM users) WHERE rank <= 10
UNION ALL SELECT * FROM (
  SELECT 'first_hashtags' AS analysis, CAST(row_number() OVER (ORDER BY v DESC, hashtag) AS INTEGER) AS rank,
         hashtag, NULL, v
  FROM tag) WHERE rank <= 10
"""
