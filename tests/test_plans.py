"""Reports, result files, archive rewrites, run summaries, models and plan shapes."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.operators import rankings
from postlens.plans import archive, report, series, sql
from postlens.schema import POST_SCHEMA
from postlens.sources.tables import  read_posts, read_report_lines


def test_written_report_reads_back_as_the_same_series(spark, edge_posts, scratch):
    out = f"{scratch}/report"
    stacked = report.analysis_report(edge_posts, out).collect()
    assert sorted(os.listdir(out)) == ["Hashtags", "Idiomas", "InfluenciaFavoritos", "InfluenciaSeguidores", "Lugares"]
    for folder in os.listdir(out):
        assert len([f for f in os.listdir(f"{out}/{folder}") if f.startswith("part-")]) == 1
    lines = spark.read.text([f"{out}/{f}" for f in os.listdir(out)]).select(
        F.lit(1).cast("long").alias("report_id"),
        F.regexp_extract(F.input_file_name(), r"/([A-Za-z]+)/part-", 1).alias("ranking"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    got = {(r["ranking"], r["rank"]): (r["label"], r["number"]) for r in series.report_chart_series(lines).collect()}
    folder = {"languages": "Idiomas", "zone_days": "Lugares", "users_by_favourites": "InfluenciaFavoritos",
              "users_by_followers": "InfluenciaSeguidores", "first_hashtags": "Hashtags"}
    want = {(folder[r["analysis"]], r["rank"]): (r["label"] if r["label"] is not None else "null", r["value"] or 0) for r in stacked}
    assert got == want
    with pytest.raises(FileExistsError):
        report.analysis_report(edge_posts, out)


def test_share_of_leader(spark, edge_posts):
    a3 = rankings.top_users_by_favourites(edge_posts).select(
        F.lit(1).cast("long").alias("report_id"), F.lit("A3").alias("ranking"), "rank",
        F.col("screen_name").alias("label"), F.coalesce("total_favourites", F.lit(0)).alias("number"),
    )
    got = [(r["rank"], r["label"], r["number"], round(r["share_of_leader"], 2)) for r in series.scale_to_leader(a3).orderBy("rank").collect()]
    assert got == [(1, "ana", 25, 1.0), (2, "ana", 14, 0.56), (3, "cy", 7, 0.28), (4, "ed", 0, 0.0)]


def test_report_lines_series_and_history(spark, sf001):
    lines = read_report_lines(spark, sf001)
    s = series.report_chart_series(lines)
    kept = s.count()
    rejected = series.rejected_report_lines(lines).count()
    blank = lines.where(F.col("line").rlike(r"^[ \t\r]*$")).count()
    assert kept + rejected + blank == lines.count()
    ranks = s.groupBy("report_id", "ranking").agg(F.max("rank").alias("m"), F.count("*").alias("n")).collect()
    assert all(r["m"] == r["n"] for r in ranks)
    hist = series.ranking_label_history(s).collect()
    assert sum(1 for _ in hist) == s.select("ranking", "label").distinct().count()


def test_report_per_run_equals_filtered_reports(spark, sf001, scratch):
    posts = read_posts(spark, sf001)
    per_run = report.report_per_run(posts, f"{scratch}/runs").collect()
    run_ids = sorted({r["run_id"] for r in per_run})
    for run_id in run_ids:
        single = report.report_rankings(posts.where(F.col("run_id") == run_id)).collect()
        assert sorted(tuple(r) for r in single) == sorted(tuple(r)[1:] for r in per_run if r["run_id"] == run_id)
    assert sorted(d for d in os.listdir(f"{scratch}/runs") if d.startswith("run_id=")) == [f"run_id={r}" for r in run_ids]


def test_json_lines_round_trip_exactly(spark, odd, scratch):
    posts = read_posts(spark, odd)
    back = archive.write_posts_json(posts, f"{scratch}/json")
    assert back.count() == posts.count()
    assert all("\n" not in r["value"] for r in back.select("value").collect())
    reparsed = spark.read.text(f"{scratch}/json").select(
        F.from_json("value", POST_SCHEMA, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("p")
    ).select("p.*")
    assert reparsed.exceptAll(posts).count() == 0 and posts.exceptAll(reparsed).count() == 0


@pytest.mark.parametrize("buckets", [None, 3])
def test_latest_deliveries_read_back_one_row_per_post(edge_posts, scratch, buckets):
    early = edge_posts.withColumn("received_at", F.lit("2016-02-01 00:00:00").cast("timestamp"))
    late = early.withColumns({"received_at": F.col("received_at") + F.expr("interval 1 day"), "retweetCount": F.lit(5)})
    late = late.select(*[F.col(f.name).cast(f.dataType) for f in early.schema.fields])
    got = archive.write_latest_deliveries(early.unionByName(late), f"{scratch}/latest", buckets).collect()
    assert sorted((r["id"], r["retweetCount"], r["deliveries"]) for r in got) == [(i, 5, 2) for i in range(1, 9)]


def test_archive_by_day_keeps_every_row(spark, odd, scratch):
    posts = read_posts(spark, odd)
    got = archive.archive_by_creation_day(posts, f"{scratch}/days").collect()
    assert sum(r["rows"] for r in got) == posts.count()
    assert any(r["created_day"] is None for r in got)


def test_cached_sql(spark, edge_posts):
    cached = sql.CachedPosts(edge_posts, view="edge_posts")
    try:
        got = {r["lang"]: r["posts"] for r in cached.sql("SELECT user.lang AS lang, count(*) AS posts FROM edge_posts GROUP BY 1").collect()}
        assert got == {"es": 4, "en": 2, "fr": 1, None: 1}
    finally:
        cached.release()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_plan_shape(spark, sf001):
    posts = read_posts(spark, sf001)
    for df in [rankings.top_languages(posts), rankings.top_users_by_followers(posts), rankings.top_first_hashtags(posts)]:
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    groups = report.ranking_groups(posts)
    plan = _plan(groups)
    assert plan.count("FileScan parquet") == 1
    assert "followersCount" in plan and "retweetCount" not in plan


def test_ranking_folders_read_back(spark, edge_posts, scratch):
    out = f"{scratch}/rep"
    report.analysis_report(edge_posts, out)
    lines = series.read_ranking_files(spark, out).withColumn("report_id", F.lit(1).cast("long"))
    got = {(r["ranking"], r["rank"]): (r["label"], r["number"]) for r in series.report_chart_series(lines).collect()}
    assert got[("Idiomas", 1)] == ("es", 4)
    assert got[("InfluenciaSeguidores", 1)] == ("cy", 500)
    assert got[("InfluenciaFavoritos", 4)] == ("ed", 0)
    assert got[("Lugares", 4)] == ("Quito", 1)
    assert len(got) == 4 + 4 + 4 + 4 + 3


def test_ranking_series_of_a_dataframe(spark, edge_posts):
    s = series.ranking_series(rankings.top_zone_days(edge_posts), "time_zone", "post_count")
    assert [(r["rank"], r["label"], r["value"]) for r in s.orderBy("rank").collect()] == [
        (1, "Madrid", 3), (2, "London", 2), (3, "Quito", 1), (4, "Quito", 1)]


def test_report_from_json_capture_files(spark, scratch):
    # Made-up capture file in the feed's JSON layout, with a cut-off last line.
    folder = f"{scratch}/capture"
    os.makedirs(folder)
    with open(f"{folder}/index.txt", "w", encoding="utf-8") as fh:
        fh.write('{"id":1,"text":"a #x","user":{"screenName":"ana","lang":"es","timeZone":"Madrid","followersCount":3},'
                 '"hashtagEntities":[{"text":"x"}],"createdAt":"Jan 5, 2016 9:00:00 AM"}\n')
        fh.write('{"id":2,"text":"b","user":{"screenName":"bo","lang":"en"}}\n{"id":3,"te')
    got = report.report_from_location(spark, folder, f"{scratch}/out", input_format="json").collect()
    langs = {(r["label"], r["value"]) for r in got if r["analysis"] == "languages"}
    assert langs == {("es", 1), ("en", 1)}
    assert sorted(os.listdir(f"{scratch}/out")) == ["Hashtags", "Idiomas", "InfluenciaFavoritos", "InfluenciaSeguidores", "Lugares"]


def test_write_single_ranking(spark, edge_posts, scratch):
    report.write_ranking(rankings.top_languages(edge_posts), ["idioma", "cantidad"], ["lang", "post_count"], f"{scratch}/Idiomas")
    lines = [r["value"] for r in spark.read.text(f"{scratch}/Idiomas").collect()]
    assert lines == ['{"idioma":"es","cantidad":"4"},', '{"idioma":"en","cantidad":"2"},',
                     '{"idioma":"fr","cantidad":"1"},', '{"idioma":"null","cantidad":"1"},']


def test_command_line_report(spark, sf001, scratch):
    from postlens import cli

    cli.main(["report", f"{sf001}/posts.parquet", f"{scratch}/cli"])
    assert sorted(os.listdir(f"{scratch}/cli")) == ["Hashtags", "Idiomas", "InfluenciaFavoritos", "InfluenciaSeguidores", "Lugares"]


def test_per_run_top_k_limits_before_shuffle(spark, sf001):
    groups = report.ranking_groups(read_posts(spark, sf001), by=["run_id"]).checkpoint()
    plan = _plan(report.rankings_from_groups(groups, by=["run_id"]))
    assert plan.count("WindowGroupLimit") >= 2
