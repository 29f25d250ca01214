"""Entry points: one job per analysis, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the archived tables as
``<name>.parquet`` (posts, capture_lines, capture_runs, report_lines,
post_labels).  Jobs that write result folders write them under a new folder in
the cluster's shared checkpoint folder (see ``postlens.session``) and return
the result as a DataFrame.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import (
    approx,
    automation,
    communities,
    coordination,
    deliveries,
    graphs,
    hashtags,
    keyword_talk,
    keywords,
    learning,
    projections,
    pseudonyms,
    quality,
    rankings,
    similarity,
    themes,
    timeline,
)
from postlens.plans import archive, report, runs, series, sql
from postlens.schema import POST_SCHEMA
from postlens.session import new_work_dir
from postlens.streaming import capture, live
from postlens.streaming.keyed_table import KeyedTable
from postlens.sources import capture_files, files
from postlens.sources.tables import (
    read_capture_lines,
    read_capture_runs,
    read_post_labels,
    read_posts,
    read_report_lines,
    stream_location,
)


# Rankings and full counts ----------------------------------------------------


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 author languages by posts."""
    return rankings.top_languages(read_posts(spark, data_dir))


def top_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 (time zone, creation-text day prefix) pairs by posts."""
    return rankings.top_zone_days(read_posts(spark, data_dir))


def top_users_by_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 (author, zone) pairs by favourites counter summed per distinct text."""
    return rankings.top_users_by_favourites(read_posts(spark, data_dir))


def top_users_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 (author, zone) pairs by follower counter summed per distinct text."""
    return rankings.top_users_by_followers(read_posts(spark, data_dir))


def top_users_by_retweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 (author, zone) pairs by retweet count summed per distinct text."""
    return rankings.top_users_by_retweets(read_posts(spark, data_dir))


def top_first_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hashtags by posts they open."""
    return rankings.top_first_hashtags(read_posts(spark, data_dir))


def top_post_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 post languages by posts."""
    return rankings.top_post_languages(read_posts(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author language, every language."""
    return rankings.language_counts(read_posts(spark, data_dir))


def zone_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per time zone and day prefix, every pair."""
    return rankings.zone_day_counts(read_posts(spark, data_dir))


def user_text_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest author counters per (author, zone, exact text)."""
    return rankings.user_text_peaks(read_posts(spark, data_dir))


def user_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed per-text peaks per (author, zone), every pair."""
    return rankings.user_zone_totals(read_posts(spark, data_dir))


def client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per publishing client."""
    return rankings.client_counts(read_posts(spark, data_dir))


def top_mentioned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 mentioned screen names by posts."""
    return rankings.top_mentioned_users(read_posts(spark, data_dir))


def top_linked_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 linked web hosts by posts."""
    return rankings.top_linked_domains(read_posts(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent case-folded words across all post texts."""
    return rankings.top_terms(read_posts(spark, data_dir))


def top_terms_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words of each capture run."""
    return rankings.top_terms_per_run(read_posts(spark, data_dir))


def author_reach_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and summed latest follower counters per time zone and day."""
    return timeline.author_reach_by_zone(read_posts(spark, data_dir))


def project_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat ranking columns of every post row."""
    return projections.project_post_fields(read_posts(spark, data_dir))


# Reports -------------------------------------------------------------------------


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rankings, stacked, each written to its own folder."""
    return report.analysis_report(read_posts(spark, data_dir), new_work_dir(spark, "analysis_report"))


def write_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rankings written as chart-page text files; returns the lines."""
    return report.write_ranking_files(read_posts(spark, data_dir), new_work_dir(spark, "ranking_files"))


def report_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rankings of every capture run, written partitioned by run."""
    return report.report_per_run(read_posts(spark, data_dir), new_work_dir(spark, "report_per_run"))


def analysis_report_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rankings over every well-formed post of the raw capture lines.

    Malformed lines are set aside, with their position, next to the rankings.
    """
    work = new_work_dir(spark, "report_from_lines")
    lines = read_capture_lines(spark, data_dir)
    capture_files.malformed_lines(lines).write.parquet(f"{work}/malformed")
    return report.analysis_report(capture_files.parsed_posts(lines), f"{work}/rankings")


def all_captures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rankings over all captures of both formats, merged into one archive, each post counted once."""
    work = new_work_dir(spark, "all_captures")
    return report.all_captures_report(read_posts(spark, data_dir), read_capture_lines(spark, data_dir), work)


# Hashtags -----------------------------------------------------------------------


def all_hashtags_casefolded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and occurrences per case-folded tag."""
    return hashtags.all_hashtags_casefolded(read_posts(spark, data_dir))


def hashtag_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (creation day, case-folded tag)."""
    return hashtags.hashtag_daily_trend(read_posts(spark, data_dir))


def hashtag_cooccurrence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per pair of different case-folded tags seen together."""
    return hashtags.hashtag_cooccurrence_pairs(read_posts(spark, data_dir))


def hashtag_spread_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each time zone picked up each tag, and how long after the first one."""
    return hashtags.hashtag_spread_by_zone(read_posts(spark, data_dir))


# Time ------------------------------------------------------------------------------


def hourly_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct authors per creation hour."""
    return timeline.hourly_post_counts(read_posts(spark, data_dir))


def zone_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (time zone, creation day)."""
    return timeline.zone_activity_by_day(read_posts(spark, data_dir))


def zone_day_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest creation hour of each time zone and day, with its share of the day."""
    return timeline.zone_day_peaks(read_posts(spark, data_dir))


def last_post_per_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-created post of every second."""
    return timeline.last_post_per_interval(read_posts(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, rows arriving over an hour after creation and the worst delay."""
    return timeline.late_arrival_report(read_posts(spark, data_dir))


def user_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author sessions separated by 30 minutes of silence."""
    return timeline.user_activity_sessions(read_posts(spark, data_dir))


# Deliveries and authors --------------------------------------------------------------


def latest_delivery_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per post id, written as a table keyed by id."""
    return archive.write_latest_deliveries(read_posts(spark, data_dir), new_work_dir(spark, "latest_delivery"))


def capture_backfill_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that captured ones answer or retweet but that no capture of either format holds."""
    columns = ("id", "inReplyToStatusId", "retweetedStatus")
    parsed = capture_files.parsed_posts(read_capture_lines(spark, data_dir))
    return deliveries.capture_backfill_list(read_posts(spark, data_dir).select(*columns).unionByName(parsed.select(*columns)))


def user_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current profile per author, written as a table keyed by user id."""
    table = KeyedTable(spark, new_work_dir(spark, "user_profiles"), ["user_id"])
    deliveries.upsert_profiles(table, deliveries.user_latest_profile(read_posts(spark, data_dir)), version=0)
    return table.read()


def screen_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors whose screen name changed, with first and last names."""
    return deliveries.screen_name_changes(read_posts(spark, data_dir))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower counter at first and last sighting per author."""
    return deliveries.follower_growth(read_posts(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retweeted original: retweets, retweeters and whether it was captured."""
    return deliveries.retweet_cascades(read_posts(spark, data_dir))


def retweet_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retweets of each captured original within an hour, a day and a week."""
    return deliveries.retweet_velocity(read_posts(spark, data_dir))


def repeated_texts_across_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted by at least five distinct authors."""
    return deliveries.repeated_texts_across_users(read_posts(spark, data_dir))


def author_automation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How machine-like each author posts: repetition, active hours and the median gap between posts."""
    return automation.author_automation_signals(read_posts(spark, data_dir))


# Archive rewrites and checks ------------------------------------------------------------


def archive_by_creation_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive rewritten partitioned by creation day; rows per partition."""
    return archive.archive_by_creation_day(read_posts(spark, data_dir), new_work_dir(spark, "by_day"))


def archive_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON capture runs converted to the Parquet archive layout."""
    work = new_work_dir(spark, "json_archive")
    return archive.archive_json_to_parquet(
        read_capture_lines(spark, data_dir), read_capture_runs(spark, data_dir), f"{work}/archive", f"{work}/malformed"
    )


def encode_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post as one JSON line, written as a JSON-lines folder."""
    return archive.write_posts_json(read_posts(spark, data_dir), new_work_dir(spark, "posts_json"))


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing posts with the first rule they break; clean and quarantine tables written."""
    return quality.quarantined(read_posts(spark, data_dir), new_work_dir(spark, "validated"))


# Capture lines and runs ------------------------------------------------------------------


def load_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed capture lines with malformed ones flagged at their position."""
    return capture_files.load_capture_lines(read_capture_lines(spark, data_dir))


def parse_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's keyword as alternatives of tokens, and whether it is valid."""
    return runs.parse_keywords(read_capture_runs(spark, data_dir))


def capture_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: stored rows, distinct posts and authors, blank and malformed lines."""
    return runs.capture_run_summary(
        read_capture_runs(spark, data_dir), read_posts(spark, data_dir), read_capture_lines(spark, data_dir)
    )


def keyword_match_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Parquet run, how many stored posts match its own keyword."""
    return runs.keyword_match_per_run(read_capture_runs(spark, data_dir), read_posts(spark, data_dir))


def keyword_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per captured keyword and day, the posts and authors that mention it and its share of the day's posts."""
    return keywords.keyword_share_of_voice(read_posts(spark, data_dir), read_capture_runs(spark, data_dir))


def keyword_filter_posts(spark: SparkSession, data_dir: str, keyword: str = "Apple pie, año") -> DataFrame:
    """Posts whose text matches a typed keyword (default ``Apple pie, año``)."""
    posts = read_posts(spark, data_dir)
    return projections.filter_keyword(posts, keyword).select("id", "received_at", "text")


def sql_over_cached_posts(spark: SparkSession, data_dir: str, query: str = sql.LANGUAGE_AUTHORS_SQL) -> DataFrame:
    """The archive cached as view ``posts``, answering SQL (default: authors per language, which caches authors only)."""
    columns = sql.LANGUAGE_AUTHORS_COLUMNS if query == sql.LANGUAGE_AUTHORS_SQL else None
    return sql.sql_over_cached_posts(read_posts(spark, data_dir), query, columns=columns)


# Result files -----------------------------------------------------------------------------


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series parsed from earlier ranking files; unparseable lines set aside."""
    lines = read_report_lines(spark, data_dir)
    rejected = series.rejected_report_lines(lines)
    rejected.write.parquet(new_work_dir(spark, "rejected_report_lines"))
    return series.report_chart_series(lines)


def scale_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart series with each number as a share of its series' leader."""
    return series.scale_to_leader(series.report_chart_series(read_report_lines(spark, data_dir)))


def ranking_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ranking and label: reports, best rank and largest number."""
    return series.ranking_label_history(series.report_chart_series(read_report_lines(spark, data_dir)))


# Approximate aggregates ---------------------------------------------------------------------


def approx_distinct_users_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per author language."""
    return approx.approx_distinct_users_per_language(read_posts(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate follower-counter quantiles per author language."""
    return approx.approx_follower_quantiles(read_posts(spark, data_dir))


def approx_hashtag_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags making up at least 1 % of all tag occurrences, with approximate counts."""
    return approx.approx_hashtag_heavy_hitters(read_posts(spark, data_dir))


# Graphs and similarity --------------------------------------------------------------------


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of authors on the who-mentions-whom graph."""
    return graphs.mention_pagerank(read_posts(spark, data_dir))


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of case-folded tags linked by sharing a post."""
    return graphs.hashtag_components(read_posts(spark, data_dir))


def reply_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first post of every captured post's reply chain."""
    return graphs.reply_chain_roots(read_posts(spark, data_dir))


def reply_thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies, repliers and depth of every captured conversation with replies."""
    return graphs.reply_thread_sizes(read_posts(spark, data_dir))


def mention_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author pairs who mention each other, with posts each way."""
    return graphs.mention_reciprocity(read_posts(spark, data_dir))


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The circles of authors who mainly mention and retweet each other."""
    return communities.author_communities(read_posts(spark, data_dir))


def hashtag_hourly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a hashtag jumps to three times its trailing daily level."""
    return hashtags.hashtag_hourly_bursts(read_posts(spark, data_dir))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that are near copies of each other by word similarity."""
    return similarity.near_duplicate_texts(read_posts(spark, data_dir))


def keyword_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most shared posts of every captured keyword and day."""
    return keyword_talk.keyword_digest(read_posts(spark, data_dir), read_capture_runs(spark, data_dir))


def keyword_opinion_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors per captured keyword whose posts about it most others answer or retweet."""
    return keyword_talk.keyword_opinion_leaders(read_posts(spark, data_dir), read_capture_runs(spark, data_dir))


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words most typical of posts that mention each captured keyword."""
    return keyword_talk.keyword_suggestions(read_posts(spark, data_dir), read_capture_runs(spark, data_dir))


def coordinated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of authors who repeatedly share the same things within a minute."""
    return coordination.coordinated_authors(read_posts(spark, data_dir))


def pseudonymised_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the archive with a lasting pseudonym for each account, texts included.

    The session's ``spark.postlens.pseudonym.secret`` keeps pseudonyms the same from run to
    run; without it each run draws its own.
    """
    secret = spark.conf.get("spark.postlens.pseudonym.secret", None) or secrets.token_hex(32)
    work = new_work_dir(spark, "pseudonymised")
    posts = pseudonyms.pseudonymised_archive(read_posts(spark, data_dir), secret.encode(), f"{work}/archive", f"{work}/accounts")
    mentions = F.transform("userMentionEntities", lambda m: m["screenName"]).alias("mentions")
    return posts.select("id", "received_at", F.col("user.screenName").alias("author"), mentions, "text")


# Models -----------------------------------------------------------------------------------


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted topics of held-out labelled posts; all predictions written as a table."""
    return learning.topic_classifier(
        read_posts(spark, data_dir), read_post_labels(spark, data_dir), new_work_dir(spark, "topics")
    )


def post_language_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages of held-out posts; unknown-language posts predicted and written."""
    return learning.post_language_identifier(read_posts(spark, data_dir), new_work_dir(spark, "languages"))


def capture_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The theme of every post, found without labels, with the words that stand for it."""
    return themes.capture_themes(read_posts(spark, data_dir))


def user_kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors clustered by their follower, favourite and post counters."""
    return learning.user_kmeans_clusters(read_posts(spark, data_dir))


# Streams over the archive ---------------------------------------------------------------
#
# The posts table is read as a file stream: in a deployment the same readers
# pick up new archive files as captures write them.


# Files per micro-batch when an archive is replayed as a stream.
REPLAY_FILES_PER_BATCH = 8


def _post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = stream_location(spark, data_dir, "posts")
    return capture.stream_posts(spark, folder, max_files_per_trigger=REPLAY_FILES_PER_BATCH, glob=glob)


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, glob = stream_location(spark, data_dir, "capture_lines")
    return capture.stream_line_table(spark, folder, max_files_per_trigger=REPLAY_FILES_PER_BATCH, glob=glob)


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: str) -> DataFrame:
    """A stream result, or an empty table of the same shape when the stream saw no rows."""
    return df if df is not None else spark.createDataFrame([], schema)


def live_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running posts per author language, kept by a checkpointed stream."""
    work = new_work_dir(spark, "live_languages")
    live.live_language_counts(_post_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    return _or_empty(spark, KeyedTable(spark, f"{work}/table", ["lang"]).read(), "lang string, post_count bigint")


def live_first_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running posts per first hashtag, kept by a checkpointed stream."""
    work = new_work_dir(spark, "live_hashtags")
    live.live_first_hashtag_counts(_post_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    return _or_empty(spark, live.read_counts(spark, f"{work}/table", ["hashtag"]), "hashtag string, post_count bigint")


def windowed_first_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per first hashtag per event-time hour, kept by a checkpointed stream."""
    work = new_work_dir(spark, "hourly_hashtags")
    live.windowed_first_hashtag_counts(_post_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    table = live.read_counts(spark, f"{work}/table", ["window_start", "hashtag"])
    return _or_empty(spark, table, "window_start timestamp, hashtag string, post_count bigint")


def sliding_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author language in one-hour windows sliding every 15 minutes."""
    work = new_work_dir(spark, "sliding_languages")
    live.sliding_language_counts(_post_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    table = live.read_counts(spark, f"{work}/table", ["window_start", "lang"])
    return _or_empty(spark, table, "window_start timestamp, lang string, post_count bigint")


def live_user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author/zone influence totals from per-text peaks maintained by a stream."""
    work = new_work_dir(spark, "live_influence")
    live.live_user_influence(_post_stream(spark, data_dir), f"{work}/peaks", f"{work}/checkpoint")
    peaks = _or_empty(
        spark,
        live.read_peaks(spark, f"{work}/peaks"),
        "screen_name string, time_zone string, text string, peak_favourites bigint, peak_followers bigint",
    )
    return live.user_influence_totals(peaks)


def live_engagement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, retweets and favourites per creation day and zone, corrected as posts are delivered again."""
    work = new_work_dir(spark, "live_engagement")
    live.live_engagement_totals(_post_stream(spark, data_dir), f"{work}/tables", f"{work}/checkpoint")
    schema = "created_day date, time_zone string, posts bigint, retweets bigint, favorites bigint"
    return _or_empty(spark, live.read_engagement_totals(spark, f"{work}/tables"), schema)


def upsert_posts_by_id_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table keyed by post id, merged from the archive stream batch by batch."""
    work = new_work_dir(spark, "posts_by_id")
    live.upsert_posts_by_id(_post_stream(spark, data_dir), f"{work}/table", f"{work}/checkpoint")
    table = live.read_posts_by_id(spark, f"{work}/table")
    return _or_empty(spark, table, "id bigint, received_at timestamp, retweetCount bigint, favoriteCount bigint")


def stream_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each post id from the archive stream."""
    work = new_work_dir(spark, "first_arrivals")
    live.dedup_first_arrival(_post_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    if not files.exists(spark, f"{work}/out"):
        return spark.createDataFrame([], "id bigint, received_at timestamp, run_id bigint")
    return spark.read.parquet(f"{work}/out").select("id", "received_at", "run_id")


def last_post_per_interval_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last post per second of event time, closed by watermark; late rows dropped."""
    work = new_work_dir(spark, "thinned")
    live.last_post_per_interval_stream(_post_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# Captures ----------------------------------------------------------------------------------

def _capture_json_runs(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Capture every JSON run with a valid keyword; the archived posts with their run."""
    runs = read_capture_runs(spark, data_dir).where(F.col("archive_format") == "json")
    queries = capture.capture_line_runs(
        _line_stream(spark, data_dir), runs, f"{work}/archive", f"{work}/checkpoints", f"{work}/malformed"
    )
    for query in queries:
        query.awaitTermination()
    return spark.read.schema(capture.ARCHIVE_SCHEMA).parquet(f"{work}/archive")


def capture_keyword_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the JSON capture runs as a stream into a checkpointed keyword archive per run."""
    archive = _capture_json_runs(spark, data_dir, new_work_dir(spark, "captures"))
    return archive.select("run_id", "id", "createdAt", "text", F.col("user.screenName").alias("screen_name"))


def capture_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture each JSON run, stop, and report the five rankings on exactly that capture.

    The reports of all runs come from one pass over their archives and land in a
    new folder per run.
    """
    work = new_work_dir(spark, "capture_reports")
    return report.reports_per_capture(_capture_json_runs(spark, data_dir, work), f"{work}/reports")


def shared_feed_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every capture run from one stream of posts; what each run stored.

    Runs whose keyword has no letters or digits are listed in a folder of their own.
    """
    work, runs = new_work_dir(spark, "shared_feed"), read_capture_runs(spark, data_dir)
    capture.rejected_runs(runs).write.parquet(f"{work}/rejected_runs")
    capture.capture_shared_feed(_post_stream(spark, data_dir), runs, f"{work}/archive", f"{work}/checkpoint").awaitTermination()
    return spark.read.schema(POST_SCHEMA).parquet(f"{work}/archive").select("run_id", "id", "received_at", "text")


def microbatch_capture_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch and run: posts received and archived, distinct posts, arrival span."""
    work = new_work_dir(spark, "capture_stats")
    query = capture.archive_with_stats(
        _post_stream(spark, data_dir), f"{work}/archive", f"{work}/stats", f"{work}/checkpoint", interval=None
    )
    query.awaitTermination()
    stats = spark.read.parquet(f"{work}/stats")
    return stats.select(
        "batch_id", "run_id", "received", "archived", "distinct_posts", "first_received_at", "last_received_at", "written_at"
    )
