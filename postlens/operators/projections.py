"""Projections and filters over nested posts.

These work on batch and streaming DataFrames alike.  Filters are plain column
predicates, so Catalyst pushes what it can into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import first_hashtag, matches_alternatives, matches_keyword
from postlens.functions.time import day_prefix


def project_post_fields(posts: DataFrame) -> DataFrame:
    """Flatten posts into the columns the rankings use, one row per post row.

    No trimming, case change or normalisation; user fields are null when the
    user struct is null.
    """
    return posts.select(
        "id",
        "received_at",
        F.col("user.screenName").alias("screen_name"),
        F.col("user.lang").alias("user_lang"),
        F.col("user.timeZone").alias("time_zone"),
        F.col("user.favouritesCount").alias("favourites"),
        F.col("user.followersCount").alias("followers"),
        "text",
        day_prefix("createdAt").alias("day_prefix"),
        first_hashtag("hashtagEntities").alias("first_hashtag"),
    )


def filter_present(df: DataFrame, column: Column | str) -> DataFrame:
    """Keep rows where a (possibly nested) field or array element is not null."""
    c = F.col(column) if isinstance(column, str) else column
    return df.where(c.isNotNull())


def filter_nonempty_text(posts: DataFrame, text: str = "text") -> DataFrame:
    """Drop null and empty texts; whitespace-only text stays."""
    return posts.where(F.col(text).isNotNull() & (F.col(text) != ""))


def filter_keyword(posts: DataFrame, keyword: str, text: str = "text") -> DataFrame:
    """Keep posts whose text matches a typed keyword with comma-separated alternatives.

    The keyword is parsed once; a keyword without tokens raises ValueError.
    """
    from postlens.streaming.capture import validate_keyword

    alternatives = validate_keyword(posts.sparkSession, keyword)
    return posts.where(matches_keyword(text, alternatives))


def filter_alternatives(posts: DataFrame, alternatives: Column, text: str = "text") -> DataFrame:
    """Keep posts whose text matches parsed keyword alternatives held in a column."""
    return posts.where(matches_alternatives(text, alternatives))
