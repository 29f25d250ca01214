"""Caller-supplied SQL over the cached archive.

The archive (or a projection of it) is cached once and registered under a
view name, so any number of questions reuse one scan.  Project to the needed
columns before caching where the questions are known: the cache then holds
only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class CachedPosts:
    """The archive cached under a view name, answering SQL until released."""

    def __init__(self, posts: DataFrame, view: str = "posts", columns: Sequence[str] | None = None):
        self.spark = posts.sparkSession
        self.view = view
        self.table = (posts.select(*columns) if columns else posts).cache()
        self.table.createOrReplaceTempView(view)

    def sql(self, query: str) -> DataFrame:
        return self.spark.sql(query)

    def release(self) -> None:
        self.spark.catalog.dropTempView(self.view)
        self.table.unpersist()


def sql_over_cached_posts(
    posts: DataFrame, query: str, view: str = "posts", columns: Sequence[str] | None = None
) -> DataFrame:
    """Cache ``columns`` of the archive (default: all) as ``view``, answer one SQL query over them and release the cache.

    The answer is kept in the session's checkpoint folder.
    """
    cached = CachedPosts(posts, view, columns)
    try:
        return cached.sql(query).checkpoint()
    finally:
        cached.release()


# A default question: posts and distinct authors per author language.
LANGUAGE_AUTHORS_SQL = """
SELECT user.lang AS lang, count(*) AS posts, count(DISTINCT user.id) AS authors
FROM posts GROUP BY user.lang
"""
LANGUAGE_AUTHORS_COLUMNS = ("user",)
