"""Pairs of accounts that repeatedly share the same things within a minute: a sign of one hand behind both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import casefolded_tags
from postlens.functions.time import created_time
from postlens.session import stored

# Pairs of posts with a common item that a task takes, on average.
ECHOES = 1_000_000


def shared_items(posts: DataFrame) -> DataFrame:
    """(user_id, id, t, item): the retweeted posts, links and tags of every post with an author and a creation time."""

    def named(kind: str, values):
        return F.transform(values, lambda v: F.concat(F.lit(kind), v.cast("string")))

    links = F.transform("urlEntities", lambda u: u["expandedURL"])
    items = [named("retweet ", F.array("retweetedStatus.id")), named("link ", links), named("tag ", casefolded_tags())]
    none = F.array().cast("array<string>")
    return posts.select(
        F.col("user.id").alias("user_id"),
        "id",
        F.unix_seconds(created_time("createdAt")).alias("t"),
        F.explode_outer(F.array_distinct(F.concat(*[F.coalesce(i, none) for i in items]))).alias("item"),
    ).where("user_id is not null and t is not null")


def echo_tasks(slotted: DataFrame) -> int:
    """How many tasks the echoes of posts in (item, slot) groups need."""
    sizes = slotted.groupBy("item", "slot").agg(F.count(F.lit(1)).cast("double").alias("n"))
    # A post meets those of three slots, and of two authors only one looks for the other.
    return 1 + int((sizes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0) * 1.5 / ECHOES)


def coordinated_authors(posts: DataFrame, seconds: int = 60, least: int = 2) -> DataFrame:
    """(user_a, user_b, echoes_a, echoes_b, share) of pairs of authors who echo each other.

    A post echoes another author's if both share an item and were created at most
    ``seconds`` apart.  Each author of a pair has at least ``least`` such posts;
    ``share`` relates them to all posts of both.

    Posts meet by item and time slot, so a tag that everybody uses is spread over
    as many keys as the time that it was used for.  Busy minutes have many more pairs of posts than
    posts, so pairs are counted first and dealt over as many tasks as they need.  Authors with fewer than ``least`` posts
    can't be in a pair and are left out first; most accounts post that little.
    """
    items = stored(shared_items(posts).distinct(), "shared-items")
    totals = items.groupBy("user_id").agg(
        F.countDistinct("id").alias("posts"), F.countDistinct(F.when(F.col("item").isNotNull(), F.col("id"))).alias("with_items")
    )
    active = totals.where(F.col("with_items") >= least).select("user_id")
    slotted = items.where("item is not null").join(active, "user_id").withColumn("slot", F.floor(F.col("t") / seconds))
    tasks = echo_tasks(slotted)
    left = slotted.select("item", "slot", F.col("user_id").alias("user_a"), F.col("id").alias("id_a"), F.col("t").alias("t_a"))
    right = slotted.select(
        "item",
        F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"),
        F.col("user_id").alias("user_b"),
        F.col("id").alias("id_b"),
        F.col("t").alias("t_b"),
    )
    left, right = (side.repartition(tasks, "item", "slot") for side in (left, right))
    echoes = left.join(right, ["item", "slot"]).where((F.col("user_a") < F.col("user_b")) & (F.abs(F.col("t_a") - F.col("t_b")) <= seconds))
    # Both authors' posts in one column: counted so, pairs stay in the tasks that they were dealt to.
    sides = F.array(F.struct(F.lit(True).alias("of_a"), F.col("id_a").alias("id")), F.struct(F.lit(False).alias("of_a"), F.col("id_b").alias("id")))
    pairs = (
        echoes.select("user_a", "user_b", "id_a", "id_b")
        .repartition(tasks, "user_a", "user_b")
        .select("user_a", "user_b", F.inline(sides))
        .distinct()
        .groupBy("user_a", "user_b")
        .agg(F.count_if("of_a").alias("echoes_a"), F.count_if(~F.col("of_a")).alias("echoes_b"))
        .where((F.col("echoes_a") >= least) & (F.col("echoes_b") >= least))
    )
    of_a = totals.select(F.col("user_id").alias("user_a"), F.col("posts").alias("posts_a"))
    of_b = totals.select(F.col("user_id").alias("user_b"), F.col("posts").alias("posts_b"))
    share = (F.col("echoes_a") + F.col("echoes_b")) / (F.col("posts_a") + F.col("posts_b"))
    return pairs.join(of_a, "user_a").join(of_b, "user_b").select("user_a", "user_b", "echoes_a", "echoes_b", share.alias("share"))


# DuckDB reference SQL over a ``posts`` view.
COORDINATED_AUTHORS_SQL = """
WITH p AS (
  SELECT p."user".id AS u, id, epoch(try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p')) AS t,
         retweetedStatus.id AS original, urlEntities AS links, hashtagEntities AS tags FROM posts p
  WHERE p."user".id IS NOT NULL AND try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p') IS NOT NULL),
items AS (
  SELECT DISTINCT u, id, t, 'r' AS kind, CAST(original AS VARCHAR) AS item FROM p WHERE original IS NOT NULL
  UNION SELECT u, id, t, 'l', x FROM (SELECT u, id, t, unnest(links).expandedURL AS x FROM p) WHERE x IS NOT NULL
  UNION SELECT u, id, t, 'h', lower(x) FROM (SELECT u, id, t, unnest(tags).text AS x FROM p) WHERE x IS NOT NULL),
pairs AS (
  SELECT a.u AS user_a, b.u AS user_b, count(DISTINCT a.id) AS echoes_a, count(DISTINCT b.id) AS echoes_b
  FROM items a JOIN items b ON a.kind = b.kind AND a.item = b.item AND a.u < b.u AND abs(a.t - b.t) <= 60 GROUP BY 1, 2),
totals AS (SELECT u, count(DISTINCT id) AS n FROM p GROUP BY 1)
SELECT user_a, user_b, echoes_a, echoes_b, (echoes_a + echoes_b) / (x.n + y.n) AS share
FROM pairs JOIN totals x ON x.u = user_a JOIN totals y ON y.u = user_b WHERE echoes_a >= 2 AND echoes_b >= 2
"""
