"""What is said about each captured keyword: its most shared posts, who leads the talk, and what to capture next.

``runs`` lists the typed keywords; each distinct keyword text is reported once, over
all of ``posts``.  All keywords are matched in one pass (see ``keywords``), and
keywords without letters or digits have no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.text import keyword_alternatives, tokens
from postlens.functions.time import created_time, utc_day
from postlens.operators.aggregates import top_k_per_group
from postlens.operators.keywords import keyword_matches

LINK_OR_MENTION = r"(?U)https?://\S*|@[\p{L}\p{N}_]+"


def keyword_digest(posts: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, created_day, rank, post_id, shares, authors, text): the ``k`` most shared posts of each keyword and day.

    Retweets count for the post that they repeat: ``shares`` is the highest retweet
    counter seen, ``authors`` the number of accounts that posted it that day, and
    ``text`` comes from the original where it was captured that day.  Rows without a creation time are left
    out; ties go to the smaller post id.
    """
    rows = posts.select(
        "id",
        "text",
        F.coalesce("retweetedStatus.id", "id").alias("post_id"),
        F.greatest("retweetCount", "retweetedStatus.retweetCount").alias("retweets"),
        F.col("user.id").alias("user_id"),
        utc_day(created_time("createdAt")).alias("created_day"),
    ).where("created_day is not null")
    shared = (
        keyword_matches(rows, runs.select("keyword").distinct())
        .groupBy("keyword", "created_day", "post_id")
        .agg(
            F.max("retweets").alias("shares"),
            F.countDistinct("user_id").alias("authors"),
            F.min(F.struct(F.col("id") != F.col("post_id"), "text"))["text"].alias("text"),
        )
    )
    top = top_k_per_group(shared, ["keyword", "created_day"], "shares", ["post_id"], k)
    return top.select("keyword", "created_day", "rank", "post_id", "shares", "authors", "text")


def keyword_opinion_leaders(posts: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, rank, user_id, responders, answered_posts): the ``k`` authors whose posts on a keyword reach most others.

    ``responders`` are the different other accounts that answer or retweet these
    posts, whatever their own words.  A post belongs to the smallest account id among its
    deliveries.  Ties go to the smaller user id.
    """
    rows = posts.select("id", "text", F.col("user.id").alias("user_id"), "inReplyToStatusId", F.col("retweetedStatus.id").alias("original"))
    authors = rows.where("user_id is not null").groupBy("id").agg(F.min("user_id").alias("author"))
    about = keyword_matches(rows.select("id", "text"), runs.select("keyword").distinct()).select("keyword", "id").distinct()
    # A much retweeted post meets each account once, however often it responds.
    responses = (
        rows.select("user_id", F.explode(F.array("inReplyToStatusId", "original")).alias("id"))
        .where("user_id is not null and id is not null")
        .distinct()
    )
    reached = about.join(authors, "id").join(responses, "id").where("user_id != author")
    leaders = reached.groupBy("keyword", "author").agg(
        F.countDistinct("user_id").alias("responders"), F.countDistinct("id").alias("answered_posts")
    )
    top = top_k_per_group(leaders, ["keyword"], "responders", ["author"], k)
    return top.select("keyword", "rank", F.col("author").alias("user_id"), "responders", "answered_posts")


def _likelihood_ratio(both: Column, row: Column, column: Column, total: Column) -> Column:
    """Twice the sum of n * ln(n / expected n) over the four cells of a table, given one cell and the sums."""

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)

    other_row, other_column = total - row, total - column
    return 2 * (
        part(both, row * column / total)
        + part(row - both, row * other_column / total)
        + part(column - both, other_row * column / total)
        + part(other_row - column + both, other_row * other_column / total)
    )


def keyword_suggestions(posts: DataFrame, runs: DataFrame, k: int = 10) -> DataFrame:
    """(keyword, word, posts, score): the ``k`` words most typical of posts that mention a keyword.

    Scores are log-likelihood ratios of original posts (retweets are left out)
    with and without the keyword and the word.  Words of links, mentioned names and the
    keyword's own words are no suggestions, nor are words that other posts use as much.
    """
    texts = posts.where("text is not null and retweetedStatus.id is null").select("id", "text").distinct()
    keywords = runs.select("keyword").distinct()
    about = keyword_matches(texts, keywords).select("keyword", "id").distinct()
    plain = F.regexp_replace(F.lower("text"), LINK_OR_MENTION, " ")
    held = texts.select("id", F.explode(F.array_distinct(tokens(plain))).alias("word")).distinct()
    both = about.join(held, "id").groupBy("keyword", "word").agg(F.count(F.lit(1)).alias("posts"))
    uses = held.groupBy("word").agg(F.count(F.lit(1)).alias("word_posts"))
    sizes = about.groupBy("keyword").agg(F.count(F.lit(1)).alias("keyword_posts"))
    own = keywords.select("keyword", F.flatten(keyword_alternatives("keyword")).alias("own"))
    total = texts.agg(F.countDistinct("id")).scalar()
    counted = both.join(uses, "word").join(sizes.join(own, "keyword"), "keyword").withColumn("total", total)
    numbers = [F.col(c).cast("double") for c in ("posts", "keyword_posts", "word_posts", "total")]
    typical = counted.where(~F.array_contains("own", F.col("word")) & (numbers[0] * numbers[3] > numbers[1] * numbers[2]))
    scored = typical.select("keyword", "word", "posts", _likelihood_ratio(*numbers).alias("score"))
    return top_k_per_group(scored, ["keyword"], "score", ["word"], k).select("keyword", "word", "posts", "score")


# DuckDB reference SQL over ``posts`` and ``capture_runs`` views: every keyword against every post.
_MATCHED = r"""
WITH p AS (
  SELECT id, p."user".id AS user_id, text, inReplyToStatusId AS answered, retweetedStatus.id AS original,
         greatest(retweetCount, retweetedStatus.retweetCount) AS retweets,
         regexp_extract_all(lower(text), '[\p{L}\p{N}_]+') AS tokens,
         CAST(try_strptime(createdAt, '%b %-d, %Y %-I:%M:%S %p') AS DATE) AS created_day FROM posts p),
alternatives AS (
  SELECT DISTINCT keyword, regexp_extract_all(part, '[\p{L}\p{N}_]+') AS own
  FROM (SELECT keyword, unnest(string_split(lower(keyword), ',')) AS part FROM capture_runs)),
matched AS (
  SELECT DISTINCT keyword, p.* FROM p JOIN alternatives a ON len(a.own) > 0 AND list_has_all(p.tokens, a.own))
"""
KEYWORD_DIGEST_SQL = _MATCHED + r"""
SELECT keyword, created_day, CAST(rank AS INTEGER) AS rank, post_id, shares, authors, text FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword, created_day ORDER BY shares DESC, post_id) AS rank FROM (
    SELECT keyword, created_day, coalesce(original, id) AS post_id, max(retweets) AS shares,
           count(DISTINCT user_id) AS authors,
           coalesce(min(text) FILTER (WHERE id = coalesce(original, id)), min(text)) AS text
    FROM matched WHERE created_day IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 10
"""
KEYWORD_OPINION_LEADERS_SQL = _MATCHED + r""",
authors AS (SELECT id, min(user_id) AS author FROM p GROUP BY 1 HAVING min(user_id) IS NOT NULL),
leaders AS (
  SELECT keyword, author, count(DISTINCT r.user_id) AS responders, count(DISTINCT a.id) AS answered_posts
  FROM (SELECT DISTINCT keyword, id FROM matched) m JOIN authors a USING (id)
  JOIN p r ON (r.answered = a.id OR r.original = a.id) AND r.user_id <> a.author GROUP BY 1, 2)
SELECT keyword, CAST(rank AS INTEGER) AS rank, author AS user_id, responders, answered_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY responders DESC, author) AS rank FROM leaders) WHERE rank <= 10
"""
KEYWORD_SUGGESTIONS_SQL = _MATCHED + r""",
held AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(
    regexp_replace(regexp_replace(lower(text), 'https?://\S*', '', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '[\p{L}\p{N}_]+')) AS word
  FROM p WHERE original IS NULL AND text IS NOT NULL),
about AS (SELECT DISTINCT keyword, id FROM matched WHERE original IS NULL),
both_ AS (SELECT keyword, word, count(*) AS a FROM about JOIN held USING (id) GROUP BY 1, 2),
cells AS (
  SELECT keyword, word, a, m, w, (SELECT count(DISTINCT id) FROM p WHERE original IS NULL AND text IS NOT NULL) AS n
  FROM both_ JOIN (SELECT word, count(*) AS w FROM held GROUP BY 1) USING (word)
  JOIN (SELECT keyword, count(*) AS m FROM about GROUP BY 1) USING (keyword)),
scored AS (
  SELECT keyword, word, a AS posts, 2 * list_sum(list_transform(
    [[a, m * w / n], [m - a, m * (n - w) / n], [w - a, (n - m) * w / n], [n - m - w + a, (n - m) * (n - w) / n]],
    lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END)) AS score
  FROM cells c WHERE a * n > m * w
    AND NOT EXISTS (SELECT 1 FROM alternatives o WHERE o.keyword = c.keyword AND list_contains(o.own, c.word)))
SELECT keyword, word, posts, score FROM (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY round(score, 9) DESC, word) AS rank FROM scored) WHERE rank <= 10
"""
