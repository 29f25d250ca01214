"""Judge URLs against a list of host and path rules of any length.

Every URL gives the keys under which a rule could list it: each of its host's
suffixes at a dot, with each beginning of its path that is as long as some
listed path.  A blocked Bloom filter of the listed keys passes the possible
hits, and a join with the list itself removes its false positives.  Of the
rules that fit, the longest wins.

The filter has a fixed number of 64-bit blocks, each key setting four bits of
one block, so it is small enough to broadcast whatever the list's length; a
longer list only passes more false positives to the join.

A URL that is null or has no ``://`` has an empty host and path, which no rule
with a host fits.  Repeated rules count once; of two that differ only in
verdict, the block wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.exact_dedup import LOWER, UPPER

# 2**16 blocks of 8 bytes: half a megabyte at most, with their numbers one megabyte.
FILTER_BLOCKS = 1 << 16
BITS_PER_KEY = 4


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lowered."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of its block that a key sets."""
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.pmod(F.xxhash64(F.lit(i), key), F.lit(64)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def blocked_bloom_filter(keys: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """(block, bits) of a table with a string column ``key``: at most ``blocks`` rows."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocks: int = FILTER_BLOCKS, default: str = "allow") -> DataFrame:
    """Every page with (page_id, host, path, rule, verdict).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains when the URL's path starts with its path.
    ``rule`` is the winning rule's host and path, null where none fits; then the
    verdict is ``default``: what is not listed is not blocked.
    """
    listed = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat_ws(" ", "host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    )
    # Bounded by the longest path, not by the number of rules.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None]
    # One row per distinct URL; a page's row takes the result of its URL.
    urls = pages.select("url").distinct().select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None).cast("string")])
    keys = F.flatten(
        F.transform(suffixes, lambda s: F.transform(F.filter(starts, lambda p: p.isNotNull()), lambda p: F.concat_ws(" ", s, p)))
    )
    possible = (
        urls.select("url", F.explode(keys).alias("key"))
        .withColumns({"block": _block(F.col("key"), blocks), "needed": _bits(F.col("key"))})
        .join(F.broadcast(blocked_bloom_filter(listed, blocks)), "block")
        .where(F.col("bits").bitwiseAND(F.col("needed")) == F.col("needed"))
    )
    best = (
        possible.join(listed, "key")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
    return pages.select("page_id", "url").join(best, "url", "left").select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )
