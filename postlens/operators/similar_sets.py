"""Items whose shingle sets are alike: candidate clusters, exact links, components.

Shared by the operators that find near copies of documents and of lines.  An
item is one distinct set of shingles; its copies are counted, not compared.

Candidates are items that share a min-hash key.  They are clustered by linking
each item to the first one under its key, then every pair of a cluster is
compared exactly, ``BLOCK`` by ``BLOCK`` items in a task, and only counts and
one edge per item leave the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.graphs import connected_components
from postlens.session import stored

THRESHOLD = 0.8
BLOCK = 1000
# Shingles that are compared at once, a bit for each.
COLUMNS = 1 << 16

# The shingles of a string column: hashes and each text's range of them.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# How likely a search finds links, by their similarity.
Chance = Callable[[np.ndarray], np.ndarray]


def candidate_clusters(items: DataFrame) -> DataFrame:
    """(id, cluster) of the items that share a key with another; ``items`` has ``id`` and ``keys``."""
    # One number for a key and its place: numbers sort fast.
    keyed = items.select("id", F.posexplode("keys").alias("tree", "value")).select("id", F.xxhash64("tree", "value").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    edges = stored(
        keyed.join(shared, "key").where("id != first").select(F.col("first").alias("src"), F.col("id").alias("dst")).distinct(),
        "candidates",
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return stored(connected_components(nodes, edges).select(F.col("node").alias("id"), F.col("label").alias("cluster")), "clusters")


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The different values in order, by sorting: far faster than ``np.unique`` where most differ."""
    values = np.sort(values)
    first = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def _distinct(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, number of the shingle), each pair once."""
    item = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    numbers = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    pairs = distinct_sorted(item * (numbers.max(initial=0) + 1) + numbers)
    return np.divmod(pairs, numbers.max(initial=0) + 1)


def _shared_columns(item: np.ndarray, shingle: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(item, column) of the shingles that several items of a group have; columns count from 0 in each group."""
    width = shingle.max(initial=0) + 1
    codes, code, uses = np.unique(group[item] * width + shingle, return_inverse=True, return_counts=True)
    kept = np.concatenate([[0], np.cumsum(uses > 1)])
    column = kept[:-1] - kept[np.searchsorted(codes, codes // width * width)]
    shared = (uses > 1)[code]
    return item[shared], column[code[shared]]


def links_of(
    hashes: np.ndarray,
    ranges: np.ndarray,
    copies: np.ndarray,
    group: np.ndarray,
    side: np.ndarray | None,
    threshold: float,
    chance: Chance | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked copies of every item, the first item that its links lead to (or itself), and links like its own that stay unseen.

    Items of one ``group`` are compared, and stand together; with ``side`` only
    those of different sides.  ``chance`` says how likely a search finds a link of some
    similarity: if half of such links are found, one is unseen for each.  Each link counts for one of its items.
    """
    n = len(ranges) - 1
    item, shingle = _distinct(hashes, ranges)
    sizes = np.bincount(item, minlength=n)
    item, column = _shared_columns(item, shingle, group)
    # All pairs, by the distance between their places.
    pairs = []
    for apart in range(1, np.bincount(group).max(initial=1)):
        same = group[:-apart] == group[apart:]
        if side is not None:
            same &= side[:-apart] != side[apart:]
        pairs.append(np.flatnonzero(same))
    common = [np.zeros(len(left), dtype=np.int64) for left in pairs]
    for begin in range(0, column.max(initial=-1) + 1, COLUMNS):
        inside = (column >= begin) & (column < begin + COLUMNS)
        at = column[inside] - begin
        bits = np.zeros((n, at.max(initial=0) // 64 + 1), dtype=np.uint64)
        np.bitwise_or.at(bits, (item[inside], at // 64), np.uint64(1) << (at % 64).astype(np.uint64))
        for apart, (left, total) in enumerate(zip(pairs, common), start=1):
            total += np.bitwise_count(bits[left] & bits[left + apart]).sum(axis=1, dtype=np.int64)
    links, ends = np.zeros(n, dtype=np.int64), [np.zeros((2, 0), dtype=np.int64)]
    unseen = np.zeros((2, n))
    for apart, (left, total) in enumerate(zip(pairs, common), start=1):
        union = sizes[left] + sizes[left + apart] - total
        alike = (total > 0) & (total >= threshold * union - 1e-9)
        left = left[alike]
        if chance is not None:
            unseen[:, left] += [np.ones(len(left)), 1 / chance(total[alike] / union[alike]) - 1]
        links[left] += copies[left + apart]
        links[left + apart] += copies[left]
        ends.append(np.stack([left, left + apart]))
    return links, _first_reached(n, *np.concatenate(ends, axis=1)), unseen


def _first_reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` items that each is connected to."""
    root = np.arange(n)
    while (root[left] != root[right]).any():
        low = np.minimum(root[left], root[right])
        for end in (left, right):
            np.minimum.at(root, root[end], low)
        root = root[root]
    while (root[root] != root).any():
        root = root[root]
    return root


def verified(
    clusters: DataFrame, bodies: DataFrame, shingler: Shingler, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Exact links within clusters: (id, links) and the components (id, component) of linked items; see ``exact_links``."""
    return linked_parts(exact_links(clusters, bodies, shingler, threshold))


def linked_parts(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, links) and (id, component) of what ``exact_links`` found."""
    edges = found.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(counts.select(F.col("id").alias("node")), edges)
    return counts, parts.select(F.col("node").alias("id"), F.col("label").alias("component"))


def exact_links(
    clusters: DataFrame, bodies: DataFrame, shingler: Shingler, threshold: float = THRESHOLD, chance: Chance | None = None
) -> DataFrame:
    """(id, links, root, seen, unseen) of the items that have a link; several rows for items of large clusters.

    ``clusters`` is what ``candidate_clusters`` found; ``bodies`` has ``id``,
    ``copies`` and ``body`` of its items, each once.  Clusters of up to
    ``BLOCK`` items share tasks' groups of about that size; each pair of blocks
    of a larger one is a group of its own.  With ``chance``, ``seen`` and ``unseen`` add up to
    the number of links found and the number that a search with this chance misses.
    """
    pools = max(1, clusters.count() // BLOCK)
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    large = F.col("blocks") > 1
    dealt = (
        clusters.join(sizes, "cluster")
        .withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "id",
            "cluster",
            "mine",
            large.alias("large"),
            F.when(large, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(pools))).alias("pool"),
            F.least("mine", "other").alias("a"),
            F.greatest("mine", "other").alias("b"),
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cluster").combine_chunks()
        hashes, ranges = shingler(table["body"].combine_chunks())
        group = np.unique(table["cluster"].to_numpy(), return_inverse=True)[1]
        side = None if table["a"][0] == table["b"][0] else table["mine"].to_numpy()
        links, root, (seen, unseen) = links_of(hashes, ranges, table["copies"].to_numpy(), group, side, threshold, chance)
        ids = table["id"].to_numpy()
        return pa.table({"id": ids, "links": links, "root": ids[root], "seen": seen, "unseen": unseen})

    return stored(
        dealt.join(bodies, "id")
        .groupBy("large", "pool", "a", "b")
        .applyInArrow(compare, "id bigint, links bigint, root bigint, seen double, unseen double")
        .where("links > 0"),
        "links",
    )
