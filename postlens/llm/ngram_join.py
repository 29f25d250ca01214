"""Join documents whose word n-grams are alike: a MinHash LSH forest, then exact Jaccard.

1. Each document's runs of ``SHINGLE_WORDS`` words form its set.  Documents with
   the same set are copies and go on as one.
2. A set has a path of min-hashes in each of ``TREES`` prefix tries.  The tries are
   kept as one sorted table: sets with a common prefix are neighbours there.
3. Sets that share the longest prefixes are compared exactly.  The links found tell how
   many of their kind such prefixes miss; until the wanted recall is reached, prefixes are
   shortened by a min-hash and more sets meet.  The shortest prefix finds
   even links at the threshold with that recall, so nothing is shortened beyond it.
4. Only links at or above the threshold count.

A text of fewer words than a shingle has one shingle of all its words.  Null
and wordless texts have an empty set and are copies of each other.  Documents
are told apart by id and text; rows that repeat both get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm import flat
from postlens.llm.decontamination import text_digest
from postlens.operators import similar_sets as similar
from postlens.operators.graphs import connected_components
from postlens.session import stored

SHINGLE_WORDS = 5
TREES = 20
RECALL = 0.9999
# A path is a number: its first bits stand for the shortest prefix, and so many more for each further min-hash.
FURTHER, FURTHER_BITS = 2, 10


def chance(similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
    """How likely two sets share a prefix of ``depth`` min-hashes in some trie."""
    return 1 - (1 - similarity**depth) ** TREES


def shortest_prefix(threshold: float = similar.THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix that finds links at the threshold with the wanted recall."""
    depth = 1
    while chance(threshold, depth + 1) >= recall:
        depth += 1
    return depth


def prefix_bits(further: int) -> int:
    """Bits of a path that stand for the shortest prefix and ``further`` min-hashes."""
    return 64 - FURTHER_BITS * (FURTHER - further)


def paths(hashes: np.ndarray, ranges: np.ndarray, shortest: int) -> np.ndarray:
    """The path of every set in each trie; numbers that begin with the same bits have a common prefix."""
    depth = shortest + FURTHER
    signed = flat.signatures(hashes, ranges, TREES * depth)
    found = np.zeros((len(signed), TREES), dtype=flat.U64)
    for further in range(FURTHER + 1):
        begin = prefix_bits(further - 1) if further else 0
        # The bits that this length adds, from a hash of the whole prefix.
        added = flat.keys(signed, TREES, shortest + further) >> flat.U64(64 - prefix_bits(further) + begin)
        found |= added << flat.U64(64 - prefix_bits(further))
    return found


def word_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, ranges = [], [np.zeros(1, dtype=np.int64)]
    for piece in flat.pieces(column):
        found = flat.words(piece)
        grams, own = flat.grams(flat.word_hashes(piece, found), found.ranges, SHINGLE_WORDS)
        hashes.append(grams)
        ranges.append(own[1:] + ranges[-1][-1])
    return np.concatenate([*hashes, np.zeros(0, flat.U64)]), np.concatenate(ranges)


def _sets(shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in flat.pieces(batch["body"]):
                rows = batch.slice(piece.first, len(piece))
                hashes, ranges = word_shingles(rows["body"])
                names = [
                    blake2b(similar.distinct_sorted(hashes[a:b]).tobytes(), digest_size=16).digest()
                    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist())
                ]
                keys = paths(hashes, ranges, shortest)
                ends = np.concatenate([[0], np.cumsum(np.where(np.diff(ranges) > 0, TREES, 0))])
                keys = keys[np.diff(ranges) > 0].ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["digest"], pa.array(names, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), keys)],
                    ["doc_id", "digest", "set", "paths"],
                )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets with a common prefix, from sorted paths: (tree, path, id, other, further).

    Each set is linked to the first one that shares its longest common prefix with the set before it,
    of ``further`` min-hashes beyond the shortest.  A task's first and last rows come without
    a link, for the tasks next to it.
    """
    tree, path, ids = (np.zeros(0, dtype=t) for t in (np.int32, flat.U64, np.int64))
    # The first set of the last row's prefix, for each length.
    firsts = np.zeros(FURTHER + 1, dtype=np.int64)

    def ends(at: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(tree[[at]]), pa.array(path[[at]].view(np.int64)), pa.array(ids[[at]]), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32())], names
        )

    names = ["tree", "path", "id", "other", "further"]
    for batch in batches:
        if not len(batch):
            continue
        begun = len(ids) > 0
        tree = np.concatenate([tree[-1:], batch["tree"].to_numpy()])
        path = np.concatenate([path[-1:], batch["path"].to_numpy().view(flat.U64)])
        ids = np.concatenate([ids[-1:], batch["id"].to_numpy()])
        if not begun:
            firsts[:] = ids[0]
            yield ends(0)
        other, further = ids.copy(), np.full(len(ids), -1, dtype=np.int32)
        for more in range(FURTHER + 1):
            shift = flat.U64(64 - prefix_bits(more))
            same = np.concatenate([[True], (tree[1:] == tree[:-1]) & (path[1:] >> shift == path[:-1] >> shift)])
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
            leads = np.where(first > 0, ids[first], firsts[more])
            other[same], further[same] = leads[same], more
            firsts[more] = leads[-1]
        linked = np.flatnonzero((further >= 0) & (other != ids))
        linked = linked[linked > 0]
        columns = [tree[linked], path[linked].view(np.int64), ids[linked], other[linked], further[linked]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)
    if len(ids):
        yield ends(-1)


def forest_links(items: DataFrame) -> DataFrame:
    """(src, dst, further): links that connect all sets with a common prefix, by its length beyond the shortest.

    ``items`` has ``id`` and ``paths``.  Sorting by id too lets many equal paths spread over tasks.
    """
    placed = items.select("id", F.posexplode("paths").alias("tree", "path"))
    # Signed numbers sort their negative half first, which keeps common prefixes together as well.
    found = placed.select("tree", "path", "id").orderBy("tree", "path", "id").mapInArrow(
        _neighbours, "tree int, path bigint, id bigint, other bigint, further int"
    )
    found = stored(found, "forest")
    # Two rows for each task of the sort, so one task can order them.
    order = Window.orderBy("tree", "path", "id")
    edge = found.where("other is null").select("id", "tree", "path", F.lag(F.struct("id", "tree", "path")).over(order).alias("before"))

    def common(further: int):
        shift = 64 - prefix_bits(further)
        return F.shiftrightunsigned("path", shift) == F.shiftrightunsigned("before.path", shift)

    further = F.lit(None).cast("int")
    for more in range(FURTHER + 1):
        further = F.when(common(more), F.lit(more)).otherwise(further)
    across = edge.where("tree = before.tree and id != before.id").select(F.col("id").alias("src"), F.col("before.id").alias("dst"), further.alias("further"))
    inside = found.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst"), "further")
    links = inside.unionByName(across.where("further is not null"))
    return stored(links.groupBy("src", "dst").agg(F.max("further").alias("further")), "forest-links")


def _prefix_clusters(links: DataFrame, further: int) -> DataFrame:
    """(id, cluster) of the sets connected by prefixes of ``further`` min-hashes beyond the shortest, or longer."""
    met = links.where(F.col("further") >= further)
    nodes = met.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return stored(connected_components(nodes, met).select(F.col("node").alias("id"), F.col("label").alias("cluster")), "clusters")


def similar_documents(documents: DataFrame, threshold: float = similar.THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(doc_id, digest, component, class_id, n_links), one row per document.

    Documents connected by links have the same ``component`` and the same
    ``class_id``, the smallest id among them; ``n_links`` counts the other documents that are linked to this
    one, copies included.  ``digest`` is the text's (see ``text_digest``).
    """
    bodies = documents.select("doc_id", text_digest().alias("digest"), F.col("text").alias("body"))
    shortest = shortest_prefix(threshold, recall)
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = stored(
        bodies.mapInArrow(_sets(shortest), f"doc_id {kind}, digest binary, set binary, paths array<bigint>"), "shingle-sets"
    )
    items = stored(
        rows.groupBy("set")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first"), F.min("digest").alias("digest"), F.first("paths").alias("paths"))
        .withColumn("id", F.monotonically_increasing_id()),
        "shingle-items",
    )
    forest = forest_links(items)
    for further in range(FURTHER, -1, -1):
        clusters = _prefix_clusters(forest, further)
        wanted = clusters.join(items, "id").select("id", "copies", "digest")
        # Copies of one text bring it once each; any of them will do.
        compared = bodies.select("digest", "body").join(wanted, "digest").groupBy("id").agg(F.first("copies").alias("copies"), F.first("body").alias("body"))
        found_by = partial(chance, depth=shortest + further)
        found = similar.exact_links(clusters, compared, word_shingles, threshold, found_by)
        seen, unseen = found.agg(F.coalesce(F.sum("seen"), F.lit(0.0)), F.coalesce(F.sum("unseen"), F.lit(0.0))).first()
        # One more link, right at the threshold, for the case that few were found.
        seen, unseen = seen + 1, unseen + 1 / found_by(threshold) - 1
        if seen >= recall * (seen + unseen):
            break
    links, parts = similar.linked_parts(found)
    named = items.join(links, "id", "left").join(parts, "id", "left").select(
        "set", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    classes = named.groupBy("component").agg(F.min("first").alias("class_id"))
    named = named.join(classes, "component").select("set", "component", "class_id", "n_links")
    return rows.select("doc_id", "digest", "set").join(named, "set").drop("set")


def first_of_each(documents: DataFrame, similar_rows: DataFrame) -> DataFrame:
    """One whole row of ``documents`` for each group that ``similar_documents`` found: that with the smallest id."""
    first = F.min(F.struct("doc_id", "digest")).alias("first")
    firsts = similar_rows.groupBy("component").agg(first).select(
        "component", F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("digest")
    )
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own"), text_digest().alias("digest"))
    # Rows that repeat id and text are still several here.
    kept = rows.join(firsts, "digest").where(F.col("own").eqNullSafe(F.col("first_id")))
    return kept.dropDuplicates(["component"]).select("document.*")
