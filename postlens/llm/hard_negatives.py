"""Hard negatives: for an anchor and a positive, the most similar rows of other labels within a score window.

Vectors become integers, ``floor(256 * x)``, and a row's score is its exact inner
product with the anchor.  The best rows are found by the threshold algorithm:

1. Rows are dealt into blocks and anchors into groups; a task has one of each.  For
   every dimension it sorts the block's rows by that component.
2. An anchor reads these lists from the end that its own component's sign
   favours, ever deeper, and scores every row that it meets in full.  A few anchors
   read together and share the rows they meet, so that scores are matrix products.
3. No row that it has not met can score more than the threshold, the score of
   an imagined row made of the last components read.  A search ends when the
   threshold falls strictly below its k-th best score, or below its window, or when
   every row of the block was met.

The first pass finds each anchor's positives, the second all its windows at once.
The best of all blocks are then ranked.  Blocks and groups have a bounded size,
whatever the labels, and a task returns a bounded number of rows for each anchor.

Rows with a null id or label, a null vector, or a component that is null or not
finite take no part.  Shorter vectors count as ending in zeros.  Rows that repeat
an id count once, the one with the smallest label and vector.  Equal scores go by the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LOW, HIGH = 30, 90
BLOCK_ROWS, GROUP_ANCHORS = 4096, 2048
# Rows read from each list at first; doubled from step to step.
FIRST_READ = 64
# Anchors that read the lists together; their scores of a block take 2 MB.
TOGETHER = 64
ROW = "id bigint, label bigint, vector array<bigint>"


class SortedLists:
    """The rows of a block, in the order of their ids, with a list of them for each dimension, sorted by its component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)

    def search(self, anchors: np.ndarray, wanted: np.ndarray, windows: list[list[tuple[float, float]]], k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """For each anchor and each of its windows of scores, the ``k`` best of its ``wanted`` rows: their places and scores."""
        n = len(self.ids)
        scores = np.zeros((len(anchors), n), dtype=anchors.dtype)
        met = np.zeros(n, dtype=bool)
        found: list[list | None] = [None] * len(anchors)
        begin, end = 0, min(FIRST_READ, n)
        while left := [i for i, f in enumerate(found) if f is None]:
            up, down = np.maximum(anchors[left], 0), np.minimum(anchors[left], 0)
            seen = met.copy()
            seen[self.order[up.any(axis=0), n - end : n - begin]] = True
            seen[self.order[down.any(axis=0), begin:end]] = True
            if end == n:  # rows that only stand in lists nobody reads score nothing
                seen[:] = True
            new = np.flatnonzero(seen & ~met)
            scores[np.ix_(left, new)] = anchors[left] @ self.vectors[new].T
            met = seen
            thresholds = up @ self.sorted[:, n - end] + down @ self.sorted[:, end - 1]
            for i, threshold in zip(left, [-math.inf] * len(left) if met.all() else thresholds.tolist()):
                found[i] = _best(scores[i], met & wanted[i], windows[i], k, threshold)
            begin, end = end, min(2 * end, n)
        return found


def _best(scores: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], k: int, threshold: float) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """The ``k`` best usable rows in each window, or None if a row at the threshold could still be among them.

    The threshold is minus infinity once every row was met.
    """
    lowest, highest = min(low for low, _ in windows), max(high for _, high in windows)
    if lowest <= threshold and scores.max() <= threshold:
        return None
    places = np.flatnonzero(usable & (scores >= lowest) & (scores <= highest))
    places = places[np.argsort(-scores[places], kind="stable")]
    falling, found = -scores[places], []
    for low, high in windows:
        first = places[np.searchsorted(falling, -high) : np.searchsorted(falling, -low, "right")][:k]
        if threshold > -math.inf and threshold >= low and (len(first) < k or threshold >= scores[first[-1]]):
            return None
        found.append((first, scores[first]))
    return found


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _rows(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of different ids."""
    ids, labels, vectors = table["id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"], width)
    order = np.lexsort((*vectors.T[::-1], labels, ids))
    first = order[np.concatenate([[True], np.diff(ids[order]) != 0])[: len(order)]]
    return ids[first], labels[first], vectors[first]


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _exact(*vectors: np.ndarray) -> type:
    """Floats as long as they hold all scores exactly: they multiply much faster."""
    most = [int(np.abs(v).max(initial=0)) for v in vectors]
    return np.float64 if math.prod(most) * vectors[0].shape[1] < 2**53 else np.int64


def _together(anchors: int) -> list[slice]:
    return [slice(i, min(i + TOGETHER, anchors)) for i in range(0, anchors, TOGETHER)]


def _find_positives(k: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = _width(rows, anchors)
        ids, labels, vectors = _rows(rows, width)
        anchor_ids, anchor_labels, anchor_vectors = _rows(anchors, width)
        kind = _exact(vectors, anchor_vectors)
        lists, found = SortedLists(ids, labels, vectors.astype(kind)), []
        anchor_vectors = anchor_vectors.astype(kind)
        for some in _together(len(anchor_ids) if len(ids) else 0):
            wanted = (labels == anchor_labels[some, None]) & (ids != anchor_ids[some, None])
            windows = [[(-math.inf, math.inf)]] * len(wanted)
            for anchor, ((places, scores),) in zip(anchor_ids[some].tolist(), lists.search(anchor_vectors[some], wanted, windows, k)):
                found += zip([anchor] * len(places), ids[places].tolist(), map(int, scores.tolist()))
        return pa.table(list(map(pa.array, zip(*found))) or [pa.array([], pa.int64())] * 3, ["anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(k: int, low: int, high: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width = _width(rows, anchors)
        ids, labels, vectors = _rows(rows, width)
        anchor_vectors = _matrix(anchors["vector"], width)
        kind = _exact(vectors, anchor_vectors)
        lists, found = SortedLists(ids, labels, vectors.astype(kind)), []
        anchor_vectors, anchor_labels = anchor_vectors.astype(kind), anchors["label"].to_numpy()
        for some in _together(len(anchors) if len(ids) else 0):
            positives = anchors["positives"][some].to_pylist()
            # Whole numbers between the percentages of a positive's score.
            windows = [[(-(-low * p["score"] // 100), high * p["score"] // 100) for p in ps] for ps in positives]
            best = lists.search(anchor_vectors[some], labels != anchor_labels[some, None], windows, k)
            for anchor, ps, of_windows in zip(anchors["id"][some].to_pylist(), positives, best):
                for p, (places, scores) in zip(ps, of_windows):
                    found += zip([anchor] * len(places), [p["id"]] * len(places), ids[places].tolist(), [p["score"]] * len(places), map(int, scores.tolist()))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table(list(map(pa.array, zip(*found))) or [pa.array([], pa.int64())] * 5, names)

    return run


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(id, label, vector) of the rows that take part, in whole numbers."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < math.inf, F.lit(False)) & ~F.isnan(c))
    vector = F.transform(x, lambda c: F.floor(SCALE * c).cast("bigint"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), vector.alias("vector"))


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW,
    high: int = HIGH,
    block_rows: int = BLOCK_ROWS,
    group_anchors: int = GROUP_ANCHORS,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` chooses
    the anchors by their ``id``.  An anchor's positives are its ``positives`` best other
    rows of the same label; each gets the ``negatives`` best rows of other labels that
    score from ``low`` to ``high`` percent of it.
    """
    rows = stored(whole_vectors(embeddings), "whole-vectors")
    anchors = rows.where(is_anchor)
    blocks, groups = max(1, math.ceil(rows.count() / block_rows)), max(1, math.ceil(anchors.count() / group_anchors))
    block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(groups))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    dealt_rows = rows.select(block.alias("block"), every(groups).alias("group"), "id", "label", "vector").groupBy("block", "group")

    def met(searching: DataFrame, task, columns: str) -> DataFrame:
        dealt = searching.select(every(blocks).alias("block"), group.alias("group"), "*").groupBy("block", "group")
        return dealt_rows.cogroup(dealt).applyInArrow(task, columns)

    near = met(anchors, _find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    windows = near.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    # One row for each anchor, as in the blocks.
    different = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.label", "a.vector")
    searching = stored(different.join(windows.withColumnRenamed("anchor_id", "id"), "id"), "anchors-with-positives")
    found = met(
        searching,
        _find_negatives(negatives, low, high),
        "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
