"""Find benchmark passages in documents by winnowed word fingerprints.

A passage is ``window`` consecutive words of a benchmark item, or a whole item
that is shorter.  A document word is hit when it lies in an occurrence of any
passage.  No passage is missed:

1. Every run of ``gram`` words is hashed, and the smallest hash of each stretch
   of ``window`` words is kept.  Two equal stretches keep the same hash, so each
   shared passage shares a fingerprint.
2. The documents' fingerprints are joined with those of the items.  Only texts
   with a hit go on, and only the windows around their hits.
3. Those windows are joined with the items' windows word by word, which removes
   hash collisions, and overlapping windows are extended into one stretch.

Null and empty texts have no words and no hits.  Rows with the same text get
the same result.  Items may repeat; every item that holds a passage is counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm import flat
from postlens.session import stored

WINDOW_WORDS = 13
GRAM_WORDS = 7


def text_digest(text: str = "text") -> Column:
    """SHA-256 of a whole text (null: empty), the key under which a text's results are kept."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _winnowed(hashes: np.ndarray, ranges: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions whose gram is the smallest of some stretch of ``span`` words, and the grams' hashes."""
    gram = min(gram, span)
    width = span - gram + 1
    n = len(hashes) - gram + 1
    if n < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=flat.U64)
    total = np.zeros(n, dtype=flat.U64)
    for j in range(gram):
        total = total * flat.STEP + hashes[j : n + j]
    total = flat.mix(total)
    least = total[: n - width + 1].copy()
    for j in range(1, width):
        np.minimum(least, total[j : n - width + 1 + j], out=least)
    end = np.repeat(ranges[1:], np.diff(ranges))
    inside = np.arange(len(least)) + span <= end[: len(least)]
    kept = np.zeros(n, dtype=bool)
    for j in range(width):
        kept[j : j + len(least)] |= inside & (total[j : j + len(least)] == least)
    at = np.flatnonzero(kept)
    return at, total[at]


def _lists(values: pa.Array, owners: np.ndarray, n: int) -> pa.ListArray:
    """One list of values for each of ``n`` owners; ``owners`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32()), values)


def _fingerprints(column: pa.Array, spans: list[int], gram: int) -> Iterator[tuple[flat.Piece, pa.ListArray]]:
    for piece in flat.pieces(column):
        found = flat.words(piece)
        hashes = flat.word_hashes(piece, found)
        parts = [_winnowed(hashes, found.ranges, span, gram) for span in spans]
        at = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, np.int64)
        prints = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, flat.U64)
        order = np.argsort(at, kind="stable")
        at, prints = at[order], prints[order]
        owner = np.searchsorted(found.ranges, at, side="right") - 1
        values = pa.StructArray.from_arrays(
            [pa.array(prints.view(np.int64)), pa.array((at - found.ranges[owner]).astype(np.int32))], ["print", "at"]
        )
        yield piece, _lists(values, owner, len(piece))


def _windows(data: bytes, start: np.ndarray, end: np.ndarray, at: np.ndarray, span: int) -> list[str]:
    """The lowered words of the windows that begin at the given words, joined by spaces."""
    tokens = {}
    out = []
    for first in at.tolist():
        for i in range(first, first + span):
            if i not in tokens:
                tokens[i] = data[start[i] : end[i]]
        out.append(b" ".join([tokens[i] for i in range(first, first + span)]).decode())
    return out


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Every window of every item: (item_id, words, n, prints), ``prints`` the window's fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in flat.pieces(batch["text"]):
                found = flat.words(piece)
                hashes = flat.word_hashes(piece, found)
                lowered = flat.LOWER[piece.data].tobytes()
                for i, count in enumerate(found.counts.tolist()):
                    n = min(window, count)
                    if not n:
                        continue
                    first = found.ranges[i]
                    at = np.arange(first, first + count - n + 1)
                    prints = [
                        _winnowed(hashes[a : a + n], np.array([0, n]), n, gram)[1].view(np.int64).tolist()
                        for a in at.tolist()
                    ]
                    ids = pa.array([batch["item_id"][piece.first + i].as_py()] * len(at), batch["item_id"].type)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids,
                            pa.array(_windows(lowered, found.start, found.end, at, n)),
                            pa.array([n] * len(at), pa.int32()),
                            pa.array(prints, pa.list_(pa.int64())),
                        ],
                        ["item_id", "words", "n", "prints"],
                    )

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words string, n int, prints array<bigint>")


def _with_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [flat.words(piece).counts for piece in flat.pieces(batch["body"])]
        counts = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        yield pa.RecordBatch.from_arrays([batch["document"], batch["digest"], counts], ["document", "digest", "n_words"])


def stretches(matches: DataFrame) -> DataFrame:
    """(digest, n_hit, spans): the matches of each text, with those that touch or overlap made one."""
    by_start = Window.partitionBy("digest").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (
        matches.select("digest", "start", "end", begins.alias("begins"))
        .withColumn("stretch", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("digest", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("digest")
        .agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def contamination(
    documents: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Benchmark words of every document: (document, n_words, n_hit, items, spans).

    ``document`` holds the input row, or those of its ``columns`` that are asked
    for; ``items`` the sorted ids (as strings) of the items with an occurring
    window; ``spans`` the hit stretches as first word and word after the last.
    """
    windows = stored(item_windows(items, window, gram), "item-windows")
    # At most `window` different lengths, however many items there are.
    spans = sorted(r.n for r in windows.select("n").distinct().collect())
    keyed = documents.select(F.struct(*(columns or ["*"])).alias("document"), text_digest().alias("digest"), F.col("text").alias("body"))

    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, prints in _fingerprints(batch["body"], spans, gram):
                yield pa.RecordBatch.from_arrays(
                    [batch["digest"].slice(piece.first, len(piece)), prints], ["digest", "prints"]
                )

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch["hits"].to_pylist()
            for piece in flat.pieces(batch["body"]):
                found = flat.words(piece)
                lowered = flat.LOWER[piece.data].tobytes()
                for i, count in enumerate(found.counts.tolist()):
                    first = found.ranges[i]
                    at = np.array(hits[piece.first + i])
                    for n in spans:
                        around = np.unique(at[:, None] - np.arange(n - min(gram, n) + 1))
                        around = around[(around >= 0) & (around + n <= count)]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([batch["digest"][piece.first + i].as_py()] * len(around), pa.binary()),
                                pa.array(around.astype(np.int32)),
                                pa.array((around + n).astype(np.int32)),
                                pa.array(_windows(lowered, found.start, found.end, around + first, n), pa.string()),
                            ],
                            ["digest", "start", "end", "words"],
                        )

    listed = windows.select(F.explode("prints").alias("print")).distinct()
    hits = (
        keyed.select("digest", "body")
        .mapInArrow(prints_of, "digest binary, prints array<struct<print: bigint, at: int>>")
        .select("digest", F.explode("prints").alias("p"))
        .select("digest", F.col("p.print").alias("print"), F.col("p.at").alias("at"))
        .join(listed, "print", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("at").alias("hits"))
    )
    candidates = (
        keyed.select("digest", "body")
        .join(hits, "digest")
        .mapInArrow(windows_of, "digest binary, start int, end int, words string")
    )
    # A passage's occurrences and the items that hold it are multiplied nowhere: both can be many.
    matches = stored(candidates.join(windows.select("words").distinct(), "words").distinct(), "benchmark-matches")
    held = (
        matches.select("digest", "words")
        .distinct()
        .join(windows.select("item_id", "words").distinct(), "words")
        .groupBy("digest")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    matched = stretches(matches).join(held, "digest")
    none = F.array().cast("array<string>")
    return (
        keyed.mapInArrow(_with_word_counts, keyed.drop("body").schema.add("n_words", "long"))
        .join(matched, "digest", "left")
        .select(
            "document",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", none).alias("items"),
            F.coalesce("spans", F.expr("cast(array() as array<struct<start: int, end: int>>)")).alias("spans"),
        )
    )


def is_contaminated(one_in: int = 20) -> Column:
    """Whether a row of ``contamination`` has hits, and at least one word in ``one_in`` is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
