"""Group documents whose SimHash fingerprints differ in at most ``RADIUS`` bits.

1. A fingerprint has a bit for each bit of a 64-bit hash, set if more than half
   of the document's shingles have it set.  Documents with the same fingerprint
   go on as one.
2. Two fingerprints within the radius have a common neighbour half-way: every
   fingerprint is sent to all variants of itself within half the radius, 65 of
   them for a radius of two, and those that meet at a variant are linked.  All
   fingerprints at a variant lie within the radius of each other, so linking each
   to the next one there loses no connection, and a variant has at most as many
   of them as there are variants of one.
3. Connected fingerprints form a component.

Words are what stands between ASCII blanks, A-Z lowered; a shingle is
``SHINGLE_WORDS`` of them, repeats counted.  A text of fewer words has one
shingle of all of them.  Null, empty and blank texts have fingerprint zero,
which is linked like any other.  Repeated rows are documents of their own; rows
without an id take part but never name a component.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postlens.operators.graphs import connected_components
from postlens.session import stored

BITS = 64
RADIUS = 2
SHINGLE_WORDS = 3
SEED = 42
# Bytes of a text that are split into words at once.
PART_BYTES = 1 << 20
BLANK = re.compile(rb"[ \t-\r]")
# A fingerprint is frequent if more than one in so many documents has it.
FREQUENT = 1000


def _parts(data: bytes) -> Iterator[bytes]:
    """A text in parts that end between words."""
    begin = 0
    while begin < len(data):
        blank = BLANK.search(data, begin + PART_BYTES)
        end = blank.start() if blank else len(data)
        yield data[begin:end]
        begin = end


def _bits_set(shingles: Iterator[bytes], count: int) -> np.ndarray:
    """How many of the shingles' hashes have each bit set, the lowest first."""
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)


def fingerprint(data: bytes) -> int:
    """The fingerprint of a UTF-8 text, as a signed 64-bit number."""
    ones, total, words = np.zeros(BITS, dtype=np.int64), 0, []
    for part in _parts(data.lower()):
        words += part.split()
        count = len(words) - SHINGLE_WORDS + 1
        if count > 0:
            ones += _bits_set(map(b" ".join, zip(*[islice(words, i, None) for i in range(SHINGLE_WORDS)])), count)
            total += count
            words = words[count:]
    if not total and words:
        ones, total = _bits_set(iter([b" ".join(words)]), 1), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        found = [fingerprint(text.as_py() or b"") for text in texts]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {kind}, fingerprint bigint")


def ball(radius: int) -> list[int]:
    """The masks, as signed numbers, that flip up to ``radius`` bits."""
    masks = [sum(1 << bit for bit in flipped) for n in range(radius + 1) for flipped in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def links(different: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``radius`` bits of each other; each is given once."""
    if radius % 2:
        raise ValueError("the radius must be even: fingerprints meet half-way")
    masks = F.array(*[F.lit(mask).cast("long") for mask in ball(radius // 2)])
    variants = different.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    before = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    met = variants.select(before.alias("src"), F.col("fingerprint").alias("dst")).where("src is not null")
    return met.where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius).distinct()


def near_copies(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links.
    """
    rows = stored(fingerprints(documents), "fingerprints")
    different = stored(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "different-fingerprints"
    )
    parts = connected_components(different.select(F.col("fingerprint").alias("node")), links(different, radius))
    named = different.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = named.groupBy("label").agg(F.min("first").alias("component_id"))
    named = stored(named.join(firsts, "label").select("fingerprint", "component_id", "copies"), "fingerprint-components")
    # Frequent fingerprints, fewer than FREQUENT, go to the documents; the others' documents are never many in a task.
    total = different.agg(F.sum("copies")).first()[0] or 0
    frequent = F.broadcast(named.where(F.col("copies") * FREQUENT > total).drop("copies"))
    rare = named.where(F.col("copies") * FREQUENT <= total).drop("copies")
    return rows.join(frequent, "fingerprint").unionByName(rows.join(rare, "fingerprint")).select("doc_id", "fingerprint", "component_id")
