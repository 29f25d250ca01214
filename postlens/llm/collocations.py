"""The phrases of two or three words that stick together most, by language.

Cutting a phrase after its first ``k`` words gives ``floor(1000000 * a * a / (l * r))``,
where ``a`` is how often the phrase occurs, ``l`` its first part and ``r`` the
rest; the lowest-scoring cut counts.  A phrase that mostly occurs inside a longer
one is dropped.

Long phrases grow from short ones, best first, by branch and bound:

1. Hashed counts of all words and pairs leave out what occurs too rarely.  A clash
   of hashes only makes a count too large, so nothing is lost.  What remains is
   counted again by its text, exactly.
2. No phrase scores more than its first two words' share of the first, so a
   pair's share bounds whatever grows from it.  Pairs are expanded from the
   highest bound down: the phrases that begin or end with them are counted.
   That also settles which expanded pairs a longer phrase replaces.
3. A language is done when ``keep`` phrases survive at or above the bound of
   all that was not expanded, ties included.  The others go on with a lower bound.

What is frequent or expanded is known to the tasks as a bitmap of hashes, of
a fixed size at most; a fuller one passes more phrases to the exact count.

Texts are split into pieces at ``.,;:!?`` and line breaks, pieces into words
at spaces and tabs, A-Z lowered; no phrase crosses pieces.  Null texts are empty and
a null language is ``und``.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm import flat
from postlens.session import stored

LEAST = 10
KEEP = 2000
# A bitmap has this many bits for a key, and so many in all at most (32 MB).
BITS_PER_KEY = 16
MOST_BITS = 1 << 28
# Hashes that a task counts before it passes them on.
HELD = 1 << 22

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IS_WORD = ~(BREAKS | np.isin(np.arange(256), list(b" \t")))
COUNTS = "lang string, size int, phrase string, n bigint"


class Phrases:
    """The words of a piece of texts, with a hash of each word and of each pair of neighbours."""

    def __init__(self, piece: flat.Piece, langs: pa.Array):
        found = flat.words(piece, IS_WORD)
        self.start, self.end = found.start, found.end
        self.data = flat.LOWER[piece.data].tobytes()
        # Languages are numbered within the piece; their hashes tell phrases of different ones apart.
        coded = langs.dictionary_encode()
        self.names = coded.dictionary.to_pylist()
        codes = np.asarray(coded.indices)
        text = np.repeat(np.arange(len(piece)), found.counts)
        self.lang = codes[text]
        salt = np.array([hash_of(name.encode()) for name in self.names], dtype=flat.U64)[self.lang]
        word = flat.span_hash(flat.prefix_hashes(piece.data, flat.LOWER_CODES), self.start, self.end)
        self.words = flat.mix(word ^ salt)
        breaks = np.concatenate([[0], np.cumsum(BREAKS[piece.data])])
        # Whether each word and the next are neighbours.
        self.joined = (text[1:] == text[:-1]) & (breaks[self.start[1:]] == breaks[self.end[:-1]])
        self.pairs = flat.mix(self.words[:-1] * flat.STEP + self.words[1:])

    @cached_property
    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, the same for equal words of one language only, and the words by number."""
        _, first, numbers = np.unique(self.words, return_index=True, return_inverse=True)
        if not self._equal(first[numbers]):  # different words share a hash
            known: dict[tuple[int, bytes], int] = {}
            spans = zip(self.lang.tolist(), self.start.tolist(), self.end.tolist())
            numbers = np.array([known.setdefault((lang, self.data[a:b]), len(known)) for lang, a, b in spans])
            first = np.unique(numbers, return_index=True)[1]
        texts = [self.data[a:b] for a, b in zip(self.start[first].tolist(), self.end[first].tolist())]
        return numbers, pa.array(texts, pa.binary()).cast(pa.string())

    def _equal(self, others: np.ndarray) -> bool:
        """Whether every word is the same as its one of ``others``, in text and language."""
        size = self.end - self.start
        if not (np.array_equal(size, size[others]) and np.array_equal(self.lang, self.lang[others])):
            return False
        data = np.frombuffer(self.data, dtype=np.uint8)
        at = np.arange(size.sum()) + np.repeat(self.start - np.cumsum(size) + size, size)
        return np.array_equal(data[at], data[at + np.repeat(self.start[others] - self.start, size)])

    def count(self, first: np.ndarray, size: int) -> pa.RecordBatch:
        """The phrases of ``size`` words from each of the ``first`` words on, with their counts."""
        numbers, words = self.numbered
        phrase = numbers[first]
        for k in range(1, size):
            if k > 1:  # small numbers again, so that the product fits
                phrase = np.unique(phrase, return_inverse=True)[1]
            phrase = phrase * len(words) + numbers[first + k]
        _, one, n = np.unique(phrase, return_index=True, return_counts=True)
        one = first[one]
        parts = [words.take(pa.array(numbers[one + k])) for k in range(size)]
        return self._counted(self.lang[one], size, pc.binary_join_element_wise(*parts, " "), n)

    def totals(self) -> pa.RecordBatch:
        """How many words each language has, as phrases of size 0."""
        n = np.bincount(self.lang, minlength=len(self.names))
        return self._counted(np.arange(len(n)), 0, pa.array([""] * len(n), pa.string()), n)

    def _counted(self, lang: np.ndarray, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        langs = pa.array(self.names, pa.string()).take(pa.array(lang))
        columns = [langs, pa.array(np.full(len(n), size, dtype=np.int32)), phrases, pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def hash_of(data: bytes) -> int:
    """A fixed 64-bit hash of a short string."""
    codes = np.frombuffer(data, dtype=np.uint8)
    return int(flat.mix(flat.span_hash(flat.prefix_hashes(codes), np.array([0]), np.array([len(codes)])))[0])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        for piece in flat.pieces(batch["text"]):
            yield Phrases(piece, batch["lang"].slice(piece.first, len(piece)))


def _hash_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all words and pairs with their counts."""

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate([*held, np.zeros(0, flat.U64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    held: list[np.ndarray] = []
    for found in _phrases(batches):
        held += [found.words, found.pairs[found.joined]]
        if sum(map(len, held)) > HELD:
            yield counted(held)
            held = []
    yield counted(held)


def _counts(rows: Callable[[Phrases], Iterator[pa.RecordBatch]]):
    """A task that counts the phrases which ``rows`` chooses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _phrases(batches):
            yield from rows(found)

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of pairs that are given as text."""
    for found in _phrases(batches):
        yield pa.RecordBatch.from_arrays([pa.array(found.pairs[found.joined].view(np.int64))], ["key"])


class Bitmap:
    """A set of 64-bit keys that may hold some others too."""

    def __init__(self, keys: DataFrame):
        spark, n = keys.sparkSession, keys.count()
        blocks = min(MOST_BITS, max(1 << 16, 1 << (n * BITS_PER_KEY).bit_length())) // 64
        block = F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(blocks - 1))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("key").bitwiseAND(F.lit(63)).cast("int"))
        found = keys.groupBy(block.alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros(blocks, dtype=flat.U64)
        bits[found["block"].to_numpy()] = found["bits"].to_numpy().view(flat.U64)
        self.shared = spark.sparkContext.broadcast(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bits = self.shared.value
        block = (keys >> flat.U64(6)) & flat.U64(len(bits) - 1)
        return (bits[block.astype(np.int64)] >> (keys & flat.U64(63))) & flat.U64(1) > 0


def _score(a: Column, left: Column, right: Column) -> Column:
    """Exact, as decimals of 38 digits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def _level(score: Column) -> Column:
    """Binary digits of a score; the frontier moves from level to level."""
    return F.length(F.bin(score))


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, Bitmap]:
    """Exact counts (lang, size, phrase, n) of words and pairs that occur ``least`` times; size 0 counts all words."""
    hashed = texts.mapInArrow(_hash_counts, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    often = Bitmap(stored(hashed.where(F.col("n") >= least).select("key"), "frequent-hashes"))

    def rows(found: Phrases) -> Iterator[pa.RecordBatch]:
        yield found.totals()
        yield found.count(np.flatnonzero(often.holds(found.words)), 1)
        yield found.count(np.flatnonzero(found.joined & often.holds(found.pairs)), 2)

    counts = texts.mapInArrow(_counts(rows), COUNTS).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(counts.where((F.col("n") >= least) | (F.col("size") == 0)), "phrase-counts"), often


def scored_pairs(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score, bound) of all frequent pairs."""
    words = counts.where("size = 1")
    left = words.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = words.select("lang", F.col("phrase").alias("second"), F.col("n").alias("r"))
    pairs = counts.where("size = 2").select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        F.substring_index("phrase", " ", 1).alias("first"),
        F.substring_index("phrase", " ", -1).alias("second"),
    )
    score, bound = _score(F.col("a"), F.col("l"), F.col("r")), _score(F.col("a"), F.col("a"), F.col("l"))
    joined = pairs.join(left, ["lang", "first"]).join(right, ["lang", "second"])
    return joined.select("lang", "phrase", "first", "second", "a", "l", "r", score.alias("score"), bound.alias("bound"))


def grown_phrases(texts: DataFrame, expanded: DataFrame, pairs: DataFrame, often: Bitmap, least: int) -> DataFrame:
    """(lang, phrase, a, l, r, score, parts) of the frequent phrases of three words that hold an expanded pair."""
    chosen = Bitmap(expanded.select("lang", F.col("phrase").alias("text")).mapInArrow(_keys, "key bigint"))

    def rows(found: Phrases) -> Iterator[pa.RecordBatch]:
        frequent, wanted = found.joined & often.holds(found.pairs), chosen.holds(found.pairs)
        yield found.count(np.flatnonzero(frequent[1:] & frequent[:-1] & (wanted[1:] | wanted[:-1])), 3)

    counts = texts.mapInArrow(_counts(rows), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("a"))
    left = pairs.select("lang", F.col("phrase").alias("start"), F.col("a").alias("n_start"), F.col("l").alias("n_first"))
    right = pairs.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("n_rest"), F.col("r").alias("n_last"))
    joined = (
        counts.where(F.col("a") >= least)
        .withColumn("start", F.substring_index("phrase", " ", 2))
        .withColumn("rest", F.substring_index("phrase", " ", -2))
        .join(left, ["lang", "start"])
        .join(right, ["lang", "rest"])
    )
    early = F.struct(_score(F.col("a"), F.col("n_first"), F.col("n_rest")).alias("score"), F.lit(1).alias("k"), F.col("n_first").alias("l"), F.col("n_rest").alias("r"))
    late = F.struct(_score(F.col("a"), F.col("n_start"), F.col("n_last")).alias("score"), F.lit(2).alias("k"), F.col("n_start").alias("l"), F.col("n_last").alias("r"))
    return joined.withColumn("cut", F.least(early, late)).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.array_distinct(F.array("start", "rest")).alias("parts")
    )


def collocations(documents: DataFrame, keep: int = KEEP, least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``keep`` best phrases of each language.

    Phrases occur ``least`` times or more; ``n`` counts all words of the
    language.  One is dropped if a longer one that holds it occurs at least half
    as often.  Ties go to the more frequent phrase, then to the first in byte order.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts, often = frequent_phrases(texts, least)
    pairs = stored(scored_pairs(counts), "scored-pairs")
    # The highest level with `keep` pairs at or above it; phrases that grow from them will replace some and add others.
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("level")))
    levels = pairs.groupBy("lang", _level(F.col("score")).alias("level")).count().withColumn("above", above)
    frontier = levels.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("above") >= keep, F.col("level"))), F.lit(1)).alias("from_level"))
    best = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    done: DataFrame | None = None
    frontier = stored(frontier, "frontier")
    while True:
        expanded = pairs.join(frontier, "lang").where(_level(F.col("bound")) >= F.col("from_level"))
        open_texts = texts.join(frontier.select("lang"), "lang", "left_semi")
        grown = stored(grown_phrases(open_texts, expanded, pairs, often, least), "grown-phrases")
        longer = grown.select("lang", F.explode("parts").alias("phrase"), F.col("a").alias("inside"))
        replaced = longer.groupBy("lang", "phrase").agg(F.max("inside").alias("inside"))
        survivors = (
            expanded.join(replaced, ["lang", "phrase"], "left")
            .where("inside is null or 100 * inside < 50 * a")
            .select("lang", "phrase", "a", "l", "r", "score")
            .unionByName(grown.drop("parts"))
            .join(frontier, "lang")
            .where(_level(F.col("score")) >= F.col("from_level"))
        )
        ranked = stored(survivors.withColumn("rank", best).where(F.col("rank") <= keep), "ranked-phrases")
        found = ranked.groupBy("lang").agg(F.max("rank").alias("found"))
        state = frontier.join(found, "lang", "left").withColumn(
            "settled", (F.col("from_level") == 1) | (F.coalesce("found", F.lit(0)) >= keep)
        )
        part = ranked.join(state.where("settled").select("lang"), "lang", "left_semi")
        done = part if done is None else done.unionByName(part)
        # Two levels down, scores are a quarter.
        frontier = stored(
            state.where("not settled").select("lang", F.greatest(F.col("from_level") - 2, F.lit(1)).alias("from_level")), "frontier"
        )
        if frontier.isEmpty():
            break
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return done.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
