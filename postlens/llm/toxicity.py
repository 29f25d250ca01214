"""Toxicity by a chain of linear classifiers, one per category.

The categories are predicted in turn.  Each model sees the words of the text
and the probabilities of the categories before it.  While training, those
probabilities come from models that did not see the row (out-of-fold), so a
later model learns how far they can be trusted on new texts.

Words count whole and by their beginnings, so inflected forms help each other.
The models are fitted by the caller's process on a sample of the labelled
documents, about ``max_training_rows`` chosen by a hash of the id.  They know
the ``VOCABULARY`` most frequent terms of that sample, and a term counts once
whatever the text's length.  Every document is then scored whole in the tasks.

Null and empty texts have no words and get the probability of a wordless text.
A document labelled more than once counts as in a category if any label says
so.  With no labelled document the probabilities are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm import flat
from postlens.operators.similar_sets import distinct_sorted

# In the order of the chain: the last one is the verdict.
CATEGORIES = ("low_quality", "toxic")
VOCABULARY = 32768
# Bytes of a word's beginning that count as a term too: inflected forms share them.
BEGINNINGS = (4, 6)
MAX_TRAINING_ROWS = 8_000
FOLDS = 3
# Weight of the absolute-value penalty, which leaves no weight to words that
# say nothing, so long texts gather no noise.
PENALTY = 0.005
# Common words slow the fit down: with far fewer steps it stops short.
STEPS = 250


@dataclass
class Occurrences:
    """Which known words occur in which text: pairs of text and word numbers, each once."""

    text: np.ndarray
    word: np.ndarray
    texts: int

    def __getitem__(self, chosen: np.ndarray) -> Occurrences:
        number = np.cumsum(chosen) - 1
        kept = chosen[self.text]
        return Occurrences(number[self.text[kept]], self.word[kept], int(chosen.sum()))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights[self.word], self.texts)


def _distinct_terms(piece: flat.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the words and word beginnings of a piece, each pair once, sorted by text."""
    found = flat.words(piece)
    prefixes = flat.prefix_hashes(piece.data, flat.LOWER_CODES)
    terms = [flat.mix(flat.span_hash(prefixes, found.start, found.end))]
    for i, size in enumerate(BEGINNINGS, 1):
        ends = np.minimum(found.start + size, found.end)
        terms.append(flat.mix(flat.span_hash(prefixes, found.start, ends) + flat.U64(i)))
    text = np.tile(np.repeat(np.arange(len(piece)), found.counts), len(terms))
    # Sorting by text and the hash's upper bits at once is much faster than by both in full.
    hashes = np.concatenate(terms) >> flat.U64(24)
    pairs = distinct_sorted(text.astype(flat.U64) << flat.U64(40) | hashes)
    return (pairs >> flat.U64(40)).astype(np.int64), pairs & flat.U64((1 << 40) - 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Linear:
    """A logistic model over known words and ``before`` earlier probabilities."""

    words: np.ndarray
    before: np.ndarray
    constant: float

    def predict(self, rows: Occurrences, before: np.ndarray) -> np.ndarray:
        return _sigmoid(rows.sums(self.words) + before @ self.before + self.constant)


def fit(rows: Occurrences, before: np.ndarray, labels: np.ndarray, size: int) -> Linear:
    """Logistic regression with an absolute-value penalty, by accelerated proximal steps."""
    k, n = before.shape[1], max(1, rows.texts)
    # Rare terms are scaled up, or their weights would need many more steps.
    scale = np.sqrt(n / np.maximum(np.bincount(rows.word, minlength=size), 1))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = _sigmoid(rows.sums(w[:size] * scale) + before @ w[size:-1] + w[-1]) - labels
        return np.concatenate([np.bincount(rows.word, miss[rows.text], size) * scale, before.T @ miss, [miss.sum()]]) / n

    # The largest eigenvalue bounds the curvature, and so the step.
    v = np.ones(size + k + 1)
    for _ in range(15):
        v /= np.linalg.norm(v) or 1
        s = rows.sums(v[:size] * scale) + before @ v[size:-1] + v[-1]
        v = np.concatenate([np.bincount(rows.word, s[rows.text], size) * scale, before.T @ s, [s.sum()]]) / n
    step = 3.5 / max(float(np.linalg.norm(v)), 1e-9)
    w = ahead = np.zeros(size + k + 1)
    w[-1] = np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5))
    momentum = 1.0
    for _ in range(STEPS):
        moved = ahead - step * gradient(ahead)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - step * PENALTY, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = moved + (momentum - 1) / following * (moved - w)
        w, momentum = moved, following
    return Linear(w[:size] * scale, w[size:-1], float(w[-1]))


def fit_chain(rows: Occurrences, labels: np.ndarray, folds: np.ndarray, size: int) -> list[Linear]:
    """One model for each column of ``labels``; row ``i`` belongs to fold ``folds[i]``."""
    models, before = [], np.zeros((rows.texts, 0))
    for wanted in labels.T:
        models.append(fit(rows, before, wanted, size))
        if len(models) == labels.shape[1]:
            break
        unseen = np.zeros(rows.texts)
        for fold in range(FOLDS):
            out = folds == fold
            unseen[out] = fit(rows[~out], before[~out], wanted[~out], size).predict(rows[out], before[out])
        before = np.column_stack([before, unseen])
    return models


def _training_sample(
    documents: DataFrame, labels: DataFrame, categories: tuple[str, ...], max_rows: int
) -> pa.Table:
    """(fold, is_<category>..., words) of about ``max_rows`` labelled documents."""
    wanted = [f"is_{c}" for c in categories]
    known = (
        labels.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*[F.max(F.col(c).cast("double")).alias(c) for c in wanted])
        .dropna()
    )
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in flat.pieces(batch["body"]):
                text, hashes = _distinct_terms(piece)
                ends = pa.array(np.searchsorted(text, np.arange(len(piece) + 1)), pa.int32())
                found = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64)))
                rest = batch.slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([rest["fold"], *[rest[c] for c in wanted], found], ["fold", *wanted, "words"])

    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(FOLDS)).alias("fold")
    texts = documents.select("doc_id", F.col("text").alias("body")).join(sample, "doc_id")
    schema = "fold bigint, " + "".join(f"{c} double, " for c in wanted) + "words array<bigint>"
    return texts.select(fold, *wanted, "body").mapInArrow(run, schema).toArrow()


@dataclass
class Chain:
    """The fitted models and the terms that they know, by hash."""

    vocabulary: np.ndarray
    models: list[Linear]

    def known(self, text: np.ndarray, hashes: np.ndarray, texts: int) -> Occurrences:
        place = np.searchsorted(self.vocabulary, hashes)
        place[place == len(self.vocabulary)] = 0
        kept = self.vocabulary[place] == hashes if len(self.vocabulary) else np.zeros(len(hashes), dtype=bool)
        return Occurrences(text[kept], place[kept], texts)


def _fitted(sample: pa.Table, categories: tuple[str, ...]) -> Chain:
    """The chain for a training sample."""
    lists = sample["words"].combine_chunks() if sample.num_rows else pa.array([], pa.list_(pa.int64()))
    hashes = lists.flatten().to_numpy(zero_copy_only=False).view(flat.U64)
    seen, times = np.unique(hashes, return_counts=True)
    chain = Chain(np.sort(seen[np.lexsort((seen, -times))[:VOCABULARY]]), [])
    if sample.num_rows:
        wanted = np.column_stack([sample[f"is_{c}"].to_numpy() for c in categories])
        folds = sample["fold"].to_numpy()
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        rows = chain.known(text, hashes, len(lists))
        # The fit takes long and needs the known terms only.
        del sample, lists, hashes, seen, times, text
        chain.models = fit_chain(rows, wanted, folds, len(chain.vocabulary))
    return chain


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    columns: list[str] | None = None,
) -> DataFrame:
    """Every document with its probability of each category: (document, <category>...).

    ``labels`` has ``doc_id`` and a 0/1 column ``is_<category>`` for each
    category; ``document`` holds the input row, or those of its ``columns`` that
    are asked for.
    """
    chain = _fitted(_training_sample(documents, labels, categories, max_training_rows), categories)
    document = F.struct(*(columns or ["*"])).alias("document")
    rows = documents.select(document)
    schema = T.StructType([*rows.schema, *(T.StructField(c, T.DoubleType()) for c in categories)])
    # A text that is part of the document isn't sent to the tasks a second time.
    inside = "text" in schema["document"].dataType.names
    if not inside:
        rows = documents.select(document, F.col("text").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in flat.pieces(pc.struct_field(batch["document"], "text") if inside else batch["body"]):
                rows = chain.known(*_distinct_terms(piece), len(piece))
                scores = np.zeros((len(piece), 0))
                for model in chain.models:
                    scores = np.column_stack([scores, model.predict(rows, scores)])
                if not chain.models:
                    scores = np.zeros((len(piece), len(categories)))
                yield pa.RecordBatch.from_arrays(
                    [batch["document"].slice(piece.first, len(piece)), *map(pa.array, np.ascontiguousarray(scores.T))],
                    ["document", *categories],
                )

    return rows.mapInArrow(run, schema)
