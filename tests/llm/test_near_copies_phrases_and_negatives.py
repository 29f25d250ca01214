"""SimHash groups, phrases and hard negatives against plain Python on small tables.

All texts and vectors are invented for these tests.
"""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from postlens.llm import collocations, hard_negatives, queries, simhash

# Columns named like the operators' own come along.
DOCUMENTS = "doc_id long, text string, lang string, fingerprint string, phrase string, n long"
EMBEDDINGS = "vec_id long, embedding array<float>, label int, id string, vector string"


def texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abCdéß東") for _ in range(rng.randrange(1, 5))) for _ in range(40)]
    prose = ["".join(rng.choice(vocabulary) + rng.choice("  \t.,\n ") for _ in range(300)) for _ in range(25)]
    near = [p[:-40] + "changed end" for p in prose[:8]]
    odd = [None, "", " \n\t", "one", "two  words", "ONE", "a\x00b \x1c c d", "x" * 5000, "A b c. a B c! A B", " ".join(["so"] * 400)]
    return [(t, rng.choice(["en", "fr", None, "und"])) for t in [*prose, *near, prose[0], prose[0].upper(), *odd]]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, lang, "f", "p", i) for i, (t, lang) in enumerate(texts())]
    rows += [rows[0], (None, "no id", None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_fingerprint_components(documents, radius):
    rows = documents.collect()
    prints = [expected_fingerprint(r.text) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = [(r.doc_id, p, smallest[g]) for r, p, g in zip(rows, prints, group)]
    found = [(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_copies(documents, radius).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(t or "" for t, _ in texts())
    monkeypatch.setattr(simhash, "PART_BYTES", 7)
    assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == expected_fingerprint(text)
    assert simhash.fingerprint(b"one two") & (1 << 64) - 1 == expected_fingerprint("one two")


def test_a_radius_must_be_even(documents):
    with pytest.raises(ValueError, match="even"):
        simhash.near_copies(documents, 3)


def test_no_documents(documents):
    none = documents.where("false")
    assert simhash.near_copies(none).count() == 0
    assert collocations.collocations(none).count() == 0


def expected_phrases(rows, keep: int, least: int) -> list[tuple]:
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for row in rows:
        lang = row.lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (row.text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in often.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in often.items():
            if len(p) == 2 and inside[p] and 100 * inside[p] >= 50 * a:
                continue
            score, _, left, right = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, b" ".join(p), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("keep,least", [(5, 2), (40, 3), (2000, 10)])
def test_phrases(documents, keep, least):
    found = sorted(tuple(r) for r in collocations.collocations(documents, keep, least).collect())
    assert found == expected_phrases(documents.collect(), keep, least)
    assert found


def test_a_full_bitmap_changes_nothing(documents, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_BITS", 64)
    found = sorted(tuple(r) for r in collocations.collocations(documents, 5, 2).collect())
    assert found == expected_phrases(documents.collect(), 5, 2)


def test_phrases_of_words_with_one_hash_are_counted_apart():
    texts = pa.record_batch({"text": ["A b\tc  a b. c", "é É x", "", "a b c a b"], "lang": ["de", "fr", "fr", "fr"]})
    (found,) = collocations._phrases([texts])
    found.words[:] = 7
    counted = found.count(np.flatnonzero(found.joined), 2).to_pylist()
    counts = {(r["lang"], r["phrase"]): r["n"] for r in counted}
    german, french = {"a b": 2, "b c": 1, "c a": 1}, {"é É": 1, "É x": 1, "a b": 2, "b c": 1, "c a": 1}
    assert counts == {("de", p): n for p, n in german.items()} | {("fr", p): n for p, n in french.items()}


def vectors() -> list[tuple]:
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.2) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = rng.randrange(4)
        rows.append((i, [c + rng.gauss(0, 0.15) for c in centres[label]], label))
    rows[10] = (10, rows[20][1], rows[20][2])  # ties
    odd = [(500, None, 1), (501, [0.1, None], 1), (502, [math.inf] * 6, 1), (503, [math.nan] * 6, 2), (504, [0.2] * 6, None)]
    odd += [(505, [0.5], 1), (520, [], 3), (540, [0.0] * 6, 2), (560, [1e6] * 6, 0), (None, [0.1] * 6, 1), (600, [0.1] * 6, 77)]
    return [(*r, "id", "vector") for r in [*rows, rows[40], *odd]]


def expected_negatives(rows, every: int) -> list[tuple]:
    usable = {}
    for r in rows:
        if r.vec_id is not None and r.label is not None and r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding):
            usable[r.vec_id] = r.label, [math.floor(256 * c) for c in r.embedding]
    found = []
    for anchor in (i for i in usable if i % every == 0):
        label, vector = usable[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (_, v) in usable.items()}
        best = sorted(usable, key=lambda i: (-scores[i], i))
        for p in [i for i in best if usable[i][0] == label and i != anchor][:5]:
            fits = [i for i in best if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found += [(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fits[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 50, "group_anchors": 7}])
def test_hard_negatives(spark, sizes):
    table = spark.createDataFrame(vectors(), EMBEDDINGS)
    found = hard_negatives.hard_negatives(table, F.col("id") % 20 == 0, **sizes)
    assert sorted(tuple(r) for r in found.collect()) == expected_negatives(table.collect(), 20)
    assert hard_negatives.hard_negatives(table.where("false"), F.col("id") % 20 == 0).count() == 0


class CountedReads:
    """Sorted lists that count how often they are read."""

    def __init__(self, order: np.ndarray):
        self.order, self.times = order, 0

    def __getitem__(self, part):
        self.times += 1
        return self.order[part]


@pytest.mark.parametrize("kind", ["many dimensions", "few dimensions", "never negative", "ties", "zeros", "beyond floats"])
def test_anchors_search_sorted_lists_together(kind):
    rng = np.random.default_rng(9)
    vectors = rng.integers(-200, 200, (1000, 40 if kind == "many dimensions" else 3)).astype(float)
    vectors = {"never negative": np.abs(vectors), "ties": vectors // 100, "zeros": vectors * 0, "beyond floats": vectors.astype(np.int64) * 2**21 + 1}.get(kind, vectors)
    ids, anchors, k = np.arange(1000) * 3, vectors[:150], 4
    wanted = rng.random((len(anchors), len(ids))) < 0.5
    windows = [[(-math.inf, math.inf), (-50, 3000), (9, 8)]] * len(anchors)
    lists = hard_negatives.SortedLists(ids, ids % 2, vectors)
    lists.order = reads = CountedReads(lists.order)
    for anchor, usable, of_windows, found in zip(anchors, wanted, windows, lists.search(anchors, wanted, windows, k), strict=True):
        scores = vectors @ anchor
        for (low, high), (places, given) in zip(of_windows, found, strict=True):
            fits = [i for i in np.flatnonzero(usable) if low <= scores[i] <= high]
            assert places.tolist() == sorted(fits, key=lambda i: (-scores[i], i))[:k]
            assert given.tolist() == scores[places].tolist()
    # From both ends, not for each anchor; in many dimensions every row is met long before the lists end.
    assert reads.times <= (4 if kind == "many dimensions" else 10)


def test_fingerprints_are_given_in_hex(spark, data_root):
    found = queries.near_fingerprints(spark, f"{data_root}/sf0.001")
    assert found.where(~F.col("fingerprint").rlike("^[0-9a-f]{16}$")).count() == 0
