"""The training-text operators against plain Python on small tables, odd rows included.

All texts are invented for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import pathlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    flat,
    ngram_join,
    secret_scan,
    token_counts,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, source string, n_chars long, digest string, words string"
# Digits of base 26 written as letters only.
LETTERS = str.maketrans("0123456789", "qrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdéß") for _ in range(rng.randrange(2, 8))) for _ in range(300)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(12)]
    near = prose[0].split()
    near[5] = "Changed"
    long = "\n".join(" ".join(rng.choice(vocabulary) for _ in range(30)) for _ in range(60))
    shared = " ".join(prose[2].split()[10:40])
    return [
        *prose, prose[1], prose[1].upper(), " ".join(near), f"start {shared} end", long, long,
        f"{shared}\n\n{prose[3]}\n", None, "", " ", "\n\n", "a", "A", "one two three", "É é", "x" * 900, "x" * 900 + "y",
    ]


@pytest.fixture(scope="module")
def documents(spark):
    """Rows with repeated and null ids, and columns named like the operators' own."""
    rows = [(i, t, "tests/a" if i % 2 else None, len(t or ""), "d", "w") for i, t in enumerate(texts())]
    rows += [rows[0], (None, "no id", None, 5, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_few_pretokens_are_remembered(tokenizer):
    """Ever new words, made up for the test, don't fill a task's memory, and forgetting some changes no ids."""
    bpe = byte_bpe.ByteBPE(tokenizer)
    text = " ".join(np.base_repr(i, 26).translate(LETTERS) for i in range(150_000, 160_000))
    first = bpe.encode(text).tolist()
    for start in range(0, 300_000, 10_000):
        bpe.encode(" ".join(np.base_repr(i, 26).translate(LETTERS) for i in range(start, start + 10_000)))
        assert len(bpe.known) <= 200_000
    assert bpe.encode(text).tolist() == first


def test_ascii_texts_are_split_like_others():
    rng = random.Random(3)
    characters = [chr(i) for i in range(128)] + list("'s'tr'elvmd  \n\t")
    for _ in range(3000):
        text = "".join(rng.choice(characters) for _ in range(40))
        assert byte_bpe.ASCII_SPLIT.findall(text) == byte_bpe.SPLIT.findall(text)


def plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("block", [7, 8192])
def test_exact_duplicates(documents, empty, block):
    rows = documents.collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[lowered(r.text)].append(r.doc_id)
    expected = []
    for r in rows:
        ids = groups[lowered(r.text)]
        keep = max((i for i in ids if i is not None), default=None)
        expected.append((r.doc_id, keep, len(ids), r.doc_id == keep, hashlib.sha256(lowered(r.text).encode()).hexdigest()))
    if block == 7:  # the longest text needs many levels
        documents = documents.where("text is null or length(text) < 400")
        short = {hashlib.sha256(lowered(r.text).encode()).hexdigest() for r in documents.collect()}
        expected = [e for e in expected if e[4] in short]
    assert plain(exact_dedup.exact_duplicates(documents, block).collect()) == sorted(expected, key=repr)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_texts_of_several_megabytes_are_compared(spark):
    long = "Añ 😀\r\n\u2028" * 600_000
    rows = [(1, long), (2, long.upper().replace("Ñ", "ñ")), (3, long + "x"), (4, None)]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (4, 1)}


def test_contamination(spark, documents, empty):
    passage = " ".join(texts()[2].split()[10:40])
    items = [(1, passage), (10, passage.upper()), (2, "one, two"), (3, None), (4, "!"), (5, texts()[4])]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = WORD.findall(lowered(text))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add(str(item))
    expected = []
    for r in documents.collect():
        words, hit, found = WORD.findall(lowered(r.text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected.append((r.doc_id, len(words), len(hit), sorted(found)))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(documents, table).select("document.doc_id", "n_words", "n_hit", "items")
    assert plain(found.collect()) == sorted(expected, key=repr)
    assert decontamination.contamination(empty, table).count() == 0
    assert decontamination.contamination(documents, table.limit(0)).where("n_hit > 0").count() == 0


def test_a_long_text_with_many_separate_hits(spark):
    n = 60_000
    text = "listed word, " + "other listed word. " * n
    rows = [(1, text), (2, text), (3, "listed")]
    items = [(1, "listed word"), (2, "Listed Word"), (3, "absent")]
    found = decontamination.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).select("document.doc_id", "n_words", "n_hit", "items", F.size("spans").alias("spans"))
    whole = (3 * n + 2, 2 * n + 2, ["1", "2"], n + 1)
    assert plain(found.collect()) == [(1, *whole), (2, *whole), (3, 1, 0, [], 0)]


def test_signatures_agree_as_often_as_sets_do():
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(120)]
    both = np.array(values[:100] + values[20:], dtype=np.uint64)  # 80 of 120 are shared
    signed = flat.signatures(both, np.array([0, 100, 200, 200]), 2001)
    assert abs((signed[0] == signed[1]).mean() - 80 / 120) < 0.05
    assert (signed[2] == np.iinfo(np.uint32).max).all()


def test_similar_documents(documents, empty):
    rows = documents.collect()
    sets = []
    for r in rows:
        words = WORD.findall(lowered(r.text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        [j for j, b in enumerate(sets) if i != j and (a == b or len(a & b) >= 0.8 * len(a | b) - 1e-9)]
        for i, a in enumerate(sets)
    ]
    expected = []
    for i, r in enumerate(rows):
        group, new = {i}, [i]
        while new:
            new = [k for j in new for k in links[j] if k not in group]
            group.update(new)
        first = min((rows[j].doc_id for j in group if rows[j].doc_id is not None), default=None)
        expected.append((r.doc_id, first, len(links[i])))
    found = ngram_join.similar_documents(documents).cache()
    assert plain(found.select("doc_id", "class_id", "n_links").collect()) == sorted(expected, key=repr)
    assert ngram_join.first_of_each(documents, found).count() == found.select("component").distinct().count()
    assert ngram_join.similar_documents(empty).count() == 0


def test_prefixes_connect_the_sets_that_share_them(spark):
    rng = random.Random(11)
    # Paths of three sizes of family, the largest spread over several tasks.
    stems = [rng.getrandbits(44) for _ in range(40)]
    paths = [[(rng.choice(stems[: 5 if i % 2 else 40]) << 20) + (rng.randrange(3) << 10) + rng.randrange(3) for _ in range(2)] for i in range(900)]
    signed = [(i, [p - (1 << 64) if p >> 63 else p for p in own]) for i, own in enumerate(paths)]
    links = ngram_join.forest_links(spark.createDataFrame(signed, "id long, paths array<long>").repartition(7)).collect()
    for tree_bits, further in ((44, 0), (54, 1), (64, 2)):
        def groups(pairs):
            root = list(range(900))
            def top(i):
                while root[i] != i:
                    i = root[i]
                return i
            for a, b in pairs:
                root[max(top(a), top(b))] = min(top(a), top(b))
            return [top(i) for i in range(900)]

        first = {}
        expected = [(i, first.setdefault((t, p >> (64 - tree_bits)), i)) for i, own in enumerate(paths) for t, p in enumerate(own)]
        assert groups((r.src, r.dst) for r in links if r.further >= further) == groups(expected)
        # A link says no more than its two sets share.
        assert all(
            any(a >> (64 - tree_bits) == b >> (64 - tree_bits) for a, b in zip(paths[r.src], paths[r.dst])) for r in links if r.further == further
        )


def test_tokens_round_trip(documents, empty, tokenizer):
    encoded = byte_bpe.encode(documents, tokenizer, offsets=True)
    decoded = byte_bpe.decode(encoded, tokenizer).collect()
    assert sorted(byte_bpe.decoded_text(bytes(r.decoded)) for r in decoded) == sorted(r.text or "" for r in documents.collect())
    bpe = byte_bpe.ByteBPE(tokenizer)
    ids = bpe.encode("a 😀").tolist()
    assert bpe.offsets("a 😀", bpe.encode("a 😀")).tolist()[0] == 0
    assert "�" in byte_bpe.decoded_text(bpe.decode(ids[:-1]))  # the last character is cut
    assert byte_bpe.encode(empty, tokenizer).count() == 0


def test_counts_follow_edits(documents, tokenizer):
    bpe, rng = byte_bpe.ByteBPE(tokenizer), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "'", "'re", "12", "é", "!", " word"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(400)))
        tree = token_counts.CountTree(text, bpe)
        for _ in range(3):
            start = rng.randrange(len(text) + 1)
            end = min(len(text), start + rng.randrange(20))
            tree.edit(start, end, new := "".join(rng.choice(parts) for _ in range(rng.randrange(5))))
            text = text[:start] + new + text[end:]
            assert tree.total == len(bpe.encode(text))
    assert token_counts.counts_after_edits(documents, tokenizer).count() == documents.count()


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block")]
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://A.NET/x?y": ("a.net", "/x", "net/", "block"),
        "http://net": ("net", "", None, "allow"), "ftp://q.Example.net/en/a#b": ("q.example.net", "/en/a", "example.net/en/", "allow"),
        "http://badnet/": ("badnet", "/", None, "allow"), "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    expected = [(i, *e) for i, e in enumerate(urls.values())]
    for blocks in (1, 1 << 16):  # one block passes nearly everything to the join
        assert plain(url_filter.judge_urls(pages, table, blocks).collect()) == sorted(expected, key=repr)
    assert url_filter.judge_urls(pages, table.limit(0)).where("verdict = 'block'").count() == 0


def test_toxicity_learns_from_labels(spark, documents):
    # Invented insults mark the toxic texts.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" fiend oaf" if i % 12 == 0 else "")) for i in range(800)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.where("doc_id < 500").select(
        "doc_id", F.lit(0).alias("is_low_quality"), (F.col("doc_id") % 12 == 0).cast("int").alias("is_toxic")
    )
    found = toxicity.toxicity(texts, labels).where("document.doc_id >= 500").select("document.doc_id", "toxic").collect()
    assert all((r.toxic >= 0.5) == (r.doc_id % 12 == 0) for r in found)
    assert toxicity.toxicity(documents, labels.limit(0)).where("toxic != 0").count() == 0


def test_toxicity_needs_little_memory_for_many_texts():
    column = pa.array(["some words of a text " * 100] * 4000)
    tracemalloc.start()
    for piece in flat.pieces(column):
        toxicity._distinct_terms(piece)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 80 << 20


def test_toxicity_learns_insults_that_are_common(spark):
    # Invented insults: half of the texts are toxic and each of those has both.
    rng = random.Random(4)
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" fiend oaf" if i % 2 else "")) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.where("doc_id < 400").select("doc_id", F.lit(0).alias("is_low_quality"), (F.col("doc_id") % 2).alias("is_toxic"))
    found = toxicity.toxicity(texts, labels).where("document.doc_id >= 400").select("document.doc_id", "toxic").collect()
    assert all((r.toxic >= 0.5) == (r.doc_id % 2 == 1) for r in found)


def test_secrets(spark, empty):
    # Invented credentials and long invented words.
    rng = random.Random(2)

    def key() -> str:
        return "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))

    rows = [(i, f"the word of password {key()} or the {'longishword' * 2} word of the", "src") for i in range(60)]
    documents = spark.createDataFrame([*rows, (60, None, None), (61, "", "x")], "doc_id long, text string, source string")
    found = secret_scan.scan(documents).collect()
    assert len(found) == 120
    assert all(r.is_secret == r.value.startswith("AKIA") for r in found)
    assert secret_scan.scan(empty).count() == 0


def test_every_key_like_run_of_a_word_is_found(spark):
    # Made-up credentials.
    name, first, second = "AWS_SECRET_ACCESS_KEY", "wJalrMadeUpForThisTest0123456789", "ghp_MadeUpToo0123456789abcdefghijklmnopq"
    rows = [
        (1, f"export {name}={first} done", "a"),
        (2, f'{{"id":"{first}","token":"{second}"}}', "b"),
        (3, f"see ({second})", "c"),
    ]
    found = secret_scan.findings(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert plain(found.select("doc_id", "place", "run", "value", "before", "after").collect()) == [
        (1, 1, 0, name, "export", first),
        (1, 1, 1, first, name, "done"),
        (2, 0, 0, first, "id", second),
        (2, 0, 1, second, "token", ""),
        (3, 1, 0, second, "see", ""),
    ]
