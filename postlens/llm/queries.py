"""The operators on the tables of a data folder: ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each function takes ``(spark, data_dir)`` and returns one row per document or
page.  Texts and token lists are given as SHA-256 digests, which are easy to
compare; the operators themselves return the real ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (
    byte_bpe,
    collocations,
    decontamination,
    exact_dedup,
    ngram_join,
    secret_scan,
    simhash,
    token_counts,
    url_filter,
)
from postlens.llm import toxicity as chain
from postlens.sources.tables import read_table

TOXIC_FROM = 0.5
# Site rules: host, path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, is_low_quality, is_toxic) from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("is_low_quality"), F.col("toxic").alias("is_toxic")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): every text encoded and decoded again."""
    definition = byte_bpe.read_tokenizer(tokenizer_file())
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), definition)
    return byte_bpe.decode(encoded, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, low_quality, toxic, is_toxic): the chain's probabilities and its verdict."""
    scored = chain.toxicity(
        read_table(spark, data_dir, "documents"), toxicity_labels(spark, data_dir), columns=["doc_id"]
    )
    return scored.select("document.doc_id", *chain.CATEGORIES, (F.col("toxic") >= TOXIC_FROM).alias("is_toxic"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) against the ``benchmark`` table."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), columns=["doc_id"]
    )
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page under the site rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): groups of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, class_id, n_links): groups of similar texts."""
    return ngram_join.similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")


def token_counts_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document before and after its e-mail addresses are masked."""
    definition = byte_bpe.read_tokenizer(tokenizer_file())
    return token_counts.counts_after_edits(read_table(spark, data_dir, "documents"), definition)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like finding in the documents, and whether it is a secret; the value itself is given as a digest."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "place", F.sha2("value", 256).alias("value_sha256"), "length", "probability", "is_secret")


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents connected by fingerprints of at most two different bits."""
    found = simhash.near_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sticky_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the 2,000 phrases of each language that stick together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
