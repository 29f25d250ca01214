"""Find secrets in documents: wide candidates, then a random forest that removes false positives.

Any run of 16 or more key-like characters is a finding.  A forest over the
finding's length, changes between kinds of characters, share covered by
dictionary words, path and neighbouring words says which ones are secrets.  It
learns from labelled findings; ``labels_by_format`` labels those whose format
leaves no doubt, for a start without reviewed ones.  Formats are no feature, so
the forest must tell secrets of unknown formats by the rest.

The dictionary is the ``DICTIONARY_WORDS`` most frequent words of all documents.
Null and empty texts have no findings.  Everything runs as Spark functions.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import stored

KEY_LIKE = r"[A-Za-z0-9+/_\-]{16,}"
NAME = r"[\p{L}0-9_\-]+"
KNOWN_KEY = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z\-]{10,})$"
HEXADECIMAL = r"^[0-9a-f]{16,}$"
CREDENTIAL_WORDS = r"(?i)pass|pwd|secret|token|key|auth|credential|bearer"
TEST_PATHS = r"(?i)test|example|sample|fixture|mock"
DICTIONARY_WORDS = 1000
MAX_TRAINING_ROWS = 50_000
FEATURES = ["length", "changes", "covered", "test_path", "named", "assigned", "word_before", "word_after"]


def findings(documents: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, path, place, run, lead, value, before, after) of every key-like run.

    ``place`` counts the document's words from 0 and ``run`` the key-like runs
    of a word.  ``lead`` is the word's text between the run before it, if any,
    and this one.  The nearest name in the word, such as that of a variable,
    counts as the word before a run.
    """
    words = F.split(F.coalesce("body", F.lit("")), r"\s+")
    at = F.filter(
        F.sequence(F.lit(1), F.size("words")),
        lambda i: (F.length(F.element_at("words", i)) >= 16) & F.element_at("words", i).rlike(KEY_LIKE),
    )

    def near(i: Column) -> Column:
        return F.coalesce(F.try_element_at("words", i), F.lit(""))

    found = documents.select("doc_id", F.col(path).alias("path"), F.col("text").alias("body")).withColumn("words", words)
    found = found.select(
        "doc_id",
        "path",
        F.explode(
            F.transform(
                at,
                lambda i: F.struct(
                    (i - 1).alias("place"),
                    near(i).alias("word"),
                    F.concat_ws(" ", F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i - 1, F.lit(2)))).alias("before"),
                    near(i + 1).alias("after"),
                ),
            )
        ).alias("f"),
    ).select("doc_id", "path", "f.*")
    found = found.withColumns({"runs": F.regexp_extract_all("word", F.lit(KEY_LIKE), F.lit(0)), "leads": F.split("word", KEY_LIKE, -1)})

    def finding(value: Column, i: Column) -> Column:
        lead = F.get("leads", i)
        names = F.regexp_extract_all(F.concat(F.coalesce(F.get("runs", i - 1), F.lit("")), lead), F.lit(NAME), F.lit(0))
        return F.struct(
            i.alias("run"),
            lead.alias("lead"),
            value.alias("value"),
            F.concat_ws(" ", F.when((i == 0) & (F.col("before") != ""), F.col("before")), F.try_element_at(names, F.lit(-1))).alias("before"),
            F.coalesce(F.get("runs", i + 1), F.col("after")).alias("after"),
        )

    # Each finding takes only its own part of the word along: a word can be a whole file without spaces.
    return found.select("doc_id", "path", "place", F.explode(F.transform("runs", finding)).alias("f")).select("doc_id", "path", "place", "f.*")


def dictionary(documents: DataFrame, size: int = DICTIONARY_WORDS) -> Column:
    """The most frequent words of three or more letters, longest first."""
    words = documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) >= 3")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    listed = sorted((r.word for r in top.collect()), key=lambda w: (-len(w), w))
    return F.from_json(F.lit(json.dumps(listed)), "array<string>")


def with_features(found: DataFrame, words: Column) -> DataFrame:
    value = F.col("value")
    left_over = F.aggregate(words, F.lower(value), lambda rest, w: F.replace(rest, w, F.lit("")))
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"
    is_word = r"^[\p{L}]+[.,;]?$"
    return found.withColumns(
        {
            "length": F.length(value).cast("double"),
            "changes": F.regexp_count(value, F.lit(changes)) / F.length(value),
            "covered": 1 - F.length(left_over) / F.length(value),
            "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double"),
            "named": F.col("before").rlike(CREDENTIAL_WORDS).cast("double"),
            "assigned": F.concat_ws(" ", "before", "lead").rlike("[=:]").cast("double"),
            "word_before": F.element_at(F.split("before", " "), -1).rlike(is_word).cast("double"),
            "word_after": F.col("after").rlike(is_word).cast("double"),
        }
    )


def labels_by_format(found: DataFrame) -> DataFrame:
    """(value, is_secret) of findings that their format decides: known keys and named hex strings, or letters only."""
    secret = F.col("value").rlike(KNOWN_KEY) | (F.col("value").rlike(HEXADECIMAL) & (F.col("named") == 1))
    plain = F.col("value").rlike(r"^[A-Za-z/_\-]+$") & (F.col("named") == 0)
    label = F.when(secret, 1.0).when(plain, 0.0)
    return found.select("value", label.alias("is_secret")).where("is_secret is not null").distinct()


def scan(documents: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every finding with its features, ``probability`` of being a secret and ``is_secret``.

    ``labelled`` has ``value`` and a 0/1 ``is_secret``; a value labelled both
    ways counts as a secret.  Without any labelled finding all stay, with no
    probability.
    """
    found = stored(with_features(findings(documents, path), dictionary(documents)), "findings")
    labels = (labels_by_format(found) if labelled is None else labelled).groupBy("value").agg(
        F.max(F.col("is_secret").cast("double")).alias("label")
    )
    training = found.dropDuplicates(["value"]).join(labels.dropna(), "value")
    share = min(1.0, MAX_TRAINING_ROWS / max(1, training.count()))
    training = training.where(F.pmod(F.xxhash64("value"), F.lit(1_000_000)) < share * 1_000_000)
    if training.isEmpty():
        return found.withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=1).fit(assembler.transform(training))
    scored = forest.transform(assembler.transform(found))
    probability = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
    return scored.select(found["*"], probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
