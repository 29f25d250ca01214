"""Exact duplicates by block naming: equal texts, and only those, get one name.

Texts are compared after lowering A-Z; null counts as empty.

1. Every text is cut into blocks of ``block`` characters.  The distinct blocks
   are sorted, and a block's place in that order is its integer name.
2. Adjacent names of a text are paired, and the distinct pairs are sorted and
   named in the same way, until each text has a single name.

Equal names mean equal contents at every level, so no two texts are ever taken
for copies by a hash.  Blocks are looked up by a 128-bit fingerprint instead of
their contents; the table of distinct contents proves that no two of them share
one, and other fingerprints are taken if they do.  Blocks and pairs that many
documents share are combined in each task before they are shuffled.  Only the
first level moves text; later levels move integers, and a text of ``n`` blocks
takes ``log2(n)`` of them.

Rows are told apart by id and text: rows that repeat both count as copies of
each other and get the same result.  All rows of a group that carry its largest
id stay.  A null id is smaller than any other; in a group of null ids all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.session import stored

BLOCK_CHARACTERS = 8192
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z lowered, every other character as it is (``lower`` is faster where all are ASCII)."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _places(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Name the rows of a table of distinct rows by their place in sorted order."""
    return distinct.sortWithinPartitions(*by).select(*by, F.monotonically_increasing_id().alias("name"))


def _block_names(blocks: DataFrame, seed: int) -> DataFrame:
    """Each row of ``blocks`` with its block's name in place of the block."""
    prints = [F.xxhash64(F.lit(seed + i), "content").alias(f"print{i}") for i in (0, 1)]
    printed = stored(blocks.withColumns({f"print{i}": prints[i] for i in (0, 1)}), "blocks")
    names = stored(
        _places(printed.select("print0", "print1", "content").distinct(), ["print0", "print1"]), "block-names"
    )
    clash = names.groupBy("print0", "print1").count().where("count > 1")
    if not clash.isEmpty():
        return _block_names(printed.select(*blocks.columns), seed + 2)
    return printed.drop("content").join(names, ["print0", "print1"]).drop("print0", "print1")


def text_names(documents: DataFrame, block: int = BLOCK_CHARACTERS) -> DataFrame:
    """One row per document: (doc_id, text_sha256, level, name); equal (level, name) means equal texts."""
    text = F.coalesce(lower_ascii(F.col("text")), F.lit(""))
    count = F.greatest(F.ceil(F.length("body") / block), F.lit(1)).cast("int")
    # One pass over the text, however long it is.
    cut = F.regexp_extract_all("body", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    blocks = documents.select("doc_id", text.alias("body")).select(
        "doc_id",
        F.sha2("body", 256).alias("text_sha256"),
        F.posexplode(F.when(F.col("body") == "", F.array(F.lit(""))).otherwise(cut)).alias("at", "content"),
        count.alias("n"),
    )
    rows = stored(_block_names(blocks, 0), "named-blocks")
    key = ["doc_id", "text_sha256"]
    longest = rows.agg(F.max("n")).first()[0] or 1
    done = [rows.where("n = 1").select(*key, F.lit(0).alias("level"), "name")]
    # One row per text from here on; rows that repeat id and text come back at the end.
    repeats = rows.where("n > 1 and at = 0").groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    current, level = rows.where("n > 1").select(*key, "at", "name", "n"), 0
    while longest > 1 << level:
        level += 1
        left, right = (F.max(F.when(F.col("at") % 2 == side, F.col("name"))) for side in (0, 1))
        pairs = stored(
            current.groupBy(*key, F.floor(F.col("at") / 2).cast("int").alias("half"), "n").agg(
                left.alias("first"), F.coalesce(right, F.lit(-1)).alias("second")
            ),
            "pairs",
        )
        names = stored(_places(pairs.select("first", "second").distinct(), ["first", "second"]), "pair-names")
        current = stored(
            pairs.join(names, ["first", "second"]).select(*key, F.col("half").alias("at"), "name", "n"), "named-pairs"
        )
        done.append(current.where(F.col("n") <= 1 << level).select(*key, F.lit(level).alias("level"), "name"))
        current = current.where(F.col("n") > 1 << level)
    out = done[0]
    for part in done[1:]:
        again = part.join(repeats, (part.doc_id.eqNullSafe(repeats.doc_id)) & (part.text_sha256 == repeats.text_sha256))
        out = out.unionByName(
            again.select(part.doc_id, part.text_sha256, "level", "name", F.explode(F.sequence(F.lit(1), "rows")).alias("i")).drop("i")
        )
    return out


def exact_duplicates(documents: DataFrame, block: int = BLOCK_CHARACTERS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per document, dropped ones too.

    ``keep_id`` is the largest id of the document's group of equal texts.
    """
    named = text_names(documents, block)
    groups = named.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
