"""Record encodings: JSON post lines, ranking result lines and their numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encode_json(df: DataFrame) -> Column:
    """One single-line JSON object holding every column of a row, nested fields included.

    ``to_json`` escapes line breaks inside strings, so the line never contains
    a raw newline; null fields are omitted.
    """
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def ranking_line(keys: Sequence[str], values: Sequence[Column]) -> Column:
    """A result line ``{"k1":"v1",...},``: every value a JSON string, null as ``null``.

    Values are properly escaped by ``to_json``, and the key order is kept.
    """
    fields = [
        F.coalesce(v.cast("string"), F.lit("null")).alias(k) for k, v in zip(keys, values)
    ]
    return F.concat(F.to_json(F.struct(*fields)), F.lit(","))


def strip_record_separator(line: Column | str) -> Column:
    """Remove trailing whitespace, one trailing comma, then whitespace again."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\s*,?\s*$", "")


def number_or_zero(value: Column | str) -> Column:
    """Integer value of a text, trimmed of spaces; anything else gives 0.

    An optional sign followed by decimal digits within the bigint range gives
    that integer; ``null``, empty, ``NaN``, ``1.5`` or ``1e3`` give 0.
    """
    c = F.col(value) if isinstance(value, str) else value
    trimmed = F.trim(c)
    as_long = F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("long"))
    return F.coalesce(as_long, F.lit(0).cast("long"))
