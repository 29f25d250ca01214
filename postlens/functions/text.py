"""Text column expressions: tokens, case-folded tags, keyword rules.

Everything here is a built-in Spark expression (regex, higher-order array
functions), so it runs inside whole-stage code generation on the executors and
works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of letters, digits and underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# Runs of every other character, which separate tokens.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}_]+"

# Unicode whitespace, for normalising texts.
WHITESPACE_RUN = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text, in order, repeats kept; null for null text.

    Splitting on separator runs gives exactly the maximal token runs (plus
    empty strings at the ends, removed), and is much faster than extracting
    matches one by one.
    """
    return F.array_remove(F.split(F.lower(_col(text)), SEPARATOR_PATTERN, -1), "")


def normalize_spaces(text: Column | str) -> Column:
    """Trim surrounding whitespace and collapse inner whitespace runs to one space."""
    stripped = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(stripped, WHITESPACE_RUN, " ")


def is_blank(text: Column | str) -> Column:
    """True for empty text or text made only of spaces, tabs and carriage returns."""
    return _col(text).rlike(r"^[ \t\r]*\z")


def is_whitespace_only(text: Column | str) -> Column:
    """True for empty text or text made only of (Unicode) whitespace."""
    return _col(text).rlike(r"(?U)^\s*$")


def casefolded_tags(entities: Column | str = "hashtagEntities") -> Column:
    """Lower-cased texts of a hashtag entity array, null texts skipped.

    No Unicode normalisation: composed and decomposed spellings stay distinct.
    """
    lowered = F.transform(_col(entities), lambda e: F.lower(e["text"]))
    return F.filter(lowered, lambda t: t.isNotNull())


def first_hashtag(entities: Column | str = "hashtagEntities") -> Column:
    """Text of the first hashtag entity; null when the array is null or empty.

    ``get`` returns null past the end, where ANSI ``[0]`` would raise.
    """
    return F.get(_col(entities), 0)["text"]


def occurrences_and_presence(values: Column) -> Column:
    """Array of (value, occ, present) structs for counting an array column.

    Every element gives (value, 1, 0) and every distinct element (value, 0, 1),
    so after one explode, ``sum(occ)`` counts occurrences and ``sum(present)``
    counts rows holding the value, in a single linear pass per row.
    """
    every = F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(1).alias("occ"), F.lit(0).alias("present")))
    once = F.transform(
        F.array_distinct(values), lambda v: F.struct(v.alias("value"), F.lit(0).alias("occ"), F.lit(1).alias("present"))
    )
    return F.concat(every, once)


def keyword_alternatives(keyword: Column | str) -> Column:
    """Parse a typed keyword into its alternatives.

    The keyword is lower-cased (no Unicode normalisation) and split on commas;
    each part becomes the list of its tokens in order, parts without tokens are
    dropped.  The result is empty when no alternative remains.
    """
    parts = F.split(F.lower(_col(keyword)), ",")
    per_part = F.transform(parts, lambda p: F.array_remove(F.split(p, SEPARATOR_PATTERN, -1), ""))
    return F.filter(per_part, lambda toks: F.size(toks) > 0)


def matches_alternatives(text: Column | str, alternatives: Column) -> Column:
    """True when the text holds every token of at least one alternative.

    Matching is on whole tokens, so ``apple`` does not match ``pineapple`` and
    ``#Food`` matches ``food``.  Null text never matches.
    """
    text_tokens = tokens(text)
    hit = F.exists(
        alternatives,
        lambda alt: F.forall(alt, lambda tok: F.array_contains(text_tokens, tok)),
    )
    return F.when(_col(text).isNull(), F.lit(False)).otherwise(F.coalesce(hit, F.lit(False)))


def alternatives_literal(alternatives: list[list[str]]) -> Column:
    """Parsed keyword alternatives as a constant ``array<array<string>>`` column."""
    return F.array(*[F.array(*[F.lit(tok) for tok in alt]) for alt in alternatives]).cast("array<array<string>>")


def matches_keyword(text: Column | str, keyword: str | list[list[str]]) -> Column:
    """Keyword filter for one typed keyword (see ``keyword_alternatives``).

    Pass the alternatives already parsed (``postlens.streaming.capture.
    validate_keyword``) to keep the keyword out of the per-row work.
    """
    if isinstance(keyword, str):
        return matches_alternatives(text, keyword_alternatives(F.lit(keyword)))
    return matches_alternatives(text, alternatives_literal(keyword))


def link_host(url: Column | str) -> Column:
    """Host of a URL: text after ``://`` up to ``/``, ``?``, ``#``, ``:`` or the end, lower-cased.

    Null for null or scheme-less URLs.
    """
    u = _col(url)
    return F.when(u.contains("://"), F.lower(F.regexp_extract(u, r"://([^/?#:]*)", 1)))


def client_name(source: Column | str) -> Column:
    """Client name from a stored HTML anchor such as ``<a href=..>Client</a>``.

    The text between the first ``>`` and the following ``</a>`` when the
    source starts with ``<a``; otherwise the source itself.
    """
    s = _col(source)
    anchor = r"(?s)^<a[^>]*>(.*?)</a>"
    return F.when(s.rlike(anchor), F.regexp_extract(s, anchor, 1)).otherwise(s)
