"""Grouped counts, repeat collapsing and top-k.

All aggregates are built-in (``count``, ``max``, ``sum``), which Spark plans as
partial (map-side) plus final hash aggregates: a hot key is pre-combined in
every task before the shuffle, so a key holding a third of all rows sends one
row per task, not a third of the data, to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: Column | str, name: str = "post_count") -> DataFrame:
    """Rows per value of one key; null is a group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def count_by_composite_key(df: DataFrame, *keys: Column | str, name: str = "post_count") -> DataFrame:
    """Rows per combination of columns or computed expressions; nulls are groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def collapse_repeats(df: DataFrame, keys: Sequence[str], metrics: dict[str, str]) -> DataFrame:
    """One row per key holding the largest value of each metric (``{alias: column}``).

    ``dropDuplicates`` would keep an arbitrary row; ``max`` keeps the peak.
    """
    aggs = [F.max(src).alias(alias) for alias, src in metrics.items()]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("rows"))


def total_over_collapsed(
    df: DataFrame, keys: Sequence[str], totals: dict[str, str], count_name: str = "distinct_texts"
) -> DataFrame:
    """Re-aggregate collapsed rows on a prefix of their keys: sums and a row count.

    A sum over all-null values is null.
    """
    aggs = [F.sum(src).alias(alias) for alias, src in totals.items()]
    return df.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias(count_name))


def ranking_order(metric: str, keys: Sequence[str]) -> list[Column]:
    """Metric descending (nulls last), then keys ascending (nulls last)."""
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by metric descending, ties broken on the keys; adds ``rank``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    its own top ``k`` and only those rows reach the final single task.
    """
    order = ranking_order(metric, keys)
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str], metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """Top ``k`` rows of every group, with ``rank`` from 1 inside each group.

    ``row_number() <= k`` lets Spark insert a per-task group limit before the
    shuffle, so a group with a third of all rows still sends at most ``k``
    rows per task to its reducer.
    """
    w = Window.partitionBy(*group).orderBy(*ranking_order(metric, keys))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)
