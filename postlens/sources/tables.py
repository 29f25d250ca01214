"""Readers for the archived tables of a data folder.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only
declare the scan; callers select the columns they need so Catalyst prunes
nested fields and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.schema import POST_SCHEMA
from postlens.sources import files


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archived table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet post archive, read with the declared post schema."""
    return spark.read.schema(POST_SCHEMA).parquet(table_path(data_dir, "posts"))


def read_capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_lines")


def read_capture_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capture_runs")


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def read_post_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_labels")


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream over a table reads: (folder, file-name filter or None).

    A table kept as a folder of files is streamed directly, picking up files
    as they land; a table kept as a single file is streamed from its folder
    with a filter on its file name, since a file stream reads folders.
    """
    path = table_path(data_dir, name)
    if files.is_dir(spark, path):
        return path, None
    return data_dir.rstrip("/"), f"{name}.parquet"
