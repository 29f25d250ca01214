"""Chart series read back from written ranking files.

A ranking line is ``{"key":"value",...}`` followed by a comma.  Files written
by hand or by older report runs are dirty: blank lines, ``,\\r`` endings,
unescaped quotes, padded or non-integer numbers.  Lines that are not one JSON
object are set aside with their position; numbers that are not plain integers
count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.records import number_or_zero, strip_record_separator
from postlens.functions.text import is_blank
from postlens.sources.capture_files import STRICT_JSON

LABEL_KEYS = ["idioma", "lugar", "identificador", "hashtag"]
NUMBER_KEYS = ["cantidad", "numero"]
# The label key of each ranking folder's lines (the first key of each line).
LABEL_KEY_BY_RANKING = {
    "Idiomas": "idioma",
    "Lugares": "lugar",
    "InfluenciaFavoritos": "identificador",
    "InfluenciaSeguidores": "identificador",
    "Hashtags": "hashtag",
}
_RECORD_SCHEMA = "idioma string, lugar string, hora string, identificador string, numero string, hashtag string, cantidad string"


def classify_report_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with the parsed ``record`` map (null when the line does not parse)."""
    body = strip_record_separator("line")
    schema = _RECORD_SCHEMA + ", _corrupt_record string"
    record = F.from_json(body, schema, STRICT_JSON)
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))
    ok = alone & body.rlike(r"(?s)^\s*\{.*\}\s*$") & record.isNotNull() & record["_corrupt_record"].isNull()
    return lines.where(~is_blank("line")).select("*", F.when(ok, record).alias("record"))


def report_chart_series(lines: DataFrame) -> DataFrame:
    """(report_id, ranking, rank, label, number) for every kept result line."""
    c = classify_report_lines(lines).where(F.col("record").isNotNull())
    r = F.col("record")
    # The label is the value of the record's first key, null if that is null.
    first_key = F.get(F.json_object_keys(strip_record_separator("line")), F.lit(0))
    label = F.coalesce(*[F.when(first_key == key, r[key]) for key in sorted(set(LABEL_KEY_BY_RANKING.values()))])
    number = number_or_zero(F.coalesce(*[r[k] for k in NUMBER_KEYS]))
    w = Window.partitionBy("report_id", "ranking").orderBy("line_no")
    return c.select(
        "report_id",
        "ranking",
        F.row_number().over(w).cast("int").alias("rank"),
        label.alias("label"),
        number.alias("number"),
    )


def rejected_report_lines(lines: DataFrame) -> DataFrame:
    """The non-blank lines that do not parse, with their position."""
    return classify_report_lines(lines).where(F.col("record").isNull()).drop("record")


def scale_to_leader(series: DataFrame) -> DataFrame:
    """Add share_of_leader: each number over the largest of its series (null when that is 0)."""
    leader = F.max("number").over(Window.partitionBy("report_id", "ranking"))
    return series.withColumn(
        "share_of_leader", F.when(leader != 0, F.col("number") / leader).cast("double")
    )


def ranking_label_history(series: DataFrame) -> DataFrame:
    """Per (ranking, label): reports it appeared in, best rank and largest number."""
    return series.groupBy("ranking", "label").agg(
        F.countDistinct("report_id").alias("reports"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("number").alias("max_number"),
    )


def read_ranking_files(spark: SparkSession, report_dirs: list[str] | str) -> DataFrame:
    """Read written ranking folders back as lines: (report_dir, ranking, line_no, line).

    Each ranking file is read whole, so line numbers are exact; the ranking is
    the name of the file's folder and the report the folder above it.
    """
    paths = [report_dirs] if isinstance(report_dirs, str) else list(report_dirs)
    files = spark.read.option("wholetext", True).text([f"{p.rstrip('/')}/*/part-*" for p in paths])
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    lines = files.select(
        F.element_at(parts, -3).alias("report_dir"),
        F.element_at(parts, -2).alias("ranking"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n$", ""), "\n")).alias("pos", "line"),
    )
    return lines.select("report_dir", "ranking", (F.col("pos") + 1).alias("line_no"), "line")


def ranking_series(
    ranking: DataFrame, label: Column | str, value: Column | str, order: Column | str = "rank", by: Sequence[str] = ()
) -> DataFrame:
    """Reduce rankings to ordered (``*by``, rank, label, value) chart series; repeated labels stay.

    ``by`` names the columns that tell several rankings apart, such as report and
    ranking; without them the table is one ranking, already cut to its top rows.
    """
    lab = F.col(label) if isinstance(label, str) else label
    val = F.col(value) if isinstance(value, str) else value
    ordered = F.col(order) if isinstance(order, str) else order
    return ranking.select(
        *by,
        F.row_number().over(Window.partitionBy(*by).orderBy(ordered)).cast("int").alias("rank"),
        lab.cast("string").alias("label"),
        val.alias("value"),
    )
