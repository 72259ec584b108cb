"""Series files: two-column ``date,<ID>`` text files, one series per file.

Published macro series commonly arrive as one small CSV per series whose
header names the series. Reading each file as one text keeps its header
next to its rows, so a whole folder of files with different headers becomes
one long panel in a single scan, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F


@contextmanager
def listing_in_lots(spark: SparkSession) -> Iterator[None]:
    """Let Spark list many folders with about three tasks per core. By default each folder gets its own task, which takes far longer than the listing."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(3 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_series_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Long panel ``(series, ts, value)`` from ``date,<ID>`` files; a non-numeric value (such as ".") is null.

    Each file is opened once and read whole: a series is short, as its span is fixed.
    """
    with listing_in_lots(spark):
        raw = spark.read.schema("value string").text(paths, wholetext=True)
    head = F.regexp_substr("value", F.lit(r"(?im)^ *date *,[^\r\n]*"))
    # The name comes in a step of its own: beside the explode, Spark would search the whole text again for every line.
    named = raw.select(F.trim(F.split(head, ",", 2).getItem(1)).alias("series"), "value")
    lines = named.select("series", F.explode(F.split("value", r"\r\n|\r|\n")).alias("line"))
    parts = F.split("line", ",", 2)
    data = lines.select("series", F.trim(parts.getItem(0)).alias("a"), F.trim(F.get(parts, F.lit(1))).alias("b"))
    return data.filter(F.col("series").isNotNull() & (F.lower("a") != "date") & (F.col("a") != "")).select(
        "series", F.to_date("a").alias("ts"), F.col("b").try_cast("double").alias("value"))


def merge_extracts(parts: list[DataFrame], keys=("series", "ts")) -> DataFrame:
    """Concatenate extracts of the same series; for a repeated key keep the row of the earliest part."""
    tagged = None
    for i, p in enumerate(parts):
        t = p.withColumn("_part", F.lit(i))
        tagged = t if tagged is None else tagged.unionByName(t)
    w = Window.partitionBy(*keys).orderBy("_part")
    return tagged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "_part")


def import_extracts(spark: SparkSession, extracts: list[str]) -> DataFrame:
    """One panel from folders of series files, the older downloads first: ``code, date, value, extract``.

    Where several extracts hold a date of a series, the first one's value stays. ``extract`` numbers, from 1, the one it came from.
    """
    parts = [read_series_files(spark, path).withColumn("extract", F.lit(i)) for i, path in enumerate(extracts, 1)]
    return merge_extracts(parts).select(F.col("series").alias("code"), F.col("ts").alias("date"), "value", "extract")
