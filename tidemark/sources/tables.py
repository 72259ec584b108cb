"""Explicit schemas for the raw tables, and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import attach

SCHEMAS: dict[str, T.StructType] = {
    "series": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("region_code", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("concept", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("adjusted", T.BooleanType()),
        T.StructField("description", T.StringType()),
        T.StructField("first_period", T.DateType()),
        T.StructField("discontinued", T.BooleanType()),
    ]),
    "observations": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("ts", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("release", T.IntegerType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]),
    "forecasts": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("spec", T.StringType()),
        T.StructField("origin", T.DateType()),
        T.StructField("h", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("se", T.DoubleType()),
        T.StructField("lo_95", T.DoubleType()),
        T.StructField("hi_95", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]),
    "recessions": T.StructType([
        T.StructField("interval_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "instruments": T.StructType([
        T.StructField("instrument_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("listed", T.DateType()),
        T.StructField("delisted", T.DateType()),
        T.StructField("tick_size", T.DoubleType()),
    ]),
    "daily_bars": T.StructType([
        T.StructField("instrument_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "ticks": T.StructType([
        T.StructField("tick_id", T.LongType()),
        T.StructField("instrument_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("venue", T.StringType()),
        T.StructField("cond", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table from ``root`` with its declared schema."""
    attach(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
