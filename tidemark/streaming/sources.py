"""Streaming readers over the raw tables.

A landing folder of parquet files is read with the file source, which
tracks processed files in the query's checkpoint, so a restarted query
resumes where it stopped. A single parquet file is read through a one-file
glob, since the file source otherwise expects a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import attach
from tidemark.sources.tables import SCHEMAS, table_path


def _stream_path(path: str) -> str:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over table ``name`` under ``root`` (a file or a folder of files)."""
    return stream_path(spark, table_path(root, name), name, max_files_per_trigger)


def stream_path(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame with the declared schema of table ``name`` over ``path``."""
    attach(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))
