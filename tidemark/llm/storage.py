"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the folder that all executors share and read back: compressed, and without what led to it."""
    path = work_dir(table.sparkSession, name, fresh=True)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
