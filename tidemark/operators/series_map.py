"""Grouped-map harness: run a NumPy function on each series in time order.

Used where the computation is a sequential recursion or a per-series search
(filters, smoothers, lag selection, data-driven bandwidths). A macro series
spans a fixed calendar, so one group always fits in one task; Spark
parallelizes across series. Filters on the series key must be applied
before the grouped map, because Catalyst cannot push them through it.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into the session's shuffle partition count.

    Model fits are CPU-bound on a few kilobytes per group. An explicit
    partition count keeps adaptive execution from coalescing those small
    shuffle partitions into one task, so the fits run in parallel; the
    grouped map that follows reuses this partitioning without a new shuffle.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def gather(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into about three parts per core, for fits that run side by side within a task.

    A pass over time costs little more for a hundred series than for one, so many small tasks would take longer.
    """
    n = min(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 3 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def per_series(df: DataFrame, keys: list[str], order: str, cols: list[str],
               fn: Callable[[pd.DataFrame], list[dict]], schema: str) -> DataFrame:
    """Apply ``fn`` to each key's rows sorted by ``order``; ``fn`` returns output rows as dicts; absent entries are null."""
    names = [c.strip().split()[0] for c in schema.split(",")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order).reset_index(drop=True)
        rows = fn(pdf) or []
        return pd.DataFrame([[row.get(name) for name in names] for row in rows], columns=names)

    staged = df.select(*keys, order, *[c for c in cols if c not in keys and c != order])
    return spread(staged, keys).groupBy(*keys).applyInPandas(run, schema)
