"""Inputs shared by the jobs: the final panel and derived growth series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.periods import period_index, periods_per_year
from tidemark.operators.transforms import all_positive, lag_exact, log_growth, longest_run
from tidemark.sources.panel import final_values, series_attributes
from tidemark.sources.tables import read_table


def panel(spark: SparkSession, root: str, concepts: list[str] | None = None,
          frequencies: list[str] | None = None) -> DataFrame:
    """Final value per (series_id, ts) with series attributes and a period index.

    Filters on the series dimension are applied before the join, and the
    observations are reduced to final values first, so the join sees one row
    per period.
    """
    attrs = series_attributes(read_table(spark, root, "series"))
    if concepts:
        attrs = attrs.filter(F.col("concept").isin(concepts))
    if frequencies:
        attrs = attrs.filter(F.col("frequency").isin(frequencies))
    fin = final_values(read_table(spark, root, "observations"))
    return fin.join(attrs, "series_id").withColumn("pidx", period_index("ts", "frequency"))


def with_growth(df: DataFrame, scale=100.0, annualize: bool = False, name: str = "x") -> DataFrame:
    """Adds ``name = scale * (ln v(t) - ln v(t-1))`` over adjacent periods.

    With ``annualize`` the scale is multiplied by the periods per year.
    """
    sc = F.lit(float(scale)) * periods_per_year("frequency") if annualize else float(scale)
    return df.withColumn(name, log_growth("value", sc))


def growth_run(df: DataFrame, scale=100.0, annualize: bool = False, positive_series: bool = True,
               min_len: int = 0, name: str = "x") -> DataFrame:
    """Growth on each series' longest run of consecutive growth values (ties: latest).

    With ``positive_series`` only series whose every final value is positive
    are kept. Adds ``pos`` (1..run_len) and ``run_len``.
    """
    if positive_series:
        df = all_positive(df)
    g = with_growth(df, scale, annualize, name)
    run = longest_run(g, name)
    return run.filter(F.col("run_len") >= min_len) if min_len else run


def level_run(df: DataFrame, log_if_positive: bool = True, scale: float = 1.0, min_len: int = 0,
              name: str = "y") -> DataFrame:
    """Levels (``ln v`` when every value of the series is positive, else ``v``) on the longest run."""
    w = Window.partitionBy("series_id")
    minv = F.min("value").over(w)
    y = F.when(minv > 0, F.lit(scale) * F.log("value")).otherwise(F.col("value")) if log_if_positive \
        else F.col("value")
    run = longest_run(df.withColumn(name, y), name)
    return run.filter(F.col("run_len") >= min_len) if min_len else run


def lagged(df: DataFrame, col: str, lags: int, prefix: str | None = None, keys=("series_id",)) -> DataFrame:
    """Adds ``<prefix>1..<prefix>lags``: exact calendar lags of ``col``."""
    prefix = prefix or f"{col}_l"
    for k in range(1, lags + 1):
        df = df.withColumn(f"{prefix}{k}", lag_exact(col, k, list(keys)))
    return df
