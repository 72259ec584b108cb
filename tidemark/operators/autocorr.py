"""Autocovariances by lag products in one window pass and one aggregate.

The series is demeaned with a window average, lagged products for every
lag are formed in the same day-ordered window, and one ``groupBy`` sums
them. Partial autocorrelations and Yule-Walker coefficients are then
computed from the reduced row of each series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType


def autocovariances(df: DataFrame, keys: list[str], order: str, col: str, max_lag: int) -> DataFrame:
    """Per key: ``T``, ``mean`` and ``acov`` (lags 0..max_lag, divisor T, full-sample mean).

    Rows are taken as consecutive in ``order`` (callers pass one run of
    consecutive periods).
    """
    wa = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(order)
    c = df.select(*keys, order, (F.col(col) - F.avg(col).over(wa)).alias("_c"), F.avg(col).over(wa).alias("_m"))
    prods = c.select(*keys, "_m", (F.col("_c") * F.col("_c")).alias("_p0"),
                     *[(F.col("_c") * F.lag("_c", k).over(w)).alias(f"_p{k}") for k in range(1, max_lag + 1)])
    agg = prods.groupBy(*keys).agg(F.count("*").alias("T"), F.first("_m").alias("mean"),
                                   *[F.coalesce(F.sum(f"_p{k}"), F.lit(0.0)).alias(f"_s{k}")
                                     for k in range(max_lag + 1)])
    acov = F.array(*[F.col(f"_s{k}") / F.col("T") for k in range(max_lag + 1)])
    return agg.select(*keys, "T", "mean", acov.alias("acov"))


def durbin_levinson(r: np.ndarray) -> np.ndarray:
    """Partial autocorrelations phi_kk for k = 1..len(r) from autocorrelations r(1..)."""
    p = len(r)
    out = np.full(p, np.nan)
    phi = np.zeros(0)
    for k in range(1, p + 1):
        if k == 1:
            pkk = r[0]
            phi = np.array([pkk])
        else:
            num = r[k - 1] - np.dot(phi, r[k - 2::-1][:k - 1])
            den = 1.0 - np.dot(phi, r[:k - 1])
            pkk = num / den if den != 0 else np.nan
            phi = np.concatenate([phi - pkk * phi[::-1], [pkk]])
        out[k - 1] = pkk
    return out


@pandas_udf(ArrayType(DoubleType()))
def pacf_from_acf(acf: pd.Series) -> pd.Series:
    return acf.apply(lambda a: durbin_levinson(np.asarray(a, dtype=float)).tolist())


@pandas_udf(ArrayType(DoubleType()))
def yule_walker_coef(acf: pd.Series) -> pd.Series:
    def solve(a):
        r = np.asarray(a, dtype=float)
        p = len(r)
        R = np.array([[1.0 if i == j else r[abs(i - j) - 1] for j in range(p)] for i in range(p)])
        return np.linalg.solve(R, r).tolist()
    return acf.apply(solve)
