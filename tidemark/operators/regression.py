"""Least squares per key through cross-product (Gram) aggregation.

Spark reduces each key's rows to the cross-products of its centred columns
in one aggregation; the k x k solve then runs on that reduced row (one per
key) inside ``mapInPandas``. Rows never leave their partition and no group
is collected. Centring by the key's means before forming products keeps
the normal equations well conditioned.

A model row holds: the keys, ``n``, ``k``, ``coef`` (intercept first when
fitted), ``se``, ``cov`` (k x k, row-major), ``rss``, ``tss``, ``r2``,
``sigma2`` (RSS / (n - k)) and ``status`` (``ok`` or ``singular``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from tidemark.functions.distributions import t_pvalue


def gram(df: DataFrame, keys: list[str], cols: list[str], center: bool = True) -> DataFrame:
    """Per key: ``n``, ``means`` and the upper triangle of the cross-product matrix.

    ``cross`` holds the m x m matrix row-major. With ``center`` the products
    are of deviations from the key's means (a window average on the same
    partitioning as the aggregation, so no extra shuffle).
    """
    w = Window.partitionBy(*keys)
    if center:
        staged = df.select(*keys, *[(F.col(c) - F.avg(c).over(w)).alias(f"_d{i}") for i, c in enumerate(cols)],
                           F.array(*[F.avg(c).over(w) for c in cols]).alias("_means"))
    else:
        staged = df.select(*keys, *[F.col(c).alias(f"_d{i}") for i, c in enumerate(cols)],
                           F.array(*[F.lit(0.0) for _ in cols]).alias("_means"))
    m = len(cols)
    sums = {}
    aggs = [F.count("*").alias("n"), F.first("_means").alias("means")]
    for i in range(m):
        for j in range(i, m):
            name = f"_s{i}_{j}"
            sums[(i, j)] = name
            aggs.append(F.sum(F.col(f"_d{i}") * F.col(f"_d{j}")).alias(name))
    red = staged.groupBy(*keys).agg(*aggs)
    cross = F.array(*[F.col(sums[(min(i, j), max(i, j))]) for i in range(m) for j in range(m)])
    return red.select(*keys, "n", "means", cross.alias("cross"))


def _solve_rows(pdf: pd.DataFrame, ny: int, intercept: bool, used: str | None = None) -> dict:
    """Solve every Gram row of ``pdf``; returns column arrays for the model table.

    With ``used``, that column gives how many of the leading regressors each
    row's model keeps (nested designs sharing one Gram aggregation).
    """
    out = {"k": [], "coef": [], "se": [], "cov": [], "rss": [], "tss": [], "r2": [], "sigma2": [],
           "resid_cov": [], "status": []}
    nused = pdf[used] if used else [None] * len(pdf)
    for n, means, cross, nu in zip(pdf["n"], pdf["means"], pdf["cross"], nused):
        means = np.asarray(means, dtype=float)
        m = len(means)
        C = np.asarray(cross, dtype=float).reshape(m, m)
        if nu is not None:
            m = ny + int(nu)
            C = C[:m, :m]
            means = means[:m]
        nx = m - ny
        k = nx + (1 if intercept else 0)
        Cyy, Cxy, Cxx = C[:ny, :ny], C[ny:, :ny], C[ny:, ny:]
        ok = n > k
        try:
            if nx > 0:
                scale = np.sqrt(np.maximum(np.diag(Cxx), 1e-300))
                Cs = Cxx / np.outer(scale, scale)
                if not np.all(np.isfinite(Cs)) or np.linalg.cond(Cs) > 1e12:
                    raise np.linalg.LinAlgError("singular")
                inv = np.linalg.inv(Cs) / np.outer(scale, scale)
                B = inv @ Cxy
            else:
                inv = np.zeros((0, 0))
                B = np.zeros((0, ny))
        except np.linalg.LinAlgError:
            ok = False
        if not ok:
            out["k"].append(k)
            for c in ("coef", "se", "cov", "resid_cov"):
                out[c].append(None)
            for c in ("rss", "tss", "r2", "sigma2"):
                out[c].append(None)
            out["status"].append("singular" if n > k else "too_short")
            continue
        E = Cyy - Cxy.T @ B
        mx, my = means[ny:], means[:ny]
        if intercept:
            b0 = my - B.T @ mx
            full_inv = np.empty((k, k))
            full_inv[0, 0] = 1.0 / n + mx @ inv @ mx
            full_inv[0, 1:] = -(inv @ mx)
            full_inv[1:, 0] = -(inv @ mx)
            full_inv[1:, 1:] = inv
            coef = np.vstack([b0[None, :], B])
            tss = np.diag(Cyy)
        else:
            full_inv = inv
            coef = B
            tss = np.diag(Cyy)
        rss = np.maximum(np.diag(E), 0.0)
        dof = n - k
        s2 = rss / dof if dof > 0 else np.full(ny, np.nan)
        se = np.sqrt(np.outer(np.diag(full_inv), s2))  # k x ny
        out["k"].append(k)
        out["coef"].append(coef.T.reshape(-1).tolist())
        out["se"].append(se.T.reshape(-1).tolist())
        out["cov"].append(full_inv.reshape(-1).tolist())
        out["resid_cov"].append(E.reshape(-1).tolist())
        if ny == 1:
            out["rss"].append(float(rss[0]))
            out["tss"].append(float(tss[0]))
            out["r2"].append(float(1 - rss[0] / tss[0]) if tss[0] > 0 else None)
            out["sigma2"].append(float(s2[0]))
        else:
            out["rss"].append(None)
            out["tss"].append(None)
            out["r2"].append(None)
            out["sigma2"].append(None)
        out["status"].append("ok")
    return out


MODEL_FIELDS = [
    T.StructField("n", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())), T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.DoubleType())), T.StructField("rss", T.DoubleType()),
    T.StructField("tss", T.DoubleType()), T.StructField("r2", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()), T.StructField("resid_cov", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
]


def solve_gram(g: DataFrame, keys: list[str], ny: int = 1, intercept: bool = True,
               used: str | None = None) -> DataFrame:
    """Turn Gram rows into model rows. ``coef`` is equation-major for several responses.

    For ``ny`` responses, ``coef`` and ``se`` hold ``ny`` blocks of ``k``
    values and ``resid_cov`` the ny x ny residual cross-product matrix.
    """
    clash = set(keys) & {f.name for f in MODEL_FIELDS}
    if clash:
        raise ValueError(f"key columns clash with model fields: {sorted(clash)}")
    key_fields = [f for f in g.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + MODEL_FIELDS)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            res = _solve_rows(pdf, ny, intercept, used)
            o = pdf[keys].copy()
            o["n"] = pdf["n"].astype("int64")
            for c in ("k", "coef", "se", "cov", "rss", "tss", "r2", "sigma2", "resid_cov", "status"):
                o[c] = res[c]
            yield o[[f.name for f in schema.fields]]

    return g.mapInPandas(run, schema)


def ols(df: DataFrame, keys: list[str], y: str, xs: list[str], intercept: bool = True) -> DataFrame:
    """Least squares of ``y`` on ``xs`` per key over rows where all are present."""
    rows = df.dropna(subset=[y, *xs])
    return solve_gram(gram(rows, keys, [y, *xs], center=intercept), keys, 1, intercept)


def ols_system(df: DataFrame, keys: list[str], ys: list[str], xs: list[str], intercept: bool = True) -> DataFrame:
    """Equation-by-equation least squares of several responses on shared regressors."""
    rows = df.dropna(subset=[*ys, *xs])
    return solve_gram(gram(rows, keys, [*ys, *xs], center=intercept), keys, len(ys), intercept)


def fitted(model_coef: str, xs: list[str], intercept: bool = True, offset: int = 0) -> Column:
    """Fitted value from a ``coef`` array column and regressor columns."""
    c = F.col(model_coef)
    total = c[offset] if intercept else F.lit(0.0)
    base = offset + (1 if intercept else 0)
    for i, x in enumerate(xs):
        total = total + c[base + i] * F.col(x)
    return total


def residuals(df: DataFrame, model: DataFrame, keys: list[str], y: str, xs: list[str],
              intercept: bool = True, name: str = "resid") -> DataFrame:
    """Rows with all regressors present, joined to their key's model, with residuals."""
    rows = df.dropna(subset=[y, *xs])
    m = model.filter(F.col("status") == "ok").select(*keys, F.col("coef").alias("_coef"))
    return rows.join(m, keys).withColumn(name, F.col(y) - fitted("_coef", xs, intercept)).drop("_coef")


def coefficient_table(model: DataFrame, keys: list[str], terms: list[str]) -> DataFrame:
    """One row per key and term: estimate, se, t statistic and two-sided p-value."""
    m = model.filter(F.col("status") == "ok")
    names = F.array(*[F.lit(t) for t in terms])
    ex = m.select(*keys, "n", "k", "r2", "sigma2", "rss", "coef", "se",
                  F.posexplode(names).alias("_i", "term"))
    ex = ex.select(*keys, "n", "k", "r2", "sigma2", "rss", "term",
                   F.col("coef")[F.col("_i")].alias("estimate"), F.col("se")[F.col("_i")].alias("se"))
    stat = F.when(F.col("se") > 0, F.col("estimate") / F.col("se"))
    return ex.withColumn("stat", stat).withColumn("p_value", t_pvalue(F.col("stat"), F.col("n") - F.col("k")))


def simple_regression(df: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Slope, intercept, correlation and the slope's t ratio with built-in ``regr_*`` aggregates."""
    e = F.expr
    agg = df.dropna(subset=[y, x]).groupBy(*keys).agg(
        F.count("*").alias("n"),
        e(f"regr_slope({y}, {x})").alias("slope"),
        e(f"regr_intercept({y}, {x})").alias("intercept"),
        F.corr(y, x).alias("r"),
        e(f"regr_sxx({y}, {x})").alias("_sxx"),
        e(f"regr_syy({y}, {x})").alias("_syy"),
        e(f"regr_sxy({y}, {x})").alias("_sxy"))
    rss = F.col("_syy") - F.col("slope") * F.col("_sxy")
    se = F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2) / F.col("_sxx"))
    t = F.when(se > 0, F.col("slope") / se)
    return (agg.withColumn("t", t)
            .withColumn("p_value", t_pvalue(F.col("t"), F.col("n") - 2))
            .drop("_sxx", "_syy", "_sxy"))
