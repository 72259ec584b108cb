"""Fan-out of candidate models over series.

A series is first reduced to one row holding its values as arrays (one
shuffle on the series key; a series spans a bounded calendar). Series are
spread over tasks, each is exploded into one row per candidate order, and
``mapInPandas`` fits the series of a task side by side, order by order. A failed fit becomes a row with status ``not_converged``,
never a failed job. Choices among candidates are window functions over the
fitted rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import arma as A
from tidemark.operators.series_map import gather

ARMA_ORDERS = [(p, q) for p in range(4) for q in range(4) if (p, q) != (0, 0)]

FIT_FIELDS = [
    T.StructField("p", T.IntegerType()), T.StructField("q", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("mu", T.DoubleType()),
    T.StructField("phi", T.ArrayType(T.DoubleType())), T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma2", T.DoubleType()), T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()), T.StructField("bic", T.DoubleType()),
    T.StructField("hqic", T.DoubleType()), T.StructField("status", T.StringType()),
    T.StructField("fc_mean", T.ArrayType(T.DoubleType())), T.StructField("fc_se", T.ArrayType(T.DoubleType())),
]


def series_arrays(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key with ``order`` and ``cols`` as arrays sorted by ``order``."""
    rows = F.sort_array(F.collect_list(F.struct(order, *cols)))
    g = df.groupBy(*keys).agg(rows.alias("_rows"))
    return g.select(*keys, *[F.col("_rows")[c].alias(c) for c in [order, *cols]])


def with_orders(arrays: DataFrame, orders: list[tuple[int, int]]) -> DataFrame:
    """One row per key and candidate (p, q)."""
    lit = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(q).alias("q")) for p, q in orders])
    return arrays.select("*", F.explode(lit).alias("_o")).select("*", "_o.p", "_o.q").drop("_o")


def fit_arma_candidates(arrays: DataFrame, keys: list[str], value: str, orders=ARMA_ORDERS,
                        mean: bool = True, horizon: int = 0) -> DataFrame:
    """Exact-likelihood ARMA fit of every candidate order for every key's ``value`` array.

    With ``horizon``, ``fc_mean`` and ``fc_se`` hold the forecasts 1..horizon.
    The parameter count for the criteria is ``p + q + 1`` plus one for the mean.
    """
    key_fields = [f for f in arrays.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + FIT_FIELDS)
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            known = {key: {} for key in pdf[keys].itertuples(index=False, name=None)}
            for (p, q), rows in pdf.groupby(["p", "q"]):
                series, ids = [np.asarray(x, dtype=float) for x in rows[value]], list(rows[keys].itertuples(index=False, name=None))
                k, out = int(p + q) + 1 + (1 if mean else 0), []
                for key, x, fit in zip(ids, series, A.fit_arma_many(series, int(p), int(q), mean, [known[key] for key in ids])):
                    rec = {**dict.fromkeys(names), **dict(zip(keys, key)), "p": p, "q": q, "n": len(x), "status": fit["status"]}
                    if fit["status"] == "ok":
                        rec.update({c: fit[c] for c in ("mu", "phi", "theta", "sigma2", "loglik")})
                        rec.update(A.criteria(fit["loglik"], k, len(x)))
                        if horizon:
                            m, se = A.forecast(x, fit, horizon)
                            rec["fc_mean"], rec["fc_se"] = m.tolist(), se.tolist()
                    out.append(rec)
                yield pd.DataFrame(out, columns=names)

    staged = with_orders(gather(arrays.select(*keys, value), keys), orders)
    return staged.mapInPandas(run, schema)


def rank_by(criterion: str, keys: list[str]) -> Column:
    """Rank 1.. within the key by ``criterion`` (ties: smaller p + q, then smaller p); null for failed fits."""
    w = Window.partitionBy(*keys).orderBy(F.col(criterion).asc_nulls_last(), F.col("p") + F.col("q"), "p")
    return F.when(F.col(criterion).isNotNull(), F.row_number().over(w)).cast("int")


def best_by(fits: DataFrame, criterion: str, keys: list[str]) -> DataFrame:
    """The candidate with the lowest criterion per key."""
    return fits.filter(F.col("status") == "ok").withColumn("_r", rank_by(criterion, keys)) \
        .filter(F.col("_r") == 1).drop("_r")
