"""Daily returns and their distribution, risk and clustering diagnostics.

A daily series per instrument is bounded by the fixed calendar (one row
per trading day), so per-instrument windows and grouped fits are safe
however many instruments there are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.distributions import chi2_pvalue, f_pvalue, normal_ppf
from tidemark.operators.regression import ols

INST = ["instrument_id"]


# Reference SQL (DuckDB, tables as views by name) for daily_returns, used to test the DataFrame plan.
DAILY_RETURNS_SQL = """
WITH bars AS (
    SELECT DISTINCT instrument_id, day, close FROM daily_bars WHERE close IS NOT NULL AND close > 0)
SELECT instrument_id, day, close,
       100 * (ln(close) - ln(lag(close) OVER w)) AS log_return,
       CAST(day - lag(day) OVER w AS INTEGER) AS gap_days
FROM bars WINDOW w AS (PARTITION BY instrument_id ORDER BY day)
"""


def daily_returns(bars: DataFrame) -> DataFrame:
    """One row per (instrument, day) with a positive close; percent log return and gap in days.

    Repeated rows are identical, so a copy is recognised inside the same
    day-ordered window as the lag (its predecessor has the same day): one
    shuffle and one sort for both steps.
    """
    w = Window.partitionBy(*INST).orderBy("day")
    b = bars.filter(F.col("close").isNotNull() & (F.col("close") > 0)).select("instrument_id", "day", "close")
    b = b.withColumn("_pd", F.lag("day").over(w)).withColumn("_pc", F.lag("close").over(w))
    b = b.filter(F.col("_pd").isNull() | (F.col("_pd") != F.col("day")))
    w2 = Window.partitionBy(*INST).orderBy("day")
    prev_close = F.lag("close").over(w2)
    prev_day = F.lag("day").over(w2)
    return b.select("instrument_id", "day", "close",
                    (100.0 * (F.log("close") - F.log(prev_close))).alias("log_return"),
                    F.datediff("day", prev_day).cast("int").alias("gap_days"))


def returns_only(bars: DataFrame) -> DataFrame:
    return daily_returns(bars).filter(F.col("log_return").isNotNull())


# Reference SQL (DuckDB, tables as views by name) for rolling_volatility.
ROLLING_VOLATILITY_SQL = """
WITH bars AS (
    SELECT DISTINCT instrument_id, day, close FROM daily_bars WHERE close IS NOT NULL AND close > 0),
rets AS (
    SELECT instrument_id, day,
           100 * (ln(close) - ln(lag(close) OVER (PARTITION BY instrument_id ORDER BY day))) AS log_return
    FROM bars)
SELECT instrument_id, day, log_return,
       CASE WHEN count(*) OVER w = 21 THEN var_samp(log_return) OVER w END AS var_21,
       CASE WHEN count(*) OVER w = 21 THEN sqrt(252 * var_samp(log_return) OVER w) END AS vol_ann
FROM rets WHERE log_return IS NOT NULL
WINDOW w AS (PARTITION BY instrument_id ORDER BY day ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""


def rolling_variance(rets: DataFrame, n: int = 21, periods_per_year: int = 252) -> DataFrame:
    w = Window.partitionBy(*INST).orderBy("day").rowsBetween(-(n - 1), 0)
    full = F.count("log_return").over(w) == n
    var = F.when(full, F.var_samp("log_return").over(w))
    out = rets.select("instrument_id", "day", "log_return", var.alias("var_21"))
    return out.withColumn("vol_ann", F.sqrt(F.lit(float(periods_per_year)) * F.col("var_21")))


def moments(rets: DataFrame, min_n: int = 4) -> DataFrame:
    """Mean, deviation, bias-corrected skewness and excess kurtosis, Jarque-Bera."""
    g = rets.groupBy(*INST).agg(F.count("log_return").alias("n"), F.avg("log_return").alias("mean"),
                                F.stddev_samp("log_return").alias("sd"), F.var_pop("log_return").alias("m2"),
                                F.skewness("log_return").alias("S"), F.kurtosis("log_return").alias("Kx"))
    n = F.col("n").cast("double")
    ok = F.col("m2") > 0
    S, K = F.col("S"), F.col("Kx") + 3.0
    skew = F.when(ok, F.sqrt(n * (n - 1)) / (n - 2) * S)
    kurt = F.when(ok, (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * K - 3 * (n - 1)))
    jb = F.when(ok, n / 6.0 * (S * S + (K - 3) ** 2 / 4.0))
    return g.filter(F.col("n") >= min_n).select(
        "instrument_id", "n", "mean", "sd", skew.alias("skew"), kurt.alias("kurt"), jb.alias("jb"),
        F.exp(-jb / 2.0).alias("jb_p"))


def histogram(rets: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max with the fitted normal density at bin centres."""
    w = Window.partitionBy(*INST)
    r = rets.select("instrument_id", "log_return",
                    F.min("log_return").over(w).alias("lo"), F.max("log_return").over(w).alias("hi"),
                    F.count("log_return").over(w).alias("n"), F.avg("log_return").over(w).alias("mu"),
                    F.stddev_samp("log_return").over(w).alias("sd"))
    r = r.filter(F.col("hi") > F.col("lo")).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    r = r.withColumn("bin", F.least(F.floor((F.col("log_return") - F.col("lo")) / F.col("width")),
                                    F.lit(bins - 1)).cast("int"))
    counts = r.groupBy("instrument_id", "bin").agg(F.count("*").alias("count"))
    params = r.groupBy(*INST).agg(*[F.first(c).alias(c) for c in ("lo", "width", "n", "mu", "sd")])
    grid = params.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["instrument_id", "bin"], "left").fillna(0, subset=["count"])
    centre = F.col("lo") + (F.col("bin") + 0.5) * F.col("width")
    z = (centre - F.col("mu")) / F.col("sd")
    dens = F.exp(-0.5 * z * z) / (F.col("sd") * math.sqrt(2 * math.pi))
    return out.select("instrument_id", "bin", centre.alias("centre"), F.col("count").cast("long").alias("count"),
                      (F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
                      dens.alias("normal_density"))


def kupiec(n, x, alpha: float):
    """Kupiec's proportion-of-failures likelihood ratio; null when x is 0 or n."""
    n, x = n.cast("double"), x.cast("double")
    rate = x / n
    lr = -2.0 * ((n - x) * math.log(1 - alpha) + x * math.log(alpha)
                 - (n - x) * F.log(1 - rate) - x * F.log(rate))
    return F.when((x > 0) & (x < n), lr)


def historical_var(rets: DataFrame, alpha: float = 0.01, window: int = 250) -> DataFrame:
    """One-day historical VaR from the preceding ``window`` returns, breaches and Kupiec's test."""
    w = Window.partitionBy(*INST).orderBy("day").rowsBetween(-window, -1)
    full = F.count("log_return").over(w) == window
    var = F.when(full, F.percentile("log_return", alpha).over(w))
    t = rets.withColumn("var", var).filter(F.col("var").isNotNull())
    g = t.groupBy(*INST).agg(F.count("*").alias("n"),
                             F.count(F.when(F.col("log_return") < F.col("var"), 1)).alias("breaches"))
    return var_backtest_summary(g, alpha)


def var_backtest_summary(g: DataFrame, alpha: float) -> DataFrame:
    lr = kupiec(F.col("n"), F.col("breaches"), alpha)
    return g.select("instrument_id", "n", "breaches", (F.col("breaches") / F.col("n")).alias("rate"),
                    lr.alias("lr")).withColumn("p_value", F.when(F.col("lr").isNotNull(), chi2_pvalue(F.col("lr"), 1)))


def qq_table(rets: DataFrame, min_n: int = 3) -> DataFrame:
    """Sorted returns against normal quantiles at Filliben plotting positions, with the fitted line."""
    w_all = Window.partitionBy(*INST)
    w = Window.partitionBy(*INST).orderBy("log_return", "day")
    r = rets.select("instrument_id", "day", "log_return", F.count("*").over(w_all).alias("n"),
                    F.row_number().over(w).alias("rank")).filter(F.col("n") >= min_n)
    n, i = F.col("n").cast("double"), F.col("rank").cast("double")
    mn = F.pow(F.lit(0.5), 1.0 / n)
    m = F.when(F.col("rank") == F.col("n"), mn).when(F.col("rank") == 1, 1.0 - mn) \
        .otherwise((i - 0.3175) / (n + 0.365))
    r = r.withColumn("theoretical", normal_ppf(m))
    fit = r.groupBy(*INST).agg(F.expr("regr_slope(log_return, theoretical)").alias("slope"),
                               F.expr("regr_intercept(log_return, theoretical)").alias("intercept"))
    return r.join(fit, INST).select(
        "instrument_id", F.col("rank").cast("int").alias("rank"), "day", F.col("log_return").alias("sample"),
        "theoretical", (F.col("intercept") + F.col("slope") * F.col("theoretical")).alias("fitted"))


def arch_lm(rets: DataFrame, q: int = 10) -> DataFrame:
    """Engle's LM and F tests from regressing squared demeaned returns on q of their lags."""
    w_all = Window.partitionBy(*INST)
    w = Window.partitionBy(*INST).orderBy("day")
    e2 = (F.col("log_return") - F.avg("log_return").over(w_all)) ** 2
    r = rets.select("instrument_id", "day", e2.alias("e2"), F.count("*").over(w_all).alias("n_all"))
    r = r.filter(F.col("n_all") > 3 * q + 1)
    lags = [f"e2_l{k}" for k in range(1, q + 1)]
    r = r.select("*", *[F.lag("e2", k).over(w).alias(f"e2_l{k}") for k in range(1, q + 1)])
    m = ols(r, INST, "e2", lags)
    r2 = F.col("r2")
    nobs = F.col("n")
    lm = nobs * r2
    f = (r2 / q) / ((1 - r2) / (nobs + q - 2 * q - 1))
    ok = F.col("status") == "ok"
    out = m.select("instrument_id", nobs.alias("nobs"), F.when(ok, lm).alias("lm"), F.when(ok, f).alias("f"))
    n_all = F.col("nobs") + q
    return out.select("instrument_id", "nobs", "lm", chi2_pvalue(F.col("lm"), q).alias("lm_p"), "f",
                      f_pvalue(F.col("f"), F.lit(q), n_all - 2 * q - 1).alias("f_p"))
