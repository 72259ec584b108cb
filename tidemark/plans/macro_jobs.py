"""Jobs over macro series: autocorrelation, regressions, decompositions, tests and filters.

Fixed-design regressions run on the Gram plan (one aggregation per key and
a small solve). Per-series searches and recursions run in grouped maps,
since a series spans a fixed calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions import kernels as K
from tidemark.functions import unitroot as ur
from tidemark.functions.distributions import chi2_pvalue, f_pvalue
from tidemark.functions.periods import add_periods, period_start
from tidemark.operators import breaks as brk
from tidemark.operators.autocorr import autocovariances, pacf_from_acf, yule_walker_coef
from tidemark.operators.regression import coefficient_table, ols, residuals, simple_regression
from tidemark.operators.series_map import per_series
from tidemark.operators.transforms import all_positive, lag_exact, longest_run
from tidemark.plans.common import growth_run, level_run, panel, with_growth
from tidemark.session import work_dir

S = ["series_id"]
AR2_TERMS = ["const", "ar1", "ar2"]


# --------------------------------------------------------------------------
# Autocorrelation
# --------------------------------------------------------------------------

def _growth(spark, root, min_len=0, concepts=None, scale=100.0):
    return growth_run(panel(spark, root, concepts=concepts), scale=scale, min_len=min_len)


# Reference SQL (DuckDB, tables as views by name) for acf_table with 20 lags.
ACF_TABLE_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (
    SELECT f.series_id, f.ts, f.value,
           CASE s.frequency WHEN 'Q' THEN (year(f.ts) * 12 + month(f.ts) - 1) // 3
                            WHEN 'M' THEN year(f.ts) * 12 + month(f.ts) - 1
                            ELSE date_diff('day', DATE '1970-01-03', f.ts) // 7 END AS pidx
    FROM final f JOIN series s USING (series_id)),
pos AS (SELECT * FROM f WHERE series_id IN (SELECT series_id FROM f GROUP BY series_id HAVING min(value) > 0)),
x AS (SELECT a.series_id, a.pidx, 100 * (ln(a.value) - ln(p.value)) AS x
      FROM pos a JOIN pos p ON p.series_id = a.series_id AND p.pidx = a.pidx - 1),
g AS (SELECT *, pidx - row_number() OVER (PARTITION BY series_id ORDER BY pidx) AS grp FROM x),
runs AS (SELECT series_id, grp, count(*) AS len FROM g GROUP BY series_id, grp),
best AS (SELECT series_id, grp FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY len DESC, grp DESC) AS rn FROM runs) WHERE rn = 1),
c AS (SELECT g.series_id, g.pidx, g.x - avg(g.x) OVER (PARTITION BY g.series_id) AS c,
             count(*) OVER (PARTITION BY g.series_id) AS t
      FROM g JOIN best USING (series_id, grp)),
ac AS (SELECT a.series_id, a.pidx - b.pidx AS k, sum(a.c * b.c) / max(a.t) AS acov, max(a.t) AS t
       FROM c a JOIN c b ON b.series_id = a.series_id AND b.pidx <= a.pidx AND a.pidx - b.pidx <= 20
       GROUP BY a.series_id, a.pidx - b.pidx)
SELECT x.series_id, CAST(x.k AS INTEGER) AS lag, x.acov, x.acov / z.acov AS acf,
       abs(x.acov / z.acov) > 1.96 / sqrt(x.t) AS significant
FROM ac x JOIN ac z ON z.series_id = x.series_id AND z.k = 0
WHERE x.k >= 1 AND x.t >= 30 AND z.acov > 0
"""


def acf_table(spark: SparkSession, root: str, nlags: int = 20) -> DataFrame:
    """Sample autocorrelations of growth up to ``nlags`` with a ±1.96/√T flag."""
    ac = autocovariances(_growth(spark, root, 30), S, "pidx", "x", nlags)
    ac = ac.filter((F.col("T") >= 30) & (F.col("acov")[0] > 0))
    ex = ac.select("series_id", "T", "acov", F.posexplode(F.slice("acov", 2, nlags)).alias("i", "acov_k"))
    acf = F.col("acov_k") / F.col("acov")[0]
    return ex.select("series_id", (F.col("i") + 1).cast("int").alias("lag"), F.col("acov_k").alias("acov"),
                     acf.alias("acf"), (F.abs(acf) > 1.96 / F.sqrt(F.col("T"))).alias("significant"))


def _acf_arrays(spark, root, nlags):
    ac = autocovariances(_growth(spark, root, 30), S, "pidx", "x", nlags)
    ac = ac.filter((F.col("T") >= 30) & (F.col("acov")[0] > 0))
    r = F.transform(F.slice("acov", 2, nlags), lambda v: v / F.col("acov")[0])
    return ac.withColumn("r", r)


def pacf_table(spark: SparkSession, root: str, nlags: int = 20) -> DataFrame:
    """Partial autocorrelations of growth by the Durbin-Levinson recursion."""
    ac = _acf_arrays(spark, root, nlags).withColumn("pacf", pacf_from_acf("r"))
    ex = ac.select("series_id", "T", F.posexplode("pacf").alias("i", "pacf"))
    return ex.select("series_id", (F.col("i") + 1).cast("int").alias("lag"), "pacf",
                     (F.abs("pacf") > 1.96 / F.sqrt(F.col("T"))).alias("significant"))


def yule_walker_ar(spark: SparkSession, root: str, p: int = 4) -> DataFrame:
    """AR(p) coefficients from the Yule-Walker equations and the innovation variance."""
    ac = _acf_arrays(spark, root, p).withColumn("coef", yule_walker_coef("r"))
    sig = F.col("acov")[0] * (1 - F.aggregate(F.zip_with("coef", "r", lambda a, b: a * b), F.lit(0.0),
                                              lambda acc, v: acc + v))
    ac = ac.withColumn("sigma2", sig)
    ex = ac.select("series_id", "sigma2", F.posexplode("coef").alias("i", "coef"))
    return ex.select("series_id", (F.col("i") + 1).cast("int").alias("lag"), "coef", "sigma2")


# Reference SQL (DuckDB, tables as views by name) for long_run_variance (Bartlett weights).
LONG_RUN_VARIANCE_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (
    SELECT f.series_id, f.ts, f.value,
           CASE s.frequency WHEN 'Q' THEN (year(f.ts) * 12 + month(f.ts) - 1) // 3
                            WHEN 'M' THEN year(f.ts) * 12 + month(f.ts) - 1
                            ELSE date_diff('day', DATE '1970-01-03', f.ts) // 7 END AS pidx
    FROM final f JOIN series s USING (series_id)),
pos AS (SELECT * FROM f WHERE series_id IN (SELECT series_id FROM f GROUP BY series_id HAVING min(value) > 0)),
x AS (SELECT a.series_id, a.pidx, 100 * (ln(a.value) - ln(p.value)) AS x
      FROM pos a JOIN pos p ON p.series_id = a.series_id AND p.pidx = a.pidx - 1),
g AS (SELECT *, pidx - row_number() OVER (PARTITION BY series_id ORDER BY pidx) AS grp FROM x),
runs AS (SELECT series_id, grp, count(*) AS len FROM g GROUP BY series_id, grp),
best AS (SELECT series_id, grp FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY len DESC, grp DESC) AS rn FROM runs) WHERE rn = 1),
c AS (SELECT g.series_id, g.pidx, g.x - avg(g.x) OVER (PARTITION BY g.series_id) AS c,
             count(*) OVER (PARTITION BY g.series_id) AS t
      FROM g JOIN best USING (series_id, grp)),
bw AS (SELECT series_id, max(t) AS t, CAST(floor(4 * power(max(t) / 100.0, 2.0 / 9.0)) AS INTEGER) AS kk
       FROM c GROUP BY series_id),
ac AS (SELECT a.series_id, a.pidx - b.pidx AS lag_k, sum(a.c * b.c) / max(bw.t) AS gk
       FROM c a JOIN c b ON b.series_id = a.series_id AND b.pidx <= a.pidx
       JOIN bw ON bw.series_id = a.series_id AND a.pidx - b.pidx <= bw.kk
       GROUP BY a.series_id, a.pidx - b.pidx)
SELECT bw.series_id, bw.t, bw.kk AS k, max(ac.gk) FILTER (WHERE ac.lag_k = 0) AS gamma0,
       sum(CASE WHEN ac.lag_k = 0 THEN ac.gk ELSE 2 * (1 - ac.lag_k / (bw.kk + 1.0)) * ac.gk END) AS lrv
FROM bw JOIN ac USING (series_id)
WHERE bw.t >= 10
GROUP BY bw.series_id, bw.t, bw.kk
"""


def long_run_variance(spark: SparkSession, root: str) -> DataFrame:
    """Newey-West long-run variance of growth with bandwidth floor(4 (T/100)^(2/9))."""
    g = _growth(spark, root, 10)
    t_max = g.groupBy("series_id").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 10
    k_max = int(math.floor(4 * (t_max / 100.0) ** (2.0 / 9.0)))
    ac = autocovariances(g, S, "pidx", "x", max(k_max, 1)).filter(F.col("T") >= 10)
    K_ = F.floor(4 * F.pow(F.col("T") / 100.0, 2.0 / 9.0)).cast("int")
    ac = ac.withColumn("k", K_)
    weights = F.transform(F.sequence(F.lit(1), F.greatest(F.col("k"), F.lit(1))),
                          lambda j: F.when(j <= F.col("k"), 2.0 * (1 - j / (F.col("k") + 1.0)) * F.col("acov")[j])
                          .otherwise(F.lit(0.0)))
    lrv = F.col("acov")[0] + F.aggregate(weights, F.lit(0.0), lambda a, v: a + v)
    return ac.select("series_id", F.col("T").cast("long").alias("t"), "k",
                     F.col("acov")[0].alias("gamma0"), lrv.alias("lrv"))


# --------------------------------------------------------------------------
# AR(2) on growth and its diagnostics
# --------------------------------------------------------------------------

def _ar2_rows(spark, root, concepts=None, scale=100.0):
    p = all_positive(panel(spark, root, concepts=concepts))
    g = with_growth(p, scale, name="x")
    return g.withColumn("x1", lag_exact("x", 1)).withColumn("x2", lag_exact("x", 2)) \
        .dropna(subset=["x", "x1", "x2"])


def _ar2_model(spark, root, min_n=20):
    m = ols(_ar2_rows(spark, root), S, "x", ["x1", "x2"])
    return m.filter((F.col("n") >= min_n) & (F.col("status") == "ok"))


def ar2_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares AR(2) with constant on growth: coefficients and fit statistics."""
    ct = coefficient_table(_ar2_model(spark, root), S, AR2_TERMS)
    return ct.select("series_id", "term", "estimate", "se", "stat", "p_value", "n", "r2",
                     F.sqrt("sigma2").alias("sigma"))


def psi_weights(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Impulse responses of each AR(2) growth model and the long-run multiplier."""
    m = _ar2_model(spark, root).select("series_id", F.col("coef")[1].alias("p1"), F.col("coef")[2].alias("p2"))
    psi = F.aggregate(F.sequence(F.lit(2), F.lit(n)), F.array(F.lit(1.0), F.col("p1")),
                      lambda acc, j: F.concat(acc, F.array(F.col("p1") * F.element_at(acc, -1)
                                                           + F.col("p2") * F.element_at(acc, -2))))
    m = m.withColumn("psi", F.slice(psi, 1, n + 1))
    ex = m.select("series_id", "p1", "p2", F.posexplode("psi").alias("j", "psi"))
    w = Window.partitionBy("series_id").orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    long_run = F.when(F.col("p1") + F.col("p2") != 1, 1.0 / (1 - F.col("p1") - F.col("p2")))
    return ex.select("series_id", F.col("j").cast("int").alias("j"), "psi",
                     F.sum("psi").over(w).alias("cum_psi"), long_run.alias("long_run"))


def ar_root_screen(spark: SparkSession, root: str) -> DataFrame:
    """Stationarity, complex roots and cycle length of each AR(2) growth model."""
    m = _ar2_model(spark, root).select("series_id", F.col("coef")[1].alias("phi1"), F.col("coef")[2].alias("phi2"))
    p1, p2 = F.col("phi1"), F.col("phi2")
    disc = p1 * p1 + 4 * p2
    # inverse roots are the roots of m^2 - phi1 m - phi2 = 0
    real_mod = F.greatest(F.abs((p1 + F.sqrt(F.greatest(disc, F.lit(0.0)))) / 2),
                          F.abs((p1 - F.sqrt(F.greatest(disc, F.lit(0.0)))) / 2))
    cplx_mod = F.sqrt(F.abs(-p2))
    inv_mod = F.when(p2 == 0, F.abs(p1)).when(disc < 0, cplx_mod).otherwise(real_mod)
    cycle = F.when((disc < 0) & (p2 != 0), 2 * math.pi / F.acos(p1 / (2 * F.sqrt(-p2))))
    return m.select("series_id", "phi1", "phi2", inv_mod.alias("max_inverse_modulus"),
                    (inv_mod < 1).alias("stationary"), ((disc < 0) & (p2 != 0)).alias("complex"),
                    cycle.alias("cycle_periods"))


def _ar2_residuals(spark, root):
    rows = _ar2_rows(spark, root)
    m = _ar2_model(spark, root)
    return residuals(rows, m, S, "x", ["x1", "x2"], name="e")


def residual_diagnostics(spark: SparkSession, root: str, lags: int = 10) -> DataFrame:
    """Ljung-Box on residuals and squares, Jarque-Bera and Durbin-Watson per AR(2) growth model."""
    e = _ar2_residuals(spark, root).select("series_id", "pidx", "e")
    e = e.withColumn("e2", F.col("e") ** 2)
    ac = autocovariances(e, S, "pidx", "e", lags)
    ac2 = autocovariances(e, S, "pidx", "e2", lags).select("series_id", F.col("acov").alias("acov2"))
    w = Window.partitionBy("series_id").orderBy("pidx")
    dw = e.withColumn("_d", (F.col("e") - F.lag("e").over(w)) ** 2).groupBy("series_id").agg(
        F.sum("_d").alias("_dd"), F.sum(F.col("e") ** 2).alias("_ee"), F.skewness("e").alias("_s"),
        F.kurtosis("e").alias("_k"))
    j = ac.join(ac2, "series_id").join(dw, "series_id")
    n = F.col("T").cast("double")

    def q(col):
        terms = F.transform(F.sequence(F.lit(1), F.lit(lags)),
                            lambda k: (F.col(col)[k] / F.col(col)[0]) ** 2 / (n - k))
        return n * (n + 2) * F.aggregate(terms, F.lit(0.0), lambda a, v: a + v)

    jb = n / 6.0 * (F.col("_s") ** 2 + F.col("_k") ** 2 / 4.0)
    out = j.select("series_id", F.col("T").cast("long").alias("n"), q("acov").alias("lb"),
                   q("acov2").alias("lb_sq"), jb.alias("jb"), (F.col("_dd") / F.col("_ee")).alias("dw"))
    return out.select("series_id", "n", "lb", chi2_pvalue(F.col("lb"), lags - 2).alias("lb_p"), "lb_sq",
                      chi2_pvalue(F.col("lb_sq"), lags).alias("lb_sq_p"), "jb",
                      F.exp(-F.col("jb") / 2).alias("jb_p"), "dw")


def variance_thirds(spark: SparkSession, root: str) -> DataFrame:
    """Residual variance of the last third over the first third, with a two-sided F test."""
    e = _ar2_residuals(spark, root).select("series_id", "pidx", "e")
    w = Window.partitionBy("series_id").orderBy("pidx")
    wa = Window.partitionBy("series_id")
    e = e.withColumn("i", F.row_number().over(w)).withColumn("n", F.count("*").over(wa))
    e = e.withColumn("m", F.floor(F.col("n") / 3))
    g = e.groupBy("series_id").agg(
        F.first("n").alias("n"), F.first("m").alias("m"),
        F.sum(F.when(F.col("i") > F.col("n") - F.col("m"), F.col("e") ** 2)).alias("_last"),
        F.sum(F.when(F.col("i") <= F.col("m"), F.col("e") ** 2)).alias("_first"))
    g = g.withColumn("ratio", F.col("_last") / F.col("_first"))
    up = f_pvalue(F.col("ratio"), F.col("m"), F.col("m"))
    pv = 2 * F.least(up, 1 - up)
    return g.select("series_id", F.col("n").cast("long").alias("n"), F.col("m").cast("long").alias("m"),
                    "ratio", pv.alias("p_value"))


def arima_forecast_fan(spark: SparkSession, root: str, h: int = 12) -> DataFrame:
    """ARIMA(1,1,0) with drift on 100 ln v: log-level fan at 50, 75 and 95%."""
    g = _growth(spark, root, 20)
    w = Window.partitionBy("series_id").orderBy("pidx")
    g = g.withColumn("x1", F.lag("x").over(w))
    m = ols(g.filter(F.col("x1").isNotNull()), S, "x", ["x1"]).filter(F.col("status") == "ok")
    last = g.groupBy("series_id").agg(F.max_by(F.struct("x", "value", "pidx", "ts", "frequency"), "pidx").alias("l"))
    j = m.join(last, "series_id").select(
        "series_id", F.col("coef")[0].alias("c"), F.col("coef")[1].alias("phi"),
        (F.col("rss") / (F.col("n") - 2)).alias("s2"), F.col("l.x").alias("x_last"),
        (100.0 * F.log(F.col("l.value"))).alias("L0"), F.col("l.ts").alias("last_ts"),
        F.col("l.frequency").alias("frequency"))
    hs = F.sequence(F.lit(1), F.lit(h))
    # iterate the AR(1) forecasts and the cumulated psi weights of the integrated process
    fc = F.aggregate(hs, F.array().cast("array<double>"),
                     lambda acc, i: F.concat(acc, F.array(F.col("c") + F.col("phi") * F.coalesce(
                         F.try_element_at(acc, F.lit(-1)), F.col("x_last")))))
    cum_phi = F.transform(F.sequence(F.lit(0), F.lit(h - 1)),
                          lambda jj: F.aggregate(F.sequence(F.lit(0), jj), F.lit(0.0),
                                                 lambda a, i: a + F.pow(F.col("phi"), i)))
    j = j.withColumn("fc", fc).withColumn("cphi", cum_phi)
    ex = j.select("*", F.posexplode("fc").alias("i", "xhat"))
    wc = Window.partitionBy("series_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ex = ex.withColumn("mean", F.col("L0") + F.sum("xhat").over(wc)) \
        .withColumn("se", F.sqrt(F.col("s2") * F.sum(F.col("cphi")[F.col("i")] ** 2).over(wc)))
    hh = (F.col("i") + 1).cast("int")
    out = ex.select("series_id", hh.alias("h"), add_periods("last_ts", hh, "frequency").alias("ts"), "mean", "se")
    for z, lvl in ((0.674490, 50), (1.150349, 75), (1.959964, 95)):
        out = out.withColumn(f"lo_{lvl}", F.col("mean") - z * F.col("se")).withColumn(
            f"hi_{lvl}", F.col("mean") + z * F.col("se"))
    return out


# --------------------------------------------------------------------------
# GDP growth regressions with breaks
# --------------------------------------------------------------------------

def _gdp_ar2_rows(spark, root):
    p = panel(spark, root, concepts=["gdp_real"])
    g = with_growth(p, 400.0, name="g")
    return g.withColumn("g1", lag_exact("g", 1)).withColumn("g2", lag_exact("g", 2)).dropna(subset=["g", "g1", "g2"])


def chow_test(spark: SparkSession, root: str, break_ts: str = "1984-01-01", k: int = 3) -> DataFrame:
    """Chow F test for a known break in each GDP AR(2) growth model."""
    rows = _gdp_ar2_rows(spark, root).withColumn("seg", (F.col("ts") >= F.lit(break_ts).cast("date")).cast("int"))
    pooled = ols(rows, S, "g", ["g1", "g2"]).select("series_id", F.col("rss").alias("rss"), F.col("n").alias("T"))
    seg = ols(rows, ["series_id", "seg"], "g", ["g1", "g2"])
    s = seg.groupBy("series_id").agg(
        F.max(F.when(F.col("seg") == 0, F.col("n"))).alias("n1"), F.max(F.when(F.col("seg") == 1, F.col("n"))).alias("n2"),
        F.max(F.when(F.col("seg") == 0, F.col("rss"))).alias("r1"), F.max(F.when(F.col("seg") == 1, F.col("rss"))).alias("r2"))
    j = pooled.join(s, "series_id").filter((F.col("n1") >= 10) & (F.col("n2") >= 10))
    f = ((F.col("rss") - F.col("r1") - F.col("r2")) / k) / ((F.col("r1") + F.col("r2")) / (F.col("T") - 2 * k))
    j = j.withColumn("f", f)
    return j.select("series_id", "n1", "n2", "f", f_pvalue(F.col("f"), F.lit(k), F.col("T") - 2 * k).alias("p_value"),
                    F.sqrt(F.col("r1") / (F.col("n1") - k)).alias("sd1"), F.sqrt(F.col("r2") / (F.col("n2") - k)).alias("sd2"))


def subperiod_fits(spark: SparkSession, root: str, breaks=("1984-01-01", "2008-01-01")) -> DataFrame:
    """AR(2) coefficients and residual deviation of GDP growth within each segment."""
    rows = _gdp_ar2_rows(spark, root)
    seg = F.lit(0)
    for b in breaks:
        seg = seg + (F.col("ts") >= F.lit(b).cast("date")).cast("int")
    rows = rows.withColumn("segment", seg.cast("int"))
    m = ols(rows, ["series_id", "segment"], "g", ["g1", "g2"]).filter((F.col("n") >= 10) & (F.col("status") == "ok"))
    ct = coefficient_table(m, ["series_id", "segment"], AR2_TERMS)
    return ct.select("series_id", "segment", "term", "n", "estimate", "se", F.sqrt("sigma2").alias("resid_sd"))


def variance_ratio_break(spark: SparkSession, root: str, break_ts: str = "1984-01-01") -> DataFrame:
    """Variance of GDP growth before over after a break, with an upper-tail F test."""
    g = with_growth(panel(spark, root, concepts=["gdp_real"]), 400.0, name="g").filter(F.col("g").isNotNull())
    before = F.col("ts") < F.lit(break_ts).cast("date")
    a = g.groupBy("series_id").agg(
        F.count(F.when(before, 1)).alias("n_before"), F.count(F.when(~before, 1)).alias("n_after"),
        F.var_samp(F.when(before, F.col("g"))).alias("var_before"), F.var_samp(F.when(~before, F.col("g"))).alias("var_after"))
    a = a.filter((F.col("n_before") >= 10) & (F.col("n_after") >= 10)).withColumn("ratio", F.col("var_before") / F.col("var_after"))
    return a.withColumn("p_value", f_pvalue(F.col("ratio"), F.col("n_before") - 1, F.col("n_after") - 1))


def levene_test(spark: SparkSession, root: str, min_group: int = 5) -> DataFrame:
    """Levene (mean-centred) test of equal growth variance across decades."""
    g = with_growth(all_positive(panel(spark, root)), 100.0, name="x").filter(F.col("x").isNotNull())
    g = g.withColumn("decade", F.floor(F.year("ts") / 10).cast("int"))
    wg = Window.partitionBy("series_id", "decade")
    g = g.withColumn("_ng", F.count("*").over(wg)).filter(F.col("_ng") >= min_group)
    g = g.withColumn("d", F.abs(F.col("x") - F.avg("x").over(wg)))
    grp = g.groupBy("series_id", "decade").agg(F.count("*").alias("ni"), F.avg("d").alias("di"),
                                               F.sum("d").alias("sd"))
    within = g.withColumn("_di", F.avg("d").over(wg)).groupBy("series_id").agg(
        F.sum((F.col("d") - F.col("_di")) ** 2).alias("ssw"))
    tot = grp.groupBy("series_id").agg(F.count("*").alias("n_groups"), F.sum("ni").alias("n"),
                                       (F.sum("sd") / F.sum("ni")).alias("dbar"),
                                       F.collect_list(F.struct("ni", "di")).alias("gs"))
    ssb = F.aggregate("gs", F.lit(0.0), lambda a, s: a + s["ni"] * (s["di"] - F.col("dbar")) ** 2)
    t = tot.join(within, "series_id").filter(F.col("n_groups") >= 2)
    gcount, n = F.col("n_groups"), F.col("n")
    # A series that never varies around its decade means has no statistic.
    w = ((n - gcount) / (gcount - 1)) * F.try_divide(ssb, F.col("ssw"))
    t = t.withColumn("w", w)
    return t.select("series_id", F.col("n_groups").cast("int").alias("n_groups"), F.col("n").cast("long").alias("n"), "w",
                    F.when(F.col("w").isNotNull(), f_pvalue(F.coalesce("w", F.lit(0.0)), gcount - 1, n - gcount)).alias("p_value"))


def _series_arrays(df, cols):
    return {c: df[c].to_numpy(dtype=float) for c in cols}


def qlr_test(spark: SparkSession, root: str, trim: float = 0.15, crit: float = 8.85) -> DataFrame:
    """Quandt likelihood-ratio search for an unknown break in each GDP AR(2) growth model."""
    rows = _gdp_ar2_rows(spark, root)

    def fn(pdf):
        T = len(pdf)
        if T < 12:
            return []
        g = pdf["g"].to_numpy(float)
        mu = g.mean()
        X = np.column_stack([np.ones(T), pdf["g1"].to_numpy(float) - mu, pdf["g2"].to_numpy(float) - mu])
        cands, f = brk.qlr_scan(X, g - mu, trim)
        if len(cands) == 0 or np.all(np.isnan(f)):
            return []
        i = int(np.nanargmax(f))
        return [{"series_id": int(pdf["series_id"].iloc[0]), "sup_f": float(f[i]),
                 "break_ts": pdf["ts"].iloc[int(cands[i])], "n_candidates": len(cands), "exceeds_5": bool(f[i] > crit)}]

    return per_series(rows, S, "pidx", ["ts", "g", "g1", "g2"], fn,
                      "series_id bigint, sup_f double, break_ts date, n_candidates int, exceeds_5 boolean")


def mean_break_dates(spark: SparkSession, root: str, max_breaks: int = 3, trim: float = 0.15) -> DataFrame:
    """Least-squares dates of up to three mean breaks in GDP growth, per number of breaks."""
    g = growth_run(panel(spark, root, concepts=["gdp_real"]), 400.0, name="g", min_len=40)

    def fn(pdf):
        y = pdf["g"].to_numpy(float)
        T = len(y)
        h = int(math.floor(trim * T))
        out = []
        for m in range(1, max_breaks + 1):
            res = brk.mean_breaks(y, m, max(h, 1))
            if res is None:
                continue
            starts, total = res
            for j, s in enumerate(starts, start=1):
                out.append({"series_id": int(pdf["series_id"].iloc[0]), "m": m, "j": j,
                            "break_ts": pdf["ts"].iloc[s], "total_rss": float(total)})
        return out

    return per_series(g, S, "pidx", ["ts", "g"], fn, "series_id bigint, m int, j int, break_ts date, total_rss double")


def break_regression(spark: SparkSession, root: str, break_ts: str = "1984-01-01") -> DataFrame:
    """AR(2) of GDP growth with level-shift and trend-shift dummies at a known break."""
    rows = _gdp_ar2_rows(spark, root)
    w = Window.partitionBy("series_id").orderBy("pidx")
    rows = rows.withColumn("s", F.row_number().over(w).cast("double"))
    rows = rows.withColumn("step", (F.col("ts") >= F.lit(break_ts).cast("date")).cast("double"))
    s0 = F.min(F.when(F.col("step") == 1, F.col("s"))).over(Window.partitionBy("series_id"))
    rows = rows.withColumn("slope", (F.col("s") - s0 + 1) * F.col("step"))
    rows = rows.withColumn("slope", F.coalesce("slope", F.lit(0.0)))
    cnt = rows.groupBy("series_id").agg(F.sum("step").alias("n2"), F.count("*").alias("nn"))
    rows = rows.join(cnt.filter((F.col("n2") >= 10) & (F.col("nn") - F.col("n2") >= 10)).select("series_id"), "series_id")
    m = ols(rows, S, "g", ["g1", "g2", "s", "step", "slope"])
    ct = coefficient_table(m, S, ["const", "ar1", "ar2", "trend", "step", "slope"])
    return ct.select("series_id", "term", "estimate", "se", "p_value")


def break_backtest(spark: SparkSession, root: str, break_ts: str = "1984-01-01", window: int = 40,
                   start: str = "1990-01-01", min_post: int = 16) -> DataFrame:
    """Rolling, post-break-only and break-dummy AR(2) one-step forecasts of GDP growth."""
    p = panel(spark, root, concepts=["gdp_real"])
    g = with_growth(p, 400.0, name="g")
    w = Window.partitionBy("series_id").orderBy("pidx")
    g = g.withColumn("g1", lag_exact("g", 1)).withColumn("g2", lag_exact("g", 2)) \
        .withColumn("g_next", F.when(F.lead("pidx").over(w) == F.col("pidx") + 1, F.lead("g").over(w)))
    rows = g.filter(F.col("g").isNotNull()).select("series_id", "pidx", "ts", "g", "g1", "g2", "g_next")
    def fn(pdf):
        sid = int(pdf["series_id"].iloc[0])
        ar = pdf.dropna(subset=["g", "g1", "g2"]).reset_index(drop=True)
        if len(ar) == 0:
            return []
        ts = pd.to_datetime(ar["ts"])
        y, x1, x2 = ar["g"].to_numpy(float), ar["g1"].to_numpy(float), ar["g2"].to_numpy(float)
        step = (ts >= pd.Timestamp(break_ts)).to_numpy().astype(float)
        out = []
        pos_of = {p_: i for i, p_ in enumerate(pdf["pidx"])}
        for i in range(len(ar)):
            if ts.iloc[i] < pd.Timestamp(start) or pd.isna(ar["g_next"].iloc[i]):
                continue
            actual = float(ar["g_next"].iloc[i])
            row = pdf.iloc[pos_of[int(ar["pidx"].iloc[i])]]
            xf = np.array([1.0, row["g"], row["g1"]])

            def fit(idx, extra=None):
                X = np.column_stack([np.ones(len(idx)), x1[idx], x2[idx]] + ([extra[idx]] if extra is not None else []))
                if len(idx) <= X.shape[1]:
                    return None
                b, *_ = np.linalg.lstsq(X, y[idx], rcond=None)
                return b

            roll = np.arange(max(0, i - window + 1), i + 1)
            b_roll = fit(roll)
            post = np.array([j for j in range(i + 1) if step[j] == 1])
            b_post = fit(post) if len(post) >= min_post else b_roll
            b_dum = fit(np.arange(i + 1), step)
            next_step = 1.0 if (ts.iloc[i] + pd.DateOffset(months=3)) >= pd.Timestamp(break_ts) else 0.0
            for name, b, xv in (("rolling", b_roll, xf), ("post_break", b_post, xf),
                                ("dummy", b_dum, np.append(xf, next_step))):
                if b is None:
                    continue
                mean = float(xv @ b)
                out.append({"series_id": sid, "method": name, "origin": ar["ts"].iloc[i], "mean": mean,
                            "actual": actual, "error": actual - mean})
        return out

    return per_series(rows, S, "pidx", ["ts", "g", "g1", "g2", "g_next"], fn,
                      "series_id bigint, method string, origin date, mean double, actual double, error double")


def rolling_backtest(spark: SparkSession, root: str, window: int = 40, horizons=(1, 4)) -> DataFrame:
    """Rolling-window AR(1) and random-walk-with-drift forecasts of GDP growth, scored at h = 1 and 4.

    Window sums of the regression pairs give every origin's least-squares fit
    in one window pass; no per-origin refit and no copy of the series per origin.
    """
    p = panel(spark, root, concepts=["gdp_real"])
    g = with_growth(p, 400.0, name="g").filter(F.col("g").isNotNull())
    w = Window.partitionBy("series_id").orderBy("pidx")
    g = g.withColumn("run", F.col("pidx") - F.row_number().over(w))
    wr = Window.partitionBy("series_id", "run").orderBy("pidx")
    g = g.withColumn("g1", F.lag("g").over(wr))
    win = wr.rowsBetween(-(window - 1), 0)
    pairs = wr.rowsBetween(-(window - 2), 0)
    g = g.select("*", F.count("g").over(win).alias("nw"), F.avg("g").over(win).alias("wmean"),
                 F.sum("g1").over(pairs).alias("sx"), F.sum("g").over(pairs).alias("sy"),
                 F.sum(F.col("g1") * F.col("g1")).over(pairs).alias("sxx"),
                 F.sum(F.col("g1") * F.col("g")).over(pairs).alias("sxy"),
                 *[F.lead("g", h).over(wr).alias(f"a{h}") for h in horizons])
    g = g.filter(F.col("nw") == window)
    npair = float(window - 1)
    phi = (F.col("sxy") - F.col("sx") * F.col("sy") / npair) / (F.col("sxx") - F.col("sx") ** 2 / npair)
    c = (F.col("sy") - phi * F.col("sx")) / npair
    g = g.withColumn("phi", phi).withColumn("c", c)
    parts = []
    for h in horizons:
        f = F.col("g")
        for _ in range(h):
            f = F.col("c") + F.col("phi") * f
        base = g.filter(F.col(f"a{h}").isNotNull())
        for spec, mean in (("ar1", f), ("rw_drift", F.col("wmean"))):
            parts.append(base.select("series_id", F.lit(spec).alias("spec"), F.col("ts").alias("origin"),
                                     F.lit(h).cast("int").alias("h"), mean.alias("mean"),
                                     F.col(f"a{h}").alias("actual")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("error", F.col("actual") - F.col("mean"))


# --------------------------------------------------------------------------
# Cross-series regressions
# --------------------------------------------------------------------------

def _region_pair(spark, root, a, b):
    p = panel(spark, root, concepts=[a, b])
    return (p.groupBy("region_code", "ts", "pidx")
            .agg(F.max(F.when(F.col("concept") == a, F.col("value"))).alias("a"),
                 F.max(F.when(F.col("concept") == b, F.col("value"))).alias("b")))


def spurious_regression_check(spark: SparkSession, root: str) -> DataFrame:
    """Industrial production on CPI in levels and in growth rates, per region."""
    j = _region_pair(spark, root, "indprod", "cpi").filter((F.col("a") > 0) & (F.col("b") > 0))
    lv = j.select("region_code", F.lit("levels").alias("form"), F.log("a").alias("y"), F.log("b").alias("x"))
    w = Window.partitionBy("region_code").orderBy("pidx")
    adj = F.lag("pidx").over(w) == F.col("pidx") - 1
    gr = j.select("region_code", F.lit("growth").alias("form"),
                  F.when(adj, 100 * (F.log("a") - F.log(F.lag("a").over(w)))).alias("y"),
                  F.when(adj, 100 * (F.log("b") - F.log(F.lag("b").over(w)))).alias("x"))
    both = lv.unionByName(gr)
    r = simple_regression(both, ["region_code", "form"], "y", "x")
    return r.filter(F.col("n") >= 10).select("region_code", "form", "n", "slope", "intercept", "r", "t", "p_value")


def distributed_lag_oil(spark: SparkSession, root: str, lags: int = 6) -> DataFrame:
    """Monthly CPI inflation on current and six lags of oil price growth, per region."""
    j = _region_pair(spark, root, "cpi", "oil_price")
    w = Window.partitionBy("region_code").orderBy("pidx")
    adj = F.lag("pidx").over(w) == F.col("pidx") - 1
    j = j.withColumn("y", F.when(adj & (F.col("a") > 0) & (F.lag("a").over(w) > 0),
                                 1200 * (F.log("a") - F.log(F.lag("a").over(w))))) \
        .withColumn("x_l0", F.when(adj & (F.col("b") > 0) & (F.lag("b").over(w) > 0),
                                   100 * (F.log("b") - F.log(F.lag("b").over(w)))))
    xs = ["x_l0"] + [f"x_l{k}" for k in range(1, lags + 1)]
    for k in range(1, lags + 1):
        j = j.withColumn(f"x_l{k}", lag_exact("x_l0", k, keys=["region_code"]))
    m = ols(j, ["region_code"], "y", xs).filter((F.col("n") >= 30) & (F.col("status") == "ok"))
    ct = coefficient_table(m, ["region_code"], ["const"] + xs)
    return ct.select("region_code", "term", "n", "estimate", "se", F.col("stat").alias("t"), "p_value")


# --------------------------------------------------------------------------
# Decompositions and filters
# --------------------------------------------------------------------------

def _centered_ma(col: str, m: int, keys=S, order="pidx"):
    w = Window.partitionBy(*keys).orderBy(order)
    half = m // 2
    frame = w.rowsBetween(-half, half)
    full = F.count(col).over(frame) == m + 1
    total = F.sum(col).over(frame) - 0.5 * (F.lag(col, half).over(w) + F.lead(col, half).over(w))
    return F.when(full, total / m)


def _seasonal_components(df: DataFrame, m_col: str = "m") -> DataFrame:
    """Adds trend (2 x m centred average), seasonal (normalized position means) and remainder."""
    q = df.filter(F.col(m_col) == 4).withColumn("trend", _centered_ma("value", 4))
    mth = df.filter(F.col(m_col) == 12).withColumn("trend", _centered_ma("value", 12))
    d = q.unionByName(mth).withColumn("position", F.pmod(F.col("pidx"), F.col(m_col)))
    pos = d.groupBy("series_id", "position").agg(F.avg(F.col("value") - F.col("trend")).alias("_pm"))
    pos = pos.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy("series_id")))
    d = d.join(pos.select("series_id", "position", "seasonal"), ["series_id", "position"])
    return d.withColumn("remainder", F.col("value") - F.col("trend") - F.col("seasonal"))


def classical_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Additive decomposition of unadjusted monthly and quarterly series."""
    p = panel(spark, root, frequencies=["M", "Q"]).filter(~F.col("adjusted"))
    p = p.withColumn("m", F.when(F.col("frequency") == "M", 12).otherwise(4))
    run = longest_run(p, "value").filter(F.col("run_len") >= 2 * F.col("m"))
    d = _seasonal_components(run)
    return d.select("series_id", "ts", "value", "trend", "seasonal", "remainder")


def multiplicative_factors(df: DataFrame) -> DataFrame:
    """Trend, seasonal factor, irregular part and adjusted value of every unbroken run of at least two years.

    ``df`` has ``series_id``, ``pidx``, ``value`` and ``m``, the periods of a year. The centred average lacks half a year at either end of
    a run; the trend goes on there along the least-squares line through the nearest year of averages. Other rows have nulls.
    """
    df = df.withColumn("run", F.col("pidx") - F.row_number().over(Window.partitionBy(*S).orderBy("pidx")))
    run = ["series_id", "run"]
    whole, half = Window.partitionBy(*run), F.floor(F.col("m") / 2)
    average = F.when(F.col("m") == 4, _centered_ma("value", 4, run)).otherwise(_centered_ma("value", 12, run))
    df = (df.withColumn("pos", F.row_number().over(Window.partitionBy(*run).orderBy("pidx"))).withColumn("n", F.count("*").over(whole))
          .withColumn("average", F.when(F.col("n") >= 2 * F.col("m"), average)))

    def line(near: Column) -> Column:
        y, x = F.when(near, F.col("average")), F.col("pos").cast("double")
        return F.regr_intercept(y, x).over(whole) + F.regr_slope(y, x).over(whole) * x

    first = F.col("pos") <= half + F.col("m")
    last = F.col("pos") > F.col("n") - half - F.col("m")
    df = df.withColumn("trend", F.coalesce("average", F.when(F.col("pos") <= half, line(first)).otherwise(line(last))))
    place = F.pmod("pidx", "m")
    df = df.withColumn("factor", F.avg(F.col("value") / F.col("trend")).over(Window.partitionBy(*run, place)))
    # Positions may hold one value more or less, so each counts by the share of one value.
    weight = 1 / F.count("*").over(Window.partitionBy(*run, place))
    df = df.withColumn("weight", weight).withColumn("seasonal", F.col("factor") / (F.sum(F.col("factor") * F.col("weight")).over(whole) / F.col("m")))
    return df.withColumn("adjusted", F.col("value") / F.col("seasonal")).withColumn("irregular", F.col("adjusted") / F.col("trend"))


def seasonally_adjusted_panel(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Adjust every unadjusted positive series with multiplicative factors, up to its latest period, and write the panel."""
    rows = all_positive(panel(spark, root, frequencies=["M", "Q"]).where("not adjusted"))
    rows = multiplicative_factors(rows.withColumn("m", F.when(F.col("frequency") == "M", 12).otherwise(4)))
    path = output or work_dir(spark, "seasonally-adjusted", fresh=True)
    rows.select("series_id", "ts", "value", "trend", "seasonal", "irregular", "adjusted").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def seasonal_adjustment_check(spark: SparkSession, root: str) -> DataFrame:
    """Own classical adjustment of unadjusted CPI against the published adjusted CPI."""
    p = panel(spark, root, concepts=["cpi_nsa", "cpi"])
    nsa = p.filter(F.col("concept") == "cpi_nsa").withColumn("m", F.lit(12))
    run = longest_run(nsa, "value").filter(F.col("run_len") >= 24)
    d = _seasonal_components(run).withColumn("own_sa", F.col("value") - F.col("seasonal"))
    off = p.filter(F.col("concept") == "cpi").select("region_code", "ts", F.col("value").alias("official"))
    j = d.select("region_code", "ts", "own_sa").join(off, ["region_code", "ts"], "left")
    return j.withColumn("gap", F.col("own_sa") - F.col("official"))


# Reference SQL (DuckDB, tables as views by name) for detrend_polynomial. Time is centred (u = t - mean t),
# so the normal equations of the quadratic fit have zeros where sum(u) appears; they are solved by Cramer's rule.
DETREND_POLYNOMIAL_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (
    SELECT f.series_id, f.ts, f.value,
           CASE s.frequency WHEN 'Q' THEN (year(f.ts) * 12 + month(f.ts) - 1) // 3
                            WHEN 'M' THEN year(f.ts) * 12 + month(f.ts) - 1
                            ELSE date_diff('day', DATE '1970-01-03', f.ts) // 7 END AS pidx
    FROM final f JOIN series s USING (series_id)),
pos AS (SELECT * FROM f WHERE series_id IN (SELECT series_id FROM f GROUP BY series_id HAVING min(value) > 0)),
g AS (SELECT series_id, pidx, ts, 100 * ln(value) AS y,
             pidx - row_number() OVER (PARTITION BY series_id ORDER BY pidx) AS grp FROM pos),
runs AS (SELECT series_id, grp, count(*) AS len FROM g GROUP BY series_id, grp),
best AS (SELECT series_id, grp FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY len DESC, grp DESC) AS rn FROM runs) WHERE rn = 1),
r AS (SELECT g.series_id, g.ts, g.y, row_number() OVER (PARTITION BY g.series_id ORDER BY g.pidx) AS t
      FROM g JOIN best USING (series_id, grp)),
n AS (SELECT series_id, avg(t) AS tb FROM r GROUP BY series_id HAVING count(*) >= 10),
u AS (SELECT r.series_id, r.ts, r.y, r.t - n.tb AS u FROM r JOIN n USING (series_id)),
s AS (SELECT series_id, count(*) AS s0, sum(u * u) AS s2, sum(u * u * u) AS s3, sum(u * u * u * u) AS s4,
             sum(y) AS y0, sum(u * y) AS y1, sum(u * u * y) AS y2 FROM u GROUP BY series_id),
q AS (SELECT *, s0 * (s2 * s4 - s3 * s3) - s2 * s2 * s2 AS det FROM s),
coef AS (SELECT series_id, y0 / s0 AS a1, y1 / s2 AS b1,
                (y0 * (s2 * s4 - s3 * s3) + s2 * (y1 * s3 - s2 * y2)) / det AS a2,
                (s0 * (y1 * s4 - s3 * y2) + y0 * s3 * s2 - s2 * s2 * y1) / det AS b2,
                (s0 * (s2 * y2 - y1 * s3) - y0 * s2 * s2) / det AS c2 FROM q)
SELECT u.series_id, 1 AS degree, u.ts, u.y, c.a1 + c.b1 * u.u AS trend, u.y - (c.a1 + c.b1 * u.u) AS cycle
FROM u JOIN coef c USING (series_id)
UNION ALL
SELECT u.series_id, 2 AS degree, u.ts, u.y, c.a2 + c.b2 * u.u + c.c2 * u.u * u.u AS trend,
       u.y - (c.a2 + c.b2 * u.u + c.c2 * u.u * u.u) AS cycle
FROM u JOIN coef c USING (series_id)
"""


def detrend_polynomial(spark: SparkSession, root: str) -> DataFrame:
    """Linear and quadratic trends of 100 ln v and the cycles around them."""
    p = all_positive(panel(spark, root)).withColumn("y", 100.0 * F.log("value"))
    run = longest_run(p, "y").filter(F.col("run_len") >= 10)
    run = run.withColumn("t1", F.col("pos").cast("double")).withColumn("t2", F.col("pos").cast("double") ** 2)
    parts = []
    for degree, xs in ((1, ["t1"]), (2, ["t1", "t2"])):
        m = ols(run, S, "y", xs)
        r = residuals(run, m, S, "y", xs, name="cycle")
        parts.append(r.select("series_id", F.lit(degree).cast("int").alias("degree"), "ts", "y",
                              (F.col("y") - F.col("cycle")).alias("trend"), "cycle"))
    return parts[0].unionByName(parts[1])


def _hp_lambda(freq):
    return {"Q": 1600.0, "M": 14400.0}.get(freq, 1600.0)


def hp_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hodrick-Prescott trend and cycle of 100 ln v (lambda 1600 quarterly, 14400 monthly)."""
    p = all_positive(panel(spark, root, frequencies=["Q", "M"])).withColumn("y", 100.0 * F.log("value"))
    run = longest_run(p, "y").filter(F.col("run_len") >= 12)

    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        _, trend = K.hp_kalman(y, _hp_lambda(pdf["frequency"].iloc[0]))
        return [{"series_id": int(pdf["series_id"].iloc[0]), "ts": t, "y": float(a), "trend": float(b),
                 "cycle": float(a - b)} for t, a, b in zip(pdf["ts"], y, trend)]

    return per_series(run, S, "pidx", ["ts", "y", "frequency"], fn,
                      "series_id bigint, ts date, y double, trend double, cycle double")


def hp_endpoint_revisions(spark: SparkSession, root: str, first: int = 40) -> DataFrame:
    """Real-time (end-point) against full-sample HP cycles of log GDP.

    The end-point trend of the HP filter on y(1..t) is the Kalman-filtered
    trend at t, so all real-time cycles come from one forward pass.
    """
    p = all_positive(panel(spark, root, concepts=["gdp_real"])).withColumn("y", 100.0 * F.log("value"))
    run = longest_run(p, "y")

    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        filt, smooth = K.hp_kalman(y, 1600.0)
        sid = int(pdf["series_id"].iloc[0])
        return [{"series_id": sid, "ts": pdf["ts"].iloc[i], "full_cycle": float(y[i] - smooth[i]),
                 "realtime_cycle": float(y[i] - filt[i]),
                 "revision": float((y[i] - smooth[i]) - (y[i] - filt[i]))} for i in range(first - 1, len(y))]

    return per_series(run, S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, ts date, full_cycle double, realtime_cycle double, revision double")


def hamilton_cycle(spark: SparkSession, root: str, h: int = 8, p: int = 4) -> DataFrame:
    """Residual of 100 ln GDP h quarters ahead on a constant and its p latest values."""
    pn = all_positive(panel(spark, root, concepts=["gdp_real"])).withColumn("y", 100.0 * F.log("value"))
    run = longest_run(pn, "y")
    w = Window.partitionBy("series_id").orderBy("pidx")
    xs = [f"yl{h + j}" for j in range(p)]
    for j in range(p):
        run = run.withColumn(f"yl{h + j}", F.lag("y", h + j).over(w))
    m = ols(run, S, "y", xs).filter((F.col("n") >= 20) & (F.col("status") == "ok"))
    r = residuals(run, m, S, "y", xs, name="cycle")
    return r.select("series_id", "ts", "y", (F.col("y") - F.col("cycle")).alias("trend"), "cycle")


# --------------------------------------------------------------------------
# Unit-root tests
# --------------------------------------------------------------------------

def _levels(spark, root, min_len=30):
    return level_run(panel(spark, root), min_len=min_len)


def adf_test(spark: SparkSession, root: str) -> DataFrame:
    """ADF with a constant on each series' log level, lags by AIC."""
    def fn(pdf):
        r = ur.adf(pdf["y"].to_numpy(float))
        return [{"series_id": int(pdf["series_id"].iloc[0]), **r}]

    return per_series(_levels(spark, root), S, "pidx", ["y"], fn,
                      "series_id bigint, lags int, nobs bigint, statistic double, p_value double, cv_1 double, "
                      "cv_5 double, cv_10 double, reject boolean")


def kpss_test(spark: SparkSession, root: str) -> DataFrame:
    """KPSS level-stationarity test with the data-driven bandwidth."""
    def fn(pdf):
        r = ur.kpss_level(pdf["y"].to_numpy(float))
        return [{"series_id": int(pdf["series_id"].iloc[0]), **r}]

    return per_series(_levels(spark, root), S, "pidx", ["y"], fn,
                      "series_id bigint, lags int, statistic double, p_value double, reject boolean")


def stationarity_report(spark: SparkSession, root: str) -> DataFrame:
    """ADF and KPSS on the same levels, combined into a four-way verdict."""
    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        a, k = ur.adf(y), ur.kpss_level(y)
        if a["statistic"] is None or k["statistic"] is None:
            return [{"series_id": int(pdf["series_id"].iloc[0])}]
        ar, kr = a["p_value"] < 0.05, k["statistic"] > 0.463
        verdict = ("stationary" if ar and not kr else "unit_root" if kr and not ar
                   else "inconclusive_both_reject" if ar and kr else "inconclusive_neither")
        return [{"series_id": int(pdf["series_id"].iloc[0]), "adf_stat": a["statistic"], "adf_p": a["p_value"],
                 "kpss_stat": k["statistic"], "adf_reject": ar, "kpss_reject": kr, "verdict": verdict}]

    return per_series(_levels(spark, root), S, "pidx", ["y"], fn,
                      "series_id bigint, adf_stat double, adf_p double, kpss_stat double, adf_reject boolean, "
                      "kpss_reject boolean, verdict string")


def integration_order(spark: SparkSession, root: str, max_d: int = 2) -> DataFrame:
    """Smallest d <= 2 at which ADF rejects and KPSS does not."""
    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        order = None
        for d in range(max_d + 1):
            z = np.diff(y, n=d) if d else y
            if len(z) < 30:
                break
            if ur.is_flat(z):
                break
            if ur.adf(z)["p_value"] < 0.05 and ur.kpss_level(z)["statistic"] <= 0.463:
                order = d
                break
        return [{"series_id": int(pdf["series_id"].iloc[0]), "order": order}]

    return per_series(_levels(spark, root), S, "pidx", ["y"], fn, "series_id bigint, order int")


def dfgls_test(spark: SparkSession, root: str) -> DataFrame:
    """DF-GLS with a constant and a fixed lag length."""
    def fn(pdf):
        r = ur.dfgls(pdf["y"].to_numpy(float))
        return [{"series_id": int(pdf["series_id"].iloc[0]), **r}]

    return per_series(_levels(spark, root), S, "pidx", ["y"], fn,
                      "series_id bigint, lags int, statistic double, cv_1 double, cv_5 double, reject boolean")


# --------------------------------------------------------------------------
# Thresholds and regimes
# --------------------------------------------------------------------------

def _unemployment_rows(spark, root):
    p = panel(spark, root, concepts=["unemployment"])
    w = Window.partitionBy("series_id").orderBy("pidx")
    p = p.withColumn("x", F.when(F.lag("pidx").over(w) == F.col("pidx") - 1, F.col("value") - F.lag("value").over(w)))
    return p.withColumn("x1", lag_exact("x", 1)).withColumn("x2", lag_exact("x", 2)).dropna(subset=["x", "x1", "x2"])


def setar_fit(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Two-regime threshold AR(2) of unemployment changes, split on last month's change, and the pooled fit."""
    rows = _unemployment_rows(spark, root)
    reg = rows.withColumn("regime", F.when(F.col("x1") > threshold, "rising").otherwise("falling"))
    pooled = rows.withColumn("regime", F.lit("pooled"))
    both = reg.unionByName(pooled)
    m = ols(both, ["series_id", "regime"], "x", ["x1", "x2"])
    ct = coefficient_table(m, ["series_id", "regime"], AR2_TERMS)
    return ct.select("series_id", "regime", "term", "n", "estimate", "se", "rss")


def setar_threshold_search(spark: SparkSession, root: str, trim: float = 0.15) -> DataFrame:
    """Threshold on last month's change minimizing the total RSS of a two-regime AR(2)."""
    rows = _unemployment_rows(spark, root)

    def fn(pdf):
        y = pdf["x"].to_numpy(float)
        x1, x2 = pdf["x1"].to_numpy(float), pdf["x2"].to_numpy(float)
        X = np.column_stack([np.ones(len(y)), x1, x2])
        res = brk.threshold_scan(X, y, x1, trim)
        res = [r for r in res if not math.isnan(r[1])]
        if not res:
            return []
        best = min(res, key=lambda r: (r[1], r[0]))
        return [{"series_id": int(pdf["series_id"].iloc[0]), "threshold": best[0], "total_rss": best[1],
                 "n_low": best[2], "n_high": best[3], "n_candidates": len(res)}]

    return per_series(rows, S, "pidx", ["x", "x1", "x2"], fn,
                      "series_id bigint, threshold double, total_rss double, n_low bigint, n_high bigint, n_candidates int")


def hamilton_filter(y, mu0=3.0, mu1=-2.0, var=4.0, p00=0.9, p11=0.7):
    """Predicted and filtered probability of regime 0 for a two-state mean-switching model."""
    xi = (1 - p11) / (2 - p00 - p11)
    pred, filt = [], []
    c = 1.0 / math.sqrt(2 * math.pi * var)
    for t, yt in enumerate(y):
        pr = xi if t == 0 else p00 * xi + (1 - p11) * (1 - xi)
        f0 = c * math.exp(-(yt - mu0) ** 2 / (2 * var))
        f1 = c * math.exp(-(yt - mu1) ** 2 / (2 * var))
        num = pr * f0
        xi = num / (num + (1 - pr) * f1)
        pred.append(pr)
        filt.append(xi)
    return pred, filt


def regime_filter(spark: SparkSession, root: str) -> DataFrame:
    """Hamilton filter of GDP growth under fixed two-regime parameters."""
    g = growth_run(panel(spark, root, concepts=["gdp_real"]), 400.0, name="y")

    def fn(pdf):
        y = pdf["y"].to_numpy(float).tolist()
        pr, fi = hamilton_filter(y)
        sid = int(pdf["series_id"].iloc[0])
        return [{"series_id": sid, "ts": t, "y": v, "predicted_p0": a, "filtered_p0": b}
                for t, v, a, b in zip(pdf["ts"], y, pr, fi)]

    return per_series(g, S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, ts date, y double, predicted_p0 double, filtered_p0 double")


# --------------------------------------------------------------------------
# Local level model
# --------------------------------------------------------------------------

def _core_inflation_grid(spark, root):
    """y = 1200 dln v on the monthly grid from the first to the last y (gaps kept as nulls)."""
    p = panel(spark, root, concepts=["core_prices"])
    w = Window.partitionBy("series_id").orderBy("pidx")
    adj = (F.lag("pidx").over(w) == F.col("pidx") - 1) & (F.col("value") > 0) & (F.lag("value").over(w) > 0)
    p = p.withColumn("y", F.when(adj, 1200.0 * (F.log("value") - F.log(F.lag("value").over(w)))))
    ys = p.filter(F.col("y").isNotNull())
    bounds = ys.groupBy("series_id").agg(F.min("pidx").alias("lo"), F.max("pidx").alias("hi"))
    grid = bounds.select("series_id", F.explode(F.sequence("lo", "hi")).alias("pidx"))
    grid = grid.withColumn("ts", period_start("pidx", F.lit("M")))
    return grid.join(ys.select("series_id", "pidx", "y"), ["series_id", "pidx"], "left")


def _filter_rows(pdf, s2_eps, s2_eta, p0):
    y = [None if pd.isna(v) else float(v) for v in pdf["y"]]
    return K.local_level_filter(y, s2_eps, s2_eta, y[0], p0)


def kalman_level_filter(spark: SparkSession, root: str, s2_eps: float = 4.0, s2_eta: float = 0.5,
                        p0: float = 1.44) -> DataFrame:
    """Local-level Kalman filter of core inflation with fixed variances."""
    def fn(pdf):
        st, var, gain, z = _filter_rows(pdf, s2_eps, s2_eta, p0)
        sid = int(pdf["series_id"].iloc[0])
        return [{"series_id": sid, "ts": t, "y": (None if pd.isna(y) else float(y)), "state": a, "variance": v,
                 "gain": g, "z": zz} for t, y, a, v, g, zz in zip(pdf["ts"], pdf["y"], st, var, gain, z)]

    return per_series(_core_inflation_grid(spark, root), S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, ts date, y double, state double, variance double, gain double, z double")


def kalman_level_smoother(spark: SparkSession, root: str, s2_eps: float = 4.0, s2_eta: float = 0.5,
                          p0: float = 1.44) -> DataFrame:
    """Full-sample smoothed level of core inflation (filter, then backward pass in the same task)."""
    def fn(pdf):
        st, var, _, _ = _filter_rows(pdf, s2_eps, s2_eta, p0)
        sm, sv = K.local_level_smoother(st, var, s2_eta)
        sid = int(pdf["series_id"].iloc[0])
        return [{"series_id": sid, "ts": t, "smoothed": a, "smoothed_variance": v}
                for t, a, v in zip(pdf["ts"], sm, sv)]

    return per_series(_core_inflation_grid(spark, root), S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, ts date, smoothed double, smoothed_variance double")


def level_forecast(spark: SparkSession, root: str, h: int = 24, s2_eps: float = 4.0, s2_eta: float = 0.5,
                   p0: float = 1.44) -> DataFrame:
    """Flat forecast of the filtered level with state and observation intervals."""
    def fn(pdf):
        st, var, _, _ = _filter_rows(pdf, s2_eps, s2_eta, p0)
        return [{"series_id": int(pdf["series_id"].iloc[0]), "a": st[-1], "P": var[-1], "last_ts": pdf["ts"].iloc[-1]}]

    last = per_series(_core_inflation_grid(spark, root), S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, a double, P double, last_ts date")
    ex = last.select("*", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("h"))
    sv = F.col("P") + F.col("h") * s2_eta
    out = ex.select("series_id", F.col("h").cast("int").alias("h"), F.add_months("last_ts", F.col("h")).alias("ts"),
                    F.col("a").alias("mean"), sv.alias("state_var"), (sv + s2_eps).alias("obs_var"))
    for z, lvl in ((0.674490, 50), (1.150349, 75), (1.644854, 90)):
        out = out.withColumn(f"lo_s_{lvl}", F.col("mean") - z * F.sqrt("state_var")) \
            .withColumn(f"hi_s_{lvl}", F.col("mean") + z * F.sqrt("state_var"))
    z90 = 1.644854
    return out.withColumn("lo_o_90", F.col("mean") - z90 * F.sqrt("obs_var")) \
        .withColumn("hi_o_90", F.col("mean") + z90 * F.sqrt("obs_var"))


def local_level_fit(spark: SparkSession, root: str, min_len: int = 60) -> DataFrame:
    """Maximum-likelihood local-level variances, signal ratio and steady-state gain."""
    p = panel(spark, root, concepts=["core_prices"])
    g = growth_run(p, 1200.0, name="y", positive_series=False, min_len=min_len)

    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        fit = K.fit_local_level(y)
        q = fit["s2_eta"] / fit["s2_eps"] if fit["s2_eps"] > 0 else None
        gain = (-q + math.sqrt(q * q + 4 * q)) / 2 if q is not None else None
        return [{"series_id": int(pdf["series_id"].iloc[0]), "nobs": len(y), "s2_eps": fit["s2_eps"],
                 "s2_eta": fit["s2_eta"], "q": q, "gain": gain, "loglik": fit["loglik"]}]

    return per_series(g, S, "pidx", ["y"], fn,
                      "series_id bigint, nobs bigint, s2_eps double, s2_eta double, q double, gain double, loglik double")


# --------------------------------------------------------------------------
# Exponential smoothing
# --------------------------------------------------------------------------

def ses_sse(x: np.ndarray, alphas: np.ndarray) -> np.ndarray:
    """Sum of squared one-step errors for each alpha, vectorized across alphas."""
    level = np.full(len(alphas), x[0])
    sse = np.zeros(len(alphas))
    for t in range(1, len(x)):
        e = x[t] - level
        sse += e * e
        level = level + alphas * e
    return sse


def ses_fit(x: np.ndarray):
    grid = np.linspace(0.0, 1.0, 1001)
    sse = ses_sse(x, grid)
    i = int(np.argmin(sse))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    fine = np.linspace(lo, hi, 2001)
    s2 = ses_sse(x, fine)
    j = int(np.argmin(s2))
    alpha = float(fine[j]) if s2[j] < sse[i] else float(grid[i])
    level = x[0]
    for t in range(1, len(x)):
        level = level + alpha * (x[t] - level)
    return alpha, float(level), float(min(s2[j], sse[i]))


def ses_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Simple exponential smoothing of growth with alpha by least squares, and its level."""
    g = _growth(spark, root, 20)

    def fn(pdf):
        x = pdf["x"].to_numpy(float)
        alpha, level, sse = ses_fit(x)
        return [{"series_id": int(pdf["series_id"].iloc[0]), "n": len(x), "alpha": alpha, "level": level, "sse": sse}]

    return per_series(g, S, "pidx", ["x"], fn, "series_id bigint, n bigint, alpha double, level double, sse double")


#: Standard normal quantiles at 90 and 97.5 percent.
Z_80, Z_95 = 1.2815515655446004, 1.959963984540054


def smoothing_bands(growth: DataFrame, alpha: float, h: int) -> DataFrame:
    """80% and 95% bands of the exponential-smoothing forecast of ``x`` per series, ``h`` periods ahead.

    With normal errors the value at horizon k is normal around the last level with variance
    ``sigma^2 (1 + (k - 1) alpha^2)``, so the limit that simulated paths approach is known exactly.
    """
    values = F.transform(F.array_sort(F.collect_list(F.struct("pidx", "x"))), lambda r: r["x"])

    def smooth(state, x):
        error = x - state["level"]
        return F.struct((state["level"] + alpha * error).alias("level"), (state["sse"] + error * error).alias("sse"))

    start = F.struct(F.col("xs")[0].alias("level"), F.lit(0.0).alias("sse"))
    last = (growth.groupBy("series_id").agg(values.alias("xs"))
            .withColumn("end", F.aggregate(F.slice("xs", 2, F.size("xs")), start, smooth))
            .select("series_id", F.col("end.level").alias("mean"), F.sqrt(F.col("end.sse") / (F.size("xs") - 1)).alias("sigma"),
                    F.explode(F.sequence(F.lit(1), F.lit(h))).alias("h")))
    sd = F.col("sigma") * F.sqrt(1 + (F.col("h") - 1) * alpha ** 2)
    return last.select("series_id", "h", "mean", (F.col("mean") - Z_80 * sd).alias("lo_80"), (F.col("mean") + Z_80 * sd).alias("hi_80"),
                       (F.col("mean") - Z_95 * sd).alias("lo_95"), (F.col("mean") + Z_95 * sd).alias("hi_95"))


def ets_simulated_intervals(spark: SparkSession, root: str, alpha: float = 0.3, h: int = 8) -> DataFrame:
    """Prediction bands of each series' smoothed growth, at the exact limit of simulated future paths."""
    return smoothing_bands(_growth(spark, root, 20), alpha, h)
