"""Jobs over trades and daily bars."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions import kernels as K
from tidemark.functions import smoothing as sm
from tidemark.functions.distributions import chi2_pvalue
from tidemark.operators import intraday as ti
from tidemark.operators import returns as rt
from tidemark.operators import volatility as vol
from tidemark.operators.series_map import per_series
from tidemark.session import work_dir
from tidemark.sources.panel import MAX_RECORDS_PER_FILE
from tidemark.sources.tables import read_table


# Reference SQL (DuckDB, tables as views by name) for clean_ticks; days are UTC days.
CLEAN_TICKS_SQL = """
WITH once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) AS rn FROM ticks t)
    WHERE rn = 1),
cand AS (
    SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM once
    WHERE (cond IS NULL OR cond <> 'X') AND price IS NOT NULL AND price > 0),
med AS (SELECT instrument_id, day, quantile_disc(price, 0.5) AS m FROM cand GROUP BY instrument_id, day)
SELECT c.tick_id, c.instrument_id, c.ts, c.price, c.size, c.venue, c.cond
FROM cand c JOIN med USING (instrument_id, day) WHERE abs(ln(c.price / med.m)) <= ln(3)
"""


def clean_ticks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine repeated, cancelled, empty and bad prints; write clean trades by day."""
    out_dir = out_dir or work_dir(spark, "clean_ticks")
    # Both tables come from one classification, kept on the executors' disks until they are written.
    tagged = ti.classify_ticks(read_table(spark, root, "ticks")).persist(StorageLevel.DISK_ONLY)
    clean_path, quarantine_path = f"{out_dir}/trades", f"{out_dir}/quarantine"
    try:
        (tagged.filter(F.col("reason").isNull()).drop("reason")
         .write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("day").parquet(clean_path))
        tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    finally:
        tagged.unpersist()
    return spark.read.parquet(clean_path).select("tick_id", "instrument_id", "ts", "price", "size", "venue", "cond")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return ti.clean_trades(read_table(spark, root, "ticks"))


# Reference SQL (DuckDB, tables as views by name) for trade_bars_5min; bar_start is UTC wall time.
TRADE_BARS_5MIN_SQL = """
WITH once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) AS rn FROM ticks t)
    WHERE rn = 1),
cand AS (
    SELECT tick_id, instrument_id, price, size, timezone('UTC', ts) AS uts, CAST(timezone('UTC', ts) AS DATE) AS day
    FROM once WHERE (cond IS NULL OR cond <> 'X') AND price IS NOT NULL AND price > 0),
med AS (SELECT instrument_id, day, quantile_disc(price, 0.5) AS m FROM cand GROUP BY instrument_id, day),
clean AS (SELECT c.* FROM cand c JOIN med USING (instrument_id, day) WHERE abs(ln(c.price / med.m)) <= ln(3))
SELECT instrument_id, time_bucket(INTERVAL 5 MINUTE, uts) AS bar_start,
       first(price ORDER BY uts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY uts, tick_id) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS n_trades,
       CASE WHEN sum(size) <> 0 THEN sum(price * size) / sum(size) END AS vwap
FROM clean GROUP BY instrument_id, time_bucket(INTERVAL 5 MINUTE, uts)
"""


def trade_bars_5min(spark: SparkSession, root: str) -> DataFrame:
    return ti.trade_bars(_trades(spark, root))


def realized_variance(spark: SparkSession, root: str) -> DataFrame:
    return ti.realized_variance(_trades(spark, root)).select("instrument_id", "day", "n_returns", "rv", "rvol")


def trade_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ti.size_quantiles(read_table(spark, root, "ticks"))


# Reference SQL (DuckDB, tables as views by name) for intraday_volume_profile; 870 and 1260 are
# 14:30 and 21:00 in minutes after midnight UTC.
INTRADAY_VOLUME_PROFILE_SQL = """
WITH once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) AS rn FROM ticks t)
    WHERE rn = 1),
trades AS (
    SELECT instrument_id, CAST(timezone('UTC', ts) AS DATE) AS day,
           hour(timezone('UTC', ts)) * 60 + minute(timezone('UTC', ts)) AS mi, size
    FROM once WHERE (cond IS NULL OR cond <> 'X') AND price IS NOT NULL),
slots AS (
    SELECT instrument_id, day, CAST((mi - 870) // 30 AS INTEGER) AS slot, sum(size) AS v
    FROM trades WHERE mi >= 870 AND mi < 1260 GROUP BY instrument_id, day, (mi - 870) // 30),
days AS (SELECT instrument_id, day, sum(v) AS tot FROM slots GROUP BY instrument_id, day HAVING sum(v) > 0),
shares AS (SELECT s.instrument_id, s.slot, s.v / d.tot AS share FROM slots s JOIN days d USING (instrument_id, day)),
counts AS (SELECT instrument_id, count(*) AS n_days FROM days GROUP BY instrument_id),
grid AS (SELECT instrument_id, n_days, CAST(unnest(range(13)) AS INTEGER) AS slot FROM counts)
SELECT g.instrument_id, g.slot, g.n_days, coalesce(sum(sh.share), 0) / g.n_days AS mean_share
FROM grid g LEFT JOIN shares sh ON sh.instrument_id = g.instrument_id AND sh.slot = g.slot
GROUP BY g.instrument_id, g.slot, g.n_days
"""


def intraday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    return ti.volume_profile(read_table(spark, root, "ticks"))


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return rt.returns_only(read_table(spark, root, "daily_bars"))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return rt.daily_returns(read_table(spark, root, "daily_bars"))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return rt.rolling_variance(_returns(spark, root))


# Reference SQL (DuckDB, tables as views by name) for return_moments; the chi-square(2) tail is exp(-x/2).
RETURN_MOMENTS_SQL = """
WITH bars AS (
    SELECT DISTINCT instrument_id, day, close FROM daily_bars WHERE close IS NOT NULL AND close > 0),
rets AS (
    SELECT * FROM (
        SELECT instrument_id, day,
               100 * (ln(close) - ln(lag(close) OVER (PARTITION BY instrument_id ORDER BY day))) AS log_return
        FROM bars) WHERE log_return IS NOT NULL),
a AS (SELECT instrument_id, count(*) AS n, avg(log_return) AS mean, stddev_samp(log_return) AS sd
      FROM rets GROUP BY instrument_id),
c AS (SELECT r.instrument_id, avg(power(r.log_return - a.mean, 2)) AS m2, avg(power(r.log_return - a.mean, 3)) AS m3,
             avg(power(r.log_return - a.mean, 4)) AS m4
      FROM rets r JOIN a USING (instrument_id) GROUP BY r.instrument_id),
j AS (SELECT a.*, c.m2, c.m3, c.m4,
             CASE WHEN c.m2 > 0 THEN a.n / 6.0 * (power(c.m3 / power(c.m2, 1.5), 2)
                                               + power(c.m4 / (c.m2 * c.m2) - 3, 2) / 4) END AS jb
      FROM a JOIN c USING (instrument_id) WHERE a.n >= 4)
SELECT instrument_id, n, mean, sd,
       CASE WHEN m2 > 0 THEN sqrt(n * (n - 1)) / (n - 2) * m3 / power(m2, 1.5) END AS skew,
       CASE WHEN m2 > 0 THEN (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * m4 / (m2 * m2) - 3 * (n - 1)) END AS kurt,
       jb, exp(-jb / 2) AS jb_p
FROM j
"""


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    return rt.moments(_returns(spark, root))


# Reference SQL (DuckDB, tables as views by name) for return_histogram with 50 bins.
RETURN_HISTOGRAM_SQL = """
WITH bars AS (
    SELECT DISTINCT instrument_id, day, close FROM daily_bars WHERE close IS NOT NULL AND close > 0),
rets AS (
    SELECT * FROM (
        SELECT instrument_id, day,
               100 * (ln(close) - ln(lag(close) OVER (PARTITION BY instrument_id ORDER BY day))) AS log_return
        FROM bars) WHERE log_return IS NOT NULL),
st AS (
    SELECT instrument_id, count(*) AS n, min(log_return) AS lo, max(log_return) AS hi, avg(log_return) AS mu,
           stddev_samp(log_return) AS sd
    FROM rets GROUP BY instrument_id HAVING count(DISTINCT log_return) >= 2),
binned AS (
    SELECT r.instrument_id,
           least(CAST(floor((r.log_return - st.lo) / ((st.hi - st.lo) / 50)) AS INTEGER), 49) AS bin
    FROM rets r JOIN st USING (instrument_id)),
counts AS (SELECT instrument_id, bin, count(*) AS c FROM binned GROUP BY instrument_id, bin),
grid AS (SELECT *, CAST(unnest(range(50)) AS INTEGER) AS bin FROM st)
SELECT g.instrument_id, g.bin, g.lo + (g.bin + 0.5) * (g.hi - g.lo) / 50 AS centre, coalesce(c.c, 0) AS count,
       coalesce(c.c, 0) / (g.n * (g.hi - g.lo) / 50) AS density,
       exp(-0.5 * power((g.lo + (g.bin + 0.5) * (g.hi - g.lo) / 50 - g.mu) / g.sd, 2)) / (g.sd * sqrt(2 * pi()))
           AS normal_density
FROM grid g LEFT JOIN counts c USING (instrument_id, bin)
"""


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rt.histogram(_returns(spark, root))


def historical_var_backtest(spark: SparkSession, root: str) -> DataFrame:
    return rt.historical_var(_returns(spark, root))


def return_qq_table(spark: SparkSession, root: str) -> DataFrame:
    return rt.qq_table(_returns(spark, root))


def arch_lm_test(spark: SparkSession, root: str) -> DataFrame:
    return rt.arch_lm(_returns(spark, root))


def garch_fit(spark: SparkSession, root: str) -> DataFrame:
    return vol.fit_garch(_returns(spark, root)).drop("status")


def garch_conditional_volatility(spark: SparkSession, root: str) -> DataFrame:
    return vol.garch_paths(_returns(spark, root))


def asymmetric_volatility_fit(spark: SparkSession, root: str) -> DataFrame:
    return vol.fit_asymmetric(_returns(spark, root))


def volatility_model_choice(spark: SparkSession, root: str) -> DataFrame:
    """Five volatility models per instrument, what each leaves unexplained, and the one to use: the lowest AIC without leftover clustering."""
    fits = vol.fit_models(_returns(spark, root))
    for name, degrees in (("lb", 10), ("lb_sq", 10), ("jb", 2)):
        fits = fits.withColumn(f"{name}_p", chi2_pvalue(F.col(name), F.lit(degrees)))
    usable = F.when(F.col("lb_sq_p") >= 0.05, F.col("aic"))
    first = F.min(F.struct(usable.isNull().alias("unusable"), usable.alias("aic"), "model")).over(Window.partitionBy("instrument_id"))
    return fits.select("instrument_id", "model", "n", "params", "loglik", "aic", "bic", "lb_p", "lb_sq_p", "jb_p",
                       (usable.isNotNull() & (F.col("model") == first["model"])).alias("best"))


def volatility_forecast_scores(spark: SparkSession, root: str, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Mean squared errors of GARCH and 21-day variance forecasts against the variance that intraday trades then showed."""
    realized = realized_variance(spark, root).where("n_returns >= 1").select("instrument_id", "day", "rv")
    error = lambda forecast: F.avg((F.col("rv") - F.col(forecast)) ** 2).alias(forecast)
    scores = (vol.variance_forecasts(_returns(spark, root), cutoff).join(realized, ["instrument_id", "day"])
              .groupBy("instrument_id").agg(F.count("*").alias("n"), error("garch"), error("rolling")))
    return (scores.select("instrument_id", "n", "rolling", F.expr("stack(2, 'garch', garch, 'rolling_21', rolling) as (model, mse)"))
            .select("instrument_id", "model", "n", "mse", F.try_divide("mse", "rolling").alias("mse_ratio")))


def garch_var_backtest(spark: SparkSession, root: str) -> DataFrame:
    paths = vol.garch_paths(_returns(spark, root))
    return rt.var_backtest_summary(vol.garch_var_breaches(paths), 0.01)


# --------------------------------------------------------------------------
# Leverage effect and dynamic correlation
# --------------------------------------------------------------------------

def leverage_curve(spark: SparkSession, root: str, width: float = 0.5, max_z: float = 4.0) -> DataFrame:
    """Mean next-day squared return by bins of today's standardized return, with a kernel-smoothed curve.

    Bins are ``width`` standard deviations of the instrument's returns,
    clipped at ``max_z``; the smoothed value averages the five nearest bins
    with Gaussian weights, weighted by their counts (built-in aggregates and
    windows). ``lowess_next_sq`` is a robust LOWESS curve through all days,
    read at each bin's centre.
    """
    r = _returns(spark, root)
    w = Window.partitionBy("instrument_id").orderBy("day")
    r = r.withColumn("next_sq", F.lead("log_return").over(w) ** 2) \
        .withColumn("sd", F.stddev("log_return").over(Window.partitionBy("instrument_id")))
    r = r.filter(F.col("next_sq").isNotNull() & (F.col("sd") > 0))
    z = F.greatest(F.lit(-max_z), F.least(F.lit(max_z - 1e-9), F.col("log_return") / F.col("sd")))
    b = r.withColumn("bin", F.floor(z / width).cast("int"))
    g = b.groupBy("instrument_id", "bin").agg(F.count("*").alias("n"), F.avg("log_return").alias("mean_return"),
                                              F.avg("next_sq").alias("mean_next_sq"))
    wb = Window.partitionBy("instrument_id").orderBy("bin")
    num, den = F.lit(0.0), F.lit(0.0)
    for k in range(-2, 3):
        # The bin k places on, if any day fell into it.
        at = wb.rangeBetween(k, k)
        count = F.coalesce(F.sum("n").over(at), F.lit(0))
        num += math.exp(-0.5 * k * k) * count * F.coalesce(F.sum("mean_next_sq").over(at), F.lit(0.0))
        den += math.exp(-0.5 * k * k) * count
    binned = g.select("instrument_id", "bin", ((F.col("bin") + 0.5) * width).alias("z_mid"), "n", "mean_return",
                      "mean_next_sq", (num / den).alias("smoothed_next_sq"))
    # robust LOWESS of next-day squared return on today's return (15% span), read at the bin centres;
    # one instrument's daily history per group, bounded by its calendar
    centres = [(k + 0.5) * width for k in range(-int(max_z / width), int(max_z / width))]

    def curve(pdf):
        x, y = pdf["log_return"].to_numpy(float), pdf["next_sq"].to_numpy(float)
        sd = float(pdf["sd"].iloc[0])
        if len(x) < 30:
            return []
        fit = sm.lowess(x, y, 0.15, at=np.array(centres) * sd)
        iid = int(pdf["instrument_id"].iloc[0])
        return [{"instrument_id": iid, "bin": int(math.floor(c / width)), "lowess_next_sq": float(v)}
                for c, v in zip(centres, fit)]

    lw = per_series(r, ["instrument_id"], "day", ["log_return", "next_sq", "sd"], curve,
                    "instrument_id bigint, bin int, lowess_next_sq double")
    return binned.join(lw, ["instrument_id", "bin"], "left")


def _broad_index(spark: SparkSession, root: str) -> DataFrame:
    """The broad market index: kind ``index`` with the shared symbol (smallest id if listed twice)."""
    inst = read_table(spark, root, "instruments")
    return inst.filter((F.col("kind") == "index") & (F.trim(F.col("symbol")) == "BRX500")) \
        .agg(F.min("instrument_id").alias("instrument_id"))


def dcc_path(z1: np.ndarray, z2: np.ndarray, a: float, b: float):
    """Correlation path and Gaussian log-likelihood of a bivariate DCC(1,1) on standardized residuals."""
    qbar = np.array([np.mean(z1 * z1), np.mean(z2 * z2), np.mean(z1 * z2)])
    out = []
    for u, qb in zip((z1 * z1, z2 * z2, z1 * z2), qbar):
        out.append(K.linear_recurrence((1 - a - b) * qb + a * u[:-1], b, qb))
    q11, q22, q12 = out
    rho = np.clip(q12 / np.sqrt(q11 * q22), -0.999999, 0.999999)
    det = 1 - rho ** 2
    ll = -0.5 * np.sum(np.log(det) + (z1 ** 2 + z2 ** 2 - 2 * rho * z1 * z2) / det - z1 ** 2 - z2 ** 2)
    return rho, float(ll)


def dynamic_correlation(spark: SparkSession, root: str, min_n: int = 500) -> DataFrame:
    """Daily DCC(1,1) correlation of each equity with the broad index, from GARCH(1,1) standardized residuals.

    The index's residual path is joined to every equity's path on the day; each equity's DCC is then fitted in
    its own group.
    """
    returns, idx = _returns(spark, root), _broad_index(spark, root)
    inst = read_table(spark, root, "instruments").filter(F.col("kind") == "equity").select("instrument_id")
    fitted = lambda some: vol.garch_paths(returns.join(some.select("instrument_id"), "instrument_id", "left_semi"), min_n)
    index_path = fitted(idx).select("day", F.col("z").alias("z_index"))
    pairs = fitted(inst).select("instrument_id", "day", "z").join(index_path, "day")

    def fn(pdf):
        z1, z2 = pdf["z"].to_numpy(float), pdf["z_index"].to_numpy(float)
        if len(z1) < 50:
            return []

        def nll(u):
            a, b = 1 / (1 + math.exp(-u[0])), 1 / (1 + math.exp(-u[1]))
            if a + b >= 0.999:
                return 1e12
            return -dcc_path(z1, z2, a, b)[1]

        u, _ = K.nelder_mead(nll, np.array([-3.0, 2.0]), step=0.5, tol=1e-10, max_iter=800, restarts=1)
        a, b = 1 / (1 + math.exp(-u[0])), 1 / (1 + math.exp(-u[1]))
        rho, ll = dcc_path(z1, z2, a, b)
        iid = int(pdf["instrument_id"].iloc[0])
        return [{"instrument_id": iid, "day": d, "correlation": float(r), "dcc_a": a, "dcc_b": b, "loglik": ll}
                for d, r in zip(pdf["day"], rho)]

    return per_series(pairs, ["instrument_id"], "day", ["z", "z_index"], fn,
                      "instrument_id bigint, day date, correlation double, dcc_a double, dcc_b double, "
                      "loglik double")


def realized_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Daily realized correlation of each equity with the broad index from synchronized five-minute returns."""
    bars = ti.bar_prices(_trades(spark, root))
    equities = read_table(spark, root, "instruments").where("kind = 'equity'").select("instrument_id")
    return ti.realized_correlation(bars.join(equities, "instrument_id", "left_semi"),
                                   bars.join(_broad_index(spark, root), "instrument_id", "left_semi"))


def har_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    """One-day-ahead forecasts of each instrument's realized variance from its day, week and month averages."""
    return ti.har_forecasts(ti.realized_variance(_trades(spark, root)))
