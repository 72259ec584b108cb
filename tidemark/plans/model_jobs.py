"""Per-series model jobs: exponential smoothing, STL, break tests, segmentation, regimes, state space.

Every job here is a grouped map over series (or regions): one task fits one
series, whose length is bounded by its calendar, and Spark spreads series
over the cluster. Inputs come from the shared final panel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import segmentation as seg
from tidemark.functions import smoothing as sm
from tidemark.functions import statespace as ss
from tidemark.functions import unitroot as ur
from tidemark.operators.model_search import series_arrays
from tidemark.operators.series_map import gather, per_series, spread
from tidemark.operators.transforms import lag_exact, longest_run, tag_intervals
from tidemark.plans.common import growth_run, level_run, panel
from tidemark.sources.tables import read_table

S = ["series_id"]
PERIOD = {"Q": 4, "M": 12, "W": 52}


def _period_dates(last, freq: str, h: int) -> list:
    step = {"Q": pd.DateOffset(months=3), "M": pd.DateOffset(months=1), "W": pd.DateOffset(weeks=1)}[freq]
    t = pd.Timestamp(last)
    return [(t + step * (j + 1)).date() for j in range(h)]


def holt_damped_forecast(spark: SparkSession, root: str, h: int = 8, min_len: int = 10) -> DataFrame:
    """Damped-trend Holt on each series' log level (level where not positive), with an eight-period forecast."""
    lv = level_run(panel(spark, root), min_len=min_len)
    arrays = series_arrays(lv, [*S, "frequency"], "pidx", ["ts", "y"]).select(*S, "frequency", F.element_at("ts", -1).alias("last"), "y")

    def run(batches):
        for pdf in batches:
            rows = []
            for sid, freq, last, fit in zip(pdf["series_id"], pdf["frequency"], pdf["last"], sm.fit_holt_damped_many(list(pdf["y"]))):
                rows += [(sid, j + 1, d, float(f), fit["alpha"], fit["beta"], fit["phi"], fit["sse"], fit["n"])
                         for j, (d, f) in enumerate(zip(_period_dates(last, freq, h), sm.holt_damped_forecast(fit, h)))]
            yield pd.DataFrame(rows, columns=["series_id", "h", "ts", "forecast", "alpha", "beta", "phi", "sse", "n"])

    return spread(arrays, S).mapInPandas(run, "series_id bigint, h int, ts date, forecast double, alpha double, beta double, phi double, "
                                              "sse double, n bigint")


def _unadjusted_levels(spark, root, min_years: int = 4):
    p = panel(spark, root, frequencies=["Q", "M"]).filter(~F.col("adjusted"))
    lv = level_run(p)
    per = F.when(F.col("frequency") == "Q", 4).otherwise(12)
    return lv.filter(F.col("run_len") >= per * min_years)


def holt_winters_seasonal(spark: SparkSession, root: str) -> DataFrame:
    """Additive damped Holt-Winters on each unadjusted series' log level: per-period fit and model criteria."""
    arrays = series_arrays(_unadjusted_levels(spark, root), [*S, "frequency"], "pidx", ["ts", "y"])

    def run(batches):
        for pdf in batches:
            for freq, same in pdf.groupby("frequency"):
                for sid, ts, y, fit in zip(same["series_id"], same["ts"], same["y"], sm.fit_holt_winters_many(list(same["y"]), PERIOD[freq])):
                    yield pd.DataFrame({"series_id": sid, "ts": ts, "y": y, "fitted": fit["fitted"], "resid": y - fit["fitted"],
                                        **{name: fit[name] for name in ("alpha", "beta", "gamma", "phi", "sse")},
                                        **{name: np.nan if fit[name] is None else fit[name] for name in ("aic", "bic")}})

    rows = spread(arrays, S).mapInPandas(run, "series_id bigint, ts date, y double, fitted double, resid double, alpha double, "
                                              "beta double, gamma double, phi double, sse double, aic double, bic double")
    return rows.select(*(F.nanvl(c, F.lit(None)).alias(c) if c in ("fitted", "resid", "aic", "bic") else c for c in rows.columns))


def stl_decomposition(spark: SparkSession, root: str, seasonal: int = 7) -> DataFrame:
    """Robust STL of each unadjusted monthly and quarterly series' log level."""
    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        m = PERIOD[pdf["frequency"].iloc[0]]
        d = sm.stl(y, m, seasonal=seasonal)
        sid = int(pdf["series_id"].iloc[0])
        return [{"series_id": sid, "ts": ts, "y": float(v), "trend": float(t), "seasonal": float(s),
                 "remainder": float(r), "weight": float(w)}
                for ts, v, t, s, r, w in zip(pdf["ts"], y, d["trend"], d["seasonal"], d["remainder"], d["weights"])]

    return per_series(_unadjusted_levels(spark, root), S, "pidx", ["ts", "y", "frequency"], fn,
                      "series_id bigint, ts date, y double, trend double, seasonal double, remainder double, "
                      "weight double")


def zivot_andrews_test(spark: SparkSession, root: str, trim: float = 0.15, min_len: int = 40) -> DataFrame:
    """Zivot-Andrews test (break in level and trend) on each series' log level, lags by AIC from the ADF."""
    lv = level_run(panel(spark, root), min_len=min_len)

    def fn(pdf):
        y = pdf["y"].to_numpy(float)
        if ur.is_flat(y):
            return [{"series_id": int(pdf["series_id"].iloc[0]), "nobs": len(y) - 1}]
        lags = int(ur.adf(y)["lags"])
        r = seg.zivot_andrews(y, lags, trim)
        bi = r["break_index"]
        return [{"series_id": int(pdf["series_id"].iloc[0]), "nobs": r["nobs"], "lags": lags,
                 "statistic": r["statistic"], "break_ts": pdf["ts"].iloc[bi] if bi is not None else None,
                 "cv_1": seg.ZA_CRIT_BOTH[1], "cv_5": seg.ZA_CRIT_BOTH[5], "cv_10": seg.ZA_CRIT_BOTH[10],
                 "reject_5": r["statistic"] < seg.ZA_CRIT_BOTH[5]}]

    return per_series(lv, S, "pidx", ["ts", "y"], fn,
                      "series_id bigint, nobs bigint, lags int, statistic double, break_ts date, cv_1 double, "
                      "cv_5 double, cv_10 double, reject_5 boolean")


def changepoints_pelt(spark: SparkSession, root: str, pen_per_log_n: float = 3.0, min_size: int = 4,
                      min_len: int = 20) -> DataFrame:
    """PELT segmentation of each series' growth with the RBF kernel cost, penalty ``pen_per_log_n * ln n``."""
    g = growth_run(panel(spark, root), 100.0, min_len=min_len)

    def fn(pdf):
        x = pdf["x"].to_numpy(float)
        ends = seg.pelt_rbf(x, pen_per_log_n * math.log(len(x)), min_size)
        sid = int(pdf["series_id"].iloc[0])
        rows, start = [], 0
        for k, e in enumerate(ends):
            part = x[start:e]
            rows.append({"series_id": sid, "segment": k + 1, "start_ts": pdf["ts"].iloc[start],
                         "end_ts": pdf["ts"].iloc[e - 1], "n": len(part), "mean": float(part.mean()),
                         "sd": float(part.std(ddof=1)) if len(part) > 1 else None})
            start = e
        return rows

    return per_series(g, S, "pidx", ["ts", "x"], fn,
                      "series_id bigint, segment int, start_ts date, end_ts date, n bigint, mean double, sd double")


def markov_switching_ar(spark: SparkSession, root: str, min_len: int = 40) -> DataFrame:
    """Two-regime Markov-switching AR(2) of GDP growth: smoothed low-growth probability per quarter,
    model parameters, expected durations, the ergodic share of the high regime, the one-step forecast of
    the next quarter weighted by predicted regime probabilities, and whether the quarter lies in a dated
    contraction."""
    g = growth_run(panel(spark, root, concepts=["gdp_real"]), 400.0, min_len=min_len)
    g = tag_intervals(g, read_table(spark, root, "recessions"))

    arrays = series_arrays(g, S, "pidx", ["ts", "x", "in_recession"])

    def run(batches):
        for pdf in batches:
            for sid, ts, y, dated, fit in zip(pdf["series_id"], pdf["ts"], pdf["x"], pdf["in_recession"], ss.fit_ms_ar2_many(list(pdf["x"]))):
                yield pd.DataFrame({
                    "series_id": sid, "ts": ts[2:], "y": y[2:], "filtered_low": fit["filtered_low"], "smoothed_low": fit["smoothed_low"],
                    "in_recession": dated[2:], "mu_high": fit["mu0"], "mu_low": fit["mu1"], "phi1": fit["phi1"], "phi2": fit["phi2"],
                    "sigma": fit["sigma"], "p_stay_high": fit["p00"], "p_stay_low": fit["p11"],
                    "duration_high": 1.0 / (1.0 - fit["p00"]) if fit["p00"] < 1 else np.nan,
                    "duration_low": 1.0 / (1.0 - fit["p11"]) if fit["p11"] < 1 else np.nan,
                    "ergodic_high": fit["ergodic_high"], "forecast_next": fit["forecast_next"], "loglik": fit["loglik"]})

    return gather(arrays, S).mapInPandas(
        run, "series_id bigint, ts date, y double, filtered_low double, smoothed_low double, in_recession boolean, mu_high double, "
             "mu_low double, phi1 double, phi2 double, sigma double, p_stay_high double, p_stay_low double, duration_high double, "
             "duration_low double, ergodic_high double, forecast_next double, loglik double")


def tvp_regression(spark: SparkSession, root: str) -> DataFrame:
    """Monthly CPI inflation on the unemployment rate per region with a random-walk slope (Kalman filter)."""
    pn = panel(spark, root, concepts=["cpi", "unemployment"], frequencies=["M"])
    pn = pn.withColumn("infl", F.when(F.col("concept") == "cpi",
                                      1200.0 * (F.log("value") - F.log(lag_exact("value", 1)))))
    wide = pn.groupBy("region_code", "ts", "pidx").agg(
        F.max("infl").alias("y"), F.max(F.when(F.col("concept") == "unemployment", F.col("value"))).alias("u"))
    wide = wide.filter(F.col("u").isNotNull())

    def fn(pdf):
        first = pdf["y"].first_valid_index()
        pdf = pdf.loc[first:] if first is not None else pdf.iloc[:0]  # start at the first inflation value
        if len(pdf) < 24:
            return []
        y = pdf["y"].to_numpy(float)
        x = pdf["u"].to_numpy(float)
        fit = ss.fit_tvp_slope(y, x)
        reg = pdf["region_code"].iloc[0]
        return [{"region_code": reg, "ts": ts, "inflation": (None if np.isnan(v) else float(v)),
                 "unemployment": float(u), "intercept": float(st[0]), "slope": float(st[1]),
                 "slope_sd": float(math.sqrt(max(var[1], 0.0))), "s2_eps": fit["s2_eps"],
                 "s2_slope": fit["s2_slope"], "loglik": fit["loglik"]}
                for ts, v, u, st, var in zip(pdf["ts"], y, x, fit["states"], fit["variances"])]

    return per_series(wide, ["region_code"], "pidx", ["ts", "y", "u"], fn,
                      "region_code string, ts date, inflation double, unemployment double, intercept double, "
                      "slope double, slope_sd double, s2_eps double, s2_slope double, loglik double")


def custom_state_space_fit(spark: SparkSession, root: str, build=None, x0=None, min_len: int = 24) -> DataFrame:
    """Fit a user-supplied linear Gaussian state-space model to every series' log level.

    ``build(params, y) -> dict(Z, H, T, RQR, a0, P0)`` defines the model and
    ``x0`` its starting parameters; by default a local linear trend with
    log-variances. Returns parameters and filtered states per period.
    """
    if build is None:
        def build(u, y):
            return ss.local_linear_trend(u, float(y[0]))
        x0 = [-4.0, -4.0, -8.0]
    lv = level_run(panel(spark, root), min_len=min_len)

    arrays = series_arrays(lv, S, "pidx", ["ts", "y"])

    def run(batches):
        for pdf in batches:
            for first in range(0, len(pdf), 1000):  # some series at a time, because a fit holds all its states
                part = pdf.iloc[first:first + 1000]
                for sid, ts, y, fit in zip(part["series_id"], part["ts"], part["y"], ss.fit_state_space_many(list(part["y"]), build, x0, skip=2)):
                    yield pd.DataFrame({"series_id": sid, "ts": ts, "y": y, "state": list(fit["states"]), "state_var": list(fit["variances"]),
                                        "std_resid": fit["stdres"], "params": [fit["params"]] * len(y), "loglik": fit["loglik"], "status": fit["status"]})

    return gather(arrays, S).mapInPandas(run, "series_id bigint, ts date, y double, state array<double>, state_var array<double>, "
                                              "std_resid double, params array<double>, loglik double, status string")
