"""Conditional-volatility models fitted per instrument in grouped maps.

Returns are shuffled by instrument and each group (one instrument's daily
history, bounded by the calendar) is fitted by Gaussian quasi-maximum
likelihood in NumPy. A failed fit yields a status row, not a failed job.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import kernels as K
from tidemark.operators.model_search import series_arrays
from tidemark.operators.series_map import spread

#: What a likelihood search raises where it finds nothing; the row then says so.
FIT_ERRORS = (ValueError, OverflowError, FloatingPointError, ZeroDivisionError, np.linalg.LinAlgError)

GARCH_SCHEMA = ("instrument_id bigint, n bigint, mu double, omega double, alpha double, beta double, "
                "persistence double, long_run_var double, half_life double, loglik double, aic double, "
                "bic double, status string")

PATH_SCHEMA = "instrument_id bigint, day date, log_return double, sigma double, z double"

ASYM_SCHEMA = ("instrument_id bigint, model string, mu double, omega double, alpha double, gamma double, "
               "beta double, persistence double, loglik double, aic double")


def _by_instrument(rets: DataFrame) -> DataFrame:
    return spread(rets.select("instrument_id", "day", "log_return"), ["instrument_id"])


def _garch_row(iid, r) -> dict:
    n = len(r)
    if not np.ptp(r) > 0:
        return {"instrument_id": iid, "n": n, "status": "not_converged"}
    try:
        fit = K.fit_garch(r)
        pers = fit["alpha"] + fit["beta"]
        ll = fit["loglik"]
        return {"instrument_id": iid, "n": n, "mu": fit["mu"], "omega": fit["omega"], "alpha": fit["alpha"],
                "beta": fit["beta"], "persistence": pers,
                "long_run_var": fit["omega"] / (1 - pers) if pers < 1 else None,
                "half_life": math.log(0.5) / math.log(pers) if 0 < pers < 1 else None,
                "loglik": ll, "aic": -2 * ll + 8, "bic": -2 * ll + 4 * math.log(n), "status": "ok"}
    except FIT_ERRORS:
        return {"instrument_id": iid, "n": n, "status": "not_converged"}


def fit_garch(rets: DataFrame, min_n: int = 500) -> DataFrame:
    """GARCH(1,1) parameters, persistence, long-run variance and half-life per instrument."""
    cols = [c.split()[0] for c in GARCH_SCHEMA.split(", ")]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["log_return"].to_numpy(dtype=float)
        if len(r) < min_n:
            return pd.DataFrame(columns=cols)
        return pd.DataFrame([_garch_row(int(pdf["instrument_id"].iloc[0]), r)], columns=cols)

    return _by_instrument(rets).groupBy("instrument_id").applyInPandas(fit, GARCH_SCHEMA)


def garch_paths(rets: DataFrame, min_n: int = 500) -> DataFrame:
    """Fitted conditional volatility and standardized residual for every return."""
    cols = [c.split()[0] for c in PATH_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["log_return"].to_numpy(dtype=float)
        if len(r) < min_n or not np.ptp(r) > 0:  # a price that never moves has no volatility path
            return pd.DataFrame(columns=cols)
        try:
            fit = K.fit_garch(r)
        except FIT_ERRORS:
            return pd.DataFrame(columns=cols)
        e = (r - fit["mu"]).tolist()
        s2 = np.asarray(K.garch_variance(e, fit["omega"], fit["alpha"], fit["beta"], fit["s0"]))
        sig = np.sqrt(s2)
        return pd.DataFrame({"instrument_id": pdf["instrument_id"].to_numpy(), "day": pdf["day"].to_numpy(),
                             "log_return": r, "sigma": sig, "z": (r - fit["mu"]) / sig})

    return _by_instrument(rets).groupBy("instrument_id").applyInPandas(run, PATH_SCHEMA)


def variance_forecasts(rets: DataFrame, cutoff: date, min_n: int = 500, window: int = 21) -> DataFrame:
    """One-day-ahead variances from ``cutoff`` on: a GARCH(1,1) fitted on earlier returns only, and the last ``window`` returns' variance.

    Instruments with fewer than ``min_n`` earlier returns, a flat price before the cutoff or a failed fit have no rows.
    """
    cols = ["instrument_id", "day", "garch", "rolling"]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["log_return"].to_numpy(dtype=float)
        n = int((pdf["day"] < cutoff).sum())
        if n < min_n or n == len(r) or not np.ptp(r[:n]) > 0:
            return pd.DataFrame(columns=cols)
        try:
            fit = K.fit_garch(r[:n])
        except FIT_ERRORS:
            return pd.DataFrame(columns=cols)
        garch = K.garch_variance(r - fit["mu"], fit["omega"], fit["alpha"], fit["beta"], fit["s0"])
        rolling = np.lib.stride_tricks.sliding_window_view(r[n - window:-1], window).var(axis=1, ddof=1)
        later = pdf.iloc[n:]
        return pd.DataFrame({"instrument_id": later["instrument_id"].to_numpy(), "day": later["day"].to_numpy(),
                             "garch": garch[n:], "rolling": rolling})

    return _by_instrument(rets).groupBy("instrument_id").applyInPandas(run, "instrument_id bigint, day date, garch double, rolling double")


def fit_asymmetric(rets: DataFrame, min_n: int = 500) -> DataFrame:
    """GJR-GARCH and EGARCH(1,1) with leverage terms, compared by AIC."""
    cols = [c.split()[0] for c in ASYM_SCHEMA.split(", ")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        r = pdf["log_return"].to_numpy(dtype=float)
        if len(r) < min_n:
            return pd.DataFrame(columns=cols)
        iid = int(pdf["instrument_id"].iloc[0])
        rows = []
        for name, fitter in (("gjr", K.fit_gjr), ("egarch", K.fit_egarch)):
            try:
                fit = fitter(r) if np.ptp(r) > 0 else None
            except FIT_ERRORS:
                fit = None
            if fit is None:
                rows.append({"instrument_id": iid, "model": name})
                continue
            rows.append({"instrument_id": iid, "model": name, "mu": fit["mu"], "omega": fit["omega"],
                         "alpha": fit["alpha"], "gamma": fit["gamma"], "beta": fit["beta"],
                         "persistence": fit["persistence"], "loglik": fit["loglik"],
                         "aic": -2 * fit["loglik"] + 10})
        return pd.DataFrame(rows, columns=cols)

    return _by_instrument(rets).groupBy("instrument_id").applyInPandas(run, ASYM_SCHEMA)


def _garch_path(r: np.ndarray, fit: dict) -> np.ndarray:
    return K.garch_variance(r - fit["mu"], fit["omega"], fit["alpha"], fit["beta"], float(np.var(r)), fit.get("gamma", 0.0))


#: Each model's fit and the variances that it gives every return.
MODELS = {
    "garch": (K.fit_garch, _garch_path),
    "gjr": (K.fit_gjr, _garch_path),
    "egarch": (K.fit_egarch, lambda r, fit: np.array(K.egarch_variance((r - fit["mu"]).tolist(), fit["omega"], fit["alpha"], fit["gamma"], fit["beta"],
                                                                       float(np.var(r))))),
    "garch_t": (K.fit_garch_t, _garch_path),
    "arch_5": (lambda r: K.fit_arch(r, 5), lambda r, fit: K.arch_variance(r - fit["mu"], fit["omega"], fit["alpha"], float(np.var(r)))),
}


def ljung_box(z: np.ndarray, lags: int = 10) -> float | None:
    """Ljung-Box statistic; None for a constant."""
    d, n = z - z.mean(), len(z)
    total = float(d @ d)
    return n * (n + 2) * sum((float(d[k:] @ d[:-k]) / total) ** 2 / (n - k) for k in range(1, lags + 1)) if total > 0 else None


def jarque_bera(z: np.ndarray) -> float:
    d = z - z.mean()
    m2 = float(np.mean(d ** 2))
    return len(z) / 6 * (float(np.mean(d ** 3)) ** 2 / m2 ** 3 + (float(np.mean(d ** 4)) / m2 ** 2 - 3) ** 2 / 4)


def fit_models(rets: DataFrame, models: tuple[str, ...] = tuple(MODELS), min_n: int = 500) -> DataFrame:
    """Every model of every instrument, each in a row and task of its own, with tests of its standardized residuals.

    A failed fit keeps ``instrument_id``, ``model`` and ``n``.
    """
    names = ["instrument_id", "model", "n", "params", "loglik", "aic", "bic", "lb", "lb_sq", "jb"]

    def fit(batches):
        for batch in batches:
            rows = []
            for iid, name, r in batch[["instrument_id", "model", "log_return"]].itertuples(index=False, name=None):
                row, (fitter, path) = {"instrument_id": iid, "model": name, "n": len(r)}, MODELS[name]
                try:
                    found = fitter(r) if np.ptp(r) > 0 else {"loglik": -math.inf}
                    if found["loglik"] > -1e299:
                        params = [float(v) for part in ("mu", "omega", "alpha", "gamma", "beta", "nu") if part in found for v in np.atleast_1d(found[part])]
                        z, k = (r - found["mu"]) / np.sqrt(path(r, found)), len(params)
                        row |= {"params": params, "loglik": found["loglik"], "aic": 2 * k - 2 * found["loglik"],
                                "bic": k * math.log(len(r)) - 2 * found["loglik"], "lb": ljung_box(z), "lb_sq": ljung_box(z * z), "jb": jarque_bera(z)}
                except FIT_ERRORS:
                    pass
                rows.append(row)
            yield pd.DataFrame([[row.get(name) for name in names] for row in rows], columns=names)

    series = series_arrays(rets, ["instrument_id"], "day", ["log_return"]).where(F.size("log_return") >= min_n)
    fanned = series.select("instrument_id", "log_return", F.explode(F.array(*map(F.lit, models))).alias("model"))
    return spread(fanned, ["instrument_id", "model"]).mapInPandas(
        fit, "instrument_id bigint, model string, n bigint, params array<double>, loglik double, aic double, bic double, lb double, lb_sq double, jb double")


def garch_var_breaches(paths: DataFrame, z_alpha: float = -2.326348) -> DataFrame:
    """Breach counts of the parametric VaR mu + sigma * z_alpha per instrument."""
    # mu is recovered from the path: r - sigma * z
    mu = F.col("log_return") - F.col("sigma") * F.col("z")
    var = mu + F.col("sigma") * z_alpha
    return paths.groupBy("instrument_id").agg(
        F.count("*").alias("n"), F.count(F.when(F.col("log_return") < var, 1)).alias("breaches"))
