"""ARMA(1,1) models with a mean, fitted anew to every forecast origin's window.

Each window is a row, so Spark spreads the origins of one long series over many tasks. The exact likelihood of a window has a
short recursion, which runs over a block of windows and a grid of parameters at once. Mean and variance
follow in closed form, so only the AR and the MA coefficient are searched for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidemark.operators.series_map import spread

#: Both coefficients are hyperbolic tangents of points between these bounds, which keeps them inside (-1, 1).
EDGE = 6.0
STEP = 0.25
FIT_COLUMNS = ["phi", "theta", "mu", "sigma2", "loglik"]


def likelihood(x: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> dict[str, np.ndarray]:
    """Exact Gaussian log-likelihood of windows ``x`` (by row), at the best mean and variance for each coefficient pair.

    ``phi`` and ``theta`` have a row for each window, or one for all. ``ahead`` is the forecast of the next value less the mean, and ``ratio`` its
    error variance relative to the shocks'.
    """
    n = x.shape[1]
    ratio = (1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)
    guess, unit = np.zeros((len(x), phi.shape[1])), np.zeros_like(phi)
    squares, cross, weight, logs = 0.0, 0.0, 0.0, 0.0
    for t in range(n):
        value = x[:, t:t + 1]
        error, part = value - guess, 1 - unit
        squares = squares + error ** 2 / ratio
        cross = cross + error * (part / ratio)
        weight = weight + part ** 2 / ratio
        logs = logs + np.log(ratio)
        gain = theta / ratio
        guess, unit = phi * value + gain * error, phi + gain * part
        ratio = 1 + theta ** 2 - theta * gain
    mu = cross / weight
    sigma2 = np.maximum(squares - mu * cross, 0) / n
    with np.errstate(divide="ignore"):
        loglik = -n / 2 * (np.log(2 * np.pi * sigma2) + 1) - logs / 2
    return {"mu": mu, "sigma2": sigma2, "loglik": loglik, "ahead": guess - mu * unit, "ratio": np.broadcast_to(ratio, mu.shape)}


def fit_windows(x: np.ndarray, starts: int = 4, rounds: int = 40) -> dict[str, np.ndarray]:
    """Highest likelihood of every window: a grid over both coefficients, then ever finer steps from its highest peaks."""
    axis = np.arange(-EDGE, EDGE + STEP / 2, STEP)
    a, b = (grid.ravel() for grid in np.meshgrid(axis, axis, indexing="ij"))
    heights = likelihood(x, np.tanh(a)[None], np.tanh(b)[None])["loglik"].reshape(len(x), len(axis), len(axis))
    padded = np.pad(heights, ((0, 0), (1, 1), (1, 1)), constant_values=-np.inf)
    moves = [(i, j) for i in (0, -1, 1) for j in (0, -1, 1)]
    around = np.max([padded[:, 1 + i:1 + i + len(axis), 1 + j:1 + j + len(axis)] for i, j in moves], axis=0)
    peaks = np.where(heights >= around, heights, -np.inf).reshape(len(x), -1)
    at = np.argsort(-peaks, axis=1, kind="stable")[:, :starts]
    point, step = np.stack((a[at], b[at]), axis=2), np.full(at.shape, STEP / 2)
    for _ in range(rounds):
        near = np.clip(point[:, :, None] + step[:, :, None, None] * np.array(moves, dtype=float), -EDGE, EDGE)
        phi, theta = np.tanh(near).reshape(len(x), -1, 2).transpose(2, 0, 1)
        height = likelihood(x, phi, theta)["loglik"].reshape(len(x), starts, len(moves))
        best = np.argmax(height, axis=2)
        point = np.take_along_axis(near, best[:, :, None, None], axis=2)[:, :, 0]
        step = np.where(best == 0, step / 2, step)
    phi, theta = np.tanh(point).transpose(2, 0, 1)
    found = {"phi": phi, "theta": theta, **likelihood(x, phi, theta)}
    top = np.argmax(found["loglik"], axis=1)[:, None]
    return {name: np.take_along_axis(value, top, axis=1)[:, 0] for name, value in found.items()}


def forecast_windows(fit: dict[str, np.ndarray], horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Forecast ``horizon`` values after each window, and its standard error."""
    phi, theta = fit["phi"], fit["theta"]
    later = sum(((phi + theta) * phi ** (j - 1)) ** 2 for j in range(1, horizon))
    spread_ = 1 + later + phi ** (2 * (horizon - 1)) * (fit["ratio"] - 1)
    return fit["mu"] + phi ** (horizon - 1) * fit["ahead"], np.sqrt(fit["sigma2"] * spread_)


def fit_origins(windows: DataFrame, horizons: tuple[int, ...], block: int = 64) -> DataFrame:
    """Fit and forecasts for each row of ``series_id``, ``origin`` and the array ``window``; all arrays have one length. Other columns stay.

    Replaces the window by the columns ``phi, theta, mu, sigma2, loglik`` and, per horizon, ``mean_<h>`` and ``se_<h>``. They are null where no fit exists, as for a window
    of equal values.
    """
    kept = windows.drop("window")
    columns = FIT_COLUMNS + [f"{name}_{h}" for h in horizons for name in ("mean", "se")]

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), block):
                part = batch.iloc[first:first + block]
                x = np.stack(part["window"].to_numpy()).astype(float)
                found = fit_windows(x)
                for h in horizons:
                    found[f"mean_{h}"], found[f"se_{h}"] = forecast_windows(found, h)
                good = np.isfinite(found["loglik"]) & (found["sigma2"] > 1e-18 * (x ** 2).mean(axis=1))
                fits = pd.DataFrame({name: found[name] for name in columns}, index=part.index)
                fits.loc[~good] = np.nan
                yield pd.concat((part.drop(columns="window"), fits), axis=1)

    schema = T.StructType([*kept.schema.fields, *(T.StructField(name, T.DoubleType()) for name in columns)])
    return spread(windows, ["series_id", "origin"]).mapInPandas(fit, schema)
