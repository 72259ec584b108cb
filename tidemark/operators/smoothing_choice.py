"""Choice among additive exponential-smoothing models, many series side by side.

Forecast errors are linear in the starting level, slope and seasonal effects. So one pass of the recursion over the
values and over each unit starting state gives them by least squares, and only the smoothing and damping parameters
are searched for. A pass over time covers the parameter points of many series at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.searches import by_length
from tidemark.operators.series_map import gather

#: Trend (none, additive, damped) and season (none, additive).
MODELS = [(trend, season) for season in ("N", "A") for trend in ("N", "A", "Ad")]
SEASON_LENGTH = {"Q": 4, "M": 12}
#: Bounds of alpha, beta, gamma as a share of 1 - alpha, and phi.
LOW = np.array([0.0, 0.0, 0.0, 0.01])
HIGH = np.array([1.0, 1.0, 1.0, 0.9999])


class SmoothingModel:
    """One form of the recursion; ``m`` is the length of the season, 0 for none."""

    def __init__(self, trend: str, m: int):
        self.trend, self.m = trend, m
        self.searched = [0] + [1] * (trend != "N") + [2] * (m > 0) + [3] * (trend == "Ad")
        self.states = 1 + (trend != "N") + max(m - 1, 0)
        self.parameters = len(self.searched) + self.states + 1

    def full(self, points: np.ndarray) -> np.ndarray:
        """alpha, beta, gamma share and phi of each point; what the model lacks is at its neutral value."""
        out = np.tile([0.0, 0.0, 0.0, 1.0 if self.trend == "A" else 0.0], (len(points), 1))
        out[:, self.searched] = points
        return out

    def errors(self, y: np.ndarray, n: np.ndarray, points: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Errors of the forecasts of ``y`` by time (first axis), for columns with their own points and starting states.

        A column ends after ``n`` values. From there on nothing is learned, so values of zero give the forecasts with their sign turned.
        """
        alpha, beta, share, phi = np.moveaxis(self.full(points.reshape(-1, points.shape[-1])).reshape(*points.shape[:-1], 4), -1, 0)
        gain, turn = alpha * beta, share * (1 - alpha)
        level, slope = start[0].copy(), start[1].copy() if self.trend != "N" else None
        season = np.concatenate((start[-(self.m - 1):], -start[-(self.m - 1):].sum(axis=0, keepdims=True))) if self.m else None
        out, shortest = np.empty((len(y), *level.shape)), n.min()
        for t, value in enumerate(y):
            if slope is not None:
                slope *= phi
                level += slope
            e = np.subtract(value, level, out=out[t])
            if season is not None:
                now = season[t % self.m]
                e -= now
            if t >= shortest:
                e = e * (t < n)
            level += alpha * e
            if slope is not None:
                slope += gain * e
            if season is not None:
                now += turn * e
        return out

    def answers(self, length: int, n: np.ndarray, points: np.ndarray, y: np.ndarray | None = None) -> np.ndarray:
        """Errors by point, column and time: first of ``y`` from a start at zero, if given, then of zeros from each unit starting state."""
        own = int(y is not None)
        values, start = np.zeros((length, len(points), own + self.states)), np.zeros((self.states, len(points), own + self.states))
        if own:
            values[:, :, 0] = y
        start[np.arange(self.states), :, own + np.arange(self.states)] = 1
        found = self.errors(values, n[:, None], points[:, None], start)
        found *= (np.arange(length)[:, None] < n)[:, :, None]
        return np.ascontiguousarray(found.transpose(1, 2, 0))

    def start(self, y: np.ndarray, n: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each column of ``y`` and its point: the errors with the best starting states, these states, the answers to them and their products."""
        found = self.answers(len(y), n, points, y)
        e, units = found[:, :1], found[:, 1:]
        inner = _firm(units @ units.transpose(0, 2, 1))
        states = np.zeros((len(points), self.states, 1))
        for _ in range(2):  # the second time takes out what rounding left
            step = np.linalg.solve(inner, units @ e.transpose(0, 2, 1))
            states, e = states - step, e - step.transpose(0, 2, 1) @ units
        return e[:, 0], states[:, :, 0].T, units, inner

    def residuals(self, y: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Errors of one series at every point with its best starting states."""
        return self.start(np.repeat(y[:, None], len(points), axis=1), np.full(len(points), len(y)), points)[0]

    def first_points(self, y: np.ndarray, n: np.ndarray, starts: int, seed: int, cells: int = 2_000_000) -> np.ndarray:
        """The best of ``starts`` parts of a wide search, by series and part, so that the starts don't all lie in one place.

        All series try the same points, so they share the answers to starting states.
        """
        low, high, d = LOW[self.searched], HIGH[self.searched], len(self.searched)
        first = low + (high - low) * np.random.default_rng(seed).random((40 * d, d)) ** 1.5
        squares = np.empty((len(first), len(n)))
        width = max(cells // y.size, 1)
        known = np.arange(len(y))[:, None] < n
        for i in range(0, len(first), width):
            points = first[i:i + width]
            units = self.answers(len(y), np.full(len(points), len(y)), points)
            e = self.errors(y[:, None], n, points[:, None], np.zeros((self.states, len(points), len(n))))
            e *= known[:, None]
            total = np.einsum("tps,tps->ps", e, e)
            mixed = units @ np.ascontiguousarray(e.transpose(1, 0, 2))
            inner, done = np.zeros((len(points), self.states, self.states)), 0
            for end in np.unique(n):
                piece, same = units[:, :, done:end], n == end
                inner, done = inner + piece @ piece.transpose(0, 2, 1), end
                part = mixed[:, :, same]
                squares[i:i + width, same] = total[:, same] - (part * np.linalg.solve(_firm(inner), part)).sum(axis=1)
        best = squares.reshape(-1, starts, len(n)).argmin(axis=0) * starts + np.arange(starts)[:, None]
        return first[best.T]

    def fit_group(self, y: np.ndarray, n: np.ndarray, starts: int, rounds: int = 15, seed: int = 3) -> np.ndarray:
        """The parameters with the least sum of squared errors for each column of ``y``: damped Gauss-Newton steps from the best points of a wide first search."""
        low, high, d = LOW[self.searched], HIGH[self.searched], len(self.searched)
        trial = self.first_points(y, n, starts, seed).reshape(-1, d)
        y, n = np.repeat(y, starts, axis=1), np.repeat(n, starts)
        best, loss, damping = trial.copy(), np.full(len(n), np.inf), np.full(len(n), 1e-3)
        inner, pull, live = np.zeros((len(n), d, d)), np.zeros((len(n), d)), np.arange(len(n))
        for _ in range(rounds):
            values, ends = y[:n[live].max(), live], n[live]
            e, states, units, products = self.start(values, ends, trial)
            width = np.where(trial + 1e-5 <= high, 1e-5, -1e-5)
            near = trial[:, None] + np.eye(d) * width[:, None]
            moved = self.errors(values[:, :, None], ends[:, None], near, np.repeat(states[:, :, None], d, axis=2))
            moved *= (np.arange(len(values))[:, None] < ends)[:, :, None]
            slopes = (moved.transpose(1, 2, 0) - e[:, None]) / width[:, :, None]
            slopes -= np.linalg.solve(products, units @ slopes.transpose(0, 2, 1)).transpose(0, 2, 1) @ units
            total = np.einsum("st,st->s", e, e)
            better, gained = total < loss[live], np.abs(loss[live] - total) > 1e-10 * total
            damping[live] *= np.where(better, 1 / 5, 8)
            found = live[better]
            best[found], loss[found] = trial[better], total[better]
            pull[found] = (slopes @ e[:, :, None])[better, :, 0]
            inner[found] = (slopes @ slopes.transpose(0, 2, 1))[better]
            live = live[gained]  # the others have settled
            if not len(live):
                break
            at, down = best[live], pull[live]
            free = ~((at <= low) & (down > 0) | (at >= high) & (down < 0))
            held = inner[live] * free[:, :, None] * free[:, None, :]
            size = np.einsum("sii->si", held)
            held += np.eye(d) * (damping[live, None] * size + (size <= 0) + 1e-12 * size.max(axis=1, keepdims=True))[:, :, None]
            trial = np.clip(at - np.linalg.solve(held, (down * free)[:, :, None])[:, :, 0], low, high)
        chosen = loss.reshape(-1, starts).argmin(axis=1)
        return best.reshape(-1, starts, d)[np.arange(len(chosen)), chosen]

    def fit_many(self, series: list[np.ndarray], horizon: int, starts: int = 4, cells: int = 4_000_000) -> list[tuple[np.ndarray, float, np.ndarray]]:
        """Each series' parameters, sum of squared errors and forecasts of the next ``horizon`` values."""
        out: list = [None] * len(series)
        for group in by_length([len(y) for y in series], cells // (starts * (1 + self.states))):
            y, n = _columns([series[i] for i in group])
            points = self.fit_group(y, n, starts)
            for i, point, squares, mean in zip(group, points, *self.forecast_group(y, n, points, horizon)):
                out[i] = point, float(squares), mean
        return out

    def forecast_group(self, y: np.ndarray, n: np.ndarray, points: np.ndarray, horizon: int) -> tuple[np.ndarray, np.ndarray]:
        """Sums of squared errors, and forecasts of the next ``horizon`` values, by column of ``y``."""
        e, states, *_ = self.start(y, n, points)
        ahead = -self.errors(np.concatenate((y, np.zeros((horizon, len(n))))), n, points, states)
        return np.einsum("st,st->s", e, e), ahead[n[:, None] + np.arange(horizon), np.arange(len(n))[:, None]]

    def fit(self, y: np.ndarray) -> np.ndarray:
        """The parameters of one series."""
        return self.fit_many([y], 1)[0][0]

    def forecast(self, y: np.ndarray, point: np.ndarray, horizon: int) -> tuple[float, np.ndarray]:
        """Sum of squared errors, and forecasts of the next ``horizon`` values, of one series."""
        squares, mean = self.forecast_group(y[:, None], np.array([len(y)]), point[None], horizon)
        return float(squares[0]), mean[0]


def _firm(products: np.ndarray) -> np.ndarray:
    """Products of columns with a diagonal just large enough to solve for columns that are nearly alike."""
    return products + np.eye(products.shape[-1]) * (1e-13 * np.einsum("...ii->...i", products))[..., None]


def _columns(series: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Series as columns that go on with zeros after their last value, and their lengths."""
    n = np.array([len(y) for y in series])
    out = np.zeros((n.max(), len(n)))
    for k, y in enumerate(series):
        out[:len(y), k] = y
    return out, n


def aicc(squares: float, parameters: int, n: int) -> float:
    """Small-sample information criterion of a Gaussian model from its sum of squared errors."""
    return n * (np.log(2 * np.pi * squares / n) + 1) + 2 * parameters + 2 * parameters * (parameters + 1) / (n - parameters - 1)


def fit_smoothing_models(arrays: DataFrame, horizon: int) -> DataFrame:
    """``aicc``, ``parameters`` and the array ``mean`` of forecasts of every model for each row of ``series_id``, ``frequency``, ``last`` and array ``y``.

    The series of a task are fitted side by side, one model after the other. Frequencies without a season length get the models
    without a season.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["frequency"].map(SEASON_LENGTH).fillna(0).astype(int)):
                values = [np.asarray(y, dtype=float) for y in rows["y"]]
                for trend, season in MODELS:
                    if season == "A" and not length:
                        continue
                    model, found = SmoothingModel(trend, length if season == "A" else 0), []
                    for raw, (_, squares, mean) in zip(values, model.fit_many([y - y.mean() for y in values], horizon)):
                        # Below rounding error every fit is equally perfect, and the smallest model wins.
                        squares = max(squares, 1e-20 * float(raw @ raw))
                        found.append((aicc(squares, model.parameters, len(raw)), (mean + raw.mean()).tolist()))
                    yield rows[["series_id", "frequency", "last"]].assign(model=f"{trend}_{season}", parameters=model.parameters,
                                                                          aicc=[a for a, _ in found], mean=[mean for _, mean in found])

    return gather(arrays.select("series_id", "frequency", "last", "y"), ["series_id"]).mapInPandas(
        fit, "series_id long, frequency string, last date, model string, parameters int, aicc double, mean array<double>")


def best_smoothing_model(fits: DataFrame) -> DataFrame:
    """The fit with the lowest criterion per series; ties go to fewer parameters."""
    order = Window.partitionBy("series_id").orderBy("aicc", "parameters", "model")
    return fits.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")
