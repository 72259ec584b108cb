"""Forecast combination by regression, realized correlation and variance forecasts against short NumPy versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.intraday import har_forecasts, realized_correlation
from tidemark.plans.macro_jobs import smoothing_bands


def test_realized_correlation_uses_common_bars(spark):
    bars = lambda i, prices: spark.createDataFrame([(i, "2024-01-02", b, p) for b, p in prices.items()], "instrument_id long, day string, bar int, p double")
    equity, index = {1: 10.0, 2: 11.0, 4: 10.5, 5: 12.0}, {1: 100.0, 3: 90.0, 4: 104.0, 5: 108.0}
    row = realized_correlation(bars(7, equity), bars(1, index)).first()
    r, s = (100 * np.diff(np.log([prices[b] for b in (1, 4, 5)])) for prices in (equity, index))
    assert (row.n_returns, row.rcov) == (2, pytest.approx(r @ s)) and row.rcorr == pytest.approx(r @ s / math.sqrt((r @ r) * (s @ s)))
    assert realized_correlation(bars(7, {1: 5.0, 2: 5.0}), bars(1, {1: 5.0, 2: 6.0})).first().rcorr is None


def test_variance_forecasts_match_least_squares(spark):
    rv = np.abs(np.random.default_rng(2).normal(1, 0.3, 80))
    days = spark.createDataFrame([(1, i, float(v), 5) for i, v in enumerate(rv)] + [(2, i, 1.0, 5) for i in range(80)], "instrument_id long, i int, rv double, n_returns long")
    got = har_forecasts(days.withColumn("day", F.date_add(F.lit("2024-01-01"), F.col("i")))).orderBy("origin").collect()
    x = {t: [1, rv[t], rv[t - 4:t + 1].mean(), rv[t - 21:t + 1].mean()] for t in range(21, 80)}
    assert len(got) == 80 - 61 and {r.instrument_id for r in got} == {1}
    for t, row in zip(range(61, 80), got):
        b = np.linalg.lstsq(np.array([x[s] for s in range(21, t)]), rv[22:t + 1], rcond=None)[0]
        assert row.n == t - 21 and row.forecast == pytest.approx(b @ x[t])
        assert row.actual == (pytest.approx(rv[t + 1]) if t < 79 else None)
    assert got[-1].error is None


def test_smoothing_bands_match_simulated_paths(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(2, 1, 40)
    got = smoothing_bands(spark.createDataFrame([(1, i, float(v)) for i, v in enumerate(x)][::-1], "series_id long, pidx int, x double"), 0.3, 4).orderBy("h").collect()
    level, errors = x[0], []
    for v in x[1:]:
        errors.append(v - level)
        level += 0.3 * errors[-1]
    shocks = rng.normal(0, math.sqrt(np.mean(np.square(errors))), (400_000, 4))
    paths = level + 0.3 * (np.cumsum(shocks, axis=1) - shocks) + shocks
    for k, row in enumerate(got):
        assert row.mean == pytest.approx(level)
        want = np.percentile(paths[:, k], [10, 90, 2.5, 97.5])
        assert [row.lo_80, row.hi_80, row.lo_95, row.hi_95] == pytest.approx(list(want), abs=0.02)
