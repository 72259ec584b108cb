"""ARMA fits at every origin and the choice of a smoothing model, against plain versions of both."""

import datetime as dt

import numpy as np
import pytest

from tidemark.functions.periods import add_periods
from tidemark.operators.origin_fits import fit_origins, fit_windows, forecast_windows, likelihood
from tidemark.operators.smoothing_choice import SmoothingModel, aicc, best_smoothing_model, fit_smoothing_models
from tidemark.plans import macro_jobs, refit_jobs


def arma_path(rng, phi, theta, n=40):
    shock, x = rng.normal(size=n + 100), np.zeros(n + 100)
    for t in range(1, n + 100):
        x[t] = phi * x[t - 1] + shock[t] + theta * shock[t - 1]
    return 2 + x[100:]


def covariance(phi, theta, n):
    """Covariances of n values in a row, relative to the shocks' variance."""
    at = np.concatenate(([(1 + 2 * phi * theta + theta ** 2) / (1 - phi ** 2)],
                         (phi + theta) * (1 + phi * theta) / (1 - phi ** 2) * phi ** np.arange(n - 1.0)))
    return at[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]


@pytest.mark.parametrize("phi, theta", [(0.6, 0.3), (-0.4, 0.8), (0.9, -0.7)])
def test_likelihood_and_forecasts_equal_dense_formulas(phi, theta):
    x, n = arma_path(np.random.default_rng(3), phi, theta), 40
    found = likelihood(x[None], np.array([[phi]]), np.array([[theta]]))
    full = covariance(phi, theta, n + 4)
    inverse, one = np.linalg.inv(full[:n, :n]), np.ones(n)
    mu = one @ inverse @ x / (one @ inverse @ one)
    sigma2 = (x - mu) @ inverse @ (x - mu) / n
    loglik = -n / 2 * (np.log(2 * np.pi * sigma2) + 1) - np.linalg.slogdet(full[:n, :n])[1] / 2
    assert np.allclose([found["mu"][0, 0], found["sigma2"][0, 0], found["loglik"][0, 0]], [mu, sigma2, loglik])
    fit = {"phi": np.array([phi]), "theta": np.array([theta]), **{name: value[:, 0] for name, value in found.items()}}
    for h in (1, 4):
        across = full[n + h - 1, :n]
        mean, se = forecast_windows(fit, h)
        assert np.isclose(mean[0], mu + across @ inverse @ (x - mu))
        assert np.isclose(se[0], np.sqrt(sigma2 * (full[0, 0] - across @ inverse @ across)))


def test_no_dense_search_finds_a_higher_likelihood():
    rng = np.random.default_rng(8)
    x = np.stack([arma_path(rng, *rng.uniform(-0.95, 0.95, 2)) for _ in range(12)])
    axis = np.concatenate((np.linspace(-0.999, 0.999, 161), [-0.9999, 0.9999]))
    phi, theta = (grid.ravel()[None] for grid in np.meshgrid(axis, axis))
    dense = likelihood(x, phi, theta)["loglik"].max(axis=1)
    assert (fit_windows(x)["loglik"] > dense - 0.01).all()


def test_windows_without_a_fit_keep_their_rows(spark):
    day = dt.date(2001, 1, 1)
    x = arma_path(np.random.default_rng(1), 0.5, 0.2).tolist()
    rows = spark.createDataFrame([(1, day, [2.5] * 40), (2, day, x), (3, day, [0.0] * 40)], "series_id long, origin date, window array<double>")
    got = fit_origins(rows, (1,)).toPandas().set_index("series_id")
    assert got.loc[[1, 3]].drop(columns="origin").isna().all(axis=None) and got.loc[2].notna().all()
    assert fit_origins(rows.limit(0), (1,)).count() == 0


def test_every_backtest_origin_is_refitted(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = refit_jobs.rolling_origin_arima(spark, root).toPandas().set_index(["series_id", "h", "origin"]).sort_index()
    walk = macro_jobs.rolling_backtest(spark, root).where("spec = 'rw_drift'").toPandas().set_index(["series_id", "h", "origin"]).sort_index()
    assert got.index.equals(walk.index) and got.index.is_unique
    assert np.allclose(got["rw_mean"], walk["mean"]) and np.allclose(got["actual"], walk["actual"])
    for _, rows in got.groupby(level=["series_id", "h"]):
        rows = rows[rows["mean"].notna()]
        ratio = np.sqrt(((rows["actual"] - rows["mean"]) ** 2).mean() / ((rows["actual"] - rows["rw_mean"]) ** 2).mean())
        assert np.allclose(rows["rmse_ratio"], ratio)


def smoothing_errors(y, trend, m, alpha, beta, gamma, phi, level, slope, season):
    """The recursion written out for one parameter point, with the forecast of the next value at the end."""
    season, errors = list(season), []
    for t in range(len(y) + 1):
        ahead = level + phi * slope + (season[t % m] if m else 0)
        if t == len(y):
            return np.array(errors), ahead
        e = y[t] - ahead
        errors.append(e)
        level, slope = level + phi * slope + alpha * e, phi * slope + alpha * beta * e
        if m:
            season[t % m] += gamma * e


@pytest.mark.parametrize("trend, m, point", [("N", 0, [0.4]), ("A", 4, [0.3, 0.2, 0.5]), ("Ad", 4, [0.6, 0.1, 0.3, 0.9]), ("Ad", 0, [0.5, 0.4, 0.8])])
def test_smoothing_pass_equals_the_written_out_recursion(trend, m, point):
    rng = np.random.default_rng(2)
    y = np.cumsum(rng.normal(size=50)) + np.tile([1.0, -2.0, 0.5, 0.5], 13)[:50]
    model, point = SmoothingModel(trend, m), np.array(point)
    alpha, beta, share, phi = model.full(point[None])[0]

    def plain(start):
        seasonal = [*start[-(m - 1):], -sum(start[-(m - 1):])] if m else []
        return smoothing_errors(y, trend, m, alpha, beta, share * (1 - alpha), phi, start[0], start[1] if trend != "N" else 0.0, seasonal)

    base = plain(np.zeros(model.states))[0]
    answers = np.column_stack([plain(unit)[0] - base for unit in np.eye(model.states)])
    start, *_ = np.linalg.lstsq(answers, -base, rcond=None)
    errors, ahead = plain(start)
    squares, mean = model.forecast(y, point, 8)
    assert np.isclose(squares, (errors ** 2).sum()) and np.isclose(mean[0], ahead)
    assert np.allclose(model.residuals(y, point[None])[0], errors)


def test_smoothing_search_reaches_the_lowest_criterion():
    rng = np.random.default_rng(4)
    y = np.cumsum(rng.normal(size=80)) + 0.5 * np.arange(80)
    y -= y.mean()
    for trend, m in (("N", 0), ("A", 0), ("Ad", 0), ("Ad", 4)):
        model = SmoothingModel(trend, m)
        points = rng.random((4000, len(model.searched)))
        points[:, -1] = np.clip(points[:, -1], 0.01, 0.9999)
        lowest = (model.residuals(y, points) ** 2).sum(axis=1).min()
        squares, _ = model.forecast(y, model.fit(y), 1)
        assert aicc(squares, model.parameters, 80) < aicc(lowest, model.parameters, 80) + 0.1


def test_smoothing_fits_side_by_side_equal_single_ones():
    rng = np.random.default_rng(7)
    series = [np.cumsum(rng.normal(size=n)) + np.tile([1.0, -2.0, 0.5, 0.5], n)[:n] for n in (60, 95, 41, 80)]
    for trend, m in (("N", 0), ("Ad", 0), ("A", 4)):
        model = SmoothingModel(trend, m)
        for y, (point, squares, mean) in zip(series, model.fit_many(series, 5)):
            alone, ahead = model.forecast(y, model.fit(y), 5)
            assert np.isclose(squares, alone) and np.isclose(squares, (model.residuals(y, point[None]) ** 2).sum())
            assert np.allclose(mean, ahead, atol=1e-4)


def test_chosen_forms_fit_the_series(spark):
    rng = np.random.default_rng(6)
    t, day = np.arange(120), dt.date(2020, 10, 1)
    rows = [(1, "Q", day, (5 + rng.normal(size=120)).tolist()),
            (2, "Q", day, (0.4 * t + 3 * np.tile([1, -1, 2, -2], 30) + 0.3 * rng.normal(size=120)).tolist()),
            (3, "W", day, (2.0 * t).tolist())]
    fits = fit_smoothing_models(spark.createDataFrame(rows, "series_id long, frequency string, last date, y array<double>"), 8).toPandas()
    assert fits.groupby("series_id").size().to_dict() == {1: 6, 2: 6, 3: 3}
    best = best_smoothing_model(spark.createDataFrame(fits)).toPandas().set_index("series_id")
    assert (best["aicc"] == fits.groupby("series_id")["aicc"].min()).all() and best.loc[3, "model"] == "A_N"
    # A form with terms that the values don't need may win by chance, but never one that lacks a needed term.
    assert best.loc[1, "model"].endswith("_N") and best.loc[2, "model"] in ("A_A", "Ad_A")
    assert np.allclose(best.loc[1, "mean"], 5, atol=1)
    assert np.allclose(best.loc[3, "mean"], 2.0 * np.arange(120, 128))
    assert np.allclose(best.loc[2, "mean"], 0.4 * np.arange(120, 128) + 3 * np.tile([1, -1, 2, -2], 2), atol=1)


def test_forecast_dates_follow_the_last_value(spark, data_dir):
    got = refit_jobs.ets_model_select(spark, f"{data_dir}/sf0.01")
    assert got.groupBy("series_id").count().where("count <> 8").count() == 0
    ends = got.where("h = 1").count()
    last = macro_jobs._levels(spark, f"{data_dir}/sf0.01").groupBy("series_id", "frequency").agg({"ts": "max"}).toDF("series_id", "frequency", "last")
    assert got.join(last, "series_id").where(got["ts"] == add_periods("last", got["h"], "frequency")).count() == 8 * ends > 0
