"""Fits of many series side by side give what each gives alone."""

import numpy as np
from tidemark.functions import smoothing as sm
from tidemark.functions import statespace as ss
from tidemark.functions.kernels import nelder_mead


def _series(lengths=(60, 90, 75, 200)):
    rng = np.random.default_rng(5)
    out = []
    for n in lengths:
        e, x = rng.normal(size=n + 1), np.zeros(n + 1)
        for t in range(1, n + 1):
            x[t] = 0.6 * x[t - 1] + e[t] + 0.4 * e[t - 1]
        out.append(2.0 + x[1:])
    return out


def _squares_with_nudges(y, fit, names, path):
    """The fit's sum of squares, and those next to it, which may not be lower."""
    at = {name: fit[name] for name in names}
    tries = [{**at, name: min(max(at[name] + move, 0.0), 1.0 if name != "phi" else 0.98)} for name in names for move in (-1e-3, 1e-3)]
    return path(y, **at), [path(y, **t) for t in tries if t["phi"] >= 0.8]


def test_damped_holt_fits_side_by_side_are_least_squares():
    series = [np.cumsum(y) for y in _series()]

    def path(y, alpha, beta, phi):
        e = sm.holt_damped_path(y, alpha, beta, phi)[0]
        return float(e @ e)

    for y, fit in zip(series, sm.fit_holt_damped_many(series)):
        best, near = _squares_with_nudges(y, fit, ("alpha", "beta", "phi"), path)
        assert best == fit["sse"] and min(near) >= best * (1 - 1e-9)
        assert fit["n"] == len(y)


def test_holt_winters_fits_side_by_side_equal_single_searches():
    series = [np.cumsum(y) + 5 * np.sin(np.arange(len(y)) * np.pi / 2) for y in _series((60, 90, 75))]
    start = np.array([sm._logit(0.3), sm._logit(0.1), sm._logit(0.1), sm._logit(0.9, 0.8, 0.98)])
    for y, fit in zip(series, sm.fit_holt_winters_many(series, 4)):
        def squares(u, y=y):
            e = y[4:] - sm.hw_path(y, 4, sm._sig(u[0]), sm._sig(u[1]), sm._sig(u[2]), sm._sig(u[3], 0.8, 0.98))[0][4:]
            return float(e @ e)

        _, least = nelder_mead(squares, start, step=0.5, tol=1e-10, max_iter=2000, restarts=2)
        np.testing.assert_allclose(fit["sse"], least, rtol=1e-9)


def test_holt_winters_searches_end_with_few_values(monkeypatch):
    series, asked, together = [np.cumsum(y) + 5 * np.sin(np.arange(len(y)) * np.pi / 2) for y in _series((60, 90, 75))], [], sm.together
    monkeypatch.setattr(sm, "together", lambda searches, f: together(searches, lambda owners, points: (asked.append(len(points)), f(owners, points))[1]))
    sm.fit_holt_winters_many(series, 4)
    assert sum(asked) < 2700


def test_regime_fits_side_by_side_equal_single_fits():
    series = [np.where(np.arange(len(y)) % 40 < 30, 4.0, -2.0) + y for y in _series((60, 90, 75))]
    for y, fit in zip(series, ss.fit_ms_ar2_many(series, starts=2)):
        alone = ss.fit_ms_ar2(y, starts=2)
        names = ("mu0", "mu1", "phi1", "phi2", "sigma", "p00", "p11")
        np.testing.assert_allclose(fit["loglik"], ss.ms_ar2_filter(y, *(fit[name] for name in names))[0], rtol=1e-10)
        np.testing.assert_allclose([fit[name] for name in names], [alone[name] for name in names], rtol=1e-4, atol=1e-5)


def test_joint_kalman_likelihoods_equal_the_filter_with_gaps_and_drifting_designs():
    rng = np.random.default_rng(4)
    series = [np.cumsum(rng.normal(size=n)) for n in (50, 35, 44)]
    series[1][7] = np.nan
    trend = [ss.local_linear_trend(np.array([-1.0, -0.5, -3.0 - i]), float(y[0])) for i, y in enumerate(series)]
    drift = [{**model, "T": np.eye(2), "Z": np.column_stack([np.ones(len(y)), rng.normal(size=len(y))])} for model, y in zip(trend, series)]
    n = np.array([len(y) for y in series])
    columns = np.column_stack([np.append(np.zeros(n.max() - len(y)), y) for y in series])
    for models in (trend, drift):
        alone = [ss.kalman(y, *(model[name] for name in ("Z", "H", "T", "RQR", "a0", "P0")), 2)[0] for y, model in zip(series, models)]
        np.testing.assert_allclose(ss.kalman_logliks(columns, n, models, 2), alone, rtol=1e-9)
