"""The monthly factor against dense normal distributions, and nowcasts against data that wasn't out yet."""

import numpy as np
import pytest

from tidemark.functions import factor
from tidemark.plans.nowcast_jobs import ReleaseHistory, nowcast_year


@pytest.fixture(scope="module")
def data():
    """Three dozen simulated months with gaps."""
    rng = np.random.default_rng(3)
    a = np.cumsum(rng.normal(size=36))
    monthly = np.array([1.5 * a, -0.5 * a]) + rng.normal(size=(2, 36))
    quarterly = np.full(36, np.nan)
    quarterly[2::3] = [a[t - 2:t + 1].mean() for t in range(2, 36, 3)] + 0.4 * rng.normal(size=12)
    monthly[0, [4, 5, 33]] = monthly[1, 7] = quarterly[8] = quarterly[35] = np.nan
    return a, monthly, quarterly


def dense(monthly, quarterly, loads, noise, prior=1e7):
    """Log-likelihood and expected factor from the covariance matrices of all data."""
    T = len(quarterly)
    V = prior + np.minimum.outer(np.arange(T), np.arange(T))
    rows = [(loads[i] * np.eye(T)[t], monthly[i, t], noise[i]) for i in range(2) for t in range(T) if not np.isnan(monthly[i, t])]
    rows += [(np.isin(np.arange(T), [t - 2, t - 1, t]) / 3, quarterly[t], noise[2]) for t in range(T) if not np.isnan(quarterly[t])]
    H, y, s2 = (np.array(c) for c in zip(*rows))
    S = H @ V @ H.T + np.diag(s2)
    return -0.5 * (np.linalg.slogdet(S)[1] + y @ np.linalg.solve(S, y)), V @ H.T @ np.linalg.solve(S, y)


def test_likelihood_and_factor_equal_dense_computation(data):
    _, monthly, quarterly = data
    points = [(np.array([1.5, -0.5]), np.array([1.0, 1.0, 0.2])), (np.array([0.4, 0.9]), np.array([3.0, 0.5, 2.0]))]
    fast, slow = ([f(monthly, quarterly, *p) for p in points] for f in (factor.loglik, lambda *a: dense(*a)[0]))
    assert np.isclose(fast[0] - fast[1], slow[0] - slow[1], atol=1e-3)
    assert np.allclose(factor.expected_factor(monthly, quarterly, *points[0]), dense(monthly, quarterly, *points[0])[1], atol=1e-3)


def test_fit_is_a_maximum(data):
    _, monthly, quarterly = data
    loads, noise = factor.fit_factor(monthly, quarterly)
    top = factor.loglik(monthly, quarterly, loads, noise)
    assert top >= factor.loglik(monthly, quarterly, np.array([1.5, -0.5]), np.array([1.0, 1.0, 0.16]))
    for i in range(5):
        for step in (0.97, 1.03):
            moved = np.concatenate([loads, noise])
            moved[i] *= step
            assert top >= factor.loglik(monthly, quarterly, moved[:2], moved[2:]) - 1e-3


def test_later_releases_never_change_a_nowcast(data):
    a, monthly, quarterly = data
    # Levels from the simulated changes, each released in the month after its own.
    ip, ur = 100 * np.exp(np.nancumsum(monthly[0]) / 1200), 5 + np.nancumsum(monthly[1]) / 100
    gdp = 100 * np.exp(np.nancumsum(quarterly[2::3]) / 400)
    rows = [(0, t, v, t + 1) for t, v in enumerate(ip)] + [(1, t, v, t + 1) for t, v in enumerate(ur)] + [(2, 3 * q + 2, v, 3 * q + 4) for q, v in enumerate(gdp)]
    rows.sort(key=lambda r: r[3])
    revised = rows + [(c, t, v * 1.1, 30) for c, t, v, _ in rows if t < 20]
    plain, later = (nowcast_year(ReleaseHistory(*(np.array(c) for c in zip(*r))), 1972, 5) for r in (rows, revised))
    assert len(plain) == 12 and [r[:9] for r in plain[:6]] == [r[:9] for r in later[:6]]
    assert [r[8] for r in plain[6:]] != [r[8] for r in later[6:]] and all(np.isclose(r[10], r[9] - r[8]) for r in plain)


def test_joint_likelihoods_equal_single_ones():
    rng = np.random.default_rng(6)
    ends, loads, noise = np.array([48, 36]), np.array([[0.8, -0.5], [1.1, 0.4]]), np.array([[0.5, 0.7], [1.0, 0.3], [0.2, 0.9]])
    panels = np.full((3, 48, 2), np.nan)
    for k, end in enumerate(ends):
        panels[:2, :end, k] = rng.normal(size=(2, end))
        panels[2, 2:end:3, k] = rng.normal(size=end // 3)
        panels[0, 5:9, k] = np.nan
    alone = [factor.loglik(panels[:2, :end, k], panels[2, :end, k], loads[:, k], noise[:, k]) for k, end in enumerate(ends)]
    np.testing.assert_allclose(factor.logliks(*factor.joint_terms(panels[:2], panels[2], ends), ends, loads, noise), alone, rtol=1e-10)
