import math

import numpy as np

from tidemark.functions import segmentation as seg
from tidemark.functions import smoothing as sm
from tidemark.functions import statespace as ss


def _brute_partition(x, pen, min_size):
    """Optimal partitioning by exhaustive dynamic programming (no pruning)."""
    n = len(x)
    gaps = (x[:, None] - x[None, :]) ** 2
    kernel = np.exp(-gaps / np.median(gaps[np.triu_indices(n, 1)]))

    def cost(a, b):
        return (b - a) - kernel[a:b, a:b].sum() / (b - a)

    F = [math.inf] * (n + 1)
    F[0] = -pen
    last = [0] * (n + 1)
    for t in range(min_size, n + 1):
        for s in range(0, t - min_size + 1):
            if s != 0 and s < min_size:
                continue
            v = F[s] + cost(s, t) + pen
            if v < F[t]:
                F[t], last[t] = v, s
    ends, t = [], n
    while t > 0:
        ends.append(t)
        t = last[t]
    return sorted(ends)


def test_pelt_equals_exhaustive_search():
    rng = np.random.default_rng(4)
    for seed in range(3):
        x = np.concatenate([rng.normal(0, 1, 30), rng.normal(3, 1, 25), rng.normal(-1, 0.5, 20)])
        pen = 3 * math.log(len(x))
        assert seg.pelt_rbf(x, pen, 4) == _brute_partition(x, pen, 4)


def test_stl_recovers_fixed_seasonal_pattern():
    n, m = 120, 12
    pattern = np.sin(2 * np.pi * np.arange(m) / m)
    y = 0.05 * np.arange(n) + np.tile(pattern, n // m)
    d = sm.stl(y, m)
    assert np.allclose(d["seasonal"][24:96], np.tile(pattern, n // m)[24:96], atol=0.02)
    assert np.max(np.abs(d["remainder"][24:96])) < 0.02
    assert np.allclose(d["trend"] + d["seasonal"] + d["remainder"], y)


def test_loess_reproduces_a_line():
    y = 2.0 + 0.5 * np.arange(40)
    assert np.allclose(sm.loess(y, 7), y)
    assert np.allclose(sm.loess(y, 7, xs=np.array([-1.0, 40.0])), [1.5, 22.0])


def test_holt_damped_fit_is_a_local_minimum_and_forecast_formula():
    rng = np.random.default_rng(1)
    y = np.cumsum(0.3 + rng.normal(0, 0.5, 80))
    fit = sm.fit_holt_damped(y)
    base = fit["sse"]
    for da, db in ((0.02, 0), (-0.02, 0), (0, 0.02), (0, -0.02)):
        a = min(max(fit["alpha"] + da, 1e-4), 1 - 1e-4)
        b = min(max(fit["beta"] + db, 1e-4), 1 - 1e-4)
        e, _, _ = sm.holt_damped_path(y, a, b, fit["phi"])
        assert float(e @ e) >= base - 1e-8
    fc = sm.holt_damped_forecast(fit, 3)
    ph = fit["phi"]
    assert np.allclose(fc, fit["level"] + np.array([ph, ph + ph ** 2, ph + ph ** 2 + ph ** 3]) * fit["trend"])


def test_zivot_andrews_finds_the_break():
    rng = np.random.default_rng(2)
    t = np.arange(200)
    y = 0.02 * t + np.where(t >= 120, 5.0 + 0.05 * (t - 120), 0.0) + rng.normal(0, 0.3, 200)
    r = seg.zivot_andrews(y, 1)
    assert abs(r["break_index"] - 119) <= 3
    assert r["statistic"] < seg.ZA_CRIT_BOTH[1]


def test_kalman_steady_gain_matches_full_recursion():
    rng = np.random.default_rng(0)
    y = np.cumsum(rng.normal(size=400)) * 0.1 + rng.normal(size=400) * 0.3
    s = ss.local_linear_trend(np.array([-2.0, -4.0, -8.0]), y[0])
    fast = ss.kalman(y, s["Z"], s["H"], s["T"], s["RQR"], s["a0"], s["P0"], 2)
    # a time-varying design (same rows) keeps the full recursion at every step
    slow = ss.kalman(y, np.tile(s["Z"], (400, 1)), s["H"], s["T"], s["RQR"], s["a0"], s["P0"], 2)
    assert abs(fast[0] - slow[0]) < 1e-8
    assert np.allclose(fast[1], slow[1], atol=1e-9)


def test_markov_switching_probabilities_are_distributions():
    rng = np.random.default_rng(5)
    s, y = 0, [0.0, 0.0]
    for _ in range(150):
        s = s if rng.random() < (0.95 if s == 0 else 0.8) else 1 - s
        y.append((3.0 if s == 0 else -2.0) + rng.normal())
    y = np.array(y)
    ll, filt, pred = ss.ms_ar2_filter(y, 3.0, -2.0, 0.1, 0.0, 1.0, 0.95, 0.8)
    assert np.isfinite(ll)
    assert np.allclose(filt.sum(axis=1), 1.0) and np.allclose(pred.sum(axis=1), 1.0)
    smooth = ss.kim_smoother(filt, pred, 0.95, 0.8)
    assert np.allclose(smooth.sum(axis=1), 1.0)


def test_lowess_is_exact_on_a_line_and_resists_outliers():
    rng = np.random.default_rng(7)
    x = rng.uniform(-3, 3, 400)
    y = 1.0 + 2.0 * x
    assert np.allclose(sm.lowess(x, y, 0.2, at=np.array([-1.0, 0.0, 2.0])), [-1.0, 1.0, 5.0], atol=1e-8)
    y2 = y.copy()
    y2[::50] += 100.0  # made-up outliers
    assert np.allclose(sm.lowess(x, y2, 0.3, at=np.array([0.0])), [1.0], atol=0.05)


def test_knn_windows_pick_nearest_points():
    xs = np.sort(np.random.default_rng(8).uniform(0, 10, 200))
    at = np.array([0.0, 3.3, 9.99, 5.0])
    lo = sm._knn_windows(xs, at, 15)
    for a, s in zip(at, lo):
        chosen = set(range(s, s + 15))
        best = set(np.argsort(np.abs(xs - a), kind="stable")[:15])
        assert np.max(np.abs(xs[list(chosen)] - a)) <= np.max(np.abs(xs[list(best)] - a)) + 1e-12


def test_regime_forecast_and_ergodic_share():
    rng = np.random.default_rng(12)
    s, y = 0, [3.0, 3.0]
    for _ in range(160):
        s = s if rng.random() < (0.95 if s == 0 else 0.75) else 1 - s
        y.append((3.0 if s == 0 else -2.0) + rng.normal())
    fit = ss.fit_ms_ar2(np.array(y), starts=1)
    assert 0 < fit["ergodic_high"] < 1
    assert len(fit["forecast_next"]) == len(y) - 2 and np.all(np.isfinite(fit["forecast_next"]))


def _garch_sample(n, seed, t_df=None):
    rng = np.random.default_rng(seed)
    e = rng.standard_t(t_df, size=n) / math.sqrt(t_df / (t_df - 2)) if t_df else rng.normal(size=n)
    r, s2 = np.zeros(n), 1.0
    for t in range(n):
        r[t] = math.sqrt(s2) * e[t]
        s2 = 0.05 + 0.1 * r[t] ** 2 + 0.85 * s2
    return r


def test_arch_and_student_t_garch_recover_their_parameters():
    from tidemark.functions import kernels as K
    rng = np.random.default_rng(13)
    e = rng.normal(size=4000)
    r, prev = np.zeros(4000), 0.0
    for t in range(4000):
        r[t] = math.sqrt(0.5 + 0.4 * prev ** 2) * e[t]
        prev = r[t]
    arch = K.fit_arch(r, 1)
    assert abs(arch["alpha"][0] - 0.4) < 0.08 and abs(arch["omega"] - 0.5) < 0.1
    gt = K.fit_garch_t(_garch_sample(4000, 14, t_df=6))
    assert 3.5 < gt["nu"] < 12 and abs(gt["alpha"] + gt["beta"] - 0.95) < 0.05
