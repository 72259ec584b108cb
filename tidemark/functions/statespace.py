"""Linear Gaussian state-space models and regime-switching filters for one series.

``kalman`` filters a univariate observation with time-varying design
(``Z`` may change per step, as in a regression with drifting slopes).
``fit_state_space`` maximizes the likelihood of any model given as a
function from a parameter vector to system matrices, which is how a user
brings a model of their own. The Markov-switching AR(2) tracks the joint
regime of the last three periods (eight states) with Hamilton's filter and
Kim's smoother.
"""

from __future__ import annotations

import math
from typing import Callable

import numpy as np

from tidemark.functions.searches import Search, bfgs_search, polished_search, search_series

LOG2PI = math.log(2.0 * math.pi)


# --------------------------------------------------------------------------
# Kalman filter and user-supplied models
# --------------------------------------------------------------------------

def kalman(y: np.ndarray, Z, H: float, T: np.ndarray, RQR: np.ndarray, a0: np.ndarray, P0: np.ndarray,
           skip: int = 0):
    """Filter ``y`` (NaN = missing). ``Z`` is (m,) or (n, m) for a time-varying design.

    Returns ``loglik`` (over observed steps after ``skip``), filtered states
    (n, m), their variances (n, m) and standardized innovations (n,).
    """
    y = np.asarray(y, dtype=float)
    n, m = len(y), len(a0)
    Zt = np.asarray(Z, dtype=float)
    vary = Zt.ndim == 2
    a, P = np.asarray(a0, dtype=float).copy(), np.asarray(P0, dtype=float).copy()
    states, variances, stdres = np.zeros((n, m)), np.zeros((n, m)), np.full(n, np.nan)
    ll = 0.0
    steady_from = n
    tail_complete = np.concatenate([np.cumsum(np.isnan(y)[::-1])[::-1][1:], [0]]) == 0
    for t in range(n):
        z = Zt[t] if vary else Zt
        if not np.isnan(y[t]):
            Pz = P @ z
            F = float(z @ Pz) + H
            if F <= 0:
                return -math.inf, states, variances, stdres
            v = y[t] - float(z @ a)
            K = Pz / F
            a = a + K * v
            P_new = P - np.outer(K, Pz)
            stdres[t] = v / math.sqrt(F)
            if t >= skip:
                ll += -0.5 * (LOG2PI + math.log(F) + v * v / F)
        else:
            P_new = P
        states[t], variances[t] = a, np.diag(P_new)
        a = T @ a
        P_next = T @ P_new @ T.T + RQR
        converged = not vary and t > 2 and np.max(np.abs(P_next - P)) <= 1e-13 * (1.0 + np.max(np.abs(P)))
        P = P_next
        if converged and tail_complete[t]:
            steady_from = t + 1
            break
    if steady_from < n:
        # time-invariant model with no missing values left: the gain has converged, only the mean moves
        z = Zt
        Pz = P @ z
        F = float(z @ Pz) + H
        K = Pz / F
        Pf = np.diag(P - np.outer(K, Pz))
        TK = T @ K
        TI = T - np.outer(TK, z)
        c = -0.5 * (LOG2PI + math.log(F))
        sqf = math.sqrt(F)
        for t in range(steady_from, n):
            v = y[t] - float(z @ a)
            states[t] = a + K * v
            variances[t] = Pf
            stdres[t] = v / sqf
            if t >= skip:
                ll += c - 0.5 * v * v / F
            a = TI @ a + TK * y[t]
    return ll, states, variances, stdres


def kalman_logliks(y: np.ndarray, n: np.ndarray, models: list[dict], skip: int = 0) -> np.ndarray:
    """The log-likelihood that :func:`kalman` gives for every column of ``y``, each with its own model of the same size; a column's last ``n`` values count."""
    (rows, count), first = y.shape, len(y) - n
    stack = lambda name: np.moveaxis(np.array([model[name] for model in models], dtype=float), 0, -1)
    H, T, RQR, a0, P0 = map(stack, ("H", "T", "RQR", "a0", "P0"))
    vary = any(np.ndim(model["Z"]) == 2 for model in models)
    if vary:
        design = np.zeros((rows, len(a0), count))
        for k, model in enumerate(models):
            design[first[k]:, :, k] = model["Z"]
    else:
        design = stack("Z")
    missing = np.isnan(y)
    gaps, begins, TT = missing.any(axis=1), set(first.tolist()), T[:, :, None]
    error, variance = np.empty((2, rows, count))
    a, P = a0, P0
    for t in range(rows):
        if t and t in begins:
            a, P = np.where(first == t, a0, a), np.where(first == t, P0, P)
        z = design[t] if vary else design
        Pz = (P * z).sum(axis=1)
        f = np.add((z * Pz).sum(axis=0), H, out=variance[t])
        v = np.subtract(y[t], (z * a).sum(axis=0), out=error[t])
        gain = Pz / f
        if gaps[t]:
            gain, v = np.where(missing[t], 0.0, gain), np.where(missing[t], 0.0, v)
        a = (T * (a + gain * v)).sum(axis=1)
        P = P - gain[:, None] * Pz
        P = (TT * P).sum(axis=1)
        P = (P[:, None] * T).sum(axis=2) + RQR
    place = np.arange(rows)[:, None] - first
    counts = (place >= 0) & ~missing
    bad = (counts & ~(variance > 0)).any(axis=0)
    terms = np.where(counts & (place >= skip), LOG2PI + np.log(variance) + error * error / variance, 0.0)
    return np.where(bad, -np.inf, -0.5 * terms.sum(axis=0))


def fit_state_space(y: np.ndarray, build: Callable[[np.ndarray], dict], x0, skip: int = 0) -> dict:
    """Maximum likelihood for a model given by ``build(params) -> dict(Z, H, T, RQR, a0, P0)``."""
    return fit_state_space_many([y], lambda u, _: build(u), x0, skip)[0]


def fit_state_space_many(series: list[np.ndarray], build: Callable[[np.ndarray, np.ndarray], dict], x0, skip: int = 0) -> list[dict]:
    """:func:`fit_state_space` of many series, whose searches run side by side; ``build`` also gets the series."""
    series = [np.asarray(y, dtype=float) for y in series]

    def value(y, n, points, owners):
        models, sizes = [], np.zeros(len(points), dtype=int)
        for k, (i, u) in enumerate(zip(owners, points)):
            try:
                models.append(build(u, series[i]))
                sizes[k] = len(models[k]["a0"])
            except (ValueError, OverflowError, np.linalg.LinAlgError):
                models.append(None)
        found = np.full(len(points), 1e12)
        for size in set(sizes[sizes > 0].tolist()):
            same = np.flatnonzero(sizes == size)
            with np.errstate(all="ignore"):
                ll = kalman_logliks(y[:, same], n[same], [models[k] for k in same], skip)
            found[same] = np.where(np.isfinite(ll), -ll, 1e12)
        return found

    start = np.asarray(x0, dtype=float)
    searches = search_series(series, lambda _: [bfgs_search(start, gtol=1e-4, max_iter=150)], value, cells=1_000_000)
    fits = []
    for y, [(u, f, _)] in zip(series, searches):
        s = build(u, y)
        ll, states, variances, stdres = kalman(y, s["Z"], s["H"], s["T"], s["RQR"], s["a0"], s["P0"], skip)
        fits.append({"params": u, "loglik": ll, "states": states, "variances": variances, "stdres": stdres,
                     "status": "ok" if f < 1e11 else "not_converged"})
    return fits


def local_linear_trend(u: np.ndarray, y0: float) -> dict:
    """Local linear trend: level and slope random walks; log-variances (eps, level, slope) in ``u``."""
    s_eps, s_lvl, s_slp = (math.exp(min(max(v, -30.0), 30.0)) for v in u)
    return {"Z": np.array([1.0, 0.0]), "H": s_eps, "T": np.array([[1.0, 1.0], [0.0, 1.0]]),
            "RQR": np.diag([s_lvl, s_slp]), "a0": np.array([y0, 0.0]), "P0": np.eye(2) * 1e6}


def fit_tvp_slope(y: np.ndarray, x: np.ndarray) -> dict:
    """``y = a + b(t) x + e`` with ``b`` a random walk: ML variances and filtered (a, b)."""
    n = len(y)
    Z = np.column_stack([np.ones(n), x])
    var_y = float(np.nanvar(y)) or 1.0

    def build(u):
        v = np.clip(u, -30.0, 30.0)
        return {"Z": Z, "H": math.exp(v[0]), "T": np.eye(2), "RQR": np.diag([0.0, math.exp(v[1])]),
                "a0": np.zeros(2), "P0": np.eye(2) * 1e6}

    fit = fit_state_space(y, build, [math.log(var_y / 2), math.log(var_y / 1000)], skip=2)
    v = np.clip(fit["params"], -30.0, 30.0)
    fit["s2_eps"], fit["s2_slope"] = math.exp(v[0]), math.exp(v[1])
    return fit


# --------------------------------------------------------------------------
# Markov-switching AR(2) with switching mean
# --------------------------------------------------------------------------

_STATES = [(a, b, c) for a in (0, 1) for b in (0, 1) for c in (0, 1)]  # (s_t, s_t-1, s_t-2)


def _ms_transition(p00: float, p11: float) -> np.ndarray:
    """8 x 8 matrix P[i, j] = Pr(state j at t | state i at t-1) over (s_t, s_t-1, s_t-2)."""
    p = np.array([[p00, 1 - p00], [1 - p11, p11]])
    P = np.zeros((8, 8))
    for i, (a, b, _) in enumerate(_STATES):
        for j, (a2, b2, c2) in enumerate(_STATES):
            if b2 == a and c2 == b:
                P[i, j] = p[a, a2]
    return P


def ms_ar2_filter(y: np.ndarray, mu0, mu1, phi1, phi2, sigma, p00, p11):
    """Hamilton filter from t = 2 on. Returns loglik, filtered and predicted (n-2, 8) probabilities."""
    mus = np.array([mu0, mu1])
    P = _ms_transition(p00, p11)
    pi0 = (1 - p11) / (2 - p00 - p11)
    erg = np.array([pi0, 1 - pi0])
    p = np.array([[p00, 1 - p00], [1 - p11, p11]])
    init = np.array([erg[c] * p[c, b] * p[b, a] for a, b, c in _STATES])
    m_t = np.array([mus[a] for a, _, _ in _STATES])
    m_1 = np.array([mus[b] for _, b, _ in _STATES])
    m_2 = np.array([mus[c] for _, _, c in _STATES])
    n = len(y)
    filt, pred = np.zeros((n - 2, 8)), np.zeros((n - 2, 8))
    xi = init
    ll = 0.0
    c = 1.0 / (math.sqrt(2 * math.pi) * sigma)
    for t in range(2, n):
        pr = xi @ P if t > 2 else init
        e = (y[t] - m_t) - phi1 * (y[t - 1] - m_1) - phi2 * (y[t - 2] - m_2)
        dens = c * np.exp(-0.5 * (e / sigma) ** 2)
        joint = pr * dens
        tot = joint.sum()
        if not tot > 0:
            return -math.inf, filt, pred
        ll += math.log(tot)
        xi = joint / tot
        filt[t - 2], pred[t - 2] = xi, pr
    return ll, filt, pred


def kim_smoother(filt: np.ndarray, pred: np.ndarray, p00: float, p11: float) -> np.ndarray:
    P = _ms_transition(p00, p11)
    sm = np.zeros_like(filt)
    sm[-1] = filt[-1]
    for t in range(len(filt) - 2, -1, -1):
        ratio = np.where(pred[t + 1] > 0, sm[t + 1] / np.where(pred[t + 1] > 0, pred[t + 1], 1.0), 0.0)
        sm[t] = filt[t] * (P @ ratio)
    return sm


def ms_ar2_logliks(y: np.ndarray, n: np.ndarray, mu0, mu1, phi1, phi2, sigma, p00, p11) -> np.ndarray:
    """The log-likelihood of :func:`ms_ar2_filter` for every column of ``y``, each with its own parameters; a column's last ``n`` values count."""
    into = np.array([[p00, 1 - p11], [1 - p00, p11]])  # regime, regime before, column
    high = (1 - p11) / (2 - p00 - p11)
    start = into[:, :, None] * into[None] * np.array([high, 1 - high])
    mu = np.array([mu0, mu1])
    mean = (mu[:, None, None] - phi1 * mu[:, None] - phi2 * mu) / sigma
    x = (y[2:] - phi1 * y[1:-1] - phi2 * y[:-2]) / sigma
    first = len(y) - n
    likely = x[:, None, None, None] - mean
    likely *= likely
    likely *= -0.5
    np.exp(likely, out=likely)
    begins = set(first.tolist())
    total, pair = np.empty_like(x), np.zeros_like(start[0])
    with np.errstate(divide="ignore", invalid="ignore"):
        for t, joint in enumerate(likely):
            joint *= np.where(first == t, start, into[:, :, None] * pair) if t in begins else into[:, :, None] * pair
            pair = joint[:, :, 0] + joint[:, :, 1]
            np.add.reduce(pair, axis=(0, 1), out=total[t])
            pair /= total[t]
    counts = np.arange(len(x))[:, None] >= first
    with np.errstate(divide="ignore", invalid="ignore"):
        logs = np.where(counts, np.log(total), 0.0).sum(axis=0) - (n - 2) * (0.5 * LOG2PI + np.log(sigma))
    return np.where(np.isfinite(logs), logs, -np.inf)


def _ms_parameters(u: np.ndarray) -> tuple:
    return u[0], u[1], np.tanh(u[2]), np.tanh(u[3]), np.exp(u[4]), 1 / (1 + np.exp(-u[5])), 1 / (1 + np.exp(-u[6]))


def fit_ms_ar2(y: np.ndarray, starts: int = 3, seed: int = 0) -> dict:
    """ML estimates from a few starting points; regime 0 is the high-mean regime."""
    return fit_ms_ar2_many([y], starts, seed)[0]


def fit_ms_ar2_many(series: list[np.ndarray], starts: int = 3, seed: int = 0) -> list[dict]:
    """:func:`fit_ms_ar2` of many series, whose searches run side by side."""
    series = [np.asarray(y, dtype=float) for y in series]

    def begin(i: int) -> list[Search]:
        sd, mean, rng = float(np.std(series[i])), float(np.mean(series[i])), np.random.default_rng(seed)
        first = np.array([mean + sd, mean - sd, 0.2, 0.0, math.log(sd / 1.5), 2.5, 1.0])
        return [polished_search(first + (rng.normal(scale=0.3, size=7) if s else 0.0), step=0.4, max_iter=3000, restarts=2)
                for s in range(starts)]

    def value(y, n, points, _):
        inside = (np.abs(points[:, 5:]).max(axis=1) <= 15) & (np.abs(points[:, 4]) <= 15)
        found = np.full(len(points), 1e12)
        if inside.any():
            ll = ms_ar2_logliks(y[:, inside], n[inside], *_ms_parameters(points[inside].T))
            found[inside] = np.where(np.isfinite(ll), -ll, 1e12)
        return found

    return [_ms_ar2_fit(y, *min(found, key=lambda end: end[1])) for y, found in zip(series, search_series(series, begin, value))]


def _ms_ar2_fit(y: np.ndarray, u: np.ndarray, least: float) -> dict:
    mu0, mu1, f1, f2, sig, p00, p11 = map(float, _ms_parameters(u))
    if mu1 > mu0:
        mu0, mu1, p00, p11 = mu1, mu0, p11, p00
    ll, filt, pred = ms_ar2_filter(y, mu0, mu1, f1, f2, sig, p00, p11)
    sm = kim_smoother(filt, pred, p00, p11)
    low = np.array([a == 1 for a, _, _ in _STATES])
    # one-step forecast of y(t+1) from data to t, weighted by the predicted regime probabilities:
    # row i of the filter is period t = i + 2; state (a, b, c) at t + 1 means (s(t+1), s(t), s(t-1))
    nxt = filt @ _ms_transition(p00, p11)
    mus = np.array([mu0, mu1])
    m_a = np.array([mus[a] for a, _, _ in _STATES])
    m_b = np.array([mus[b] for _, b, _ in _STATES])
    m_c = np.array([mus[c] for _, _, c in _STATES])
    y_t, y_t1 = y[2:][:, None], y[1:-1][:, None]
    cond = m_a[None, :] + f1 * (y_t - m_b[None, :]) + f2 * (y_t1 - m_c[None, :])
    forecast = (nxt * cond).sum(axis=1)
    return {"mu0": mu0, "mu1": mu1, "phi1": f1, "phi2": f2, "sigma": sig, "p00": p00, "p11": p11,
            "ergodic_high": (1 - p11) / (2 - p00 - p11), "forecast_next": forecast,
            "loglik": ll, "filtered_low": filt[:, low].sum(axis=1), "smoothed_low": sm[:, low].sum(axis=1),
            "status": "ok" if least < 1e11 else "not_converged"}
