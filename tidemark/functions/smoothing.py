"""Exponential smoothing and robust loess decomposition kernels for one series.

Damped-trend Holt and additive damped Holt-Winters are fitted by least
squares of one-step errors over logit-transformed weights. STL follows
Cleveland, Cleveland, McRae and Terpenning (1990): inner passes of
cycle-subseries loess, a low-pass filter and trend loess, with outer
passes of bisquare robustness weights.
"""

from __future__ import annotations

import math

import numpy as np

from tidemark.functions.searches import by_length, in_parts, polished_search, together


def _sig(u: float, lo: float = 0.0, hi: float = 1.0) -> float:
    return lo + (hi - lo) / (1.0 + math.exp(-u)) if u > -700 else lo


def _logit(p: float, lo: float = 0.0, hi: float = 1.0) -> float:
    z = (p - lo) / (hi - lo)
    z = min(max(z, 1e-6), 1 - 1e-6)
    return math.log(z / (1 - z))


# --------------------------------------------------------------------------
# Damped Holt
# --------------------------------------------------------------------------

def holt_damped_path(y: np.ndarray, alpha: float, beta: float, phi: float):
    """One-step errors, final level and trend. Start: l = y0, b = y1 - y0; errors from t = 1."""
    level, trend = float(y[0]), float(y[1] - y[0])
    err = np.empty(len(y) - 1)
    for t in range(1, len(y)):
        pred = level + phi * trend
        e = y[t] - pred
        err[t - 1] = e
        new_level = pred + alpha * e
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    return err, level, trend


def _sigs(u: np.ndarray, lo: float = 0.0, hi: float = 1.0) -> np.ndarray:
    return lo + (hi - lo) / (1.0 + np.exp(-np.maximum(u, -700.0)))


def _least_squares(series: list[np.ndarray], start: np.ndarray, max_iter: int, errors) -> list[np.ndarray]:
    """Each series' parameters with the least sum of squared errors, all searches side by side.

    ``errors(y, points)`` gives the errors by time for columns of values, each with its own point; a column may go on
    with zeros after its last value.
    """
    out: list = [None] * len(series)
    for group in by_length([len(y) for y in series]):
        n = np.array([len(series[i]) for i in group])
        y = np.zeros((n.max(), len(group)))
        for k, i in enumerate(group):
            y[:n[k], k] = series[i]

        def squares(owners: np.ndarray, points: np.ndarray) -> np.ndarray:
            rows = n[owners].max()
            e = errors(y[:rows, owners], points.T)
            e[np.arange(rows)[:, None] >= n[owners]] = 0.0
            # The logarithm makes the searches' tolerances relative; below rounding error every fit is equally perfect.
            return n[owners] / 2 * np.log(np.maximum(np.einsum("tk,tk->k", e, e), least[owners]))

        least = 1e-26 * np.einsum("tk,tk->k", y, y) + 1e-300
        searches = [polished_search(start, step=0.5, max_iter=max_iter, restarts=2) for _ in group]
        for i, (u, _) in zip(group, together(searches, in_parts(squares, len(y), 2_000_000))):
            out[i] = u
    return out


def fit_holt_damped(y: np.ndarray, phi_bounds=(0.8, 0.98)) -> dict:
    return fit_holt_damped_many([y], phi_bounds)[0]


def fit_holt_damped_many(series: list[np.ndarray], phi_bounds=(0.8, 0.98)) -> list[dict]:
    """Least-squares weights of damped Holt for each series."""
    series = [np.asarray(y, dtype=float) for y in series]

    def errors(y, u):
        alpha, beta, phi = _sigs(u[0]), _sigs(u[1]), _sigs(u[2], *phi_bounds)
        kept = (1 - beta) * phi
        level, trend, out = y[0], y[1] - y[0], np.zeros_like(y)
        for t in range(1, len(y)):
            pred = level + phi * trend
            e = np.subtract(y[t], pred, out=out[t])
            new_level = pred + alpha * e
            trend = beta * (new_level - level) + kept * trend
            level = new_level
        return out

    start = np.array([_logit(0.5), _logit(0.1), _logit(0.9, *phi_bounds)])
    fits = []
    for y, u in zip(series, _least_squares(series, start, 1500, errors)):
        a, b, ph = _sig(u[0]), _sig(u[1]), _sig(u[2], *phi_bounds)
        e, level, trend = holt_damped_path(y, a, b, ph)
        fits.append({"alpha": a, "beta": b, "phi": ph, "sse": float(e @ e), "level": level, "trend": trend, "n": len(y)})
    return fits


def holt_damped_forecast(fit: dict, h: int) -> np.ndarray:
    ph = fit["phi"]
    damp = np.cumsum(ph ** np.arange(1, h + 1))
    return fit["level"] + damp * fit["trend"]


# --------------------------------------------------------------------------
# Additive damped Holt-Winters
# --------------------------------------------------------------------------

def hw_initial(y: np.ndarray, m: int):
    level = float(np.mean(y[:m]))
    trend = float((np.mean(y[m:2 * m]) - np.mean(y[:m])) / m)
    season = [float(v) - level for v in y[:m]]
    return level, trend, season


def hw_path(y: np.ndarray, m: int, alpha: float, beta: float, gamma: float, phi: float):
    """Fitted values and components from t = m on; the first season sets the initial states."""
    level, trend, season = hw_initial(y, m)
    n = len(y)
    fitted = np.full(n, np.nan)
    lv, tr, se = np.full(n, np.nan), np.full(n, np.nan), np.full(n, np.nan)
    for t in range(m, n):
        s_old = season[t % m]
        pred = level + phi * trend + s_old
        fitted[t] = pred
        e = y[t] - pred
        new_level = level + phi * trend + alpha * e
        trend = phi * trend + alpha * beta * e
        season[t % m] = s_old + gamma * e
        level = new_level
        lv[t], tr[t], se[t] = level, trend, season[t % m]
    return fitted, lv, tr, se


def fit_holt_winters(y: np.ndarray, m: int, phi_bounds=(0.8, 0.98)) -> dict:
    """Least-squares weights of additive damped Holt-Winters (error-correction form)."""
    return fit_holt_winters_many([y], m, phi_bounds)[0]


def fit_holt_winters_many(series: list[np.ndarray], m: int, phi_bounds=(0.8, 0.98)) -> list[dict]:
    """:func:`fit_holt_winters` of many series with seasons of ``m`` periods."""
    series = [np.asarray(y, dtype=float) for y in series]

    def errors(y, u):
        alpha, beta, gamma, phi = _sigs(u[0]), _sigs(u[1]), _sigs(u[2]), _sigs(u[3], *phi_bounds)
        both = alpha * beta
        level = y[:m].mean(axis=0)
        trend = (y[m:2 * m].mean(axis=0) - level) / m
        season, out = y[:m] - level, np.zeros_like(y)
        for t in range(m, len(y)):
            now = season[t % m]
            trend = phi * trend
            level = level + trend
            e = np.subtract(y[t], level + now, out=out[t])
            level += alpha * e
            trend += both * e
            now += gamma * e
        return out

    start = np.array([_logit(0.3), _logit(0.1), _logit(0.1), _logit(0.9, *phi_bounds)])
    return [_holt_winters_fit(y, m, _sig(u[0]), _sig(u[1]), _sig(u[2]), _sig(u[3], *phi_bounds))
            for y, u in zip(series, _least_squares(series, start, 2000, errors))]


def _holt_winters_fit(y: np.ndarray, m: int, a: float, b: float, g: float, ph: float) -> dict:
    fitted, lv, tr, se = hw_path(y, m, a, b, g, ph)
    e = y[m:] - fitted[m:]
    n = len(e)
    s = float(e @ e)
    k = 4 + 2 + m
    aic = n * math.log(s / n) + 2 * k if s > 0 else None
    bic = n * math.log(s / n) + k * math.log(n) if s > 0 else None
    return {"alpha": a, "beta": b, "gamma": g, "phi": ph, "sse": s, "aic": aic, "bic": bic, "n": n,
            "fitted": fitted, "level": lv, "trend": tr, "season": se}


# --------------------------------------------------------------------------
# STL
# --------------------------------------------------------------------------

def _tricube(r: np.ndarray) -> np.ndarray:
    w = np.clip(1.0 - r ** 3, 0.0, None) ** 3
    return np.where(r < 0.999, w, 0.0)


def loess(y: np.ndarray, q: int, xs: np.ndarray | None = None, rw: np.ndarray | None = None,
          degree: int = 1) -> np.ndarray:
    """Local polynomial (degree 0 or 1) fit of ``y`` at positions ``xs`` with the ``q`` nearest points."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    xs = np.arange(n, dtype=float) if xs is None else np.asarray(xs, dtype=float)
    qe = min(q, n)
    lo = np.clip(np.floor(xs - (qe - 1) / 2.0), 0, n - qe).astype(int)
    idx = lo[:, None] + np.arange(qe)[None, :]
    d = np.abs(idx - xs[:, None])
    h = d.max(axis=1)
    if q > n:
        h = h + (q - n) / 2.0
    h = np.maximum(h, 1e-12)
    w = _tricube(d / h[:, None])
    if rw is not None:
        wr = w * rw[idx]
        # where robustness weights zero out a whole window, fall back to the distance weights
        w = np.where((wr.sum(axis=1) > 0)[:, None], wr, w)
    sw = w.sum(axis=1)
    sw_safe = np.where(sw > 0, sw, 1.0)
    yy = y[idx]
    if degree == 0:
        out = (w * yy).sum(axis=1) / sw_safe
    else:
        xbar = (w * idx).sum(axis=1) / sw_safe
        dx = idx - xbar[:, None]
        sxx = (w * dx * dx).sum(axis=1)
        ybar = (w * yy).sum(axis=1) / sw_safe
        b = np.where(sxx > 1e-12, (w * dx * yy).sum(axis=1) / np.where(sxx > 1e-12, sxx, 1.0), 0.0)
        out = ybar + b * (xs - xbar)
    return np.where(sw > 0, out, np.nan)


def _odd(x: float) -> int:
    k = int(math.ceil(x))
    return k if k % 2 == 1 else k + 1


def _moving_average(x: np.ndarray, k: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[k:] - c[:-k]) / k


def stl(y: np.ndarray, period: int, seasonal: int = 7, robust: bool = True, inner: int = 2,
        outer: int = 15) -> dict:
    """Seasonal, trend and remainder components and final robustness weights."""
    y = np.asarray(y, dtype=float)
    n, m = len(y), period
    ns = _odd(max(seasonal, 3))
    nl = _odd(m)
    nt = _odd(1.5 * m / (1.0 - 1.5 / ns))
    trend = np.zeros(n)
    season = np.zeros(n)
    rw = np.ones(n)
    for _ in range(outer if robust else 1):
        for _ in range(inner):
            det = y - trend
            C = np.zeros(n + 2 * m)
            for k in range(m):
                sub = det[k::m]
                if len(sub) == 0:
                    continue
                xs = np.arange(-1, len(sub) + 1, dtype=float)
                sm = loess(sub, ns, xs, rw[k::m])
                C[k::m][:len(sm)] = sm[:len(C[k::m])]
            low = _moving_average(_moving_average(_moving_average(C, m), m), 3)
            low = loess(low, nl)
            season = C[m:m + n] - low
            trend = loess(y - season, nt, rw=rw)
        if not robust:
            break
        r = np.abs(y - trend - season)
        hh = 6.0 * np.median(r)
        tiny = 1e-10 * max(1.0, float(np.max(np.abs(y))))
        rw = np.clip(1.0 - (r / hh) ** 2, 0.0, None) ** 2 if hh > tiny else np.ones(n)
    return {"seasonal": season, "trend": trend, "remainder": y - trend - season, "weights": rw}


# --------------------------------------------------------------------------
# LOWESS
# --------------------------------------------------------------------------

def _knn_windows(xs: np.ndarray, at: np.ndarray, k: int) -> np.ndarray:
    """Start of the k-point window of sorted ``xs`` nearest to each value of ``at``."""
    n = len(xs)
    lo = np.clip(np.searchsorted(xs, at) - k // 2, 0, n - k)
    # slide each window one step at a time while that brings it closer (few steps from the centred guess)
    for _ in range(k):
        left_better = (lo > 0) & (np.abs(at - xs[np.maximum(lo - 1, 0)]) < np.abs(xs[np.minimum(lo + k - 1, n - 1)] - at))
        right_better = (lo + k < n) & (np.abs(xs[np.minimum(lo + k, n - 1)] - at) < np.abs(at - xs[lo]))
        if not (left_better.any() or right_better.any()):
            break
        lo = lo - left_better.astype(int) + right_better.astype(int)
    return lo


def _local_linear(xs, ys, rw, at, k, chunk=512):
    out = np.empty(len(at))
    starts = _knn_windows(xs, at, k)
    off = np.arange(k)
    for c0 in range(0, len(at), chunk):
        a = at[c0:c0 + chunk]
        idx = starts[c0:c0 + chunk, None] + off[None, :]
        xx, yy = xs[idx], ys[idx]
        d = np.abs(xx - a[:, None])
        h = np.maximum(d.max(axis=1), 1e-12)
        w = np.clip(1 - (d / h[:, None]) ** 3, 0, None) ** 3 * rw[idx]
        sw = np.maximum(w.sum(axis=1), 1e-300)
        xb = (w * xx).sum(axis=1) / sw
        yb = (w * yy).sum(axis=1) / sw
        sxx = (w * (xx - xb[:, None]) ** 2).sum(axis=1)
        b = np.where(sxx > 1e-12, (w * (xx - xb[:, None]) * yy).sum(axis=1) / np.maximum(sxx, 1e-12), 0.0)
        out[c0:c0 + chunk] = yb + b * (a - xb)
    return out


def lowess(x: np.ndarray, y: np.ndarray, frac: float = 0.15, iterations: int = 3,
           at: np.ndarray | None = None) -> np.ndarray:
    """Cleveland's robust locally weighted linear regression of y on x, evaluated at ``at`` (default x).

    Each fit uses the ``ceil(frac * n)`` nearest points with tricube weights;
    after each pass, bisquare weights of the residuals (scale 6 x median
    absolute residual) down-weight outliers.
    """
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    order = np.argsort(x, kind="stable")
    xs, ys = x[order], y[order]
    n = len(xs)
    k = int(min(n, max(2, math.ceil(frac * n))))
    rw = np.ones(n)
    for _ in range(iterations):
        fit = _local_linear(xs, ys, rw, xs, k)
        r = np.abs(ys - fit)
        s = np.median(r)
        if s <= 0:
            break
        rw = np.clip(1 - (r / (6 * s)) ** 2, 0, None) ** 2
    targets = xs if at is None else np.asarray(at, dtype=float)
    return _local_linear(xs, ys, rw, targets, k)
