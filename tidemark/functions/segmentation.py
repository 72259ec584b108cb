"""Change-point search and break-date unit-root tests for one series.

PELT (Killick, Fearnhead and Eckley 2012) minimizes total segment cost plus
a penalty per change, pruning candidate last changes that can no longer be
optimal. The cost is the kernel (RBF) cost: the within-segment spread of
the points in the kernel's feature space. The Zivot-Andrews test scans every trimmed break date.
"""

from __future__ import annotations

import math

import numpy as np

# Zivot and Andrews (1992), break in intercept and trend: 1%, 5% and 10% critical values.
ZA_CRIT_BOTH = {1: -5.57, 5: -5.08, 10: -4.82}


def pair_gap(x: np.ndarray, rank: int) -> float:
    """The ``rank``-th smallest absolute difference (from 0) between two values, without listing the pairs."""
    v = np.sort(x)
    at = np.arange(len(v))
    within = lambda gap: int((np.searchsorted(v, v + gap, side="right") - 1 - at).sum())
    low, high = -1.0, float(v[-1] - v[0])
    while True:
        middle = (low + high) / 2
        if not low < middle < high:
            return high
        low, high = (low, middle) if within(middle) > rank else (middle, high)


def rbf_scale(x: np.ndarray) -> float:
    """1 / median squared difference of all pairs; 1 if that is 0."""
    pairs = len(x) * (len(x) - 1) // 2
    median = sum(pair_gap(x, rank) ** 2 for rank in ((pairs - 1) // 2, pairs // 2)) / 2 if pairs else 1.0
    return 1.0 / median if median > 0 else 1.0


def pelt_rbf(x: np.ndarray, pen: float, min_size: int = 2) -> list[int]:
    """End indices (exclusive) of the optimal segments under the RBF cost.

    The kernel sums of all segments that end at one row follow from those that end a row earlier, so memory grows with the
    series' length, not with its square.
    """
    x = np.asarray(x, dtype=float)
    n, gamma = len(x), rbf_scale(np.asarray(x, dtype=float))
    # block[s]: sum of the kernel over all pairs of rows s..t-1, of both orders and with themselves.
    block = np.zeros(n + 1)
    best, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -pen
    starts = np.array([0])
    for t in range(1, n + 1):
        near = np.exp(-gamma * (x[:t] - x[t - 1]) ** 2)
        block[:t] += 2 * np.cumsum(near[::-1])[::-1] - 1.0
        if t < min_size:
            continue
        size = t - starts
        long_enough = size >= min_size
        cost = size - block[starts] / size
        if long_enough.any():
            totals = np.where(long_enough, best[starts] + cost + pen, np.inf)
            j = int(np.argmin(totals))
            best[t], last[t] = totals[j], starts[j]
            # Starts too close to t to be tested yet are kept.
            starts = starts[~long_enough | (best[starts] + cost <= best[t])]
        if t - min_size + 1 > 0:
            starts = np.union1d(starts, [t - min_size + 1])
    ends, t = [], n
    while t > 0:
        ends.append(t)
        t = last[t]
    return sorted(ends)


def zivot_andrews(y: np.ndarray, lags: int, trim: float = 0.15) -> dict:
    """Minimum t-ratio of y(t-1) over break dates, with intercept and trend shifts at the break."""
    y = np.asarray(y, dtype=float)
    T = len(y)
    dy = np.diff(y)
    start = lags + 1
    t_idx = np.arange(start, T)
    base = [np.ones(len(t_idx)), t_idx.astype(float), y[t_idx - 1]]
    base += [dy[t_idx - 1 - j] for j in range(1, lags + 1)]
    X0 = np.column_stack(base)
    Y = dy[t_idx - 1]
    lo, hi = max(int(math.floor(trim * T)), start + 1), min(int(math.ceil((1 - trim) * T)), T - 2)
    best = (math.inf, None)
    for tb in range(lo, hi + 1):
        du = (t_idx > tb).astype(float)
        dt_ = np.where(t_idx > tb, t_idx - tb, 0).astype(float)
        X = np.column_stack([X0, du, dt_])
        XtX = X.T @ X
        try:
            inv = np.linalg.inv(XtX)
        except np.linalg.LinAlgError:
            continue
        b = inv @ (X.T @ Y)
        e = Y - X @ b
        dof = len(Y) - X.shape[1]
        s2 = float(e @ e) / dof
        se = math.sqrt(s2 * inv[2, 2])
        stat = b[2] / se
        if stat < best[0]:
            best = (float(stat), tb)
    return {"statistic": best[0], "break_index": best[1], "lags": lags, "nobs": len(Y)}
