"""Per-series searches over break dates and thresholds (NumPy in grouped maps).

Candidate break positions or thresholds are scanned with prefix sums of
cross-products, so each candidate costs a k x k solve instead of a refit.
"""

from __future__ import annotations

import math

import numpy as np


def _rss_from_sums(S: np.ndarray) -> np.ndarray:
    """RSS of y on X from cross-product blocks S = [[X'X, X'y], [y'X, y'y]] (batched)."""
    k = S.shape[-1] - 1
    XX = S[..., :k, :k]
    Xy = S[..., :k, k]
    yy = S[..., k, k]
    out = np.full(S.shape[:-2], np.nan)
    for idx in np.ndindex(S.shape[:-2]):
        try:
            b = np.linalg.solve(XX[idx], Xy[idx])
            out[idx] = yy[idx] - Xy[idx] @ b
        except np.linalg.LinAlgError:
            pass
    return out


def prefix_cross(Z: np.ndarray) -> np.ndarray:
    """P[i] = sum of z z' over rows < i (P[0] = 0)."""
    outer = Z[:, :, None] * Z[:, None, :]
    P = np.zeros((len(Z) + 1, Z.shape[1], Z.shape[1]))
    P[1:] = np.cumsum(outer, axis=0)
    return P


def qlr_scan(X: np.ndarray, y: np.ndarray, trim: float = 0.15):
    """Chow F at each candidate break b in [floor(trim T), ceil((1-trim) T) - 1]."""
    T, k = X.shape
    Z = np.column_stack([X, y])
    P = prefix_cross(Z)
    total = P[T]
    rss = _rss_from_sums(total[None])[0]
    lo, hi = int(math.floor(trim * T)), int(math.ceil((1 - trim) * T)) - 1
    cands = np.arange(lo, hi + 1)
    r1 = _rss_from_sums(P[cands])
    r2 = _rss_from_sums(total[None] - P[cands])
    f = ((rss - r1 - r2) / k) / ((r1 + r2) / (T - 2 * k))
    return cands, f


def threshold_scan(X: np.ndarray, y: np.ndarray, q: np.ndarray, trim: float = 0.15):
    """Total RSS of the two-regime split q <= gamma / q > gamma for each admissible gamma."""
    N = len(y)
    order = np.argsort(q, kind="stable")
    qs, Xs, ys = q[order], X[order], y[order]
    Z = np.column_stack([Xs, ys])
    P = prefix_cross(Z)
    total = P[N]
    lo_pos, hi_pos = int(math.ceil(trim * N)), int(math.floor((1 - trim) * N))
    lo_pos, hi_pos = max(lo_pos, 1), min(hi_pos, N)
    cand_vals = np.unique(qs[lo_pos - 1:hi_pos])
    min_reg = trim * N
    out = []
    for g in cand_vals:
        n_low = int(np.searchsorted(qs, g, side="right"))
        n_high = N - n_low
        if n_low < min_reg or n_high < min_reg:
            continue
        r1 = _rss_from_sums(P[n_low][None])[0]
        r2 = _rss_from_sums((total - P[n_low])[None])[0]
        out.append((float(g), float(r1 + r2), n_low, n_high))
    return out


def mean_breaks(y: np.ndarray, m: int, h: int):
    """Segment starts minimizing total within-segment SSR with m breaks, segments >= h long.

    Dynamic programming over segment costs from prefix sums; ties go to the
    earliest dates. Returns (starts of segments 2..m+1, total SSR) or None.
    """
    T = len(y)
    c1 = np.concatenate([[0.0], np.cumsum(y)])
    c2 = np.concatenate([[0.0], np.cumsum(y * y)])

    def cost(i, j):  # rows i..j-1
        n = j - i
        s = c1[j] - c1[i]
        return (c2[j] - c2[i]) - s * s / n

    if T < (m + 1) * h:
        return None
    INF = float("inf")
    # best[s][j]: min cost of splitting rows 0..j-1 into s+1 segments
    best = [[INF] * (T + 1) for _ in range(m + 1)]
    arg = [[-1] * (T + 1) for _ in range(m + 1)]
    for j in range(h, T + 1):
        best[0][j] = cost(0, j)
    for s in range(1, m + 1):
        for j in range((s + 1) * h, T + 1):
            bv, ba = INF, -1
            for i in range(s * h, j - h + 1):
                v = best[s - 1][i] + cost(i, j)
                if v < bv - 1e-12 * max(1.0, abs(v)):
                    bv, ba = v, i
            best[s][j], arg[s][j] = bv, ba
    starts = []
    j = T
    for s in range(m, 0, -1):
        i = arg[s][j]
        starts.append(i)
        j = i
    return sorted(starts), best[m][T]


def mean_partitions(y: np.ndarray, most: int, h: int) -> tuple[list[tuple[float, list[int]]], list[float | None]]:
    """Best partitions of ``y`` into 1 to ``most`` + 1 segments of at least ``h`` rows with a mean each, from one search.

    Returns the residual sum of squares and the first rows of later segments for 0..most breaks (ties: earliest), and the lowest sum
    after one more break inside each of them, None where no segment can be split. Partitions that don't fit are left out.
    """
    T = len(y)
    c1, c2 = np.append(0.0, np.cumsum(y)), np.append(0.0, np.cumsum(y * y))

    def cost(i, j):
        return np.maximum(c2[j] - c2[i] - (c1[j] - c1[i]) ** 2 / (j - i), 0.0)

    best, came = np.full((most + 1, T + 1), np.inf), np.zeros((most + 1, T + 1), dtype=int)
    best[0, h:] = cost(np.zeros(T + 1 - h, dtype=int), np.arange(h, T + 1))
    for m in range(1, most + 1):
        for j in range((m + 1) * h, T + 1):
            i = np.arange(m * h, j - h + 1)
            total = best[m - 1, i] + cost(i, j)
            came[m, j] = i[np.flatnonzero(total <= total.min() * (1 + 1e-12))[0]]
            best[m, j] = total.min()
    found, refined = [], []
    for m in range(most + 1):
        if (m + 1) * h > T:
            break
        starts, j = [], T
        for left in range(m, 0, -1):
            j = int(came[left, j])
            starts.append(j)
        edges = [0, *reversed(starts), T]
        found.append((float(best[m, T]), edges[1:-1]))
        gains = []
        for a, b in zip(edges, edges[1:]):
            at = np.arange(a + h, b - h + 1)
            if len(at):
                gains.append(float((cost(a, b) - cost(a, at) - cost(at, b)).max()))
        refined.append(max(float(best[m, T]) - max(gains), 0.0) if gains else None)
    return found, refined
