"""A monthly factor behind monthly indicators and quarterly growth.

The factor is a random walk with unit steps and no known start. Indicators load on the month's factor, quarterly growth on the mean of
its three months. Given the data the factor's precision matrix has five diagonals, so one pass over the months gives the
likelihood and another the factor's expectation, whatever is missing.
"""

from __future__ import annotations

import math

import numpy as np

from tidemark.functions.searches import Search, bfgs_search, by_length, in_parts, nelder_mead_search, together


def _diagonals(monthly: np.ndarray, quarterly: np.ndarray, loads: np.ndarray, noise: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Precision matrix (main and two lower diagonals), right-hand side, and what the data add to minus twice the log-likelihood.

    ``monthly`` has a row per indicator, ``quarterly`` a value in each quarter's last month; NaN marks what isn't known.
    """
    T = len(quarterly)
    main, one, two, right = np.full(T, 2.0), np.full(T, -1.0), np.zeros(T), np.zeros(T)
    main[0] = main[-1] = 1.0
    fixed = 0.0
    for y, load, s2 in zip(monthly, loads, noise):
        known = ~np.isnan(y)
        main[known] += load * load / s2
        right[known] += load * y[known] / s2
        fixed += known.sum() * math.log(2 * math.pi * s2) + float(y[known] @ y[known]) / s2
    at, s2 = np.flatnonzero(~np.isnan(quarterly)), float(noise[-1])
    y, share = quarterly[at], 1 / (9 * s2)
    for back in range(3):
        main[at - back] += share
        right[at - back] += y / (3 * s2)
    one[at] += share
    one[at - 1] += share
    two[at] += share
    return [main, one, two], right, fixed + len(at) * math.log(2 * math.pi * s2) + float(y @ y) / s2


def _reduce(diagonals: list[np.ndarray], right: np.ndarray) -> tuple[list[float], list[float], list[float], list[float]]:
    """Pivots, both rows of multipliers and the reduced right-hand side of the elimination."""
    pivots, ones, twos, reduced = [], [], [], []
    d1 = d2 = 1.0
    l1 = z1 = z2 = 0.0
    for t, (a, b, c, r) in enumerate(zip(*(d.tolist() for d in diagonals), right.tolist())):
        if t < 2:
            c = 0.0
            b = b if t else 0.0
        m2 = c / d2
        m1 = (b - c * l1) / d1
        d = a - m1 * m1 * d1 - m2 * m2 * d2
        z = r - m1 * z1 - m2 * z2
        pivots.append(d)
        ones.append(m1)
        twos.append(m2)
        reduced.append(z)
        d1, d2, l1, z1, z2 = d, d1, m1, z, z1
    return pivots, ones, twos, reduced


def loglik(monthly: np.ndarray, quarterly: np.ndarray, loads: np.ndarray, noise: np.ndarray) -> float:
    """Log-likelihood with an unknown first month, up to a constant."""
    diagonals, right, fixed = _diagonals(monthly, quarterly, loads, noise)
    pivots, _, _, reduced = _reduce(diagonals, right)
    if min(pivots) <= 0:
        return -math.inf
    return -0.5 * (fixed + sum(map(math.log, pivots)) - sum(z * z / d for z, d in zip(reduced, pivots)))


def expected_factor(monthly: np.ndarray, quarterly: np.ndarray, loads: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """The factor of every month given all data."""
    diagonals, right, _ = _diagonals(monthly, quarterly, loads, noise)
    pivots, ones, twos, reduced = _reduce(diagonals, right)
    out = [z / d for z, d in zip(reduced, pivots)]
    for t in range(len(out) - 1, -1, -1):
        if t + 1 < len(out):
            out[t] -= ones[t + 1] * out[t + 1]
        if t + 2 < len(out):
            out[t] -= twos[t + 2] * out[t + 2]
    return np.array(out)


def joint_terms(monthly: np.ndarray, quarterly: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`logliks` needs of many panels, one per column of ``quarterly``; a column's first ``ends`` months count, and NaN follows.

    ``monthly`` has the indicators first and then months. The first result has the parts of the precision matrix and right-hand side that
    parameters multiply, by month; the second the counts and sums of squares of the known values.
    """
    known, quarters = ~np.isnan(monthly), ~np.isnan(quarterly)
    T, count = quarterly.shape
    main, one, two, fixed, pull = np.zeros((5, T, count))
    for back in range(3):
        main[:T - back] += quarters[back:]
        pull[:T - back] += np.nan_to_num(quarterly)[back:]
    one += quarters
    one[:-1] += quarters[1:]
    two += quarters
    one[0] = two[:2] = 0.0
    fixed += 2.0
    fixed[0] = fixed[ends - 1, np.arange(count)] = 1.0
    values = np.concatenate([monthly, quarterly[None]])
    return (np.array([fixed, main / 9, one / 9, two / 9, pull / 3, *known, *np.nan_to_num(monthly)]),
            np.array([(~np.isnan(values)).sum(axis=1), np.nansum(values ** 2, axis=1)]))


def logliks(terms: np.ndarray, sums: np.ndarray, ends: np.ndarray, loads: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """:func:`loglik` of many panels at once, from their :func:`joint_terms`; ``loads`` and ``noise`` have a row per indicator or variable."""
    fixed, quarter, one, two, pull, *own = terms
    (T, count), k, exact = fixed.shape, len(loads), 1 / noise[-1]
    main, one, two, right = fixed + quarter * exact, one * exact, two * exact, pull * exact
    one[1:] -= 1.0
    for known, y, load, s2 in zip(own[:k], own[k:], loads, noise):
        main += known * (load * load / s2)
        right += y * (load / s2)
    fixed = (sums[0] * np.log(2 * math.pi * noise) + sums[1] / noise).sum(axis=0)
    pivots, reduced = np.empty((2, T, count))
    d1 = d2 = np.ones(count)
    l1 = z1 = z2 = np.zeros(count)
    for t in range(T):
        m2 = two[t] / d2
        m1 = (one[t] - two[t] * l1) / d1
        d = np.subtract(main[t], m1 * m1 * d1 + m2 * two[t], out=pivots[t])
        z = np.subtract(right[t], m1 * z1 + m2 * z2, out=reduced[t])
        d1, d2, l1, z1, z2 = d, d1, m1, z, z1
    counts = np.arange(T)[:, None] < ends
    good = ~(counts & ~(pivots > 0)).any(axis=0)
    terms = np.where(counts, np.log(pivots) - reduced * reduced / pivots, 0.0).sum(axis=0)
    return np.where(good & np.isfinite(terms), -0.5 * (fixed + terms), -np.inf)


def last_known(monthly: np.ndarray, quarterly: np.ndarray) -> int:
    """The last month with any value, 0 if there is none."""
    return int(np.flatnonzero(~np.isnan([*monthly, quarterly]).all(axis=0)).max(initial=0))


def fit_factor(monthly: np.ndarray, quarterly: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Loadings of the indicators and noise variances of all variables by maximum likelihood; None if nothing is found."""
    return fit_factor_many([(monthly, quarterly)])[0]


def fit_factor_many(panels: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray] | None]:
    """:func:`fit_factor` of many panels with the same indicators, whose searches run side by side."""
    fits: list = [None] * len(panels)
    # Months after the last known value add nothing.
    panels = [(monthly[:, :end], quarterly[:end]) for monthly, quarterly in panels for end in [last_known(monthly, quarterly) + 1]]
    spreads = [np.array([np.nanstd(y) if (~np.isnan(y)).any() else 0.0 for y in (*monthly, quarterly)]) for monthly, quarterly in panels]
    varying = [i for i, spread in enumerate(spreads) if np.all(spread > 1e-9)]
    for group in by_length([len(panels[i][1]) for i in varying]):
        group = [varying[i] for i in group]
        k, ends = len(panels[group[0]][0]), np.array([len(panels[i][1]) for i in group])
        values = np.full((k + 1, ends.max(), len(group)), np.nan)
        for column, i in enumerate(group):
            values[:k, :ends[column], column], values[k, :ends[column], column] = panels[i]
        spread = np.array([spreads[i] for i in group]).T
        terms, sums = joint_terms(values[:k], values[k], ends)

        def unpack(u, spread):
            return u[:k] * spread[:k] / spread[k], np.exp(np.clip(u[k:], -20, 5)) * spread ** 2

        def objective(owners, points):
            at = owners // 2
            with np.errstate(all="ignore"):
                ll = logliks(terms[:, :ends[at].max(), at], sums[:, :, at], ends[at], *unpack(points.T, spread[:, at]))
            return np.where(np.isfinite(ll), -ll, 1e300)

        def begin(i: int) -> list[Search]:
            signs = [np.sign(_together(y, panels[i][1])) or 1.0 for y in panels[i][0]]
            return [bfgs_search(np.concatenate([0.7 * np.array(signs), np.full(k, math.log(0.5)), [math.log(noisy)]]), gtol=1e-4, max_iter=100)
                    for noisy in (0.6, 0.1)]

        valued = in_parts(objective, len(values[0]), 200_000)
        found = together([search for i in group for search in begin(i)], valued)
        best = [min(found[j:j + 2], key=lambda end: end[1]) for j in range(0, len(found), 2)]
        lost = [column for column, end in enumerate(best) if not end[2]]
        again = together([nelder_mead_search(best[column][0], step=0.1, max_iter=600, restarts=1) for column in lost],
                         lambda owners, points: valued(2 * np.array(lost)[owners], points)) if lost else []
        for column, end in zip(lost, again):
            best[column] = end
        for column, i in enumerate(group):
            if best[column][1] < 1e299:
                fits[i] = unpack(np.asarray(best[column][0]), spread[:, column])
    return fits


def _together(monthly: np.ndarray, quarterly: np.ndarray) -> float:
    """Covariance of quarterly growth with the indicator's value in the quarter's last month."""
    both = ~np.isnan(monthly) & ~np.isnan(quarterly)
    return float(np.mean((monthly[both] - monthly[both].mean()) * quarterly[both])) if both.sum() > 2 else 0.0
