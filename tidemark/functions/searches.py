"""Searches for the minimum of a function, run alone or many side by side.

A search is a generator: it yields the points whose values it needs next, one per row, is sent those values, and returns
its result. So the points of many series' searches can be valued in one pass of array operations over time, which
costs little more than a pass for one series. Every search takes the same steps as it would alone.
"""

from __future__ import annotations

from collections.abc import Callable, Generator

import numpy as np

Search = Generator[np.ndarray, np.ndarray, tuple]


def alone(search: Search, f: Callable[[np.ndarray], float]) -> tuple:
    """Run one search on a function of one point."""
    try:
        points = next(search)
        while True:
            points = search.send(np.array([f(point) for point in points]))
    except StopIteration as end:
        return end.value


def together(searches: list[Search], f: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple]:
    """Run many searches; ``f`` values points (rows) given the number of the search that each belongs to."""
    results: list = [None] * len(searches)
    asked: dict[int, np.ndarray] = {}

    def advance(i: int, values: np.ndarray | None) -> None:
        try:
            asked[i] = searches[i].send(values)
        except StopIteration as end:
            asked.pop(i, None)
            results[i] = end.value

    for i in range(len(searches)):
        advance(i, None)
    while asked:
        owners, points = list(asked), list(asked.values())
        counts = [len(p) for p in points]
        values = f(np.repeat(owners, counts), np.concatenate(points))
        for i, part in zip(owners, np.split(values, np.cumsum(counts)[:-1])):
            advance(i, part)
    return results


def bfgs_search(x0, gtol: float = 1e-5, max_iter: int = 200, h: float = 1e-6, ftol: float = 1e-12) -> Search:
    """Quasi-Newton minimization with central-difference gradients and a backtracking line search.

    Stops when the gradient is below ``gtol`` or when three iterations in a
    row improve the value by less than ``ftol`` relative to its size (the
    gradient of a long likelihood cannot get below its rounding noise).
    Returns ``(x, fx, converged)``.
    """
    x = np.asarray(x0, dtype=float).copy()
    n = len(x)

    def around(z):
        steps = np.diag(h * np.maximum(1.0, np.abs(z)))
        return np.concatenate([z + steps, z - steps])

    def slope(z, values):
        return (values[:n] - values[n:]) / (2 * h * np.maximum(1.0, np.abs(z)))

    fx = float((yield x[None])[0])
    g = slope(x, (yield around(x)))
    H = np.eye(n)
    stalls = 0
    for _ in range(max_iter):
        if np.max(np.abs(g)) < gtol:
            return x, fx, True
        d = -H @ g
        if g @ d >= 0:
            H = np.eye(n)
            d = -g
        step = 1.0
        while True:
            xn = x + step * d
            fn = float((yield xn[None])[0])
            if fn <= fx + 1e-4 * step * (g @ d) or step < 1e-10:
                break
            step *= 0.5
        if step < 1e-10:
            return x, fx, bool(np.max(np.abs(g)) < 1e-3)
        gn = slope(xn, (yield around(xn)))
        s, y = xn - x, gn - g
        sy = s @ y
        if sy > 1e-12:
            rho = 1.0 / sy
            V = np.eye(n) - rho * np.outer(s, y)
            H = V @ H @ V.T + rho * np.outer(s, s)
        stalls = stalls + 1 if fx - fn < ftol * (1.0 + abs(fx)) else 0
        x, fx, g = xn, fn, gn
        if stalls >= 3:
            return x, fx, True
    return x, fx, False


def nelder_mead_search(x0, step=0.1, tol=1e-10, max_iter=4000, restarts=3, near=1e-9) -> Search:
    """Nelder-Mead, restarting from the best point to avoid stalls. Returns ``(x, fx)``.

    It ends where values differ by less than ``tol`` relative to their size and points by less than ``near``.
    """
    best_x = np.asarray(x0, dtype=float)
    best_f = float((yield best_x[None])[0])
    for _ in range(restarts):
        x, fx = yield from _simplex(best_x, step, tol, max_iter, near)
        improved = fx < best_f - 1e-12
        if fx <= best_f:
            best_x, best_f = x, fx
        if not improved:
            break
        step = step * 0.5
    return best_x, best_f


def polished_search(x0, step: float, max_iter: int, restarts: int) -> Search:
    """Nelder-Mead until it is close to a minimum, then quasi-Newton steps; if these don't settle, Nelder-Mead to the end. Returns ``(x, fx)``."""
    x, fx = yield from nelder_mead_search(x0, step, 1e-4, max_iter, restarts, near=0.1)
    end, least, settled = yield from bfgs_search(x)
    if settled and least <= fx:
        return end, least
    return (yield from nelder_mead_search(end if least < fx else x, step, 1e-10, max_iter, restarts))


def _simplex(x0, step, tol, max_iter, near) -> Search:
    n = len(x0)
    pts = np.tile(x0, (n + 1, 1))
    pts[1:] += np.diag(np.where(x0 == 0, step, step * np.maximum(1.0, np.abs(x0))))
    vals = np.array((yield pts), dtype=float)
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts, vals = pts[order], vals[order]
        low, second, high = float(vals[0]), float(vals[-2]), float(vals[-1])
        if abs(high - low) <= tol * (abs(low) + 1e-12) and np.abs(pts[1:] - pts[0]).max() < near:
            break
        centroid = np.add.reduce(pts[:-1]) / n
        away = centroid - pts[-1]
        xr = centroid + away
        fr = float((yield xr[None])[0])
        if fr < low:
            xe = centroid + 2.0 * away
            fe = float((yield xe[None])[0])
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < second:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * ((xr if fr < high else pts[-1]) - centroid)
            fc = float((yield xc[None])[0])
            if fc < min(fr, high):
                pts[-1], vals[-1] = xc, fc
            else:
                pts[1:] = pts[0] + 0.5 * (pts[1:] - pts[0])
                vals[1:] = yield pts[1:]
    i = int(np.argmin(vals))
    return pts[i].copy(), float(vals[i])


def by_length(lengths: list[int], cells: int = 4_000_000) -> list[list[int]]:
    """Numbers of the series in groups of similar length, each with at most ``cells`` values once padded."""
    groups: list[list[int]] = []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if groups and (len(groups[-1]) + 1) * lengths[groups[-1][0]] <= cells and lengths[i] * 2 > lengths[groups[-1][0]]:
            groups[-1].append(i)
        else:
            groups.append([i])
    return groups


def in_parts(f: Callable[[np.ndarray, np.ndarray], np.ndarray], length: int, cells: int = 60_000) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``f`` over few enough points at once that its arrays of ``length`` values a point stay small."""
    width = max(cells // length, 16)
    return lambda owners, points: np.concatenate([f(owners[i:i + width], points[i:i + width]) for i in range(0, len(owners), width)])


def search_series(series: list[np.ndarray], begin: Callable[[int], list[Search]], value: Callable[..., np.ndarray], cells: int = 60_000) -> list[list[tuple]]:
    """Results of the searches that ``begin(i)`` lists for each series i, all side by side.

    ``value(y, n, points, i)`` values one point (row) for each column of ``y``: series ``i``, which ends with its ``n`` values and starts with zeros.
    """
    out: list = [None] * len(series)
    for group in by_length([len(y) for y in series]):
        n = np.array([len(series[i]) for i in group])
        y = np.zeros((n.max(), len(group)))
        for k, i in enumerate(group):
            y[len(y) - n[k]:, k] = series[i]
        begun = [begin(i) for i in group]
        column = np.repeat(np.arange(len(group)), [len(searches) for searches in begun])

        def values(owners: np.ndarray, points: np.ndarray) -> np.ndarray:
            at = column[owners]
            return value(y[len(y) - n[at].max():, at], n[at], points, np.array(group)[at])

        found = iter(together([search for searches in begun for search in searches], in_parts(values, len(y), cells)))
        for i, searches in zip(group, begun):
            out[i] = [next(found) for _ in searches]
    return out
