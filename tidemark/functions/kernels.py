"""NumPy kernels run inside grouped maps: one call fits or filters one series.

These are the sequential parts of the models (likelihood recursions and a
derivative-free optimizer). Spark distributes them over series; each call
sees one bounded series.
"""

from __future__ import annotations

import math

import numpy as np

from tidemark.functions.searches import alone, bfgs_search, nelder_mead_search

LOG2PI = math.log(2.0 * math.pi)


# --------------------------------------------------------------------------
# Optimizer
# --------------------------------------------------------------------------

def nelder_mead(f, x0, step=0.1, tol=1e-10, max_iter=4000, restarts=3):
    """Minimize ``f`` by Nelder-Mead, restarting from the best point to avoid stalls."""
    return alone(nelder_mead_search(x0, step, tol, max_iter, restarts), f)


def bfgs(f, x0, gtol: float = 1e-5, max_iter: int = 200, h: float = 1e-6, ftol: float = 1e-12):
    """Quasi-Newton minimization of ``f`` (see :func:`~tidemark.functions.searches.bfgs_search`): ``(x, fx, converged)``."""
    return alone(bfgs_search(x0, gtol, max_iter, h, ftol), f)


def _logistic(x):
    return 1.0 / (1.0 + math.exp(-x)) if x > -700 else 0.0


def _exp(x):
    """``exp``, held within a range that a search may overstep."""
    return math.exp(min(max(x, -50.0), 50.0))


def _logit(p):
    p = min(max(p, 1e-12), 1 - 1e-12)
    return math.log(p / (1 - p))


# --------------------------------------------------------------------------
# GARCH family (constant mean, Gaussian quasi-likelihood)
# --------------------------------------------------------------------------

def linear_recurrence(u: np.ndarray, beta: float, x0: float) -> np.ndarray:
    """x(0) = x0, x(t) = beta * x(t-1) + u(t-1): vectorized in chunks.

    Within a chunk x is a scaled cumulative sum; the chunk length keeps
    beta**-i far from overflow, and the carried value links the chunks.
    """
    n = len(u) + 1
    x = np.empty(n)
    x[0] = x0
    if beta <= 0.0:
        x[1:] = u
        return x
    lb = math.log10(beta)
    chunk = int(min(512, max(8, 100.0 / max(-lb, 1e-12))))
    powers = beta ** np.arange(1, chunk + 1)
    inv = 1.0 / powers
    start = 0
    carry = x0
    m = len(u)
    while start < m:
        end = min(start + chunk, m)
        k = end - start
        seg = u[start:end]
        acc = np.cumsum(seg * inv[:k] * beta) * powers[:k] / beta
        vals = powers[:k] * carry + acc
        x[start + 1:end + 1] = vals
        carry = vals[-1]
        start = end
    return x


def garch_variance(e, omega: float, alpha: float, beta: float, s0: float, gamma: float = 0.0) -> np.ndarray:
    """Conditional variances s2(1..n); ``gamma`` adds the GJR term for negative shocks."""
    e = np.asarray(e, dtype=float)
    e2 = e * e
    u = omega + (alpha + gamma * (e < 0)) * e2
    return linear_recurrence(u[:-1], beta, s0)


def garch_nll(e, omega, alpha, beta, s0, gamma=0.0) -> float:
    s = garch_variance(e, omega, alpha, beta, s0, gamma)
    if not np.all(s > 0) or not np.all(np.isfinite(s)):
        return 1e300
    e = np.asarray(e, dtype=float)
    return 0.5 * (len(e) * LOG2PI + float(np.sum(np.log(s) + e * e / s)))


def egarch_nll(e: list[float], omega, alpha, gamma, beta, s0) -> float:
    c = math.sqrt(2.0 / math.pi)
    ls = math.log(s0)
    total = 0.0
    exp, sqrt = math.exp, math.sqrt
    for et in e:
        if not -700.0 < ls < 700.0:
            return 1e300
        s = exp(ls)
        total += ls + et * et / s
        z = et / sqrt(s)
        ls = omega + beta * ls + alpha * (abs(z) - c) + gamma * z
    out = 0.5 * (len(e) * LOG2PI + total)
    return out if math.isfinite(out) else 1e300


def egarch_variance(e, omega, alpha, gamma, beta, s0):
    c = math.sqrt(2.0 / math.pi)
    ls = math.log(s0)
    out = []
    for et in e:
        s = math.exp(ls)
        out.append(s)
        z = et / math.sqrt(s)
        ls = omega + beta * ls + alpha * (abs(z) - c) + gamma * z
    return out


def fit_garch(r: np.ndarray) -> dict:
    """GARCH(1,1) with constant mean; s2(1) is the sample variance of r (divisor n)."""
    r = np.asarray(r, dtype=float)
    s0 = float(np.var(r))
    rl = r.tolist()

    def unpack(x):
        mu = x[0]
        omega = math.exp(x[1])
        pers = _logistic(x[2])
        alpha = pers * _logistic(x[3])
        return mu, omega, alpha, pers - alpha

    def obj(x):
        mu, omega, alpha, beta = unpack(x)
        return garch_nll(r - mu, omega, alpha, beta, s0)

    best = None
    for pers0, share0 in ((0.95, 0.08), (0.8, 0.2), (0.99, 0.05)):
        x0 = [float(np.mean(r)), math.log(max(s0 * (1 - pers0), 1e-8)), _logit(pers0), _logit(share0 / pers0)]
        x, fx = nelder_mead(obj, x0, step=0.2)
        if best is None or fx < best[1]:
            best = (x, fx)
    mu, omega, alpha, beta = unpack(best[0])
    return {"mu": mu, "omega": omega, "alpha": alpha, "beta": beta, "loglik": -best[1], "s0": s0}


def fit_gjr(r: np.ndarray) -> dict:
    r = np.asarray(r, dtype=float)
    s0 = float(np.var(r))
    rl = r.tolist()

    def unpack(x):
        # persistence = alpha + gamma/2 + beta in (0, 1); alpha >= 0; alpha + gamma >= 0
        mu = x[0]
        omega = math.exp(x[1])
        pers = _logistic(x[2])
        a_share = _logistic(x[3])
        g_share = _logistic(x[4])
        shock = pers * a_share            # alpha + gamma / 2
        beta = pers - shock
        # gamma in (-2 shock, 2 shock) keeps alpha = shock - gamma/2 and alpha + gamma >= 0
        gamma = (2.0 * g_share - 1.0) * 2.0 * shock
        alpha = shock - gamma / 2.0
        return mu, omega, alpha, gamma, beta

    def obj(x):
        mu, omega, alpha, gamma, beta = unpack(x)
        return garch_nll(r - mu, omega, alpha, beta, s0, gamma)

    best = None
    for pers0, g0 in ((0.95, 0.6), (0.9, 0.5), (0.98, 0.75)):
        x0 = [float(np.mean(r)), math.log(max(s0 * (1 - pers0), 1e-8)), _logit(pers0), _logit(0.1), _logit(g0)]
        x, fx, converged = bfgs(obj, np.array(x0), gtol=1e-5, max_iter=150)
        if not converged:
            x, fx = nelder_mead(obj, x, step=0.05, max_iter=1500, restarts=1)
        if best is None or fx < best[1]:
            best = (x, fx)
    mu, omega, alpha, gamma, beta = unpack(best[0])
    return {"mu": mu, "omega": omega, "alpha": alpha, "gamma": gamma, "beta": beta,
            "persistence": alpha + gamma / 2.0 + beta, "loglik": -best[1]}


def fit_egarch(r: np.ndarray) -> dict:
    r = np.asarray(r, dtype=float)
    s0 = float(np.var(r))
    rl = r.tolist()

    def unpack(x):
        return x[0], x[1], x[2], x[3], math.tanh(x[4])

    def obj(x):
        mu, omega, alpha, gamma, beta = unpack(x)
        return egarch_nll([v - mu for v in rl], omega, alpha, gamma, beta, s0)

    best = None
    for b0 in (0.95, 0.8):
        x0 = [float(np.mean(r)), (1 - b0) * math.log(s0), 0.1, -0.05, math.atanh(b0)]
        x, fx, converged = bfgs(obj, np.array(x0), gtol=1e-5, max_iter=150)
        if not converged:
            x, fx = nelder_mead(obj, x, step=0.05, max_iter=1500, restarts=1)
        if best is None or fx < best[1]:
            best = (x, fx)
    mu, omega, alpha, gamma, beta = unpack(best[0])
    return {"mu": mu, "omega": omega, "alpha": alpha, "gamma": gamma, "beta": beta,
            "persistence": beta, "loglik": -best[1]}


def fit_arch(r: np.ndarray, q: int = 1) -> dict:
    """ARCH(q) with constant mean: s2(t) = omega + sum_i a_i e(t-i)^2, Gaussian quasi-likelihood.

    Presample squared errors are the sample variance (divisor n); sum a_i < 1.
    """
    r = np.asarray(r, dtype=float)
    s0 = float(np.var(r))

    def unpack(x):
        pers = _logistic(x[2])
        w = np.exp(x[3:3 + q] - np.max(x[3:3 + q])) if q > 1 else np.ones(1)
        return x[0], _exp(x[1]), pers * w / w.sum()

    def obj(x):
        mu, omega, a = unpack(x)
        s2 = arch_variance(r - mu, omega, a, s0)
        return 0.5 * (len(r) * LOG2PI + float(np.sum(np.log(s2) + (r - mu) ** 2 / s2)))

    # Even and falling weights: a weight that belongs at zero is reached from one of them.
    starts = [(p0, -slope * np.arange(q)) for p0 in (0.3, 0.7) for slope in (0.0, 1.0)]
    x, fx, ok = best_search(obj, [np.concatenate([[float(np.mean(r)), math.log(s0 * (1 - p0)), _logit(p0)], w]) for p0, w in starts])
    mu, omega, a = unpack(x)
    return {"mu": mu, "omega": omega, "alpha": a.tolist(), "loglik": -fx, "status": "ok" if ok else "not_converged"}


def arch_variance(e: np.ndarray, omega: float, alpha, s0: float) -> np.ndarray:
    """Conditional variances of an ARCH model; squared errors before the first are ``s0``."""
    q = len(alpha)
    e2 = np.concatenate([np.full(q, s0), np.asarray(e, dtype=float) ** 2])
    return omega + sum(alpha[i] * e2[q - 1 - i:len(e2) - 1 - i] for i in range(q))


def best_search(objective, starts) -> tuple[np.ndarray, float, bool]:
    """The lowest point that searches from several starts find, polished by a simplex search."""
    x, fx, ok = min((bfgs(objective, np.asarray(start, dtype=float), gtol=1e-5, max_iter=200) for start in starts), key=lambda found: found[1])
    polished, fp = nelder_mead(objective, x, step=0.05, max_iter=1500, restarts=1)
    return (polished, fp, True) if fp < fx else (x, fx, ok)


def garch_t_nll(e, omega, alpha, beta, s0, nu) -> float:
    """Negative log-likelihood of GARCH(1,1) with standardized Student-t errors (nu > 2)."""
    s = garch_variance(e, omega, alpha, beta, s0)
    if not np.all(s > 0) or not np.all(np.isfinite(s)) or nu <= 2:
        return 1e300
    e = np.asarray(e, dtype=float)
    c = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2))
    return -float(np.sum(c - 0.5 * np.log(s) - (nu + 1) / 2 * np.log1p(e * e / (s * (nu - 2)))))


def fit_garch_t(r: np.ndarray) -> dict:
    """GARCH(1,1) with constant mean and standardized Student-t errors; nu = 2 + exp(x)."""
    r = np.asarray(r, dtype=float)
    s0 = float(np.var(r))

    def unpack(x):
        pers = _logistic(x[2])
        alpha = pers * _logistic(x[3])
        return x[0], _exp(x[1]), alpha, pers - alpha, 2.0 + math.exp(min(x[4], 6.0))

    def obj(x):
        mu, omega, alpha, beta, nu = unpack(x)
        return garch_t_nll(r - mu, omega, alpha, beta, s0, nu)

    starts = [[float(np.mean(r)), math.log(max(s0 * (1 - pers), 1e-8)), _logit(pers), _logit(share), math.log(6.0)]
              for pers, share in ((0.95, 0.08), (0.8, 0.2), (0.99, 0.05))]
    x, fx, ok = best_search(obj, starts)
    mu, omega, alpha, beta, nu = unpack(x)
    return {"mu": mu, "omega": omega, "alpha": alpha, "beta": beta, "nu": nu, "loglik": -fx,
            "status": "ok" if ok else "not_converged"}


# --------------------------------------------------------------------------
# Local level model and the Kalman filter
# --------------------------------------------------------------------------

def local_level_nll(y: np.ndarray, s2_eps: float, s2_eta: float) -> float:
    """Negative log-likelihood with a(2|1) = y(1), P(2|1) = s2_eps + s2_eta (t = 2..T)."""
    a = y[0]
    P = s2_eps + s2_eta
    total = 0.0
    n = 0
    for t in range(1, len(y)):
        F = P + s2_eps
        if F <= 0:
            return 1e300
        v = y[t] - a
        total += math.log(F) + v * v / F
        n += 1
        K = P / F
        a = a + K * v
        P = P * (1 - K) + s2_eta
    return 0.5 * (n * LOG2PI + total)


def fit_local_level(y: np.ndarray) -> dict:
    y = np.asarray(y, dtype=float).tolist()
    v = float(np.var(np.diff(y))) if len(y) > 2 else 1.0
    v = max(v, 1e-8)

    def obj(x):
        return local_level_nll(y, math.exp(x[0]), math.exp(x[1]))

    best = None
    for frac in (0.5, 0.1, 0.9):
        x0 = [math.log(v * frac), math.log(v * (1 - frac) * 0.5 + 1e-8)]
        x, fx = nelder_mead(obj, x0, step=0.5)
        if best is None or fx < best[1]:
            best = (x, fx)
    s2_eps, s2_eta = math.exp(best[0][0]), math.exp(best[0][1])
    return {"s2_eps": s2_eps, "s2_eta": s2_eta, "loglik": -best[1]}


def local_level_filter(y: list, s2_eps: float, s2_eta: float, a0: float, p0: float):
    """Filter with missing values skipped; the first row sets a = a0, P = p0 without an update.

    Returns lists (state, variance, gain, z) aligned with ``y``.
    """
    n = len(y)
    st, var, gain, z = [None] * n, [None] * n, [None] * n, [None] * n
    a, P = a0, p0
    st[0], var[0] = a, P
    for t in range(1, n):
        Pp = P + s2_eta
        yt = y[t]
        if yt is None or (isinstance(yt, float) and math.isnan(yt)):
            P = Pp
        else:
            F = Pp + s2_eps
            K = Pp / F
            v = yt - a
            a = a + K * v
            P = (1 - K) * Pp
            gain[t] = K
            z[t] = v / math.sqrt(F)
        st[t], var[t] = a, P
    return st, var, gain, z


def local_level_smoother(state: list, variance: list, s2_eta: float):
    n = len(state)
    sm, sv = [0.0] * n, [0.0] * n
    sm[-1], sv[-1] = state[-1], variance[-1]
    for t in range(n - 2, -1, -1):
        P = variance[t]
        J = P / (P + s2_eta)
        sm[t] = state[t] + J * (sm[t + 1] - state[t])
        sv[t] = P + J * J * (sv[t + 1] - P - s2_eta)
    return sm, sv


# --------------------------------------------------------------------------
# Hodrick-Prescott trend through its state-space form
# --------------------------------------------------------------------------

def hp_kalman(y: np.ndarray, lamb: float):
    """Filtered and smoothed HP trends.

    The HP trend is the smoothed state of y = tau + e (var 1), with
    tau(t) = 2 tau(t-1) - tau(t-2) + u (var 1/lamb) and a flat prior on the
    first two trend values. The filtered state at t is the last trend value
    of the HP filter applied to y(1..t), so one pass gives every real-time
    end point; the smoother gives the full-sample trend.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    q = 1.0 / lamb
    Tm = np.array([[2.0, -1.0], [1.0, 0.0]])
    filt = np.empty(n)
    a_f = np.empty((n, 2))
    P_f = np.empty((n, 2, 2))
    a_p = np.empty((n, 2))
    P_p = np.empty((n, 2, 2))
    filt[0] = y[0]
    if n == 1:
        return filt, filt.copy()
    # exact posterior of (tau2, tau1) after two observations under a flat prior
    a = np.array([y[1], y[0]])
    P = np.eye(2)
    a_f[1], P_f[1] = a, P
    filt[1] = y[1]
    Q = np.array([[q, 0.0], [0.0, 0.0]])
    for t in range(2, n):
        ap = Tm @ a
        Pp = Tm @ P @ Tm.T + Q
        a_p[t], P_p[t] = ap, Pp
        F = Pp[0, 0] + 1.0
        K = Pp[:, 0] / F
        v = y[t] - ap[0]
        a = ap + K * v
        P = Pp - np.outer(K, Pp[0, :])
        a_f[t], P_f[t] = a, P
        filt[t] = a[0]
    sm = np.empty(n)
    s = a_f[n - 1].copy()
    sm[n - 1] = s[0]
    for t in range(n - 2, 0, -1):
        J = P_f[t] @ Tm.T @ np.linalg.inv(P_p[t + 1])
        s = a_f[t] + J @ (s - a_p[t + 1])
        sm[t] = s[0]
    sm[0] = s[1]
    return filt, sm


def hp_dense(y: np.ndarray, lamb: float) -> np.ndarray:
    """Direct solve of (I + lamb D'D) tau = y, for checking."""
    n = len(y)
    D = np.zeros((n - 2, n))
    for i in range(n - 2):
        D[i, i:i + 3] = [1.0, -2.0, 1.0]
    return np.linalg.solve(np.eye(n) + lamb * D.T @ D, y)
