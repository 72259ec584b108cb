import math

import numpy as np

from tidemark.functions import kernels as K
from tidemark.plans.macro_jobs import hamilton_filter, ses_sse
from tidemark.plans.system_jobs import _ma_matrices


def test_garch_worked_example():
    v = K.garch_variance([3.0, 0.5, 0.3, 0.0], 0.02, 0.08, 0.9, 1.0)
    assert np.allclose(v, [1.0, 1.64, 1.516, 1.3916])


def test_gjr_worked_example():
    pos = K.garch_variance([2.0, 0.0], 0.02, 0.04, 0.88, 1.0, gamma=0.1)[1]
    neg = K.garch_variance([-2.0, 0.0], 0.02, 0.04, 0.88, 1.0, gamma=0.1)[1]
    assert abs(pos - 1.06) < 1e-12 and abs(neg - 1.46) < 1e-12


def test_linear_recurrence_matches_loop():
    rng = np.random.default_rng(3)
    u = rng.random(5000)
    for beta in (0.0001, 0.5, 0.97, 0.999):
        x = K.linear_recurrence(u, beta, 2.0)
        s, ref = 2.0, [2.0]
        for ui in u:
            s = beta * s + ui
            ref.append(s)
        assert np.allclose(x, ref, rtol=1e-12)


def test_garch_recovers_parameters():
    rng = np.random.default_rng(11)
    n, om, al, be = 4000, 0.05, 0.1, 0.85
    r, s = np.empty(n), 1.0
    for t in range(n):
        r[t] = math.sqrt(s) * rng.normal()
        s = om + al * r[t] ** 2 + be * s
    fit = K.fit_garch(r)
    assert abs(fit["alpha"] - al) < 0.04 and abs(fit["beta"] - be) < 0.06
    truth = -K.garch_nll(r - fit["mu"], om, al, be, fit["s0"])
    assert fit["loglik"] >= truth - 1e-6


def test_hp_state_space_equals_direct_solve():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=120)) + 0.1 * np.arange(120)
    filt, smooth = K.hp_kalman(y, 1600.0)
    assert np.allclose(smooth, K.hp_dense(y, 1600.0), atol=1e-6)
    # the filtered value at t is the end point of the filter on y[:t+1]
    for t in (10, 50, 119):
        assert abs(filt[t] - K.hp_dense(y[:t + 1], 1600.0)[-1]) < 1e-6


def test_local_level_worked_example():
    st, var, gain, _ = K.local_level_filter([7.5, 11.4], 4.0, 0.5, 7.5, 1.44)
    assert abs(gain[1] - 0.326599) < 1e-6
    assert abs(st[1] - 8.773737) < 1e-6
    assert abs(var[1] - 1.306397) < 1e-6
    sm, sv = K.local_level_smoother(st, var, 0.5)
    assert all(a <= b + 1e-12 for a, b in zip(sv, var))


def test_steady_state_gain():
    q = 0.072
    assert abs((-q + math.sqrt(q * q + 4 * q)) / 2 - 0.234732) < 1e-6


def test_hamilton_filter_worked_example():
    _, filt = hamilton_filter([4.2, -3.8])
    assert abs(filt[0] - 0.996743) < 1e-6 and abs(filt[1] - 0.039192) < 1e-6


def test_var_impulse_worked_example():
    A = [np.array([[0.6, 0.2], [0.1, 0.5]])]
    P = np.array([[1.0, 0.0], [0.3, 0.8]])
    theta = [ph @ P for ph in _ma_matrices(A, 2)]
    assert np.allclose(theta[0][:, 0], [1.0, 0.3])
    assert np.allclose(theta[1][:, 0], [0.66, 0.25])
    assert np.allclose(theta[2][:, 0], [0.446, 0.191])


def test_ses_sse_brute_force():
    rng = np.random.default_rng(1)
    x = rng.normal(size=60)
    for a in (0.0, 0.3, 1.0):
        level, sse = x[0], 0.0
        for t in range(1, len(x)):
            sse += (x[t] - level) ** 2
            level += a * (x[t] - level)
        assert abs(ses_sse(x, np.array([a]))[0] - sse) < 1e-9
