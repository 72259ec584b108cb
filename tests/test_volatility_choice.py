"""Volatility models fitted side by side, on simulated returns with known parameters."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tidemark.functions import kernels as K
from tidemark.operators.volatility import fit_models, ljung_box


@pytest.fixture(scope="module")
def returns():
    """An ARCH(5) instrument whose third weight is zero, and one whose price never moves."""
    rng, r = np.random.default_rng(21), np.zeros(3000)
    for t in range(5, 3000):
        r[t] = math.sqrt(0.3 + np.dot([0.3, 0.15, 0.0, 0.2, 0.1], r[t - 5:t][::-1] ** 2)) * rng.normal()
    return r


def test_arch_weights_are_recovered(returns):
    fit = K.fit_arch(returns, 5)
    assert np.allclose(fit["alpha"], [0.3, 0.15, 0.0, 0.2, 0.1], atol=0.07) and abs(fit["omega"] - 0.3) < 0.06
    e2 = np.concatenate([np.full(5, returns.var()), (returns - fit["mu"]) ** 2])
    variance = np.array([fit["omega"] + np.dot(fit["alpha"], e2[t:t + 5][::-1]) for t in range(3000)])
    assert np.allclose(K.arch_variance(returns - fit["mu"], fit["omega"], fit["alpha"], returns.var()), variance)
    assert np.isclose(fit["loglik"], -0.5 * np.sum(np.log(2 * np.pi * variance) + e2[5:] / variance))


def test_every_model_has_a_row_and_flat_prices_fail(spark, returns):
    rows = [(i, date(2000, 1, 1) + timedelta(t), float(v)) for i, path in ((1, returns), (2, 0 * returns)) for t, v in enumerate(path)]
    got = fit_models(spark.createDataFrame(rows, "instrument_id long, day date, log_return double"), ("garch", "arch_5", "garch_t")).toPandas()
    assert len(got) == 6 and (got["n"] == 3000).all()
    assert got[got["instrument_id"] == 2]["loglik"].isna().all()
    fits = got[got["instrument_id"] == 1].set_index("model")
    assert [len(fits.loc[m, "params"]) for m in ("garch", "arch_5", "garch_t")] == [4, 7, 5]
    assert fits["aic"].idxmin() == "arch_5" and fits.loc["arch_5", "lb_sq"] < 18.3 < ljung_box(returns ** 2)
    # Student t errors hold normal ones as a limit.
    assert fits.loc["garch_t", "loglik"] > fits.loc["garch", "loglik"] - 0.5
