"""Jobs on growth rates and regimes against plain NumPy and pandas versions."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import  macro_jobs, system_jobs


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def least_squares(y, *columns):
    X = np.column_stack(columns)
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    return float(((y - X @ b) ** 2).sum()), b


def test_system_granger_equals_separate_regressions(spark, root):
    got = system_jobs.system_granger_tests(spark, root).toPandas().set_index(["region_code", "cause", "effect"])
    assert len(got) and (got["f"] >= 0).all()
    for region, rows in system_jobs.macro_system(spark, root).toPandas().groupby("region_code"):
        V = rows.sort_values("qidx")[system_jobs.VARS].to_numpy(float)
        lags = {name: [V[1:-1, i], V[:-2, i]] for i, name in enumerate(system_jobs.VARS)}
        for i, effect in enumerate(system_jobs.VARS):
            y, one, T = V[2:, i], np.ones(len(V) - 2), len(V) - 2
            full, _ = least_squares(y, one, *itertools.chain(*lags.values()))
            for cause in lags.keys() - {effect}:
                less, _ = least_squares(y, one, *itertools.chain(*(c for name, c in lags.items() if name != cause)))
                row = got.loc[(region, cause, effect)]
                assert row["nobs"] == T and np.isclose(row["f"], (less - full) / 2 / (full / (T - 7)), rtol=1e-5)
                assert row["reject"] == (row["p_value"] < 0.05)


def test_block_tests_without_a_unique_fit():
    X = np.random.default_rng(1).normal(size=(30, 4))
    X[:, 3] = X[:, 2]
    D = X - X.mean(axis=0)
    found = system_jobs.block_tests(D.T @ D, X.mean(axis=0), 30, {"a": [2], "b": [3]})
    assert found == {("a", "b"): None, ("b", "a"): None}


def best_segments(y, m, h):
    """Every admissible set of breaks in turn."""
    cost = lambda cuts: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise([0, *cuts, len(y)]))
    fits = [c for c in itertools.combinations(range(h, len(y) - h + 1), m) if all(b - a >= h for a, b in itertools.pairwise([0, *c, len(y)]))]
    return min(((cost(c), c) for c in fits), key=lambda found: (round(found[0], 9), found[1]))


def css(x, const, phi, theta):
    e, total = 0.0, 0.0
    for before, now in itertools.pairwise(x):
        e = now - const - phi * before - theta * e
        total += e * e
    return total


def test_multiplicative_factors_of_each_run(spark):
    rng = np.random.default_rng(7)
    rows = [(1, i, float(v), 4) for i, v in enumerate(np.exp(rng.normal(size=40) * 0.1 + np.arange(40) * 0.01)) if i not in (17, 22)]
    got = macro_jobs.multiplicative_factors(spark.createDataFrame(rows, "series_id long, pidx int, value double, m int")).toPandas().set_index("pidx")
    for run in (range(17), range(23, 40)):
        v = np.array([r[2] for r in rows if r[1] in run])
        n = len(v)
        average = {t: (v[t - 2] / 2 + v[t - 1] + v[t] + v[t + 1] + v[t + 2] / 2) / 4 for t in range(2, n - 2)}
        ends = [np.polyfit(range(*span), [average[t] for t in range(*span)], 1) for span in ((2, 6), (n - 6, n - 2))]
        trend = np.array([average.get(t, np.polyval(ends[t > n // 2], t)) for t in range(n)])
        means = [np.mean([v[t] / trend[t] for t in range(n) if (t + run[0]) % 4 == q]) for q in range(4)]
        seasonal = np.array([means[(t + run[0]) % 4] for t in range(n)]) / np.mean(means)
        part = got.loc[list(run)]
        assert np.allclose(part["trend"], trend) and np.allclose(part["seasonal"], seasonal)
        assert np.allclose(part["irregular"], v / seasonal / trend)
    assert got.loc[18:21, ["trend", "seasonal", "adjusted", "irregular"]].isna().all(axis=None)
