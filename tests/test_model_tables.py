"""Model tables and forecast scores against short NumPy versions, on series made up for the tests."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from tidemark.functions import kernels as K
from tidemark.operators.volatility import variance_forecasts
from tidemark.plans.system_jobs import common_factor
from tidemark.sources.files import import_extracts


def ar1(n, phi, seed=1):
    y, e = np.zeros(n), np.random.default_rng(seed).normal(0, 1, n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + e[t]
    return y + 5


def test_variance_forecasts_learn_before_the_cutoff_only(spark):
    r = np.random.default_rng(4).normal(0, 1, 560)
    start, cutoff = date(2022, 1, 1), date(2022, 1, 1) + timedelta(days=520)
    rows = [(i, start + timedelta(days=t), float(v)) for i, series in ((1, r), (2, np.zeros(560)), (3, r[:30])) for t, v in enumerate(series)]
    got = variance_forecasts(spark.createDataFrame(rows, "instrument_id long, day date, log_return double"), cutoff).toPandas().sort_values("day")
    assert set(got["instrument_id"]) == {1} and len(got) == 40
    fit = K.fit_garch(r[:520])
    s2 = fit["s0"]
    for t in range(559):
        s2 = fit["omega"] + fit["alpha"] * (r[t] - fit["mu"]) ** 2 + fit["beta"] * s2
    assert got["garch"].iloc[-1] == pytest.approx(s2)
    assert got["rolling"].tolist() == pytest.approx([r[t - 21:t].var(ddof=1) for t in range(520, 560)])


def test_common_factor_covers_months_with_one_indicator():
    x = np.random.default_rng(6).normal(0, 1, 80)
    both = pd.DataFrame({"up": x, "down": -x})
    known = common_factor(both)
    late = both.copy()
    late.loc[79, "down"] = np.nan
    assert len(common_factor(late)) == 80 and common_factor(late).iloc[79] == pytest.approx(known.iloc[79], abs=0.05)
    assert common_factor(both.assign(down=1.0)) is None


def test_import_keeps_the_older_extract(spark, tmp_path):
    for name, lines in (("old", "date,US.CPI\n2020-01-01,1.5\n"), ("new", "date,US.CPI\n2020-01-01,1.75\n2020-02-01,2.5\n")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "cpi.csv").write_text(lines)
    got = import_extracts(spark, [str(tmp_path / "old"), str(tmp_path / "new")]).collect()
    assert sorted((r.code, str(r.date), r.value, r.extract) for r in got) == [("US.CPI", "2020-01-01", 1.5, 1), ("US.CPI", "2020-02-01", 2.5, 2)]
