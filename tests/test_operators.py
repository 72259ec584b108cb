import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tidemark.operators import transforms
from tidemark.operators import intraday, regression, returns, transforms
from tidemark.plans import market_jobs
from tidemark.sources import panel as src

D = dt.date
TS = dt.datetime


def test_final_values_brute_force(spark):
    rows = [
        (1, D(2000, 1, 1), 1.0, 1, TS(2000, 2, 1)),
        (1, D(2000, 1, 1), 1.5, 2, TS(2000, 3, 1)),
        (1, D(2000, 1, 1), 1.5, 2, TS(2000, 3, 1)),        # exact repeat
        (1, D(2000, 1, 1), 9.0, 3, TS(2000, 3, 1)),        # same time, higher release wins
        (1, D(2000, 2, 1), float("nan"), 1, TS(2001, 1, 1)),  # NaN is not usable
        (1, D(2000, 2, 1), 2.0, 1, TS(2000, 3, 5)),
        (2, D(2000, 1, 1), None, 1, TS(2000, 2, 1)),       # only a null: no final value
    ]
    obs = spark.createDataFrame(rows, "series_id long, ts date, value double, release int, released_at timestamp")
    got = {(r.series_id, r.ts): (r.value, r.release) for r in src.final_values(obs).collect()}
    assert got == {(1, D(2000, 1, 1)): (9.0, 3), (1, D(2000, 2, 1)): (2.0, 1)}


def test_longest_run_prefers_latest(spark):
    rows = [(1, p, float(p)) for p in (1, 2, 3, 5, 6, 7, 9)]
    df = spark.createDataFrame(rows, "series_id long, pidx long, x double")
    got = sorted(r.pidx for r in transforms.longest_run(df, "x").collect())
    assert got == [5, 6, 7]


def test_tag_intervals_no_duplicates(spark):
    iv = spark.createDataFrame([(1, D(2000, 1, 1), D(2000, 6, 30)), (2, D(2000, 3, 1), None)],
                               "interval_id long, start_date date, end_date date")
    df = spark.createDataFrame([(1, D(1999, 12, 1)), (1, D(2000, 4, 1)), (1, D(2010, 1, 1))],
                               "series_id long, ts date")
    got = {r.ts: (r.in_recession, r.interval_id) for r in transforms.tag_intervals(df, iv).collect()}
    assert got == {D(1999, 12, 1): (False, None), D(2000, 4, 1): (True, 1), D(2010, 1, 1): (True, 2)}


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(0)
    rows = []
    for k in (1, 2):
        x1, x2 = rng.normal(size=50), rng.normal(size=50)
        y = 1.0 + 2.0 * x1 - 0.5 * x2 + rng.normal(size=50)
        rows += [(k, float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)]
    df = spark.createDataFrame(rows, "key long, y double, x1 double, x2 double")
    m = {r.key: r for r in regression.ols(df, ["key"], "y", ["x1", "x2"]).collect()}
    for k in (1, 2):
        sub = [r for r in rows if r[0] == k]
        X = np.column_stack([np.ones(50), [r[2] for r in sub], [r[3] for r in sub]])
        y = np.array([r[1] for r in sub])
        b, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
        assert np.allclose(m[k].coef, b, atol=1e-9)
        assert abs(m[k].rss - rss[0]) < 1e-8
        se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * rss[0] / 47)
        assert np.allclose(m[k].se, se, atol=1e-9)


def test_ols_singular_design_reports_status(spark):
    df = spark.createDataFrame([(1, float(i), 1.0, 2.0) for i in range(10)],
                               "key long, y double, x1 double, x2 double")
    assert regression.ols(df, ["key"], "y", ["x1", "x2"]).first().status == "singular"


def test_daily_returns_drop_copies_and_bad_close(spark):
    rows = [(0, D(2024, 1, 2), 100.0), (0, D(2024, 1, 2), 100.0), (0, D(2024, 1, 3), None),
            (0, D(2024, 1, 4), 0.0), (0, D(2024, 1, 5), 110.0)]
    bars = spark.createDataFrame(rows, "instrument_id long, day date, close double")
    got = sorted(returns.daily_returns(bars).collect(), key=lambda r: r.day)
    assert len(got) == 2 and got[0].log_return is None
    assert abs(got[1].log_return - 100 * math.log(1.1)) < 1e-12 and got[1].gap_days == 3


def test_daily_median_is_lower_middle(spark):
    rows = [(0, D(2024, 1, 2), p) for p in (4.0, 1.0, 3.0, 2.0)] + [(0, D(2024, 1, 3), p) for p in (5.0, 7.0, 6.0)]
    df = spark.createDataFrame(rows, "instrument_id long, day date, price double")
    got = {r.day: r.median for r in intraday.daily_medians(df).collect()}
    assert got == {D(2024, 1, 2): 2.0, D(2024, 1, 3): 6.0}


def test_clean_trades_quarantine_reasons(spark):
    # made-up trades: one repeat, one cancelled, one without price, one tenfold print
    t0 = TS(2024, 1, 2, 15, 0)
    rows = [(1, 0, t0, 100.0, 10, "A", None, t0), (1, 0, t0, 100.0, 10, "A", None, t0),
            (2, 0, t0, 101.0, 5, "A", "X", t0), (3, 0, t0, None, 5, "A", None, t0),
            (4, 0, t0, 1000.0, 5, "A", None, t0), (5, 0, t0, 99.0, 5, "A", "T", t0)]
    ticks = spark.createDataFrame(rows, "tick_id long, instrument_id long, ts timestamp, price double, size int, "
                                        "venue string, cond string, received_at timestamp")
    reasons = sorted(((r.tick_id, r.reason) for r in intraday.classify_ticks(ticks).collect()),
                     key=lambda t: (t[0], t[1] or ""))
    assert reasons == [(1, None), (1, "repeat"), (2, "cancelled"), (3, "no_price"), (4, "bad_print"), (5, None)]
    assert sorted(r.tick_id for r in intraday.clean_trades(ticks).collect()) == [1, 5]


def test_clean_ticks_classifies_each_trade_once(spark, tmp_path, monkeypatch):
    # made-up trades: two rows without a key, one without instrument, one without size and venue, a repeat, a tenfold print
    t0 = TS(2024, 1, 2, 15, 0)
    rows = [(1, 0, t0, 100.0, 10, "A", None, t0), (1, 0, t0, 100.0, 10, "A", None, t0), (2, 0, t0, 1000.0, 5, "A", None, t0),
            (3, 0, t0, 99.0, None, None, "T", t0), (4, None, t0, 98.0, 5, "A", None, t0), (None, 0, t0, 97.0, 5, "A", None, t0),
            (None, 0, t0, 97.0, 5, "A", None, t0), (5, 0, t0, float("nan"), 5, "A", "X", t0)]
    schema = "tick_id long, instrument_id long, ts timestamp, price double, size int, venue string, cond string, received_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "ticks.parquet"))
    classify, classified = intraday.classify_ticks, spark.sparkContext.accumulator(0)

    def counted(ticks):
        def count(batches):
            for batch in batches:
                classified.add(batch.num_rows)
                yield batch
        tagged = classify(ticks)
        return tagged.mapInArrow(count, tagged.schema)

    monkeypatch.setattr(intraday, "classify_ticks", counted)
    clean = market_jobs.clean_ticks(spark, str(tmp_path), str(tmp_path / "out"))
    assert classified.value == len(rows)
    assert sorted((r.tick_id or 0, r.instrument_id, r.price, r.size, r.venue, r.cond) for r in clean.collect()) == [
        (0, 0, 97.0, 5, "A", None), (1, 0, 100.0, 10, "A", None), (3, 0, 99.0, None, None, "T"), (4, None, 98.0, 5, "A", None)]
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert sorted((r.tick_id or 0, r.reason) for r in rejected.collect()) == [(0, "repeat"), (1, "repeat"), (2, "bad_print"), (5, "cancelled")]


def test_bars_open_close_ties(spark):
    t0 = TS(2024, 1, 2, 15, 1)
    rows = [(2, 0, t0, 10.0, 1), (1, 0, t0, 11.0, 2), (3, 0, TS(2024, 1, 2, 15, 4), 12.0, 3)]
    df = spark.createDataFrame(rows, "tick_id long, instrument_id long, ts timestamp, price double, size int")
    b = intraday.trade_bars(df).first()
    assert (b.open, b.close, b.high, b.low, b.volume, b.n_trades) == (11.0, 12.0, 12.0, 10.0, 6, 3)
    assert b.bar_start == TS(2024, 1, 2, 15, 0)


def test_asof_lookup_matches_brute_force(spark):
    vals = [(1, D(2020, 1, 1), 1.0), (1, D(2020, 1, 5), None), (1, D(2020, 1, 7), 3.0), (2, D(2020, 1, 2), 9.0)]
    probes = [(1, D(2019, 12, 31)), (1, D(2020, 1, 1)), (1, D(2020, 1, 6)), (1, D(2020, 1, 9)), (2, D(2020, 1, 3)),
              (3, D(2020, 1, 3))]
    v = spark.createDataFrame(vals, "series_id long, ts date, value double")
    p = spark.createDataFrame(probes, "series_id long, ts date")
    got = {(r.series_id, r.ts): (r.value, r.value_ts) for r in transforms.asof_lookup(v, p).collect()}
    want = {}
    for k, t in probes:
        prior = [(vt, vv) for kk, vt, vv in vals if kk == k and vt <= t and vv is not None]
        want[(k, t)] = (max(prior)[1], max(prior)[0]) if prior else (None, None)
    assert got == want


def test_panel_helpers(spark):
    rows = [(1, p, D(2020, 1 + p, 1), float(p), "M") for p in range(6)]
    df = spark.createDataFrame(rows, "series_id long, pidx long, ts date, value double, frequency string")
    assert transforms.slice_dates(df, "2020-02-01", "2020-04-01").count() == 3
    assert sorted(r.pidx for r in transforms.trim(df, skip=2, last=3).collect()) == [3, 4, 5]
    lev = df.select("pidx", transforms.integrate("value", 10.0, name="lvl")).orderBy("pidx").collect()
    assert [r.lvl for r in lev] == [10.0, 11.0, 13.0, 16.0, 20.0, 25.0]
    fut = transforms.future_periods(df, 2).orderBy("step").collect()
    assert [r.ts for r in fut] == [D(2020, 7, 1), D(2020, 8, 1)] and fut[0].label == "2020Q3"
    dm = {r.pidx: (r.step, r.pulse, r.slope) for r in transforms.add_dummies(df, "2020-03-01").collect()}
    assert dm[1] == (0.0, 0.0, 0.0) and dm[2] == (1.0, 1.0, 1.0) and dm[5] == (1.0, 0.0, 4.0)
    other = spark.createDataFrame([(D(2020, 2, 1),), (D(2021, 1, 1),)], "ts date")
    assert [r.ts for r in transforms.common_dates(df, other).collect()] == [D(2020, 2, 1)]
    pv = spark.createDataFrame([(0.004,), (0.03,), (0.07,), (0.5,)], "p_value double")
    stars, rej = transforms.significance()
    assert [(r.stars, r.reject) for r in pv.select(stars, rej).collect()] == \
        [("***", True), ("**", True), ("*", False), ("", False)]


def test_longest_run_takes_one_sort_and_the_latest_of_equal_runs(spark):
    rows = [(1, i, 1.0) for i in (1, 2, 3, 5, 6, 7, 9)] + [(2, i, 1.0 if i != 3 else None) for i in range(1, 7)] + [(3, 1, -1.0), (3, 2, 1.0)]
    df = spark.createDataFrame(rows, "series_id long, pidx long, value double")
    run = transforms.longest_run(transforms.all_positive(df), "value")
    got = [tuple(r) for r in run.select("series_id", "pidx", "pos", "run_len").orderBy("series_id", "pidx").collect()]
    assert got == [(1, 5, 1, 3), (1, 6, 2, 3), (1, 7, 3, 3), (2, 4, 1, 3), (2, 5, 2, 3), (2, 6, 3, 3)]
    assert run._jdf.queryExecution().sparkPlan().toString().count("Window") > 1
    assert run._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
