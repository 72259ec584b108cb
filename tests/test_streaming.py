import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.functions.kernels import local_level_filter
from tidemark.operators import intraday
from tidemark.plans import macro_jobs, market_jobs, stream_jobs
from tidemark.plans.common import growth_run, panel
from tidemark.sources.tables import SCHEMAS, read_table
from tidemark.streaming.changelog import current_view, read_changelog, run_to_changelog
from tidemark.streaming.keyed import _PagedFilter
from tidemark.streaming.realized import DailyRealizedVariance
from tidemark.streaming.sources import stream_path

D = dt.date
TS = dt.datetime


def _sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def walk(step, size, values):
    """The settled rows of a filter over periods 0, 1, ...; later rows replace earlier ones."""
    carry, rows = (float("nan"),) * size, {}
    for period, value in enumerate(values):
        if value is not None:
            carry, settled = step(carry, period, value)
            rows.update((r[0], r[1:]) for r in settled)
    return rows


def test_garch_recursion_example():
    closes = np.exp(np.cumsum([0.0, 3.0, 0.5, 0.3, 0.0]) / 100)
    assert np.allclose([v for _, v in walk(stream_jobs.garch_step(), 3, closes).values()], [1.0, 1.64, 1.5160, 1.3916])


def test_ses_updates_example():
    # from a zero level each update equals alpha times the error
    for error in (-4.0, -2.0, -1.0, 0.0, 1.0, 2.0, 4.0):
        path = walk(stream_jobs.ses_step(0.3, 100.0), 4, np.exp(np.array([0.0, 0.0, error]) / 100))
        assert np.isclose(path[2][1], 0.3 * error)
    path = walk(stream_jobs.ses_step(0.3, 100.0), 4, np.exp(np.cumsum([0.0, 2.0, 4.0, 1.0]) / 100))
    assert np.allclose([path[i][1] for i in (1, 2, 3)], [2.0, 2.6, 2.12])


def test_longest_run_prefers_latest(spark):
    values = [1.0, 1.1, 1.2, None, 1.3, 1.4, 1.5, None, 2.0]
    rows = [(series, p, x, level, None if run != run else float(run), positive) for series, path in ((1, values), (2, [1.0, 2.0, -1.0]))
            for p, (x, level, run, positive) in walk(stream_jobs.ses_step(), 4, path).items()]
    table = spark.createDataFrame(rows, "series_id long, period int, x double, level double, run double, positive boolean")
    assert sorted((r.series_id, r.period) for r in stream_jobs.on_longest_run(table).collect()) == [(1, 5), (1, 6)]


def _rows(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def test_kalman_stream_equals_batch(spark, data_dir):
    got = _rows(stream_jobs.stream_kalman_level(spark, _sf(data_dir)), ["series_id", "ts"])
    want = _rows(macro_jobs.kalman_level_filter(spark, _sf(data_dir)).select("series_id", "ts", "state", "variance"),
                 ["series_id", "ts"])
    assert len(got) == len(want) > 0
    assert (got[["series_id", "ts"]].values == want[["series_id", "ts"]].values).all()
    assert np.allclose(got["state"], want["state"]) and np.allclose(got["variance"], want["variance"])


def test_regime_stream_equals_batch(spark, data_dir):
    got = _rows(stream_jobs.stream_regime_probability(spark, _sf(data_dir)), ["series_id", "ts"])
    want = _rows(macro_jobs.regime_filter(spark, _sf(data_dir)).select("series_id", "ts", "filtered_p0"),
                 ["series_id", "ts"])
    assert len(got) == len(want) > 0
    assert np.allclose(got["filtered_p0"], want["filtered_p0"])


def test_garch_stream_resumes_over_out_of_order_files(spark, data_dir):
    """Bars split into shuffled files, streamed in two runs on one checkpoint, equal the batch recursion."""
    bars = read_table(spark, _sf(data_dir), "daily_bars").toPandas()
    parts = np.array_split(bars.sample(frac=1.0, random_state=3), 6)
    run = tempfile.mkdtemp(prefix="garch-stream-")
    land = f"{run}/landing"
    os.makedirs(land)
    for i, p in enumerate(parts[:3]):
        spark.createDataFrame(p, read_table(spark, _sf(data_dir), "daily_bars").schema) \
            .write.parquet(f"{land}/part{i}")
    log, ck = f"{run}/log", f"{run}/ck"

    def go():
        src = stream_path(spark, f"{land}/*", "daily_bars", max_files_per_trigger=1)
        run_to_changelog(stream_jobs.garch_variance_stream(src), log, ck)

    go()
    for i, p in enumerate(parts[3:], start=3):
        spark.createDataFrame(p, read_table(spark, _sf(data_dir), "daily_bars").schema) \
            .write.parquet(f"{land}/part{i}")
    go()
    got = _rows(current_view(read_changelog(spark, log), ["instrument_id", "period"]), ["instrument_id", "period"])
    rets = _rows(market_jobs.daily_returns(spark, _sf(data_dir)).filter(F.col("log_return").isNotNull()),
                 ["instrument_id", "day"])
    assert len(got) == len(rets)
    assert np.allclose(got["log_return"], rets["log_return"])
    for iid, g in got.groupby("instrument_id"):
        want = [1.0]
        for r in g["log_return"].to_numpy()[:-1]:
            want.append(0.02 + 0.08 * r ** 2 + 0.9 * want[-1])
        assert np.allclose(g["var"].to_numpy(), want)


def test_revision_restarts_the_filter_at_its_month(spark):
    """Made-up releases: eight years, then a revised month, a late first value of a gap, and an outdated release."""
    rng = np.random.default_rng(2)
    months = [D(2010 + m // 12, m % 12 + 1, 1) for m in range(96)]
    gap = months[70]
    first = [(1, ts, float(v), 1, TS(2020, 1, 1), None) for ts, v in zip(months, 100 + rng.normal(size=96).cumsum()) if ts != gap]
    run = tempfile.mkdtemp(prefix="revision-stream-")
    series = spark.createDataFrame([(1, "core_prices")], "series_id long, concept string")

    def stream(rows):
        spark.createDataFrame(rows, SCHEMAS["observations"]).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        releases = stream_jobs.releases_of(series, stream_path(spark, f"{run}/landing", "observations"), stream_jobs.MONTH, "concept = 'core_prices'")
        run_to_changelog(stream_jobs.kalman_level_stream(releases), f"{run}/log", f"{run}/checkpoint")
        log = read_changelog(spark, f"{run}/log").toPandas()
        return log[log["batch_id"] == log["batch_id"].max()] if len(log) else log

    def batch(rows):
        final = {}
        for _, ts, value, release, at, _ in sorted(rows, key=lambda r: (r[4], r[3])):
            final[(ts.year - 1970) * 12 + ts.month - 1] = value
        y = {p: 1200 * np.log(v / final[p - 1]) for p, v in final.items() if p - 1 in final}
        grid = range(min(y), max(y) + 1)
        state, variance, _, _ = local_level_filter([y.get(p) for p in grid], 4.0, 0.5, y[min(y)], 1.44)
        return {p: (s, v) for p, s, v in zip(grid, state, variance)}

    def live():
        rows = current_view(read_changelog(spark, f"{run}/log"), ["series_id", "period"]).where("state is not null").collect()
        return {r.period: (r.state, r.variance) for r in rows}

    def same(rows):
        got, want = live(), batch(rows)
        return got.keys() == want.keys() and all(np.allclose(got[p], want[p]) for p in want)

    assert len(stream(first)) == 95 + 1 and same(first)
    late = [(1, months[50], 90.0, 2, TS(2020, 2, 1), None)]
    changed = stream(late)
    assert changed["period"].min() == 480 + 50 and len(changed) == 96 - 50 and same(first + late)
    filled = [(1, gap, 101.0, 1, TS(2020, 3, 1), None)]
    assert stream(filled)["period"].min() == 480 + 70 and same(first + late + filled)
    outdated = [(1, months[10], 500.0, 1, TS(2019, 1, 1), None)]
    stream(outdated)
    assert read_changelog(spark, f"{run}/log").count() == 96 + 46 + 26 and same(first + late + filled + outdated)


def test_realized_variance_stream_days_and_late_rows(spark):
    # made-up trades over two days, arriving in two files
    schema = SCHEMAS["ticks"]
    day1, day2 = TS(2024, 1, 2, 15, 0), TS(2024, 1, 3, 15, 0)
    sec = dt.timedelta(seconds=1)
    rows1 = [(i, 1, day1 + i * 7 * 60 * sec, 100.0 + i, 10, "A", None, day1 + i * 7 * 60 * sec + sec)
             for i in range(8)]
    rows1.append((100, 1, day1, 500.0, 10, "A", None, day1 + 2 * 3600 * sec))  # received two hours late
    rows1.append((3, 1, day1 + 21 * 60 * sec, 103.0, 10, "A", None, day1 + 21 * 60 * sec + 2 * sec))  # copy
    rows2 = [(200 + i, 1, day2 + i * 6 * 60 * sec, 50.0 + i, 5, "B", None, day2 + i * 6 * 60 * sec + sec)
             for i in range(5)]
    run = tempfile.mkdtemp(prefix="rv-stream-")
    land = f"{run}/landing"
    spark.createDataFrame(rows1, schema).coalesce(1).write.parquet(f"{land}/a")
    job = DailyRealizedVariance(f"{run}/state", f"{run}/out")
    src = lambda: stream_path(spark, f"{land}/*", "ticks", max_files_per_trigger=1)
    job.run(src(), f"{run}/ck")
    assert job.result(spark).count() == 0          # day 1 is not complete yet
    spark.createDataFrame(rows2, schema).coalesce(1).write.parquet(f"{land}/b")
    job.run(src(), f"{run}/ck")
    assert [r.day for r in job.result(spark).collect()] == [D(2024, 1, 2)]   # day 2 opened a day later
    job.flush(spark)
    got = {r.day: r for r in job.result(spark).collect()}
    kept = spark.createDataFrame(rows1 + rows2, schema).filter(
        F.unix_micros("received_at") - F.unix_micros("ts") <= 3600 * 1_000_000)
    want = {r.day: r for r in intraday.realized_variance(intraday.clean_trades(kept)).collect()}
    assert set(got) == set(want)
    for d in want:
        assert got[d].n_returns == want[d].n_returns and abs(got[d].rv - want[d].rv) < 1e-12
    # day 1: eight trades seven minutes apart fall in eight different five-minute bars
    assert got[D(2024, 1, 2)].n_returns == 7


def test_ses_stream_matches_batch_growth_and_recursion(spark, data_dir):
    root = _sf(data_dir)
    got = _rows(stream_jobs.stream_ses_level(spark, root), ["series_id", "ts"])
    # the batch panel pipeline (independent of the stream's pandas reductions) gives the growth run
    x = _rows(growth_run(panel(spark, root, frequencies=["M"]), 1200.0).select("series_id", "ts", "x"),
              ["series_id", "ts"])
    assert len(got) == len(x) > 0
    assert (got[["series_id", "ts"]].values == x[["series_id", "ts"]].values).all()
    assert np.allclose(got["x"].to_numpy(), x["x"].to_numpy())
    for sid, g in x.groupby("series_id"):
        level = []
        for v in g["x"]:
            level.append(v if not level else level[-1] + 0.3 * (v - level[-1]))
        assert np.allclose(got.loc[got["series_id"] == sid, "level"].to_numpy(), level)


class _CountedState:
    """Map and value state in memory, with the number of reads."""

    def __init__(self):
        self.held, self.reads = {}, 0

    def getMapState(self, name, keys, values):
        return self

    def getValueState(self, name, schema):
        return SimpleNamespace(exists=lambda: "span" in self.held, get=lambda: self.held["span"], update=lambda span: self.held.update(span=span))

    def containsKey(self, key):
        self.reads += 1
        return key in self.held

    def getValue(self, key):
        self.reads += 1
        return self.held[key]

    def updateValue(self, key, value):
        self.held[key] = value


def test_filter_reads_each_stored_page_once():
    # made-up months from before 1970 on, with two years missing, a repeated row and a month whose release number is null
    months = [m for m in range(-30, 60) if not 6 <= m < 30]
    rows = pd.DataFrame({"period": months, "released_at": 1, "release": 1.0, "value": [100.0 + (7 * m) % 11 for m in months]})
    rows.loc[3, "release"] = None
    rows = pd.concat([rows, rows[5:6]], ignore_index=True)

    def run(*parts):
        state, current = _CountedState(), {}
        levels = _PagedFilter("series_id", ["period", "x", "level", "run", "positive"], stream_jobs.ses_step(), (float("nan"),) * 4, 12)
        levels.init(state)
        reads = []
        for part in parts:
            before = state.reads
            for out in levels.handleInputRows((1,), iter([part]), None):
                current.update({r.period: repr(tuple(r)) for r in out.itertuples(index=False)})
            reads.append(state.reads - before)
        return current, reads

    whole, reads = run(rows)
    assert len(whole) == len(months) and reads == [0]
    assert run(rows[::2], rows[1::2])[0] == whole
    # The same value released again: its page is read once (is it there, what does it hold) and nothing is computed.
    again, reads = run(rows, rows[-1:].assign(released_at=2))
    assert again == whole and reads == [0, 2]
