"""UTC days in any session, interval tags against a plain loop, and a trade feed that goes on after a flush."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import intraday
from tidemark.operators.transforms import tag_intervals
from tidemark.session import work_dir
from tidemark.streaming.realized import DailyRealizedVariance

UTC = dt.timezone.utc
TICKS = "tick_id long, instrument_id long, ts timestamp, price double, size int, venue string, cond string, received_at timestamp"


def ticks(spark, minutes, first=0):
    """Made-up trades so many minutes after 2024-03-01 22:00 UTC."""
    start = dt.datetime(2024, 3, 1, 22, tzinfo=UTC)
    at = [start + dt.timedelta(minutes=m) for m in minutes]
    return spark.createDataFrame([(first + i, 1, t, 100.0 + i % 7, 10, "V", None, t + dt.timedelta(seconds=1)) for i, t in enumerate(at)], TICKS)


@pytest.fixture
def zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_trade_days_are_utc_days(spark, zone):
    trades = ticks(spark, range(0, 240, 3))
    jobs = {"rv": lambda: intraday.realized_variance(intraday.clean_trades(trades)).orderBy("day"),
            "profile": lambda: intraday.volume_profile(trades, open_minute=0, slot_minutes=60, n_slots=24).orderBy("slot")}
    found = {}
    for name in ("UTC", "America/New_York", "Asia/Tokyo"):
        zone(name)
        found[name] = {k: [tuple(r) for r in job().collect()] for k, job in jobs.items()}
    assert found["UTC"] == found["America/New_York"] == found["Asia/Tokyo"]
    assert [r[1] for r in found["UTC"]["rv"]] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_interval_tags_match_a_loop(spark):
    day = lambda n: dt.date(2000, 1, 1) + dt.timedelta(days=n)
    spans = [(5, day(10), day(40)), (3, day(30), day(95)), (9, day(200), None), (8, day(150), day(150)), (7, day(9000), None)]
    rows = [(i, day(i * 3 % 400)) for i in range(300)] + [(300, None)]
    got = tag_intervals(spark.createDataFrame(rows, "k int, ts date"),
                        spark.createDataFrame(spans, "interval_id long, start_date date, end_date date")).collect()
    assert len(got) == len(rows)
    for r in got:
        hits = [i for i, a, b in spans if r.ts and a <= r.ts and (b is None or r.ts <= b)]
        assert r.interval_id == min(hits, default=None) and r.in_recession == bool(hits)


def test_feed_counts_trades_after_a_flush(spark):
    first, rest = ticks(spark, range(0, 60, 3)), ticks(spark, range(60, 119, 3), first=100)
    root = work_dir(spark, "feed-test", fresh=True)
    feed = DailyRealizedVariance(f"{root}/state", f"{root}/out")
    feed.step(first, 0)
    assert feed.flush(spark) == [dt.date(2024, 3, 1)] and feed.flush(spark) == []
    feed.step(rest, 1)
    feed.step(rest, 1)  # a replay changes nothing
    feed.flush(spark)
    want = intraday.realized_variance(intraday.clean_trades(first.union(rest))).select("instrument_id", "day", "n_returns", "rv").collect()
    got = feed.result(spark).select("instrument_id", "day", "n_returns", "rv").collect()
    assert [r[:3] for r in got] == [r[:3] for r in want] and got[0].rv == pytest.approx(want[0].rv)
