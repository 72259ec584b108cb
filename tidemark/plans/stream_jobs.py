"""Streaming jobs: live filters and daily measures kept current as data arrives.

Each job reads its table as a stream, keeps state in Spark's checkpointed
state store (or in staged tables for the trade feed), and writes a
changelog whose current view equals the batch computation over everything
read so far. The job functions here run the stream over the whole table
(``availableNow``) and return the current view; the stream builders take a
streaming DataFrame, so the same code serves a live landing folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import table_store
from tidemark.sources.tables import read_table
from tidemark.streaming.changelog import current_view, read_changelog, run_to_changelog
from tidemark.streaming.keyed import Step, filter_stream
from tidemark.streaming.realized import DailyRealizedVariance
from tidemark.streaming.sources import stream_table

MONTH = "(year(ts) - 1970) * 12 + month(ts) - 1"
NONE = float("nan")


# --------------------------------------------------------------------------
# Filters: one step per period, with what it needs from the period before
# --------------------------------------------------------------------------

def growth(before: tuple[float, float], period: int, value: float, scale: float) -> float:
    """``scale * dln v`` if the period before has a value and both are positive, else NaN."""
    last, previous = before
    return scale * (math.log(value) - math.log(previous)) if last == period - 1 and value > 0 and previous > 0 else NONE


def ses_step(alpha: float = 0.3, scale: float = 1200.0) -> Step:
    """Smoothed growth over each run of adjacent periods; every period settles its own row."""
    def step(carry, period, value):
        last, previous, level, run = carry
        x = growth((last, previous), period, value, scale)
        if math.isnan(x):
            level, run = NONE, NONE
        elif math.isnan(run):
            level, run = x, period
        else:
            level += alpha * (x - level)
        return (period, value, level, run), [(period, x, level, run, value > 0)]
    return step


def regime_step(mu0: float = 3.0, mu1: float = -2.0, var: float = 4.0, p00: float = 0.9, p11: float = 0.7, scale: float = 400.0) -> Step:
    """Probability of the high-growth regime, started from its long-run share in every run of adjacent periods."""
    def step(carry, period, value):
        last, previous, p0, run = carry
        y = growth((last, previous), period, value, scale)
        if math.isnan(y):
            p0, run = NONE, NONE
        else:
            ahead = (1 - p11) / (2 - p00 - p11) if math.isnan(run) else p00 * p0 + (1 - p11) * (1 - p0)
            high, low = ahead * math.exp(-(y - mu0) ** 2 / (2 * var)), (1 - ahead) * math.exp(-(y - mu1) ** 2 / (2 * var))
            p0, run = high / (high + low), period if math.isnan(run) else run
        return (period, value, p0, run), [(period, y, p0, run, value > 0)]
    return step


def kalman_step(s2_eps: float = 4.0, s2_eta: float = 0.5, p0: float = 1.44, scale: float = 1200.0) -> Step:
    """Local-level state from the first growth value on; a gap is settled once a later growth value ends it."""
    def step(carry, period, value):
        last, previous, done, state, variance = carry
        y = growth((last, previous), period, value, scale)
        if math.isnan(y):
            # Rows that an earlier value may have settled are void until a later one settles them again.
            since = period if math.isnan(done) else int(done) + 1
            return (period, value, done, state, variance), [(p, NONE, NONE) for p in range(since, period + 1)]
        if math.isnan(done):
            return (period, value, period, y, p0), [(period, y, p0)]
        settled = []
        for gap in range(int(done) + 1, period):
            variance += s2_eta
            settled.append((gap, state, variance))
        ahead = variance + s2_eta
        gain = ahead / (ahead + s2_eps)
        state, variance = state + gain * (y - state), (1 - gain) * ahead
        return (period, value, period, state, variance), [*settled, (period, state, variance)]
    return step


def garch_step(omega: float = 0.02, alpha: float = 0.08, beta: float = 0.9, v0: float = 1.0) -> Step:
    """Return in percent and the variance that applied to it; the first day settles no row."""
    def step(carry, day, close):
        previous, last_return, variance = carry
        if math.isnan(previous):
            return (close, NONE, v0), []
        r = 100.0 * (math.log(close) - math.log(previous))
        variance = v0 if math.isnan(last_return) else omega + alpha * last_return ** 2 + beta * variance
        return (close, r, variance), [(day, r, variance)]
    return step


# --------------------------------------------------------------------------
# Stream builders
# --------------------------------------------------------------------------

def releases_of(series: DataFrame, releases: DataFrame, period: str, where: str) -> DataFrame:
    """Usable releases of the selected series, with periods as whole numbers."""
    return (releases.join(series.where(where).select("series_id"), "series_id").where("value is not null and not isnan(value)")
            .select("series_id", F.expr(period).cast("int").alias("period"), "value", F.unix_micros("released_at").alias("released_at"),
                    "release"))


def ses_level_stream(releases: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Growth and its smoothed level per series and month."""
    return filter_stream(releases, "series_id", ses_step(alpha), (NONE,) * 4, "x double, level double, run double, positive boolean", 12)


def kalman_level_stream(releases: DataFrame, **variances: float) -> DataFrame:
    """Local-level state and variance per series and month."""
    return filter_stream(releases, "series_id", kalman_step(**variances), (NONE,) * 5, "state double, variance double", 12)


def regime_probability_stream(releases: DataFrame, **parameters: float) -> DataFrame:
    """High-growth regime probability per series and quarter."""
    return filter_stream(releases, "series_id", regime_step(**parameters), (NONE,) * 4,
                         "y double, filtered_p0 double, run double, positive boolean", 8)


def garch_variance_stream(bars: DataFrame, **parameters: float) -> DataFrame:
    """Return and GARCH(1,1) variance per instrument and day; repeated rows of a day are equal."""
    days = bars.where("close > 0 and not isnan(close)").select(
        "instrument_id", F.unix_date("day").alias("period"), F.col("close").alias("value"), F.lit(0).alias("released_at"), F.lit(0).alias("release"))
    return filter_stream(days, "instrument_id", garch_step(**parameters), (NONE,) * 3, "log_return double, var double", 365)


def on_longest_run(rows: DataFrame) -> DataFrame:
    """Of every all-positive series, the longest run of adjacent growth values (ties: the latest)."""
    series = Window.partitionBy("series_id")
    runs = rows.withColumn("n", F.count("run").over(Window.partitionBy("series_id", "run")))
    runs = runs.withColumn("best", F.max(F.when(F.col("run").isNotNull(), F.struct("n", "run"))).over(series))
    return runs.withColumn("all_positive", F.min("positive").over(series)).where("all_positive and struct(n, run) = best")


# --------------------------------------------------------------------------
# Jobs over the whole tables. Each keeps its state in ``store`` (by default a folder for these tables), so that the next call
# goes on where the last one ended or was stopped.
# --------------------------------------------------------------------------

def _run(store: str, stream: DataFrame, key: str) -> DataFrame:
    """Process what is new since the last call with the same store, and return the current row of every period."""
    run_to_changelog(stream, f"{store}/changelog", f"{store}/checkpoint")
    return current_view(read_changelog(stream.sparkSession, f"{store}/changelog"), [key, "period"])


def _releases(spark: SparkSession, root: str, period: str, where: str) -> DataFrame:
    return releases_of(read_table(spark, root, "series"), stream_table(spark, root, "observations"), period, where)


def stream_ses_level(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Exponentially smoothed monthly growth (alpha 0.3) kept current as releases stream in."""
    levels = _run(store or table_store(spark, "stream_ses_level", root), ses_level_stream(_releases(spark, root, MONTH, "frequency = 'M'")), "series_id")
    return on_longest_run(levels).select("series_id", F.expr("add_months(date'1970-01-01', period)").alias("ts"), "x", "level")


def stream_kalman_level(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Local-level Kalman state of core inflation advanced as monthly releases stream in."""
    states = _run(store or table_store(spark, "stream_kalman_level", root),
                  kalman_level_stream(_releases(spark, root, MONTH, "concept = 'core_prices'")), "series_id")
    return states.where("state is not null").select("series_id", F.expr("add_months(date'1970-01-01', period)").alias("ts"), "state", "variance")


def stream_regime_probability(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """High-growth regime probability of each GDP series updated as quarterly releases stream in."""
    quarter = f"floor(({MONTH}) / 3)"
    regimes = _run(store or table_store(spark, "stream_regime_probability", root),
                   regime_probability_stream(_releases(spark, root, quarter, "concept = 'gdp_real'")), "series_id")
    return on_longest_run(regimes).select("series_id", F.expr("add_months(date'1970-01-01', 3 * period)").alias("ts"), "filtered_p0")


def stream_garch_variance(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """GARCH(1,1) variance per instrument updated day by day from daily bars read as a stream."""
    days = _run(store or table_store(spark, "stream_garch_variance", root), garch_variance_stream(stream_table(spark, root, "daily_bars")),
                "instrument_id")
    return days.select("instrument_id", F.date_from_unix_date("period").alias("day"), "log_return", "var")


def stream_realized_variance(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Daily realized variance per instrument from the trade feed, late trades (over an hour) discarded."""
    store = store or table_store(spark, "stream_realized_variance", root)
    job = DailyRealizedVariance(f"{store}/state", f"{store}/out")
    job.run(stream_table(spark, root, "ticks"), f"{store}/checkpoint")
    job.flush(spark)
    return job.result(spark)

