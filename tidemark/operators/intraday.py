"""Trade-level operators: validation, bars, realized variance, size quantiles.

One instrument (the broad index) carries a large and growing share of all
trades, so nothing here groups raw trades by instrument alone. Medians are
computed from per-(instrument, day, price) counts, which Spark pre-aggregates
map-side and whose size is bounded by the distinct prices of a day, not by
the trade count. Bars are hash aggregates on (instrument, bar) with partial
aggregation; only the 78 bars of an instrument-day meet in one window.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_day, utc_minute

LN3 = math.log(3.0)
BAR_MICROS = 5 * 60 * 1_000_000


# Reference SQL (DuckDB, tables as views by name) for realized_variance; times are taken in UTC.
REALIZED_VARIANCE_SQL = """
WITH once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) AS rn FROM ticks t)
    WHERE rn = 1),
cand AS (
    SELECT tick_id, instrument_id, price, timezone('UTC', ts) AS uts, CAST(timezone('UTC', ts) AS DATE) AS day
    FROM once WHERE (cond IS NULL OR cond <> 'X') AND price IS NOT NULL AND price > 0),
med AS (SELECT instrument_id, day, quantile_disc(price, 0.5) AS m FROM cand GROUP BY instrument_id, day),
clean AS (SELECT c.* FROM cand c JOIN med USING (instrument_id, day) WHERE abs(ln(c.price / med.m)) <= ln(3)),
bars AS (
    SELECT instrument_id, day, time_bucket(INTERVAL 5 MINUTE, uts) AS bar, last(price ORDER BY uts, tick_id) AS p
    FROM clean GROUP BY instrument_id, day, time_bucket(INTERVAL 5 MINUTE, uts)),
rets AS (
    SELECT instrument_id, day, 100 * ln(p / lag(p) OVER (PARTITION BY instrument_id, day ORDER BY bar)) AS r
    FROM bars)
SELECT instrument_id, day, count(r) AS n_returns, coalesce(sum(r * r), 0) AS rv, sqrt(coalesce(sum(r * r), 0)) AS rvol
FROM rets GROUP BY instrument_id, day
"""


def bar_start(ts: str = "ts", micros: int = BAR_MICROS) -> Column:
    """Start of the fixed-width bar holding ``ts``, aligned to midnight UTC."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / micros) * micros)


def not_cancelled() -> Column:
    return F.col("cond").isNull() | (F.col("cond") != "X")


def daily_medians(cands: DataFrame) -> DataFrame:
    """Lower median price per (instrument_id, day) from per-price counts."""
    counts = cands.groupBy("instrument_id", "day", "price").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("instrument_id", "day").orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    tot = Window.partitionBy("instrument_id", "day")
    counts = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn("_tot", F.sum("_n").over(tot))
    k = F.ceil(F.col("_tot") / 2)
    return counts.filter(F.col("_cum") >= k).groupBy("instrument_id", "day").agg(F.min("price").alias("median"))


#: Parts into which the trades of one instrument and day are dealt when they meet their median.
SALTS = 32


def join_medians(trades: DataFrame, medians: DataFrame, how: str = "inner") -> DataFrame:
    """Add the day's median price; medians are repeated per salt, so a busy instrument's day is shared by many tasks."""
    spread = medians.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = trades.withColumn("_salt", F.pmod("tick_id", F.lit(SALTS)).cast("int"))
    return salted.join(spread, ["instrument_id", "day", "_salt"], how).drop("_salt")


def classify_ticks(ticks: DataFrame) -> DataFrame:
    """Every raw tick with ``reason`` (repeat, cancelled, no_price, bad_print) or null if clean."""
    w = Window.partitionBy("tick_id").orderBy("received_at", "ts")
    t = ticks.withColumn("_rn", F.row_number().over(w)).withColumn("day", utc_day("ts"))
    valid_price = F.col("price").isNotNull() & (F.col("price") > 0)
    t = t.withColumn("_cand", (F.col("_rn") == 1) & not_cancelled() & valid_price)
    med = daily_medians(t.filter("_cand"))
    t = join_medians(t, med, "left")
    bad = F.abs(F.log(F.col("price") / F.col("median"))) > LN3
    reason = (F.when(F.col("_rn") > 1, "repeat").when(~not_cancelled(), "cancelled")
              .when(~valid_price, "no_price").when(bad, "bad_print"))
    return t.withColumn("reason", reason).drop("_rn", "_cand", "median")


def clean_trades(ticks: DataFrame) -> DataFrame:
    """Valid trades: one per tick_id, not cancelled, positive price, within a factor 3 of the day's median."""
    d = ticks.dropDuplicates(["tick_id"]).withColumn("day", utc_day("ts"))
    cands = d.filter(not_cancelled() & F.col("price").isNotNull() & (F.col("price") > 0))
    med = daily_medians(cands)
    return (join_medians(cands, med)
            .filter(F.abs(F.log(F.col("price") / F.col("median"))) <= LN3).drop("median"))


def trade_bars(trades: DataFrame, micros: int = BAR_MICROS) -> DataFrame:
    """OHLC, volume, count and VWAP per instrument and bar with trades."""
    order = F.struct("ts", "tick_id")
    g = trades.groupBy("instrument_id", bar_start("ts", micros).alias("bar_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("size").cast("long").alias("volume"),
        F.count("*").alias("n_trades"), F.sum(F.col("price") * F.col("size")).alias("_pv"))
    vwap = F.when(F.col("volume") != 0, F.col("_pv") / F.col("volume"))
    return g.select("instrument_id", "bar_start", "open", "high", "low", "close", "volume", "n_trades",
                    vwap.alias("vwap"))


def realized_variance(trades: DataFrame, micros: int = BAR_MICROS) -> DataFrame:
    """Daily sum of squared bar-to-bar log returns (percent) per instrument."""
    bars = trades.groupBy("instrument_id", "day", bar_start("ts", micros).alias("bar")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("p"))
    return realized_from_bars(bars)


def realized_from_bars(bars: DataFrame) -> DataFrame:
    w = Window.partitionBy("instrument_id", "day").orderBy("bar")
    r = bars.withColumn("r", 100.0 * F.log(F.col("p") / F.lag("p").over(w)))
    return r.groupBy("instrument_id", "day").agg(
        F.count("r").alias("n_returns"), F.coalesce(F.sum(F.col("r") ** 2), F.lit(0.0)).alias("rv")) \
        .withColumn("rvol", F.sqrt("rv"))


def size_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of trade size per instrument and venue.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges partial summaries, so a hot instrument does not gather its rows.
    """
    d = ticks.dropDuplicates(["tick_id"]).filter(not_cancelled())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    g = d.groupBy("instrument_id", "venue").agg(F.count("*").alias("n_trades"), q.alias("q"))
    return g.select("instrument_id", "venue", "n_trades", F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"), F.col("q")[2].cast("int").alias("q99"))


def volume_profile(ticks: DataFrame, open_minute: int = 14 * 60 + 30, slot_minutes: int = 30,
                   n_slots: int = 13) -> DataFrame:
    """Mean share of daily volume per half-hour slot of the session, per instrument."""
    d = ticks.dropDuplicates(["tick_id"]).filter(not_cancelled() & F.col("price").isNotNull())
    minute = utc_minute("ts")
    d = d.withColumn("slot", F.floor((minute - open_minute) / slot_minutes).cast("int")) \
        .withColumn("day", utc_day("ts"))
    d = d.filter((minute >= open_minute) & (F.col("slot") < n_slots))
    per_slot = d.groupBy("instrument_id", "day", "slot").agg(F.sum("size").cast("double").alias("v"))
    day_tot = F.sum("v").over(Window.partitionBy("instrument_id", "day"))
    per_slot = per_slot.withColumn("_tot", day_tot).filter(F.col("_tot") > 0) \
        .withColumn("share", F.col("v") / F.col("_tot"))
    days = per_slot.groupBy("instrument_id").agg(F.countDistinct("day").alias("n_days"))
    sums = per_slot.groupBy("instrument_id", "slot").agg(F.sum("share").alias("_s"))
    grid = days.select("instrument_id", "n_days", F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("slot"))
    out = grid.join(sums, ["instrument_id", "slot"], "left")
    return out.select("instrument_id", "slot", "n_days",
                      (F.coalesce(F.col("_s"), F.lit(0.0)) / F.col("n_days")).alias("mean_share"))


def bar_prices(trades: DataFrame, micros: int = BAR_MICROS) -> DataFrame:
    """Last price of each instrument, day and bar with trades."""
    return trades.groupBy("instrument_id", "day", bar_start("ts", micros).alias("bar")).agg(
        F.max_by("price", F.struct("ts", "tick_id")).alias("p"))


def realized_correlation(bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Daily realized covariance and correlation of every instrument with an index, over the bars both have.

    Each day's first common bar has no return. ``rcorr`` is null if either side never moves.
    """
    both = bars.join(index_bars.select("day", "bar", F.col("p").alias("p_index")), ["day", "bar"])
    w = Window.partitionBy("instrument_id", "day").orderBy("bar")
    change = lambda c: 100.0 * F.log(F.col(c) / F.lag(c).over(w))
    r = both.select("instrument_id", "day", change("p").alias("r"), change("p_index").alias("r_index")).where("r is not null")
    return (r.groupBy("instrument_id", "day")
            .agg(F.count("*").alias("n_returns"), F.sum(F.col("r") * F.col("r_index")).alias("rcov"),
                 F.sqrt(F.sum(F.col("r") ** 2) * F.sum(F.col("r_index") ** 2)).alias("_scale"))
            .withColumn("rcorr", F.when(F.col("_scale") > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("rcov", "_scale"))))).drop("_scale"))


def har_forecasts(rv: DataFrame, least_examples: int = 40) -> DataFrame:
    """Next-day forecasts of realized variance from its day, week and month averages, re-estimated at every origin.

    Running cross-products over the examples known at an origin give its normal equations, so no origin reads the
    history again; they are then solved a batch at a time. Origins without unique coefficients are left out.
    """
    days = Window.partitionBy("instrument_id").orderBy("day")
    recent = lambda n: F.when(F.row_number().over(days) >= n, F.avg("rv").over(days.rowsBetween(1 - n, 0)))
    x = rv.where("n_returns >= 1").select("instrument_id", "day", F.col("rv").alias("x1"), recent(5).alias("x5"), recent(22).alias("x22"),
                                          F.lead("rv").over(days).alias("actual"))
    terms = [F.lit(1.0), F.col("x1"), F.col("x5"), F.col("x22"), F.col("actual")]
    known = days.rowsBetween(Window.unboundedPreceding, -1)
    usable = F.col("x22").isNotNull()
    sums = {f"s{i}{j}": F.sum(F.when(usable, terms[i] * terms[j])).over(known) for i in range(4) for j in range(i, 5)}
    origins = x.withColumns(sums).where(F.col("s00") >= least_examples)

    def solve(batches):
        for pdf in batches:
            gram = np.empty((len(pdf), 4, 4))
            for i in range(4):
                for j in range(i, 4):
                    gram[:, i, j] = gram[:, j, i] = pdf[f"s{i}{j}"]
            scale = np.sqrt(np.maximum(np.einsum("nii->ni", gram), 1e-300))
            even = gram / scale[:, :, None] / scale[:, None, :]
            unique = np.linalg.eigvalsh(even)[:, 0] > 1e-12 if len(pdf) else np.zeros(0, dtype=bool)
            right = pdf[["s04", "s14", "s24", "s34"]].to_numpy(dtype=float) / scale
            b = np.linalg.solve(even[unique], right[unique][:, :, None])[:, :, 0] / scale[unique]
            pdf = pdf[unique]
            forecast = b[:, 0] + (b[:, 1:] * pdf[["x1", "x5", "x22"]].to_numpy(dtype=float)).sum(axis=1)
            yield pd.DataFrame({"instrument_id": pdf["instrument_id"], "origin": pdf["day"], "n": pdf["s00"].astype("int64"), "intercept": b[:, 0],
                                "b_day": b[:, 1], "b_week": b[:, 2], "b_month": b[:, 3], "forecast": forecast, "actual": pdf["actual"],
                                "error": pdf["actual"] - forecast})

    found = origins.mapInPandas(solve, "instrument_id bigint, origin date, n bigint, intercept double, b_day double, b_week double, "
                                       "b_month double, forecast double, actual double, error double")
    return found.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("actual", "error")})
