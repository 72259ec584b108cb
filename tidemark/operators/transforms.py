"""Window transforms over a panel: growth, differences, runs, calendars.

Every window here is partitioned by the series key and ordered by the
integer period index, so the operators of one query share a single shuffle
and sort. Offsets are in calendar periods: a lag only counts when the earlier
row is exactly the right number of periods back.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.periods import period_start

SERIES = ["series_id"]


def _w(keys, order="pidx"):
    return Window.partitionBy(*keys).orderBy(order)


def lag_exact(col: str, k: int, keys=SERIES, idx: str = "pidx") -> Column:
    """Value ``k`` periods back, or null when that period is absent."""
    w = _w(keys, idx)
    return F.when(F.lag(idx, k).over(w) == F.col(idx) - k, F.lag(col, k).over(w))


def calendar_lag(col: str, k: int, keys=SERIES, idx: str = "pidx") -> Column:
    """Value exactly ``k`` periods back, looked up within the previous ``k`` rows.

    Rows are unique per period, so the row ``k`` periods back, if present,
    is at most ``k`` rows back. Comparing each of those rows keeps this a
    bounded window frame rather than a self-join.
    """
    w = _w(keys, idx)
    out = None
    for j in range(k, 0, -1):
        hit = F.when(F.lag(idx, j).over(w) == F.col(idx) - k, F.lag(col, j).over(w))
        out = hit if out is None else F.coalesce(out, hit)
    return out


def log_growth(value: str = "value", scale=100.0, keys=SERIES, idx: str = "pidx", periods: int = 1) -> Column:
    """``scale * (ln v(t) - ln v(t - periods))``; null if either value is not positive."""
    prev = calendar_lag(value, periods, keys, idx) if periods > 1 else lag_exact(value, 1, keys, idx)
    v = F.col(value)
    sc = scale if isinstance(scale, Column) else F.lit(float(scale))
    return F.when((v > 0) & (prev > 0), sc * (F.log(v) - F.log(prev)))


def all_positive(df: DataFrame, value: str = "value", keys=SERIES, idx: str = "pidx") -> DataFrame:
    """Keep series whose every value is positive. Where there is an ``idx``, rows are sorted by it, so that later steps along time need no sort."""
    whole = Window.partitionBy(*keys)
    if idx in df.columns:
        whole = whole.orderBy(idx).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumn("_minv", F.min(value).over(whole)) \
        .filter(F.col("_minv") > 0).drop("_minv")


def longest_run(df: DataFrame, col: str, keys=SERIES, idx: str = "pidx") -> DataFrame:
    """Rows of each series' longest run of consecutive periods where ``col`` is not null.

    Ties go to the latest run. Adds ``pos`` (1-based position in the run) and
    ``run_len``. Gaps and islands: ``idx - row_number`` is constant within a run
    and grows from one run to the next. Every step goes along ``idx``, so one
    sort serves them all.
    """
    w = _w(keys, idx)
    present = df.filter(F.col(col).isNotNull()).withColumn("_rn", F.row_number().over(w))
    present = present.withColumn("_grp", F.col(idx) - F.col("_rn"))
    begins = F.when(F.lag("_grp").over(w).eqNullSafe(F.col("_grp")), F.lit(None)).otherwise(F.col("_rn"))
    present = present.withColumn("_begins", begins)
    present = present.withColumn("_start", F.max("_begins").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    present = present.withColumn("_pos", F.col("_rn") - F.col("_start") + 1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = present.withColumn("_best", F.max(F.struct("_pos", "_grp", "_start")).over(whole)).filter(F.col("_start") == F.col("_best._start"))
    return (kept.withColumn("run_len", F.col("_best._pos").cast("long")).withColumn("pos", F.col("_pos"))
            .drop("_rn", "_grp", "_begins", "_start", "_pos", "_best"))


def final_run(df: DataFrame, col: str, keys=SERIES, idx: str = "pidx") -> DataFrame:
    """Rows of the run of consecutive non-null ``col`` that ends at each series' last non-null value.

    Adds ``pos`` and ``run_len`` like :func:`longest_run`.
    """
    present = df.filter(F.col(col).isNotNull())
    present = present.withColumn("_grp", F.col(idx) - F.row_number().over(_w(keys, idx)))
    last = F.max(F.struct(idx, "_grp")).over(Window.partitionBy(*keys))["_grp"]
    kept = present.withColumn("_last", last).filter(F.col("_grp") == F.col("_last")).drop("_last")
    kept = kept.withColumn("run_len", F.count("*").over(Window.partitionBy(*keys)))
    return kept.withColumn("pos", F.row_number().over(_w(keys, idx))).drop("_grp")


def difference(value: str, d: int, D: int, season, keys=SERIES, idx: str = "pidx",
               max_season: int = 52) -> Column:
    """``(1 - L)^d (1 - L^s)^D v`` in calendar periods; null if a needed period is absent.

    ``season`` may vary by series (a column); lags are taken for every season in
    ``{4, 12, 52}`` up to ``max_season`` and the one matching the row is used.
    """
    seasons = [s for s in (4, 12, 52) if s <= max_season]
    season = season if isinstance(season, Column) else F.lit(int(season))
    out = None
    for s in seasons:
        total = None
        for i in range(d + 1):
            for j in range(D + 1):
                lag = i + j * s
                coef = (-1) ** (i + j) * comb(d, i) * comb(D, j)
                term = F.col(value) if lag == 0 else calendar_lag(value, lag, keys, idx)
                term = F.lit(float(coef)) * term
                total = term if total is None else total + term
        out = F.when(season == s, total) if out is None else out.when(season == s, total)
    return out


def reindex(df: DataFrame, keys=SERIES, idx: str = "pidx", freq: str = "frequency") -> DataFrame:
    """Every period between each series' first and last row; absent periods get null values.

    The calendar is generated per series with ``sequence`` from the per-series
    bounds (one small row per series), then left-joined to the rows on the key
    and period, which is a co-partitioned join.
    """
    bounds = df.groupBy(*keys).agg(F.min(idx).alias("_lo"), F.max(idx).alias("_hi"),
                                   F.first(freq).alias(freq))
    cal = bounds.select(*keys, freq, F.explode(F.sequence("_lo", "_hi")).alias(idx),
                        F.col("_lo"))
    cal = cal.withColumn("ts", period_start(idx, freq)).withColumn("period_index", (F.col(idx) - F.col("_lo")).cast("int"))
    return cal.drop("_lo").join(df.drop("ts", freq), [*keys, idx], "left")


def dates_in_intervals(df: DataFrame, intervals: DataFrame, ts: str = "ts") -> DataFrame:
    """``_date`` and the columns of every interval that holds it, for the distinct dates of ``df``.

    An interval is ``[start_date, end_date]``, a null end being open. Only the distinct dates meet the intervals: both
    are matched on the month, each interval listed for every month it touches, and then exactly.
    """
    dates = df.select(F.col(ts).cast("date").alias("_date")).where("_date is not null").distinct()
    last = F.lit(dates.agg(F.max("_date")).first()[0]).cast("date")
    listed = intervals.where(F.col("start_date") <= last).withColumn("end_date", F.least(F.coalesce("end_date", last), last))
    months = listed.withColumn("_month", F.explode(F.expr("sequence(trunc(start_date, 'month'), trunc(end_date, 'month'), interval 1 month)")))
    return (dates.withColumn("_month", F.trunc("_date", "month")).join(months, "_month")
            .where(F.col("_date").between(F.col("start_date"), F.col("end_date"))).drop("_month"))


def tag_intervals(df: DataFrame, intervals: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``interval_id`` (smallest interval holding ``ts``) and ``in_recession``.

    One interval per date is left, so overlapping intervals cannot duplicate rows.
    """
    held = dates_in_intervals(df, intervals, ts).groupBy("_date").agg(F.min("interval_id").alias("interval_id"))
    return (df.join(held, F.col(ts).cast("date") == F.col("_date"), "left").drop("_date")
            .withColumn("in_recession", F.col("interval_id").isNotNull()))


# --------------------------------------------------------------------------
# Small panel helpers
# --------------------------------------------------------------------------

def slice_dates(df: DataFrame, start=None, end=None, ts: str = "ts") -> DataFrame:
    """Rows with ``start <= ts <= end`` (either bound may be None); a filter the scan can push down."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(ts) <= F.lit(end).cast("date"))
    return df.filter(cond)


def common_dates(df: DataFrame, other: DataFrame, keys=(), ts: str = "ts") -> DataFrame:
    """Rows of ``df`` whose (keys, ts) also appear in ``other``: a left-semi join."""
    return df.join(other.select(*keys, ts).distinct(), [*keys, ts], "left_semi")


def asof_lookup(values: DataFrame, probes: DataFrame, keys=SERIES, ts: str = "ts", value: str = "value") -> DataFrame:
    """For each probe (keys, ts), the last non-null value at or before its date, and that value's date.

    Values and probes are unioned and ordered by date within each key (a
    value sorts before a probe of the same date); a running ``last`` with
    nulls ignored carries the latest value forward. One shuffle by key.
    """
    v = values.select(*keys, F.col(ts).alias("_t"), F.col(value).alias("_v"), F.lit(0).alias("_probe"),
                      F.col(ts).alias("_vt"))
    v = v.filter(F.col("_v").isNotNull())
    p = probes.select(*keys, F.col(ts).alias("_t")).distinct() \
        .select(*keys, "_t", F.lit(None).cast("double").alias("_v"), F.lit(1).alias("_probe"),
                F.lit(None).cast("date").alias("_vt"))
    w = Window.partitionBy(*keys).orderBy("_t", "_probe").rowsBetween(Window.unboundedPreceding, 0)
    u = v.unionByName(p).withColumn("_lv", F.last("_v", ignorenulls=True).over(w)) \
        .withColumn("_lt", F.last("_vt", ignorenulls=True).over(w))
    return u.filter(F.col("_probe") == 1).select(*keys, F.col("_t").alias(ts), F.col("_lv").alias(value),
                                                 F.col("_lt").alias("value_ts"))


def integrate(col: str, start=0.0, keys=SERIES, idx: str = "pidx", name: str | None = None) -> Column:
    """Running sum of ``col`` in period order plus ``start``: rebuilds levels from differences."""
    w = Window.partitionBy(*keys).orderBy(idx).rowsBetween(Window.unboundedPreceding, 0)
    return (F.lit(start) + F.sum(col).over(w)).alias(name or f"{col}_level")


def trim(df: DataFrame, skip: int = 0, last: int | None = None, keys=SERIES, idx: str = "pidx") -> DataFrame:
    """Drop the first ``skip`` rows of each series (burn-in), or keep only its last ``last`` rows."""
    out = df
    if skip:
        out = out.withColumn("_rn", F.row_number().over(_w(keys, idx))).filter(F.col("_rn") > skip).drop("_rn")
    if last is not None:
        wd = Window.partitionBy(*keys).orderBy(F.col(idx).desc())
        out = out.withColumn("_rd", F.row_number().over(wd)).filter(F.col("_rd") <= last).drop("_rd")
    return out


def significance(p_value: str = "p_value", alpha: float = 0.05) -> tuple[Column, Column]:
    """Stars (*** 1%, ** 5%, * 10%) and a reject flag at ``alpha`` from a p-value column."""
    p = F.col(p_value)
    stars = F.when(p < 0.01, "***").when(p < 0.05, "**").when(p < 0.10, "*").otherwise("")
    return stars.alias("stars"), (p < alpha).alias("reject")


def future_periods(df: DataFrame, h: int, keys=SERIES, ts: str = "ts", freq: str = "frequency") -> DataFrame:
    """The next ``h`` period dates after each series' last date, with step number and quarter label."""
    last = df.groupBy(*keys).agg(F.max(ts).alias("_last"), F.first(freq).alias(freq))
    steps = last.select(*keys, freq, "_last", F.explode(F.sequence(F.lit(1), F.lit(h))).alias("step"))
    nxt = F.when(F.col(freq) == "Q", F.add_months("_last", F.col("step") * 3)) \
        .when(F.col(freq) == "M", F.add_months("_last", F.col("step"))) \
        .otherwise(F.date_add("_last", F.col("step") * 7))
    out = steps.select(*keys, "step", nxt.alias(ts))
    return out.withColumn("label", F.format_string("%dQ%d", F.year(ts), F.quarter(ts)))


def add_dummies(df: DataFrame, at, ts: str = "ts", keys=SERIES, idx: str = "pidx") -> DataFrame:
    """Break dummies at date ``at``: ``step`` (ts >= at), ``pulse`` (ts == at) and ``slope``
    (periods since the break, 0 before it)."""
    b = F.lit(at).cast("date")
    after = F.col(ts) >= b
    first_idx = F.min(F.when(after, F.col(idx))).over(Window.partitionBy(*keys))
    return (df.withColumn("step", after.cast("double"))
            .withColumn("pulse", (F.col(ts) == b).cast("double"))
            .withColumn("slope", F.when(after, (F.col(idx) - first_idx + 1).cast("double")).otherwise(0.0)))
