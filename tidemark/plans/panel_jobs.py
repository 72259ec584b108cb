"""Jobs over the macro panel: loading, vintages, calendars, growth and resampling.

Each job takes a session and the folder holding the raw tables and returns
a DataFrame; jobs that write take their output folder from the session's
shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.functions.periods import periods_per_year
from tidemark.operators.transforms import reindex, tag_intervals
from tidemark.plans.common import panel
from tidemark.session import table_store, work_dir
from tidemark.sources import panel as src
from tidemark.sources.tables import read_table

NON_GROWTH_CONCEPTS = ["policy_rate", "bill_3m", "yield_10y", "unemployment"]


# Reference SQL (DuckDB, tables as views by name) for load_final_panel.
LOAD_FINAL_PANEL_SQL = """
WITH good AS (
    SELECT DISTINCT o.* FROM observations o JOIN series s USING (series_id)
    WHERE o.value IS NOT NULL AND NOT isnan(o.value)
      AND (s.frequency = 'W' OR (s.frequency = 'M' AND day(o.ts) = 1)
           OR (s.frequency = 'Q' AND day(o.ts) = 1 AND month(o.ts) IN (1, 4, 7, 10)))),
best AS (
    SELECT * FROM (
        SELECT g.*, row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM good g) WHERE rn = 1),
releases AS (
    SELECT series_id, ts, CAST(count(DISTINCT release) AS INTEGER) AS n_releases FROM good GROUP BY series_id, ts)
SELECT b.series_id, b.ts, b.value, b.release, b.released_at, r.n_releases
FROM best b JOIN releases r USING (series_id, ts)
"""


def load_final_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate releases, quarantine bad rows and write one final value per period."""
    out_dir = out_dir or work_dir(spark, "final_panel")
    return src.write_final_panel(spark, read_table(spark, root, "observations"),
                                 read_table(spark, root, "series"), out_dir)


def merge_release_batches(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert releases month by month of release time into a stored panel; a later call goes on from there."""
    store = store or table_store(spark, "release_store", root)
    return src.merge_release_batches(spark, read_table(spark, root, "observations"),
                                     read_table(spark, root, "series"), store)


# Reference SQL (DuckDB, tables as views by name) for series_catalog.
SERIES_CATALOG_SQL = """
WITH usable AS (
    SELECT DISTINCT series_id, ts FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
spans AS (
    SELECT series_id, count(*) AS n_obs, min(ts) AS first_ts, max(ts) AS last_ts FROM usable GROUP BY series_id),
releases AS (
    SELECT series_id, max(released_at) AS last_released_at FROM observations GROUP BY series_id)
SELECT s.series_id, s.code, s.concept, s.frequency, s.units, coalesce(a.n_obs, 0) AS n_obs, a.first_ts, a.last_ts,
       CASE WHEN a.n_obs IS NULL THEN 0
            ELSE (CASE s.frequency WHEN 'M' THEN date_diff('month', a.first_ts, a.last_ts)
                                   WHEN 'Q' THEN date_diff('month', a.first_ts, a.last_ts) // 3
                                   ELSE date_diff('day', a.first_ts, a.last_ts) // 7 END) + 1 - a.n_obs
       END AS n_missing,
       r.last_released_at
FROM series s LEFT JOIN spans a USING (series_id) LEFT JOIN releases r USING (series_id)
"""


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    return src.series_catalog(read_table(spark, root, "observations"), read_table(spark, root, "series"))


# Reference SQL (DuckDB, tables as views by name) for realtime_vintage at its default vintage.
REALTIME_VINTAGE_SQL = """
SELECT series_id, ts, value, release, DATE '2015-06-30' AS vintage FROM (
    SELECT o.*, row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
    FROM observations o
    WHERE value IS NOT NULL AND NOT isnan(value) AND released_at < TIMESTAMPTZ '2015-07-01 00:00:00+00')
WHERE rn = 1
"""


def realtime_vintage(spark: SparkSession, root: str, vintage: str = "2015-06-30") -> DataFrame:
    return src.vintage_values(read_table(spark, root, "observations"), vintage)


# Reference SQL (DuckDB, tables as views by name) for revision_summary.
REVISION_SUMMARY_SQL = """
WITH usable AS (SELECT * FROM observations WHERE value IS NOT NULL AND NOT isnan(value)),
firsts AS (
    SELECT series_id, ts, value, released_at FROM (
        SELECT u.*, row_number() OVER (PARTITION BY series_id, ts ORDER BY release, released_at) AS rn
        FROM usable u) WHERE rn = 1),
finals AS (
    SELECT series_id, ts, value FROM (
        SELECT u.*, row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM usable u) WHERE rn = 1),
periods AS (
    SELECT a.series_id, b.value - a.value AS rev,
           (epoch(a.released_at) - epoch(CAST(a.ts AS TIMESTAMP))) / 86400.0 AS delay
    FROM firsts a JOIN finals b USING (series_id, ts))
SELECT p.series_id, s.concept, count(*) AS n_periods, count(*) FILTER (WHERE rev <> 0) AS n_revised,
       avg(rev) AS mean_revision, avg(abs(rev)) AS mean_abs_revision, max(abs(rev)) AS max_abs_revision,
       avg(delay) AS mean_delay_days
FROM periods p JOIN series s USING (series_id)
GROUP BY p.series_id, s.concept
"""


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return src.revision_summary(read_table(spark, root, "observations"), read_table(spark, root, "series"))


# Reference SQL (DuckDB, tables as views by name) for the rows export_series_files writes.
EXPORT_SERIES_FILES_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT s.code, f.ts AS date, f.value FROM final f JOIN series s USING (series_id)
"""


def export_series_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "series_files")
    fin = src.final_values(read_table(spark, root, "observations"))
    return src.export_series_files(spark, fin, read_table(spark, root, "series"), out_dir)


# Reference SQL (DuckDB, tables as views by name) for reindex_calendar.
REINDEX_CALENDAR_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
bounds AS (
    SELECT f.series_id, s.frequency, min(f.ts) AS lo, max(f.ts) AS hi
    FROM final f JOIN series s USING (series_id) GROUP BY f.series_id, s.frequency),
cal AS (
    SELECT series_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
        CASE frequency WHEN 'Q' THEN INTERVAL 3 MONTH WHEN 'M' THEN INTERVAL 1 MONTH ELSE INTERVAL 7 DAY END))
        AS DATE) AS ts
    FROM bounds)
SELECT c.series_id, c.ts, CAST(row_number() OVER (PARTITION BY c.series_id ORDER BY c.ts) - 1 AS INTEGER) AS period_index,
       f.value, f.value IS NULL AS missing
FROM cal c LEFT JOIN final f USING (series_id, ts)
"""


def reindex_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each series on its complete calendar between first and last final value."""
    p = panel(spark, root).select("series_id", "frequency", "pidx", "ts", "value")
    full = reindex(p)
    return full.select("series_id", "ts", "period_index", "value",
                       F.col("value").isNull().alias("missing"))


def _on_calendar(spark: SparkSession, root: str, concepts_excluded=None) -> DataFrame:
    p = panel(spark, root)
    if concepts_excluded:
        p = p.filter(~F.col("concept").isin(concepts_excluded))
    return reindex(p.select("series_id", "frequency", "pidx", "ts", "value"))


# Reference SQL (DuckDB, tables as views by name) for growth_rates.
GROWTH_RATES_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (
    SELECT f.series_id, f.ts, f.value, s.frequency,
           CASE s.frequency WHEN 'Q' THEN 4 WHEN 'M' THEN 12 ELSE 52 END AS k
    FROM final f JOIN series s USING (series_id)
    WHERE s.concept NOT IN ('policy_rate', 'bill_3m', 'yield_10y', 'unemployment'))
SELECT a.series_id, a.ts, a.value,
       CASE WHEN p.value > 0 AND a.value > 0 THEN 100 * a.k * (ln(a.value) - ln(p.value)) END AS growth,
       CASE WHEN y.value > 0 AND a.value > 0 THEN 100 * (ln(a.value) - ln(y.value)) END AS yoy
FROM f a
LEFT JOIN f p ON p.series_id = a.series_id AND p.ts = CAST(CASE a.frequency
    WHEN 'Q' THEN a.ts - INTERVAL 3 MONTH WHEN 'M' THEN a.ts - INTERVAL 1 MONTH ELSE a.ts - INTERVAL 7 DAY END AS DATE)
LEFT JOIN f y ON y.series_id = a.series_id AND y.ts = CAST(CASE a.frequency
    WHEN 'W' THEN a.ts - INTERVAL 364 DAY ELSE a.ts - INTERVAL 12 MONTH END AS DATE)
"""


def growth_rates(spark: SparkSession, root: str) -> DataFrame:
    """Annualized period-on-period and year-on-year log growth of positive-valued series."""
    full = _on_calendar(spark, root, NON_GROWTH_CONCEPTS)
    w = Window.partitionBy("series_id").orderBy("pidx")
    k = periods_per_year("frequency")
    prev = F.lag("value", 1).over(w)
    prev_k = (F.when(F.col("frequency") == "Q", F.lag("value", 4).over(w))
              .when(F.col("frequency") == "M", F.lag("value", 12).over(w))
              .when(F.col("frequency") == "W", F.lag("value", 52).over(w)))
    v = F.col("value")
    growth = F.when((v > 0) & (prev > 0), 100.0 * k * (F.log(v) - F.log(prev)))
    yoy = F.when((v > 0) & (prev_k > 0), 100.0 * (F.log(v) - F.log(prev_k)))
    return (full.select("series_id", "ts", "value", growth.alias("growth"), yoy.alias("yoy"))
            .filter(F.col("value").isNotNull()))


# Reference SQL (DuckDB, tables as views by name) for seasonal_difference with d = D = 1.
SEASONAL_DIFFERENCE_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (SELECT f.*, s.frequency FROM final f JOIN series s USING (series_id))
SELECT a.series_id, a.ts, a.value, a.value - l1.value - ls.value + ls1.value AS diff
FROM f a
LEFT JOIN final l1 ON l1.series_id = a.series_id AND l1.ts = CAST(CASE a.frequency
    WHEN 'Q' THEN a.ts - INTERVAL 3 MONTH WHEN 'M' THEN a.ts - INTERVAL 1 MONTH ELSE a.ts - INTERVAL 7 DAY END AS DATE)
LEFT JOIN final ls ON ls.series_id = a.series_id AND ls.ts = CAST(CASE a.frequency
    WHEN 'W' THEN a.ts - INTERVAL 364 DAY ELSE a.ts - INTERVAL 12 MONTH END AS DATE)
LEFT JOIN final ls1 ON ls1.series_id = a.series_id AND ls1.ts = CAST(CASE a.frequency
    WHEN 'Q' THEN a.ts - INTERVAL 15 MONTH WHEN 'M' THEN a.ts - INTERVAL 13 MONTH ELSE a.ts - INTERVAL 371 DAY END AS DATE)
"""


def seasonal_difference(spark: SparkSession, root: str) -> DataFrame:
    """``(1 - L)(1 - L^s) v`` with s = 4, 12 or 52 by frequency, in calendar periods."""
    full = _on_calendar(spark, root)
    w = Window.partitionBy("series_id").orderBy("pidx")
    f = F.col("frequency")

    def lag_s(extra):
        return (F.when(f == "Q", F.lag("value", 4 + extra).over(w))
                .when(f == "M", F.lag("value", 12 + extra).over(w))
                .when(f == "W", F.lag("value", 52 + extra).over(w)))

    diff = F.col("value") - F.lag("value", 1).over(w) - lag_s(0) + lag_s(1)
    return (full.select("series_id", "ts", "value", diff.alias("diff"))
            .filter(F.col("value").isNotNull()))


# Reference SQL (DuckDB, tables as views by name) for mixed_frequency_panel.
MIXED_FREQUENCY_PANEL_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (SELECT s.region_code, s.concept, f.ts, f.value FROM final f JOIN series s USING (series_id)
      WHERE s.concept IN ('indprod', 'unemployment', 'gdp_real')),
bounds AS (SELECT region_code, min(ts) AS lo, max(ts) AS hi FROM f WHERE concept IN ('indprod', 'unemployment')
           GROUP BY region_code),
cal AS (SELECT region_code, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH))
               AS DATE) AS ts FROM bounds)
SELECT c.region_code, c.ts, ip.value AS ip, ur.value AS ur,
       CASE WHEN month(c.ts) IN (3, 6, 9, 12) THEN g.value END AS gdp
FROM cal c
LEFT JOIN f ip ON ip.region_code = c.region_code AND ip.ts = c.ts AND ip.concept = 'indprod'
LEFT JOIN f ur ON ur.region_code = c.region_code AND ur.ts = c.ts AND ur.concept = 'unemployment'
LEFT JOIN f g ON g.region_code = c.region_code AND g.concept = 'gdp_real'
             AND g.ts = CAST(c.ts - INTERVAL 2 MONTH AS DATE)
"""


def mixed_frequency_panel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ip and ur per region, with quarterly GDP placed in the quarter's third month."""
    p = panel(spark, root, concepts=["indprod", "unemployment", "gdp_real"])
    monthly = (p.filter(F.col("concept").isin("indprod", "unemployment"))
               .groupBy("region_code", "ts")
               .agg(F.max(F.when(F.col("concept") == "indprod", F.col("value"))).alias("ip"),
                    F.max(F.when(F.col("concept") == "unemployment", F.col("value"))).alias("ur")))
    bounds = monthly.groupBy("region_code").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    months = bounds.select("region_code", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("ts"))
    gdp = (p.filter(F.col("concept") == "gdp_real")
           .groupBy("region_code", F.add_months("ts", 2).alias("ts"))
           .agg(F.max("value").alias("gdp")))
    return (months.join(monthly, ["region_code", "ts"], "left")
            .join(gdp, ["region_code", "ts"], "left")
            .select("region_code", "ts", "ip", "ur",
                    F.when(F.month("ts").isin(3, 6, 9, 12), F.col("gdp")).alias("gdp")))


def _committee(spark: SparkSession, root: str, source: str = "committee") -> DataFrame:
    return read_table(spark, root, "recessions").filter(F.col("source") == source)


# Reference SQL (DuckDB, tables as views by name) for tag_recessions.
TAG_RECESSIONS_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT f.series_id, f.ts, f.value, min(r.interval_id) IS NOT NULL AS in_recession, min(r.interval_id) AS interval_id
FROM final f LEFT JOIN recessions r
  ON r.source = 'committee' AND r.start_date <= f.ts AND (r.end_date IS NULL OR f.ts <= r.end_date)
GROUP BY f.series_id, f.ts, f.value
"""


def tag_recessions(spark: SparkSession, root: str, source: str = "committee") -> DataFrame:
    """Flag each final observation inside a dated contraction, without duplicating rows."""
    fin = src.final_values(read_table(spark, root, "observations")).select("series_id", "ts", "value")
    return tag_intervals(fin, _committee(spark, root, source)) \
        .select("series_id", "ts", "value", "in_recession", "interval_id")


# Reference SQL (DuckDB, tables as views by name) for recession_profile.
RECESSION_PROFILE_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
f AS (SELECT f.series_id, f.ts, f.value, s.frequency FROM final f JOIN series s USING (series_id)
      WHERE s.concept IN ('gdp_real', 'indprod')),
g AS (SELECT a.series_id, a.ts,
             100 * (CASE a.frequency WHEN 'Q' THEN 4 ELSE 12 END) * (ln(a.value) - ln(p.value)) AS growth
      FROM f a JOIN f p ON p.series_id = a.series_id AND p.ts = CAST(CASE a.frequency
          WHEN 'Q' THEN a.ts - INTERVAL 3 MONTH ELSE a.ts - INTERVAL 1 MONTH END AS DATE)
      WHERE a.value > 0 AND p.value > 0),
tagged AS (
    SELECT g.*, CASE WHEN EXISTS (SELECT 1 FROM recessions r WHERE r.source = 'committee' AND r.start_date <= g.ts
                                  AND (r.end_date IS NULL OR g.ts <= r.end_date))
                     THEN 'recession' ELSE 'expansion' END AS regime
    FROM g)
SELECT series_id, regime, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share,
       avg(growth) AS mean, stddev_samp(growth) AS sd, min(growth) AS min, max(growth) AS max
FROM tagged GROUP BY series_id, regime
"""


def recession_profile(spark: SparkSession, root: str, source: str = "committee") -> DataFrame:
    """Growth statistics in contraction and expansion periods per series."""
    from tidemark.plans.common import with_growth
    p = with_growth(panel(spark, root, concepts=["gdp_real", "indprod"]), 100.0, annualize=True, name="g")
    g = tag_intervals(p.filter(F.col("g").isNotNull()).select("series_id", "ts", "g"),
                      _committee(spark, root, source))
    g = g.withColumn("regime", F.when(F.col("in_recession"), "recession").otherwise("expansion"))
    stats = g.groupBy("series_id", "regime").agg(
        F.count("*").alias("n"), F.avg("g").alias("mean"), F.stddev_samp("g").alias("sd"),
        F.min("g").alias("min"), F.max("g").alias("max"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("series_id"))
    return stats.select("series_id", "regime", "n", share.alias("share"), "mean",
                        F.when(F.col("n") > 1, F.col("sd")).alias("sd"), "min", "max")


# Reference SQL (DuckDB, tables as views by name) for resample_quarterly.
RESAMPLE_QUARTERLY_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT f.series_id, CAST(date_trunc('quarter', f.ts) AS DATE) AS quarter, avg(f.value) AS mean,
       CAST(count(*) AS INTEGER) AS n_values,
       CASE WHEN s.frequency = 'M' THEN count(*) = 3 ELSE count(*) >= 13 END AS complete
FROM final f JOIN series s USING (series_id)
WHERE s.frequency IN ('M', 'W')
GROUP BY f.series_id, date_trunc('quarter', f.ts), s.frequency
"""


def resample_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly means of monthly and weekly series, labelled by quarter start."""
    p = panel(spark, root, frequencies=["M", "W"])
    q = p.groupBy("series_id", F.trunc("ts", "quarter").alias("quarter")).agg(
        F.avg("value").alias("mean"), F.count("*").cast("int").alias("n_values"),
        F.first("frequency").alias("frequency"))
    complete = F.when(F.col("frequency") == "M", F.col("n_values") == 3).otherwise(F.col("n_values") >= 13)
    return q.select("series_id", "quarter", "mean", "n_values", complete.alias("complete"))


# Reference SQL (DuckDB, tables as views by name) for standardize_series.
STANDARDIZE_SERIES_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT series_id, ts, value,
       CASE WHEN count(*) OVER s >= 2 AND stddev_samp(value) OVER s > 0
            THEN (value - avg(value) OVER s) / stddev_samp(value) OVER s END AS z
FROM final WINDOW s AS (PARTITION BY series_id)
"""


def standardize_series(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of each series by its own mean and sample deviation."""
    fin = src.final_values(read_table(spark, root, "observations")).select("series_id", "ts", "value")
    w = Window.partitionBy("series_id")
    sd = F.stddev_samp("value").over(w)
    n = F.count("value").over(w)
    z = F.when((n >= 2) & (sd > 0), (F.col("value") - F.avg("value").over(w)) / sd)
    return fin.select("series_id", "ts", "value", z.alias("z"))


# Reference SQL (DuckDB, tables as views by name) for yield_inversion_episodes.
YIELD_INVERSION_EPISODES_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
wide AS (
    SELECT s.region_code, f.ts, max(CASE WHEN s.concept = 'yield_10y' THEN f.value END) AS y,
           max(CASE WHEN s.concept = 'bill_3m' THEN f.value END) AS b
    FROM final f JOIN series s USING (series_id) WHERE s.concept IN ('yield_10y', 'bill_3m')
    GROUP BY s.region_code, f.ts),
months AS (
    SELECT region_code, ts, y - b AS spread, row_number() OVER (PARTITION BY region_code ORDER BY ts) AS i,
           max(ts) OVER (PARTITION BY region_code) AS last_ts
    FROM wide WHERE y IS NOT NULL AND b IS NOT NULL),
neg AS (
    SELECT *, i - row_number() OVER (PARTITION BY region_code ORDER BY ts) AS g FROM months WHERE spread < 0)
SELECT region_code, min(ts) AS start_ts, max(ts) AS end_ts, CAST(count(*) AS INTEGER) AS n_months,
       min(spread) AS min_spread, max(ts) = max(last_ts) AS open
FROM neg GROUP BY region_code, g
"""


def yield_inversion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months with the ten-year yield below the three-month bill, per region."""
    p = panel(spark, root, concepts=["yield_10y", "bill_3m"])
    both = (p.groupBy("region_code", "ts")
            .agg(F.max(F.when(F.col("concept") == "yield_10y", F.col("value"))).alias("y10"),
                 F.max(F.when(F.col("concept") == "bill_3m", F.col("value"))).alias("b3"))
            .dropna(subset=["y10", "b3"])
            .withColumn("spread", F.col("y10") - F.col("b3")))
    w = Window.partitionBy("region_code").orderBy("ts")
    both = both.withColumn("rn", F.row_number().over(w)) \
        .withColumn("last_rn", F.max("rn").over(Window.partitionBy("region_code")))
    neg = both.filter(F.col("spread") < 0)
    neg = neg.withColumn("grp", F.col("rn") - F.row_number().over(w))
    ep = neg.groupBy("region_code", "grp").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count("*").cast("int").alias("n_months"), F.min("spread").alias("min_spread"),
        F.max("rn").alias("_end_rn"), F.first("last_rn").alias("_last"))
    return ep.select("region_code", "start_ts", "end_ts", "n_months", "min_spread",
                     (F.col("_end_rn") == F.col("_last")).alias("open"))


# Reference SQL (DuckDB, tables as views by name) for weekly_to_monthly.
WEEKLY_TO_MONTHLY_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1),
claims AS (
    SELECT s.region_code, CAST(date_trunc('month', f.ts) AS DATE) AS month, avg(f.value) AS claims_mean,
           CAST(count(*) AS INTEGER) AS n_weeks
    FROM final f JOIN series s USING (series_id) WHERE s.concept = 'jobless_claims' GROUP BY 1, 2),
unemp AS (
    SELECT s.region_code, f.ts AS month, f.value AS unemployment
    FROM final f JOIN series s USING (series_id) WHERE s.concept = 'unemployment')
SELECT c.region_code, c.month, c.claims_mean, c.n_weeks, u.unemployment
FROM claims c LEFT JOIN unemp u USING (region_code, month)
"""


def weekly_to_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean of weekly jobless claims beside the monthly unemployment rate."""
    p = panel(spark, root, concepts=["jobless_claims", "unemployment"])
    claims = (p.filter(F.col("concept") == "jobless_claims")
              .groupBy("region_code", F.trunc("ts", "month").alias("month"))
              .agg(F.avg("value").alias("claims_mean"), F.count("*").cast("int").alias("n_weeks")))
    ur = (p.filter(F.col("concept") == "unemployment")
          .groupBy("region_code", F.col("ts").alias("month")).agg(F.max("value").alias("unemployment")))
    return claims.join(ur, ["region_code", "month"], "left") \
        .select("region_code", "month", "claims_mean", "n_weeks", "unemployment")


# Reference SQL (DuckDB, tables as views by name) for train_test_split.
TRAIN_TEST_SPLIT_SQL = """
WITH final AS (
    SELECT series_id, ts, value FROM (
        SELECT series_id, ts, value,
               row_number() OVER (PARTITION BY series_id, ts ORDER BY released_at DESC, release DESC) AS rn
        FROM observations WHERE value IS NOT NULL AND NOT isnan(value)) WHERE rn = 1)
SELECT series_id,
       count(*) FILTER (WHERE ts < DATE '2016-01-01') AS n_train,
       count(*) FILTER (WHERE ts >= DATE '2016-01-01') AS n_test,
       max(ts) FILTER (WHERE ts < DATE '2016-01-01') AS last_train_ts,
       min(ts) FILTER (WHERE ts >= DATE '2016-01-01') AS first_test_ts
FROM final GROUP BY series_id
"""


def train_test_split(spark: SparkSession, root: str, cutoff: str = "2016-01-01") -> DataFrame:
    """Training and test sizes around a cutoff date, per series."""
    fin = src.final_values(read_table(spark, root, "observations"))
    c = F.lit(cutoff).cast("date")
    train = F.col("ts") < c
    return fin.groupBy("series_id").agg(
        F.count(F.when(train, 1)).alias("n_train"), F.count(F.when(~train, 1)).alias("n_test"),
        F.max(F.when(train, F.col("ts"))).alias("last_train_ts"),
        F.min(F.when(~train, F.col("ts"))).alias("first_test_ts"))
