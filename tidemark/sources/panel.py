"""The clean macro panel: final values, vintages, revisions and catalogues.

Observations arrive as releases: one row per (series_id, ts, release), with
repeats, nulls, NaNs, late arrivals and revisions. The *final* value of a
period is its usable release with the latest ``released_at`` (ties: the
highest ``release``). All reductions here are single hash aggregations on the
key, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.functions.periods import is_period_start, period_index
from tidemark.operators.series_map import spread
from tidemark.sources.files import listing_in_lots
from tidemark.sources.tables import read_table

KEY = ["series_id", "ts"]
# Files are capped by row count instead of gathering a partition value (a frequency, a month of
# releases) into one task, which would not scale with the number of series.
MAX_RECORDS_PER_FILE = 5_000_000


def is_usable(value: str = "value") -> Column:
    return F.col(value).isNotNull() & ~F.isnan(F.col(value))


def usable(obs: DataFrame) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    return obs.filter(is_usable())


def latest_release(df: DataFrame, keys=KEY) -> DataFrame:
    """Per key, the row with the latest released_at, then the highest release."""
    best = F.max(F.struct("released_at", "release", "value")).alias("w")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, F.col("w.value").alias("value"), F.col("w.release").alias("release"),
                    F.col("w.released_at").alias("released_at")))


def final_values(obs: DataFrame) -> DataFrame:
    """(series_id, ts, value, release, released_at): the final value of each period."""
    return latest_release(usable(obs.select("series_id", "ts", "value", "release", "released_at")))


def vintage_values(obs: DataFrame, vintage: str) -> DataFrame:
    """The panel as known at the end of day ``vintage`` (UTC)."""
    cutoff = F.to_timestamp(F.date_add(F.lit(vintage).cast("date"), 1))
    known = usable(obs.select("series_id", "ts", "value", "release", "released_at")) \
        .filter(F.col("released_at") < cutoff)
    return (latest_release(known)
            .select("series_id", "ts", "value", "release", F.lit(vintage).cast("date").alias("vintage")))


def series_attributes(series: DataFrame) -> DataFrame:
    return series.select("series_id", "code", "region_code", "concept", "frequency", "adjusted")


def final_panel(spark: SparkSession, root: str) -> DataFrame:
    """Final values joined with their series attributes and an integer period index.

    The series table is a dimension (a dozen rows per region), so Spark's size
    check broadcasts it; beyond the threshold the join falls back to a shuffle.
    """
    obs = read_table(spark, root, "observations")
    attrs = series_attributes(read_table(spark, root, "series"))
    return (final_values(obs).join(attrs, "series_id")
            .withColumn("pidx", period_index("ts", "frequency")))


# --------------------------------------------------------------------------
# Validation and the stored panel
# --------------------------------------------------------------------------

def classify_releases(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Attach a ``reason`` to every raw release row; null means the row is good."""
    freq = series.select("series_id", F.col("frequency").alias("_freq"))
    joined = obs.join(freq, "series_id", "left")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.isnan("value"), F.lit("nan_value"))
              .when(F.col("_freq").isNull(), F.lit("unknown_series"))
              .when(~is_period_start("ts", "_freq"), F.lit("misaligned_period")))
    return joined.withColumn("reason", reason)


def build_final_panel(obs: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw releases into (panel, quarantine).

    panel: one row per (series_id, ts) with a good row, carrying the final
    release, its value and the number of distinct good release numbers.
    """
    tagged = classify_releases(obs, series)
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_freq")
    good = tagged.filter(F.col("reason").isNull())
    panel = (good.groupBy("series_id", "ts")
             .agg(F.max(F.struct("released_at", "release", "value")).alias("w"),
                  F.countDistinct("release").cast("int").alias("n_releases"),
                  F.first("_freq").alias("frequency"))
             .select("series_id", "ts", F.col("w.value").alias("value"),
                     F.col("w.release").alias("release"), F.col("w.released_at").alias("released_at"),
                     "n_releases", "frequency"))
    return panel, quarantine


def write_final_panel(spark: SparkSession, obs: DataFrame, series: DataFrame, out_dir: str) -> DataFrame:
    """Write the panel (partitioned by frequency) and the quarantine under ``out_dir``.

    Both writes overwrite, and Spark's commit protocol publishes a folder only
    when its job succeeds, so a rerun or a restart after a stop leaves exactly
    one copy of every row. Returns the panel as read back from storage.
    """
    panel, quarantine = build_final_panel(obs, series)
    panel_path, quarantine_path = f"{out_dir}/panel", f"{out_dir}/quarantine"
    (panel.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("frequency").parquet(panel_path))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return (spark.read.parquet(panel_path)
            .select("series_id", "ts", "value", "release", "released_at", "n_releases"))


# --------------------------------------------------------------------------
# Catalogue and revisions
# --------------------------------------------------------------------------

def series_catalog(obs: DataFrame, series: DataFrame) -> DataFrame:
    """One row per series: observation count, span, missing periods inside the span."""
    periods = (usable(obs).groupBy("series_id", "ts").agg(F.lit(1).alias("_one"))
               .groupBy("series_id").agg(F.count("*").alias("n_obs"),
                                         F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    released = obs.groupBy("series_id").agg(F.max("released_at").alias("last_released_at"))
    cat = (series.select("series_id", "code", "concept", "frequency", "units")
           .join(periods, "series_id", "left").join(released, "series_id", "left"))
    span = period_index("last_ts", "frequency") - period_index("first_ts", "frequency") + 1
    n_missing = F.when(F.coalesce(F.col("n_obs"), F.lit(0)) == 0, F.lit(0)) \
        .otherwise(F.greatest(span - F.col("n_obs"), F.lit(0)))
    return cat.select("series_id", "code", "concept", "frequency", "units",
                      F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs"),
                      "first_ts", "last_ts", n_missing.cast("long").alias("n_missing"),
                      "last_released_at")


def revision_summary(obs: DataFrame, series: DataFrame) -> DataFrame:
    """How far first releases sit from final values, per series."""
    per_period = (usable(obs).groupBy("series_id", "ts")
                  .agg(F.min(F.struct("release", "released_at", "value")).alias("first"),
                       F.max(F.struct("released_at", "release", "value")).alias("final")))
    rev = F.col("final.value") - F.col("first.value")
    delay = (F.unix_micros(F.col("first.released_at"))
             - F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(86400e6)
    stats = (per_period.groupBy("series_id")
             .agg(F.count("*").alias("n_periods"),
                  F.count(F.when(rev != 0, 1)).alias("n_revised"),
                  F.avg(rev).alias("mean_revision"),
                  F.avg(F.abs(rev)).alias("mean_abs_revision"),
                  F.max(F.abs(rev)).alias("max_abs_revision"),
                  F.avg(delay).alias("mean_delay_days")))
    return (stats.join(series.select("series_id", "concept"), "series_id")
            .select("series_id", "concept", "n_periods", "n_revised", "mean_revision",
                    "mean_abs_revision", "max_abs_revision", "mean_delay_days"))


# --------------------------------------------------------------------------
# Export
# --------------------------------------------------------------------------

def export_series_files(spark: SparkSession, final: DataFrame, series: DataFrame, out_dir: str) -> DataFrame:
    """Write one folder per series code holding a ``date,<code>`` CSV in date order.

    Each code's rows become one text (a series is short: its span is fixed)
    below its header, and the write overwrites earlier output. Returns the
    rows as read back from the written files.
    """
    rows = final.join(series.select("series_id", "code"), "series_id")
    line = F.concat_ws(",", F.date_format("ts", "yyyy-MM-dd"), F.col("value").cast("string"))
    lines = F.sort_array(F.collect_list(F.struct("ts", line.alias("line"))))["line"]
    texts = rows.groupBy("code").agg(lines.alias("lines")).select(
        "code", F.concat_ws("\n", F.concat(F.lit("date,"), F.col("code")), "lines").alias("value"))
    spread(texts, ["code"]).write.mode("overwrite").partitionBy("code").text(out_dir)
    with listing_in_lots(spark):
        back = spark.read.text(out_dir)
    data = back.filter(~F.col("value").startswith("date,"))
    parts = F.split("value", ",", 2)
    return data.select(F.col("code").cast("string").alias("code"),
                       F.to_date(parts.getItem(0)).alias("date"),
                       parts.getItem(1).cast("double").alias("value"))


# --------------------------------------------------------------------------
# Batch-by-batch upsert
# --------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


LOG_SCHEMA = "series_id bigint, ts date, value double, release int, released_at timestamp, batch int"


def _applied_batches(spark: SparkSession, state_path: str) -> int | None:
    fs, p = _fs(spark, state_path)
    if not fs.exists(p):
        return None
    row = spark.read.parquet(state_path).agg(F.max("batch")).first()
    return row[0]


def merge_release_batches(spark: SparkSession, obs: DataFrame, series: DataFrame, store: str,
                          batches_per_commit: int = 300, stop_after: int | None = None) -> DataFrame:
    """Upsert usable releases into a stored panel, one calendar month of released_at at a time.

    The store is a log partitioned by batch (``yyyymm``) with the latest row per key of each batch; the panel is
    its latest row per key (later released_at, or equal with a higher release). Applying a batch merges its rows with
    those the log already holds for it and rewrites its partition if there is news, so applying it again changes nothing and
    loses nothing.
    Every commit records its last batch in ``<store>/state``. A restart begins with that batch, because more
    rows of the same month may have been released since. Several consecutive batches in one commit give the same log as
    one by one.
    """
    log_path, state_path = f"{store}/log", f"{store}/state"
    known = series.select("series_id")
    rows = (usable(obs.select("series_id", "ts", "value", "release", "released_at"))
            .join(known, "series_id", "left_semi")
            .withColumn("batch", (F.year("released_at") * 100 + F.month("released_at")).cast("int")))
    sizes = {r["batch"]: r["count"] for r in rows.groupBy("batch").count().orderBy("batch").collect()}
    batches = list(sizes)
    # A batch's rows meet in one task, in more only if they exceed a file, so a commit writes few files however many tasks it has.
    parts = 1 + max(sizes.values(), default=0) // MAX_RECORDS_PER_FILE
    done = _applied_batches(spark, state_path)
    pending = [b for b in batches if done is None or b >= done]
    if stop_after is not None:
        pending = pending[:stop_after]
    fs, log_p = _fs(spark, log_path)
    # A commit touches its own batches only, so what the log holds of them is known from the start.
    held = {r[0] for r in spark.read.schema(LOG_SCHEMA).parquet(log_path).select("batch").distinct().collect()} if pending and fs.exists(log_p) else set()
    for i in range(0, len(pending), batches_per_commit):
        group = pending[i:i + batches_per_commit]
        latest = lambda df: (df.groupBy("series_id", "ts", "batch")
                             .agg(F.max(F.struct("released_at", "release", "value")).alias("w")))
        best = latest(rows.filter(F.col("batch").isin(group)))
        if held.intersection(group):
            stored = latest(spark.read.schema(LOG_SCHEMA).parquet(log_path).filter(F.col("batch").isin(group)))
            # Only months with rows that the log lacks are written again.
            news = best.join(stored.withColumnRenamed("w", "_stored"), ["series_id", "ts", "batch"], "left")
            changed = [r[0] for r in news.filter(F.col("_stored").isNull() | (F.col("w") > F.col("_stored")))
                       .select("batch").distinct().collect()]
            best = (best.unionByName(stored).filter(F.col("batch").isin(changed))
                    .groupBy("series_id", "ts", "batch").agg(F.max("w").alias("w")))
        (best.select("series_id", "ts", F.col("w.value").alias("value"),
                     F.col("w.release").alias("release"), F.col("w.released_at").alias("released_at"), "batch")
         .withColumn("part", F.pmod("series_id", F.lit(parts))).transform(spread, ["batch", "part"]).drop("part")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("batch").parquet(log_path))
        spark.createDataFrame([(int(group[-1]),)], "batch int").write.mode("append").parquet(state_path)
    if not fs.exists(log_p):
        return spark.createDataFrame([], "series_id bigint, ts date, value double, release int, released_at timestamp")
    return latest_release(spark.read.schema(LOG_SCHEMA).parquet(log_path).drop("batch"))
