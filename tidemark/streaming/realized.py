"""Daily realized variance from a trade feed, emitted once each day is complete.

The feed arrives in ``received_at`` order. A trade received more than an
hour after its trade time is late and discarded. Because arrivals are
ordered, once the feed has delivered a row received later than one hour
past the end of a UTC day, every further row for that day would be late:
the day is complete and its realized variance can be computed exactly.

Each micro-batch stages its kept trades in a table partitioned by day
(under the micro-batch's own folder), records its arrival clock and the
days it touched, and then computes every newly complete day from the
staged trades with the same batch operators as the table job. That final
step is an ordinary distributed Spark job over one day's partition: the
median filter uses per-price counts and the bars are hash aggregates, so
the most traded instrument is never gathered into one task.

Every write is keyed by the micro-batch id or by the day and overwrites,
so a micro-batch replayed after a stop replaces what it wrote before, and
a day recomputed twice replaces its own partition: nothing is counted
twice. ``flush`` computes the days still open when the feed pauses or ends.
If on-time trades of an emitted day arrive later, after a flush or out of
order, the day is computed again from all its trades.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_day
from tidemark.operators import intraday as ti

LATE_MICROS = 3600 * 1_000_000

# Reference SQL (DuckDB, tables as views by name) for the final result of the feed job: the batch
# realized variance over trades received at most one hour after their trade time; times in UTC.
STREAM_REALIZED_VARIANCE_SQL = """
WITH once AS (
    SELECT * FROM (
        SELECT t.*, row_number() OVER (PARTITION BY tick_id ORDER BY received_at, ts) AS rn FROM ticks t
        WHERE epoch_us(received_at) - epoch_us(ts) <= 3600000000)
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
MAX_RECORDS_PER_FILE = 5_000_000
STAGE_COLS = ["tick_id", "instrument_id", "ts", "price", "size", "venue", "cond"]


def on_time(max_delay_micros: int = LATE_MICROS):
    return (F.unix_micros("received_at") - F.unix_micros("ts")) <= max_delay_micros


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class DailyRealizedVariance:
    """Staging, day completion and emission for one feed, under ``state_dir`` and ``out_dir``."""

    def __init__(self, state_dir: str, out_dir: str, max_delay_micros: int = LATE_MICROS):
        self.state = state_dir.rstrip("/")
        self.out = out_dir.rstrip("/")
        self.delay = max_delay_micros

    # one micro-batch ------------------------------------------------------
    def step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            kept = batch.filter(on_time(self.delay)).select(*STAGE_COLS).withColumn("day", utc_day("ts"))
            # every task writes its own files per day: a busy day is never gathered into one task
            (kept.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("day")
             .parquet(f"{self.state}/staged/batch_id={batch_id}"))
            clock = batch.agg(F.max("received_at")).first()[0]
            days = kept.select("day").distinct().withColumn("clock", F.lit(clock).cast("timestamp"))
            always = spark.createDataFrame([(None, clock)], "day date, clock timestamp")
            (days.unionByName(always)
             .write.mode("overwrite").parquet(f"{self.state}/progress/batch_id={batch_id}"))
        finally:
            batch.unpersist()
        self.emit(spark, batch_id, final=False)

    # completion -----------------------------------------------------------
    def _pending_days(self, spark: SparkSession, final: bool) -> list[dt.date]:
        if not _exists(spark, f"{self.state}/progress"):
            return []
        prog = spark.read.parquet(f"{self.state}/progress")
        clock = prog.agg(F.max("clock")).first()[0]
        days = prog.filter(F.col("day").isNotNull()).groupBy("day").agg(F.max("batch_id").alias("staged"))
        if _exists(spark, f"{self.state}/emitted"):
            # A day is open again once a later micro-batch brings trades for it.
            done = spark.read.parquet(f"{self.state}/emitted").groupBy("day").agg(F.max("through").alias("through"))
            days = days.join(done, "day", "left").filter(F.col("through").isNull() | (F.col("staged") > F.col("through")))
        # The set of trading days is a calendar, not data: a few hundred dates at most.
        pending = sorted(r.day for r in days.collect())
        if final or clock is None:
            return pending
        limit = clock - dt.timedelta(microseconds=self.delay)
        return [d for d in pending if dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) < limit]

    def emit(self, spark: SparkSession, batch_id: int, final: bool) -> list[dt.date]:
        days = self._pending_days(spark, final)
        if not days:
            return []
        staged = spark.read.parquet(f"{self.state}/staged").filter(F.col("day").isin(days))
        rv = ti.realized_variance(ti.clean_trades(staged.drop("batch_id", "day")))
        (rv.select("instrument_id", "n_returns", "rv", "rvol", "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.out))
        tag = f"final-{uuid.uuid4().hex[:8]}" if final else str(batch_id)
        through = spark.read.parquet(f"{self.state}/progress").agg(F.max("batch_id")).first()[0]
        marks = spark.createDataFrame([(d, int(through)) for d in days], "day date, through bigint")
        marks.write.mode("overwrite").parquet(f"{self.state}/emitted/batch_id={tag}")
        return days

    def flush(self, spark: SparkSession) -> list[dt.date]:
        """Emit every day with trades not yet counted; call when the feed pauses or ends."""
        return self.emit(spark, -1, final=True)

    def result(self, spark: SparkSession) -> DataFrame:
        schema = "instrument_id bigint, n_returns bigint, rv double, rvol double, day date"
        df = spark.read.parquet(self.out) if _exists(spark, self.out) else spark.createDataFrame([], schema)
        return df.select("instrument_id", "day", "n_returns", "rv", "rvol")

    # running --------------------------------------------------------------
    def run(self, ticks: DataFrame, checkpoint: str, available_now: bool = True,
            processing_time: str | None = None):
        """Start the feed; with ``available_now`` process what is there and return when done."""
        w = ticks.writeStream.foreachBatch(self.step).option("checkpointLocation", checkpoint)
        if available_now:
            q = w.trigger(availableNow=True).start()
            q.awaitTermination()
            return q
        return w.trigger(processingTime=processing_time or "1 minute").start()
