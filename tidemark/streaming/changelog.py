"""A changelog sink for keyed streaming results, and its current view.

Stateful stream operators here emit, per micro-batch, the rows that changed. The sink writes each micro-batch into its own
``batch_id=N`` folder with overwrite, so a batch that is replayed after a failure replaces its own output instead of adding to it.
The current view takes each row from the latest micro-batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def run_to_changelog(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None):
    """Start ``stream`` into the changelog at ``path``; with ``available_now`` wait until the input is drained."""
    conf = stream.sparkSession.conf
    w = (stream.writeStream.outputMode("update").foreachBatch(batch_writer(path))
         .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    # Map state needs this store; a query keeps the setting it starts with.
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)
    try:
        q = w.trigger(**trigger).start()
    finally:
        conf.set(_PROVIDER, before)
    if available_now:
        q.awaitTermination()
    return q


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_view(log: DataFrame, keys: list[str]) -> DataFrame:
    """The latest row of every key in a changelog."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_at", F.row_number().over(latest)).where("_at = 1").drop("_at", "batch_id")
