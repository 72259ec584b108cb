"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "tidemark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    _ship_package(spark)
    return spark


_SHIPPED: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, once per Spark application.

    Workers unpickle the package's pandas UDFs by module name, so the package
    is zipped and added with ``addPyFile``, whatever the master.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="tidemark-pkg-"), "tidemark")
    archive = shutil.make_archive(base, "zip", os.path.dirname(pkg), "tidemark")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


attach = _ship_package


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A cluster names it in ``spark.checkpoint.dir``. Only when that setting is
    absent (local runs and tests) is a fresh folder created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="tidemark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for written tables under the shared checkpoint folder."""
    root = spark.conf.get("tidemark.output.dir", None) or f"{checkpoint_dir(spark)}/tidemark-out"
    suffix = f"-{uuid.uuid4().hex[:8]}" if fresh else ""
    return f"{root.rstrip('/')}/{name}{suffix}"


def table_store(spark: SparkSession, name: str, root: str) -> str:
    """The folder in which a job keeps its state for the tables under ``root``, the same on every call of an application.

    To go on in a later application, pass the job a store of your own.
    """
    return work_dir(spark, f"{name}-{zlib.crc32(root.rstrip('/').encode()):08x}")
