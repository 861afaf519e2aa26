"""Session helpers: building a session for local runs and locating shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "tidewater",
                  driver_memory: str = "12g") -> SparkSession:
    """A session configured for these jobs: AQE on, UTC clock, small shuffle width for local runs.

    In local mode the driver heap is the only heap, so it is sized for model scoring too.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # stream state (seen request ids) lives in RocksDB on local disk, not in the heap
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, models and stream checkpoints of the named analyses go below it, so
    that every executor can reach them and a lost executor loses nothing. Where it is unset, a
    session inside one process gets a temporary folder; on a cluster it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        path = tempfile.mkdtemp(prefix="tidewater-")  # one process: its own disk is shared
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused location below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/tidewater/{kind}/{uuid.uuid4().hex}"
