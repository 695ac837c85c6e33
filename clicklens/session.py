"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Input splits and post-shuffle partitions of about 256 MB; adaptive
    # execution merges small shuffle partitions, so the initial shuffle
    # partition count can be set high for large inputs.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Stream state (running totals, seen record ids) lives in RocksDB, off
    # the JVM heap, so large key sets do not pressure executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "clicklens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Event-time logic assumes ``spark.sql.session.timeZone=UTC``; adaptive
    execution coalesces small shuffles and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change settings of the session for a while, then restore them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged data and job outputs.

    It is the cluster's ``spark.checkpoint.dir`` (as set on the context or
    in the configuration). Jobs never fall back to a machine-local folder:
    on a cluster every executor must see the same path.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all "
                "executors share (for example an HDFS or object-store path)")
        # set at run time only: apply it to the context, which DataFrame
        # checkpoints use
        spark.sparkContext.setCheckpointDir(configured)
        root = spark.sparkContext.getCheckpointDir() or configured
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
