"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings for a session that runs the warehouse jobs.  Timestamps are
# wall-clock UTC, and adaptive execution re-plans joins and partition counts
# from the real sizes at run time, splitting skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: text times are UTC wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session.  A local session that names none gets a fresh
    local folder; on a cluster, executors would not see such a folder, so a
    missing setting is an error there.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-checkpoints-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def send_few_rows(spark: SparkSession, most: int = 1_000) -> None:
    """Send at most ``most`` rows at a time between Spark and Python.

    Both sides hold several copies of a batch, so ten thousand whole documents
    (Spark's default) take hundreds of megabytes of an executor.  A smaller
    setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    if now <= 0 or now > most:  # 0 and less mean no limit
        spark.conf.set(key, most)


def together(*steps: Callable[[], object], most: int | None = None) -> list:
    """Run independent steps side by side, at most ``most`` at a time, so that they share the cluster's cores."""
    if not steps:
        return []
    with ThreadPoolExecutor(most or len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]
