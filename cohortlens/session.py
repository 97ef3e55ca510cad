"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables (merged run history, CSV exports,
stream checkpoints) write them under the folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder:
callers that run outside a cluster (tests, local trials) set the option
themselves before calling a job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for all date/hour bucketing,
# adaptive execution for runtime coalescing and skew splitting, no web UI,
# and streaming state kept in RocksDB so large keyed state spills to disk
# instead of living on the executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohortlens", extra: dict | None = None) -> SparkSession:
    """Return a session with the library's settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset, because a job that writes state must not guess
    a location that other executors cannot see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that persist state")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([checkpoint_root(spark), "cohortlens", *parts])


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job keeps its output over the tables in ``data_dir``.  The path
    is the same in every run, so a rerun replaces the output."""
    tables = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "outputs", tables, name)


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
