"""Spark session and shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tyrebook",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution, UTC clock and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered; on a cluster the setting is required.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="tyrebook-checkpoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty output folder for one job run under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tyrebook-runs/{name}-{uuid.uuid4().hex[:12]}"


def strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def local_path_exists(path: str) -> bool:
    return os.path.exists(strip_scheme(path))


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint, computing it only once.

    The data is cached while the checkpoint is written (otherwise the write
    recomputes it), then released; the result reads the checkpoint files in
    the shared checkpoint folder, so a lost executor does not lose it.
    """
    from pyspark import StorageLevel
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def keep(name: str, make):
    """Computes an intermediate result once for all that use it; jobs put their run folder in its place."""
    return materialize(make())
