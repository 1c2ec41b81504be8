"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for: ANSI arithmetic, UTC timestamps, AQE
# (coalescing small shuffles and splitting skewed join partitions), Arrow
# batches for the few Python stages, and a small file open cost so modest
# inputs still split into one task per row group (large inputs are split by
# spark.sql.files.maxPartitionBytes as usual).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def build_session(master: str | None = None, app_name: str = "courtside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints that every executor can reach.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session without either gets a fresh folder of its own, since a
    machine-local folder is useless to a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.applicationId in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[sc.applicationId]
    checkpoints = sc.getCheckpointDir()
    if checkpoints:
        return checkpoints.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="courtside-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[sc.applicationId] = root
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root (created by its first write)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
