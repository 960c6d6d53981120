"""Spark session and shared-storage helpers.

Jobs that store tables, stream with checkpoints or cut lineage need a folder
that every executor can reach.  The cluster names it in ``spark.checkpoint.dir``
(or ``SparkContext.setCheckpointDir``).  Only a local-mode session without that
setting gets a fresh private folder, so tests and single-machine runs work
without configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "complaintlens", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Streaming state (seen rows, per-month counts) grows with the feed:
        # keep it in RocksDB on local disk, checkpointed to the shared folder.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "stored tables and stream checkpoints are kept there"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="complaintlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root, one per job run."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
