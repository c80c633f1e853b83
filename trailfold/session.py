"""Spark session settings the jobs are tuned for, and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution (coalescing of
# small shuffle partitions and splitting of skewed join partitions).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trailfold", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with SESSION_CONF applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The folder comes from `spark.checkpoint.dir`, which a cluster points at
    shared storage; jobs never fall back to a machine-local folder. Each call
    returns a new, unique path, so concurrent or repeated runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for state")
    return os.path.join(base.rstrip("/"), "trailfold", purpose, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, taken from `spark.checkpoint.dir`.

    Iterative jobs cut their lineage with `DataFrame.checkpoint()`, which
    needs the SparkContext's checkpoint folder. When only the session setting
    is present it is applied to the context; with neither, the job stops
    rather than fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared folder")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir()
