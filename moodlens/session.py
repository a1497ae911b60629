"""Spark session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamp text, adaptive execution for
# runtime re-planning of joins and skewed partitions, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "moodlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and streaming progress.

    It is ``spark.checkpoint.dir`` as the cluster names it (read from the session, never
    invented here). When that is unset, a ``moodlens`` folder below the session's table
    warehouse (``spark.sql.warehouse.dir``, shared storage on a cluster) is used and made the
    checkpoint folder of the context.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/moodlens"
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def folder_key(data_dir: str) -> str:
    """A short name for a data folder, for what is kept per folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the shared checkpoint folder, for one run."""
    return work_path(spark, "runs", f"{prefix}-{uuid.uuid4().hex[:12]}")
