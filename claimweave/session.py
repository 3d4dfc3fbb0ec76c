"""Spark session defaults and shared working folders.

The library never creates its own cluster settings beyond what a job needs:
adaptive execution (runtime re-planning, skew-join splitting, partition
coalescing) and a UTC session clock so dates and timestamps mean the same on
every executor.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "claimweave", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    Without ``master`` and ``shuffle_partitions`` the values of spark-submit
    or the cluster's configuration hold.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only
    when a local session has none does the library create a private scratch
    folder and register it as the checkpoint folder; on a cluster that folder
    would be another one on every machine, so a missing setting is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    scratch = tempfile.mkdtemp(prefix="claimweave-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, job-specific folder under the shared folder."""
    return os.path.join(shared_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex[:12]}")


def table_dir(spark: SparkSession, job: str, base: str) -> str:
    """The folder of a job's tables for one data folder: the same in every run.

    Jobs that replace their last result, or add to a log, write here.
    """
    source = hashlib.sha256(os.path.normpath(base).encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "tables", f"{job}-{source}")
