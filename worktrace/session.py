"""Spark session and shared-storage helpers.

Jobs never pick a machine-local folder for intermediate or scratch output.
They use the shared folder that the cluster names in ``spark.checkpoint.dir``.
Only a local master (a laptop or a test) may leave it unset; then
:func:`ensure_checkpoint_dir` sets one under the system temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "worktrace", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and skew-join splitting handles hot logins; the UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def default_checkpoint_dir(master: str) -> str:
    """A new temporary folder for a local master; any other must name a shared folder itself."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
    return tempfile.mkdtemp(prefix="worktrace-ckpt-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only for a local master that names none."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = default_checkpoint_dir(spark.sparkContext.master)
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/worktrace-{label}-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))

