"""Session helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write tables put them under this folder, because every executor
    can reach it and it outlives a lost executor. The value comes from the
    session: the ``spark.checkpoint.dir`` setting, else the SparkContext's
    checkpoint directory, else the SQL warehouse directory, where the session
    keeps its managed tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder if it has no target yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/starload/{purpose}-{uuid.uuid4().hex[:12]}"
