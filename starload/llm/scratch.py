"""Intermediate tables of one run, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starload.session import new_run_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    This cuts the lineage: later steps don't repeat the work, a lost executor
    costs only its running tasks, and joins see the table's true size.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
