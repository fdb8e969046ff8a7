"""Relational sources and sinks over JDBC: the source tables as the shop database holds them.

Reads split a numeric column into ranges read in parallel, one connection per
partition, and the delta predicate is pushed into each range's query, so the
database returns only new rows. Timestamps without a zone are read as
``TIMESTAMP_NTZ`` so that sub-second marks compare exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.delta import LoadSpec, delta_filter

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _checked(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table or column name: {name!r}")
    return name


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    column_types: str | None = None,
) -> None:
    """Write ``df`` to a database table, in batches per partition; ``column_types`` overrides DDL types."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", _checked(table))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.options(**(properties or {})).mode(mode).save()


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str] | None = None):
    """Smallest and largest value of a numeric column, computed by the database."""
    q = f"(SELECT min({_checked(column)}) AS lo, max({_checked(column)}) AS hi FROM {_checked(table)}) bounds"
    row = (
        spark.read.format("jdbc").option("url", url).option("dbtable", q).options(**(properties or {})).load().first()
    )
    return row[0], row[1]


def read_increment(
    spark: SparkSession,
    url: str,
    table: str,
    spec: LoadSpec,
    mark: str | None,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of a database table above the mark, read as ``partitions`` parallel ranges of ``partition_column``.

    The range bounds only split the work; rows outside them are still read by
    the first and last range.
    """
    source = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", _checked(table))
        .option("partitionColumn", _checked(partition_column))
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("preferTimestampNTZ", "true")
        .option("pushDownPredicate", "true")
        .options(**(properties or {}))
        .load()
    )
    # Column names resolve without regard to case, as databases that fold names to upper case need.
    return delta_filter(source.select(*[F.col(c).alias(c) for c in spec.columns]), spec, mark)
