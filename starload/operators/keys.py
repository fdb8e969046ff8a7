"""Positions in a global order without funnelling rows through one task.

Surrogate keys and ordered listings need the rank of every row in a total
order. A window with no partition would move all rows to a single task, so the
rows are instead range-partitioned on the order, numbered inside each
partition, and shifted by the row count of all earlier partitions. Only one
count per partition is gathered, and the numbering is materialised with a
reliable checkpoint before the offsets are taken, so a recomputed task cannot
see a different split. The result equals a single-task numbering for any
partitioning, because ranks depend on the order alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

# monotonically_increasing_id() holds the partition index above bit 33 and the
# row's position within the partition below it.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    column: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``column`` = ``start`` + 1, 2, ... in ``order``.

    ``order`` must be a total order over the rows for the numbers to be
    deterministic; rows that tie on it (exact copies) take consecutive numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row_id", _ROW_BITS))
        .withColumn("_local", F.col("_row_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1)
        .drop("_row_id")
        .checkpoint(eager=True)
    )
    # One count per partition: the list is bounded by the partition count, not
    # the data, so it is gathered on the driver and the offsets go back as literals.
    sizes = dict(numbered.groupBy("_part").count().collect())
    offsets, running = {}, 0
    for part in sorted(sizes):
        offsets[part] = running
        running += sizes[part]
    if not offsets:
        return numbered.drop("_part", "_local").withColumn(column, F.lit(None).cast("bigint"))
    offset = F.element_at(
        F.create_map(*[F.lit(x).cast("bigint") for kv in offsets.items() for x in kv]), F.col("_part")
    )
    return numbered.withColumn(column, (F.lit(start) + offset + F.col("_local")).cast("bigint")).drop(
        "_part", "_local"
    )


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: Sequence[str],
    key_column: str,
    current_max: int,
) -> DataFrame:
    """Number new dimension members after ``current_max`` in natural-key order.

    ``members`` holds one row per natural key. Keys follow binary text order
    of the key columns, NULLs first, and never depend on partitioning or reruns.

    The members come from joins against the dimension, so they are
    materialised once before numbering: the range partitioner's sampling pass
    and the numbering then read the saved rows instead of joining twice, and
    an empty set of members stops there.
    """
    ensure_checkpoint_dir(members.sparkSession)
    members = members.checkpoint(eager=True)
    if members.isEmpty():
        return members.withColumn(key_column, F.lit(None).cast("bigint"))
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    return number_rows(members, order, key_column, start=current_max)


def current_max_key(dimension: DataFrame, key_column: str) -> int:
    """Largest surrogate key of a dimension, 0 when it is empty."""
    value = dimension.agg(F.max(key_column)).first()[0]
    return int(value) if value is not None else 0
