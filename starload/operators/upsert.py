"""Keyed merges of a batch into a table, and what a merge changed.

The target keeps only keys the batch does not bring, and the batch rows are
added whole. Spark chooses the join by the sizes of both sides: the keys of a small
batch are broadcast, so the target is not shuffled; else both sides are shuffled
once on the key. If the merged rows must be dealt to tasks anyway, the merge happens
after that one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.operators.dedup import first_per_key


def upsert(target: DataFrame, batch: DataFrame, key: str | Sequence[str], part: Column | None = None) -> DataFrame:
    """Insert the batch's new keys and replace every column of the keys it already holds.

    The incoming row wins even when it is older or holds NULLs; nothing is
    deleted. ``batch`` must hold one row per key.

    ``part`` is a function of the key. If it is given, ``target`` must hold one row per
    key too, and each part of the merged rows is in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if part is not None:
        old = target.withColumn("_incoming", F.lit(False))
        new = batch.select(*target.columns).withColumn("_incoming", F.lit(True))
        dealt = old.unionByName(new).withColumn("_part", part).repartition("_part")
        return first_per_key(dealt, [*keys, "_part"], [F.col("_incoming").desc()]).drop("_incoming", "_part")
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def rows_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when two aliased rows agree on every column, NULL equal to NULL."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns],
    )


def change_log(before: DataFrame, batch: DataFrame, key: str, order_column: str) -> DataFrame:
    """What upserting ``batch`` into ``before`` does, one row per batch key.

    ``action`` is 'insert' for a new key and 'update' for a known one;
    ``same_row`` tells whether the replacing row equals the old one in every
    column; ``older`` whether its ``order_column`` is earlier than the old one's
    (NULL for inserts).
    """
    old = before.alias("old")
    new = batch.alias("new")
    found = F.col(f"old.{key}").isNotNull()
    return new.join(old, F.col(f"new.{key}") == F.col(f"old.{key}"), "left").select(
        F.col(f"new.{key}").alias(key),
        F.when(found, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        (found & rows_equal("new", "old", before.columns)).alias("same_row"),
        F.when(found, F.col(f"new.{order_column}") < F.col(f"old.{order_column}")).alias("older"),
    )
