"""First row per key in a given order, and the latest-row order that the fact load uses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency_order(columns: Sequence[str], key: str, order_column: str) -> list[Column]:
    """Newest first with NULL counted as newest, ties broken by every other column ascending.

    The tie-break makes the winner of an id a function of the rows alone, not of
    their arrival order or partitioning.
    """
    rest = [c for c in columns if c not in (key, order_column)]
    return [F.col(order_column).desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in rest]


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key in ``order``, as ``DISTINCT ON (key) ... ORDER BY``.

    ``row_number() = 1`` plans as a partial top-1 per key before the shuffle and
    a final one after it (``WindowGroupLimit``), so a key with many rows sends at
    most one row per map task through the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str, order_column: str) -> DataFrame:
    """Keep the newest row of every key under :func:`recency_order`."""
    return first_per_key(df, key, recency_order(df.columns, key, order_column))


def key_recency_order(df: DataFrame, key: str, order_column: str) -> list[Column]:
    """Global sort order: key ascending, then the latest-row order within a key."""
    return [F.col(key).asc_nulls_first()] + recency_order(df.columns, key, order_column)
