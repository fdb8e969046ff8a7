"""Versions of a changing record, and the version that held on a given day.

Both operators order rows within a key. Neither gathers more than two rows per
day and key: changes of one day are reduced to the last one first, and the days
asked for are made distinct. So a record that changes often, or a product that
sells a million times a day, costs no more than the calendar has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.dedup import first_per_key


def last_change_per_day(changes: DataFrame, key: str, day: str, order: str) -> DataFrame:
    """The change with the greatest ``order`` of every key and day."""
    return first_per_key(changes, [key, day], [F.col(order).desc()])


def versions(changes: DataFrame, key: str, day: str, values: Sequence[str]) -> DataFrame:
    """One row per version of every key: ``key, valid_from, valid_to, is_current`` and ``values``.

    ``changes`` holds at most one row per key and day, with all values from that
    day on. A change that leaves every value as it was starts no version (NULL
    equals NULL); a value that returns after another does. ``valid_to`` is the
    first day of the next version, itself excluded, and NULL for the last one.
    """
    in_order = Window.partitionBy(key).orderBy(day)
    now = F.struct(*values)
    started = changes.withColumn("_before", F.lag(now).over(in_order)).where(~now.eqNullSafe(F.col("_before")))
    next_start = F.lead(day).over(in_order)
    return started.select(
        key, F.col(day).alias("valid_from"), next_start.alias("valid_to"), next_start.isNull().alias("is_current"), *values
    )


def versions_on_days(days: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """The version of ``key`` that held on ``day``, for every distinct pair of them in ``days``.

    Returns ``key``, ``day`` and the columns of ``history`` after ``valid_from``,
    which are NULL before a key's first version. Pairs with a NULL are left out.
    The days are lined up with the versions' first days and each takes the last
    version before it, so no version is joined to a range of days.
    """
    asked = days.select(key, day).dropna().distinct()
    columns = [c for c in history.columns if c != key]
    starts = history.select(key, F.col("valid_from").alias(day), F.struct(*columns).alias("_version"))
    lined_up = starts.unionByName(asked, allowMissingColumns=True)
    upto = (
        Window.partitionBy(key)
        .orderBy(F.col(day), F.col("_version").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lined_up.withColumn("_held", F.last("_version", ignorenulls=True).over(upto))
        .where(F.col("_version").isNull())
        .select(key, day, "_held.*")
    )
