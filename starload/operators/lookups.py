"""Dimension membership and key lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.measures import default_payment


def payment_pairs(sales: DataFrame) -> DataFrame:
    """Distinct (payment, loyalty_card) pairs with a missing payment read as cash.

    NULL and 'cash' merge; '' and case or space variants stay apart.
    """
    return sales.select(
        default_payment("payment").alias("payment"), "loyalty_card"
    ).distinct()


def new_members(candidates: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidate rows with no dimension row equal on ``keys``, NULL matching NULL."""
    c, d = candidates.alias("c"), dimension.select(*keys).alias("d")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"c.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys],
    )
    return c.join(d, cond, "left_anti")


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Set difference ``a - b``: distinct rows of ``a`` absent from ``b``, NULL equal to NULL."""
    return a.subtract(b.select(*a.columns))


def natural_key_map(dimension: DataFrame, natural_key: str, key_column: str, out: str) -> DataFrame:
    """One row per natural key with its smallest surrogate key.

    A dimension that holds a natural key twice (an earlier rerun appended it
    again) must not multiply the fact rows that look it up.
    """
    return dimension.groupBy(natural_key).agg(F.min(key_column).alias(out))


def lookup_product_key(
    sales: DataFrame, dim_product: DataFrame, out: str = "product_fk"
) -> DataFrame:
    """Attach the product key by exact product_id; unknown or NULL ids get NULL.

    The map side is left to adaptive execution: broadcast when its measured size
    is small, a sort-merge join otherwise. Spark splits the partition of a hot
    product only if both sides are shuffled for the join itself. The map is
    already dealt by product_id, so the join has a second key that differs from it:
    the id's length, which is equal whenever the ids are.
    """
    size = F.length("product_id").alias("_id_length")
    keys = natural_key_map(dim_product, "product_id", "product_pk", out).select("product_id", out, size)
    return sales.select("*", size).join(keys, ["product_id", "_id_length"], "left").select(*sales.columns, out)


def lookup_payment_key(
    sales: DataFrame,
    dim_payment: DataFrame,
    null_safe: bool = False,
    out: str = "payment_fk",
) -> DataFrame:
    """Attach the payment key of (coalesce(payment, 'cash'), loyalty_card).

    With ``null_safe=False`` loyalty compares with plain equality, so a NULL
    loyalty flag never matches. Spark broadcasts the dimension if its stored
    size is small, as a junk dimension's is; then hot payment values cause no skew.
    """
    dim = dim_payment.select(
        F.col("payment").alias("_dim_payment"),
        F.col("loyalty_card").alias("_dim_loyalty"),
        F.col("payment_pk").alias(out),
    )
    loyalty_match = (
        F.col("loyalty_card").eqNullSafe(F.col("_dim_loyalty"))
        if null_safe
        else F.col("loyalty_card") == F.col("_dim_loyalty")
    )
    cond = (default_payment("payment") == F.col("_dim_payment")) & loyalty_match
    return sales.join(dim, cond, "left").select(*sales.columns, out)
