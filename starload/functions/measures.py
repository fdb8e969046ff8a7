"""Fact-side expressions: payment default, date key and line measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.schemas import MEASURE_TYPE

CASH = "cash"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_payment(c: Column | str = "payment") -> Column:
    """A missing payment method means cash; present values, even '', stay as they are."""
    return F.coalesce(_col(c), F.lit(CASH))


def date_key(c: Column | str = "transactional_date") -> Column:
    """``yyyymmdd`` integer key of a timestamp, read without a zone."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def sales_measures(
    price: Column | str = "price",
    cost: Column | str = "cost",
    quantity: Column | str = "quantity",
) -> dict[str, Column]:
    """Exact, unrounded line revenue, cost and profit; NULL when an input is NULL."""
    total_price = (_col(price) * _col(quantity)).cast(MEASURE_TYPE)
    total_cost = (_col(cost) * _col(quantity)).cast(MEASURE_TYPE)
    return {
        "total_price": total_price,
        "total_cost": total_cost,
        "profit": (total_price - total_cost).cast(MEASURE_TYPE),
    }
