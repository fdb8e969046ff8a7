"""Jobs over the sales lines: payment default, date keys, measures and the latest-row rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import date_key, default_payment, sales_measures
from starload.operators.dedup import key_recency_order
from starload.operators.keys import number_rows
from starload.plans.load_sql import RECENCY_ORDER, SALES_COLUMNS
from starload.plans.retail import latest_sales
from starload.sources.tables import SourceTables


def default_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's raw payment beside the payment with NULL read as cash."""
    s = SourceTables(spark, folder).sales()
    return s.select("transaction_id", "payment", default_payment("payment").alias("payment_default"))


def date_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The yyyymmdd key of every distinct sale timestamp."""
    s = SourceTables(spark, folder).sales()
    stamps = s.select("transactional_date").where(F.col("transactional_date").isNotNull()).distinct()
    return stamps.select("transactional_date", date_key("transactional_date").alias("date_key"))


def sales_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact line revenue, cost and profit of every sale line."""
    s = SourceTables(spark, folder).sales()
    m = sales_measures()
    return s.select(
        "transaction_id",
        "quantity",
        m["total_price"].alias("total_price"),
        m["total_cost"].alias("total_cost"),
        m["profit"].alias("profit"),
    )


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """The winning source row of every transaction id, NULL dates included."""
    return latest_sales(SourceTables(spark, folder).sales())


def order_by_key_recency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its position in (id ascending, newest first) order.

    Positions come from a range-partitioned numbering, so no single task holds
    all rows.
    """
    s = SourceTables(spark, folder).sales()
    numbered = number_rows(s, key_recency_order(s, "transaction_id", "transactional_date"), "position")
    return numbered.select("position", *s.columns)


DEFAULT_PAYMENT_SQL = "SELECT transaction_id, payment, coalesce(payment, 'cash') AS payment_default FROM retail_sales"
DATE_KEY_SQL = (
    "SELECT DISTINCT transactional_date, CAST(year(transactional_date) * 10000 + month(transactional_date) * 100"
    " + day(transactional_date) AS INTEGER) AS date_key FROM retail_sales WHERE transactional_date IS NOT NULL"
)
SALES_MEASURES_SQL = (
    "SELECT transaction_id, quantity,"
    " CAST(CAST(price AS DECIMAL(30,2)) * quantity AS DECIMAL(30,2)) AS total_price,"
    " CAST(CAST(cost AS DECIMAL(30,2)) * quantity AS DECIMAL(30,2)) AS total_cost,"
    " CAST(CAST(price AS DECIMAL(30,2)) * quantity - CAST(cost AS DECIMAL(30,2)) * quantity AS DECIMAL(30,2))"
    " AS profit FROM retail_sales"
)
LATEST_PER_KEY_SQL = (
    "SELECT " + SALES_COLUMNS + " FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY "
    + RECENCY_ORDER + ") AS rn FROM retail_sales) WHERE rn = 1"
)
ORDER_BY_KEY_RECENCY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY transaction_id ASC NULLS FIRST, " + RECENCY_ORDER
    + ") AS BIGINT) AS position, " + SALES_COLUMNS + " FROM retail_sales"
)
