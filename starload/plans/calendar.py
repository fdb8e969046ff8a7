"""The calendar dimension that the fact's date keys refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.measures import date_key
from starload.plans.retail import Warehouse
from starload.sources.tables import SourceTables


def calendar_days(dates: DataFrame, column: str) -> DataFrame:
    """One row per day from the earliest to the latest date of ``column``, days between them included.

    Only the two ends are read from the data; the days are generated. Without any
    date there are no rows.
    """
    day = F.col("calendar_date")
    ends = dates.agg(F.min(column).cast("date").alias("first"), F.max(column).cast("date").alias("last"))
    return ends.select(F.explode(F.sequence("first", "last")).alias("calendar_date")).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (F.weekday(day) + 1).alias("weekday"),
    )


def load_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored calendar dimension over all days from the first to the last sale."""
    wh = Warehouse.fresh(spark, "dim-date")
    wh.store.replace("dim_date", calendar_days(SourceTables(spark, folder).sales(), "transactional_date"))
    return wh.table("dim_date")


# DuckDB statement of the same result, used by the tests.
LOAD_DIM_DATE_SQL = (
    "WITH d AS (SELECT CAST(unnest(generate_series(CAST(min(transactional_date) AS DATE),"
    " CAST(max(transactional_date) AS DATE), INTERVAL 1 DAY)) AS DATE) AS d FROM retail_sales)"
    " SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS calendar_date,"
    " CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,"
    " CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) AS INTEGER) AS weekday FROM d"
)
