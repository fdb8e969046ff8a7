"""Forecasting how many units of each product will sell in the next four weeks.

A single product sells so few units in four weeks that its last four say little
about its next. The forecast is its mean over a whole year, in which every season
has its share, scaled by how all products together sold lately. Bulk orders would
dominate that mean and rarely repeat, so no line counts for more than an ordinary one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.facts import dated
from starload.plans.retail import latest_sales
from starload.sources.tables import SourceTables

DAYS = 28
#: Periods of the year before that a forecast is learned from, and the latest of them that set its level.
PERIODS, RECENT = 13, 3
#: Share of all lines whose quantity is ordinary.
ORDINARY = 0.995


def forecast_units(history: DataFrame, start: dt.date) -> DataFrame:
    """Units expected per product in the ``DAYS`` days from ``start``: ``product_id, forecast_units, previous_units``.

    ``history`` holds one row per transaction, dated before ``start``. Every product
    in it gets a forecast, 0 if it hasn't sold for a year. NULL products are left out.
    """
    age = F.floor(F.date_diff(F.lit(start - dt.timedelta(days=1)), F.to_date("transactional_date")) / DAYS)
    aged = history.where(F.col("product_id").isNotNull()).select("product_id", "quantity", age.alias("age"))
    year = aged.where(F.col("age") < PERIODS)
    largest = year.agg(F.percentile(F.abs("quantity"), ORDINARY)).first()[0] or 0
    ordinary = F.greatest(F.least("quantity", F.lit(int(largest))), F.lit(-int(largest)))
    in_year, recent = F.col("age") < PERIODS, F.col("age") < RECENT
    sums = aged.groupBy("product_id").agg(
        F.sum(F.when(in_year, ordinary).otherwise(0)).alias("units"),
        F.sum(F.when(recent, ordinary).otherwise(0)).alias("recent_units"),
        F.sum(F.when(F.col("age") == 0, F.col("quantity")).otherwise(0)).alias("previous_units"),
    )
    total = sums.agg(F.sum("units"), F.sum("recent_units")).first()
    usual = total[0] is not None and total[0] > 0 and total[1] > 0
    level = (total[1] / RECENT) / (total[0] / PERIODS) if usual else 1.0
    return sums.select("product_id", (F.col("units") / PERIODS * F.lit(float(level))).alias("forecast_units"), "previous_units")


def demand_forecast_job(spark: SparkSession, folder: str, start: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """The forecast for four weeks from ``start`` beside what then sold, and what sold in the four weeks before."""
    sales = dated(SourceTables(spark, folder).sales())
    day = F.to_date("transactional_date")
    known = sales.where(F.col("transactional_date") < F.lit(start).cast("timestamp_ntz"))
    sold = latest_sales(sales).where((day >= F.lit(start)) & (day < F.lit(start + dt.timedelta(days=DAYS))))
    actual = sold.groupBy("product_id").agg(F.sum("quantity").alias("actual_units"))
    return (
        forecast_units(latest_sales(known), start)
        .join(actual, "product_id", "left")
        .select("product_id", "forecast_units", F.coalesce("actual_units", F.lit(0)).alias("actual_units"), "previous_units")
    )
