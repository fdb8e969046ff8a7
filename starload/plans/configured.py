"""Staging sources that only a configuration names, and the history of their marks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.delta import LoadSpec
from starload.plans.facts import dated
from starload.plans.retail import PRODUCT_SPEC, SALES_SPEC, StageResult, Warehouse, save_marks, stage
from starload.sources.tables import SourceTables


@dataclass(frozen=True)
class ConfiguredSource:
    """One source to stage: its table, the column that only grows and how it compares.

    ``kind`` is 'text', 'timestamp', 'number' or 'date'. ``first_mark`` is where the
    first run starts if no mark is stored; without it everything is new.
    """

    table_name: str
    source: str
    delta_column: str
    kind: str
    first_mark: str | None = None

    def spec(self, source: DataFrame) -> LoadSpec:
        """The load spec that copies every column of ``source``."""
        return LoadSpec(self.table_name, self.delta_column, self.kind, tuple(source.columns), first_mark=self.first_mark)


def stage_sources(
    wh: Warehouse, sources: Sequence[ConfiguredSource], read: Callable[[str], DataFrame]
) -> list[StageResult]:
    """Stage every configured source above its mark, then save the marks that moved.

    ``read`` returns a source by name. Each batch replaces the warehouse's table
    ``staging_<table_name>``, with all columns of its source, and can be read
    back with ``wh.table``. Marks are saved together at the end, so a run that
    fails stages the same rows again.
    """
    frames = [(s, read(s.source)) for s in sources]
    staged = [stage(wh, frame, s.spec(frame), f"staging_{s.table_name}") for s, frame in frames]
    save_marks(wh, {s.table_name: s.new_mark for s in staged if s.new_mark != s.old_mark})
    return staged


RETAIL_SOURCES = (
    ConfiguredSource("dim_product", "retail_products", "product_id", "text"),
    ConfiguredSource("sales", "retail_sales", "transactional_date", "timestamp"),
    ConfiguredSource("sales_log", "sales_log", "log_id", "number", "99999"),
    ConfiguredSource("product_changes", "product_changes", "changed_on", "date", "2023-06-30"),
)


def stage_configured_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows staged and marks after each of two runs over all configured sources; the second finds nothing new."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "configured", marks=src.marks())
    rows = [
        (s.table_name, run, s.rows, s.new_mark) for run in (1, 2) for s in stage_sources(wh, RETAIL_SOURCES, src.as_stored)
    ]
    return spark.createDataFrame(rows, "table_name string, run int, staged_rows bigint, last_load_id string")


def stage_by_month(wh: Warehouse, products: DataFrame, sales: DataFrame) -> None:
    """One staging run per calendar month of sales, oldest first; each saves its marks under its number.

    The list of months is one row per month, which drives the runs from the driver.
    """
    month = F.trunc("transactional_date", "month")
    months = [r[0] for r in dated(sales).select(month.alias("m")).distinct().orderBy("m").collect()]
    for run, first_day in enumerate(months, 1):
        upto = sales.where(F.col("transactional_date") < F.add_months(F.lit(first_day), 1).cast("timestamp_ntz"))
        staged = [stage(wh, products, PRODUCT_SPEC, "staging_products"), stage(wh, upto, SALES_SPEC, "staging_sales")]
        save_marks(wh, {s.table_name: s.new_mark for s in staged if s.rows}, run)


def mark_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every mark saved by monthly staging runs, with the run and the time that saved it."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "mark-history")
    stage_by_month(wh, src.products(), src.sales())
    return wh.table("mark_history")


# DuckDB statement of the staged rows and marks, used by the tests.
_STORED = "coalesce((SELECT last_load_id FROM load_marks WHERE table_name = '{name}'), '{floor}')"
_MARK = (
    "CASE WHEN microsecond(top) % 1000000 = 0 THEN strftime(top, '%Y-%m-%d %H:%M:%S')"
    " ELSE strftime(top, '%Y-%m-%d %H:%M:%S.%f') END"
)
STAGE_CONFIGURED_SOURCES_SQL = (
    "WITH runs AS (SELECT 'dim_product' AS table_name, count(*) AS n, coalesce(max(product_id), "
    + _STORED.format(name="dim_product", floor="") + ") AS mark FROM retail_products WHERE product_id > "
    + _STORED.format(name="dim_product", floor="")
    + " UNION ALL SELECT 'sales', n, " + _MARK + " FROM (SELECT count(*) AS n, max(transactional_date) AS top"
    " FROM retail_sales WHERE transactional_date > CAST(" + _STORED.format(name="sales", floor="1900-01-01 00:00:00")
    + " AS TIMESTAMP)) UNION ALL SELECT 'sales_log', count(*), CAST(coalesce(max(log_id), 99999) AS VARCHAR)"
    " FROM sales_log WHERE log_id > 99999"
    " UNION ALL SELECT 'product_changes', count(*), CAST(coalesce(max(changed_on), DATE '2023-06-30') AS VARCHAR)"
    " FROM product_changes WHERE changed_on > DATE '2023-06-30')"
    " SELECT table_name, CAST(1 AS INTEGER) AS run, n AS staged_rows, mark AS last_load_id FROM runs"
    " UNION ALL SELECT table_name, 2, 0, mark FROM runs"
)
MARK_HISTORY_SQL = (
    "WITH months AS (SELECT date_trunc('month', transactional_date) AS m FROM retail_sales"
    " WHERE transactional_date IS NOT NULL GROUP BY 1),"
    " runs AS (SELECT m, CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS run FROM months),"
    " tops AS (SELECT run, (SELECT max(transactional_date) FROM retail_sales s"
    " WHERE date_trunc('month', s.transactional_date) = runs.m) AS top FROM runs)"
    " SELECT 'dim_product' AS table_name, CAST(1 AS INTEGER) AS run, max(product_id) AS last_load_id"
    " FROM retail_products HAVING max(product_id) > '' AND (SELECT count(*) FROM runs) > 0"
    " UNION ALL SELECT 'sales', run, " + _MARK + " FROM tops"
)
