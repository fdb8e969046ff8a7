"""Loading web shop sales by order of arrival instead of by date of sale.

A sale that arrives late, or a correction dated back, lies below a mark of sale
dates and would never be loaded. The log numbers its rows as they arrive, so a mark
of arrival numbers misses none. A row can then arrive after a newer one of its
transaction. So the stored fact keeps the arrival number of every winning row, and an
incoming row replaces the stored one only if it ranks higher. The result is that of a
single run over the whole log, wherever it is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.dedup import first_per_key
from starload.operators.delta import LoadSpec
from starload.operators.lookups import lookup_payment_key, lookup_product_key
from starload.plans.load_sql import DIM_PAYMENT_LOAD, DIM_PRODUCT_LOAD, FACT_FROM_LATEST, fill
from starload.plans.retail import (
    StageResult,
    Warehouse,
    extend_payment_dimension,
    extend_product_dimension,
    project_fact,
    save_marks,
    stage,
)
from starload.sources.tables import SourceTables

LOG_SPEC = LoadSpec("sales_log", "log_id", "number", tuple(schemas.SALES_LOG.fieldNames()))


def winning_rows(log: DataFrame) -> DataFrame:
    """Per transaction the row with the greatest date, NULL counting as greatest, then the last to arrive."""
    return first_per_key(log, "transaction_id", [F.col("transactional_date").desc_nulls_first(), F.col("log_id").desc()])


def old_ranks_higher() -> Column:
    """Whether the stored row ``old`` of a transaction wins against the incoming row ``new``."""
    old, new = F.col("old.transactional_date"), F.col("new.transactional_date")
    later = F.when(old.isNull(), new.isNotNull()).otherwise(F.coalesce(old > new, F.lit(False)))
    return later | (old.eqNullSafe(new) & (F.col("old.log_id") > F.col("new.log_id")))


def stage_log_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Write the fact rows of a log batch's winners to ``staging_web_fact``, after its new payment pairs."""
    extend_payment_dimension(wh, batch)
    keyed = lookup_product_key(winning_rows(batch), wh.table("dim_product"))
    keyed = lookup_payment_key(keyed, wh.table("dim_payment"))
    wh.store.replace("staging_web_fact", project_fact(keyed, "log_id"))


def load_log_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Fold log rows into the payment dimension and ``fact_web_sales``; repeating a batch changes nothing."""
    stage_log_batch(wh, batch)
    wh.merge_into_fact(wh.table("staging_web_fact"), "fact_web_sales", stays=old_ranks_higher())


def run_log_load(wh: Warehouse, log: DataFrame) -> StageResult:
    """Load the log rows above the stored mark, and save the new mark after the fact is written."""
    staged = stage(wh, log, LOG_SPEC, "staging_sales_log")
    if staged.rows:
        load_log_batch(wh, wh.table("staging_sales_log"))
        save_marks(wh, {LOG_SPEC.name: staged.new_mark})
    return staged


def sales_log_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The web sales fact after two runs, the first over the lower half of the arrival numbers."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "sales-log", dim_product=src.product_dim(), dim_payment=src.payment_dim())
    extend_product_dimension(wh, src.products())
    log = src.sales_log()
    middle = log.agg(F.expr("(min(log_id) + max(log_id)) div 2")).first()[0]
    if middle is not None:
        run_log_load(wh, log.where(F.col("log_id") <= middle))
    run_log_load(wh, log)
    return wh.table("fact_web_sales").select(*schemas.FACT_COLUMNS)


# DuckDB statement of the same result, used by the tests.
SALES_LOG_LOAD_SQL = (
    "WITH m AS (SELECT (min(log_id) + max(log_id)) // 2 AS middle FROM sales_log),"
    " s1 AS (SELECT sales_log.* FROM sales_log, m WHERE log_id <= middle),"
    " s2 AS (SELECT sales_log.* FROM sales_log, m WHERE log_id > middle), "
    + fill(DIM_PRODUCT_LOAD, p="", batch="retail_products", dim="product_dim") + ", "
    + fill(DIM_PAYMENT_LOAD, p="r1_", batch="s1", dim="payment_dim") + ", "
    + fill(DIM_PAYMENT_LOAD, p="r2_", batch="s2", dim="r1_dim_payment") + ", "
    " w_latest AS (SELECT * FROM sales_log QUALIFY row_number() OVER"
    " (PARTITION BY transaction_id ORDER BY transactional_date DESC NULLS FIRST, log_id DESC) = 1), "
    + fill(FACT_FROM_LATEST, p="w_", dim_product="dim_product", dim_payment="r2_dim_payment")
    + " SELECT * FROM w_fact"
)
