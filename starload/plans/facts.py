"""Fact jobs: key lookups, the fact projection, the fact load, upserts and fact reports.

The fact load follows one rule set: keep the latest source row per
transaction, attach both dimension keys, derive the date key and the line
measures, and upsert by transaction_id into the fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.lookups import lookup_payment_key, lookup_product_key
from starload.plans.extraction import SPLIT_MARK
from starload.plans.load_sql import (
    DIM_PAYMENT_LOAD,
    DIM_PRODUCT_LOAD,
    FACT_FROM_LATEST,
    FULL_LOAD_CTES,
    LATEST,
    fill,
)
from starload.plans.retail import (
    Warehouse,
    dealt_with_product_key,
    extend_payment_dimension,
    extend_product_dimension,
    latest_sales,
    load_fact,
    project_fact,
)
from starload.functions.marks import typed_mark
from starload.sources.tables import SourceTables


def dated(sales: DataFrame) -> DataFrame:
    """Sales rows that carry a date; a NULL-dated row can never pass a delta filter."""
    return sales.where(F.col("transactional_date").isNotNull())


def before_split(sales: DataFrame) -> DataFrame:
    """Sales dated at or before the split mark."""
    return sales.where(F.col("transactional_date") <= typed_mark(F.lit(SPLIT_MARK), "timestamp"))


def after_split(sales: DataFrame) -> DataFrame:
    """Sales dated strictly after the split mark."""
    return sales.where(F.col("transactional_date") > typed_mark(F.lit(SPLIT_MARK), "timestamp"))


def lookup_product_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the smallest product key of its product id, NULL when unknown."""
    src = SourceTables(spark, folder)
    return lookup_product_key(src.sales(), src.product_dim())


def lookup_payment_key_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its payment key by plain equality; NULL loyalty never matches."""
    src = SourceTables(spark, folder)
    return lookup_payment_key(src.sales(), src.payment_dim())


def lookup_payment_key_null_safe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its payment key, NULL loyalty matching the NULL-loyalty pair."""
    src = SourceTables(spark, folder)
    return lookup_payment_key(src.sales(), src.payment_dim(), null_safe=True)


def fact_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen fact columns of the latest dated row per transaction, keyed in the given dimensions.

    The latest row is chosen over all rows first; a transaction whose winner
    has no date drops out.
    """
    src = SourceTables(spark, folder)
    latest = dated(latest_sales(src.sales()))
    keyed = lookup_payment_key(lookup_product_key(latest, src.product_dim()), src.payment_dim())
    return project_fact(keyed)


def loaded_star(spark: SparkSession, folder: str, purpose: str = "star", card: Column | None = None) -> Warehouse:
    """A warehouse after the full fact load of the dated sales.

    ``dim_product`` gains every catalogue product it lacks and ``dim_payment``
    every pair of the dated sales it lacks, both before the lookups; the fact
    starts empty and receives the batch, with ``card`` in place of card numbers.
    """
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, purpose, dim_product=src.product_dim(), dim_payment=src.payment_dim())
    batch = dated(src.sales())
    extend_product_dimension(wh, src.products())
    extend_payment_dimension(wh, batch)
    load_fact(wh, batch, card)
    return wh


def load_fact_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after loading every dated sale into an empty fact."""
    return loaded_star(spark, folder, "fact").table("fact_sales")


def fact_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of the sales up to the split mark after upserting the fact rows of the later sales."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "fact-upsert", dim_product=src.product_dim(), dim_payment=src.payment_dim())
    sales = dated(src.sales())
    extend_product_dimension(wh, src.products())
    extend_payment_dimension(wh, sales)
    load_fact(wh, before_split(sales))
    load_fact(wh, after_split(sales))
    return wh.table("fact_sales")


def repair_product_keys(wh: Warehouse) -> int:
    """Fill in the product keys of fact rows whose product the dimension has gained since; return how many.

    Only rows without a key are looked up again and shuffled. One row for each bucket
    and product finds the buckets in which some gained a key; all other buckets stay
    as they are.
    """
    products = wh.table("dim_product")
    unknown = F.col("product_fk").isNull()
    sold = wh.table("fact_sales").where(unknown).groupBy(wh.fact_bucket().alias("bucket"), "product_id")
    sold = sold.agg(F.min("transaction_id").alias("transaction_id"))
    gained = lookup_product_key(sold, products).where(F.col("product_fk").isNotNull())
    one_each = gained.groupBy("bucket").agg(F.min("transaction_id").alias("transaction_id"))
    wh.store.replace("staging_repairs", one_each)
    one_each = wh.store.read("staging_repairs")
    buckets = one_each.count()
    if not buckets:
        return 0
    rows = wh.rivals(one_each)
    seen = Observation("repaired_keys")
    looked_up = dealt_with_product_key(rows.where(unknown).drop("product_fk"), products, wh.fact_part(buckets))
    looked_up = looked_up.observe(seen, F.count("product_fk").alias("rows")).select(*schemas.FACT_COLUMNS)
    merged = rows.where(~unknown).unionByName(looked_up)
    wh.store.write_buckets("fact_sales", merged.withColumn("bucket", wh.fact_bucket()))
    return int(seen.get["rows"])


def product_key_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact loaded against the old product dimension, with missing product keys filled in afterwards."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "key-repair", dim_product=src.product_dim(), dim_payment=src.payment_dim())
    sales = dated(src.sales())
    extend_payment_dimension(wh, sales)
    load_fact(wh, sales)
    extend_product_dimension(wh, src.products())
    repair_product_keys(wh)
    return wh.table("fact_sales")


def orphan_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids of fact rows that no product dimension row resolves, with rows, units and revenue."""
    fact = load_fact_sales_job(spark, folder)
    return (
        fact.where(F.col("product_fk").isNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_price").cast("decimal(38,2)").alias("revenue"),
        )
    )


def duplicate_transactions_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids with more than one source row: rows, dates, NULL dates and a tie at the latest date.

    Exact copies are collapsed first, then the different rows of each date counted,
    then the dates of each id. Rows are dealt by id once, which serves all three
    steps; an id has few rows, so none is hot.
    """
    sales = SourceTables(spark, folder).sales()
    different = sales.repartition("transaction_id").groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_date = different.groupBy("transaction_id", "transactional_date").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("different")
    )
    per_id = per_date.groupBy("transaction_id").agg(
        F.sum("copies").alias("source_rows"),
        F.count("transactional_date").alias("distinct_dates"),
        F.max(F.col("transactional_date").isNull()).alias("has_null_date"),
        F.coalesce(F.max_by("different", "transactional_date") >= 2, F.lit(False)).alias("latest_tied"),
    )
    return per_id.where(F.col("source_rows") > 1)


def fact_key_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per foreign key of the loaded fact: rows, NULL keys and keys that name no dimension row.

    A load that looked its keys up in the dimensions as written leaves no
    dangling key; a non-zero count points at a dimension rewritten or trimmed
    after the fact was loaded. Each check is one left join on the key, with
    the dimension's keys made distinct first so that it never adds rows.
    """
    wh = loaded_star(spark, folder, "integrity")
    fact = wh.table("fact_sales")
    out = None
    for key, dimension, pk in (("product_fk", "dim_product", "product_pk"), ("payment_fk", "dim_payment", "payment_pk")):
        known = wh.table(dimension).select(F.col(pk).alias(key)).distinct().withColumn("_known", F.lit(True))
        checked = fact.select(key).join(known, key, "left").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & F.col("_known").isNull()).alias("dangling_keys"),
        )
        row = checked.select(F.lit(key).alias("key_column"), "rows", "null_keys", "dangling_keys")
        out = row if out is None else out.unionByName(row)
    return out


# DuckDB statements of the same results, used by the tests.
LOOKUP_PRODUCT_KEY_SQL = (
    "SELECT s.*, k.product_fk FROM retail_sales s LEFT JOIN"
    " (SELECT product_id, min(product_pk) AS product_fk FROM product_dim GROUP BY product_id) k"
    " ON k.product_id = s.product_id"
)
LOOKUP_PAYMENT_KEY_SQL = (
    "SELECT s.*, d.payment_pk AS payment_fk FROM retail_sales s LEFT JOIN payment_dim d"
    " ON d.payment = coalesce(s.payment, 'cash') AND d.loyalty_card = s.loyalty_card"
)
LOOKUP_PAYMENT_KEY_NULL_SAFE_SQL = (
    "SELECT s.*, d.payment_pk AS payment_fk FROM retail_sales s LEFT JOIN payment_dim d"
    " ON d.payment = coalesce(s.payment, 'cash') AND d.loyalty_card IS NOT DISTINCT FROM s.loyalty_card"
)
FACT_PROJECTION_SQL = (
    "WITH " + fill(LATEST, p="all_", batch="retail_sales")
    + ", p_latest AS (SELECT * FROM all_latest WHERE transactional_date IS NOT NULL), "
    + fill(
        FACT_FROM_LATEST,
        p="p_",
        dim_product="product_dim",
        dim_payment="payment_dim",
    )
    + " SELECT * FROM p_fact"
)
LOAD_FACT_SALES_SQL = "WITH " + FULL_LOAD_CTES + " SELECT * FROM f_fact"
FACT_UPSERT_SQL = (
    "WITH " + FULL_LOAD_CTES + ","
    f" early AS (SELECT * FROM dated WHERE transactional_date <= TIMESTAMP '{SPLIT_MARK}'),"
    f" late AS (SELECT * FROM dated WHERE transactional_date > TIMESTAMP '{SPLIT_MARK}'),"
    + fill(LATEST, p="e_", batch="early") + ", "
    + fill(LATEST, p="l_", batch="late") + ", "
    + fill(
        FACT_FROM_LATEST,
        p="e_",
        dim_product="f_dim_product",
        dim_payment="f_dim_payment",
    )
    + ", "
    + fill(
        FACT_FROM_LATEST,
        p="l_",
        dim_product="f_dim_product",
        dim_payment="f_dim_payment",
    )
    + " SELECT * FROM e_fact WHERE transaction_id NOT IN (SELECT transaction_id FROM l_fact)"
    " UNION ALL SELECT * FROM l_fact"
)
PRODUCT_KEY_REPAIR_SQL = (
    "WITH dated AS (SELECT * FROM retail_sales WHERE transactional_date IS NOT NULL),"
    + fill(
        DIM_PRODUCT_LOAD,
        p="x_",
        batch="retail_products",
        dim="product_dim",
    )
    + ", "
    + fill(
        DIM_PAYMENT_LOAD,
        p="x_",
        batch="dated",
        dim="payment_dim",
    )
    + ", "
    + fill(LATEST, p="r_", batch="dated")
    + ", "
    + fill(
        FACT_FROM_LATEST,
        p="r_",
        dim_product="product_dim",
        dim_payment="x_dim_payment",
    )
    + ", k AS (SELECT product_id, min(product_pk) AS pk FROM x_dim_product GROUP BY product_id)"
    " SELECT r.transaction_id, r.transactional_date, r.transactional_date_fk, r.product_id,"
    " coalesce(r.product_fk, k.pk) AS product_fk, r.payment_fk, r.customer_id, r.credit_card, r.cost,"
    " r.quantity, r.price, r.total_price, r.total_cost, r.profit FROM r_fact r LEFT JOIN k USING (product_id)"
)
ORPHAN_SALES_REPORT_SQL = (
    "WITH " + FULL_LOAD_CTES + " SELECT product_id, count(*) AS fact_rows, CAST(sum(quantity) AS BIGINT) AS units,"
    " CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM f_fact WHERE product_fk IS NULL GROUP BY product_id"
)
DUPLICATE_TRANSACTIONS_REPORT_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM retail_sales WHERE transactional_date IS NOT NULL),"
    " top AS (SELECT transaction_id, max(transactional_date) AS top FROM d GROUP BY transaction_id),"
    " tied AS (SELECT d.transaction_id, count(*) >= 2 AS latest_tied FROM d JOIN top"
    " ON d.transaction_id = top.transaction_id AND d.transactional_date = top.top GROUP BY d.transaction_id)"
    " SELECT s.transaction_id, count(*) AS source_rows, count(DISTINCT transactional_date) AS distinct_dates,"
    " bool_or(transactional_date IS NULL) AS has_null_date, coalesce(any_value(t.latest_tied), false) AS latest_tied"
    " FROM retail_sales s LEFT JOIN tied t USING (transaction_id) GROUP BY s.transaction_id HAVING count(*) > 1"
)
FACT_KEY_INTEGRITY_SQL = (
    "WITH " + FULL_LOAD_CTES + " SELECT 'product_fk' AS key_column, count(*) AS rows,"
    " count(*) FILTER (WHERE f.product_fk IS NULL) AS null_keys,"
    " count(*) FILTER (WHERE f.product_fk IS NOT NULL AND NOT EXISTS"
    " (SELECT 1 FROM f_dim_product d WHERE d.product_pk = f.product_fk)) AS dangling_keys FROM f_fact f"
    " UNION ALL SELECT 'payment_fk', count(*), count(*) FILTER (WHERE f.payment_fk IS NULL),"
    " count(*) FILTER (WHERE f.payment_fk IS NOT NULL AND NOT EXISTS"
    " (SELECT 1 FROM f_dim_payment d WHERE d.payment_pk = f.payment_fk)) FROM f_fact f"
)
