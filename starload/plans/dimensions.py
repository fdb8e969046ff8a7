"""Dimension jobs: loading both dimensions, key numbering, membership and dimension reports.

Loads that write go through a :class:`~starload.plans.retail.Warehouse` in a
fresh folder, seeded with the dimensions earlier runs left, and return the
dimension as stored afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import first_per_key
from starload.operators.keys import assign_surrogate_keys, current_max_key
from starload.operators.lookups import except_distinct, new_members, payment_pairs
from starload.plans.extraction import SPLIT_MARK
from starload.plans.load_sql import CLEAN_BRAND, CLEAN_NAME, DIM_PAYMENT_LOAD, DIM_PRODUCT_LOAD, fill
from starload.plans.retail import (
    SALES_SPEC,
    Warehouse,
    choose_product_rows,
    clean_products,
    extend_payment_dimension,
    extend_product_dimension,
)
from starload.operators.delta import delta_filter
from starload.sources.tables import SourceTables


def loaded_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """``product_dim`` after appending every catalogue product it lacks."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "dim-product", dim_product=src.product_dim())
    extend_product_dimension(wh, src.products())
    return wh.table("dim_product")


def loaded_payment_dimension(spark: SparkSession, folder: str, sales: DataFrame | None = None) -> DataFrame:
    """``payment_dim`` after appending the pairs of ``sales`` (all source sales by default) it lacks."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "dim-payment", dim_payment=src.payment_dim())
    extend_payment_dimension(wh, src.sales() if sales is None else sales)
    return wh.table("dim_payment")


def load_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension after loading the whole catalogue into it."""
    return loaded_product_dimension(spark, folder)


def load_dim_payment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payment dimension after loading the pairs of all sales into it."""
    return loaded_payment_dimension(spark, folder)


def load_dim_product_first_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """A product dimension created empty and bulk-loaded from the whole catalogue."""
    wh = Warehouse.fresh(spark, "dim-product-first")
    extend_product_dimension(wh, SourceTables(spark, folder).products())
    return wh.table("dim_product")


def load_dim_payment_first_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """A payment dimension created empty and bulk-loaded from all sales."""
    wh = Warehouse.fresh(spark, "dim-payment-first")
    extend_payment_dimension(wh, SourceTables(spark, folder).sales())
    return wh.table("dim_payment")


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys the catalogue's new product ids would get after the dimension's largest key."""
    src = SourceTables(spark, folder)
    dim = src.product_dim()
    fresh = src.products().select("product_id").distinct().join(dim.select("product_id"), "product_id", "left_anti")
    keyed = assign_surrogate_keys(fresh, ["product_id"], "product_pk", current_max_key(dim, "product_pk"))
    return keyed.select("product_id", "product_pk")


def distinct_payment_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (payment, loyalty_card) pairs of all sales, a missing payment read as cash."""
    return payment_pairs(SourceTables(spark, folder).sales())


def new_dimension_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payment pairs of all sales that the payment dimension lacks, NULL matching NULL."""
    src = SourceTables(spark, folder)
    return new_members(payment_pairs(src.sales()), src.payment_dim(), ["payment", "loyalty_card"])


def except_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of the sales after the split mark minus the pairs the dimension knows."""
    src = SourceTables(spark, folder)
    late = delta_filter(src.sales(), SALES_SPEC, SPLIT_MARK)
    staged = late.select(F.coalesce("payment", F.lit("cash")).alias("payment"), "loyalty_card")
    return except_distinct(staged, src.payment_dim().select("payment", "loyalty_card"))


def dim_product_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose stored dimension row differs from the cleaned source row, flag per column."""
    src = SourceTables(spark, folder)
    source = clean_products(choose_product_rows(src.products())).alias("s")
    stored = first_per_key(src.product_dim(), "product_id", [F.col("product_pk").asc()]).alias("d")
    flags = {
        f"{short}_differs": ~F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}"))
        for short, c in [
            ("name", "product_name"),
            ("category", "category"),
            ("subcategory", "subcategory"),
            ("brand", "brand"),
        ]
    }
    joined = source.join(stored, F.col("s.product_id") == F.col("d.product_id"))
    any_differs = flags["name_differs"] | flags["category_differs"] | flags["subcategory_differs"] | flags["brand_differs"]
    return joined.where(any_differs).select(
        F.col("s.product_id").alias("product_id"), *[v.alias(k) for k, v in flags.items()]
    )


def brand_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products and categories per stored brand value of the loaded product dimension."""
    dim = loaded_product_dimension(spark, folder)
    return dim.groupBy("brand").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct("category").alias("categories"),
    )


def dim_product_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys that hold two or more surrogate keys in the product dimension."""
    dim = SourceTables(spark, folder).product_dim()
    return (
        dim.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.min("product_pk").alias("first_pk"),
            F.max("product_pk").alias("last_pk"),
        )
        .where(F.col("keys") >= 2)
    )


def product_rename_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids whose catalogue rows disagree on name, category or subcategory.

    Counting distinct structs counts a NULL field as a value of its own, which
    is the NULL-equal comparison wanted, in a single aggregation.
    """
    p = SourceTables(spark, folder).products()
    return (
        p.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("source_rows"),
            F.count_distinct(F.struct("product_name")).alias("names"),
            F.count_distinct(F.struct("product_name", "category", "subcategory")).alias("_variants"),
        )
        .where(F.col("_variants") >= 2)
        .drop("_variants")
    )


def category_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Category labels that differ only by case or surrounding spaces, grouped by their normal form."""
    p = SourceTables(spark, folder).products().where(F.col("category").isNotNull())
    return (
        p.groupBy(F.trim(F.lower("category")).alias("norm"))
        .agg(
            F.count_distinct("category").alias("variants"),
            F.count_distinct("product_id").alias("products"),
        )
        .where(F.col("variants") >= 2)
    )


# DuckDB statements of the same results, used by the tests.
LOAD_DIM_PRODUCT_SQL = (
    "WITH " + fill(DIM_PRODUCT_LOAD, p="", batch="retail_products", dim="product_dim") + " SELECT * FROM dim_product"
)
LOAD_DIM_PRODUCT_FIRST_LOAD_SQL = (
    "WITH empty_dim AS (SELECT * FROM product_dim WHERE false), "
    + fill(DIM_PRODUCT_LOAD, p="", batch="retail_products", dim="empty_dim")
    + " SELECT * FROM dim_product"
)
LOAD_DIM_PAYMENT_SQL = (
    "WITH " + fill(DIM_PAYMENT_LOAD, p="", batch="retail_sales", dim="payment_dim") + " SELECT * FROM dim_payment"
)
LOAD_DIM_PAYMENT_FIRST_LOAD_SQL = (
    "WITH empty_dim AS (SELECT * FROM payment_dim WHERE false), "
    + fill(DIM_PAYMENT_LOAD, p="", batch="retail_sales", dim="empty_dim")
    + " SELECT * FROM dim_payment"
)
SURROGATE_KEYS_SQL = (
    "SELECT product_id, CAST((SELECT coalesce(max(product_pk), 0) FROM product_dim)"
    " + row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_pk"
    " FROM (SELECT DISTINCT product_id FROM retail_products"
    " WHERE product_id NOT IN (SELECT product_id FROM product_dim))"
)
DISTINCT_PAYMENT_PAIRS_SQL = "SELECT DISTINCT coalesce(payment, 'cash') AS payment, loyalty_card FROM retail_sales"
NEW_DIMENSION_MEMBERS_SQL = (
    "SELECT * FROM (" + DISTINCT_PAYMENT_PAIRS_SQL + ") c WHERE NOT EXISTS (SELECT 1 FROM payment_dim d"
    " WHERE d.payment IS NOT DISTINCT FROM c.payment AND d.loyalty_card IS NOT DISTINCT FROM c.loyalty_card)"
)
EXCEPT_DISTINCT_SQL = (
    "SELECT coalesce(payment, 'cash') AS payment, loyalty_card FROM retail_sales"
    f" WHERE transactional_date > TIMESTAMP '{SPLIT_MARK}'"
    " EXCEPT SELECT payment, loyalty_card FROM payment_dim"
)
DIM_PRODUCT_DRIFT_SQL = (
    "WITH s AS (SELECT product_id, " + CLEAN_NAME + " AS product_name, category, subcategory, "
    + CLEAN_BRAND + " AS brand FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY"
    " product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS rn"
    " FROM retail_products) WHERE rn = 1),"
    " d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_pk) AS rn"
    " FROM product_dim) WHERE rn = 1)"
    " SELECT s.product_id, s.product_name IS DISTINCT FROM d.product_name AS name_differs,"
    " s.category IS DISTINCT FROM d.category AS category_differs,"
    " s.subcategory IS DISTINCT FROM d.subcategory AS subcategory_differs,"
    " s.brand IS DISTINCT FROM d.brand AS brand_differs"
    " FROM s JOIN d USING (product_id)"
    " WHERE s.product_name IS DISTINCT FROM d.product_name OR s.category IS DISTINCT FROM d.category"
    " OR s.subcategory IS DISTINCT FROM d.subcategory OR s.brand IS DISTINCT FROM d.brand"
)
BRAND_CATALOG_SQL = (
    "WITH " + fill(DIM_PRODUCT_LOAD, p="", batch="retail_products", dim="product_dim")
    + " SELECT brand, count(DISTINCT product_id) AS products, count(DISTINCT category) AS categories"
    " FROM dim_product GROUP BY brand"
)
DIM_PRODUCT_DUPLICATE_KEYS_SQL = (
    "SELECT product_id, count(*) AS keys, min(product_pk) AS first_pk, max(product_pk) AS last_pk"
    " FROM product_dim GROUP BY product_id HAVING count(*) >= 2"
)
PRODUCT_RENAME_REPORT_SQL = (
    "SELECT product_id, count(*) AS source_rows,"
    " count(DISTINCT {'n': product_name}) AS names FROM retail_products GROUP BY product_id"
    " HAVING count(DISTINCT {'n': product_name, 'c': category, 's': subcategory}) >= 2"
)
CATEGORY_VARIANTS_SQL = (
    "SELECT trim(lower(category)) AS norm, count(DISTINCT category) AS variants,"
    " count(DISTINCT product_id) AS products FROM retail_products WHERE category IS NOT NULL"
    " GROUP BY trim(lower(category)) HAVING count(DISTINCT category) >= 2"
)
