"""Mending a product dimension that reruns left with repeated products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.lookups import natural_key_map
from starload.plans.facts import dated
from starload.plans.load_sql import LATEST, fill
from starload.plans.retail import Warehouse, load_fact
from starload.sources.tables import SourceTables

#: What earlier runs stored for a missing brand.
MISSING_BRAND = "NaN"


@dataclass
class RepairReport:
    """Dimension rows removed by a repair and fact rows whose key it moved."""

    removed: int
    moved: int


def repair_product_dimension(wh: Warehouse) -> RepairReport:
    """Keep one row per product, store missing brands as NULL, and move the fact's keys to the rows that stay.

    Of the rows that share a product_id the one with the smallest key stays. The
    fact is written first: until the dimension is replaced it names rows that both
    the old and the new one hold, so a repair that fails in between is simply repeated.
    """
    dim = wh.table("dim_product")
    staying = natural_key_map(dim, "product_id", "product_pk", "stays")
    removed = dim.join(staying, "product_id").where(F.col("product_pk") != F.col("stays"))
    moves = removed.select(F.col("product_pk").alias("product_fk"), "stays")
    # Only rows with a removed key are rewritten, with the buckets they lie in.
    moved = wh.table("fact_sales").join(moves, "product_fk").withColumn("product_fk", F.col("stays"))
    wh.store.replace("staging_fact", moved.select(*schemas.FACT_COLUMNS))
    wh.merge_into_fact(wh.table("staging_fact"))

    brand = F.when(F.col("brand") != MISSING_BRAND, F.col("brand"))
    kept = dim.join(moves, F.col("product_pk") == F.col("product_fk"), "left_anti").withColumn("brand", brand)
    report = RepairReport(moves.count(), wh.table("staging_fact").count())
    wh.store.replace("dim_product", kept)
    return report


def rows_per_product(wh: Warehouse) -> DataFrame:
    """The product dimension with the number of fact rows that hold each key."""
    used = wh.table("fact_sales").groupBy("product_fk").agg(F.count(F.lit(1)).alias("fact_rows"))
    dim = wh.table("dim_product")
    joined = dim.join(used, dim["product_pk"] == used["product_fk"], "left")
    return joined.select(*dim.columns, F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def repair_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired dimension of earlier runs, over a fact that used the newest of each product's keys."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "repair-dim-product", dim_product=src.product_dim())
    newest = src.product_dim().groupBy("product_id").agg(F.max("product_pk").alias("product_pk"))
    load_fact(wh, dated(src.sales()), dim_product=newest)
    repair_product_dimension(wh)
    return rows_per_product(wh)


# DuckDB statement of the same result, used by the tests.
REPAIR_DIM_PRODUCT_SQL = (
    "WITH dated AS (SELECT * FROM retail_sales WHERE transactional_date IS NOT NULL), "
    + fill(LATEST, p="", batch="dated")
    + ", sold AS (SELECT product_id, count(*) AS n FROM latest GROUP BY product_id)"
    " SELECT product_pk, d.product_id, product_name, category, subcategory, nullif(brand, 'NaN') AS brand,"
    " coalesce(n, 0) AS fact_rows FROM (SELECT * FROM product_dim QUALIFY row_number() OVER"
    " (PARTITION BY product_id ORDER BY product_pk) = 1) d LEFT JOIN sold ON sold.product_id = d.product_id"
)
