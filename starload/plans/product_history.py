"""Jobs on the catalogue's change log: the dimension with history, its refresh, and sales as sold.

The load itself never updates a product it knows. These jobs use the change log,
which says since when each value holds: one keeps every version, one brings the
dimension up to date in place, and one gives each sale the values of its day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.measures import sales_measures
from starload.operators.dedup import first_per_key
from starload.operators.history import last_change_per_day, versions, versions_on_days
from starload.operators.keys import assign_surrogate_keys, current_max_key
from starload.plans.facts import dated
from starload.plans.load_sql import CLEAN_BRAND, CLEAN_NAME, LATEST, fill
from starload.plans.retail import Warehouse, clean_products, latest_sales
from starload.sources.tables import SourceTables

VALUES = ("product_name", "brand", "category", "subcategory")


def product_versions(changes: DataFrame) -> DataFrame:
    """The product dimension with history: one row per version of every logged product."""
    daily = last_change_per_day(changes, "product_id", "changed_on", "change_id")
    cleaned = clean_products(daily, "changed_on")
    return versions(cleaned, "product_id", "changed_on", VALUES)


def dim_product_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every product in the change log, with the days on which it held."""
    return product_versions(SourceTables(spark, folder).product_changes())


def as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales (one row per transaction, with a date) with the product values of their day.

    The version is found once per product and day. Sales then join on both, which
    spreads a product with a large share of all sales over its days.
    """
    on_day = sales.withColumn("sold_on", F.to_date("transactional_date"))
    held = versions_on_days(on_day, history, "product_id", "sold_on")
    return on_day.join(held, ["product_id", "sold_on"], "left").select(
        "transaction_id",
        "transactional_date",
        "product_id",
        "valid_from",
        *VALUES,
        sales_measures()["total_price"].alias("total_price"),
    )


def sales_as_sold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of the fact with the name, brand and category its product had on the day of sale."""
    src = SourceTables(spark, folder)
    return as_sold(latest_sales(dated(src.sales())), product_versions(src.product_changes()))


@dataclass
class RefreshReport:
    """How many dimension rows a refresh changed and how many it added."""

    updated: int
    added: int


def refresh_product_dimension(wh: Warehouse, changes: DataFrame) -> RefreshReport:
    """Bring ``dim_product`` up to date from the change log, in place.

    Known products take the values of their latest change and keep their keys;
    other rows stay; products that the dimension lacks are added, numbered after its
    largest key. The new contents are a new snapshot of the table, so a refresh
    that fails leaves the old one in force, and one that is repeated changes nothing.
    """
    order = [F.col("changed_on").desc(), F.col("change_id").desc()]
    latest = clean_products(first_per_key(changes, "product_id", order))
    known = wh.table("dim_product")
    columns = schemas.DIM_PRODUCT.fieldNames()
    fresh = latest.join(known.select("product_id"), "product_id", "left_anti")
    added = assign_surrogate_keys(fresh, ["product_id"], "product_pk", current_max_key(known, "product_pk"))

    new = latest.select("product_id", F.struct(*VALUES).alias("_new"))
    logged = F.col("_new").isNotNull()
    joined = known.join(new, "product_id", "left").withColumn("_changed", logged & ~F.col("_new").eqNullSafe(F.struct(*VALUES)))
    updated = joined.select(
        "product_pk",
        "product_id",
        *[F.when(logged, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in columns[2:]],
        "_changed",
    )
    both = updated.unionByName(added.select(*columns).withColumn("_changed", F.lit(None).cast("boolean")))
    seen = Observation("refresh_dim_product")
    counted = both.observe(
        seen, F.count_if("_changed").alias("updated"), F.count_if(F.col("_changed").isNull()).alias("added")
    )
    wh.store.replace("dim_product", counted.select(*columns))
    return RefreshReport(int(seen.get["updated"]), int(seen.get["added"]))


def refresh_dim_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension of earlier runs after a refresh from the change log."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "refresh-dim-product", dim_product=src.product_dim())
    refresh_product_dimension(wh, src.product_changes())
    return wh.table("dim_product")


# DuckDB statements of the same results, used by the tests.
_HISTORY = (
    "day_last AS (SELECT * FROM product_changes QUALIFY row_number() OVER"
    " (PARTITION BY product_id, changed_on ORDER BY change_id DESC) = 1),"
    " cleaned AS (SELECT product_id, changed_on, " + CLEAN_NAME + " AS product_name, " + CLEAN_BRAND
    + " AS brand, category, subcategory FROM day_last),"
    " compared AS (SELECT *, (product_name, brand, category, subcategory) IS DISTINCT FROM"
    " (lag(product_name) OVER w, lag(brand) OVER w, lag(category) OVER w, lag(subcategory) OVER w)"
    " OR row_number() OVER w = 1 AS starts FROM cleaned WINDOW w AS (PARTITION BY product_id ORDER BY changed_on)),"
    " history AS (SELECT product_id, changed_on AS valid_from, lead(changed_on) OVER w AS valid_to,"
    " lead(changed_on) OVER w IS NULL AS is_current, product_name, brand, category, subcategory"
    " FROM compared WHERE starts WINDOW w AS (PARTITION BY product_id ORDER BY changed_on))"
)
DIM_PRODUCT_HISTORY_SQL = "WITH " + _HISTORY + " SELECT * FROM history"
SALES_AS_SOLD_SQL = (
    "WITH dated AS (SELECT * FROM retail_sales WHERE transactional_date IS NOT NULL), "
    + fill(LATEST, p="", batch="dated") + ", " + _HISTORY
    + " SELECT s.transaction_id, s.transactional_date, s.product_id, h.valid_from, h.product_name, h.brand,"
    " h.category, h.subcategory, CAST(CAST(s.price AS DECIMAL(30,2)) * s.quantity AS DECIMAL(30,2)) AS total_price"
    " FROM latest s LEFT JOIN history h ON h.product_id = s.product_id"
    " AND h.valid_from <= CAST(s.transactional_date AS DATE)"
    " AND (h.valid_to IS NULL OR h.valid_to > CAST(s.transactional_date AS DATE))"
)
REFRESH_DIM_PRODUCT_SQL = (
    "WITH newest AS (SELECT * FROM product_changes QUALIFY row_number() OVER"
    " (PARTITION BY product_id ORDER BY changed_on DESC, change_id DESC) = 1),"
    " n AS (SELECT product_id, " + CLEAN_NAME + " AS product_name, category, subcategory, " + CLEAN_BRAND
    + " AS brand FROM newest)"
    " SELECT d.product_pk, d.product_id, CASE WHEN n.product_id IS NULL THEN d.product_name ELSE n.product_name END"
    " AS product_name, CASE WHEN n.product_id IS NULL THEN d.category ELSE n.category END AS category,"
    " CASE WHEN n.product_id IS NULL THEN d.subcategory ELSE n.subcategory END AS subcategory,"
    " CASE WHEN n.product_id IS NULL THEN d.brand ELSE n.brand END AS brand"
    " FROM product_dim d LEFT JOIN n ON n.product_id = d.product_id"
    " UNION ALL SELECT CAST((SELECT coalesce(max(product_pk), 0) FROM product_dim)"
    " + row_number() OVER (ORDER BY product_id) AS BIGINT), product_id, product_name, category, subcategory, brand"
    " FROM n WHERE product_id NOT IN (SELECT product_id FROM product_dim)"
)
