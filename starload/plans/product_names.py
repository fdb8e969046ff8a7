"""Product-name cleaning jobs over the catalogue, one per cleaning rule and one for all of them.

Each returns one row per catalogue row (copies kept) with the raw name beside
the cleaned value, so a reviewer can see what every rule did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.functions.text import (
    clean_product_name,
    extract_brand,
    remove_parentheticals,
    remove_tabs,
    strip_whitespace,
)
from starload.plans.load_sql import fill, BRAND, CLEAN_BRAND, CLEAN_NAME, NO_TABS, STRIPPED, WITHOUT_GROUPS
from starload.sources.tables import SourceTables


def strip_whitespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names without leading and trailing whitespace of any kind."""
    p = SourceTables(spark, folder).products()
    return p.select("product_id", "product_name", strip_whitespace("product_name").alias("stripped"))


def remove_tabs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names with every tab deleted."""
    p = SourceTables(spark, folder).products()
    return p.select("product_id", "product_name", remove_tabs("product_name").alias("no_tabs"))


def extract_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    """The brand in the first parenthesised group of each raw name."""
    p = SourceTables(spark, folder).products()
    return p.select("product_id", "product_name", extract_brand("product_name").alias("brand"))


def remove_parentheticals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names without any parenthesised group or the whitespace before it."""
    p = SourceTables(spark, folder).products()
    return p.select("product_id", "product_name", remove_parentheticals("product_name").alias("without_groups"))


def clean_product_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned names and brands as the product dimension stores them."""
    p = SourceTables(spark, folder).products()
    name, brand = clean_product_name("product_name")
    return p.select("product_id", name.alias("product_name"), brand.alias("brand"), "category", "subcategory")


STRIP_WHITESPACE_SQL = (
    "SELECT product_id, product_name, " + fill(STRIPPED, x="product_name") + " AS stripped FROM retail_products"
)
REMOVE_TABS_SQL = (
    "SELECT product_id, product_name, " + fill(NO_TABS, x="product_name") + " AS no_tabs FROM retail_products"
)
EXTRACT_BRAND_SQL = (
    "SELECT product_id, product_name, " + fill(BRAND, x="product_name") + " AS brand FROM retail_products"
)
REMOVE_PARENTHETICALS_SQL = (
    "SELECT product_id, product_name, "
    + fill(WITHOUT_GROUPS, x="product_name")
    + " AS without_groups FROM retail_products"
)
CLEAN_PRODUCT_NAMES_SQL = (
    "SELECT product_id, " + CLEAN_NAME + " AS product_name, " + CLEAN_BRAND
    + " AS brand, category, subcategory FROM retail_products"
)
