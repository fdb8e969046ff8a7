"""Source tables of the retail load, read with declared schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. The
schemas are declared, never inferred, so a column that drifts in type or goes
missing fails at read time instead of loading silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starload import schemas


class SourceSchemaError(ValueError):
    """A source whose files lack a declared column."""


@dataclass(frozen=True)
class SourceTables:
    """The retail source tables and the earlier state kept beside them."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """A source with its declared schema; a column that the files lack would otherwise read as NULL."""
        stored = self.as_stored(name).columns
        missing = [c for c in schema.fieldNames() if c not in stored]
        if missing:
            raise SourceSchemaError(f"{name} has no column {', '.join(missing)}")
        return self.spark.read.schema(schema).parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def as_stored(self, name: str) -> DataFrame:
        """A source with the columns its files have, for tables known only by configuration."""
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def products(self) -> DataFrame:
        """The product catalogue (``retail_products``)."""
        return self.read("retail_products", schemas.PRODUCTS)

    def sales(self) -> DataFrame:
        """The sales lines (``retail_sales``)."""
        return self.read("retail_sales", schemas.SALES)

    def sales_log(self) -> DataFrame:
        """Web shop sales in order of arrival (``sales_log``)."""
        return self.read("sales_log", schemas.SALES_LOG)

    def product_changes(self) -> DataFrame:
        """The catalogue's change log (``product_changes``)."""
        return self.read("product_changes", schemas.PRODUCT_CHANGES)

    def marks(self) -> DataFrame:
        """High-water marks of earlier runs (``load_marks``)."""
        return self.read("load_marks", schemas.LOAD_MARKS)

    def product_dim(self) -> DataFrame:
        """The product dimension as earlier runs left it (``product_dim``)."""
        return self.read("product_dim", schemas.DIM_PRODUCT)

    def payment_dim(self) -> DataFrame:
        """The payment junk dimension as earlier runs left it (``payment_dim``)."""
        return self.read("payment_dim", schemas.DIM_PAYMENT)
