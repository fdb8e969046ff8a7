"""Incremental extraction: load specs, mark lookup, delta filters and batch maxima."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.marks import mark_floor, mark_text, typed_mark

# Column types each kind of delta column may have.
DELTA_TYPES = {
    "timestamp": (T.TimestampNTZType, T.TimestampType),
    "text": (T.StringType,),
    "number": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "date": (T.DateType,),
}


class LoadSpecError(ValueError):
    """A load configuration that cannot work against its source."""


@dataclass(frozen=True)
class LoadSpec:
    """How one source table is extracted incrementally.

    ``name`` is the key of the table's mark in the load state table,
    ``delta_column`` the column whose values only grow, ``delta_kind`` how that
    column's values compare (a key of ``DELTA_TYPES``), and ``columns`` the ordered
    column list copied to staging. ``first_mark`` holds until a run has saved one.

    ``date_partition`` optionally names a date column by which a large source
    is partitioned on storage, holding the date of ``delta_column``. The
    extract then also keeps only partitions on or after the mark's date, so the
    scan skips every older partition instead of opening its files.
    """

    name: str
    delta_column: str
    delta_kind: str
    columns: tuple[str, ...]
    date_partition: str | None = None
    first_mark: str | None = None

    def validate(self, schema: T.StructType) -> None:
        """Raise ``LoadSpecError`` unless the spec fits the source schema."""
        for problem in self.problems(schema):
            raise LoadSpecError(problem)

    def problems(self, schema: T.StructType) -> list[str]:
        """Every reason the spec does not fit the source schema; empty when it does."""
        found = []
        names = set(schema.fieldNames())
        if self.delta_kind not in DELTA_TYPES:
            found.append(f"{self.name}: unknown delta kind {self.delta_kind!r}")
        missing = [c for c in self.columns if c not in names]
        if missing:
            found.append(f"{self.name}: columns not in the source: {', '.join(missing)}")
        if self.delta_column not in names:
            found.append(f"{self.name}: delta column {self.delta_column!r} not in the source")
        if self.delta_column not in self.columns:
            found.append(f"{self.name}: delta column {self.delta_column!r} is not extracted")
        if self.date_partition is not None:
            if self.delta_kind != "timestamp":
                found.append(f"{self.name}: a date partition needs a timestamp delta column")
            if self.date_partition not in names:
                found.append(f"{self.name}: date partition {self.date_partition!r} not in the source")
        if self.delta_column in names and self.delta_kind in DELTA_TYPES:
            dtype = schema[self.delta_column].dataType
            if not isinstance(dtype, DELTA_TYPES[self.delta_kind]):
                found.append(
                    f"{self.name}: delta column {self.delta_column!r} is {dtype.simpleString()}, "
                    f"not a {self.delta_kind}"
                )
        return found


def lookup_marks(
    marks: DataFrame, wanted: list[tuple[str, str]]
) -> DataFrame:
    """Stored mark per table name, with a default where the state table has no row.

    ``wanted`` lists ``(table_name, default)``. Names match exactly, case and
    spaces included. Returns ``table_name, last_load_id, found``.
    """
    spark = marks.sparkSession
    asked = spark.createDataFrame(wanted, "table_name string, default_mark string")
    stored = marks.select("table_name", F.col("last_load_id").alias("stored"), F.lit(True).alias("hit"))
    return (
        asked.join(F.broadcast(stored), "table_name", "left")
        .select(
            "table_name",
            F.coalesce("stored", "default_mark").alias("last_load_id"),
            F.coalesce("hit", F.lit(False)).alias("found"),
        )
    )


def stored_mark(marks: DataFrame, table_name: str, default: str | None) -> str | None:
    """The one stored mark of a table, fetched to the driver as a single value."""
    rows = marks.where(F.col("table_name") == F.lit(table_name)).select("last_load_id").limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"load state holds two marks for {table_name!r}")
    return rows[0][0] if rows else default


def delta_filter(df: DataFrame, spec: LoadSpec, mark: str | None) -> DataFrame:
    """Rows strictly above the mark in the delta column's own order.

    A NULL delta value never passes. A timestamp mark keeps its microseconds.
    Text compares by code point, so fixed-width ids are needed for numeric order.
    ``mark=None`` means the floor of the delta kind, or every value if it has none.
    """
    if mark is None:
        mark = mark_floor(spec.delta_kind)
    if mark is None:
        return df.where(F.col(spec.delta_column).isNotNull()).select(*spec.columns)
    bound = typed_mark(F.lit(mark), spec.delta_kind)
    kept = df.where(F.col(spec.delta_column) > bound)
    if spec.date_partition is not None:
        kept = kept.where(F.col(spec.date_partition) >= F.to_date(bound))
    return kept.select(*spec.columns)


def extract_increment(source: DataFrame, spec: LoadSpec, mark: str | None) -> DataFrame:
    """Validated projection of the source rows above the mark."""
    spec.validate(source.schema)
    return delta_filter(source, spec, mark)


def max_delta(batch: DataFrame, spec: LoadSpec) -> DataFrame:
    """One row: the batch's largest delta value as mark text, and its row count.

    NULL deltas are ignored; an empty batch gives a NULL value and 0 rows.
    """
    if spec.delta_column not in batch.columns:
        raise LoadSpecError(f"{spec.name}: delta column {spec.delta_column!r} was not extracted")
    return batch.agg(
        F.max(spec.delta_column).alias("_max"), F.count(F.lit(1)).alias("rows")
    ).select(
        F.lit(spec.name).alias("table_name"),
        mark_text(F.col("_max"), spec.delta_kind).alias("max_value"),
        "rows",
    )


def mark_rows(spark: SparkSession, marks: dict[str, str]) -> DataFrame:
    """Mark rows ``table_name, last_load_id`` from a small dict of new marks."""
    return spark.createDataFrame(sorted(marks.items()), "table_name string, last_load_id string")
