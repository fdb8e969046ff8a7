"""Continuous fact load from sales files, restartable from a streaming checkpoint.

Each micro-batch of new sales files is applied with ``foreachBatch``:

1. the batch's rows without a date are dropped and each transaction keeps its
   latest row under the fact load's order;
2. the payment dimension gains the batch's unseen pairs;
3. the batch rows compete with the current winning source row of their
   transaction (kept in ``latest_sales``, in buckets as the fact is); only where
   the newcomer wins does the fact row change.

Because a transaction's winner is the latest row of all rows seen, in one
total order, the final fact does not depend on how the files are split into
micro-batches, or on a micro-batch being replayed after a restart. The
streaming checkpoint records which files were applied, so a restarted query
reads only new files; the checkpoint replaces the sales mark of the batch load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.lookups import lookup_payment_key
from starload.plans.retail import (
    Warehouse,
    extend_payment_dimension,
    extend_product_dimension,
    latest_with_product_key,
    project_fact,
    upsert_fact_rows,
    without_hot_ids,
)
from starload.session import new_run_dir
from starload.sources.tables import SourceTables


def _old_wins() -> Column:
    """Whether the dated sale ``old`` comes before ``new`` in the latest-row order.

    Equal rows don't: a batch that is replayed after a stop goes into the fact again.
    """
    date = "transactional_date"
    rest = [c for c in schemas.SALES_COLUMNS if c not in ("transaction_id", date)]
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in rest]) for side in ("old", "new"))
    return (F.col(f"old.{date}") > F.col(f"new.{date}")) | ((F.col(f"old.{date}") == F.col(f"new.{date}")) & (old < new))


def apply_sales_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Fold one micro-batch of source sales into the payment dimension and the fact."""
    dated = batch.where(F.col("transactional_date").isNotNull())
    # Superseded rows count too: a pair that only they hold gets a key, as in the batch load.
    extend_payment_dimension(wh, dated)
    few, buckets = without_hot_ids(wh, dated)
    fresh = latest_with_product_key(few, wh.table("dim_product"), wh.fact_part(buckets))
    wh.store.replace("stream_batch", fresh)
    fresh = wh.table("stream_batch")
    rivals = wh.rivals(fresh, "latest_sales")
    same = F.col("old.transaction_id") == F.col("new.transaction_id")
    wh.store.replace("stream_winners", fresh.alias("new").join(rivals.alias("old"), same & _old_wins(), "left_anti"))
    winners = wh.table("stream_winners")
    wh.merge_into_fact(winners.select(*schemas.SALES_COLUMNS), "latest_sales", dealt=True)
    upsert_fact_rows(wh, project_fact(lookup_payment_key(winners, wh.table("dim_payment"))))


def start_sales_stream(
    spark: SparkSession,
    source_dir: str,
    wh: Warehouse,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
):
    """Start the continuous load of the sales files in ``source_dir``; returns the running query.

    Only files whose names match ``file_glob`` are read, with the declared
    sales schema, never inferred. With ``availableNow`` the query applies
    every file present at start, in micro-batches of at most
    ``max_files_per_trigger`` files, and then stops.
    """
    reader = spark.readStream.schema(schemas.SALES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(lambda df, _batch_id: apply_sales_batch(wh, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_sales_stream(
    spark: SparkSession,
    source_dir: str,
    wh: Warehouse,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain the files available now into the warehouse and wait for the query to stop."""
    query = start_sales_stream(spark, source_dir, wh, checkpoint, file_glob, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def sales_stream_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after streaming the source sales into a warehouse holding the loaded product dimension."""
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "stream", dim_product=src.product_dim(), dim_payment=src.payment_dim())
    extend_product_dimension(wh, src.products())
    # Braces make the path a pattern, which may name a single file as well as a folder of part files.
    run_sales_stream(spark, f"{folder}/{{retail_sales.parquet}}", wh, new_run_dir(spark, "stream-checkpoint"))
    return wh.table("fact_sales")
