"""The continuous fact load: the result does not depend on how files arrive, and a restart reads only new files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starload import schemas
from starload.plans.facts import load_fact_sales_job
from starload.plans.retail import Warehouse, extend_product_dimension, latest_sales
from starload.session import new_run_dir
from starload.sources.store import TableStore
from starload.sources.tables import SourceTables
from starload.streaming.sales_stream import apply_sales_batch, run_sales_stream, sales_stream_load_job

from duckdb_compare import differences, rows_of_spark


def _split_sales(spark, folder: str, parts: int) -> str:
    """Write the source sales as ``parts`` files in date order, each row's copies kept together."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sales = SourceTables(spark, folder).sales()
    bucket = F.when(F.col("transactional_date").isNull(), F.lit(parts - 1)).otherwise(
        F.least(F.lit(parts - 1), (F.year("transactional_date") - 2021).cast("int"))
    )
    for i in range(parts):
        sales.where(bucket == i).coalesce(1).write.parquet(f"{out}/part{i}")
        for name in os.listdir(f"{out}/part{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{out}/part{i}/{name}", f"{out}/sales-{i}.parquet")
    return out


def _warehouse(spark, folder):
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, "stream-test", dim_product=src.product_dim(), dim_payment=src.payment_dim())
    extend_product_dimension(wh, src.products())
    return wh


def _without_payment_key(df):
    return rows_of_spark(df.drop("payment_fk"))


def test_stream_of_a_table_stored_as_a_folder_equals_the_batch_load(spark, data_dir):
    """Keys included, with a made-up payment that only a superseded sale has."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    sales = src.sales()
    old = sales.where("transactional_date IS NOT NULL").orderBy("transaction_id").limit(1)
    old = old.withColumn("transactional_date", F.lit("2000-01-01").cast("timestamp_ntz")).withColumn("payment", F.lit("barter"))
    sales.unionByName(old).repartition(3).write.parquet(f"{folder}/retail_sales.parquet")
    for name in ("retail_products", "load_marks", "product_dim", "payment_dim"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    expected = rows_of_spark(load_fact_sales_job(spark, folder))
    assert expected
    assert differences(rows_of_spark(sales_stream_load_job(spark, folder)), expected) == []


def test_stream_in_small_batches_and_after_restart_equals_the_batch_load(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    files = _split_sales(spark, folder, 3)
    expected = _without_payment_key(load_fact_sales_job(spark, folder))

    # Two of three files first, one file per micro-batch; then the third file arrives.
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    wh = _warehouse(spark, folder)
    checkpoint = new_run_dir(spark, "stream-test-checkpoint")
    for i in (0, 1):
        os.link(f"{files}/sales-{i}.parquet", f"{staging}/sales-{i}.parquet")
    run_sales_stream(spark, staging, wh, checkpoint, max_files_per_trigger=1)
    first_rows = wh.table("fact_sales").count()
    os.link(f"{files}/sales-2.parquet", f"{staging}/sales-2.parquet")
    run_sales_stream(spark, staging, wh, checkpoint, max_files_per_trigger=1)

    got = wh.table("fact_sales")
    assert 0 < first_rows <= got.count()
    assert differences(_without_payment_key(got), expected) == []
    # Each payment key still names the pair of its sale.
    assert got.where(F.col("payment_fk").isNotNull()).join(
        wh.table("dim_payment"), F.col("payment_fk") == F.col("payment_pk"), "left_anti"
    ).count() == 0


def test_batches_keep_the_latest_rows_and_a_first_one_is_shuffled_once(spark, monkeypatch):
    def sale(tid, day, payment="cash", price="2.00"):
        return tid, dt.datetime(2024, 1, day), "P1", None, payment, None, None, Decimal("1.00"), 1, price and Decimal(price)

    first = [sale(i, 5) for i in range(8)]
    second = [
        sale(0, 4), sale(1, 6), sale(2, 5), sale(3, 5, None), sale(4, 5, "a"), sale(5, 5, "d"), sale(6, 5, "cash", None), sale(9, 5)
    ]
    plans = []
    write = TableStore.write_buckets

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(self, name, df, *more)

    monkeypatch.setattr(TableStore, "write_buckets", noted)
    wh = Warehouse.fresh(spark, "stream-order")
    first, second = (spark.createDataFrame(rows, schemas.SALES) for rows in (first, second))
    apply_sales_batch(wh, first)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
    apply_sales_batch(wh, second)
    apply_sales_batch(wh, second)
    expected = latest_sales(first.unionByName(second))
    assert differences(rows_of_spark(wh.table("latest_sales")), rows_of_spark(expected)) == []
    columns = ["transaction_id", "transactional_date", "price"]
    assert differences(rows_of_spark(wh.table("fact_sales").select(columns)), rows_of_spark(expected.select(columns))) == []
