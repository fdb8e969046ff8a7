"""How loads behave on skewed or unusual sources: hot products, many buckets, late rows, missing columns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.operators.lookups import lookup_product_key
from starload.plans import retail
from starload.plans.extraction import late_sales, load_spec_validation_job
from starload.plans.facts import repair_product_keys
from starload.plans.repairs import repair_dim_product_job
from starload.plans.retail import Warehouse, extend_product_dimension, load_fact
from starload.session import new_run_dir
from starload.sources.store import TableStore
from starload.sources.tables import SourceSchemaError, SourceTables


def sale(tid, date, product="P1"):
    return tid, dt.datetime.fromisoformat(date), product, 1, "cash", None, "T", Decimal("1.00"), 1, Decimal("2.00")


@pytest.fixture
def settings(spark):
    """Set Spark settings for one test."""
    before = {}

    def change(**values):
        for name, value in values.items():
            name = "spark.sql." + name.replace("__", ".")
            before[name] = spark.conf.get(name, None)
            spark.conf.set(name, value)

    yield change
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_hot_product_is_split_when_its_lookup_is_shuffled(spark, settings):
    settings(
        autoBroadcastJoinThreshold="-1",
        adaptive__autoBroadcastJoinThreshold="-1",
        adaptive__skewJoin__skewedPartitionThresholdInBytes="20k",
        adaptive__skewJoin__skewedPartitionFactor="2",
        adaptive__advisoryPartitionSizeInBytes="20k",
    )
    product = F.when(F.col("id") % 3 == 0, "P0").otherwise(F.concat(F.lit("P"), F.col("id") % 999))
    sales = spark.range(60_000, numPartitions=8).select(F.col("id").alias("transaction_id"), product.alias("product_id"))
    dim = spark.range(999).select(F.concat(F.lit("P"), "id").alias("product_id"), F.col("id").alias("product_pk"))
    found = lookup_product_key(sales, dim.union(dim))
    rows = found.collect()
    assert len(rows) == 60_000 and all(f"P{r.product_fk}" == r.product_id for r in rows)
    assert "skewed" in found._jdf.queryExecution().executedPlan().toString()


def test_a_batch_over_many_buckets_merges_alike(spark, monkeypatch):
    rows = spark.createDataFrame([sale(i * 100, "2024-01-01 10:00:00") for i in range(20)], schemas.SALES)
    facts = []
    for listed in (10_000, 3):
        monkeypatch.setattr(retail, "MAX_LISTED_BUCKETS", listed)
        wh = Warehouse.fresh(spark, "buckets", fact_bucket_width=10)
        load_fact(wh, rows)
        load_fact(wh, rows.where("transaction_id < 1000").withColumn("quantity", F.lit(5)))
        facts.append(sorted(wh.table("fact_sales").select("transaction_id", "quantity").collect()))
        with pytest.raises(ValueError, match="no transaction_id"):
            load_fact(wh, rows.withColumn("transaction_id", F.expr("nullif(transaction_id, 0)")))
    assert facts[0] == facts[1] and len(facts[0]) == 20


def test_a_first_load_shuffles_whole_rows_once(spark, monkeypatch):
    day, next_day = "2024-01-01 10:00:00", "2024-01-02 10:00:00"
    rows = [sale(i, day, product) for i, product in enumerate(["P1", "P2", "none", None] * 5)]
    rows += [sale(3, next_day, "P2"), sale(4, next_day, "none"), sale(5, next_day, None), sale(5, day, "P1")]
    dim = [(7, "P1"), (5, "P1"), (6, "P2")]
    dim = spark.createDataFrame([(*d, None, None, None, None) for d in dim], schemas.DIM_PRODUCT)
    sales = spark.createDataFrame(rows, schemas.SALES)
    plans = []
    write = TableStore.write_buckets

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(self, name, df, *more)

    monkeypatch.setattr(TableStore, "write_buckets", noted)
    plain = sorted(map(str, retail.fact_rows(sales, dim, spark.createDataFrame([], schemas.DIM_PAYMENT)).collect()))
    for hot in (100_000, 1):
        monkeypatch.setattr(retail, "HOT_ID_ROWS", hot, raising=False)
        wh = Warehouse.fresh(spark, "first-load", dim_product=dim, fact_bucket_width=10)
        load_fact(wh, sales)
        assert sorted(map(str, wh.table("fact_sales").collect())) == plain
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_the_fact_to_repair_is_loaded_without_a_second_shuffle(spark, data_dir, monkeypatch):
    plans = []

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        raise InterruptedError

    monkeypatch.setattr(TableStore, "write_buckets", noted)
    with pytest.raises(InterruptedError):
        repair_dim_product_job(spark, f"{data_dir}/sf0.001")
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_key_repair_leaves_buckets_without_a_gained_key(spark):
    rows = [sale(1, "2024-01-01 10:00:00", "P1"), sale(11, "2024-01-01 10:00:00", "P2"), sale(21, "2024-01-01 10:00:00", "none")]
    wh = Warehouse.fresh(spark, "repair", fact_bucket_width=10)
    extend_product_dimension(wh, spark.createDataFrame([("P1", "Tea", "a", "b")], schemas.PRODUCTS))
    load_fact(wh, spark.createDataFrame(rows, schemas.SALES))
    before = wh.store.live_buckets("fact_sales")
    extend_product_dimension(wh, spark.createDataFrame([("P2", "Jam", "a", "b")], schemas.PRODUCTS))
    assert repair_product_keys(wh) == 1
    after = wh.store.live_buckets("fact_sales")
    assert [b for b in before if before[b] != after[b]] == [1]
    assert dict(wh.table("fact_sales").select("transaction_id", "product_fk").collect()) == {1: 1, 11: 2, 21: None}
    assert repair_product_keys(wh) == 0


def test_key_repair_shuffles_only_rows_without_a_key(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "repair-plan", fact_bucket_width=10)
    extend_product_dimension(wh, spark.createDataFrame([("P1", "Tea", "a", "b")], schemas.PRODUCTS))
    rows = [sale(i, "2024-01-01 10:00:00", product) for i, product in enumerate(["P1", "P2", "none", None])]
    load_fact(wh, spark.createDataFrame(rows, schemas.SALES))
    extend_product_dimension(wh, spark.createDataFrame([("P2", "Jam", "a", "b")], schemas.PRODUCTS))
    plans = []
    write = TableStore.write_buckets

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(self, name, df, *more)

    monkeypatch.setattr(TableStore, "write_buckets", noted)
    assert repair_product_keys(wh) == 1
    # The rows with a key join the others only after those were shuffled.
    assert len(plans) == 1 and plans[0].index("Union") < plans[0].index("RepartitionByExpression")
    assert dict(wh.table("fact_sales").select("transaction_id", "product_fk").collect()) == {0: 1, 1: 2, 2: None, 3: None}


def test_rivals_of_an_earlier_moment_are_in_the_batch_s_buckets(spark):
    wh = Warehouse.fresh(spark, "rivals", fact_bucket_width=10)
    old = spark.createDataFrame([sale(i, "2024-01-01 10:00:00") for i in (1, 2, 11, 21)], schemas.SALES)
    load_fact(wh, old)
    earlier = wh.store.live_buckets("fact_sales")
    load_fact(wh, old.where("transaction_id < 12").withColumn("quantity", F.lit(5)))
    batch = spark.createDataFrame([(1,), (31,)], "transaction_id bigint")
    found = wh.rivals(batch, live=earlier).select("transaction_id", "quantity").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1)]


def test_a_large_merge_shuffles_the_stored_rows_once(spark, settings, monkeypatch):
    settings(autoBroadcastJoinThreshold="-1", adaptive__autoBroadcastJoinThreshold="-1")
    wh = Warehouse.fresh(spark, "large-merge", fact_bucket_width=10)
    sales = spark.createDataFrame([sale(i, "2024-01-01 10:00:00") for i in range(30)], schemas.SALES)
    load_fact(wh, sales.where("transaction_id < 25"))
    plans = []
    write = TableStore.write_buckets

    def noted(self, name, df, *more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(self, name, df, *more)

    monkeypatch.setattr(TableStore, "write_buckets", noted)
    load_fact(wh, sales.where("transaction_id >= 15").withColumn("quantity", F.lit(5)).withColumn("price", F.expr("decimal(null)")))
    assert len(plans) == 1 and plans[0].count("Exchange") == 1
    found = wh.table("fact_sales").select("transaction_id", "quantity", F.col("total_price").isNull()).collect()
    assert sorted(map(tuple, found)) == [(i, 5 if i >= 15 else 1, i >= 15) for i in range(30)]


def test_tables_are_stored_in_small_files(spark):
    wh = Warehouse.fresh(spark, "files")
    load_fact(wh, spark.createDataFrame([sale(1, "2024-01-01 10:00:00")], schemas.SALES))
    files = [*wh.table("fact_sales").inputFiles(), *wh.table("staging_fact").inputFiles()]
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_a_run_without_new_products_leaves_their_dimension_alone(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "no-products")
    products = spark.createDataFrame([("P1", "Tea", "a", "b")], schemas.PRODUCTS)
    sales = spark.createDataFrame([sale(1, "2024-01-01 10:00:00"), sale(2, "2024-02-01 10:00:00")], schemas.SALES)
    first = retail.run_load(wh, products, sales.where("transaction_id = 1"))
    monkeypatch.setattr(retail, "extend_product_dimension", lambda *_: 1 / 0)
    second = retail.run_load(wh, products, sales)
    assert (first.counts["products_added"], second.counts["products_added"]) == (1, 0)
    assert sorted(wh.table("fact_sales").select("transaction_id", "product_fk").collect()) == [(1, 1), (2, 1)]


def test_late_sales_are_those_the_fact_lacks(spark):
    loaded = [sale(1, "2024-01-05 10:00:00"), sale(2, "2024-01-09 10:00:00")]
    later = [
        sale(1, "2024-01-04 10:00:00"),  # older than the loaded row
        sale(1, "2024-01-06 10:00:00"),  # a correction that is missed
        sale(3, "2024-01-06 11:00:00"),  # a sale that is missed
        sale(4, "2024-01-10 10:00:00"),  # above the mark: the next run loads it
    ]
    wh = Warehouse.fresh(spark, "late")
    load_fact(wh, spark.createDataFrame(loaded, schemas.SALES))
    everything = spark.createDataFrame(loaded + later, schemas.SALES)
    found = late_sales(wh.table("fact_sales"), everything, "2024-01-09 10:00:00").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 6), 2, 2)]


def test_a_source_without_a_declared_column_is_rejected(spark):
    folder = new_run_dir(spark, "narrow-source")
    spark.createDataFrame([("P1", "Tea")], "product_id string, product_name string").write.parquet(f"{folder}/retail_products.parquet")
    spark.createDataFrame([], schemas.SALES).write.parquet(f"{folder}/retail_sales.parquet")
    with pytest.raises(SourceSchemaError, match="category, subcategory"):
        SourceTables(spark, folder).products()
    found = {r.spec: r for r in load_spec_validation_job(spark, folder).collect()}
    assert not found["dim_product"].valid and "category" in found["dim_product"].problems
    assert found["sales"].valid
