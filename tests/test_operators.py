"""Operator laws on small frames built here, odd rows included, and checks of the physical plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starload import schemas
from starload.functions.marks import mark_text, mark_text_value, typed_mark
from starload.operators.dedup import latest_per_key
from starload.operators.delta import LoadSpec, delta_filter, max_delta
from starload.operators.keys import number_rows
from starload.operators.lookups import except_distinct, new_members
from starload.operators.upsert import change_log, upsert
from starload.plans.retail import PRODUCT_SPEC, SALES_SPEC, fact_rows
from starload.sources.tables import SourceTables


def test_upsert_replaces_whole_rows_even_older_or_null_and_deletes_nothing(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "k int, v string, n int")
    batch = spark.createDataFrame([(2, None, 5), (4, "d", 40)], "k int, v string, n int")
    got = sorted(tuple(r) for r in upsert(target, batch, "k").collect())
    assert got == [(1, "a", 10), (2, None, 5), (3, "c", 30), (4, "d", 40)]


def test_change_log_marks_inserts_updates_and_older_rows(spark):
    before = spark.createDataFrame([(1, 10, "x"), (2, 20, "y")], "k int, t int, v string")
    batch = spark.createDataFrame([(1, 10, "x"), (2, 15, "z"), (3, 1, "w")], "k int, t int, v string")
    got = {r[0]: tuple(r[1:]) for r in change_log(before, batch, "k", "t").collect()}
    assert got == {1: ("update", True, False), 2: ("update", False, True), 3: ("insert", False, None)}


def test_numbering_does_not_depend_on_partitioning(spark):
    ids = [f"P{i:09d}" for i in range(0, 500, 3)] + ["PX0000001", "PX000002", "P", ""]
    df = spark.createDataFrame([(i,) for i in ids], "product_id string")
    order = [F.col("product_id").asc_nulls_first()]
    results = []
    for parts in (1, 3, 17):
        shuffled = df.repartition(parts + 2)
        got = number_rows(shuffled, order, "pk", start=100, partitions=parts)
        results.append(sorted(tuple(r) for r in got.collect()))
    assert results[0] == results[1] == results[2]
    expected = [(pid, 101 + n) for n, pid in enumerate(sorted(ids))]
    assert results[0] == sorted(expected)


def test_latest_per_key_counts_null_as_newest_and_breaks_ties_on_the_row(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), "b"),
        (1, None, "z"),
        (2, dt.datetime(2024, 1, 2), "b"),
        (2, dt.datetime(2024, 1, 2), "a"),
        (2, dt.datetime(2024, 1, 2), "a"),
        (3, dt.datetime(2024, 1, 1), None),
        (3, dt.datetime(2024, 1, 1), "a"),
    ]
    df = spark.createDataFrame(rows, "id int, t timestamp_ntz, v string")
    got = {r[0]: (r[1], r[2]) for r in latest_per_key(df, "id", "t").collect()}
    assert got == {1: (None, "z"), 2: (dt.datetime(2024, 1, 2), "a"), 3: (dt.datetime(2024, 1, 1), None)}


def test_new_members_match_null_to_null_and_except_is_a_set_difference(spark):
    dim = spark.createDataFrame([("visa", None), ("cash", "F")], "payment string, loyalty_card string")
    cand = spark.createDataFrame(
        [("visa", None), ("visa", None), ("Visa", None), ("", "T"), ("cash", "F")], "payment string, loyalty_card string"
    )
    assert sorted(tuple(r) for r in new_members(cand.distinct(), dim, ["payment", "loyalty_card"]).collect()) == [
        ("", "T"),
        ("Visa", None),
    ]
    assert sorted(tuple(r) for r in except_distinct(cand, dim).collect()) == [("", "T"), ("Visa", None)]


def test_marks_keep_microseconds_through_text(spark):
    stamps = [dt.datetime(2024, 9, 30, 21, 14, 7, 250000), dt.datetime(2024, 9, 30, 21, 14, 7)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    texts = [r[0] for r in df.select(mark_text("t")).collect()]
    assert texts == ["2024-09-30 21:14:07.250000", "2024-09-30 21:14:07"]
    assert [mark_text_value(s) for s in stamps] == texts
    back = [r[0] for r in spark.createDataFrame([(x,) for x in texts], "m string").select(typed_mark("m", "timestamp")).collect()]
    assert back == stamps


def test_delta_filter_is_strict_and_drops_null_deltas(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 1)), (2, dt.datetime(2024, 1, 1)), (3, None)]
    df = spark.createDataFrame(rows, "transaction_id bigint, transactional_date timestamp_ntz")
    spec = LoadSpec("s", "transactional_date", "timestamp", ("transaction_id", "transactional_date"))
    assert [r[0] for r in delta_filter(df, spec, "2024-01-01 00:00:00").collect()] == [1]
    empty = delta_filter(df, spec, "2030-01-01 00:00:00")
    assert tuple(max_delta(empty, spec).collect()[0]) == ("s", None, 0)


def test_text_marks_compare_by_code_point(spark):
    df = spark.createDataFrame([("P000000009",), ("P000000010",), ("PX0000001",), ("P9",)], "product_id string")
    spec = LoadSpec("p", "product_id", "text", ("product_id",))
    assert sorted(r[0] for r in delta_filter(df, spec, "P000000010").collect()) == ["P9", "PX0000001"]


def test_load_spec_reports_every_problem():
    bad = LoadSpec("x", "missing", "timestamp", ("transaction_id", "nope"))
    problems = bad.problems(schemas.SALES)
    assert len(problems) == 3
    assert PRODUCT_SPEC.problems(schemas.PRODUCTS) == [] and SALES_SPEC.problems(schemas.SALES) == []
    wrong_kind = LoadSpec("y", "product_id", "timestamp", ("product_id",))
    assert wrong_kind.problems(schemas.PRODUCTS)


def test_mark_text_ignores_the_session_time_zone(spark):
    values = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 2, 30, 0, 250000)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(v.isoformat(sep=" "),) for v in values], "t string")
        got = [r[0] for r in times.select(mark_text(F.col("t").cast("timestamp_ntz"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [mark_text_value(v) for v in values] == ["2024-03-10 02:30:00", "2024-03-10 02:30:00.250000"]


def test_upsert_plan_gathers_nothing_in_one_task(spark):
    rows = spark.createDataFrame([(1, "a")], "id long, v string")
    assert "GlobalLimit" not in upsert(rows, rows, "id")._jdf.queryExecution().toString()


def test_measures_are_exact_and_null_propagating(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), "P1", None, None, None, "T", Decimal("0.10"), -3, Decimal("0.35")),
        (2, dt.datetime(2024, 1, 1), "P1", None, None, None, "T", None, 2, Decimal("99999999999999.99")),
    ]
    sales = spark.createDataFrame(rows, schemas.SALES)
    dim_p = spark.createDataFrame([], schemas.DIM_PRODUCT)
    dim_y = spark.createDataFrame([], schemas.DIM_PAYMENT)
    got = {r[0]: (r[1], r[2], r[3]) for r in fact_rows(sales, dim_p, dim_y).select("transaction_id", "total_price", "total_cost", "profit").collect()}
    assert got == {
        1: (Decimal("-1.05"), Decimal("-0.30"), Decimal("-0.75")),
        2: (Decimal("199999999999999.98"), None, None),
    }


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_and_no_cartesian_and_limits_the_window(spark, data_dir):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(fact_rows(src.sales(), src.product_dim(), src.payment_dim()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "WindowGroupLimit" in plan


def test_delta_filter_reaches_the_scan(spark, data_dir):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(delta_filter(src.sales(), SALES_SPEC, "2024-09-30 21:14:07.25"))
    assert "PushedFilters: [IsNotNull(transactional_date), GreaterThan(transactional_date" in plan


def test_unused_columns_are_not_read(spark, data_dir):
    src = SourceTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(src.sales().select("payment", "loyalty_card").distinct())
    assert "ReadSchema: struct<payment:string,loyalty_card:string>" in plan



def test_date_partitions_below_the_mark_are_not_read(spark, tmp_path):
    rows = [(1, dt.datetime(2024, 1, 1, 10)), (2, dt.datetime(2024, 1, 2, 9)), (3, dt.datetime(2024, 1, 3, 8))]
    df = spark.createDataFrame(rows, "transaction_id bigint, transactional_date timestamp_ntz")
    path = str(tmp_path / "sales")
    df.withColumn("sale_date", F.to_date("transactional_date")).write.partitionBy("sale_date").parquet(path)
    source = spark.read.parquet(path)
    spec = LoadSpec("s", "transactional_date", "timestamp", ("transaction_id", "transactional_date"), "sale_date")
    assert spec.problems(source.schema) == []
    got = delta_filter(source, spec, "2024-01-02 08:00:00")
    assert sorted(r[0] for r in got.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(sale_date" in _plan(got)
