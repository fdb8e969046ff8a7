"""Product versions, sales as sold, loads in order of arrival, marks and reports, on a small made-up shop."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duckdb_compare import differences, duck, rows_of_duck, rows_of_spark
from starload import schemas
from starload.functions.measures import date_key
from starload.plans.calendar import calendar_days
from starload.plans.configured import MARK_HISTORY_SQL, ConfiguredSource, mark_history_job, stage_by_month, stage_sources
from starload.plans.product_history import as_sold, product_versions, refresh_product_dimension
from starload.plans.reports import DASHBOARD, customer_cohort_retention, refresh_dashboard
from starload.plans.retail import SALES_SPEC, Warehouse, load_fact, restore_marks, run_load, save_marks, stage
from starload.plans.web_sales import load_log_batch, run_log_load


def day(text):
    return dt.date.fromisoformat(text)


def changes(spark, rows):
    """Rows ``(change_id, product_id, day, name, category)`` of the change log."""
    return spark.createDataFrame([(i, p, day(d), n, c, "s") for i, p, d, n, c in rows], schemas.PRODUCT_CHANGES)


def sale(tid, date, product="P1", customer=1, quantity=1, price="2.00", payment="cash"):
    when = None if date is None else dt.datetime.fromisoformat(date)
    return tid, when, product, customer, payment, None, "T", Decimal("1.00"), quantity, Decimal(price)


def sales(spark, rows):
    return spark.createDataFrame(rows, schemas.SALES)


CHANGES = [
    (1, "P1", "2024-01-01", "Tea (Cha)", "food"),
    (2, "P1", "2024-02-01", " Tea (Cha) ", "food"),  # only white space: no new version
    (6, "P1", "2024-01-15", "Tea (Neu)", "food"),  # recorded late
    (4, "P1", "2024-03-01", "Tea (Old)", "food"),  # replaced on the same day
    (5, "P1", "2024-03-01", "Tea (Cha)", None),
    (7, "P1", "2024-04-01", "Tea (Cha)", "food"),  # returns to earlier values
    (3, "P2", "2024-01-10", None, None),
]


def test_versions_with_late_same_day_and_returning_changes(spark):
    found = product_versions(changes(spark, CHANGES)).orderBy("product_id", "valid_from").collect()
    assert [(r.product_id, str(r.valid_from), str(r.valid_to), r.is_current, r.brand, r.category) for r in found] == [
        ("P1", "2024-01-01", "2024-01-15", False, "Cha", "food"),
        ("P1", "2024-01-15", "2024-02-01", False, "Neu", "food"),
        ("P1", "2024-02-01", "2024-03-01", False, "Cha", "food"),
        ("P1", "2024-03-01", "2024-04-01", False, "Cha", None),
        ("P1", "2024-04-01", "None", True, "Cha", "food"),
        ("P2", "2024-01-10", "None", True, None, None),
    ]


def test_sales_take_the_version_of_their_day(spark):
    rng = random.Random(4)
    first = day("2024-01-01")
    # P0 sells most, P1 changes most.
    log = [
        (i, rng.choice(["P1"] * 8 + ["P0", "P2"]), str(first + dt.timedelta(rng.randrange(200))), rng.choice("abc"), "x")
        for i in range(300)
    ]
    rows = [
        sale(i, f"{first + dt.timedelta(rng.randrange(-20, 220))} 23:59:59", rng.choice(["P0"] * 6 + ["P1", "P2", "P3", None]))
        for i in range(1500)
    ]
    history = product_versions(changes(spark, log))
    versions = history.collect()
    sold = as_sold(sales(spark, rows), history)
    found = {r.transaction_id: r for r in sold.collect()}
    assert len(found) == len(rows)
    for tid, when, product, *_ in rows:
        held = [
            v for v in versions
            if v.product_id == product and v.valid_from <= when.date() and (v.valid_to is None or when.date() < v.valid_to)
        ]
        expected = (held[0].valid_from, held[0].product_name) if held else (None, None)
        assert (found[tid].valid_from, found[tid].product_name) == expected
    plan = sold._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert len(joins) == 1 and "<=" not in joins[0] and ">" not in joins[0]


def test_refresh_updates_in_place_and_can_be_repeated(spark):
    old = spark.createDataFrame(
        [(3, "P1", "x", "y", "z", "NaN"), (9, "P1", "x", "y", "z", "NaN"), (5, "P7", "Jam", "food", "s", None)],
        schemas.DIM_PRODUCT,
    )
    wh = Warehouse.fresh(spark, "refresh", dim_product=old)
    broken = changes(spark, CHANGES).withColumn("category", F.raise_error(F.lit("source lost")))
    with pytest.raises(Exception, match="source lost"):
        refresh_product_dimension(wh, broken)
    assert Counter(wh.table("dim_product").collect()) == Counter(old.collect())
    report = refresh_product_dimension(wh, changes(spark, CHANGES))
    assert (report.updated, report.added) == (2, 1)
    now = wh.table("dim_product").collect()
    assert Counter(tuple(r) for r in now) == Counter(
        [(3, "P1", "Tea", "food", "s", "Cha"), (9, "P1", "Tea", "food", "s", "Cha"), (5, "P7", "Jam", "food", "s", None)]
        + [(10, "P2", None, None, "s", None)]
    )
    report = refresh_product_dimension(wh, changes(spark, CHANGES))
    assert (report.updated, report.added) == (0, 0)
    assert Counter(wh.table("dim_product").collect()) == Counter(now)


LOG = [
    sale(1, "2024-01-05 10:00:00", quantity=1),
    sale(1, "2024-01-04 10:00:00", quantity=2),  # corrected with an earlier date
    sale(2, "2024-01-06 10:00:00", quantity=3),
    sale(3, None, quantity=4, payment=None),
    sale(2, "2024-01-06 10:00:00", quantity=5),  # same date: the later arrival wins
    sale(3, "2024-01-09 10:00:00", quantity=6),  # no date ranks highest
    sale(4, "2023-12-01 10:00:00", quantity=7),
    sale(1, "2024-01-05 10:00:01", quantity=8),
]


def test_any_split_of_the_log_gives_the_same_fact(spark):
    arrived = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(99_996 + i, arrived, *row) for i, row in enumerate(LOG)], schemas.SALES_LOG).cache()
    expected = {1: 8, 2: 5, 3: 4, 4: 7}
    for split in ([], [99_998], [99_997, 99_999, 100_001]):
        wh = Warehouse.fresh(spark, "log", fact_bucket_width=2)
        staged = [run_log_load(wh, log.where(F.col("log_id") <= upto)).rows for upto in [*split, 200_000]]
        assert sum(staged) == len(LOG)
        assert dict(wh.table("fact_web_sales").select("transaction_id", "quantity").collect()) == expected
        # A run that failed after the fact was written is repeated from the same mark, even an old batch.
        load_log_batch(wh, log.where("log_id < 100000"))
        assert dict(wh.table("fact_web_sales").select("transaction_id", "quantity").collect()) == expected
        assert run_log_load(wh, log).rows == 0


def test_configured_sources_stage_above_their_marks(spark):
    frames = {
        "numbered": spark.createDataFrame([(99_999, "a"), (100_000, "b"), (100_000, "b"), (None, "c")], "id int, v string"),
        "dated": spark.createDataFrame([(day("2024-01-31"),), (day("2024-02-01"),)], "d date"),
    }
    wanted = [ConfiguredSource("first", "numbered", "id", "number", "99999"), ConfiguredSource("second", "dated", "d", "date")]
    wh = Warehouse.fresh(spark, "configured")
    found = stage_sources(wh, wanted, frames.__getitem__)
    assert [(s.rows, s.new_mark) for s in found] == [(2, "100000"), (2, "2024-02-01")]
    assert [tuple(r) for r in wh.table("staging_first").collect()] == [(100_000, "b")] * 2
    assert wh.table("staging_second").columns == ["d"]
    again = stage_sources(wh, wanted, frames.__getitem__)
    assert [(s.rows, s.new_mark) for s in again] == [(0, "100000"), (0, "2024-02-01")]
    assert wh.table("staging_first").count() == 0


def test_marks_can_be_set_back(spark):
    products = spark.createDataFrame([("P1", "Tea (Cha)", "food", "s")], schemas.PRODUCTS)
    rows = sales(spark, [sale(i, f"2024-0{i}-10 10:00:00") for i in (1, 2, 4)])
    wh = Warehouse.fresh(spark, "marks")
    stage_by_month(wh, products, rows)
    history = wh.table("mark_history").orderBy("run", "table_name").collect()
    assert [(r.table_name, r.run, r.last_load_id) for r in history] == [
        ("dim_product", 1, "P1"),
        ("sales", 1, "2024-01-10 10:00:00"),
        ("sales", 2, "2024-02-10 10:00:00"),
        ("sales", 3, "2024-04-10 10:00:00"),
    ]
    assert [r.saved_at for r in history] == sorted(r.saved_at for r in history)
    restore_marks(wh, 1)
    assert dict(wh.table("load_marks").collect()) == {"dim_product": "P1", "sales": "2024-01-10 10:00:00"}
    assert stage(wh, rows, SALES_SPEC, "staging_sales").rows == 2
    assert set(history) < set(wh.table("mark_history").collect())
    restore_marks(wh, 0)
    assert wh.table("load_marks").collect() == []
    with pytest.raises(ValueError, match="can't save"):
        save_marks(wh, {"sales": "2024-01-01 00:00:00"}, 2)


def test_every_month_saves_the_marks_of_its_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = mark_history_job(spark, folder)
    names, expected = rows_of_duck(duck(folder), MARK_HISTORY_SQL)
    assert found.drop("saved_at").columns == names
    assert differences(rows_of_spark(found.drop("saved_at")), expected) == []


@pytest.fixture(scope="module")
def shop(spark):
    """A loaded warehouse with purchases, a return, an anonymous sale and one without a date."""
    rows = [
        sale(1, "2023-12-31 23:59:59", customer=1),
        sale(2, "2024-02-01 00:00:00", customer=1, price="5.00"),
        sale(3, "2024-02-02 00:00:00", customer=1, price="5.00"),
        sale(4, "2023-12-01 00:00:00", customer=2),
        sale(5, "2023-11-01 00:00:00", customer=2, quantity=-1),
        sale(6, "2024-01-01 00:00:00", customer=None),
        sale(7, "2024-02-03 00:00:00", customer=3),
    ]
    wh = Warehouse.fresh(spark, "shop")
    run_load(wh, spark.createDataFrame([("P1", "Tea (Cha)", "food", "s")], schemas.PRODUCTS), sales(spark, rows))
    return wh


def test_cohorts_count_purchases_only(shop):
    found = {(r.cohort_month, r.months_later): r for r in customer_cohort_retention(shop).collect()}
    assert {k: (r.cohort_size, r.customers, r.retention, r.revenue) for k, r in found.items()} == {
        (202312, 0): (2, 2, 1.0, Decimal("4.00")),
        (202312, 2): (2, 1, 0.5, Decimal("10.00")),
        (202402, 0): (1, 1, 1.0, Decimal("2.00")),
    }


def test_the_calendar_has_each_date_key_once(spark, shop):
    fact = shop.table("fact_sales")
    days = calendar_days(fact, "transactional_date")
    assert days.count() == days.select("date_key").distinct().count() == 95
    assert fact.join(days, fact["transactional_date_fk"] == days["date_key"]).count() == fact.count()
    assert days.where(date_key("calendar_date") != F.col("date_key")).count() == 0
    assert calendar_days(fact.where("false"), "transactional_date").count() == 0


def test_dashboard_reports_are_stored_without_another_load(shop):
    rows = refresh_dashboard(shop)
    assert set(rows) == set(DASHBOARD) and len(rows) == 10
    stored = {name: Counter(shop.table(name).collect()) for name in DASHBOARD}
    assert {name: sum(found.values()) for name, found in stored.items()} == rows
    assert rows["top_customers_by_revenue"] == 3
    refresh_dashboard(shop)
    assert {name: Counter(shop.table(name).collect()) for name in DASHBOARD} == stored


def test_empty_reports_have_no_rows(spark):
    wh = Warehouse.fresh(spark, "empty-shop")
    load_fact(wh, spark.createDataFrame([], schemas.SALES))
    assert set(refresh_dashboard(wh).values()) == {0}
