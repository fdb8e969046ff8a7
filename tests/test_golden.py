"""Hand-worked cases: product-name cleaning and a two-run load of a small made-up shop.

All rows here are invented for the tests, including the card numbers.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.text import clean_product_name
from starload.plans.retail import Warehouse, run_load
from starload.session import new_run_dir

# (product_id, raw name, cleaned name, brand)
NAMES = [
    ("P0001", "Olive oil (Verde)", "Olive oil", "Verde"),
    ("P0002", "  Rice (Kome) \n", "Rice", "Kome"),
    ("P0003", "Green\ttea\t(Ch\ta)", "Greentea", "Cha"),
    ("P0004", "Salt", "Salt", None),
    ("P0005", "Soap (Pura) bar (3 pack)", "Soap bar", "Pura"),
    ("P0006", "(Acme) Glue", " Glue", "Acme"),
    ("P0007", "Jam ()", "Jam", ""),
    ("P0008", "Mix (A (B) C)", "Mix C)", "A (B"),
    ("P0009", "Nuts (raw", "Nuts (raw", None),
    ("P0010", None, None, None),
    ("P0011", "\u00a0Milk\u00a0(Alp)", "Milk", "Alp"),
    ("P0012", "Egg (a\nb)", "Egg (a\nb)", None),
    ("P0013", "Ham (a\rb)", "Ham", "a\rb"),
]


def products(spark):
    return spark.createDataFrame([(i, raw, "food", "misc") for i, raw, _, _ in NAMES], schemas.PRODUCTS)


def test_product_names_clean_as_stored(spark):
    name, brand = clean_product_name("product_name")
    got = {r[0]: (r[1], r[2]) for r in products(spark).select("product_id", name, brand).collect()}
    assert got == {i: (clean, b) for i, _, clean, b in NAMES}


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def sale(run, tid, date, product, customer, payment, card, loyalty, cost, qty, price):
    return run, (
        tid,
        ts(date),
        product,
        customer,
        payment,
        card,
        loyalty,
        None if cost is None else Decimal(cost),
        qty,
        Decimal(price),
    )


SALES = [
    sale(1, 1, "2024-01-05 10:00:00", "P0001", 7, "visa", "0001", "T", "2.00", 3, "3.50"),
    sale(1, 1, "2024-01-07 08:00:00", "P0001", 7, "visa", "0001", "T", "2.00", 5, "3.50"),
    sale(1, 2, "2024-01-05 11:00:00", "P0002", 8, None, None, "F", "1.25", 2, "1.00"),
    sale(1, 3, "2024-01-06 09:00:00", "P0001", 7, "visa", "0001", None, "2.00", 1, "3.50"),
    sale(1, 4, "2024-01-06 09:30:00", "P9999", 9, "cash", None, "F", None, 4, "5.00"),
    sale(2, 2, "2024-02-29 12:00:00.250000", "P0002", 8, "amex", "0002", "F", "1.25", 2, "2.00"),
    sale(2, 5, "2024-01-07 08:00:00", "P0001", 7, "visa", "0001", "T", "2.00", 1, "3.50"),
    sale(2, 6, "2024-01-02 00:00:00", "P0001", 7, "visa", "0001", "T", "2.00", 1, "3.50"),
    sale(2, 7, None, "P0001", 7, "visa", "0001", "T", "2.00", 1, "3.50"),
    sale(2, 8, "2024-02-01 00:00:00", "P0004", 9, "visa", "0003", None, "0.10", -1, "0.30"),
]


def sales(spark, upto_run):
    return spark.createDataFrame([row for run, row in SALES if run <= upto_run], schemas.SALES)


def fact_summary(wh):
    cols = ["transaction_id", "transactional_date_fk", "product_fk", "payment_fk", "total_price", "total_cost", "profit"]
    return {r[0]: tuple(r[1:]) for r in wh.table("fact_sales").select(*cols).collect()}


def d(x):
    return None if x is None else Decimal(x)


AFTER_RUN_1 = {
    1: (20240107, 1, 3, d("17.50"), d("10.00"), d("7.50")),
    2: (20240105, 2, 1, d("2.00"), d("2.50"), d("-0.50")),
    3: (20240106, 1, None, d("3.50"), d("2.00"), d("1.50")),
    4: (20240106, None, 1, d("20.00"), None, None),
}
AFTER_RUN_2 = {
    **AFTER_RUN_1,
    2: (20240229, 2, 4, d("4.00"), d("2.50"), d("1.50")),
    8: (20240201, 4, None, d("-0.30"), d("-0.10"), d("-0.20")),
}


# Bucket widths: every id in one bucket, and two ids per bucket so that a load
# touches some buckets and leaves others alone.
WIDTHS = [1 << 20, 2]


@pytest.fixture(params=WIDTHS)
def warehouse(spark, request):
    return Warehouse.create(spark, new_run_dir(spark, "golden"), fact_bucket_width=request.param)


def marks(wh):
    return dict(wh.table("load_marks").collect())


def test_two_runs(spark, warehouse):
    wh = warehouse
    run_load(wh, products(spark), sales(spark, 1))
    assert fact_summary(wh) == AFTER_RUN_1
    assert marks(wh) == {"sales": "2024-01-07 08:00:00", "dim_product": "P0013"}
    assert sorted(r[0] for r in wh.table("dim_product").select("product_pk").collect()) == list(range(1, 14))

    run_load(wh, products(spark), sales(spark, 2))
    assert fact_summary(wh) == AFTER_RUN_2
    assert marks(wh) == {"sales": "2024-02-29 12:00:00.250000", "dim_product": "P0013"}
    pairs = sorted(wh.table("dim_payment").collect(), key=lambda r: r[0])
    assert [tuple(r) for r in pairs] == [(1, "cash", "F"), (2, "visa", None), (3, "visa", "T"), (4, "amex", "F")]

    report = run_load(wh, products(spark), sales(spark, 2))
    assert report.counts["sales_staged"] == 0 and report.counts["products_staged"] == 0
    assert fact_summary(wh) == AFTER_RUN_2
    assert wh.table("dim_payment").count() == 4


def test_full_refresh_reloads_late_and_mark_equal_rows_but_not_null_dates(spark, warehouse):
    wh = warehouse
    run_load(wh, products(spark), sales(spark, 1))
    run_load(wh, products(spark), sales(spark, 2), full_refresh=True)
    loaded = set(fact_summary(wh))
    assert {5, 6}.issubset(loaded)
    assert 7 not in loaded


@pytest.mark.parametrize("stop_after", ["staging", "dimensions", "fact"])
def test_restart_after_a_stop_ends_as_one_clean_run(spark, stop_after):
    clean = Warehouse.create(spark, new_run_dir(spark, "clean"))
    run_load(clean, products(spark), sales(spark, 1))
    run_load(clean, products(spark), sales(spark, 2))

    wh = Warehouse.create(spark, new_run_dir(spark, "stopped"), fact_bucket_width=2)
    run_load(wh, products(spark), sales(spark, 1))
    run_load(wh, products(spark), sales(spark, 2), stop_after=stop_after)
    run_load(wh, products(spark), sales(spark, 2))

    assert fact_summary(wh) == fact_summary(clean)
    for name in ("dim_product", "dim_payment", "load_marks"):
        assert sorted(wh.table(name).collect()) == sorted(clean.table(name).collect()), name


def test_mark_equal_and_null_dates_are_counted_in_staging(spark, warehouse):
    wh = warehouse
    run_load(wh, products(spark), sales(spark, 1))
    report = run_load(wh, products(spark), sales(spark, 2), stop_after="staging")
    assert report.counts["sales_staged"] == 2
    staged = {r[0] for r in wh.table("staging_sales").select("transaction_id").collect()}
    assert staged == {2, 8}
    # The stop left the marks where they were.
    assert marks(wh)["sales"] == "2024-01-07 08:00:00"
    assert wh.table("staging_sales").where(F.col("transactional_date").isNull()).count() == 0


def test_a_load_rewrites_only_the_buckets_of_its_ids(spark):
    wh = Warehouse.create(spark, new_run_dir(spark, "buckets"), fact_bucket_width=2)
    run_load(wh, products(spark), sales(spark, 1))
    first = wh.store.live_buckets("fact_sales")
    assert sorted(first) == [0, 1, 2]
    run_load(wh, products(spark), sales(spark, 2))
    second = wh.store.live_buckets("fact_sales")
    # Run 2 brings ids 2 and 8: bucket 1 is rewritten, bucket 4 is new, 0 and 2 stay.
    assert sorted(second) == [0, 1, 2, 4]
    assert second[0] == first[0] and second[2] == first[2]
    assert second[1] != first[1]
