"""Maintained summaries, card tokens, the repaired dimension and the forecast, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hmac
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duckdb_compare import differences, duck, rows_of_duck, rows_of_spark
from starload import schemas
from starload.plans import web_summary
from starload.plans.card_tokens import FACT_WITH_CARD_NUMBERS_SQL, SECRET_SETTING, card_token, fact_without_card_numbers_job
from starload.plans.forecast import demand_forecast_job, forecast_units
from starload.plans.repairs import repair_product_dimension
from starload.plans.retail import Warehouse, load_fact
from starload.plans.web_summary import daily_web_sales, run_summarised_load


def sale(tid, date, product="P1", quantity=1, price="2.00", card=None):
    when = None if date is None else dt.datetime.fromisoformat(date)
    return tid, when, product, 1, "visa", card, "T", Decimal("1.00"), quantity, None if price is None else Decimal(price)


LOG = [
    sale(1, "2024-01-05 10:00:00", quantity=1),
    sale(2, "2024-01-05 11:00:00", quantity=2, price=None),
    sale(3, None, quantity=3),
    sale(1, "2024-01-06 10:00:00", product="P2", quantity=4),  # leaves its old day and product
    sale(2, "2024-01-04 10:00:00", quantity=5),  # dated back: changes nothing
]
SUMMARY = {("2024-01-05", "P1"): (1, 2, None), ("None", "P1"): (1, 3, Decimal("6.00")), ("2024-01-06", "P2"): (1, 4, Decimal("8.00"))}


def summary(wh):
    return {(str(r.sale_date), r.product_id): (r.sales, r.units, r.revenue) for r in daily_web_sales(wh).collect()}


def test_a_run_that_fails_between_summary_and_fact_is_made_good(spark, monkeypatch):
    arrived = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(10 + i, arrived, *row) for i, row in enumerate(LOG)], schemas.SALES_LOG).cache()
    wh = Warehouse.fresh(spark, "summary")
    run_summarised_load(wh, log.where("log_id < 13"))
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "merge_into_fact", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_summarised_load(wh, log.where("log_id < 14"))
    run_summarised_load(wh, log)
    assert summary(wh) == SUMMARY
    with monkeypatch.context() as patch:
        patch.setattr(web_summary, "save_marks", lambda *_: 1 / 0)
        more = log.union(spark.createDataFrame([(20, arrived, *sale(9, "2024-01-06 10:00:00", product="P2"))], schemas.SALES_LOG))
        with pytest.raises(ZeroDivisionError):
            run_summarised_load(wh, more)
    run_summarised_load(wh, more)
    assert summary(wh) == SUMMARY | {("2024-01-06", "P2"): (2, 5, Decimal("10.00"))}


def test_tokens_are_keyed_hashes_of_the_digits(spark):
    # Made-up card numbers.
    cards = ["0000111122223333", "0000 1111 2222\t3333", "111122223333", " ", "", None]
    rows = spark.createDataFrame([(c,) for c in cards], "c string")
    for secret in (b"key", b"k" * 100):
        found = [r[0] for r in rows.select(card_token("c", secret)).collect()]
        expected = [hmac.new(secret, c.encode(), "sha256").hexdigest() for c in (cards[0], cards[0], cards[2])]
        assert found == expected + [None] * 3


def test_the_stored_fact_holds_tokens_only(spark, data_dir):
    folder = f"{data_dir}/odd"
    spark.conf.set(SECRET_SETTING, "made-up key")
    try:
        tokens = fact_without_card_numbers_job(spark, folder)
    finally:
        spark.conf.unset(SECRET_SETTING)
    names, expected = rows_of_duck(duck(folder), FACT_WITH_CARD_NUMBERS_SQL)
    assert differences(rows_of_spark(tokens.drop("card_token")), [r[:7] + r[8:] for r in expected]) == []
    at = names.index("credit_card")
    number = {r[0]: "".join(r[at].split()) or None if r[at] else None for r in expected}
    token = dict(tokens.select("transaction_id", "card_token").collect())
    pairs = {(number[i], token[i]) for i in number}
    assert len(pairs) == len({n for n, _ in pairs}) == len({t for _, t in pairs})


def test_repair_moves_keys_and_can_be_repeated(spark):
    dim = [(5, "P1", "Tea", "a", "b", "NaN"), (2, "P1", "Tea", "a", "b", "Cha"), (7, "P2", "Jam", "a", "b", "NaN")]
    wh = Warehouse.fresh(spark, "repair", dim_product=spark.createDataFrame(dim, schemas.DIM_PRODUCT))
    load_fact(wh, spark.createDataFrame([sale(1, "2024-01-05 10:00:00"), sale(2, "2024-01-05 10:00:00", "P2")], schemas.SALES))
    used = wh.table("fact_sales").withColumn("product_fk", F.when(F.col("product_fk") == 2, 5).otherwise(F.col("product_fk")))
    wh.store.replace("staging_fact", used.select(*schemas.FACT_COLUMNS))
    wh.merge_into_fact(wh.table("staging_fact"))
    report = repair_product_dimension(wh)
    assert (report.removed, report.moved) == (1, 1)
    for _ in range(2):
        assert Counter(tuple(r) for r in wh.table("dim_product").collect()) == Counter([dim[1], (7, "P2", "Jam", "a", "b", None)])
        assert dict(wh.table("fact_sales").select("transaction_id", "product_fk").collect()) == {1: 2, 2: 7}
        report = repair_product_dimension(wh)
        assert (report.removed, report.moved) == (0, 0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_the_forecast_beats_the_last_four_weeks(spark, data_dir, tables):
    rows = demand_forecast_job(spark, f"{data_dir}/{tables}").collect()
    assert len({r.product_id for r in rows}) == len(rows) > 0
    missed = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert missed <= 0.9 * sum(abs(r.previous_units - r.actual_units) for r in rows)


def test_forecast_of_few_or_no_sales(spark):
    start = dt.date(2024, 10, 1)
    rows = [sale(1, "2024-09-30 23:59:59"), sale(2, "2020-01-01 00:00:00", "old"), sale(3, "2024-09-01 00:00:00", None)]
    found = {r.product_id: r for r in forecast_units(spark.createDataFrame(rows, schemas.SALES), start).collect()}
    assert set(found) == {"P1", "old"}
    assert found["old"].forecast_units == 0 and found["P1"].forecast_units > 0 and found["P1"].previous_units == 1
    assert forecast_units(spark.createDataFrame([], schemas.SALES), start).collect() == []
