"""Laws of the queries whose output is not fixed by a single statement."""

from __future__ import annotations

from pyspark.sql import functions as F
from starload.plans.extraction import load_spec_validation_job
from starload.plans.facts import load_fact_sales_job
from starload.plans.reports import approx_distinct_customers_by_month_job


def test_approximate_customers_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    approx = {r[0]: r[1] for r in approx_distinct_customers_by_month_job(spark, folder).collect()}
    fact = load_fact_sales_job(spark, folder)
    exact = {
        r[0]: r[1]
        for r in fact.groupBy((F.col("transactional_date_fk") / 100).cast("int"))
        .agg(F.count_distinct("customer_id"))
        .collect()
    }
    assert set(approx) == set(exact)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_load_spec_validation_accepts_the_load_and_rejects_broken_specs(spark, data_dir):
    rows = {r["spec"]: r for r in load_spec_validation_job(spark, f"{data_dir}/odd").collect()}
    assert rows["dim_product"]["valid"] and rows["sales"]["valid"]
    assert rows["sales"]["never_loaded"] > 0
    for broken in ("sales_misspelt", "sales_unextracted", "products_wrong_kind"):
        assert not rows[broken]["valid"] and rows[broken]["problems"]
