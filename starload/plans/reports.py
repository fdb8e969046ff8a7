"""Star-schema reports over the loaded fact and its dimensions.

Every report is a function of a loaded warehouse, whose stored tables it reads. Each
one aggregates with partial aggregation before the shuffle, so each shuffle
carries at most one row per group and map task. Reports by dimension
attributes aggregate the fact per surrogate key before joining the dimension.
Sums of measures are ``DECIMAL(38,2)``; a sum over only NULLs is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.facts import loaded_star
from starload.plans.load_sql import FULL_LOAD_CTES
from starload.plans.retail import Warehouse

MONEY = "decimal(38,2)"


def _money(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _dimension_rows(wh: Warehouse, dimension: str) -> DataFrame:
    if dimension == "product":
        return wh.table("dim_product").select(
            F.col("product_pk").alias("product_fk"), "brand", "category", "subcategory"
        )
    return wh.table("dim_payment").select(F.col("payment_pk").alias("payment_fk"), "payment", "loyalty_card")


def rollup_by_attributes(
    wh: Warehouse,
    dimension: str,
    fact_keys: list[Column],
    attributes: list[str],
    sums: dict[str, str],
) -> DataFrame:
    """Fact measures summed per dimension attributes, pre-aggregated per surrogate key before the join.

    The fact is first reduced to one row per (``fact_keys``, dimension key),
    with partial aggregation before the shuffle, so the join to the dimension
    sees one row per key instead of every fact line; a hot product costs one
    row, not a tenth of the fact. Line counts and sums are then combined per
    attribute value. Keys are unique in the loaded dimensions, and an
    unmatched key gives NULL attributes. ``sums`` maps output names to fact
    columns.
    """
    key = "product_fk" if dimension == "product" else "payment_fk"
    fact = wh.table("fact_sales")
    per_key = fact.groupBy(*fact_keys, key).agg(
        F.count(F.lit(1)).alias("_lines"), *[F.sum(c).alias(f"_{name}") for name, c in sums.items()]
    )
    joined = per_key.join(_dimension_rows(wh, dimension), key, "left")
    outer = per_key.columns[: len(fact_keys)]
    return joined.groupBy(*outer, *attributes).agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        *[F.sum(f"_{name}").cast(MONEY).alias(name) for name in sums],
    )


def month_of(c: str = "transactional_date_fk") -> Column:
    return (F.col(c) / 100).cast("int")


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Lines, units, revenue, cost and profit of the fact per yyyymm month."""
    fact = wh.table("fact_sales")
    return fact.groupBy(month_of().alias("month")).agg(
        _lines(),
        F.sum("quantity").cast("bigint").alias("units"),
        _money("total_price").alias("revenue"),
        _money("total_cost").alias("cost"),
        _money("profit").alias("profit"),
    )


def revenue_by_brand(wh: Warehouse) -> DataFrame:
    """Lines, revenue and profit per stored brand value."""
    return rollup_by_attributes(wh, "product", [], ["brand"], {"revenue": "total_price", "profit": "profit"})


def payment_mix_by_month(wh: Warehouse) -> DataFrame:
    """Lines and revenue per month, payment method and loyalty flag."""
    return rollup_by_attributes(
        wh, "payment", [month_of().alias("month")], ["payment", "loyalty_card"], {"revenue": "total_price"}
    )


def category_profit(wh: Warehouse) -> DataFrame:
    """Lines, revenue, cost and profit per category and subcategory."""
    return rollup_by_attributes(
        wh,
        "product",
        [],
        ["category", "subcategory"],
        {"revenue": "total_price", "cost": "total_cost", "profit": "profit"},
    )


def daily_revenue(wh: Warehouse) -> DataFrame:
    """Lines, revenue and profit per date key with sales."""
    fact = wh.table("fact_sales")
    return fact.groupBy("transactional_date_fk").agg(
        _lines(), _money("total_price").alias("revenue"), _money("profit").alias("profit")
    )


def top_products_by_revenue(wh: Warehouse) -> DataFrame:
    """The ten products with the highest revenue per calendar year, ties to the smaller id.

    The ranking window keeps ten rows per year and plans a partial top-10
    before its shuffle, so a year with many products still moves little data.
    """
    fact = wh.table("fact_sales")
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy((F.col("transactional_date_fk") / 10000).cast("int").alias("year"), "product_id")
        .agg(_money("total_price").alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("year", "rank", "product_id", "revenue")
    )


def top_customers_by_revenue(wh: Warehouse) -> DataFrame:
    """The twenty customers with the greatest revenue, ties to the smaller id.

    ``orderBy().limit(20)`` plans as a top-k that keeps twenty rows per task,
    so only those reach the final ranking.
    """
    fact = wh.table("fact_sales")
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(_money("total_price").alias("revenue"), _lines())
        .where(F.col("revenue").isNotNull())
        .orderBy(*order)
        .limit(20)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "customer_id", "revenue", "lines"
    )


def returns_by_product(wh: Warehouse) -> DataFrame:
    """Return lines, returned units and refunded value per product, from lines with negative quantity."""
    fact = wh.table("fact_sales")
    return (
        fact.where(F.col("quantity") < 0)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("return_lines"),
            (-F.sum("quantity")).cast("bigint").alias("units_returned"),
            (-F.sum("total_price")).cast(MONEY).alias("refunded"),
        )
    )


def hourly_sales_profile(wh: Warehouse) -> DataFrame:
    """Lines and revenue per weekday (1 = Monday) and hour of the day."""
    fact = wh.table("fact_sales")
    return fact.groupBy(
        (F.weekday("transactional_date") + 1).cast("int").alias("weekday"),
        F.hour("transactional_date").cast("int").alias("hour"),
    ).agg(_lines(), _money("total_price").alias("revenue"))


def approx_distinct_customers_by_month(wh: Warehouse) -> DataFrame:
    """Estimated distinct known customers per month, by HyperLogLog++ with a 1% relative standard error.

    The sketch keeps a fixed few kilobytes per month and merges across tasks,
    so a month with a hot customer or billions of rows costs no more memory.
    """
    fact = wh.table("fact_sales")
    return fact.groupBy(month_of().alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("customers")
    )


def customer_cohort_retention(wh: Warehouse) -> DataFrame:
    """Per month of first purchase and month since: how many customers buy again, and what they spend.

    A purchase has a known customer and a quantity above 0. Purchases are first
    reduced to one row per customer and month, so the search for each customer's
    first month sees at most one row per calendar month, however much they buy.
    """
    month = F.trunc("transactional_date", "month")
    monthly = (
        wh.table("fact_sales")
        .where(F.col("customer_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("customer_id", month.alias("month"))
        .agg(F.sum("total_price").alias("spent"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "first").cast("int")
    cohorts = (
        monthly.withColumn("first", first)
        .groupBy((F.year("first") * 100 + F.month("first")).alias("cohort_month"), later.alias("months_later"))
        .agg(F.count(F.lit(1)).alias("customers"), _money("spent").alias("revenue"))
    )
    # Every customer of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_later",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def bought_together(wh: Warehouse, percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``percent`` per cent of all customers bought, in both directions.

    A product that too few customers bought can't be in such a pair and is dropped
    first. At most 100 / ``percent`` times the products of an average customer are
    left, which bounds the pairs of even the busiest one.
    """
    fact = wh.table("fact_sales")
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("quantity") > 0)
    bought = fact.where(known).select("customer_id", "product_id").distinct()
    everyone = bought.agg(F.count_distinct("customer_id")).first()[0]
    enough = 100 * F.col("customers") >= percent * everyone
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")).where(enough)
    baskets = bought.join(buyers.select("product_id"), "product_id")
    other = baskets.select("customer_id", F.col("product_id").alias("also_bought"))
    pairs = (
        baskets.join(other, "customer_id")
        .where(F.col("product_id") < F.col("also_bought"))
        .groupBy("product_id", "also_bought")
        .agg(F.count(F.lit(1)).alias("customers"))
        .where(enough)
    )
    both = pairs.unionByName(
        pairs.select(F.col("also_bought").alias("product_id"), F.col("product_id").alias("also_bought"), "customers")
    )
    first = buyers.select("product_id", F.col("customers").alias("_first"))
    second = buyers.select(F.col("product_id").alias("also_bought"), F.col("customers").alias("_second"))
    return both.join(first, "product_id").join(second, "also_bought").select(
        "product_id",
        "also_bought",
        "customers",
        (F.col("customers") / F.col("_first")).alias("confidence"),
        (F.col("customers") * everyone / (F.col("_first") * F.col("_second"))).alias("lift"),
    )


# The reports of the sales dashboard, by the name of the table that stores each.
DASHBOARD = {
    report.__name__: report
    for report in (
        monthly_revenue,
        revenue_by_brand,
        payment_mix_by_month,
        category_profit,
        daily_revenue,
        top_products_by_revenue,
        top_customers_by_revenue,
        returns_by_product,
        hourly_sales_profile,
        approx_distinct_customers_by_month,
    )
}


def refresh_dashboard(wh: Warehouse) -> dict[str, int]:
    """Make every dashboard report from the stored tables and store it under its name; return the rows of each.

    A report replaces the one of an earlier refresh only once it is written whole.
    """
    rows = {}
    for name, report in DASHBOARD.items():
        seen = Observation(name)
        wh.store.replace(name, report(wh).observe(seen, F.count(F.lit(1)).alias("rows")))
        rows[name] = int(seen.get["rows"])
    return rows


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each dashboard report after one load and one refresh."""
    wh = loaded_star(spark, folder, "dashboard")
    return spark.createDataFrame(list(refresh_dashboard(wh).items()), "report string, rows bigint")


def monthly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`monthly_revenue` of a warehouse loaded from the source tables."""
    return monthly_revenue(loaded_star(spark, folder, "report"))


def revenue_by_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`revenue_by_brand` of a warehouse loaded from the source tables."""
    return revenue_by_brand(loaded_star(spark, folder, "report"))


def payment_mix_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`payment_mix_by_month` of a warehouse loaded from the source tables."""
    return payment_mix_by_month(loaded_star(spark, folder, "report"))


def category_profit_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`category_profit` of a warehouse loaded from the source tables."""
    return category_profit(loaded_star(spark, folder, "report"))


def daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`daily_revenue` of a warehouse loaded from the source tables."""
    return daily_revenue(loaded_star(spark, folder, "report"))


def top_products_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`top_products_by_revenue` of a warehouse loaded from the source tables."""
    return top_products_by_revenue(loaded_star(spark, folder, "report"))


def top_customers_by_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`top_customers_by_revenue` of a warehouse loaded from the source tables."""
    return top_customers_by_revenue(loaded_star(spark, folder, "report"))


def returns_by_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`returns_by_product` of a warehouse loaded from the source tables."""
    return returns_by_product(loaded_star(spark, folder, "report"))


def hourly_sales_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`hourly_sales_profile` of a warehouse loaded from the source tables."""
    return hourly_sales_profile(loaded_star(spark, folder, "report"))


def approx_distinct_customers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`approx_distinct_customers_by_month` of a warehouse loaded from the source tables."""
    return approx_distinct_customers_by_month(loaded_star(spark, folder, "report"))


def bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`bought_together` of a warehouse loaded from the source tables."""
    return bought_together(loaded_star(spark, folder, "report"))


def customer_cohort_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`customer_cohort_retention` of a warehouse loaded from the source tables."""
    return customer_cohort_retention(loaded_star(spark, folder, "report"))


# DuckDB statements of the same results, used by the tests.
_STAR = (
    "WITH " + FULL_LOAD_CTES + ", star AS (SELECT f.*, p.brand, p.category, p.subcategory, y.payment,"
    " y.loyalty_card FROM f_fact f LEFT JOIN f_dim_product p ON p.product_pk = f.product_fk"
    " LEFT JOIN f_dim_payment y ON y.payment_pk = f.payment_fk) "
)
MONTHLY_REVENUE_SQL = (
    _STAR + "SELECT CAST(transactional_date_fk // 100 AS INTEGER) AS month, count(*) AS lines,"
    " CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(total_cost) AS DECIMAL(38,2)) AS cost, CAST(sum(profit) AS DECIMAL(38,2)) AS profit"
    " FROM star GROUP BY 1"
)
REVENUE_BY_BRAND_SQL = (
    _STAR + "SELECT brand, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(profit) AS DECIMAL(38,2)) AS profit FROM star GROUP BY brand"
)
PAYMENT_MIX_BY_MONTH_SQL = (
    _STAR + "SELECT CAST(transactional_date_fk // 100 AS INTEGER) AS month, payment, loyalty_card,"
    " count(*) AS lines, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM star GROUP BY 1, 2, 3"
)
CATEGORY_PROFIT_SQL = (
    _STAR + "SELECT category, subcategory, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(total_cost) AS DECIMAL(38,2)) AS cost, CAST(sum(profit) AS DECIMAL(38,2)) AS profit"
    " FROM star GROUP BY category, subcategory"
)
DAILY_REVENUE_SQL = (
    _STAR + "SELECT transactional_date_fk, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,"
    " CAST(sum(profit) AS DECIMAL(38,2)) AS profit FROM star GROUP BY transactional_date_fk"
)
TOP_PRODUCTS_BY_REVENUE_SQL = (
    _STAR + ", g AS (SELECT CAST(transactional_date_fk // 10000 AS INTEGER) AS year, product_id,"
    " CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM star WHERE product_id IS NOT NULL"
    " GROUP BY 1, 2 HAVING sum(total_price) IS NOT NULL)"
    " SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY revenue DESC, product_id) AS INTEGER)"
    " AS rank, product_id, revenue FROM g QUALIFY rank <= 10"
)
TOP_CUSTOMERS_BY_REVENUE_SQL = (
    _STAR + ", g AS (SELECT customer_id, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue, count(*) AS lines"
    " FROM star WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(total_price) IS NOT NULL)"
    " SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,"
    " customer_id, revenue, lines FROM g QUALIFY rank <= 20"
)
RETURNS_BY_PRODUCT_SQL = (
    _STAR + "SELECT product_id, count(*) AS return_lines, CAST(-sum(quantity) AS BIGINT) AS units_returned,"
    " CAST(-sum(total_price) AS DECIMAL(38,2)) AS refunded FROM star WHERE quantity < 0 GROUP BY product_id"
)
HOURLY_SALES_PROFILE_SQL = (
    _STAR + "SELECT CAST(isodow(transactional_date) AS INTEGER) AS weekday,"
    " CAST(hour(transactional_date) AS INTEGER) AS hour, count(*) AS lines,"
    " CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue FROM star GROUP BY 1, 2"
)
CUSTOMER_COHORT_RETENTION_SQL = (
    _STAR + ", bought AS (SELECT customer_id, date_trunc('month', transactional_date) AS month, total_price FROM star"
    " WHERE customer_id IS NOT NULL AND quantity > 0),"
    " cohort AS (SELECT customer_id, min(month) AS first FROM bought GROUP BY customer_id),"
    " sizes AS (SELECT first, count(*) AS cohort_size FROM cohort GROUP BY first)"
    " SELECT CAST(year(first) * 100 + month(first) AS INTEGER) AS cohort_month,"
    " CAST(date_diff('month', first, month) AS INTEGER) AS months_later, any_value(cohort_size) AS cohort_size,"
    " count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(cohort_size) AS retention,"
    " CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue"
    " FROM bought JOIN cohort USING (customer_id) JOIN sizes USING (first) GROUP BY first, month"
)
BOUGHT_TOGETHER_SQL = (
    _STAR + ", b AS (SELECT DISTINCT customer_id, product_id FROM star WHERE customer_id IS NOT NULL"
    " AND product_id IS NOT NULL AND quantity > 0), n AS (SELECT count(DISTINCT customer_id) AS n FROM b),"
    " one AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),"
    " two AS (SELECT x.product_id, y.product_id AS also_bought, count(*) AS customers FROM b x"
    " JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2)"
    " SELECT two.product_id, also_bought, customers, customers / p.c AS confidence,"
    " customers * n.n / (CAST(p.c AS DOUBLE) * q.c) AS lift FROM two CROSS JOIN n JOIN one p ON p.product_id = two.product_id"
    " JOIN one q ON q.product_id = also_bought WHERE 100 * customers >= n.n"
)
