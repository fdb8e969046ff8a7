"""Reports on web sales that follow each transaction's winning row as it changes.

A row of the sales log can arrive late or correct an earlier one, so what a day or
month sold is never final. One report keeps a stored summary current from run to
run, the other explains how each month's revenue changed after it was first reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.measures import sales_measures
from starload.plans.retail import Warehouse, save_marks, stage
from starload.plans.web_sales import LOG_SPEC, load_log_batch, old_ranks_higher, stage_log_batch
from starload.sources.tables import SourceTables

MONEY = "decimal(38,2)"


def _per_day(rows: DataFrame, sign: int) -> DataFrame:
    """Fact rows per day and product, added (1) or taken away (-1)."""
    return rows.groupBy(F.to_date("transactional_date").alias("sale_date"), "product_id").agg(
        (sign * F.count(F.lit(1))).alias("sales"),
        (sign * F.sum("quantity")).alias("units"),
        (sign * F.coalesce(F.sum("total_price"), F.lit(0))).cast(MONEY).alias("revenue"),
        (sign * F.count("total_price")).alias("priced"),
    )


def fold_into_summary(summary: DataFrame, gone: DataFrame, come: DataFrame) -> DataFrame:
    """The summary after the fact rows ``gone`` gave way and the rows ``come`` came in.

    ``priced`` counts rows with a revenue, which tells a sum of nothing from zero.
    """
    parts = summary.select("sale_date", "product_id", "sales", "units", "revenue", "priced")
    parts = parts.unionByName(_per_day(gone, -1)).unionByName(_per_day(come, 1))
    totals = parts.groupBy("sale_date", "product_id").agg(
        *[F.sum(c).alias(c) for c in ("sales", "units", "priced")], F.sum("revenue").cast(MONEY).alias("revenue")
    )
    return totals.where(F.col("sales") > 0)


def run_summarised_load(wh: Warehouse, log: DataFrame) -> None:
    """Load the log rows above the mark into the web fact, and keep ``daily_web_sales`` current with it.

    Only the days and products of rows that come or go are added up; the fact is
    never summed again. The summary is written before the fact and carries the
    arrival number that it includes. A run that fails in between leaves a summary that
    is ahead, and the next run first brings the fact level with it.
    """
    upto = wh.table("daily_web_sales").agg(F.max("upto")).first()[0]
    mark = wh.mark(LOG_SPEC)
    if upto is not None and (mark is None or upto > int(mark)):
        stage(wh, log.where(F.col("log_id") <= upto), LOG_SPEC, "staging_sales_log")
        load_log_batch(wh, wh.table("staging_sales_log"))
        save_marks(wh, {LOG_SPEC.name: str(upto)})

    staged = stage(wh, log, LOG_SPEC, "staging_sales_log")
    if not staged.rows:
        return
    stage_log_batch(wh, wh.table("staging_sales_log"))
    new = wh.table("staging_web_fact").alias("new")
    old = wh.rivals(new, "fact_web_sales").alias("old")
    same = F.col("old.transaction_id") == F.col("new.transaction_id")
    come = new.join(old, same & old_ranks_higher(), "left_anti")
    gone = old.join(new, same & ~old_ranks_higher(), "left_semi")
    summary = fold_into_summary(wh.table("daily_web_sales"), gone, come)
    wh.store.replace("daily_web_sales", summary.withColumn("upto", F.lit(int(staged.new_mark)).cast("bigint")))
    wh.merge_into_fact(wh.table("staging_web_fact"), "fact_web_sales", stays=old_ranks_higher())
    save_marks(wh, {LOG_SPEC.name: staged.new_mark})


def daily_web_sales(wh: Warehouse) -> DataFrame:
    """The stored summary: sales, units and revenue per day and product; revenue is NULL if no row has one."""
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue")
    return wh.table("daily_web_sales").select("sale_date", "product_id", "sales", "units", revenue)


def maintain_daily_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """The summary after two runs over the sales log, the first over the lower half of the arrival numbers."""
    log = SourceTables(spark, folder).sales_log()
    wh = Warehouse.fresh(spark, "daily-web-sales")
    middle = log.agg(F.expr("(min(log_id) + max(log_id)) div 2")).first()[0]
    if middle is not None:
        run_summarised_load(wh, log.where(F.col("log_id") <= middle))
    run_summarised_load(wh, log)
    return daily_web_sales(wh)


def revenue_revisions(log: DataFrame) -> DataFrame:
    """What each month's revenue was known to be at the end of every month in which log rows arrived.

    Each transaction is reduced to its best row per month of arrival, and a running
    maximum gives the winner known then. Only a changed winner moves revenue, out of
    one month of sale and into another; adding up these moves gives the revenue known.
    """
    month = F.trunc("arrived_at", "month")
    date = F.col("transactional_date")
    value = F.struct(
        date.isNull().alias("undated"),
        date.alias("date"),
        "log_id",
        F.coalesce(sales_measures()["total_price"], F.lit(0)).cast(MONEY).alias("revenue"),
    )
    best = log.groupBy("transaction_id", month.alias("known")).agg(F.max(value).alias("row"))
    in_order = Window.partitionBy("transaction_id").orderBy("known")
    winners = best.withColumn("row", F.max("row").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    moves = winners.withColumn("before", F.lag("row").over(in_order)).where(~F.col("row").eqNullSafe(F.col("before")))

    def move(row: str, sign: int):
        return F.struct(
            F.trunc(f"{row}.date", "month").alias("sold"), F.lit(sign).alias("sales"), (sign * F.col(f"{row}.revenue")).alias("change")
        )

    both = F.when(F.col("before").isNull(), F.array(move("row", 1))).otherwise(F.array(move("row", 1), move("before", -1)))
    changes = moves.select("known", F.inline(both)).groupBy("known", "sold").agg(
        F.sum("sales").alias("sales"), F.sum("change").cast(MONEY).alias("change")
    )

    # One value per calendar month reaches the driver. Months without a change are filled in up to the last one.
    months = [r[0] for r in log.select(month.alias("m")).distinct().orderBy("m").collect()]
    later = F.explode(F.array(*[F.lit(m) for m in months]).cast("array<date>"))
    unchanged = changes.groupBy("sold").agg(F.min("known").alias("first")).select("sold", "first", later.alias("known"))
    nothing = [F.lit(0).cast("bigint").alias("sales"), F.lit(0).cast(MONEY).alias("change")]
    filled = changes.unionByName(unchanged.where("known >= first").select("known", "sold", *nothing))
    upto = Window.partitionBy("sold").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)

    def number(c: str):
        return (F.year(c) * 100 + F.month(c)).cast("int")

    return (
        filled.groupBy("known", "sold")
        .agg(F.sum("sales").alias("moved"), F.sum("change").cast(MONEY).alias("change"))
        .select(
            number("known").alias("known_month"),
            number("sold").alias("sales_month"),
            F.sum("moved").over(upto).alias("sales"),
            F.sum("change").over(upto).cast(MONEY).alias("revenue"),
            "change",
        )
    )


def revenue_revisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """How late and corrected web sales changed each month's revenue."""
    return revenue_revisions(SourceTables(spark, folder).sales_log())


# DuckDB statements of the same results, used by the tests.
_WINS = "PARTITION BY transaction_id ORDER BY transactional_date DESC NULLS FIRST, log_id DESC"
_REVENUE = "CAST(price AS DECIMAL(30,2)) * quantity"
MAINTAIN_DAILY_SALES_SQL = (
    "SELECT CAST(transactional_date AS DATE) AS sale_date, product_id, count(*) AS sales,"
    f" CAST(sum(quantity) AS BIGINT) AS units, CAST(sum({_REVENUE}) AS DECIMAL(38,2)) AS revenue"
    f" FROM (SELECT * FROM sales_log QUALIFY row_number() OVER ({_WINS}) = 1) GROUP BY 1, 2"
)
REVENUE_REVISIONS_SQL = (
    "WITH months AS (SELECT DISTINCT date_trunc('month', arrived_at) AS known FROM sales_log),"
    " won AS (SELECT known, s.* FROM months m JOIN sales_log s ON date_trunc('month', s.arrived_at) <= m.known"
    " QUALIFY row_number() OVER (PARTITION BY known, transaction_id"
    " ORDER BY transactional_date DESC NULLS FIRST, log_id DESC) = 1),"
    f" sums AS (SELECT known, date_trunc('month', transactional_date) AS sold, count(*) AS n, sum({_REVENUE}) AS r"
    " FROM won GROUP BY ALL), firsts AS (SELECT sold, min(known) AS first FROM sums GROUP BY sold),"
    " filled AS (SELECT m.known, f.sold, coalesce(n, 0) AS sales, CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS revenue"
    " FROM firsts f JOIN months m ON m.known >= f.first LEFT JOIN sums s ON s.known = m.known"
    " AND s.sold IS NOT DISTINCT FROM f.sold)"
    " SELECT CAST(year(known) * 100 + month(known) AS INTEGER) AS known_month,"
    " CAST(year(sold) * 100 + month(sold) AS INTEGER) AS sales_month, sales, revenue,"
    " revenue - coalesce(lag(revenue) OVER (PARTITION BY sold ORDER BY known), 0) AS change FROM filled"
)
