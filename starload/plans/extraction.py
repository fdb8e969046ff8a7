"""Incremental extraction jobs: marks, delta filters, staging and the audit of what loads.

The stored marks live in ``load_marks`` as text. They are fetched to the driver
as single values so that the delta predicate is a literal that Spark can push
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.marks import mark_floor, mark_text, typed_mark
from starload.operators.delta import LoadSpec, delta_filter, lookup_marks, max_delta, stored_mark
from starload.operators.upsert import upsert
from starload.plans.load_sql import fill, MARK_TEXT
from starload.plans.retail import PRODUCT_SPEC, SALES_SPEC, Warehouse, run_load, stage
from starload.sources.tables import SourceTables

# A fixed sales mark with a fraction of a second, used by the jobs that split
# the sales at a known point.
SPLIT_MARK = "2024-09-30 21:14:07.25"


def delta_filter_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales strictly later than a sub-second timestamp mark."""
    return delta_filter(SourceTables(spark, folder).sales(), SALES_SPEC, SPLIT_MARK)


def delta_filter_string_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose id is above the stored product mark in binary text order."""
    src = SourceTables(spark, folder)
    return delta_filter(src.products(), PRODUCT_SPEC, stored_mark(src.marks(), PRODUCT_SPEC.name, None))


def mark_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored marks of three configured tables, or their defaults."""
    wanted = [
        ("dim_product", "0"),
        ("sales", "1970-01-01 00:00:00"),
        ("returns", "1970-01-01 00:00:00"),
    ]
    return lookup_marks(SourceTables(spark, folder).marks(), wanted)


def mark_cast_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales and product marks as typed values and back to text, with floors when absent."""
    found = lookup_marks(
        SourceTables(spark, folder).marks(),
        [("sales", mark_floor("timestamp")), ("dim_product", mark_floor("text"))],
    )
    is_sales = F.col("table_name") == "sales"
    ts = F.when(is_sales, typed_mark("last_load_id", "timestamp"))
    text = F.when(~is_sales, typed_mark("last_load_id", "text"))
    return found.select(
        "table_name",
        ts.alias("typed_ts"),
        text.alias("typed_text"),
        F.when(is_sales, mark_text(ts, "timestamp")).otherwise(text).alias("round_trip"),
    )


def mark_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The load state after writing the sales and product marks of the whole sources."""
    src = SourceTables(spark, folder)
    sales_top = src.sales().agg(F.max("transactional_date").alias("top"))
    product_top = src.products().agg(F.max("product_id").alias("top"))
    new = sales_top.select(F.lit("sales").alias("table_name"), mark_text("top", "timestamp").alias("last_load_id"))
    new = new.unionByName(
        product_top.select(F.lit("dim_product").alias("table_name"), F.col("top").alias("last_load_id"))
    )
    return upsert(src.marks(), new, "table_name")


def _increments(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    marks = src.marks()
    products = delta_filter(src.products(), PRODUCT_SPEC, stored_mark(marks, PRODUCT_SPEC.name, None))
    sales = delta_filter(src.sales(), SALES_SPEC, stored_mark(marks, SALES_SPEC.name, None))
    return products, sales


def max_delta_job(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate next marks and batch sizes of both increments from the stored marks."""
    products, sales = _increments(SourceTables(spark, folder))
    return max_delta(sales, SALES_SPEC).unionByName(max_delta(products, PRODUCT_SPEC))


def _staged(spark: SparkSession, folder: str, spec: LoadSpec, name: str) -> DataFrame:
    src = SourceTables(spark, folder)
    wh = Warehouse.fresh(spark, f"stage-{spec.name}", marks=src.marks())
    source = src.products() if spec is PRODUCT_SPEC else src.sales()
    stage(wh, source, spec, name)
    return wh.table(name)


def stage_product_increment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The product staging table after extracting above the stored product mark."""
    return _staged(spark, folder, PRODUCT_SPEC, "staging_products")


def stage_sales_increment_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sales staging table after extracting above the stored sales mark."""
    return _staged(spark, folder, SALES_SPEC, "staging_sales")


def staging_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """A staging table holding September's sales up to the split mark, after appending the rest."""
    sales = SourceTables(spark, folder).sales()
    wh = Warehouse.fresh(spark, "staging-append")
    date = F.col("transactional_date")
    first = sales.where((date >= F.lit("2024-09-01 00:00:00").cast("timestamp_ntz")) & (date <= typed_mark(F.lit(SPLIT_MARK), "timestamp")))
    wh.store.replace("staging_sales", first)
    wh.store.append("staging_sales", delta_filter(sales, SALES_SPEC, SPLIT_MARK))
    return wh.table("staging_sales")


def preview_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first five staged products in id order, numbered, as a load log shows them.

    ``orderBy().limit(5)`` plans as a top-k: each task keeps its own five
    smallest rows and only those reach the final merge, so just five rows are
    numbered in the last window.
    """
    staged = stage_product_increment_job(spark, folder)
    order = [F.col(c).asc_nulls_first() for c in schemas.PRODUCT_COLUMNS]
    top = staged.orderBy(*order).limit(5)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "position", *schemas.PRODUCT_COLUMNS
    )


def sales_delta_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction id and outcome, how many source rows the incremental extract loads or skips."""
    src = SourceTables(spark, folder)
    mark = stored_mark(src.marks(), SALES_SPEC.name, None) or mark_floor("timestamp")
    bound = typed_mark(F.lit(mark), "timestamp")
    date = F.col("transactional_date")
    status = (
        F.when(date.isNull(), "null_date")
        .when(date == bound, "at_mark")
        .when(date < bound, "before_mark")
        .otherwise("loaded")
    )
    return (
        src.sales()
        .groupBy("transaction_id", status.alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )



def late_sales(fact: DataFrame, sales: DataFrame, mark: str) -> DataFrame:
    """Per day of sale, the source rows that belong in the fact but that no incremental run will load.

    A run takes only rows dated after its mark. A row that arrives later with a
    date at or before the mark is missed, unless the fact holds a row of its
    transaction that is as new. Counting the missed rows shows when a full refresh
    is due. The date predicate is a literal, so it reaches the scan.
    """
    date = F.col("transactional_date")
    below = sales.where(date <= typed_mark(F.lit(mark), "timestamp")).alias("s")
    held = (F.col("s.transaction_id") == F.col("f.transaction_id")) & (
        F.col("f.transactional_date") >= F.col("s.transactional_date")
    )
    return (
        below.join(fact.alias("f"), held, "left_anti")
        .groupBy(F.to_date(date).alias("sale_day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("transaction_id").alias("transactions"))
    )


def late_sales_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Web sales that loading by date of sale would miss after a run over the first half of the log."""
    src = SourceTables(spark, folder)
    log = src.sales_log()
    middle = log.agg(F.expr("(min(log_id) + max(log_id)) div 2")).first()[0]
    wh = Warehouse.fresh(spark, "late-sales")
    run_load(wh, src.products(), log.where(F.col("log_id") <= middle).select(*schemas.SALES_COLUMNS))
    return late_sales(wh.table("fact_sales"), log, wh.mark(SALES_SPEC) or mark_floor("timestamp"))


# Configurations checked by the validation job: the two the load uses, then
# three broken ones of the kinds a configuration error produces.
CANDIDATE_SPECS = [
    ("retail_products", PRODUCT_SPEC),
    ("retail_sales", SALES_SPEC),
    ("retail_sales", LoadSpec("sales_misspelt", "transaction_date", "timestamp", tuple(schemas.SALES_COLUMNS))),
    ("retail_sales", LoadSpec("sales_unextracted", "transactional_date", "timestamp", ("transaction_id", "price"))),
    ("retail_products", LoadSpec("products_wrong_kind", "product_id", "timestamp", tuple(schemas.PRODUCT_COLUMNS))),
]


def load_spec_validation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each load configuration checked against the columns that its source's files have.

    ``valid`` is false with the reasons in ``problems`` when the delta column or
    a column is missing, the delta column is not extracted or has the wrong
    type. For valid configurations ``never_loaded`` counts the source rows whose
    delta value is NULL, which no incremental run can pick up.
    """
    src = SourceTables(spark, folder)
    frames = {name: src.as_stored(name) for name in ("retail_products", "retail_sales")}
    out = None
    for source_name, spec in CANDIDATE_SPECS:
        source = frames[source_name]
        problems = spec.problems(source.schema)
        row = source.agg(
            F.lit(spec.name).alias("spec"),
            F.lit(source_name).alias("source"),
            F.lit(spec.delta_column).alias("delta_column"),
            F.lit(not problems).alias("valid"),
            F.lit("; ".join(problems) if problems else None).cast("string").alias("problems"),
            (F.sum(F.col(spec.delta_column).isNull().cast("long")) if not problems else F.lit(None))
            .cast("long")
            .alias("never_loaded"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def _stored(name: str, floor: str) -> str:
    return f"coalesce((SELECT last_load_id FROM load_marks WHERE table_name = '{name}'), '{floor}')"


DELTA_FILTER_TIMESTAMP_SQL = (
    f"SELECT * FROM retail_sales WHERE transactional_date > TIMESTAMP '{SPLIT_MARK}'"
)
DELTA_FILTER_STRING_SQL = (
    "SELECT * FROM retail_products WHERE product_id > " + _stored("dim_product", "")
)
MARK_LOOKUP_SQL = (
    "SELECT w.table_name, coalesce(m.last_load_id, w.d) AS last_load_id, m.table_name IS NOT NULL AS found"
    " FROM (VALUES ('dim_product', '0'), ('sales', '1970-01-01 00:00:00'), ('returns', '1970-01-01 00:00:00'))"
    " w(table_name, d) LEFT JOIN load_marks m ON m.table_name = w.table_name"
)
MARK_CAST_SQL = (
    "WITH t AS (SELECT CAST(" + _stored("sales", "1900-01-01 00:00:00") + " AS TIMESTAMP) AS ts)"
    " SELECT 'sales' AS table_name, ts AS typed_ts, CAST(NULL AS VARCHAR) AS typed_text, "
    + fill(MARK_TEXT, x="ts")
    + " AS round_trip FROM t UNION ALL SELECT 'dim_product', CAST(NULL AS TIMESTAMP), "
    + _stored("dim_product", "")
    + ", "
    + _stored("dim_product", "")
)
MARK_UPSERT_SQL = (
    "WITH new AS (SELECT 'sales' AS table_name, "
    + fill(MARK_TEXT, x="max(transactional_date)")
    + " AS last_load_id FROM retail_sales UNION ALL SELECT 'dim_product', max(product_id) FROM retail_products)"
    " SELECT * FROM load_marks WHERE table_name NOT IN (SELECT table_name FROM new) UNION ALL SELECT * FROM new"
)
STAGE_SALES_INCREMENT_SQL = (
    "SELECT * FROM retail_sales WHERE transactional_date > CAST("
    + _stored("sales", "1900-01-01 00:00:00")
    + " AS TIMESTAMP)"
)
STAGE_PRODUCT_INCREMENT_SQL = DELTA_FILTER_STRING_SQL
MAX_DELTA_SQL = (
    "SELECT 'sales' AS table_name, "
    + fill(MARK_TEXT, x="max(transactional_date)")
    + " AS max_value, count(*) AS rows FROM ("
    + STAGE_SALES_INCREMENT_SQL
    + ") UNION ALL SELECT 'dim_product', max(product_id), count(*) FROM ("
    + STAGE_PRODUCT_INCREMENT_SQL
    + ")"
)
STAGING_APPEND_SQL = (
    "SELECT * FROM retail_sales WHERE transactional_date >= TIMESTAMP '2024-09-01 00:00:00'"
    f" AND transactional_date <= TIMESTAMP '{SPLIT_MARK}'"
    f" UNION ALL SELECT * FROM retail_sales WHERE transactional_date > TIMESTAMP '{SPLIT_MARK}'"
)
PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY product_id, product_name NULLS FIRST, category NULLS FIRST,"
    " subcategory NULLS FIRST) AS INTEGER) AS position, * FROM (" + STAGE_PRODUCT_INCREMENT_SQL + ")"
    " QUALIFY position <= 5"
)
SALES_DELTA_AUDIT_SQL = (
    "WITH m AS (SELECT CAST(" + _stored("sales", "1900-01-01 00:00:00") + " AS TIMESTAMP) AS mark)"
    " SELECT transaction_id, CASE WHEN transactional_date IS NULL THEN 'null_date'"
    " WHEN transactional_date = mark THEN 'at_mark' WHEN transactional_date < mark THEN 'before_mark'"
    " ELSE 'loaded' END AS status, count(*) AS rows FROM retail_sales, m GROUP BY ALL"
)
LATE_SALES_REPORT_SQL = (
    "WITH early AS (SELECT transaction_id, transactional_date FROM sales_log"
    " WHERE log_id <= (SELECT (min(log_id) + max(log_id)) // 2 FROM sales_log)),"
    " held AS (SELECT transaction_id, max(transactional_date) AS newest FROM early GROUP BY transaction_id)"
    " SELECT CAST(transactional_date AS DATE) AS sale_day, count(*) AS rows,"
    " count(DISTINCT transaction_id) AS transactions FROM sales_log s"
    " WHERE transactional_date <= (SELECT max(newest) FROM held) AND NOT EXISTS"
    " (SELECT 1 FROM held h WHERE h.transaction_id = s.transaction_id AND h.newest >= s.transactional_date)"
    " GROUP BY ALL"
)
