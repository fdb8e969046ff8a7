"""The retail star-schema load: staging, both dimensions, the sales fact and the marks.

One run of :func:`run_load` does, in this order:

1. **staging** - for products and sales, read the stored mark, extract the
   source rows strictly above it and overwrite the staging table with them.
   The row count and the batch maximum (the next mark) are observed on the
   staging write itself, so the source is scanned once.
2. **dimensions** - append products not yet in ``dim_product`` and payment
   pairs not yet in ``dim_payment``, each with new surrogate keys.
3. **fact** - keep the latest staged row per transaction, look up both keys in
   the dimensions as just written, derive the date key and measures, write the
   batch to ``staging_fact`` and upsert it into ``fact_sales``.
4. **marks** - save each table's new mark, only after the core writes.

A run that stops before step 4 leaves the marks where they were, so the next
run stages the same batch again; the dimension anti-joins and the keyed fact
upsert absorb the replay, and the result equals one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starload import schemas
from starload.functions.marks import mark_text_value
from starload.functions.measures import date_key, sales_measures
from starload.functions.text import clean_product_name
from starload.operators.dedup import first_per_key, latest_per_key, recency_order
from starload.operators.delta import LoadSpec, extract_increment, stored_mark
from starload.operators.keys import assign_surrogate_keys, current_max_key
from starload.operators.lookups import lookup_payment_key, lookup_product_key, new_members, payment_pairs
from starload.operators.upsert import upsert
from starload.session import ensure_checkpoint_dir, new_run_dir
from starload.sources.store import TableStore

# Load specs of the two sources: the name of the mark, the delta column and its
# kind, and the columns copied to staging.
PRODUCT_SPEC = LoadSpec("dim_product", "product_id", "text", tuple(schemas.PRODUCT_COLUMNS))
SALES_SPEC = LoadSpec("sales", "transactional_date", "timestamp", tuple(schemas.SALES_COLUMNS))

TABLE_SCHEMAS = {
    "staging_products": schemas.PRODUCTS,
    "staging_sales": schemas.SALES,
    "staging_fact": schemas.FACT_SALES,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_payment": schemas.DIM_PAYMENT,
    "fact_sales": schemas.FACT_SALES,
    "dim_date": schemas.DIM_DATE,
    "mark_history": schemas.MARK_HISTORY,
    "daily_web_sales": schemas.DAILY_WEB_SALES,
    "staging_web_fact": schemas.FACT_WEB_SALES,
    "fact_web_sales": schemas.FACT_WEB_SALES,
    "latest_sales": schemas.SALES,
    "stream_batch": schemas.KEYED_SALES,
    "stream_winners": schemas.KEYED_SALES,
}

# Tables with one row per transaction, kept in buckets of transaction ids.
FACTS = ("fact_sales", "fact_web_sales", "latest_sales")

STEPS = ("staging", "dimensions", "fact", "marks")


# ---------------------------------------------------------------- transforms


def choose_product_rows(products: DataFrame) -> DataFrame:
    """One source row per product_id: the smallest (name, category, subcategory), NULLs first.

    The source does not say which of two rows of an id is newer, so the choice
    is a fixed rule that does not depend on file order or partitioning.
    """
    return first_per_key(
        products.select(*schemas.PRODUCT_COLUMNS),
        "product_id",
        [F.col(c).asc_nulls_first() for c in ("product_name", "category", "subcategory")],
    )


def clean_products(products: DataFrame, *more: str) -> DataFrame:
    """Products as the dimension stores them: cleaned name and the brand split out, then ``more`` columns."""
    name, brand = clean_product_name("product_name")
    return products.select(
        "product_id", name.alias("product_name"), "category", "subcategory", brand.alias("brand"), *more
    )


def new_product_rows(batch: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Dimension rows for the batch's product ids that ``dim_product`` lacks, with new keys.

    Keys continue after the dimension's largest key in binary text order of
    product_id. Known products are never updated.
    """
    chosen = choose_product_rows(batch)
    fresh = chosen.join(dim_product.select("product_id"), "product_id", "left_anti")
    keyed = assign_surrogate_keys(
        clean_products(fresh), ["product_id"], "product_pk", current_max_key(dim_product, "product_pk")
    )
    return keyed.select(*schemas.DIM_PRODUCT.fieldNames())


def new_payment_rows(sales: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Payment pairs of ``sales`` that ``dim_payment`` lacks (NULL equal to NULL), with new keys."""
    fresh = new_members(payment_pairs(sales), dim_payment, ["payment", "loyalty_card"])
    keyed = assign_surrogate_keys(
        fresh, ["payment", "loyalty_card"], "payment_pk", current_max_key(dim_payment, "payment_pk")
    )
    return keyed.select(*schemas.DIM_PAYMENT.fieldNames())


def latest_sales(sales: DataFrame) -> DataFrame:
    """The newest row per transaction_id; a NULL date counts as newest, ties go to the smaller row."""
    return latest_per_key(sales.select(*schemas.SALES_COLUMNS), "transaction_id", "transactional_date")


def project_fact(keyed_sales: DataFrame, *more: str) -> DataFrame:
    """The fourteen fact columns from key-resolved sales, then ``more``; payment and loyalty are dropped."""
    measures = sales_measures()
    return keyed_sales.select(
        "transaction_id",
        "transactional_date",
        date_key("transactional_date").alias("transactional_date_fk"),
        "product_id",
        "product_fk",
        "payment_fk",
        "customer_id",
        "credit_card",
        "cost",
        "quantity",
        "price",
        measures["total_price"].alias("total_price"),
        measures["total_cost"].alias("total_cost"),
        measures["profit"].alias("profit"),
        *more,
    )


def dealt_with_product_key(sales: DataFrame, dim_product: DataFrame, part: Column) -> DataFrame:
    """Sales with their product key and their part in ``_part``, each part in one task.

    The keys of a part's products join its sales as rows of their own. Ordered by
    product they come before the sales that take them over. The order starts with a
    hash of the product, since Spark sorts fastest by numbers that differ.
    """
    sales = sales.withColumn("_part", part)
    sold = sales.select("_part", "product_id").where(F.col("product_id").isNotNull()).distinct()
    keys = lookup_product_key(sold, dim_product).where(F.col("product_fk").isNotNull())
    lined_up = sales.withColumn("_sale", F.lit(True)).unionByName(keys, allowMissingColumns=True).repartition("_part")
    key_first = (
        Window.partitionBy(F.xxhash64("product_id"), "product_id", "_part")
        .orderBy(F.col("product_fk").desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lined_up.withColumn("product_fk", F.first("product_fk").over(key_first)).where("_sale").drop("_sale")


def latest_with_product_key(sales: DataFrame, dim_product: DataFrame, part: Column) -> DataFrame:
    """The newest row per transaction with its product key, each part of the sales in one task."""
    keyed = dealt_with_product_key(sales.select(*schemas.SALES_COLUMNS), dim_product, part)
    order = recency_order(schemas.SALES_COLUMNS, "transaction_id", "transactional_date")
    return first_per_key(keyed, ["transaction_id", "_part"], order).drop("_part")


def fact_rows(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_payment: DataFrame,
    null_safe_payment: bool = False,
    part: Column | None = None,
) -> DataFrame:
    """Fact rows of a sales batch: latest row per transaction, both keys, date key and measures.

    Deduplicating first shrinks the rows before the lookups; it gives the same
    result as deduplicating after them because each lookup yields one key per row.

    ``part`` is a function of the transaction id. If it is given, whole rows are
    shuffled once, by part, and stay there: only the different products of each part
    travel to the product dimension and back.
    """
    if part is None:
        with_product = lookup_product_key(latest_sales(sales), dim_product)
    else:
        with_product = latest_with_product_key(sales, dim_product, part)
    with_payment = lookup_payment_key(with_product, dim_payment, null_safe=null_safe_payment)
    return project_fact(with_payment)


# ------------------------------------------------------------------- the run


@dataclass
class StageResult:
    """What staging one source did: rows staged, the mark it started from and the next one."""

    table_name: str
    rows: int
    old_mark: str | None
    new_mark: str | None


@dataclass
class LoadReport:
    """Row counts and marks of one run; ``steps`` lists the steps that completed."""

    counts: dict[str, int] = field(default_factory=dict)
    marks: dict[str, str | None] = field(default_factory=dict)
    steps: list[str] = field(default_factory=list)


# Transaction ids per fact bucket. Ids grow with time, so an incremental load
# touches only the newest buckets and the few older ones its corrections fall
# in. A bucket holds at most this many rows, since ids are unique in the fact.
FACT_BUCKET_WIDTH = 1 << 20
# Buckets that a merge lists to read only those. A batch that touches more of them reads the whole fact.
MAX_LISTED_BUCKETS = 10_000
# Rows from which a transaction id is reduced to its latest row before its batch is dealt to tasks.
HOT_ID_ROWS = 100_000


class Warehouse:
    """The warehouse's tables in one :class:`TableStore` folder.

    A table that was never written reads as empty with its declared schema and
    is created by its first write; tables without one read as they were written.
    Marks are only ever added to ``mark_history``, and ``load_marks`` is the newest
    one of each table. A fact is a bucketed table: bucket ``b`` holds the transaction ids ``b * width`` to ``(b + 1) * width - 1``, and an
    upsert rewrites only the buckets of the batch's ids.
    """

    def __init__(self, spark: SparkSession, root: str, fact_bucket_width: int = FACT_BUCKET_WIDTH):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.fact_bucket_width = fact_bucket_width
        ensure_checkpoint_dir(spark)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        dim_product: DataFrame | None = None,
        dim_payment: DataFrame | None = None,
        marks: DataFrame | None = None,
        fact_bucket_width: int = FACT_BUCKET_WIDTH,
    ) -> "Warehouse":
        """A warehouse seeded with dimensions and marks from earlier runs; missing tables start empty."""
        wh = cls(spark, root, fact_bucket_width)
        for name, df in {"dim_product": dim_product, "dim_payment": dim_payment}.items():
            if df is not None:
                wh.store.replace(name, df.select(*TABLE_SCHEMAS[name].fieldNames()))
        if marks is not None:
            # What earlier runs left counts as run 0.
            wh.store.append("mark_history", _history_rows(marks, 0, 0))
        return wh

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, **seeds: DataFrame | None) -> "Warehouse":
        """A new warehouse in its own folder under the session's shared folder."""
        return cls.create(spark, new_run_dir(spark, purpose), **seeds)

    def table(self, name: str) -> DataFrame:
        if name == "load_marks":
            return marks_after(self.table("mark_history"))
        if name in FACTS:
            return self.store.read_buckets(name, TABLE_SCHEMAS[name])
        return self.store.read(name, TABLE_SCHEMAS.get(name))

    def fact_bucket(self, key: str = "transaction_id"):
        """The fact bucket of a transaction id column, by integer division."""
        return F.expr(f"{key} div {int(self.fact_bucket_width)}")

    def fact_part(self, buckets: int) -> Column:
        """What deals transaction ids to tasks: their bucket, or a share of it if a batch touches few buckets."""
        shares = max(1, 2 * self.spark.sparkContext.defaultParallelism // max(1, buckets))
        return self.fact_bucket() * shares + F.pmod(F.xxhash64("transaction_id"), F.lit(shares))

    def rivals(self, batch: DataFrame, fact: str = "fact_sales", live: dict[int, str] | None = None) -> DataFrame:
        """The stored fact rows in the buckets of the batch's ids: all that share an id with it, and others.

        The buckets are listed from the batch alone: a known id lives in the
        bucket its value names, so no scan of the fact is needed to find it. The list
        picks which bucket folders are read, and has a fixed largest length. ``live``
        are the fact's bucket folders at an earlier moment, by default those of now.
        """
        listed = batch.select(self.fact_bucket().alias("b")).distinct().limit(MAX_LISTED_BUCKETS + 1).collect()
        some = {r[0] for r in listed} if len(listed) <= MAX_LISTED_BUCKETS else None
        return self.store.read_buckets(fact, TABLE_SCHEMAS[fact], some, live)

    def merge_into_fact(
        self, batch: DataFrame, fact: str = "fact_sales", stays: Column | None = None, dealt: bool = False
    ) -> None:
        """Upsert ``batch`` (one row per transaction_id) into a fact, rewriting only its buckets.

        Where ``stays`` holds for a stored row ``old`` and the incoming row ``new``
        of its transaction, the stored row is kept; by default it never is.

        The merged buckets are written as one new generation. ``dealt`` tells that the
        batch was stored by :meth:`fact_part`: each of its files then holds few buckets,
        and an empty fact takes them over without another shuffle.
        """
        buckets = F.count_distinct(self.fact_bucket()).alias("buckets")
        known = batch.agg(F.count("*").alias("rows"), F.count("transaction_id").alias("ids"), buckets).first()
        if not known.rows:
            return
        if known.ids < known.rows:
            raise ValueError("a sale has no transaction_id; nothing was loaded into the fact")
        current = self.rivals(batch, fact)
        if stays is not None:
            same = F.col("old.transaction_id") == F.col("new.transaction_id")
            batch = batch.alias("new").join(current.alias("old"), same & stays, "left_anti")
        stay = dealt and not self.store.live_buckets(fact)
        merged = upsert(current, batch, "transaction_id", None if stay else self.fact_part(known.buckets))
        self.store.write_buckets(fact, merged.withColumn("bucket", self.fact_bucket()))

    def mark(self, spec: LoadSpec) -> str | None:
        return stored_mark(self.table("load_marks"), spec.name, spec.first_mark)


def stage(
    wh: Warehouse,
    source: DataFrame,
    spec: LoadSpec,
    staging_name: str,
    full_refresh: bool = False,
) -> StageResult:
    """Overwrite a staging table with the source rows above the stored mark.

    ``full_refresh`` ignores the stored mark and extracts everything above the
    floor. The next mark is the batch maximum observed during the write; an
    empty batch keeps the old mark.
    """
    old = None if full_refresh else wh.mark(spec)
    batch = extract_increment(source, spec, old)
    seen = Observation(f"stage_{staging_name}")
    observed = batch.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(spec.delta_column).alias("top"))
    wh.store.replace(staging_name, observed)
    got = seen.get
    rows = int(got["rows"])
    new = mark_text_value(got["top"]) if rows else old
    return StageResult(spec.name, rows, old, new)


def _append_counted(wh: Warehouse, name: str, rows: DataFrame) -> int:
    """Append ``rows`` to a table and return how many there were; nothing is written for none.

    The new dimension rows come from saved (checkpointed) members, so the
    emptiness test reads saved rows rather than recomputing the joins.
    """
    if rows.isEmpty():
        return 0
    seen = Observation(f"append_{name}")
    wh.store.append(name, rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def extend_product_dimension(wh: Warehouse, products: DataFrame) -> int:
    """Append the products of ``products`` that ``dim_product`` lacks; return how many."""
    return _append_counted(wh, "dim_product", new_product_rows(products, wh.table("dim_product")))


def extend_payment_dimension(wh: Warehouse, sales: DataFrame) -> int:
    """Append the payment pairs of ``sales`` that ``dim_payment`` lacks; return how many."""
    return _append_counted(wh, "dim_payment", new_payment_rows(sales, wh.table("dim_payment")))


def without_hot_ids(wh: Warehouse, sales: DataFrame) -> tuple[DataFrame, int]:
    """The sales with ids of very many rows reduced to their latest row, and how many fact buckets they touch.

    Such an id would fill one task. Its rows are reduced before they are shuffled.
    """
    buckets = F.count_distinct(wh.fact_bucket()).alias("buckets")
    seen = sales.agg(buckets, F.expr("approx_top_k(transaction_id, 100)").alias("top")).first()
    hot = [t["item"] for t in seen.top or [] if t["item"] is not None and t["count"] > HOT_ID_ROWS]
    if hot:
        is_hot = F.coalesce(F.col("transaction_id").isin(hot), F.lit(False))
        sales = sales.select(*schemas.SALES_COLUMNS)
        sales = sales.where(~is_hot).unionByName(latest_sales(sales.where(is_hot)))
    return sales, seen.buckets


def load_fact(
    wh: Warehouse, sales: DataFrame, card: Column | None = None, dim_product: DataFrame | None = None
) -> int:
    """Upsert the fact rows of a sales batch into ``fact_sales``; return how many were written.

    ``card`` is stored in place of ``credit_card``, after it served to choose the
    latest row; no table then holds the number itself. ``dim_product`` is looked up in
    place of the stored dimension.

    The dimensions are read back from storage, so the lookups see the keys
    that were written rather than a recomputation of them.
    """
    sales, buckets = without_hot_ids(wh, sales)
    products = wh.table("dim_product") if dim_product is None else dim_product
    batch = fact_rows(sales, products, wh.table("dim_payment"), part=wh.fact_part(buckets))
    if card is not None:
        batch = batch.withColumn("credit_card", card)
    return upsert_fact_rows(wh, batch)


def upsert_fact_rows(wh: Warehouse, batch: DataFrame) -> int:
    """Upsert fact rows that :meth:`Warehouse.fact_part` dealt to tasks; return how many there were.

    The batch is written to ``staging_fact`` first and the merge reads it from there,
    so the merge and any rerun see the same rows.
    """
    seen = Observation("staging_fact")
    wh.store.replace("staging_fact", batch.observe(seen, F.count(F.lit(1)).alias("rows")))
    wh.merge_into_fact(wh.table("staging_fact"), dealt=True)
    return int(seen.get["rows"])


def marks_after(history: DataFrame, run: int | None = None) -> DataFrame:
    """The marks in force after a run, by default the last one: ``table_name, last_load_id``."""
    upto = history if run is None else history.where(F.col("run") <= run)
    newest = upto.groupBy("table_name").agg(F.max_by("last_load_id", "run").alias("last_load_id"))
    return newest.where(F.col("last_load_id").isNotNull())


def _history_rows(marks: DataFrame, run: int, not_before: int) -> DataFrame:
    """Marks as saved by ``run`` now, or at ``not_before`` (microseconds) if the clock was set back since."""
    now = F.greatest(F.unix_micros(F.current_timestamp()), F.lit(not_before).cast("bigint"))
    return marks.coalesce(1).select(
        "table_name", F.lit(run).cast("int").alias("run"), "last_load_id", F.timestamp_micros(now).alias("saved_at")
    )


def save_marks(wh: Warehouse, new_marks: dict[str, str | None], run: int | None = None) -> None:
    """Add the given marks to the history, which puts them in force; other tables' marks stay.

    ``run`` numbers the run that saves them, by default one more than the last
    run that saved any. A mark of None takes a table's mark away.
    """
    if not new_marks:
        return
    last = wh.table("mark_history").agg(F.max("run").alias("run"), F.max(F.unix_micros("saved_at")).alias("time")).first()
    if run is None:
        run = (last.run or 0) + 1
    elif last.run is not None and run <= last.run:
        raise ValueError(f"run {run} can't save marks after run {last.run} did")
    rows = wh.spark.createDataFrame(sorted(new_marks.items()), schemas.LOAD_MARKS)
    wh.store.append("mark_history", _history_rows(rows, run, last.time or 0))


def restore_marks(wh: Warehouse, run: int) -> None:
    """Put the marks back in force that were so after ``run``, as a new entry of the history.

    The next load extracts again what was loaded since; the keyed merge into the
    fact absorbs the rows it already holds.
    """
    history = wh.table("mark_history")
    # One mark per configured table reaches the driver.
    then, now = (dict(marks_after(history, r).collect()) for r in (run, None))
    save_marks(wh, {name: then.get(name) for name in then.keys() | now.keys() if then.get(name) != now.get(name)})


def run_load(
    wh: Warehouse,
    products: DataFrame,
    sales: DataFrame,
    full_refresh: bool = False,
    stop_after: str | None = None,
) -> LoadReport:
    """One load of the warehouse from the two sources; see the module docstring.

    ``stop_after`` names a step in :data:`STEPS` after which the run ends, for
    running the load in parts (for example staging now, the core load later).
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    report = LoadReport()

    staged = [
        stage(wh, products, PRODUCT_SPEC, "staging_products", full_refresh),
        stage(wh, sales, SALES_SPEC, "staging_sales", full_refresh),
    ]
    report.counts["products_staged"] = staged[0].rows
    report.counts["sales_staged"] = staged[1].rows
    report.steps.append("staging")
    if stop_after == "staging":
        return report

    staged_sales = wh.table("staging_sales")
    staged_products = wh.table("staging_products")
    report.counts["products_added"] = extend_product_dimension(wh, staged_products) if staged[0].rows else 0
    report.counts["payment_pairs_added"] = extend_payment_dimension(wh, staged_sales)
    report.steps.append("dimensions")
    if stop_after == "dimensions":
        return report

    report.counts["fact_rows_written"] = load_fact(wh, staged_sales)
    report.steps.append("fact")
    if stop_after == "fact":
        return report

    moved = {s.table_name: s.new_mark for s in staged if s.new_mark is not None and s.new_mark != s.old_mark}
    save_marks(wh, moved)
    report.marks = {s.table_name: s.new_mark for s in staged}
    report.steps.append("marks")
    return report


def load_row_counts_frame(spark: SparkSession, report: LoadReport) -> DataFrame:
    """A run's counts as ``metric, value`` rows; a metric the run did not reach is 0."""
    metrics = ["products_staged", "sales_staged", "products_added", "payment_pairs_added", "fact_rows_written"]
    return spark.createDataFrame(
        [(m, int(report.counts.get(m, 0))) for m in metrics], "metric string, value bigint"
    )
