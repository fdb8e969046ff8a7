"""DuckDB SQL that restates the load's rules, for checking the Spark plans in tests.

Each query module keeps the SQL of its own results beside its code; the pieces
they share are here. They are templates for common table expressions: ``{p}``
prefixes the names they define, so one statement can hold two loads, and the
other fields name the relations they read. Templates are filled with
:func:`fill`, not ``str.format``, because the regular expressions hold braces.
Differences from Spark that the text allows for: DuckDB sorts NULLs last
unless told otherwise, its ``regexp_replace`` needs ``'g'`` to replace every
match, and ``DECIMAL(18,2)`` times an integer stays at 18 digits unless
widened first.
"""

def fill(template: str, **values: str) -> str:
    """Replace each ``{name}`` in ``template`` by its value; other braces stay."""
    for name, value in values.items():
        template = template.replace("{" + name + "}", value)
    return template


# The whitespace characters names are stripped of, as a regular-expression
# class: tab, LF, VT, FF, CR, U+001C-U+001F, space, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STRIPPED = r"regexp_replace({x}, '\A" + WS + r"+|" + WS + r"+\z', '', 'g')"
NO_TABS = "replace({x}, chr(9), '')"
BRAND = r"regexp_extract_all({x}, '\(([^)\n]*)\)', 1)[1]"
WITHOUT_GROUPS = r"regexp_replace({x}, '" + WS + r"*\([^)\n]*\)', '', 'g')"

# Base of a cleaned name: stripped, then tabs deleted.
CLEAN_BASE = fill(NO_TABS, x=fill(STRIPPED, x="product_name"))
CLEAN_NAME = fill(WITHOUT_GROUPS, x=CLEAN_BASE)
CLEAN_BRAND = fill(BRAND, x=CLEAN_BASE)

# The latest-row order: newest first with NULL newest, then every other source column.
RECENCY_ORDER = (
    "transactional_date DESC NULLS FIRST, product_id ASC NULLS FIRST, customer_id ASC NULLS FIRST, "
    "payment ASC NULLS FIRST, credit_card ASC NULLS FIRST, loyalty_card ASC NULLS FIRST, "
    "cost ASC NULLS FIRST, quantity ASC NULLS FIRST, price ASC NULLS FIRST"
)

SALES_COLUMNS = (
    "transaction_id, transactional_date, product_id, customer_id, payment, credit_card, "
    "loyalty_card, cost, quantity, price"
)

FACT_COLUMNS = (
    "transaction_id, transactional_date, transactional_date_fk, product_id, product_fk, payment_fk, "
    "customer_id, credit_card, cost, quantity, price, total_price, total_cost, profit"
)

# The stored mark written as text: seconds, plus six digits of fraction when not zero.
MARK_TEXT = (
    "CASE WHEN microsecond({x}) % 1000000 = 0 THEN strftime({x}, '%Y-%m-%d %H:%M:%S') "
    "ELSE strftime({x}, '%Y-%m-%d %H:%M:%S.%f') END"
)

# Products of {batch} that {dim} lacks, cleaned and keyed after its largest key: {p}dim_product.
DIM_PRODUCT_LOAD = (
    "{p}chosen AS (SELECT product_id, product_name, category, subcategory FROM ("
    " SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS FIRST,"
    " category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS rn FROM {batch}) WHERE rn = 1),\n"
    "{p}fresh AS (SELECT * FROM {p}chosen c WHERE NOT EXISTS"
    " (SELECT 1 FROM {dim} d WHERE d.product_id = c.product_id)),\n"
    "{p}added AS (SELECT CAST((SELECT coalesce(max(product_pk), 0) FROM {dim})"
    " + row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_pk, product_id, "
    + CLEAN_NAME
    + " AS product_name, category, subcategory, "
    + CLEAN_BRAND
    + " AS brand FROM {p}fresh),\n"
    "{p}dim_product AS (SELECT product_pk, product_id, product_name, category, subcategory, brand"
    " FROM {dim} UNION ALL SELECT * FROM {p}added)"
)

# Payment pairs of {batch} that {dim} lacks, NULL equal to NULL, keyed after its largest key: {p}dim_payment.
DIM_PAYMENT_LOAD = (
    "{p}pairs AS (SELECT DISTINCT coalesce(payment, 'cash') AS payment, loyalty_card FROM {batch}),\n"
    "{p}fresh_pairs AS (SELECT * FROM {p}pairs c WHERE NOT EXISTS (SELECT 1 FROM {dim} d"
    " WHERE d.payment IS NOT DISTINCT FROM c.payment AND d.loyalty_card IS NOT DISTINCT FROM c.loyalty_card)),\n"
    "{p}added_pairs AS (SELECT CAST((SELECT coalesce(max(payment_pk), 0) FROM {dim})"
    " + row_number() OVER (ORDER BY payment ASC NULLS FIRST, loyalty_card ASC NULLS FIRST) AS BIGINT)"
    " AS payment_pk, payment, loyalty_card FROM {p}fresh_pairs),\n"
    "{p}dim_payment AS (SELECT payment_pk, payment, loyalty_card FROM {dim}"
    " UNION ALL SELECT * FROM {p}added_pairs)"
)

# Latest row per transaction of {batch}: {p}latest.
LATEST = (
    "{p}latest AS (SELECT " + SALES_COLUMNS + " FROM (SELECT *, row_number() OVER"
    " (PARTITION BY transaction_id ORDER BY " + RECENCY_ORDER + ") AS rn FROM {batch}) WHERE rn = 1)"
)

# Fact rows of {p}latest keyed in {dim_product} and {dim_payment}: {p}fact.
FACT_FROM_LATEST = (
    "{p}fact AS (SELECT l.transaction_id, l.transactional_date,"
    " CAST(year(l.transactional_date) * 10000 + month(l.transactional_date) * 100"
    " + day(l.transactional_date) AS INTEGER) AS transactional_date_fk,"
    " l.product_id, k.product_fk, y.payment_pk AS payment_fk, l.customer_id, l.credit_card,"
    " l.cost, l.quantity, l.price,"
    " CAST(CAST(l.price AS DECIMAL(30,2)) * l.quantity AS DECIMAL(30,2)) AS total_price,"
    " CAST(CAST(l.cost AS DECIMAL(30,2)) * l.quantity AS DECIMAL(30,2)) AS total_cost,"
    " CAST(CAST(l.price AS DECIMAL(30,2)) * l.quantity - CAST(l.cost AS DECIMAL(30,2)) * l.quantity"
    " AS DECIMAL(30,2)) AS profit\n"
    " FROM {p}latest l"
    " LEFT JOIN (SELECT product_id, min(product_pk) AS product_fk FROM {dim_product} GROUP BY product_id) k"
    " ON k.product_id = l.product_id"
    " LEFT JOIN {dim_payment} y ON y.payment = coalesce(l.payment, 'cash') AND y.loyalty_card = l.loyalty_card)"
)


def load_ctes(p: str, sales: str, products: str, dim_product: str, dim_payment: str) -> str:
    """CTEs of one load: both dimensions extended from the batches, then ``{p}fact``."""
    return ",\n".join(
        [
            fill(DIM_PRODUCT_LOAD, p=p, batch=products, dim=dim_product),
            fill(DIM_PAYMENT_LOAD, p=p, batch=sales, dim=dim_payment),
            fill(LATEST, p=p, batch=sales),
            fill(FACT_FROM_LATEST, 
                p=p, dim_product=f"{p}dim_product", dim_payment=f"{p}dim_payment"
            ),
        ]
    )


# The fact of a full load: every dated sale, all products, the given dimensions extended.
FULL_LOAD_CTES = (
    "dated AS (SELECT * FROM retail_sales WHERE transactional_date IS NOT NULL),\n"
    + load_ctes("f_", "dated", "retail_products", "product_dim", "payment_dim")
)
