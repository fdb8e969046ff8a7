"""Declared schemas of the retail source tables, the load state and the star schema.

Sources are always read with these schemas, never inferred, so a file with a
drifting type fails loudly instead of loading silently.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transactional_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("payment", T.StringType()),
        T.StructField("credit_card", T.StringType()),
        T.StructField("loyalty_card", T.StringType()),
        T.StructField("cost", T.DecimalType(18, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]
)

# Sales with the key of their product.
KEYED_SALES = T.StructType([*SALES.fields, T.StructField("product_fk", T.LongType())])

SALES_LOG = T.StructType(
    [T.StructField("log_id", T.LongType()), T.StructField("arrived_at", T.TimestampNTZType()), *SALES.fields]
)

PRODUCT_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("changed_on", T.DateType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

LOAD_MARKS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_load_id", T.StringType()),
    ]
)

MARK_HISTORY = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("last_load_id", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("weekday", T.IntegerType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_pk", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
    ]
)

DIM_PAYMENT = T.StructType(
    [
        T.StructField("payment_pk", T.LongType()),
        T.StructField("payment", T.StringType()),
        T.StructField("loyalty_card", T.StringType()),
    ]
)

MEASURE_TYPE = T.DecimalType(30, 2)

FACT_SALES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transactional_date", T.TimestampNTZType()),
        T.StructField("transactional_date_fk", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_fk", T.LongType()),
        T.StructField("payment_fk", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("credit_card", T.StringType()),
        T.StructField("cost", T.DecimalType(18, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("total_price", MEASURE_TYPE),
        T.StructField("total_cost", MEASURE_TYPE),
        T.StructField("profit", MEASURE_TYPE),
    ]
)

# Web sales compete by date and arrival number, so their fact keeps the number.
FACT_WEB_SALES = T.StructType([*FACT_SALES.fields, T.StructField("log_id", T.LongType())])

# Sales per day and product, with the arrival number that they include.
DAILY_WEB_SALES = T.StructType(
    [
        T.StructField("sale_date", T.DateType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 2)),
        T.StructField("priced", T.LongType()),
        T.StructField("upto", T.LongType()),
    ]
)

FACT_COLUMNS = FACT_SALES.fieldNames()
SALES_COLUMNS = SALES.fieldNames()
PRODUCT_COLUMNS = PRODUCTS.fieldNames()
