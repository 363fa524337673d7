"""Declared schemas of the source tables and of the warehouse tables.

Sources are read with these schemas instead of inferring them, so a file
with a drifted type fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)
TOTAL_MONEY = T.DecimalType(20, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


PRODUCTS = _schema(
    ("product_id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("category", T.StringType(), True),
    ("price", MONEY, False),
    ("unit_cost", MONEY, True),
    ("is_active", T.BooleanType(), True),
)

CUSTOMERS = _schema(
    ("customer_id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("email", T.StringType(), True),
    ("city", T.StringType(), True),
    ("signup_date", T.DateType(), True),
    ("category", T.StringType(), True),
)

ORDER_LINES = _schema(
    ("order_id", T.LongType(), False),
    ("customer_id", T.LongType(), True),
    ("product_id", T.LongType(), True),
    ("quantity", T.IntegerType(), True),
    ("order_date", T.DateType(), True),
    ("status", T.StringType(), True),
    ("discount_pct", PERCENT, True),
    ("ingested_at", T.TimestampType(), False),
)

DIM_PRODUCT = _schema(
    ("product_key", T.LongType(), False),
    ("product_id", T.LongType(), False),
    ("name", T.StringType(), True),
    ("category", T.StringType(), True),
    ("price", MONEY, True),
    ("unit_cost", MONEY, True),
    ("is_active", T.BooleanType(), True),
    ("is_featured", T.BooleanType(), True),
    ("added_on", T.DateType(), True),
    ("price_tier", T.StringType(), True),
    ("margin_rate", PERCENT, True),
    ("unit_margin", MONEY, True),
)

DIM_CUSTOMER = _schema(
    ("customer_key", T.LongType(), False),
    ("customer_id", T.LongType(), True),
    ("name", T.StringType(), True),
    ("email", T.StringType(), True),
    ("city", T.StringType(), True),
    ("signup_date", T.DateType(), True),
    ("category", T.StringType(), True),
    ("tenure_months", T.IntegerType(), True),
    ("tenure_segment", T.StringType(), True),
    ("has_email", T.BooleanType(), True),
    ("sales_region", T.StringType(), True),
)

DIM_DATE = _schema(
    ("date_key", T.IntegerType(), False),
    ("full_date", T.DateType(), True),
    ("year", T.IntegerType(), True),
    ("quarter", T.IntegerType(), True),
    ("month", T.IntegerType(), True),
    ("month_name", T.StringType(), True),
    ("day_of_month", T.IntegerType(), True),
    ("iso_weekday", T.IntegerType(), True),
    ("day_name", T.StringType(), True),
    ("is_holiday", T.BooleanType(), True),
    ("is_weekend", T.BooleanType(), True),
    ("iso_week", T.IntegerType(), True),
)

DIM_STATUS = _schema(
    ("status_key", T.IntegerType(), False),
    ("status_code", T.StringType(), True),
    ("status_label", T.StringType(), True),
)

FACT_ORDERS = _schema(
    ("fact_key", T.LongType(), False),
    ("order_id", T.LongType(), False),
    ("date_key", T.IntegerType(), True),
    ("customer_key", T.LongType(), True),
    ("product_key", T.LongType(), True),
    ("status_key", T.IntegerType(), True),
    ("quantity", T.IntegerType(), True),
    ("unit_price", MONEY, True),
    ("discount_pct", PERCENT, True),
    ("net_amount", MONEY, True),
    ("margin", MONEY, True),
)

RFM_FEATURES = _schema(
    ("customer_key", T.LongType(), False),
    ("name", T.StringType(), True),
    ("city", T.StringType(), True),
    ("category", T.StringType(), True),
    ("tenure_months", T.IntegerType(), True),
    ("recency", T.IntegerType(), False),
    ("frequency", T.LongType(), False),
    ("monetary", TOTAL_MONEY, False),
)

# Column limits declared by the warehouse DDL: (table, column) -> max length.
MAX_LENGTHS = {
    ("products", "name"): 100,
    ("products", "category"): 50,
    ("customers", "name"): 50,
    ("customers", "email"): 100,
    ("customers", "city"): 50,
    ("customers", "category"): 20,
    ("order_lines", "status"): 20,
}

# Columns declared NOT NULL (besides the keys).
NOT_NULL = [("products", "name"), ("products", "price"), ("customers", "name")]

SOURCE_SCHEMAS = {"products": PRODUCTS, "customers": CUSTOMERS, "order_lines": ORDER_LINES}
SOURCE_KEYS = {"products": "product_id", "customers": "customer_id", "order_lines": "order_id"}
