"""Warehouse dimensions: product, customer, calendar and status.

Dimensions never update a stored row (type 0): a refresh only appends the
members it has not seen, with keys continuing after the stored maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions import customers as cust
from comptoir.functions import dates, money
from comptoir.functions.orders import STATUS_ROWS
from comptoir.operators.keys import assign_dense_keys
from comptoir.sources import schemas
from comptoir.sources.io import literal_table

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def product_attributes(products: DataFrame, added_on: dt.date | None = None) -> DataFrame:
    """Product rows with the derived dimension columns, before keys are assigned."""
    price, cost = F.col("price"), F.col("unit_cost")
    added = F.lit(added_on).cast("date") if added_on is not None else F.lit(None).cast("date")
    return products.select(
        "product_id", "name", "category", "price", "unit_cost", "is_active",
        F.lit(False).alias("is_featured"),
        added.alias("added_on"),
        money.price_tier(price).alias("price_tier"),
        money.margin_rate(price, cost).alias("margin_rate"),
        money.unit_margin(price, cost).alias("unit_margin"),
    )


def dim_product(products: DataFrame, added_on: dt.date | None = None, start_after: int = 0) -> DataFrame:
    """Product dimension: every product, inactive ones too, keyed 1..n by product_id."""
    keyed = assign_dense_keys(product_attributes(products, added_on), "product_id", "product_key",
                              start_after=start_after, keys=products.select("product_id"))
    return keyed.select(*schemas.DIM_PRODUCT.fieldNames())


def customer_attributes(customers: DataFrame, as_of=DEFAULT_AS_OF, tenure_mode: str = "total") -> DataFrame:
    """Customer rows with tenure, tenure segment, e-mail flag and sales region."""
    as_of_col = F.lit(dates.as_date(as_of))
    tenure = cust.tenure_months(F.col("signup_date"), as_of_col, tenure_mode)
    return (customers
            .withColumn("tenure_months", tenure)
            .select("customer_id", "name", "email", "city", "signup_date", "category",
                    "tenure_months",
                    cust.tenure_segment(F.col("tenure_months")).alias("tenure_segment"),
                    cust.has_email(F.col("email")).alias("has_email"),
                    cust.sales_region(F.col("city")).alias("sales_region")))


def dim_customer(customers: DataFrame, as_of=DEFAULT_AS_OF, tenure_mode: str = "total",
                 start_after: int = 0) -> DataFrame:
    """Customer dimension keyed 1..n in ascending customer_id."""
    keyed = assign_dense_keys(customer_attributes(customers, as_of, tenure_mode), "customer_id",
                              "customer_key", start_after=start_after, keys=customers.select("customer_id"))
    return keyed.select(*schemas.DIM_CUSTOMER.fieldNames())


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             locale: str = "en") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Generated from a single ``sequence`` literal; the size is bounded by the
    number of days, so the calendar is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(dates.as_date(start)), F.lit(dates.as_date(end)))).alias("d"))
    d = F.col("d")
    return days.select(
        dates.date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        dates.month_name(d, locale).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dates.iso_weekday(d).alias("iso_weekday"),
        dates.day_name(d, locale).alias("day_name"),
        F.lit(False).alias("is_holiday"),
        dates.is_weekend(d).alias("is_weekend"),
        dates.iso_week(d).alias("iso_week"),
    )


def dim_status(spark: SparkSession, rows=None) -> DataFrame:
    """The three order statuses (key, code, label)."""
    return literal_table(spark, rows or STATUS_ROWS, schemas.DIM_STATUS)


def new_members(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Source rows whose ``key`` is not yet stored (NOT EXISTS as an anti-join)."""
    return source.join(stored.select(key).distinct(), key, "left_anti")
