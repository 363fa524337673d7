"""Warehouse tables as query results (no writes): dimensions, facts and order versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.orders import ORDER_DEFAULTS, column_defaults
from comptoir.operators import dimensions, facts, versions
from comptoir.plans.star import build_star
from comptoir.sources import schemas
from comptoir.sources.io import read_source


def order_first_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing log reduced to one row per order: its first-ingested version."""
    return versions.first_versions(read_source(spark, source_dir, "order_lines"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with surrogate keys, price tier, margin rate and unit margin."""
    return dimensions.dim_product(read_source(spark, source_dir, "products"))


def dim_customer(spark: SparkSession, source_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with tenure, tenure segment, e-mail flag and sales region."""
    return dimensions.dim_customer(read_source(spark, source_dir, "customers"), as_of=as_of)


def dim_customer_component_tenure(spark: SparkSession, source_dir: str,
                                  as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension where tenure keeps only the months part of years-and-months."""
    dim = dimensions.dim_customer(read_source(spark, source_dir, "customers"), as_of=as_of,
                                  tenure_mode="component")
    return dim.select("customer_key", "customer_id", "tenure_months", "tenure_segment",
                      "has_email", "sales_region")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts: NULL operands count as zero (the incremental load's rule)."""
    return build_star(spark, source_dir).fact_orders


def fact_orders_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts under the first load's rule: any NULL operand zeroes the amount."""
    return build_star(spark, source_dir, null_policy="whole").fact_orders


def rfm_features(spark: SparkSession, source_dir: str, as_of=dimensions.DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value of every customer, non-buyers included."""
    return build_star(spark, source_dir, as_of=as_of).rfm_features()


def facts_from_feeds(feeds: list[DataFrame], products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order facts from several feeds whose columns differ, loaded together.

    A column that a feed omits takes its declared default; a NULL that a feed
    delivers stays NULL. One version of each order is kept over all feeds.
    """
    columns = [F.col(f.name).cast(f.dataType) for f in schemas.ORDER_LINES]
    lines = reduce(DataFrame.unionByName, [column_defaults(feed, ORDER_DEFAULTS).select(*columns) for feed in feeds])
    return facts.fact_orders(lines, dimensions.dim_customer(customers), dimensions.dim_product(products), products)
