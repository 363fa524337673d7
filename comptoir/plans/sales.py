"""Sales and customer-value reports from the star schema."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import rfm as rfm_ops
from comptoir.operators import sales
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.plans.star import build_star
from comptoir.session import materialize, scratch_path
from comptoir.sources.io import write_table


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed orders, units, net revenue and margin per calendar month."""
    star = build_star(spark, source_dir)
    return sales.monthly_revenue(star.order_amounts, star.dim_date)


def revenue_by_price_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed net revenue and margin by price tier and product category."""
    star = build_star(spark, source_dir)
    return sales.revenue_by_price_tier(star.order_versions, star.dim_product)


def revenue_by_region_and_tenure(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, buyers and confirmed revenue by sales region and tenure segment."""
    star = build_star(spark, source_dir, as_of=as_of)
    return sales.revenue_by_region_and_tenure(star.dim_customer, star.rfm_features())


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed orders and net revenue by ISO weekday, with the weekend flag."""
    star = build_star(spark, source_dir)
    return sales.weekday_sales(star.order_amounts, star.dim_date)


def status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per month and status key, unknown statuses grouped under NULL."""
    return sales.status_mix_by_month(build_star(spark, source_dir).dated_orders)


def top_products_by_margin(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The products with the highest total margin on confirmed orders."""
    star = build_star(spark, source_dir)
    return sales.top_products_by_margin(star.order_versions, star.dim_product, n)


def loss_making_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose confirmed orders lose money in total."""
    star = build_star(spark, source_dir)
    return sales.loss_making_products(star.order_versions, star.dim_product)


def average_basket(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average confirmed order value per buying customer."""
    return sales.average_basket(build_star(spark, source_dir, as_of=as_of).rfm_features())


def favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buying customer's favourite product category by confirmed spend."""
    star = build_star(spark, source_dir)
    return sales.favourite_category(star.order_versions, star.dim_product, star.dim_customer)


def approx_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact confirmed orders and approximate distinct buyers per month."""
    star = build_star(spark, source_dir)
    return sales.approx_buyers_by_month(star.dated_orders, star.dim_date, star.sources.customers)


def customers_by_spend(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every customer ranked by confirmed spend, highest first."""
    # Ranking reads the features three times (split points, range sizes, numbering): write them once.
    rfm = materialize(build_star(spark, source_dir, as_of=as_of).rfm_features(), "rfm")
    ranked = rfm_ops.spend_ranking(rfm)
    return ranked.select("customer_key", "recency", "frequency", "monetary", "spend_rank")


def top_customers(spark: SparkSession, source_dir: str, n: int = 5, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ``n`` customers with the highest confirmed spend (distributed top-n)."""
    from pyspark.sql import Window
    rfm = build_star(spark, source_dir, as_of=as_of).rfm_features()
    top = rfm.orderBy(F.col("monetary").desc(), F.col("customer_key")).limit(n)
    ranked = top.withColumn("spend_rank", F.row_number().over(
        Window.orderBy(F.col("monetary").desc(), F.col("customer_key"))).cast("int"))
    return ranked.select("spend_rank", "customer_key", "name", "recency", "frequency", "monetary")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup-month cohort of customers buying in each later month."""
    star = build_star(spark, source_dir)
    return sales.cohort_retention(star.order_amounts, star.dim_customer)


def dashboard_sales(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the sales dashboard's table: sales by month, region and price tier with every subtotal.

    The table ``dashboard_sales`` below ``output_dir`` (default: a new folder
    below the checkpoint root) is replaced.
    """
    star = build_star(spark, source_dir)
    path = f"{output_dir or scratch_path(spark, 'dashboard')}/dashboard_sales"
    write_table(sales.dashboard(star.order_versions, star.sources.products, star.sources.customers), path)
    return spark.read.parquet(path)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of product categories bought by the same customers, with support and lift.

    Spellings of a category that differ in case, outer spaces or the Unicode
    form of accents are one category; products without one are left out.
    """
    @F.pandas_udf("string")
    def one_spelling(category: pd.Series) -> pd.Series:
        return category.map(lambda c: unicodedata.normalize("NFC", c).strip().lower(), na_action="ignore")

    star = build_star(spark, source_dir)
    categories = (star.sources.products.select("product_id", one_spelling("category").alias("category"))
                  .where("category <> ''"))
    return sales.category_pairs(star.order_versions, categories, star.sources.customers)
