"""What happened to a month's revenue after the month was closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions import money
from comptoir.functions.orders import status_key
from comptoir.operators.rfm import CONFIRMED_KEY
from comptoir.operators.versions import all_versions
from comptoir.sources.io import read_sources
from comptoir.sources.schemas import TOTAL_MONEY

_DAY = 86_400_000_000  # microseconds


def revenue_changes(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Confirmed revenue per order month as it was at the month's close and as it is now.

    A month closes at 00:00 UTC on the first day of the next one. The
    difference is split into orders that arrived after the close
    (``late_net_amount``) and later versions of orders known by then
    (``changed_net_amount``). Equal amounts are counted before the price
    join, so a hot product meets its price in a few rows.
    """
    arrived = F.unix_micros("ingested_at")
    in_turn = Window.partitionBy("order_id").orderBy("ingested_at")
    close = F.unix_date(F.add_months(F.trunc("order_date", "month"), 1)).cast("long") * F.lit(_DAY)
    following = F.col("next_arrived")
    counted = (all_versions(order_lines)
               .select("product_id", "quantity", "discount_pct", "order_date", "status", arrived.alias("arrived"),
                       F.lead(arrived).over(in_turn).alias("next_arrived"), F.first(arrived).over(in_turn).alias("first_arrived"))
               .where((status_key(F.col("status")) == CONFIRMED_KEY) & F.col("order_date").isNotNull())
               .select("product_id", "quantity", "discount_pct",
                       (F.year("order_date") * 100 + F.month("order_date")).alias("order_month"),
                       ((F.col("arrived") < close) & (following.isNull() | (following >= close))).alias("closed"),
                       following.isNull().alias("current"),
                       (following.isNull() & (F.col("first_arrived") >= close)).alias("late"))
               .where("closed OR current"))
    equal = counted.groupBy(*counted.columns).agg(F.count(F.lit(1)).alias("orders"))
    net, _ = money.order_amounts(F.col("quantity"), F.col("price"), F.col("discount_pct"), F.lit(None).cast("decimal(10,2)"))
    amount = net * F.col("orders").cast("decimal(18,0)")
    sums = [F.sum(F.when(F.col(part), amount).otherwise(0)).cast(TOTAL_MONEY).alias(f"{part}_net_amount")
            for part in ("closed", "current", "late")]
    changed = F.col("current_net_amount") - F.col("closed_net_amount") - F.col("late_net_amount")
    return (equal.join(products.select("product_id", "price"), "product_id", "left").groupBy("order_month").agg(*sums)
            .withColumn("changed_net_amount", changed.cast(TOTAL_MONEY)))


def month_close_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue changed after its close, to explain reports that differ."""
    sources = read_sources(spark, source_dir)
    return revenue_changes(sources.order_lines, sources.products)
