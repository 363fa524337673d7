"""Recency, frequency and monetary value per customer."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions import dates
from comptoir.sources import schemas

NEVER_BOUGHT_RECENCY = 999
CONFIRMED_KEY = 1


def confirmed_facts(fact_orders: DataFrame) -> DataFrame:
    """Confirmed facts that carry an order date."""
    return fact_orders.filter((F.col("status_key") == CONFIRMED_KEY) & F.col("date_key").isNotNull())


def customer_totals(facts: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer (``key``): latest confirmed date key, confirmed fact count and spend.

    Facts without a customer drop out before the shuffle; the aggregation is
    partial map-side, so the shared guest account's many orders are combined
    per task before they meet.
    """
    return (confirmed_facts(facts)
            .filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max("date_key").alias("last_date_key"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("net_amount").alias("spend")))


def rfm_features(facts: DataFrame, dim_customer: DataFrame, as_of=None,
                 never: int = NEVER_BOUGHT_RECENCY) -> DataFrame:
    """One row per dimension customer, buyers or not.

    recency: days from the latest confirmed order to ``as_of`` (``never`` when
    none); frequency: confirmed facts; monetary: sum of their net amounts.
    ``facts`` may carry ``customer_key`` (order facts) or the natural
    ``customer_id`` (priced orders); either way facts are aggregated per
    customer before joining the dimension, which keeps the join
    customer-sized, and facts whose customer is not in the dimension drop out.
    """
    from comptoir.operators.dimensions import DEFAULT_AS_OF
    as_of_col = F.lit(dates.as_date(as_of or DEFAULT_AS_OF))
    key = "customer_key" if "customer_key" in facts.columns else "customer_id"
    totals = customer_totals(facts, key)
    joined = dim_customer.select("customer_key", "customer_id", "name", "city", "category", "tenure_months") \
        .join(totals, key, "left")
    recency = F.coalesce(F.datediff(as_of_col, dates.date_from_key(F.col("last_date_key"))), F.lit(never))
    return joined.select(
        "customer_key", "name", "city", "category", "tenure_months",
        recency.cast("int").alias("recency"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("frequency"),
        F.coalesce(F.col("spend"), F.lit(Decimal("0.00"))).cast(schemas.TOTAL_MONEY).alias("monetary"),
    )


def spend_ranking(rfm: DataFrame) -> DataFrame:
    """All customers with ``spend_rank`` 1..n by monetary descending, customer_key ascending.

    The rank is computed by monetary ranges (see :mod:`comptoir.operators.keys`)
    rather than by one global window task.
    """
    from comptoir.operators.keys import assign_dense_keys
    ranked = assign_dense_keys(rfm, ["monetary", "customer_key"], "spend_rank", descending_lead=True)
    return ranked.withColumn("spend_rank", F.col("spend_rank").cast("int"))
