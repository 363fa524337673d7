"""Order facts: one row per order, with dimension keys and exact amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions import dates, money
from comptoir.functions.orders import status_key
from comptoir.operators.keys import number_rows
from comptoir.operators.versions import first_versions
from comptoir.sources import schemas


#: A lookup of more rows is too large to send to every task.
SENT_ROWS = 500_000


def large_lookup(lookup: DataFrame, counted: DataFrame) -> DataFrame:
    """``lookup``, joined by a hash table of each partition if it is large; ``counted`` has as many rows and is cheap to count.

    Orders then stream past their partition of the lookup. A sort-merge join
    would hold and spill all of them, though a lookup is far smaller.
    """
    return lookup.hint("shuffle_hash") if counted.count() > SENT_ROWS else lookup


def product_lookup(dim_product: DataFrame, products: DataFrame) -> DataFrame:
    """Product surrogate keys joined to the current catalogue prices.

    Facts take the price and cost of the live catalogue, not the copy kept
    in the dimension, so an order loaded today is priced today. Joining the
    two product-sized tables first lets the fact side join products once.
    """
    keys = dim_product.select("product_id", "product_key")
    prices = products.select("product_id", "price", "unit_cost")
    # Every catalogue product has a dimension member (the load appends new ones first).
    return large_lookup(keys.join(prices, "product_id", "left"), products)


def _priced(joined: DataFrame, null_policy: str, keep: list[str]) -> DataFrame:
    net, margin = money.order_amounts(F.col("quantity"), F.col("price"), F.col("discount_pct"),
                                      F.col("unit_cost"), null_policy)
    unit_price = (F.coalesce(F.col("price"), money.zero_money()) if null_policy == "per_operand"
                  else F.col("price")).cast(schemas.MONEY)
    return joined.select(
        "order_id",
        dates.date_key(F.col("order_date")).alias("date_key"),
        *keep,
        "status_key",
        "quantity",
        unit_price.alias("unit_price"),
        "discount_pct",
        net.alias("net_amount"),
        margin.alias("margin"),
    )


def _with_status_key(orders: DataFrame) -> DataFrame:
    """Orders with the key of their status in place of its text, which the joins needn't shuffle."""
    return orders.withColumn("status_key", status_key(F.col("status"))).drop("status")


def dated_orders(orders: DataFrame) -> DataFrame:
    """Date and status keys of the orders with their customers, for reports that need no price."""
    return orders.select("order_id", dates.date_key(F.col("order_date")).alias("date_key"), "customer_id",
                         status_key(F.col("status")).alias("status_key"))


def order_amounts(orders: DataFrame, products: DataFrame, null_policy: str = "per_operand") -> DataFrame:
    """Priced orders keyed by natural ids: the fact measures without any surrogate key.

    Reports that group by day, status, customer or product aggregate these
    rows by natural id first and join the (much smaller) dimensions after,
    so the order-sized side never meets a dimension.
    """
    prices = large_lookup(products.select("product_id", "price", "unit_cost"), products)
    joined = _with_status_key(orders).join(prices, "product_id", "left")
    return _priced(joined, null_policy, ["customer_id", "product_id", "order_date"])


def order_facts_unkeyed(orders: DataFrame, dim_customer: DataFrame, products_keyed: DataFrame,
                        null_policy: str = "per_operand", carried: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows for already de-duplicated ``orders``; ``fact_key`` is kept if they have one, as are the ``carried`` columns.

    ``products_keyed`` has product_id, product_key, price and unit_cost
    (see :func:`product_lookup`). Lookups are left joins, so an unknown or
    NULL id gives a NULL key and no order is dropped.
    """
    cust_keys = large_lookup(dim_customer.select("customer_id", "customer_key"), dim_customer)
    joined = (_with_status_key(orders)
              .join(cust_keys, "customer_id", "left")
              .join(products_keyed, "product_id", "left"))
    return _priced(joined, null_policy, ["customer_key", "product_key", *carried, *{"fact_key"}.intersection(orders.columns)])


def fact_orders(order_lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                products: DataFrame, null_policy: str = "per_operand", start_after: int = 0) -> DataFrame:
    """Order fact table: first-ingested version of each order, keyed by ascending order_id."""
    return keyed_facts(first_versions(order_lines, in_order=True), dim_customer, product_lookup(dim_product, products),
                       null_policy, start_after, in_order=True)


def keyed_facts(orders: DataFrame, dim_customer: DataFrame, products_keyed: DataFrame,
                null_policy: str = "per_operand", start_after: int = 0, in_order: bool = False) -> DataFrame:
    """Facts of de-duplicated ``orders``, numbered by ascending order_id before any dimension is joined."""
    numbered = number_rows(orders.drop("ingested_at"), "order_id", "fact_key", start_after, in_order)
    return order_facts_unkeyed(numbered, dim_customer, products_keyed, null_policy).select(*schemas.FACT_ORDERS.fieldNames())
