"""Sales reports over the priced orders.

Each report aggregates the order-sized input before joining a dimension:
orders are reduced map-side to one row per join key (day, product,
customer), so the join and the final grouping touch dimension-sized data,
and a hot product or the shared guest account is combined inside each task
before any shuffle. Inputs carry natural ids (``product_id``,
``customer_id``); the dimensions map them to surrogate keys afterwards, and
an id missing from its dimension drops out there, as a NULL key would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions import money
from comptoir.functions.customers import sales_region
from comptoir.functions.money import price_tier
from comptoir.functions.orders import status_key
from comptoir.operators.facts import large_lookup
from comptoir.operators.rfm import CONFIRMED_KEY, confirmed_facts
from comptoir.session import materialize
from comptoir.sources.schemas import TOTAL_MONEY


def _units(col="quantity"):
    return F.sum(F.coalesce(F.col(col), F.lit(0))).cast("long")


def _money_sum(col):
    return F.sum(col).cast(TOTAL_MONEY)


def daily_totals(fact_orders: DataFrame) -> DataFrame:
    """Confirmed facts with a date, summed per date_key."""
    return (confirmed_facts(fact_orders)
            .groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("orders"), _units().alias("units"),
                 _money_sum("net_amount").alias("net_amount"), _money_sum("margin").alias("margin")))


def monthly_revenue(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Confirmed orders, units, net revenue and margin per calendar month."""
    days = daily_totals(fact_orders).join(F.broadcast(dim_date.select("date_key", "year", "month")),
                                          "date_key")
    return (days.groupBy("year", "month")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("units").cast("long").alias("units"),
                 _money_sum("net_amount").alias("net_amount"), _money_sum("margin").alias("margin")))


def weekday_sales(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Confirmed orders and net revenue by ISO weekday, with the weekend flag."""
    days = daily_totals(fact_orders).join(
        F.broadcast(dim_date.select("date_key", "iso_weekday", "is_weekend")), "date_key")
    return (days.groupBy("iso_weekday", "is_weekend")
            .agg(F.sum("orders").cast("long").alias("orders"), _money_sum("net_amount").alias("net_amount"))
            .select("iso_weekday", "is_weekend", "orders", "net_amount"))


def product_amounts(orders: DataFrame, dim_product: DataFrame, *attributes: str) -> DataFrame:
    """Confirmed orders with the key and ``attributes`` of their product, summed over equal orders.

    An order's amounts depend on its product, quantity and discount alone. Equal
    orders are counted before the join, so a hot product meets its price in a
    few rows, and each amount is still rounded once per order.
    """
    equal = (orders.filter((status_key(F.col("status")) == CONFIRMED_KEY) & F.col("product_id").isNotNull())
             .groupBy("product_id", "quantity", "discount_pct").agg(F.count(F.lit(1)).alias("orders")))
    net, margin = money.order_amounts(F.col("quantity"), F.col("price"), F.col("discount_pct"), F.col("unit_cost"))
    times = F.col("orders").cast("decimal(18,0)")
    columns = dict.fromkeys(["product_id", "product_key", "price", "unit_cost", *attributes])
    return equal.join(dim_product.select(*columns), "product_id").select(
        *columns, "orders", (F.coalesce("quantity", F.lit(0)) * F.col("orders")).alias("units"),
        (net * times).alias("net_amount"), (margin * times).alias("margin"))


def _totals():
    return [F.sum("orders").cast("long").alias("orders"), F.sum("units").cast("long").alias("units"),
            _money_sum("net_amount").alias("net_amount"), _money_sum("margin").alias("margin")]


def revenue_by_price_tier(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Confirmed net revenue and margin per (price tier, category as stored)."""
    return (product_amounts(orders, dim_product, "price_tier", "category")
            .groupBy("price_tier", "category").agg(*_totals()).drop("units"))


def top_products_by_margin(orders: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest confirmed margin (ties: smallest product_key)."""
    per_product = product_amounts(orders, dim_product, "name").groupBy("product_key", "product_id", "name").agg(*_totals())
    # Distributed top-n: each task keeps its n best, then the n best of those.
    top = per_product.orderBy(F.col("margin").desc(), F.col("product_key")).limit(n)
    ranked = top.withColumn("margin_rank", F.row_number().over(
        Window.orderBy(F.col("margin").desc(), F.col("product_key"))).cast("int"))
    return ranked.select("margin_rank", "product_key", "product_id", "name", "units", "net_amount", "margin")


def loss_making_products(orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products whose confirmed orders lose money in total."""
    return (product_amounts(orders, dim_product)
            .groupBy("product_key", "product_id", "price", "unit_cost").agg(*_totals()).filter(F.col("margin") < 0)
            .select("product_key", "product_id", "price", "unit_cost", "orders", "net_amount", "margin"))


def dashboard(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Confirmed orders, buyers, units, revenue and margin by month, sales region and price tier, with every subtotal.

    A dimension that a row sums over is NULL and its flag (``all_months``,
    ``all_regions``, ``all_tiers``) true, so that totals differ from missing
    values. Orders are first summed per month, tier and customer. A buyer is
    then marked in one row of each group of every subtotal, so that buyers add
    up like amounts, and only the sums per month, region and tier are repeated
    for the subtotals.
    """
    catalogue = large_lookup(products.select("product_id", "price", "unit_cost", price_tier(F.col("price")).alias("price_tier")), products)
    net, margin = money.order_amounts(F.col("quantity"), F.col("price"), F.col("discount_pct"), F.col("unit_cost"))
    month = F.year("order_date") * 100 + F.month("order_date")
    per_buyer = (orders.filter(status_key(F.col("status")) == CONFIRMED_KEY).join(catalogue, "product_id", "left")
                 .groupBy(month.alias("order_month"), "price_tier", "customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"), _units().alias("units"),
                      F.sum(net).alias("net_amount"), F.sum(margin).alias("margin")))
    # Both windows and the running counts per tier share one sort.
    of_buyer = Window.partitionBy("customer_id").orderBy("order_month", "price_tier")
    of_month = Window.partitionBy("customer_id", "order_month").orderBy("price_tier")
    tier = F.col("price_tier")
    seen = F.coalesce(*[F.when(tier == name, F.count_if(tier == name).over(of_buyer)) for name in money.TIERS],
                      F.count_if(tier.isNull()).over(of_buyer))
    marked = per_buyer.withColumns({"first_of_buyer": F.row_number().over(of_buyer) == 1, "first_of_tier": seen == 1,
                                    "first_of_month": F.row_number().over(of_month) == 1})
    # A customer listed several times is still one buyer, in each region and in all.
    of_customer = Window.partitionBy("customer_id").orderBy("sales_region")
    in_region = Window.partitionBy("customer_id", "sales_region").orderBy("sales_region")
    regions = (customers.select("customer_id", sales_region(F.col("city")).alias("sales_region"))
               .withColumns({"first_listed": F.row_number().over(of_customer) == 1, "first_in_region": F.row_number().over(in_region) == 1}))
    # Numbered as grouping_id() numbers the subtotals: 4 for all months, 2 for all regions, 1 for all tiers.
    marks = {0: F.lit(True), 1: F.col("first_of_month"), 4: F.col("first_of_tier"), 5: F.col("first_of_buyer")}
    buyers = [F.count_if(marks[i & 5] & F.col("first_listed" if i & 2 else "first_in_region")).alias(f"buyers_{i}") for i in range(8)]
    flags = {"all_months": "order_month", "all_regions": "sales_region", "all_tiers": "price_tier"}
    orders_to_margin = _totals()
    sums = marked.join(large_lookup(regions, customers), "customer_id", "left").groupBy(*flags.values()).agg(*orders_to_margin, *buyers)
    return sums.cube(*flags.values()).agg(
        *[(F.grouping(dimension) == 1).alias(flag) for flag, dimension in flags.items()], orders_to_margin[0],
        F.coalesce(*[F.when(F.grouping_id() == i, F.sum(f"buyers_{i}")) for i in range(8)]).alias("buyers"), *orders_to_margin[1:])


def category_pairs(orders: DataFrame, categories: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of categories bought by the same customers, with support and lift.

    ``categories`` has product_id and category, one spelling for each category.
    Customers are counted by the set of categories that they buy, and pairs are
    formed within these sets, which are as short as the list of categories.
    """
    bought = (orders.filter((status_key(F.col("status")) == CONFIRMED_KEY) & F.col("customer_id").isNotNull())
              .select("customer_id", "product_id").distinct().join(categories, "product_id")
              .join(customers.select("customer_id"), "customer_id", "left_semi"))
    baskets = materialize(bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("category")).alias("basket"))
                          .groupBy("basket").agg(F.count(F.lit(1)).alias("customers")), "baskets")
    buyers = baskets.select(F.explode("basket").alias("category"), "customers").groupBy("category").agg(
        F.sum("customers").alias("buyers"))
    total = F.lit(baskets.agg(F.sum("customers")).first()[0]).cast("double")
    first = baskets.select("basket", F.explode("basket").alias("category_a"), "customers")
    pairs = (first.select("category_a", F.explode("basket").alias("category_b"), "customers").where("category_a < category_b")
             .groupBy("category_a", "category_b").agg(F.sum("customers").alias("customers")))
    a, b = (buyers.select(F.col("category").alias(f"category_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    return pairs.join(a, "category_a").join(b, "category_b").select(
        "category_a", "category_b", "customers", (F.col("customers") / total).alias("support"),
        (F.col("customers") * total / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))


def status_mix_by_month(fact_orders: DataFrame) -> DataFrame:
    """Facts per (yyyymm, status_key); NULL status groups unknown and variant codes."""
    month = (F.col("date_key") / 100).cast("int")
    return (fact_orders.groupBy(month.alias("order_month"), "status_key")
            .agg(F.count(F.lit(1)).alias("orders")))


def average_basket(rfm: DataFrame) -> DataFrame:
    """Average confirmed order value of each buying customer."""
    return (rfm.filter(F.col("frequency") > 0)
            .select("customer_key", F.col("frequency").alias("orders"), F.col("monetary").alias("net_amount"),
                    (F.col("monetary").cast("double") / F.col("frequency")).alias("avg_basket")))


def favourite_category(orders: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each buying customer's category with the largest confirmed spend.

    Ties go to more facts, then to the category first in code-point order,
    NULL last. The pick is a min-of-struct aggregation, so no customer's
    categories are gathered into a list. Equal orders of a customer are
    counted before the price join.
    """
    equal = (orders.filter((status_key(F.col("status")) == CONFIRMED_KEY) & F.col("customer_id").isNotNull()
                           & F.col("product_id").isNotNull())
             .groupBy("customer_id", "product_id", "quantity", "discount_pct").agg(F.count(F.lit(1)).alias("n")))
    net, _ = money.order_amounts(F.col("quantity"), F.col("price"), F.col("discount_pct"), F.col("unit_cost"))
    per_cat = (equal.join(dim_product.select("product_id", "category", "price", "unit_cost"), "product_id")
               .groupBy("customer_id", "category")
               .agg(F.sum("n").alias("n"), _money_sum(net * F.col("n").cast("decimal(18,0)")).alias("spend"))
               .join(dim_customer.select("customer_id", "customer_key"), "customer_id"))
    best = per_cat.groupBy("customer_key").agg(F.min(F.struct(
        (-F.col("spend")).alias("neg_spend"), (-F.col("n")).alias("neg_n"),
        F.col("category").isNull().alias("cat_null"), F.col("category").alias("category"),
        F.col("spend").alias("spend"))).alias("b"))
    return best.select("customer_key", F.col("b.category").alias("category"),
                       F.col("b.spend").cast(TOTAL_MONEY).alias("net_amount"))


def approx_buyers_by_month(orders: DataFrame, dim_date: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact confirmed orders and approximate distinct buyers per month.

    Buyers are counted by HyperLogLog sketches of fixed size, with an error of
    about 0.3 %. Orders count only when their customer is registered (a
    semi-join on the customer ids).
    """
    known = confirmed_facts(orders).join(customers.select("customer_id"), "customer_id", "left_semi")
    # The calendar is joined first, so that a task holds a sketch for each month and not for each day.
    return (known.join(F.broadcast(dim_date.select("date_key", "year", "month")), "date_key")
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 17)).cast("long").alias("buyers")))


def revenue_by_region_and_tenure(dim_customer: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers, buyers, confirmed orders and revenue per (sales region, tenure segment)."""
    joined = dim_customer.select("customer_key", "sales_region", "tenure_segment").join(
        rfm.select("customer_key", "frequency", "monetary"), "customer_key", "left")
    return (joined.groupBy("sales_region", "tenure_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("frequency") > 0).cast("long").alias("buyers"),
                 F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("orders"),
                 _money_sum("monetary").alias("net_amount")))


def cohort_retention(amounts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of each signup-month cohort buying in each later month.

    Confirmed orders are first reduced to distinct (customer, month) pairs
    (map-side partial aggregation), then joined to the customer dimension
    for the cohort. Every month from the signup month to the last one with
    orders has a row, also when nobody bought.
    """
    month_index = F.year("order_date") * 12 + F.month("order_date")
    active = (confirmed_facts(amounts).filter(F.col("customer_id").isNotNull())
              .groupBy("customer_id", month_index.alias("m")).agg(F.count(F.lit(1)).alias("n")))
    cohorts = dim_customer.filter(F.col("signup_date").isNotNull()).select(
        "customer_id",
        (F.year("signup_date") * 100 + F.month("signup_date")).cast("int").alias("cohort_month"),
        (F.year("signup_date") * 12 + F.month("signup_date")).alias("c"))
    last = active.agg(F.max("m").alias("last"))
    months = (cohorts.groupBy("cohort_month", "c").agg(F.count(F.lit(1)).alias("customers"))
              .join(F.broadcast(last), F.col("c") <= F.col("last"))  # one row
              .select("cohort_month", "customers", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("c"))).alias("months_since")))
    per = (active.join(cohorts, "customer_id")
           .withColumn("months_since", F.col("m") - F.col("c"))
           .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active")))
    active_or_none = F.coalesce("active", F.lit(0).cast("long"))
    return (months.join(per, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "customers", active_or_none.alias("active"),
                    (active_or_none / F.col("customers")).alias("retention")))
