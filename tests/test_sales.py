import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from comptoir.functions.customers import sales_region
from comptoir.functions.money import price_tier
from comptoir.operators import sales as operators
from comptoir.plans import sales, sales_sql
from comptoir.sources import schemas
from comptoir.sources.io import literal_table
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (sales.monthly_revenue, sales_sql.MONTHLY_REVENUE_SQL),
    (sales.revenue_by_price_tier, sales_sql.REVENUE_BY_PRICE_TIER_SQL),
    (sales.revenue_by_region_and_tenure, sales_sql.REVENUE_BY_REGION_AND_TENURE_SQL),
    (sales.weekday_sales, sales_sql.WEEKDAY_SALES_SQL),
    (sales.status_mix_by_month, sales_sql.STATUS_MIX_BY_MONTH_SQL),
    (sales.top_products_by_margin, sales_sql.TOP_PRODUCTS_BY_MARGIN_SQL),
    (sales.loss_making_products, sales_sql.LOSS_MAKING_PRODUCTS_SQL),
    (sales.average_basket, sales_sql.AVERAGE_BASKET_SQL),
    (sales.favourite_category, sales_sql.FAVOURITE_CATEGORY_SQL),
    (sales.customers_by_spend, sales_sql.CUSTOMERS_BY_SPEND_SQL),
    (sales.top_customers, sales_sql.TOP_CUSTOMERS_SQL),
    (sales.cohort_retention, sales_sql.COHORT_RETENTION_SQL),
    (sales.dashboard_sales, sales_sql.DASHBOARD_SALES_SQL),
    (sales.product_affinity, sales_sql.PRODUCT_AFFINITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sales_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_approx_buyers_within_two_percent(spark, sf01):
    got = {(r["year"], r["month"]): (r["orders"], r["buyers"])
           for r in sales.approx_buyers_by_month(spark, sf01).collect()}
    from comptoir.plans.star_sql import with_star
    _, rows = duckdb_rows(sf01, with_star("""
        SELECT d.year, d.month, count(*), count(DISTINCT f.customer_key)
        FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
        WHERE f.status_key = 1 AND f.customer_key IS NOT NULL GROUP BY 1, 2"""))
    assert len(rows) == len(got)
    for y, m, orders, buyers in rows:
        g_orders, g_buyers = got[(y, m)]
        assert g_orders == orders
        assert abs(g_buyers - buyers) <= 0.02 * buyers


def test_dashboard_counts_each_buyer_once_in_every_subtotal(spark):
    day = dt.date
    products = literal_table(spark, [(1, "a", None, 10, 5, True), (2, "b", None, 300, 100, True), (3, "c", None, None, None, True)],
                             schemas.SOURCE_SCHEMAS["products"])
    # Customer 8 is listed twice in one city and once in another.
    cities = [(7, "Paris"), (8, "Paris"), (8, "Paris"), (8, "Lyon"), (9, None)]
    customers = literal_table(spark, [(c, "x", None, city, None, None) for c, city in cities], schemas.SOURCE_SCHEMAS["customers"])
    bought = [(c, p, d) for c in (7, 8, 9, 10, None) for p, d in [
        (1, day(2024, 1, 5)), (1, day(2024, 1, 6)), (2, day(2024, 1, 7)), (2, day(2024, 2, 1)), (3, None), (4, day(2024, 2, 2)), (None, None)]]
    orders = literal_table(spark, [(i, c, p, 1, d, "Confirmée", 0, None) for i, (c, p, d) in enumerate(bought)],
                           schemas.SOURCE_SCHEMAS["order_lines"])
    table = operators.dashboard(orders, products, customers)
    assert "distinct" not in table._jdf.queryExecution().optimizedPlan().toString()  # no row for each buyer and subtotal
    dimensions = ["order_month", "sales_region", "price_tier"]
    regions = customers.select("customer_id", F.col("customer_id").alias("buyer"), sales_region(F.col("city")).alias("sales_region"))
    tiers = products.select("product_id", price_tier(F.col("price")).alias("price_tier"))
    facts = (orders.join(tiers, "product_id", "left").join(regions, "customer_id", "left")
             .withColumn("order_month", F.year("order_date") * 100 + F.month("order_date")).collect())
    want = {}
    for fact in facts:
        for size in range(4):
            for group in itertools.combinations(dimensions, size):
                key = tuple((name not in group, fact[name] if name in group else None) for name in dimensions)
                want.setdefault(key, []).append(fact["buyer"])
    got = {tuple((row[flag], row[name]) for flag, name in zip(["all_months", "all_regions", "all_tiers"], dimensions)):
           (row["orders"], row["buyers"]) for row in table.collect()}
    assert got == {key: (len(buyers), len({*buyers} - {None})) for key, buyers in want.items()}
    assert operators.dashboard(orders.limit(0), products, customers).count() == 0
