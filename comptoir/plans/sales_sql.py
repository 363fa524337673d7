"""SQL statements of the sales reports (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.plans.star_sql import with_star

MONTHLY_REVENUE_SQL = with_star("""
SELECT d.year, d.month, count(*)::BIGINT AS orders, sum(COALESCE(f.quantity, 0))::BIGINT AS units,
       sum(f.net_amount)::DECIMAL(20,2) AS net_amount, sum(f.margin)::DECIMAL(20,2) AS margin
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.status_key = 1
GROUP BY d.year, d.month""")

REVENUE_BY_PRICE_TIER_SQL = with_star("""
SELECT p.price_tier, p.category, count(*)::BIGINT AS orders,
       sum(f.net_amount)::DECIMAL(20,2) AS net_amount, sum(f.margin)::DECIMAL(20,2) AS margin
FROM fact_orders f JOIN dim_product p ON f.product_key = p.product_key
WHERE f.status_key = 1
GROUP BY p.price_tier, p.category""")

REVENUE_BY_REGION_AND_TENURE_SQL = with_star("""
SELECT d.sales_region, d.tenure_segment, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE r.frequency > 0)::BIGINT AS buyers,
       sum(r.frequency)::BIGINT AS orders, sum(r.monetary)::DECIMAL(20,2) AS net_amount
FROM dim_customer d JOIN rfm_features r ON d.customer_key = r.customer_key
GROUP BY d.sales_region, d.tenure_segment""")

WEEKDAY_SALES_SQL = with_star("""
SELECT d.iso_weekday, d.iso_weekday > 5 AS is_weekend, count(*)::BIGINT AS orders,
       sum(f.net_amount)::DECIMAL(20,2) AS net_amount
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
WHERE f.status_key = 1
GROUP BY d.iso_weekday""")

STATUS_MIX_BY_MONTH_SQL = with_star("""
SELECT CAST(date_key // 100 AS INTEGER) AS order_month, status_key, count(*)::BIGINT AS orders
FROM fact_orders GROUP BY 1, 2""")

TOP_PRODUCTS_BY_MARGIN_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY t.margin DESC, t.product_key) AS INTEGER) AS margin_rank,
       t.product_key, p.product_id, p.name, t.units, t.net_amount, t.margin
FROM (SELECT product_key, sum(COALESCE(quantity, 0))::BIGINT AS units,
             sum(net_amount)::DECIMAL(20,2) AS net_amount, sum(margin)::DECIMAL(20,2) AS margin
      FROM fact_orders WHERE status_key = 1 AND product_key IS NOT NULL GROUP BY product_key) t
JOIN dim_product p ON p.product_key = t.product_key
ORDER BY margin_rank LIMIT 10""")

LOSS_MAKING_PRODUCTS_SQL = with_star("""
SELECT t.product_key, p.product_id, p.price, p.unit_cost, t.orders, t.net_amount, t.margin
FROM (SELECT product_key, count(*)::BIGINT AS orders,
             sum(net_amount)::DECIMAL(20,2) AS net_amount, sum(margin)::DECIMAL(20,2) AS margin
      FROM fact_orders WHERE status_key = 1 AND product_key IS NOT NULL GROUP BY product_key) t
JOIN dim_product p ON p.product_key = t.product_key
WHERE t.margin < 0""")

AVERAGE_BASKET_SQL = with_star("""
SELECT customer_key, frequency AS orders, monetary AS net_amount,
       CAST(monetary AS DOUBLE) / frequency AS avg_basket
FROM rfm_features WHERE frequency > 0""")

FAVOURITE_CATEGORY_SQL = with_star("""
SELECT customer_key, category, net_amount FROM (
  SELECT customer_key, category, net_amount,
         row_number() OVER (PARTITION BY customer_key ORDER BY net_amount DESC, n DESC,
                            category ASC NULLS LAST) AS rn
  FROM (SELECT f.customer_key, p.category, sum(f.net_amount)::DECIMAL(20,2) AS net_amount, count(*) AS n
        FROM fact_orders f JOIN dim_product p ON f.product_key = p.product_key
        WHERE f.status_key = 1 AND f.customer_key IS NOT NULL
        GROUP BY f.customer_key, p.category) g) r
WHERE rn = 1""")

CUSTOMERS_BY_SPEND_SQL = with_star("""
SELECT customer_key, recency, frequency, monetary,
       CAST(row_number() OVER (ORDER BY monetary DESC, customer_key) AS INTEGER) AS spend_rank
FROM rfm_features""")

TOP_CUSTOMERS_SQL = with_star("""
SELECT CAST(row_number() OVER (ORDER BY monetary DESC, customer_key) AS INTEGER) AS spend_rank,
       customer_key, name, recency, frequency, monetary
FROM rfm_features ORDER BY spend_rank LIMIT 5""")

COHORT_RETENTION_SQL = with_star(""",
fv AS (
  SELECT v.customer_id, year(v.order_date) * 12 + month(v.order_date) AS m
  FROM first_versions v JOIN fact_orders f ON v.order_id = f.order_id
  WHERE f.status_key = 1 AND f.date_key IS NOT NULL AND v.customer_id IS NOT NULL
  GROUP BY 1, 2
),
cohorts AS (
  SELECT customer_id, CAST(year(signup_date) * 100 + month(signup_date) AS INTEGER) AS cohort_month,
         year(signup_date) * 12 + month(signup_date) AS c
  FROM dim_customer WHERE signup_date IS NOT NULL
),
sizes AS (SELECT cohort_month, c, count(*)::BIGINT AS customers FROM cohorts GROUP BY cohort_month, c),
months AS (
  SELECT cohort_month, c, customers, unnest(generate_series(c, (SELECT max(m) FROM fv))) AS m FROM sizes
),
buying AS (SELECT c.c, fv.m, count(*)::BIGINT AS active FROM fv JOIN cohorts c ON fv.customer_id = c.customer_id GROUP BY 1, 2)
SELECT s.cohort_month, CAST(s.m - s.c AS INTEGER) AS months_since, s.customers, coalesce(a.active, 0) AS active,
       coalesce(a.active, 0) / s.customers AS retention
FROM months s LEFT JOIN buying a ON a.c = s.c AND a.m = s.m""")

DASHBOARD_SALES_SQL = with_star("""
SELECT f.date_key // 100 AS order_month, c.sales_region, p.price_tier, grouping(f.date_key // 100) = 1 AS all_months,
       grouping(c.sales_region) = 1 AS all_regions, grouping(p.price_tier) = 1 AS all_tiers,
       count(*) AS orders, count(DISTINCT f.customer_key) AS buyers, sum(coalesce(f.quantity, 0))::BIGINT AS units,
       sum(f.net_amount)::DECIMAL(20,2) AS net_amount, sum(f.margin)::DECIMAL(20,2) AS margin
FROM fact_orders f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
WHERE f.status_key = 1
GROUP BY CUBE (f.date_key // 100, c.sales_region, p.price_tier)""")

PRODUCT_AFFINITY_SQL = with_star(""",
bought AS (
  SELECT DISTINCT f.customer_key, lower(trim(nfc_normalize(p.category))) AS category
  FROM fact_orders f JOIN dim_product p ON f.product_key = p.product_key
  WHERE f.status_key = 1 AND f.customer_key IS NOT NULL AND trim(p.category) <> ''
),
buyers AS (SELECT category, count(*) AS n FROM bought GROUP BY category),
total AS (SELECT count(DISTINCT customer_key) AS n FROM bought)
SELECT a.category AS category_a, b.category AS category_b, count(*)::BIGINT AS customers,
       count(*) / any_value(t.n) AS support, count(*) * any_value(t.n) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.category < b.category
JOIN buyers x ON x.category = a.category JOIN buyers y ON y.category = b.category CROSS JOIN total t
GROUP BY 1, 2""")
