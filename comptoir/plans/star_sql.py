"""The star schema written as plain SQL over the three source tables.

This is an independent statement of what the warehouse tables contain,
used to check the Spark jobs: the same rows computed by a SQL engine over
views named products, customers and order_lines. It works in DuckDB and is
meant for modest table sizes (it numbers rows with global windows).
"""

AS_OF = "2026-01-01"


def star_ctes(as_of: str = AS_OF, null_policy: str = "per_operand", tenure: str = "total") -> str:
    """WITH-list bodies defining first_versions, dim_product, dim_customer, dim_date, fact_orders, rfm_features."""
    months = (f"(12 * (year(DATE '{as_of}') - year(signup_date)) + (month(DATE '{as_of}') - month(signup_date))"
              f" - CASE WHEN day(DATE '{as_of}') < day(signup_date) THEN 1 ELSE 0 END)")
    if tenure == "component":
        months = f"({months} - 12 * CAST(trunc({months} / 12) AS INTEGER))"
    if null_policy == "per_operand":
        amount = ("CAST(COALESCE(o.quantity, 0) AS DECIMAL(10,0)) * COALESCE(p.price, 0)"
                  " * (1 - COALESCE(o.discount_pct, 0) * 0.01)")
        cost_term = "CAST(COALESCE(o.quantity, 0) AS DECIMAL(10,0)) * COALESCE(p.unit_cost, 0)"
        unit_price = "COALESCE(p.price, 0)"
    else:
        amount = "COALESCE(CAST(o.quantity AS DECIMAL(10,0)) * p.price * (1 - o.discount_pct * 0.01), 0)"
        cost_term = "COALESCE(CAST(o.quantity AS DECIMAL(10,0)) * p.unit_cost, 0)"
        unit_price = "p.price"
    return f"""
first_versions AS (
  SELECT order_id, customer_id, product_id, quantity, order_date, status, discount_pct, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, quantity NULLS LAST,
               status NULLS LAST, discount_pct NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
               order_date NULLS LAST) AS rn
        FROM order_lines) ranked
  WHERE rn = 1
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, name, category,
         price, unit_cost, is_active, false AS is_featured, CAST(NULL AS DATE) AS added_on,
         CASE WHEN price >= 200 THEN 'haut de gamme' WHEN price <= 50 THEN 'entrée de gamme'
              ELSE 'milieu de gamme' END AS price_tier,
         CAST(CASE WHEN price > 0 THEN
              CAST(sign(pc - cc) * ((20000 * abs(pc - cc) + pc) // (2 * pc)) AS DECIMAL(18,0)) * 0.01
              ELSE 0 END AS DECIMAL(5,2)) AS margin_rate,
         CAST(price - unit_cost AS DECIMAL(10,2)) AS unit_margin
  FROM (SELECT *, CAST(price * 100 AS BIGINT) AS pc, CAST(unit_cost * 100 AS BIGINT) AS cc FROM products) p
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, name, email,
         city, signup_date, category, tenure_months,
         CASE WHEN tenure_months < 3 THEN 'Nouveau' WHEN tenure_months > 12 THEN 'Fidèle'
              ELSE 'Régulier' END AS tenure_segment,
         email IS NOT NULL AS has_email,
         CASE WHEN city = 'Paris' THEN 'île-de-france' ELSE 'autre_regions' END AS sales_region
  FROM (SELECT *, CAST({months} AS INTEGER) AS tenure_months FROM customers) c
),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
         CAST(day(d) AS INTEGER) AS day_of_month, CAST(isodow(d) AS INTEGER) AS iso_weekday,
         strftime(d, '%A') AS day_name, false AS is_holiday, isodow(d) > 5 AS is_weekend,
         CAST(weekofyear(d) AS INTEGER) AS iso_week
  FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY))
               AS DATE) AS d) days
),
fact_orders AS (
  SELECT CAST(row_number() OVER (ORDER BY o.order_id) AS BIGINT) AS fact_key, o.order_id,
         CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
         c.customer_key, p.product_key,
         CAST(CASE o.status WHEN 'Confirmée' THEN 1 WHEN 'Annulée' THEN 2 WHEN 'En attente' THEN 3 END
              AS INTEGER) AS status_key,
         o.quantity, CAST({unit_price} AS DECIMAL(10,2)) AS unit_price, o.discount_pct,
         CAST(round({amount}, 2) AS DECIMAL(10,2)) AS net_amount,
         CAST(round({amount} - {cost_term}, 2) AS DECIMAL(10,2)) AS margin
  FROM first_versions o
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON o.product_id = p.product_id
),
rfm_features AS (
  SELECT d.customer_key, d.name, d.city, d.category, d.tenure_months,
         CAST(COALESCE(DATE '{as_of}' - t.last_date, 999) AS INTEGER) AS recency,
         CAST(COALESCE(t.orders, 0) AS BIGINT) AS frequency,
         CAST(COALESCE(t.spend, 0) AS DECIMAL(20,2)) AS monetary
  FROM dim_customer d
  LEFT JOIN (SELECT f.customer_key, max(dd.full_date) AS last_date, count(*) AS orders, sum(f.net_amount) AS spend
             FROM fact_orders f JOIN dim_date dd ON f.date_key = dd.date_key
             WHERE f.status_key = 1 AND f.customer_key IS NOT NULL
             GROUP BY f.customer_key) t
    ON d.customer_key = t.customer_key
)"""


STAR = star_ctes()


def with_star(select: str, **options) -> str:
    """A full statement: the star CTEs followed by ``select``."""
    return f"WITH {star_ctes(**options) if options else STAR}\n{select}"
