"""SQL statements of the data-quality jobs (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.functions.email import EMAIL_PATTERN, MAX_EMAIL_LENGTH
from comptoir.plans.segments_sql import _SEGMENTED
from comptoir.plans.star_sql import with_star

_WELL_FORMED = (f"(regexp_matches(email, '{EMAIL_PATTERN.replace(chr(39), chr(39) * 2)}')"
                f" AND length(email) <= {MAX_EMAIL_LENGTH})")


def _failed(checks: list[tuple[str, str]]) -> str:
    """A sorted list of the names whose failure condition holds."""
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in sorted(checks))
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_CUSTOMER_FAILED = _failed([
    ("customer_id", "customer_id IS NULL OR customer_id <= 0"),
    ("email", f"email IS NOT NULL AND NOT {_WELL_FORMED}"),
    ("signup_date", "signup_date IS NULL"),
    ("city", "city IS NULL"),
])
_PRODUCT_FAILED = _failed([
    ("product_id", "product_id IS NULL OR product_id <= 0"),
    ("price", "price IS NULL OR price <= 0"),
    ("unit_cost", "unit_cost IS NULL OR unit_cost < 0"),
])
_FACT_FAILED = _failed([
    ("customer_key", "customer_key IS NULL OR customer_key <= 0"),
    ("product_key", "product_key IS NULL OR product_key <= 0"),
    ("quantity", "quantity IS NULL OR quantity <= 0"),
    ("unit_price", "unit_price IS NULL OR unit_price < 0"),
    ("net_amount", "net_amount IS NULL OR net_amount < 0"),
])
_SEGMENT_FAILED = _failed([
    ("customer_key", "customer_key IS NULL OR customer_key <= 0"),
    ("name", "name IS NULL OR length(name) < 1"),
    ("segment", "segment IS NULL OR segment < 0 OR segment > 3"),
    ("segment_name", "segment_name IS NULL"),
    ("recency", "recency IS NULL OR recency < 0"),
    ("frequency", "frequency IS NULL OR frequency < 0"),
    ("monetary", "monetary IS NULL OR monetary < 0"),
])

AUDIT_DIM_CUSTOMER_SQL = with_star(f"""
SELECT customer_key, failed FROM (SELECT customer_key, {_CUSTOMER_FAILED} AS failed FROM dim_customer) a
WHERE len(failed) > 0""")

AUDIT_DIM_PRODUCT_SQL = with_star(f"""
SELECT product_key, failed FROM (SELECT product_key, {_PRODUCT_FAILED} AS failed FROM dim_product) a
WHERE len(failed) > 0""")

AUDIT_FACT_ORDERS_SQL = with_star(f"""
SELECT order_id, fact_key, failed FROM (SELECT order_id, fact_key, {_FACT_FAILED} AS failed FROM fact_orders) a
WHERE len(failed) > 0""")

AUDIT_RFM_SEGMENTS_SQL = with_star(_SEGMENTED + f"""
SELECT customer_key, failed FROM (SELECT customer_key, {_SEGMENT_FAILED} AS failed FROM segmented) a
WHERE len(failed) > 0""")

FIRST_ERRORS_SQL = with_star(f"""
SELECT CAST(row_number() OVER (ORDER BY order_id) AS INTEGER) AS pos, order_id, fact_key, failed
FROM (SELECT order_id, fact_key, {_FACT_FAILED} AS failed FROM fact_orders) a
WHERE len(failed) > 0 ORDER BY order_id LIMIT 5""")

AUDIT_QUICK_SAMPLE_SQL = with_star(f"""
SELECT 'dim_customer' AS table_name, count(*) FILTER (WHERE len({_CUSTOMER_FAILED}) = 0)::BIGINT AS valid,
       count(*)::BIGINT AS checked
FROM (SELECT * FROM dim_customer ORDER BY customer_key LIMIT 1000) s
UNION ALL
SELECT 'dim_product', count(*) FILTER (WHERE len({_PRODUCT_FAILED}) = 0)::BIGINT, count(*)::BIGINT
FROM (SELECT * FROM dim_product ORDER BY product_key LIMIT 1000) s
UNION ALL
SELECT 'fact_orders', count(*) FILTER (WHERE len({_FACT_FAILED}) = 0)::BIGINT, count(*)::BIGINT
FROM (SELECT * FROM fact_orders ORDER BY fact_key LIMIT 1000) s""")

AUDIT_SOURCE_ORDERS_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, quantity NULLS LAST,
             status NULLS LAST, discount_pct NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
             order_date NULLS LAST) AS rn
  FROM order_lines
),
reasoned AS (
  SELECT order_id, ingested_at, list_sort(list_filter([
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN product_id IS NULL THEN 'product_id' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'quantity' END,
           CASE WHEN order_date IS NULL THEN 'order_date' END,
           CASE WHEN status IS NULL OR status NOT IN ('Confirmée', 'Annulée', 'En attente') THEN 'status' END,
           CASE WHEN discount_pct IS NULL OR discount_pct < 0 OR discount_pct > 100 THEN 'discount_pct' END,
           CASE WHEN rn > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL)) AS reasons
  FROM numbered
)
SELECT order_id, ingested_at, reasons FROM reasoned WHERE len(reasons) > 0"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, count(*)::BIGINT AS row_count
FROM products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'customers', customer_id, count(*)::BIGINT FROM customers GROUP BY customer_id
HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'order_lines', order_id, count(*)::BIGINT FROM order_lines GROUP BY order_id
HAVING count(*) > 1 OR order_id IS NULL"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'customer_id' AS column_name, o.customer_id AS missing_value, count(*)::BIGINT AS row_count
FROM order_lines o WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
GROUP BY o.customer_id
UNION ALL
SELECT 'product_id', o.product_id, count(*)::BIGINT
FROM order_lines o WHERE o.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
GROUP BY o.product_id"""

_LIMITS = [
    ("products", "name", "not_null", "name IS NULL"),
    ("products", "price", "not_null", "price IS NULL"),
    ("products", "name", "max_length", "length(name) > 100"),
    ("products", "category", "max_length", "length(category) > 50"),
    ("customers", "name", "not_null", "name IS NULL"),
    ("customers", "name", "max_length", "length(name) > 50"),
    ("customers", "email", "max_length", "length(email) > 100"),
    ("customers", "city", "max_length", "length(city) > 50"),
    ("customers", "category", "max_length", "length(category) > 20"),
    ("order_lines", "status", "max_length", "length(status) > 20"),
]
CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
    f"count(*) FILTER (WHERE {cond})::BIGINT AS violations FROM {t}" for t, c, r, cond in _LIMITS)

ORDER_VERSION_CONFLICTS_SQL = """
SELECT order_id, count(*)::BIGINT AS versions, sum(n)::BIGINT AS deliveries,
       min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at
FROM (SELECT order_id, count(*) AS n, min(ingested_at) AS first_at, max(ingested_at) AS last_at
      FROM order_lines
      GROUP BY order_id, customer_id, product_id, quantity, order_date, status, discount_pct) combos
GROUP BY order_id HAVING count(*) > 1"""

LATE_ORDER_COUNTS_SQL = with_star("""
SELECT CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS order_month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE lag_days > 1)::BIGINT AS late_orders, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM (SELECT order_date, CAST(timezone('UTC', ingested_at) AS DATE) - order_date AS lag_days
      FROM first_versions WHERE order_date IS NOT NULL) f
GROUP BY 1""")

CHECK_CUSTOMER_EMAILS_SQL = f"""
SELECT customer_id, email FROM customers WHERE email IS NOT NULL AND NOT {_WELL_FORMED}"""
