"""SQL statement of the revenue changes after a month's close, for checking."""

_TIES = """quantity NULLS LAST, status NULLS LAST, discount_pct NULLS LAST, customer_id NULLS LAST,
           product_id NULLS LAST, order_date NULLS LAST"""

#: For each month in which an order ever stood, its version at the close is looked up anew.
MONTH_CLOSE_CHANGES_SQL = f"""
WITH closes AS (
  SELECT DISTINCT order_id, date_trunc('month', order_date) AS month,
         epoch_us(CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS close_us
  FROM order_lines WHERE order_date IS NOT NULL
),
at_close AS (
  SELECT o.*, c.month FROM closes c JOIN order_lines o ON o.order_id = c.order_id AND epoch_us(o.ingested_at) < c.close_us
  QUALIFY row_number() OVER (PARTITION BY c.order_id, c.month ORDER BY o.ingested_at DESC, {_TIES}) = 1
),
latest AS (
  SELECT *, min(epoch_us(ingested_at)) OVER (PARTITION BY order_id) AS first_us FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, {_TIES}) = 1
),
counted AS (
  SELECT month, product_id, quantity, discount_pct, status, 1 AS closed, 0 AS late
  FROM at_close WHERE date_trunc('month', order_date) = month
  UNION ALL
  SELECT c.month, l.product_id, l.quantity, l.discount_pct, l.status, 0, CAST(l.first_us >= c.close_us AS INTEGER)
  FROM latest l JOIN closes c ON c.order_id = l.order_id AND c.month = date_trunc('month', l.order_date)
),
priced AS (
  SELECT CAST(year(month) * 100 + month(month) AS INTEGER) AS order_month, closed, late,
         CAST(round(CAST(coalesce(quantity, 0) AS DECIMAL(10,0)) * coalesce(price, 0)
                    * (1 - coalesce(discount_pct, 0) * 0.01), 2) AS DECIMAL(10,2)) AS net
  FROM counted LEFT JOIN products USING (product_id) WHERE status = 'Confirmée'
)
SELECT order_month, CAST(sum(net * closed) AS DECIMAL(20,2)) AS closed_net_amount,
       CAST(sum(net * (1 - closed)) AS DECIMAL(20,2)) AS current_net_amount,
       CAST(sum(net * late) AS DECIMAL(20,2)) AS late_net_amount,
       CAST(sum(net * (1 - closed)) - sum(net * closed) - sum(net * late) AS DECIMAL(20,2)) AS changed_net_amount
FROM priced GROUP BY 1"""
