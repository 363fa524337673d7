"""SQL statements of the streaming outputs' final state (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.plans.quality_sql import _FACT_FAILED
from comptoir.plans.star_sql import with_star

_FACTS_WITH_ORIGIN = """,
facts_with_origin AS (
  SELECT f.*, v.customer_id, v.order_date, v.ingested_at
  FROM fact_orders f JOIN first_versions v ON f.order_id = v.order_id
)"""

STREAM_DAILY_REVENUE_SQL = with_star(_FACTS_WITH_ORIGIN + """
SELECT order_date, count(*)::BIGINT AS orders, sum(net_amount)::DECIMAL(20,2) AS net_amount
FROM facts_with_origin WHERE status_key = 1 AND order_date IS NOT NULL GROUP BY order_date""")

STREAM_CUSTOMER_RFM_SQL = with_star(_FACTS_WITH_ORIGIN + """
SELECT customer_id, max(order_date) AS last_order_date, count(*)::BIGINT AS frequency,
       sum(net_amount)::DECIMAL(20,2) AS monetary
FROM facts_with_origin
WHERE status_key = 1 AND order_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id""")

STREAM_AUDIT_COUNTS_SQL = with_star(_FACTS_WITH_ORIGIN + f"""
SELECT ingest_date, count(*) FILTER (WHERE len(failed) = 0)::BIGINT AS valid,
       count(*) FILTER (WHERE len(failed) > 0)::BIGINT AS invalid, count(*)::BIGINT AS total
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, {_FACT_FAILED} AS failed
      FROM facts_with_origin) a
GROUP BY ingest_date""")
