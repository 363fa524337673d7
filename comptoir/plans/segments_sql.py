"""SQL statements of the rule-based segment reports (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.plans.profiling_sql import _Z
from comptoir.plans.star_sql import with_star

_SEGMENTED = """,
clustered AS (
  SELECT *, CAST(CASE WHEN frequency = 0 THEN 0 WHEN recency <= 90 THEN 1 WHEN recency <= 365 THEN 2
                      ELSE 3 END AS INTEGER) AS cluster
  FROM rfm_features
),
ranking AS (
  SELECT cluster, mean_monetary,
         CAST(row_number() OVER (ORDER BY mean_monetary DESC, first_key) - 1 AS INTEGER) AS segment
  FROM (SELECT cluster, avg(CAST(monetary AS DOUBLE)) AS mean_monetary, min(customer_key) AS first_key
        FROM clustered GROUP BY cluster) per_cluster
),
named AS (
  SELECT cluster, mean_monetary, segment,
         ['👑 Champions', '📈 Fidèles', '👋 Nouveaux/Récents', '⚠️ À risque'][segment + 1] AS segment_name
  FROM ranking
),
segmented AS (
  SELECT c.*, n.segment, n.segment_name FROM clustered c JOIN named n ON c.cluster = n.cluster
)"""

RANK_CLUSTERS_SQL = with_star(_SEGMENTED + "\nSELECT cluster, mean_monetary, segment, segment_name FROM named")

SEGMENT_PROFILE_SQL = with_star(_SEGMENTED + """
SELECT segment,
       round_even(avg(CAST(recency AS DOUBLE)), 2) AS recency_mean,
       round_even(stddev_samp(CAST(recency AS DOUBLE)), 2) AS recency_std,
       round_even(avg(CAST(frequency AS DOUBLE)), 2) AS frequency_mean,
       round_even(stddev_samp(CAST(frequency AS DOUBLE)), 2) AS frequency_std,
       round_even(avg(CAST(monetary AS DOUBLE)), 2) AS monetary_mean,
       round_even(stddev_samp(CAST(monetary AS DOUBLE)), 2) AS monetary_std,
       count(*)::BIGINT AS customers,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM segmented GROUP BY segment""")

SEGMENT_SHARE_SQL = with_star(_SEGMENTED + """
SELECT segment, segment_name, count(*)::BIGINT AS customers,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 1) AS pct
FROM segmented GROUP BY segment, segment_name""")

SEGMENT_POINTS_SQL = with_star(_SEGMENTED + """
SELECT customer_key, segment, segment_name, recency, frequency, monetary FROM segmented""")

SEGMENT_REPORT_SQL = with_star(_SEGMENTED + """,
per_segment AS (
  SELECT segment, segment_name, count(*) AS n, avg(CAST(monetary AS DOUBLE)) AS mean_monetary,
         sum(count(*)) OVER () AS total
  FROM segmented GROUP BY segment, segment_name
)
SELECT * FROM (
  SELECT 1 AS line_no, '📊 RAPPORT SEGMENTATION RFM' AS line
  UNION ALL SELECT 2, repeat('=', 27)
  UNION ALL SELECT 3, 'Date: 2026-01-01'
  UNION ALL SELECT 4, 'Total clients analysés: ' || CAST((SELECT count(*) FROM segmented) AS VARCHAR)
  UNION ALL SELECT 5, 'RÉPARTITION DES SEGMENTS:'
  UNION ALL SELECT CAST(segment + 6 AS INTEGER),
                   printf('%s: %d clients (%.1f%%) - %.2f€ en moyenne', segment_name, n,
                          round_even(n * 100.0 / total, 1), round_even(mean_monetary, 2))
  FROM per_segment) lines""")

_POINTS = _Z + """,
clustered AS (
  SELECT customer_key, CAST(CASE WHEN frequency = 0 THEN 0 WHEN recency <= 90 THEN 1 WHEN recency <= 365 THEN 2
                                 ELSE 3 END AS INTEGER) AS cluster
  FROM rfm_features
),
points AS (
  SELECT z.customer_key, z.z_recency AS x, z.z_frequency AS y, z.z_monetary AS w, c.cluster
  FROM zscores z JOIN clustered c ON z.customer_key = c.customer_key
)"""

CLUSTER_INERTIA_SQL = with_star(_POINTS + """,
centres AS (SELECT cluster, avg(x) AS cx, avg(y) AS cy, avg(w) AS cw FROM points GROUP BY cluster)
SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy) + (w - cw) * (w - cw)) AS inertia,
       CAST((SELECT count(*) FROM centres) AS INTEGER) AS clusters, count(*)::BIGINT AS customers
FROM points p JOIN centres c ON p.cluster = c.cluster""")

SILHOUETTE_EXACT_SQL = with_star(_POINTS + """,
sizes AS (SELECT cluster, count(*) AS n FROM points GROUP BY cluster),
sums AS (
  SELECT a.customer_key, a.cluster AS own, b.cluster AS other,
         sum(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.w - b.w) * (a.w - b.w))) AS s
  FROM points a, points b GROUP BY 1, 2, 3
),
ab AS (
  SELECT s.customer_key,
         max(CASE WHEN s.other = s.own THEN z.n END) AS own_n,
         max(CASE WHEN s.other = s.own THEN s.s / greatest(z.n - 1, 1) END) AS a,
         min(CASE WHEN s.other <> s.own THEN s.s / z.n END) AS b
  FROM sums s JOIN sizes z ON z.cluster = s.other GROUP BY s.customer_key
)
SELECT avg(CASE WHEN own_n <= 1 OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette,
       count(*)::BIGINT AS customers
FROM ab""")


def _snapshot(label: str, day: str) -> str:
    return f"""
rfm_{label} AS (
  SELECT d.customer_key, CAST(COALESCE(DATE '{day}' - t.last_date, 999) AS INTEGER) AS recency,
         CAST(COALESCE(t.orders, 0) AS BIGINT) AS frequency, CAST(COALESCE(t.spend, 0) AS DECIMAL(20,2)) AS monetary
  FROM dim_customer d
  LEFT JOIN (SELECT f.customer_key, max(dd.full_date) AS last_date, count(*) AS orders, sum(f.net_amount) AS spend
             FROM fact_orders f JOIN dim_date dd ON f.date_key = dd.date_key
             WHERE f.status_key = 1 AND f.customer_key IS NOT NULL AND dd.full_date < DATE '{day}'
             GROUP BY f.customer_key) t ON d.customer_key = t.customer_key
  WHERE d.signup_date IS NULL OR d.signup_date < DATE '{day}'
),
cl_{label} AS (
  SELECT *, CASE WHEN frequency = 0 THEN 0 WHEN recency <= 90 THEN 1 WHEN recency <= 365 THEN 2 ELSE 3 END
            AS cluster
  FROM rfm_{label}
),
rank_{label} AS (
  SELECT cluster, CAST(row_number() OVER (ORDER BY mean_monetary DESC, first_key) - 1 AS INTEGER) AS segment
  FROM (SELECT cluster, avg(CAST(monetary AS DOUBLE)) AS mean_monetary, min(customer_key) AS first_key
        FROM cl_{label} GROUP BY cluster) g
),
seg_{label} AS (
  SELECT c.customer_key, r.segment,
         ['👑 Champions', '📈 Fidèles', '👋 Nouveaux/Récents', '⚠️ À risque'][r.segment + 1] AS segment_name
  FROM cl_{label} c JOIN rank_{label} r ON c.cluster = r.cluster
)"""


RFM_SEGMENT_MIGRATION_SQL = with_star("," + _snapshot("from", "2025-07-01") + "," + _snapshot("to", "2026-01-01") + """
SELECT a.segment AS from_segment, a.segment_name AS from_name, b.segment AS to_segment, b.segment_name AS to_name,
       count(*)::BIGINT AS customers
FROM seg_from a JOIN seg_to b ON a.customer_key = b.customer_key
GROUP BY 1, 2, 3, 4""")
