"""SQL statements of the RFM feature profiles (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.plans.star_sql import with_star

_LONG = """,
feature_values AS (
  SELECT 'recency' AS feature, CAST(recency AS DOUBLE) AS value FROM rfm_features
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm_features
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM rfm_features
)"""

_Z = """,
clean AS (
  SELECT customer_key, CAST(recency AS DOUBLE) AS r, CAST(frequency AS DOUBLE) AS f,
         CAST(monetary AS DOUBLE) AS m FROM rfm_features
),
moments AS (
  SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
         avg(m) AS mm, stddev_pop(m) AS sm FROM clean
),
zscores AS (
  SELECT customer_key,
         CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
         CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
         CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary
  FROM clean, moments
)"""

DESCRIBE_FEATURES_SQL = with_star(_LONG + """
SELECT feature, count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM feature_values GROUP BY feature""")

FEATURE_NULL_COUNTS_SQL = with_star("\nSELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls FROM rfm_features"
    for c in ["customer_key", "name", "city", "category", "tenure_months", "recency", "frequency", "monetary"])
    + ") counts")

_EDGE_HITS = " + ".join(f"CASE WHEN v.value >= r.lo0 + {b} * r.w THEN 1 ELSE 0 END" for b in range(1, 20))

FEATURE_HISTOGRAMS_SQL = with_star(_LONG + f""",
ranges AS (
  SELECT feature, lo0, (hi0 - lo0) / 20 AS w FROM (
    SELECT feature,
           CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
           CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0
    FROM feature_values GROUP BY feature) mm
),
counted AS (
  SELECT v.feature, CAST(1 + {_EDGE_HITS} AS INTEGER) AS bin, count(*) AS n
  FROM feature_values v JOIN ranges r ON v.feature = r.feature GROUP BY 1, 2
)
SELECT r.feature, CAST(b.bin AS INTEGER) AS bin, r.lo0 + (b.bin - 1) * r.w AS lo, r.lo0 + b.bin * r.w AS hi,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n
FROM ranges r CROSS JOIN (SELECT unnest(range(1, 21)) AS bin) b
LEFT JOIN counted c ON c.feature = r.feature AND c.bin = b.bin""")

STANDARDIZE_FEATURES_SQL = with_star(_Z + "\nSELECT * FROM zscores")

RFM_OUTLIERS_ZSCORE_SQL = with_star(_Z + """
SELECT * FROM (
  SELECT customer_key, z_recency, z_frequency, z_monetary,
         list_filter([CASE WHEN abs(z_recency) > 3 THEN 'recency' END,
                      CASE WHEN abs(z_frequency) > 3 THEN 'frequency' END,
                      CASE WHEN abs(z_monetary) > 3 THEN 'monetary' END], lambda x: x IS NOT NULL)
           AS outlier_features
  FROM zscores) flagged
WHERE len(outlier_features) > 0""")

RFM_OUTLIERS_IQR_SQL = with_star(""",
buyers AS (SELECT customer_key, frequency, monetary FROM rfm_features WHERE frequency > 0),
quartiles AS (
  SELECT quantile_cont(CAST(frequency AS DOUBLE), 0.25) AS f1, quantile_cont(CAST(frequency AS DOUBLE), 0.75) AS f3,
         quantile_cont(CAST(monetary AS DOUBLE), 0.25) AS m1, quantile_cont(CAST(monetary AS DOUBLE), 0.75) AS m3
  FROM buyers
)
SELECT * FROM (
  SELECT customer_key, frequency, monetary,
         list_filter([CASE WHEN frequency < f1 - 1.5 * (f3 - f1) OR frequency > f3 + 1.5 * (f3 - f1)
                           THEN 'frequency' END,
                      CASE WHEN monetary < m1 - 1.5 * (m3 - m1) OR monetary > m3 + 1.5 * (m3 - m1)
                           THEN 'monetary' END], lambda x: x IS NOT NULL) AS outlier_features
  FROM buyers, quartiles) flagged
WHERE len(outlier_features) > 0""")


_THRESHOLDS = ", ".join(f"quantile_cont(CAST({f} AS DOUBLE), {p}) AS {f[0]}{i}"
                        for f in ["recency", "frequency", "monetary"]
                        for i, p in enumerate([0.2, 0.4, 0.6, 0.8], start=1))


def _score(f: str) -> str:
    hits = " + ".join(f"CASE WHEN CAST({f} AS DOUBLE) > {f[0]}{i} THEN 1 ELSE 0 END" for i in range(1, 5))
    return f"(1 + {hits})"


RFM_SCORES_SQL = with_star(f""",
thresholds AS (SELECT {_THRESHOLDS} FROM rfm_features),
scored AS (
  SELECT customer_key, recency, frequency, monetary,
         CAST(6 - {_score("recency")} AS INTEGER) AS recency_score,
         CAST({_score("frequency")} AS INTEGER) AS frequency_score,
         CAST({_score("monetary")} AS INTEGER) AS monetary_score
  FROM rfm_features, thresholds
)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR)
          AS rfm_cell
FROM scored""")
