from comptoir.plans import experiments
from tests.oracle import duckdb_rows


def test_treatments_against_control(spark, sf01):
    rows = {r["group_name"]: r for r in experiments.ab_comparison(spark, sf01).collect()}
    _, want = duckdb_rows(sf01, f"""
        WITH exposed AS (
          SELECT t.* FROM read_parquet('{sf01}/treatments.parquet') t JOIN customers c ON t.customer_id = c.customer_id
          WHERE treatment IS NOT NULL AND exposed_on IS NOT NULL AND (signup_date IS NULL OR signup_date <= exposed_on))
        SELECT e.treatment, count(DISTINCT e.customer_id), count(DISTINCT v.customer_id)
        FROM exposed e LEFT JOIN (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at, quantity, status) AS rn
                         FROM order_lines) o WHERE rn = 1 AND status = 'Confirmée') v
          ON v.customer_id = e.customer_id AND v.order_date >= e.exposed_on
        GROUP BY 1""")
    assert {name: (r["customers"], r["buyers"]) for name, r in rows.items()} == {t: (n, b) for t, n, b in want}
    assert rows["témoin"]["t_stat"] is None and 0 <= rows["remise"]["p_value"] <= 1
