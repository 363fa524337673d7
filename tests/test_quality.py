import pytest

from comptoir.plans import quality, quality_sql
from tests.oracle import assert_same

CASES = [
    (quality.audit_dim_customer, quality_sql.AUDIT_DIM_CUSTOMER_SQL),
    (quality.audit_dim_product, quality_sql.AUDIT_DIM_PRODUCT_SQL),
    (quality.audit_fact_orders, quality_sql.AUDIT_FACT_ORDERS_SQL),
    (quality.audit_rfm_segments, quality_sql.AUDIT_RFM_SEGMENTS_SQL),
    (quality.first_errors, quality_sql.FIRST_ERRORS_SQL),
    (quality.audit_quick_sample, quality_sql.AUDIT_QUICK_SAMPLE_SQL),
    (quality.audit_source_orders, quality_sql.AUDIT_SOURCE_ORDERS_SQL),
    (quality.check_primary_keys, quality_sql.CHECK_PRIMARY_KEYS_SQL),
    (quality.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_column_limits, quality_sql.CHECK_COLUMN_LIMITS_SQL),
    (quality.order_version_conflicts, quality_sql.ORDER_VERSION_CONFLICTS_SQL),
    (quality.late_order_counts, quality_sql.LATE_ORDER_COUNTS_SQL),
    (quality.check_customer_emails, quality_sql.CHECK_CUSTOMER_EMAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_data_quality_audit_counts_and_side_tables(spark, sf001, tmp_path):
    from tests.oracle import duckdb_rows
    out = str(tmp_path / "audit")
    got = {r["table_name"]: (r["valid"], r["invalid"], r["total"])
           for r in quality.data_quality_audit(spark, sf001, out).collect()}
    for name, sql in [("dim_customer", quality_sql.AUDIT_DIM_CUSTOMER_SQL),
                      ("dim_product", quality_sql.AUDIT_DIM_PRODUCT_SQL),
                      ("fact_orders", quality_sql.AUDIT_FACT_ORDERS_SQL),
                      ("rfm_segments", quality_sql.AUDIT_RFM_SEGMENTS_SQL)]:
        _, failing = duckdb_rows(sf001, sql)
        valid, invalid, total = got[name]
        assert invalid == len(failing) and valid + invalid == total
    firsts = spark.read.parquet(f"{out}/first_failures").groupBy("table_name").count().collect()
    assert all(r["count"] <= 5 for r in firsts)
    written = spark.read.parquet(f"{out}/failures_fact_orders").count()
    assert written == got["fact_orders"][1]


def test_audit_of_a_shop_without_orders(spark, sf001, tmp_path):
    for name in ("products", "customers", "order_lines"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name == "order_lines" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r["table_name"]: r for r in quality.data_quality_audit(spark, str(tmp_path)).collect()}
    assert len(found) == 4 and found["dim_customer"]["total"] == 150
    assert found["fact_orders"]["total"] == found["rfm_segments"]["total"] == 0
