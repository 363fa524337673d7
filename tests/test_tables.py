import pytest

from comptoir.plans import tables, tables_sql
from tests.oracle import assert_same

CASES = [
    (tables.order_first_versions, tables_sql.ORDER_FIRST_VERSIONS_SQL),
    (tables.dim_product, tables_sql.DIM_PRODUCT_SQL),
    (tables.dim_customer, tables_sql.DIM_CUSTOMER_SQL),
    (tables.dim_customer_component_tenure, tables_sql.DIM_CUSTOMER_COMPONENT_TENURE_SQL),
    (tables.fact_orders, tables_sql.FACT_ORDERS_SQL),
    (tables.fact_orders_first_load, tables_sql.FACT_ORDERS_FIRST_LOAD_SQL),
    (tables.rfm_features, tables_sql.RFM_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tables_match_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tables_match_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
