"""SQL statements of the warehouse tables (see :mod:`comptoir.plans.star_sql`)."""

from comptoir.plans.star_sql import with_star

ORDER_FIRST_VERSIONS_SQL = with_star("SELECT * FROM first_versions")
DIM_PRODUCT_SQL = with_star("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = with_star("SELECT * FROM dim_customer")
DIM_CUSTOMER_COMPONENT_TENURE_SQL = with_star(
    "SELECT customer_key, customer_id, tenure_months, tenure_segment, has_email, sales_region FROM dim_customer",
    tenure="component")
FACT_ORDERS_SQL = with_star("SELECT * FROM fact_orders")
FACT_ORDERS_FIRST_LOAD_SQL = with_star("SELECT * FROM fact_orders", null_policy="whole")
RFM_FEATURES_SQL = with_star("SELECT * FROM rfm_features")
