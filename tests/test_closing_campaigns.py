import datetime as dt
from decimal import Decimal

import pytest
from comptoir.plans import campaigns, closing, closing_sql
from comptoir.sources import schemas
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_month_close_changes_match_sql(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_same(closing.month_close_changes(spark, source_dir), source_dir, closing_sql.MONTH_CLOSE_CHANGES_SQL)


def test_late_orders_and_later_changes_are_told_apart(spark):
    utc, day = dt.timezone.utc, dt.date(2025, 1, 20)

    def row(order, quantity, status, *arrived):
        return {"order_id": order, "customer_id": 1, "product_id": 1, "quantity": quantity, "order_date": day,
                "status": status, "discount_pct": None, "ingested_at": dt.datetime(*arrived, tzinfo=utc)}

    log = [row(1, 1, "Confirmée", 2025, 1, 21), row(1, 3, "Confirmée", 2025, 2, 1),  # changed at the very close
           row(2, 5, "Confirmée", 2025, 2, 1), row(2, 5, "Confirmée", 2025, 2, 1),  # late, delivered twice
           row(3, 7, "Confirmée", 2025, 1, 22), row(3, 7, "Annulée", 2025, 3, 1)]  # cancelled later
    orders = spark.createDataFrame([[r[f] for f in schemas.ORDER_LINES.fieldNames()] for r in log], schemas.ORDER_LINES)
    products = spark.createDataFrame([(1, Decimal("10.00"))], "product_id long, price decimal(10,2)")
    assert [tuple(r) for r in closing.revenue_changes(orders, products).collect()] == [
        (202501, Decimal("80.00"), Decimal("80.00"), Decimal("50.00"), Decimal("-50.00"))]


def test_an_address_is_written_to_once(spark):
    # Addresses made up for the test.
    customers = spark.createDataFrame(
        [(1, "a@x.fr"), (2, "A@X.fr"), (3, "a@x.FR"), (4, None), (5, "nobody"), (6, "b@x.fr")], "customer_key long, email string")
    segments = spark.createDataFrame(
        [(k, k % 4, f"s{k % 4}", Decimal(m)) for k, m in [(1, 5), (2, 9), (3, 9), (4, 1), (5, 1), (6, 0)]],
        "customer_key long, segment int, segment_name string, monetary decimal(20,2)")
    rows = sorted(map(tuple, campaigns.reachable_customers(segments, customers).collect()))
    assert rows == [(2, "A@X.fr", 2, "s2", "Conversion"), (6, "b@x.fr", 2, "s2", "Conversion")]
