import datetime as dt
from decimal import Decimal

import pytest

from comptoir.plans import history

SCHEMA = "customer_id long, name string, email string, city string, category string, phone string"
DAYS = [dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1)]


def _register(spark, *cities):
    """A register made up for the test: customers by id with their city."""
    return spark.createDataFrame([(i, f"n{i}", None, city, "Standard", "extra") for i, city in cities], SCHEMA)


def _stored(spark, folder):
    rows = history.read_history(spark, folder).select("customer_id", "city", "valid_from", "valid_to").collect()
    return sorted(map(tuple, rows), key=str)


def test_versions_follow_the_snapshots(spark, tmp_path):
    folder = f"{tmp_path}/history"
    assert _stored(spark, folder) == []
    history.load_snapshot(_register(spark, (1, "Lyon"), (2, None), (3, "Nice"), (None, "Lille")), folder, DAYS[0])
    history.load_snapshot(_register(spark, (1, "Paris"), (2, None), (4, "Metz"), (4, "Metz")), folder, DAYS[1])
    last = _register(spark, (1, "Lyon"), (2, "Brest"), (3, "Nice"), (4, "Metz"))
    want = [(1, "Lyon", DAYS[0], DAYS[1]), (1, "Lyon", DAYS[2], None), (1, "Paris", DAYS[1], DAYS[2]),
            (2, "Brest", DAYS[2], None), (2, None, DAYS[0], DAYS[2]), (3, "Nice", DAYS[0], None), (4, "Metz", DAYS[1], None)]
    for _ in range(2):  # loading the last snapshot again changes nothing
        history.load_snapshot(last, folder, DAYS[2])
        assert _stored(spark, folder) == sorted(want, key=str)
    history.load_snapshot(last, folder, dt.date(2026, 2, 1))
    assert _stored(spark, folder) == sorted(want, key=str)
    with pytest.raises(ValueError):
        history.load_snapshot(last, folder, DAYS[1])


def test_a_corrected_snapshot_replaces_the_first(spark, tmp_path):
    folder = f"{tmp_path}/history"
    history.load_snapshot(_register(spark, (1, "Lyon")), folder, DAYS[0])
    history.load_snapshot(_register(spark, (1, "Paris"), (2, "Nice")), folder, DAYS[1])
    history.load_snapshot(_register(spark, (1, "Lyon")), folder, DAYS[1])
    assert _stored(spark, folder) == [(1, "Lyon", DAYS[0], None)]


def test_sales_go_to_the_version_of_their_day(spark):
    versions = spark.createDataFrame(
        [(1, "a", None, "Lyon", None, DAYS[0], DAYS[1]), (1, "a", None, "Nice", None, DAYS[1], None), (2, "b", None, None, None, DAYS[0], None)],
        history.VERSIONS)
    orders = spark.createDataFrame(
        [(1, key, status, Decimal(amount)) for key, status, amount in [
            (20230505, 1, 1), (20241231, 1, 2), (20250101, 1, 4), (20250101, 1, 8), (20250101, 2, 16), (None, 1, 32)]]
        + [(None, 20250101, 1, Decimal(64))],
        "customer_id long, date_key int, status_key int, net_amount decimal(10,2)")
    rows = {(r["customer_id"], r["city"]): (r["orders"], r["net_amount"]) for r in history.sales_by_version(versions, orders).collect()}
    assert rows == {(1, "Lyon"): (2, Decimal(3)), (1, "Nice"): (2, Decimal(12)), (2, None): (0, Decimal(0))}
