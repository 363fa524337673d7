"""Operators checked against brute-force versions on rows built here."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.operators import  facts, quality, stats, versions
from comptoir.operators.keys import assign_dense_keys, number_rows

ORDER_SCHEMA = ("order_id long, customer_id long, product_id long, quantity int, order_date date, status string, "
                "discount_pct decimal(5,2), ingested_at timestamp")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=300, unique=True),
       st.integers(min_value=0, max_value=1000))
def test_dense_keys_equal_ranks(spark, ids, start):
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string").repartition(5)
    got = {r["id"]: r["k"] for r in assign_dense_keys(df, "id", "k", start_after=start, ranges=4).collect()}
    assert got == {i: start + rank + 1 for rank, i in enumerate(sorted(ids))}


def test_dense_keys_descending_with_ties(spark):
    rows = [(1, 5.0), (2, 5.0), (3, 9.0), (4, 0.0), (5, 0.0), (6, 0.0), (7, 7.5)]
    df = spark.createDataFrame(rows, "key long, m double")
    got = {r["key"]: r["rank"] for r in
           assign_dense_keys(df, ["m", "key"], "rank", descending_lead=True, ranges=3).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {key: i + 1 for i, (key, _) in enumerate(expected)}


def _ts(h):
    return dt.datetime(2024, 1, 1, h, 0, 0)


def test_first_versions_ties_nulls_and_copies(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, 10, 100, 2, d, "Confirmée", Decimal("0"), _ts(1)),
        (1, 10, 100, 2, d, "Confirmée", Decimal("0"), _ts(1)),      # exact copy
        (1, 10, 100, 5, d, "Confirmée", Decimal("0"), _ts(3)),      # later edit
        (2, 11, 101, None, d, "Annulée", Decimal("0"), _ts(2)),
        (2, 11, 101, 3, d, "Annulée", Decimal("0"), _ts(2)),        # same instant: quantity 3 beats NULL
        (3, 12, 102, 1, d, "En attente", None, _ts(4)),
        (3, 12, 102, 1, d, "Annulée", None, _ts(4)),                # same instant: status order
    ]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = {r["order_id"]: (r["quantity"], r["status"]) for r in versions.first_versions(df).collect()}
    assert got == {1: (2, "Confirmée"), 2: (3, "Annulée"), 3: (1, "Annulée")}
    conflicts = {r["order_id"]: (r["versions"], r["deliveries"]) for r in versions.version_conflicts(df).collect()}
    assert conflicts == {1: (2, 3), 2: (2, 2), 3: (2, 2)}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.integers(0, 50, 500), np.full(300, 999), rng.normal(100, 30, 200).round(2)])
    df = spark.createDataFrame([(float(v), float(v) * 2) for v in values], "recency double, frequency double")
    q = stats.exact_quantiles(df, ["recency", "frequency"], [0.0, 0.25, 0.5, 0.75, 1.0], accuracy=100)
    for p in [0.0, 0.25, 0.5, 0.75, 1.0]:
        assert q["recency"][p] == pytest.approx(float(np.quantile(values, p)), abs=1e-9)
        assert q["frequency"][p] == pytest.approx(float(np.quantile(values * 2, p)), abs=1e-9)


def test_histograms_match_numpy_and_constant_feature(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(10, 400)
    df = spark.createDataFrame([(float(v), 5.0) for v in values], "recency double, frequency double")
    rows = stats.histograms(df, ["recency", "frequency"]).collect()
    rec = [r["n"] for r in sorted((r for r in rows if r["feature"] == "recency"), key=lambda r: r["bin"])]
    counts, _ = np.histogram(values, bins=20)
    assert rec == list(counts)
    const = {r["bin"]: r["n"] for r in rows if r["feature"] == "frequency"}
    assert const[11] == 400 and sum(const.values()) == 400


def test_contract_type_and_bound_rules(spark):
    contract = quality.Contract("t", "id", [
        quality.Field("id", "int", gt=0),
        quality.Field("amount", "float", ge=0),
        quality.Field("qty", "int"),
        quality.Field("label", "str", min_length=1),
        quality.Field("missing", "str", required=False),
    ])
    rows = [(1, 3.0, "3", " "), (2, float("nan"), "3.5", ""), (0, -1.0, None, None), (4, 0.0, "x", "ok")]
    df = spark.createDataFrame(rows, "id long, amount double, qty string, label string")
    got = {r["id"]: r["failed"] for r in quality.audit(df, contract).collect()}
    assert got == {1: [], 2: ["amount", "label", "qty"], 0: ["amount", "id", "label", "qty"], 4: ["qty"]}
    doubles = spark.createDataFrame([(1, 3.0), (2, 3.5)], "id long, qty double")
    int_contract = quality.Contract("t", "id", [quality.Field("qty", "int")])
    assert {r["id"]: r["failed"] for r in quality.audit(doubles, int_contract).collect()} == {1: [], 2: ["qty"]}
    empty = spark.createDataFrame([], "id long, amount double, qty string, label string")
    s = quality.summary(empty, contract).first()
    assert (s["valid"], s["invalid"], s["total"]) == (0, 0, 0)


def test_contract_plan_has_no_shuffle_or_python(spark):
    df = spark.range(100).select(F.col("id").alias("customer_key"), F.lit("n").alias("name"),
                                 F.lit(1).alias("segment"), F.lit("s").alias("segment_name"),
                                 F.lit(1).alias("recency"), F.lit(1).alias("frequency"),
                                 F.lit(Decimal("1.00")).alias("monetary"))
    plan = quality.audit(df, quality.RFM_SEGMENTS_CONTRACT)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_exact_quantiles_narrow_wide_brackets(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(0, 1, 3000), np.full(500, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "recency double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    # A coarse sketch and a tiny window force the narrowing path.
    q = stats.exact_quantiles(df, ["recency"], probs, accuracy=20, max_window=50)
    for p in probs:
        assert q["recency"][p] == pytest.approx(float(np.quantile(values, p)), abs=1e-12)


_STATUSES = ["Confirmée", "Annulée", "En attente", "confirmée", None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from([None, 1, 2]), st.sampled_from([None, 10]),
                          st.sampled_from([None, 0, 1, 3]), st.sampled_from(_STATUSES),
                          st.sampled_from([None, "0.00", "12.50"]), st.integers(0, 3)),
                min_size=1, max_size=40))
def test_first_versions_match_brute_force(spark, raw):
    d = dt.date(2024, 1, 1)
    rows = [(o, c, p, q, d, s, None if disc is None else Decimal(disc), _ts(h)) for o, c, p, q, s, disc, h in raw]
    got = sorted(tuple(r) for r in versions.first_versions(spark.createDataFrame(rows, ORDER_SCHEMA)).collect())

    def rank(r):
        def nl(v):
            return (v is None, v if v is not None else 0)
        return (r[7], nl(r[3]), (r[5] is None, r[5] or ""), nl(r[6]), nl(r[1]), nl(r[2]), nl(r[4]))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) < rank(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values())


@settings(max_examples=25, deadline=None)
@given(st.integers(0, 499), st.integers(0, 99_999_99), st.integers(0, 10_000), st.integers(0, 99_999_99))
def test_amounts_are_exact_and_rounded_once(spark, q, price_cents, disc_bp, cost_cents):
    from decimal import ROUND_HALF_UP

    from comptoir.functions import money
    price, cost = Decimal(price_cents) / 100, Decimal(cost_cents) / 100
    disc = Decimal(disc_bp) / 100
    df = spark.createDataFrame([(q, price, disc, cost)],
                               "q int, p decimal(10,2), d decimal(5,2), c decimal(10,2)")
    net, margin = money.order_amounts(F.col("q"), F.col("p"), F.col("d"), F.col("c"))
    try:
        got = df.select(net, margin).first()
    except Exception:
        # Amounts beyond decimal(10,2) must fail, not wrap or turn NULL.
        exact = q * price * (1 - disc / 100)
        assert abs(exact) >= Decimal("99999999.995") or abs(exact - q * cost) >= Decimal("99999999.995")
        return
    exact = q * price * (1 - disc / 100)
    assert got[0] == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got[1] == (exact - q * cost).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_dense_keys_split_heavy_ties(spark):
    # A third of the rows share the leading value; the tie is cut on the second column.
    rows = [(k, 0.0) for k in range(1, 301)] + [(k, float(k % 17)) for k in range(301, 901)]
    df = spark.createDataFrame(rows, "key long, m double")
    got = {r["key"]: r["rank"] for r in
           assign_dense_keys(df, ["m", "key"], "rank", descending_lead=True, ranges=6).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {key: i + 1 for i, (key, _) in enumerate(expected)}
    from comptoir.operators.keys import quantile_points
    points = quantile_points(df, -F.col("m"), 6)
    assert points.count(0.0) >= 2


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 10**6)), min_size=1, max_size=200, unique_by=lambda t: t[1]))
def test_dense_keys_ranks_with_ties_property(spark, pairs):
    df = spark.createDataFrame([(k, float(m)) for m, k in pairs], "key long, m double")
    got = {r["key"]: r["rank"] for r in
           assign_dense_keys(df, ["m", "key"], "rank", descending_lead=True, ranges=5).collect()}
    expected = sorted(((k, m) for m, k in pairs), key=lambda r: (-r[1], r[0]))
    assert got == {key: i + 1 for i, (key, _) in enumerate(expected)}


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_rows_are_numbered_in_order_over_all_parts(spark, rows):
    ids = spark.range(rows).select((F.col("id") * 7 - 900).alias("id"), F.lit("x").alias("count"))
    got = number_rows(ids.repartition(5), "id", "k", start_after=10)
    assert got.columns == ["k", "id", "count"]
    assert sorted((r["id"], r["k"]) for r in got.collect()) == [(i * 7 - 900, 11 + i) for i in range(rows)]


def test_a_large_log_is_dealt_to_more_tasks_and_numbered_in_order(spark, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 100)
    # 3,000 orders in reverse, and one more that is delivered 1,500 times.
    log = spark.range(4500).select(
        F.greatest(F.lit(3001) - F.col("id"), F.lit(1)).alias("order_id"), F.lit(1).cast("long").alias("customer_id"),
        F.lit(1).cast("long").alias("product_id"), F.col("id").cast("int").alias("quantity"), F.lit(dt.date(2024, 1, 1)).alias("order_date"),
        F.lit("Confirmée").alias("status"), F.lit(0).cast("decimal(5,2)").alias("discount_pct"),
        F.timestamp_seconds(F.lit(10_000) - F.col("id")).alias("ingested_at"))
    expected = [(1, 4499)] + [(i, 3001 - i) for i in range(2, 3002)]
    first = versions.first_versions(log)
    assert first.rdd.getNumPartitions() == 45
    assert sorted((r["order_id"], r["quantity"]) for r in first.collect()) == expected
    numbered = number_rows(versions.first_versions(log, in_order=True), "order_id", "k", in_order=True)
    assert sorted((r["k"], r["order_id"], r["quantity"]) for r in numbered.collect()) == [(i, i, q) for i, q in expected]


def test_orders_are_not_sorted_to_join_large_lookups(spark, monkeypatch):
    orders = spark.createDataFrame([(1, 7, 5, 2, dt.date(2025, 3, 1), "Confirmée", None), (2, None, 9, 1, None, None, None)],
                                   "order_id long, customer_id long, product_id long, quantity int, order_date date, status string, "
                                   "discount_pct decimal(5,2)")
    customers = spark.createDataFrame([(7, 1)], "customer_id long, customer_key long")
    products = spark.createDataFrame([(5, 3, Decimal("2.50"), Decimal("1.00"))],
                                     "product_id long, product_key long, price decimal(10,2), unit_cost decimal(10,2)")

    def joined():
        keyed = facts.product_lookup(products.select("product_id", "product_key"), products)
        return facts.order_facts_unkeyed(orders, customers, keyed)

    small = joined().collect()
    monkeypatch.setattr(facts, "SENT_ROWS", 0)
    plan = joined()._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2
    assert sorted(joined().collect()) == sorted(small)
    assert [(r["order_id"], r["customer_key"], r["product_key"], r["status_key"], r["net_amount"]) for r in sorted(small)] == [
        (1, 1, 3, 1, Decimal("5.00")), (2, None, None, None, Decimal("0.00"))]
