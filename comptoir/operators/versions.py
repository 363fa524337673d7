"""Order versions in the landing log.

The log may deliver an order several times: exact copies, re-sends and
edited versions. An insert-only load keeps the first-ingested version.
Rows are shuffled as they are and sorted once, where they meet. Only an order
that makes up a large part of the log is combined before the shuffle, instead
of landing whole in one task.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log rows that one task sorts, about 170 bytes of memory each.
TASK_ROWS = 2_000_000
ORDER_VALUE_COLS = ["customer_id", "product_id", "quantity", "order_date", "status", "discount_pct"]
# Tie-break order among differing rows ingested at the same instant.
TIE_BREAK_COLS = ["quantity", "status", "discount_pct", "customer_id", "product_id", "order_date"]
ORDER_LINE_COLS = ["order_id", "customer_id", "product_id", "quantity", "order_date",
                   "status", "discount_pct", "ingested_at"]


def _version_rank(columns: list[str], latest: bool = False):
    """Struct whose ascending order is: earliest (or latest) ingested_at, then tie-breaks with NULLs last."""
    parts = [(-F.unix_micros("ingested_at")).alias("age")] if latest else []
    parts.append(F.col("ingested_at").alias("ingested_at"))
    for c in TIE_BREAK_COLS:
        parts += [F.col(c).isNull().alias(f"{c}__null"), F.col(c).alias(c)]
    carried = [F.col(c).alias(c) for c in columns if c not in TIE_BREAK_COLS + ["ingested_at", "order_id"]]
    return F.struct(*parts, *carried)


def _pick(order_lines: DataFrame, latest: bool, *keys: str) -> DataFrame:
    cols = order_lines.columns
    best = order_lines.groupBy("order_id", *keys).agg(F.min(_version_rank(cols, latest)).alias("v"))
    return best.select("order_id", *[F.col(f"v.{c}").alias(c) for c in cols if c != "order_id"])


def _one_version(order_lines: DataFrame, latest: bool, *keys: str, in_order: bool = False) -> DataFrame:
    """One row per order_id and ``keys``; with ``in_order``, partitions follow each other by order_id.

    A larger log is dealt to more tasks, so that none sorts much more than ``TASK_ROWS``.
    """
    place = F.coalesce(F.col("order_id").cast("double"), F.lit(float("-inf")))
    rows, points = order_lines.agg(F.count("*"), F.percentile_approx(place, [i / 1000 for i in range(1, 1000)], 10_000)).first()
    if rows > TASK_ROWS and (frequent := [point for point, times in Counter(points).items() if times > 1]):
        # An order that repeats among the quantiles fills a thousandth of the log: its deliveries are combined in each task first.
        combined = _pick(order_lines.where(place.isin(frequent)), latest, *keys).select(*order_lines.columns)
        order_lines = order_lines.where(~place.isin(frequent)).unionByName(combined)
    tasks = ceil(rows / TASK_ROWS)
    number = [tasks] if tasks > int(order_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    dealt = order_lines.repartitionByRange(*number, "order_id") if in_order else order_lines.repartition(*number, "order_id", *keys)
    return _pick(dealt, latest, *keys)


def first_versions(order_lines: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per order_id: its earliest-ingested version, deterministic on ties.

    With ``in_order``, the partitions follow each other by order_id, for :func:`comptoir.operators.keys.number_rows`.
    """
    return _one_version(order_lines, latest=False, in_order=in_order)


def latest_versions(order_lines: DataFrame) -> DataFrame:
    """One row per order_id: its latest-ingested version; ties are broken as for the first one."""
    return _one_version(order_lines, latest=True)


def all_versions(order_lines: DataFrame) -> DataFrame:
    """One row per order_id and ingested_at, so that an order has one version at any instant; ties as for the first one."""
    return _one_version(order_lines, False, "ingested_at")


def version_conflicts(order_lines: DataFrame) -> DataFrame:
    """Orders delivered with at least two distinct value combinations.

    Distinct combinations are found by first collapsing identical deliveries
    (a partial aggregation on order_id plus the values), so copies of one hot
    order never gather in one task before they are combined.
    """
    combos = (order_lines
              .groupBy("order_id", *ORDER_VALUE_COLS)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.min("ingested_at").alias("first_at"),
                   F.max("ingested_at").alias("last_at")))
    per_order = combos.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("n").alias("deliveries"),
        F.min("first_at").alias("first_ingested_at"),
        F.max("last_at").alias("last_ingested_at"))
    return per_order.filter(F.col("versions") > 1)


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def arrival_lag_by_month(order_lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Orders per order month by how late their first version reached the log.

    lag_days is the number of calendar days from order_date to the UTC date
    of ingested_at; an order is late when lag_days exceeds ``late_after_days``.
    """
    first = first_versions(order_lines).filter(F.col("order_date").isNotNull())
    # The UTC calendar date of the arrival, whatever the session time zone.
    utc_day = utc_date(F.col("ingested_at"))
    lag = F.datediff(utc_day, F.col("order_date"))
    month = (F.year("order_date") * 100 + F.month("order_date")).cast("int")
    return (first.select(month.alias("order_month"), lag.alias("lag_days"))
            .groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("lag_days") > late_after_days).cast("long").alias("late_orders"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))
