"""Dense surrogate keys and ranks without a single-task global sort.

A global ``row_number()`` over the whole table runs in one task. Instead the
leading sort column is cut into ranges at approximate quantiles, rows are
numbered within each range (one task per range), and each range is shifted
by the number of rows in the ranges before it. The split points are computed
once and baked into the plan as literals, so recomputing the frame after a
lost executor gives the same keys.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.session import materialize

_BUCKET = "__key_range"
_ROW = "__key_row"
_LEAD = "__key_lead"
_IDX = "__key_index"


def quantile_points(df: DataFrame, lead: Column, ranges: int) -> list[float]:
    """Approximate quantiles of ``lead`` (as double) at 1/ranges .. (ranges-1)/ranges, repeats kept.

    A value repeated in the list holds more than one range's share of the
    rows: a heavy tie.
    """
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    accuracy = max(10_000, 20 * ranges)
    row = df.agg(F.percentile_approx(lead.cast("double"), probs, accuracy).alias("q")).first()
    values = row["q"] if row is not None and row["q"] is not None else []
    return [float(v) for v in values if v is not None]


def _with_bucket(df: DataFrame, lead: Column, second: Column | None, splits: list[float],
                 sub_splits: dict[float, list[float]]) -> DataFrame:
    """``df`` plus the range id of each row, heavy ties of the lead split again on the second column.

    Rows fall into [split_i, split_i+1) ranges of the lead, found by binary
    search over the split points. Inside the range that starts at a heavy
    value v, rows with lead = v are cut again by quantiles of the second
    column and the rows after v come last, so ids stay in sort order.
    """
    if not splits:
        return df.withColumn(_BUCKET, F.lit(0).cast("long"))
    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol=_LEAD, outputCol=_IDX)
    indexed = bucketizer.transform(df.withColumn(_LEAD, lead))
    idx = F.col(_IDX).cast("long")
    if not sub_splits or second is None:
        return indexed.withColumn(_BUCKET, idx).drop(_LEAD, _IDX)
    width = max(len(v) for v in sub_splits.values()) + 2
    sub = F.lit(0)
    for v, cuts in sub_splits.items():
        inside = F.lit(0)
        for c in cuts:
            inside = inside + (second >= F.lit(c)).cast("int")
        sub = F.when(F.col(_LEAD) == F.lit(v), inside).when(
            idx == F.lit(splits.index(v) + 1), F.lit(width - 1)).otherwise(sub)
    return indexed.withColumn(_BUCKET, idx * width + sub).drop(_LEAD, _IDX)


def assign_dense_keys(df: DataFrame, order_col: str | list[str], key_col: str, start_after: int = 0,
                      ranges: int | None = None, descending_lead: bool = False,
                      keys: DataFrame | None = None) -> DataFrame:
    """Add ``key_col`` = ``start_after + 1 .. start_after + n`` in the order of ``order_col``.

    ``order_col`` is one column or a list whose combination is unique and
    not NULL; ranges are cut on the first column (descending when
    ``descending_lead``), and a value of it shared by many rows (say every
    customer who never bought, at spend 0) is cut again on the second
    column, so no tie lands whole in one task. ``ranges`` defaults to the
    session's shuffle partition count; each range is numbered by one task.

    ``keys`` optionally gives a cheaper frame holding exactly the same values
    of the leading column, one row per row of ``df`` (for instance the
    distinct ids of a source column); the split points and the per-range
    counts are then computed from it instead of re-running ``df``'s plan.
    """
    order_cols = [order_col] if isinstance(order_col, str) else list(order_col)
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizing = keys if keys is not None else df.select(*order_cols)
    lead = F.col(order_cols[0]).cast("double")
    if descending_lead:
        lead = -lead
    points = quantile_points(sizing, lead, ranges)
    splits = sorted(set(points))
    second = None
    sub_splits: dict[float, list[float]] = {}
    heavy = {v: points.count(v) for v in splits if points.count(v) > 1}
    if heavy and len(order_cols) > 1 and order_cols[1] in sizing.columns:
        second = F.col(order_cols[1]).cast("double")
        parts = max(heavy.values()) + 1
        probs = [i / parts for i in range(1, parts)]
        rows = (sizing.filter(lead.isin(list(heavy))).groupBy(lead.alias("v"))
                .agg(F.percentile_approx(second, probs, max(10_000, 20 * parts)).alias("q")).collect())
        sub_splits = {float(r["v"]): sorted(set(float(x) for x in r["q"])) for r in rows}
    # Row counts per range (a few numbers), turned into start offsets.
    counts = _with_bucket(sizing, lead, second, splits, sub_splits).groupBy(_BUCKET).agg(
        F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _BUCKET,
        (F.sum("__n").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1))
         ).alias("__offset"))
    sort = [F.col(order_cols[0]).desc() if descending_lead else F.col(order_cols[0])] + \
        [F.col(c) for c in order_cols[1:]]
    numbered = _with_bucket(df, lead, second, splits, sub_splits).withColumn(
        _ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*sort)))
    keyed = numbered.join(F.broadcast(offsets), _BUCKET, "left")
    key = (F.lit(start_after) + F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_ROW)).cast("long")
    cols = [c for c in df.columns if c != key_col]
    return keyed.select(key.alias(key_col), *cols)


def number_rows(df: DataFrame, order_col: str, key_col: str, start_after: int = 0, in_order: bool = False) -> DataFrame:
    """Add ``key_col`` = ``start_after + 1 .. start_after + n`` in the order of ``order_col``, in one shuffle.

    For tables whose plan is costly to run again: the rows are range-partitioned
    and written once with their place (part and row within it), and a key is
    that row number plus the rows of all parts before. ``order_col`` must be
    unique and not NULL. Rows whose partitions follow each other by it
    already (``in_order``) are not shuffled.
    """
    ranged = df if in_order else df.repartitionByRange(order_col)
    placed = materialize(ranged.sortWithinPartitions(order_col)
                         .withColumn(_ROW, F.monotonically_increasing_id()), "numbered-rows")
    # monotonically_increasing_id holds the part above bit 33 and the row within it below.
    part, row = F.shiftright(_ROW, 33), F.col(_ROW).bitwiseAND((1 << 33) - 1)
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias(_BUCKET)).count()
               .select(_BUCKET, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset")))
    key = F.lit(start_after + 1).cast("long") + F.col("__offset") + row
    return placed.withColumn(_BUCKET, part).join(F.broadcast(offsets), _BUCKET).select(
        key.alias(key_col), *[c for c in df.columns if c != key_col])
