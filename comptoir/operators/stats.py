"""Feature statistics: summaries, exact and approximate quantiles, histograms, z-scores.

Exact quantiles are found by selection rather than by gathering a column
into one task: approximate quantiles bracket each target rank, one pass
counts the rows below each bracket and returns the distinct values inside
it with their multiplicities, and the driver reads the exact order
statistic off that short list. Only a bracket's distinct values reach the
driver, never the column.
"""

from __future__ import annotations

import math

from comptoir.sources.io import literal_table

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["recency", "frequency", "monetary"]


def long_format(df: DataFrame, features: list[str], value_col: str = "value") -> DataFrame:
    """(feature, value) rows, one per input row and feature, values as doubles."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias(value_col)) for f in features]))
    return df.select(stacked.alias("s")).select("s.feature", f"s.{value_col}")


def exact_quantiles(df: DataFrame, features: list[str], probs: list[float], accuracy: int = 100_000,
                    max_window: int = 200_000) -> dict[str, dict[float, float]]:
    """Quantiles by linear interpolation at position ``p * (n - 1)`` (0-based), NULLs and NaN ignored.

    Returns ``{feature: {p: value}}``; a feature with no values maps each p to None.
    Each needed order statistic is bracketed by sketch quantiles; a bracket
    holding more than ``max_window`` distinct values is narrowed again with a
    sketch over the bracket alone, so what reaches the driver stays bounded
    whatever the number of rows.
    """
    values = long_format(df, features).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    eps = 1.0 / accuracy
    margins = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-3 * eps, 3 * eps)})
    summary = values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo_all"), F.max("value").alias("hi_all"),
        F.percentile_approx("value", margins, accuracy).alias("q")).collect()
    info = {r["feature"]: r for r in summary}
    result: dict[str, dict[float, float]] = {f: {p: None for p in probs} for f in features}
    # Order statistics needed: (feature, 0-based rank) -> bracket (lo, hi).
    brackets: dict[tuple[str, int], tuple[float, float]] = {}
    for f in features:
        r = info.get(f)
        if r is None or r["n"] == 0:
            continue
        q = dict(zip(margins, r["q"]))
        for p in probs:
            pos = p * (r["n"] - 1)
            lo = r["lo_all"] if p - 3 * eps <= 0 else q[min(1.0, max(0.0, p - 3 * eps))]
            hi = r["hi_all"] if p + 3 * eps >= 1 else q[min(1.0, max(0.0, p + 3 * eps))]
            for k in {math.floor(pos), math.ceil(pos)}:
                brackets[(f, k)] = (lo, hi)
    stats_of = _select_order_statistics(values, info, brackets, accuracy, max_window)
    for f in features:
        r = info.get(f)
        if r is None or r["n"] == 0:
            continue
        for p in probs:
            pos = p * (r["n"] - 1)
            k_lo, k_hi = math.floor(pos), math.ceil(pos)
            v_lo, v_hi = stats_of[(f, k_lo)], stats_of[(f, k_hi)]
            result[f][p] = v_lo + (pos - k_lo) * (v_hi - v_lo)
    return result


def _in_bracket(lo, hi):
    return (F.col("value") >= F.lit(lo)) & (F.col("value") <= F.lit(hi))


def _select_order_statistics(values: DataFrame, info, brackets, accuracy: int, max_window: int) -> dict:
    """The exact k-th smallest value for every (feature, k), given brackets that should contain it."""
    found = {}
    pending = dict(brackets)
    for _ in range(8):
        if not pending:
            return found
        keys = list(pending)
        aggs = []
        for i, (f, k) in enumerate(keys):
            lo, hi = pending[(f, k)]
            in_f = F.col("feature") == f
            aggs += [F.count_if(in_f & (F.col("value") < F.lit(lo))).alias(f"b{i}"),
                     F.count_if(in_f & _in_bracket(lo, hi)).alias(f"c{i}"),
                     F.approx_count_distinct(F.when(in_f & _in_bracket(lo, hi), F.col("value"))).alias(f"d{i}")]
        row = values.agg(*aggs).first()
        small, wide = [], []
        for i, (f, k) in enumerate(keys):
            below, inside, distinct = row[f"b{i}"], row[f"c{i}"], row[f"d{i}"]
            if not (below <= k < below + inside):
                # The sketch missed its guarantee: search the whole range next round.
                pending[(f, k)] = (info[f]["lo_all"], info[f]["hi_all"])
                continue
            (small if distinct <= max_window else wide).append((f, k, below, inside))
        if small:
            cond = None
            for f, k, _, _ in small:
                c = (F.col("feature") == f) & _in_bracket(*pending[(f, k)])
                cond = c if cond is None else (cond | c)
            counted = values.filter(cond).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("m")).collect()
            for f, k, below, _ in small:
                lo, hi = pending[(f, k)]
                inside = sorted((r["value"], r["m"]) for r in counted if r["feature"] == f and lo <= r["value"] <= hi)
                seen = below
                for value, m in inside:
                    if k < seen + m:
                        found[(f, k)] = value
                        break
                    seen += m
                pending.pop((f, k))
        for f, k, below, inside in wide:
            if (f, k) not in pending:
                continue
            lo, hi = pending[(f, k)]
            # Narrow the bracket with a sketch of the bracket's own values.
            rel = (k - below) / max(inside - 1, 1)
            eps = 1.0 / accuracy
            probs = [max(0.0, rel - 3 * eps), min(1.0, rel + 3 * eps)]
            sub = values.filter((F.col("feature") == f) & _in_bracket(lo, hi))
            q = sub.agg(F.percentile_approx("value", probs, accuracy).alias("q")).first()["q"]
            new_lo = lo if probs[0] == 0.0 else q[0]
            new_hi = hi if probs[1] == 1.0 else q[1]
            pending[(f, k)] = (new_lo, new_hi)
    raise RuntimeError("exact quantile selection did not converge")


def describe(df: DataFrame, features: list[str] = FEATURES, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per feature (values as doubles).

    ``exact`` quartiles interpolate linearly between closest ranks;
    otherwise they come from a Greenwald-Khanna sketch whose rank error is at
    most ``n / accuracy``, in one pass with bounded memory.
    """
    spark = df.sparkSession
    values = long_format(df, features)
    stats = values.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
        *([] if exact else [F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q")]))
    if exact:
        q = exact_quantiles(df, features, [0.25, 0.5, 0.75])
        rows = [(f, q[f][0.25], q[f][0.5], q[f][0.75]) for f in features]
        quart = literal_table(spark, rows, "feature string, q25 double, q50 double, q75 double")
        out = stats.join(F.broadcast(quart), "feature")
        cols = ["feature", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    else:
        out = stats.select("*", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                           F.col("q")[2].alias("q75"))
        cols = ["feature", "count", "mean", "min", "q25", "q50", "q75", "max"]
    return out.select(*cols)


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, nulls): NULLs per column, NaN counted for floating columns."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.struct(F.lit(field.name).alias("column_name"),
                              F.count_if(missing).cast("long").alias("nulls")))
    return df.agg(F.array(*exprs).alias("a")).select(F.explode("a").alias("r")).select("r.*")


def histograms(df: DataFrame, features: list[str] = FEATURES, bins: int = 20) -> DataFrame:
    """Equal-width histograms over [min, max] with empty bins kept.

    Bin b covers [min + (b-1)w, min + bw); the last bin also holds max. A
    constant feature is widened to [min - 0.5, max + 0.5]. A value's bin is
    1 plus the number of inner edges it reaches, which matches the edges
    exactly (no floating-point floor).
    """
    spark = df.sparkSession
    values = long_format(df, features).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = values.groupBy("feature").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    lo = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    ranges = ranges.select("feature", lo.alias("lo0"), ((hi - lo) / bins).alias("w"))
    # One row per feature: broadcast is bounded by the number of features.
    with_range = values.join(F.broadcast(ranges), "feature")
    edge_hits = sum((F.col("value") >= F.col("lo0") + b * F.col("w")).cast("int") for b in range(1, bins))
    counted = (with_range.withColumn("bin", (F.lit(1) + edge_hits).cast("int"))
               .groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("feature", "lo0", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counted, ["feature", "bin"], "left")
    return out.select("feature", "bin",
                      (F.col("lo0") + (F.col("bin") - 1) * F.col("w")).alias("lo"),
                      (F.col("lo0") + F.col("bin") * F.col("w")).alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def clean_feature(c):
    """A feature as a double with NULL, NaN and infinities turned into 0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), F.lit(0.0)).otherwise(d)


def zscore_columns(df: DataFrame, features: list[str] = FEATURES, prefix: str = "z_") -> list:
    """z-score expressions ``(x - mean) / population std`` (0 for a constant feature).

    The means and deviations (two numbers per feature) are computed in one
    aggregation and applied as literals, so scoring is a narrow projection.
    """
    cleaned = {f: clean_feature(F.col(f)) for f in features}
    moments = df.agg(*[F.avg(c).alias(f"m_{f}") for f, c in cleaned.items()],
                     *[F.stddev_pop(c).alias(f"s_{f}") for f, c in cleaned.items()]).first()
    cols = []
    for f in features:
        mean, sd = moments[f"m_{f}"], moments[f"s_{f}"]
        if mean is None or sd is None or sd == 0 or math.isnan(sd):
            cols.append(F.lit(0.0).alias(f"{prefix}{f}"))
        else:
            cols.append(((cleaned[f] - F.lit(mean)) / F.lit(sd)).alias(f"{prefix}{f}"))
    return cols


def standardize(df: DataFrame, features: list[str] = FEATURES, key: str = "customer_key",
                prefix: str = "z_") -> DataFrame:
    """Key plus z-scores of ``features``; NULL, NaN and infinite values count as 0."""
    return df.select(key, *zscore_columns(df, features, prefix))


def with_zscores(df: DataFrame, features: list[str] = FEATURES, prefix: str = "z_") -> DataFrame:
    """All columns of ``df`` plus the z-scores of ``features``."""
    return df.select("*", *zscore_columns(df, features, prefix))


def flag_names(conditions: list[tuple[str, object]]):
    """Array of the names whose condition holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in conditions]),
                    lambda x: x.isNotNull())


def zscore_outliers(z: DataFrame, features: list[str] = FEATURES, threshold: float = 3.0,
                    key: str = "customer_key", prefix: str = "z_") -> DataFrame:
    """Rows with |z| above ``threshold`` in any feature, naming the features."""
    flags = flag_names([(f, F.abs(F.col(f"{prefix}{f}")) > threshold) for f in features])
    return (z.withColumn("outlier_features", flags)
            .filter(F.size("outlier_features") > 0)
            .select(key, *[f"{prefix}{f}" for f in features], "outlier_features"))


def iqr_outliers(df: DataFrame, features: list[str], key: str = "customer_key",
                 k: float = 1.5) -> DataFrame:
    """Rows outside the Tukey fences ``q1 - k*IQR`` / ``q3 + k*IQR`` of any feature."""
    q = exact_quantiles(df, features, [0.25, 0.75])
    conds = []
    for f in features:
        q1, q3 = q[f][0.25], q[f][0.75]
        if q1 is None:
            continue
        lo_f, hi_f = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        x = F.col(f).cast("double")
        conds.append((f, (x < F.lit(lo_f)) | (x > F.lit(hi_f))))
    if not conds:
        return df.select(key, *features, F.array().cast("array<string>").alias("outlier_features")).limit(0)
    flags = flag_names(conds)
    return (df.withColumn("outlier_features", flags).filter(F.size("outlier_features") > 0)
            .select(key, *features, "outlier_features"))


def quantile_scores(df: DataFrame, features: list[str], reverse: set[str] | None = None, bins: int = 5,
                    key: str = "customer_key", prefix: str = "", suffix: str = "_score") -> DataFrame:
    """Score each feature 1..bins by its exact quantile thresholds (ties share a score).

    score = 1 + number of thresholds (at 1/bins, 2/bins, ...) the value exceeds; for a feature in
    ``reverse`` (lower is better, like recency) the scale is flipped.
    """
    reverse = reverse or set()
    probs = [i / bins for i in range(1, bins)]
    q = exact_quantiles(df, features, probs)
    cols = []
    for f in features:
        x = F.col(f).cast("double")
        score = F.lit(1)
        for p in probs:
            t = q[f][p]
            if t is not None:
                score = score + (x > F.lit(t)).cast("int")
        if f in reverse:
            score = F.lit(bins + 1) - score
        cols.append(score.cast("int").alias(f"{prefix}{f}{suffix}"))
    return df.select(key, *features, *cols)
