"""Compare RFM outcomes between customer groups (A/B tests of treatments).

Per group: customers, buyers, conversion rate, and mean recency, frequency
and monetary value; for each treatment group against the control, the
difference in mean spend, its Welch t statistic and a two-sided p-value
(normal approximation, fine for the group sizes such tests use). All
statistics come from one aggregation of a few numbers per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.io import literal_table

GROUP_SCHEMA = ("group_name string, customers bigint, buyers bigint, conversion double, recency_mean double, "
                "frequency_mean double, monetary_mean double, monetary_std double, monetary_diff double, "
                "t_stat double, p_value double")


def group_outcomes(rfm: DataFrame, assignment: DataFrame, key: str = "customer_key",
                   group_col: str = "group_name") -> DataFrame:
    """Aggregates per group; customers without an assignment are left out."""
    joined = rfm.join(assignment.select(key, group_col), key)
    return joined.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("frequency") > 0).cast("long").alias("buyers"),
        F.avg(F.col("recency").cast("double")).alias("recency_mean"),
        F.avg(F.col("frequency").cast("double")).alias("frequency_mean"),
        F.avg(F.col("monetary").cast("double")).alias("monetary_mean"),
        F.stddev_samp(F.col("monetary").cast("double")).alias("monetary_std"))


def compare_groups(rfm: DataFrame, assignment: DataFrame, control: str, key: str = "customer_key",
                   group_col: str = "group_name") -> DataFrame:
    """One row per group with its outcomes and, for treatments, the test against ``control``."""
    spark = rfm.sparkSession
    rows = {r[group_col]: r for r in group_outcomes(rfm, assignment, key, group_col).collect()}
    base = rows.get(control)
    out = []
    for name in sorted(rows):
        r = rows[name]
        diff = t = p = None
        if base is not None and name != control:
            diff = r["monetary_mean"] - base["monetary_mean"]
            se2 = ((r["monetary_std"] or 0.0) ** 2 / r["customers"]) + \
                ((base["monetary_std"] or 0.0) ** 2 / base["customers"])
            if se2 > 0:
                t = diff / math.sqrt(se2)
                p = math.erfc(abs(t) / math.sqrt(2.0))
        out.append((name, r["customers"], r["buyers"], r["buyers"] / r["customers"], r["recency_mean"],
                    r["frequency_mean"], r["monetary_mean"], r["monetary_std"], diff, t, p))
    return literal_table(spark, out, GROUP_SCHEMA)
