"""Data-quality jobs: row-contract audits of the warehouse and checks of the sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import constraints, facts, quality, segments, versions
from comptoir.operators.clustering import TooFewPointsError
from comptoir.operators.quality import (DIM_CUSTOMER_CONTRACT, DIM_PRODUCT_CONTRACT, FACT_ORDERS_CONTRACT,
                                        RFM_SEGMENTS_CONTRACT)
from comptoir.plans.star import build_star
from comptoir.session import scratch_path
from comptoir.sources.io import literal_table, read_source, read_sources, write_table


def _rule_segments(star) -> DataFrame:
    return segments.apply_segments(segments.rule_clusters(star.rfm_features()))


def audit_tables(spark: SparkSession, source_dir: str, rfm_segments: DataFrame | None = None) -> dict:
    """The four published tables with their contracts: {name: (frame, contract)}.

    ``rfm_segments`` defaults to the k-means segmentation's published table.
    """
    star = build_star(spark, source_dir)
    if rfm_segments is None:
        from comptoir.plans.segmentation import segment_customers
        try:
            rfm_segments = segment_customers(star.rfm_features())
        except TooFewPointsError:  # too few different customers for four segments: none are published
            rfm_segments = _rule_segments(star).limit(0)
    return {
        "dim_customer": (star.dim_customer, DIM_CUSTOMER_CONTRACT),
        "dim_product": (star.dim_product, DIM_PRODUCT_CONTRACT),
        "fact_orders": (star.fact_orders, FACT_ORDERS_CONTRACT),
        "rfm_segments": (rfm_segments, RFM_SEGMENTS_CONTRACT),
    }


def data_quality_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit every row of the four published tables; return valid, invalid and total per table.

    Failing rows (key and failed fields) of each table are written under
    ``output_dir`` (default: a new folder below the checkpoint root) as
    ``failures_<table>``, and the five first failing rows per table by key as
    ``first_failures``.
    """
    summaries = audit_published(spark, audit_tables(spark, source_dir), output_dir or scratch_path(spark, "audit"))
    return literal_table(spark, summaries, "table_name string, valid bigint, invalid bigint, total bigint")


def audit_published(spark: SparkSession, tables: dict, output_dir: str) -> list[tuple[str, int, int, int]]:
    """(table, valid, invalid, total) of ``{name: (frame, contract)}``, with all failures written to ``output_dir``.

    Each table is read once: the counts are metrics observed while its
    failures are written, and the examples are taken from the written failures.
    """
    summaries, firsts = [], []
    for name, (df, contract) in tables.items():
        obs = Observation(f"audit_{name}")
        audited = quality.audit(df, contract).observe(
            obs,
            F.count_if(F.size("failed") == 0).cast("long").alias("valid"),
            F.count_if(F.size("failed") > 0).cast("long").alias("invalid"),
            F.count(F.lit(1)).cast("long").alias("total"))
        path = f"{output_dir}/failures_{name}"
        audited.filter(F.size("failed") > 0).select(contract.key, "failed").write.mode("overwrite").parquet(path)
        metrics = obs.get
        summaries.append((name, metrics["valid"], metrics["invalid"], metrics["total"]))
        firsts.append(spark.read.parquet(path).orderBy(contract.key).limit(5).select(
            F.lit(name).alias("table_name"), F.col(contract.key).cast("long").alias("row_key"), "failed"))
    first = firsts[0]
    for f in firsts[1:]:
        first = first.unionByName(f)
    write_table(first, f"{output_dir}/first_failures", name="first_failures")
    return summaries


def audit_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows breaking the customer contract, with the failing fields."""
    return quality.failures(build_star(spark, source_dir).dim_customer, DIM_CUSTOMER_CONTRACT)


def audit_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension rows breaking the product contract, with the failing fields."""
    return quality.failures(build_star(spark, source_dir).dim_product, DIM_PRODUCT_CONTRACT)


def audit_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts breaking the fact contract, with the failing fields."""
    return quality.failures(build_star(spark, source_dir).fact_orders, FACT_ORDERS_CONTRACT,
                            keys=["order_id", "fact_key"])


def audit_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-segmented RFM rows breaking the segment contract, with the failing fields."""
    return quality.failures(_rule_segments(build_star(spark, source_dir)), RFM_SEGMENTS_CONTRACT)


def first_errors(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` failing order facts by order_id, each with all its failed fields."""
    firsts = quality.first_failures(build_star(spark, source_dir).fact_orders, FACT_ORDERS_CONTRACT, n=n,
                                    order_by="order_id", keys=["order_id", "fact_key"])
    return firsts.select("pos", "order_id", "fact_key", "failed")


def audit_quick_sample(spark: SparkSession, source_dir: str, sample_size: int = 1000) -> DataFrame:
    """Audit only the ``sample_size`` rows with the smallest surrogate key of each dimension and the facts."""
    star = build_star(spark, source_dir)
    # Fact keys follow the order ids, so only the first orders need to become facts.
    lines = star.sources.order_lines
    first_ids = lines.select("order_id").distinct().orderBy("order_id").limit(sample_size)
    first_facts = facts.fact_orders(lines.join(first_ids, "order_id", "left_semi"), star.dim_customer, star.dim_product,
                                    star.sources.products)
    parts = []
    for name, df, contract, key in [
            ("dim_customer", star.dim_customer, DIM_CUSTOMER_CONTRACT, "customer_key"),
            ("dim_product", star.dim_product, DIM_PRODUCT_CONTRACT, "product_key"),
            ("fact_orders", first_facts, FACT_ORDERS_CONTRACT, "fact_key")]:
        sample = df.orderBy(key).limit(sample_size)
        parts.append(quality.audit(sample, contract).agg(
            F.count_if(F.size("failed") == 0).cast("long").alias("valid"),
            F.count(F.lit(1)).cast("long").alias("checked")).select(
            F.lit(name).alias("table_name"), "valid", "checked"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_source_orders(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Landing-log rows that would not load cleanly, with reasons; written to a quarantine table.

    Returns the quarantine as read back from ``quarantine_path`` (default: a
    new folder below the checkpoint root).
    """
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine_orders")
    reasons = constraints.source_order_reasons(read_source(spark, source_dir, "order_lines"))
    write_table(reasons, quarantine_path, name="quarantine")
    return spark.read.parquet(quarantine_path)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys of the three sources that are NULL or occur more than once."""
    src = read_sources(spark, source_dir)
    return (constraints.duplicate_keys(src.products, "product_id", "products")
            .unionByName(constraints.duplicate_keys(src.customers, "customer_id", "customers"))
            .unionByName(constraints.duplicate_keys(src.order_lines, "order_id", "order_lines")))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-log references to customers or products that do not exist."""
    src = read_sources(spark, source_dir)
    return (constraints.orphan_references(src.order_lines, src.customers, "customer_id", "customer_id")
            .unionByName(constraints.orphan_references(src.order_lines, src.products, "product_id", "product_id")))


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the declared NOT NULL and maximum-length limits, zeros included."""
    src = read_sources(spark, source_dir)
    return constraints.column_limit_violations(
        {"products": src.products, "customers": src.customers, "order_lines": src.order_lines})


def order_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered with differing values, which an insert-only load ignores after the first."""
    return versions.version_conflicts(read_source(spark, source_dir, "order_lines"))


def late_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per order month by how late their first version reached the log."""
    return versions.arrival_lag_by_month(read_source(spark, source_dir, "order_lines"))


def check_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose e-mail address is present but not well formed."""
    return constraints.malformed_emails(read_source(spark, source_dir, "customers"))
