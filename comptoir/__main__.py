"""Command line: run one job over a source folder and write or show its result.

    python -m comptoir JOB SOURCE_DIR [--warehouse DIR] [--out PATH] [--show N] [--master local[*]]

JOB is one of the names listed by ``python -m comptoir --list``.
"""

from __future__ import annotations

import argparse
import sys

from comptoir.plans import campaigns, closing, profiling, quality, sales, segmentation, segments, tables, warehouse
from comptoir.streaming import orders

JOBS = {
    **{name: getattr(tables, name) for name in [
        "order_first_versions", "dim_product", "dim_customer", "dim_customer_component_tenure",
        "fact_orders", "fact_orders_first_load", "rfm_features"]},
    **{name: getattr(sales, name) for name in [
        "monthly_revenue", "revenue_by_price_tier", "revenue_by_region_and_tenure", "weekday_sales",
        "status_mix_by_month", "top_products_by_margin", "loss_making_products", "average_basket",
        "favourite_category", "approx_buyers_by_month", "customers_by_spend", "top_customers",
        "cohort_retention", "dashboard_sales", "product_affinity"]},
    "month_close_changes": closing.month_close_changes,
    "campaign_lists": campaigns.campaign_lists,
    **{name: getattr(profiling, name) for name in [
        "describe_features", "describe_features_approx", "feature_null_counts", "feature_histograms",
        "standardize_features", "rfm_outliers_zscore", "rfm_outliers_iqr", "rfm_scores"]},
    **{name: getattr(segments, name) for name in [
        "rank_clusters", "segment_profile", "segment_share", "segment_points", "segment_report",
        "cluster_inertia", "silhouette_exact", "silhouette_sampled", "rfm_segment_migration"]},
    **{name: getattr(segmentation, name) for name in ["rfm_segmentation", "k_sweep", "best_k"]},
    **{name: getattr(quality, name) for name in [
        "data_quality_audit", "audit_dim_customer", "audit_dim_product", "audit_fact_orders",
        "audit_rfm_segments", "first_errors", "audit_quick_sample", "audit_source_orders",
        "check_primary_keys", "check_foreign_keys", "check_column_limits", "order_version_conflicts",
        "late_order_counts", "check_customer_emails"]},
    "build_warehouse": warehouse.build_warehouse,
    "first_refresh": warehouse.first_refresh,
    "refresh_warehouse": warehouse.refresh_warehouse,
    **{name: getattr(orders, name) for name in [
        "stream_order_facts", "stream_daily_revenue", "stream_customer_rfm", "stream_audit_counts"]},
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="comptoir", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--warehouse", help="folder of the stored warehouse, for the jobs that load or refresh it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR")
    if args.job == "refresh_warehouse" and not args.warehouse:
        parser.error("refresh_warehouse needs --warehouse")
    if args.master:
        from comptoir.session import local_session
        spark = local_session(cores=args.master.removeprefix("local[").rstrip("]"))
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.getOrCreate()
    loads = args.job in ("build_warehouse", "first_refresh", "refresh_warehouse")
    result = JOBS[args.job](spark, args.source_dir, *([args.warehouse] if loads else []))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
