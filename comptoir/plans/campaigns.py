"""Mailing lists for marketing, made from the published customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.email import is_well_formed_email
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.operators.segments import SEGMENT_ACTIONS
from comptoir.plans.segmentation import rfm_segmentation
from comptoir.plans.star import build_star
from comptoir.session import materialize, scratch_path
from comptoir.sources.io import export_csv


def reachable_customers(segments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per reachable e-mail address, with the marketing action of its customer's segment.

    Addresses that differ only in case are one; it goes to the customer who
    spent most, ties to the smallest key. Missing and malformed addresses are
    left out. The pick is an aggregation, so an address that very many
    customers share is combined in each task first.
    """
    reachable = dim_customer.where(is_well_formed_email(F.col("email"))).select("customer_key", "email")
    rank = F.struct((-F.col("monetary")).alias("spend"), "customer_key", "email", "segment", "segment_name")
    best = segments.join(reachable, "customer_key").groupBy(F.lower("email")).agg(F.min(rank).alias("best"))
    action = F.get(F.array(*map(F.lit, SEGMENT_ACTIONS)), F.col("best.segment"))
    return best.select("best.customer_key", "best.email", "best.segment", "best.segment_name", action.alias("action"))


def campaign_lists(spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the segments and write one CSV mailing list per marketing action.

    The lists go to ``campaigns/segment_<n>.csv`` below ``output_dir`` (default: a
    new folder below the checkpoint root), beside the published segments.
    """
    output_dir = output_dir or scratch_path(spark, "campaigns")
    published = rfm_segmentation(spark, source_dir, output_dir, as_of=as_of)
    lists = materialize(reachable_customers(published, build_star(spark, source_dir, as_of=as_of).dim_customer), "campaign-lists")
    for segment in range(len(SEGMENT_ACTIONS)):
        export_csv(lists.where(F.col("segment") == segment), f"{output_dir}/campaigns/segment_{segment}.csv")
    return lists
