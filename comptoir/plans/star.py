"""The star schema built lazily from the sources, shared by the reporting jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import dimensions, facts, rfm, versions
from comptoir.sources.io import Sources, read_sources


class Star:
    """Sources plus the tables derived from them, each built on first use.

    ``order_amounts`` holds the fact measures under natural ids; reports
    aggregate it and join dimensions afterwards. ``fact_orders`` adds the
    surrogate keys and is only built by jobs that need them.
    """

    def __init__(self, spark: SparkSession, sources: Sources, as_of=dimensions.DEFAULT_AS_OF,
                 null_policy: str = "per_operand", tenure_mode: str = "total", added_on=None):
        self.spark = spark
        self.sources = sources
        self.as_of = as_of
        self.null_policy = null_policy
        self.tenure_mode = tenure_mode
        self.added_on = added_on

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.sources.products, added_on=self.added_on)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.sources.customers, as_of=self.as_of, tenure_mode=self.tenure_mode)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark)

    @cached_property
    def dim_status(self) -> DataFrame:
        return dimensions.dim_status(self.spark)

    @cached_property
    def order_versions(self) -> DataFrame:
        return versions.first_versions(self.sources.order_lines)

    @cached_property
    def dated_orders(self) -> DataFrame:
        return facts.dated_orders(self.order_versions)

    @cached_property
    def order_amounts(self) -> DataFrame:
        return facts.order_amounts(self.order_versions, self.sources.products, self.null_policy)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.fact_orders(self.sources.order_lines, self.dim_customer, self.dim_product,
                                 self.sources.products, null_policy=self.null_policy)

    def rfm_features(self) -> DataFrame:
        return rfm.rfm_features(self.order_amounts, self.dim_customer, self.as_of)


def build_star(spark: SparkSession, source_dir: str, as_of=dimensions.DEFAULT_AS_OF,
               null_policy: str = "per_operand", tenure_mode: str = "total",
               added_on=None) -> Star:
    """Read the sources in ``source_dir``; tables are derived when first used."""
    return Star(spark, read_sources(spark, source_dir), as_of, null_policy, tenure_mode, added_on)
