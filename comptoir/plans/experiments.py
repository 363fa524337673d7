"""Marketing tests: what customers did after they were exposed to a treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import experiments, rfm
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.plans.star import build_star
from comptoir.sources.io import table_path


def ab_comparison(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, control: str = "témoin") -> DataFrame:
    """RFM outcomes of each treatment in the table ``treatments`` against the control group.

    Only orders from the day of exposure on count. Customers without a
    treatment or a day of exposure, and those who signed up after it, are left out.
    """
    star = build_star(spark, source_dir, as_of=as_of)
    treatments = spark.read.parquet(table_path(source_dir, "treatments")).select("customer_id", "treatment", "exposed_on")
    exposed = (star.dim_customer.select("customer_id", "customer_key", "signup_date").join(treatments, "customer_id")
               .where("treatment is not null and exposed_on is not null and (signup_date is null or signup_date <= exposed_on)"))
    since = star.order_amounts.join(exposed.select("customer_id", "exposed_on"), "customer_id").where("order_date >= exposed_on")
    outcomes = rfm.rfm_features(since, star.dim_customer, as_of)
    return experiments.compare_groups(outcomes, exposed.withColumnRenamed("treatment", "group_name"), control)
