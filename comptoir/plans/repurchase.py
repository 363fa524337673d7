"""Re-engagement: the probability that each past buyer buys again soon."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.dates import as_date, date_from_key
from comptoir.operators.repurchase import HORIZON, fit_repurchase, purchase_habits, repurchase_probability
from comptoir.operators.rfm import confirmed_facts
from comptoir.plans.star import build_star
from comptoir.session import materialize, scratch_path


def predict_repurchase(spark: SparkSession, source_dir: str, as_of="2025-10-01", model_dir: str | None = None) -> DataFrame:
    """Probability of a confirmed order in the three months from ``as_of`` on, for everyone who bought before.

    The model learns from the three months before ``as_of`` and from the same
    season a year earlier; later orders are never read into it. It is saved to
    ``model_dir``, a new folder (by default below the checkpoint root), from
    which ``PipelineModel.load`` brings it back to score later habits. Without
    any customer who bought early enough to learn from, probabilities are null.
    """
    day = F.lit(as_date(as_of))
    star = build_star(spark, source_dir)
    purchases = (confirmed_facts(star.dated_orders).select("customer_id", date_from_key(F.col("date_key")).alias("order_date"))
                 .where(F.col("order_date") < day))
    learnt_from = [F.add_months(day, -HORIZON), F.add_months(day, -12)]
    habits = materialize(purchase_habits(purchases, [day, *learnt_from], "customer_id")
                         .join(star.dim_customer.select("customer_id", "customer_key"), "customer_id"), "habits")
    past, buyers = habits.where(F.col("day") < day), habits.where(F.col("day") == day)
    if past.isEmpty():
        return buyers.select("customer_key", F.lit(None).cast("double").alias("probability"))
    model_dir = model_dir or scratch_path(spark, "repurchase-model")
    fit_repurchase(past).save(model_dir)
    return repurchase_probability(buyers, PipelineModel.load(model_dir))
