"""Who will buy again: purchase habits of customers up to a day, and a model of what follows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months in which a customer buys again or not.
HORIZON = 3
HABITS = ["orders", "orders_year", "orders_quarter", "days_since_last", "days_since_first"]


def purchase_habits(purchases: DataFrame, days: list[Column], key: str = "customer_key") -> DataFrame:
    """(key, day, habits, bought_again) of every customer who bought before each of ``days``.

    ``purchases`` has ``key`` and ``order_date``. Habits come from purchases
    before the day alone, on a logarithmic scale; bought_again is 1.0 when one
    follows within ``HORIZON`` months from the day on. All days are counted in
    one aggregation, partial in each task, so a customer with very many orders
    is combined before the shuffle.
    """
    date = F.col("order_date")

    def until(day: Column) -> Column:
        before = date < day
        return F.struct(
            day.alias("day"),
            F.log1p(F.count_if(before)).alias("orders"),
            F.log1p(F.count_if(before & (date >= F.add_months(day, -12)))).alias("orders_year"),
            F.log1p(F.count_if(before & (date >= F.add_months(day, -3)))).alias("orders_quarter"),
            F.log1p(F.datediff(day, F.max(F.when(before, date)))).alias("days_since_last"),
            F.log1p(F.datediff(day, F.min(F.when(before, date)))).alias("days_since_first"),
            F.max((~before & (date < F.add_months(day, HORIZON))).cast("double")).alias("bought_again"))

    return (purchases.where(F.col(key).isNotNull() & date.isNotNull())
            .groupBy(key).agg(F.array(*[until(day) for day in days]).alias("habits"))
            .select(key, F.inline("habits")).where("orders > 0"))


def fit_repurchase(habits: DataFrame) -> PipelineModel:
    """Logistic regression of ``bought_again`` on the habits."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=HABITS, outputCol="features"),
        LogisticRegression(labelCol="bought_again", regParam=1e-4)]).fit(habits)


def repurchase_probability(habits: DataFrame, model: PipelineModel, key: str = "customer_key") -> DataFrame:
    """(key, probability) of buying again; six decimals, so that the order of summing in a fit doesn't show."""
    return model.transform(habits).select(key, F.round(vector_to_array("probability")[1], 6).alias("probability"))
