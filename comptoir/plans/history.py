"""Every version of a customer's record with its period of validity.

The history is a stored table that each snapshot of the customer register
updates. A load writes one folder, ``loaded=<date>``: the versions open after
it and those it closed. It only reads folders of earlier loads, so one that
fails can be run again, and loading a date again replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comptoir.functions import dates
from comptoir.operators.rfm import confirmed_facts
from comptoir.sources.io import literal_table, table_exists
from comptoir.sources.schemas import TOTAL_MONEY

DETAILS = ["name", "email", "city", "category"]
VERSIONS = T.StructType([T.StructField("customer_id", T.LongType()), *[T.StructField(c, T.StringType()) for c in DETAILS],
                         T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


def _loads(spark: SparkSession, history_dir: str) -> DataFrame:
    """The stored loads; the table is created when it is missing."""
    schema = T.StructType([*VERSIONS, T.StructField("loaded", T.DateType())])
    if not table_exists(spark, history_dir):
        literal_table(spark, [], schema).write.mode("append").partitionBy("loaded").parquet(history_dir)
    return spark.read.schema(schema).parquet(history_dir)


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All versions stored so far; ``valid_to`` is NULL for a customer's current one."""
    loads = _loads(spark, history_dir)
    latest = loads.agg(F.max("loaded")).first()[0]
    return loads.where(F.col("valid_to").isNotNull() | (F.col("loaded") == F.lit(latest))).select(*VERSIONS.fieldNames())


def load_snapshot(customers: DataFrame, history_dir: str, on: str | dt.date) -> None:
    """Bring the history at ``history_dir`` up to the register's state on the date ``on``.

    A changed detail (exact text, NULL equals NULL) closes the customer's
    version and opens another. Customers missing from the snapshot keep their
    version. Rows without an id are left out; of rows that repeat one, that
    whose details sort first counts. Snapshots must come in order of date.
    """
    spark, on = customers.sparkSession, dates.as_date(on)
    loads = _loads(spark, history_dir)
    latest, previous = loads.agg(F.max("loaded"), F.max(F.when(F.col("loaded") < F.lit(on), F.col("loaded")))).first()
    if latest is not None and latest > on:
        raise ValueError(f"the history already holds a snapshot of {latest}, after {on}")
    details = F.struct(*DETAILS)
    stored = (loads.where((F.col("loaded") == F.lit(previous)) & F.col("valid_to").isNull())
              .select("customer_id", details.alias("old"), "valid_from"))
    register = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(details).alias("new"))
    changed = F.col("new").isNotNull() & ~F.col("new").eqNullSafe(F.col("old"))

    def version(side: str, valid_from, valid_to):
        return F.struct("customer_id", *[F.col(f"{side}.{c}").alias(c) for c in DETAILS],
                        valid_from.alias("valid_from"), valid_to.cast("date").alias("valid_to"))

    kept = F.when(F.col("old").isNotNull(), version("old", F.col("valid_from"), F.when(changed, F.lit(on))))
    opened = F.when(changed, version("new", F.lit(on), F.lit(None)))
    (stored.join(register, "customer_id", "full_outer").select(F.inline(F.array_compact(F.array(kept, opened))))
     .withColumn("loaded", F.lit(on)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("loaded").parquet(history_dir))


def sales_by_version(versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each version with the count and net amount of the customer's confirmed orders in its period.

    ``orders`` carries natural ids (see ``facts.order_amounts``). The first
    version also takes earlier orders. Orders are added up by customer and day
    first, so a customer with very many orders meets the versions in few rows.
    """
    days = (confirmed_facts(orders).where("customer_id IS NOT NULL").groupBy("customer_id", "date_key")
            .agg(F.count(F.lit(1)).alias("day_orders"), F.sum("net_amount").alias("day_amount")))
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    bounded = versions.select("*", F.when(F.col("valid_from") > first, dates.date_key(F.col("valid_from"))).alias("since"),
                              dates.date_key(F.col("valid_to")).alias("until")).alias("v")
    in_period = ((F.col("v.customer_id") == F.col("d.customer_id"))
                 & (F.col("since").isNull() | (F.col("date_key") >= F.col("since")))
                 & (F.col("until").isNull() | (F.col("date_key") < F.col("until"))))
    return (bounded.join(days.alias("d"), in_period, "left").groupBy(*[F.col(f"v.{c}") for c in VERSIONS.fieldNames()])
            .agg(F.coalesce(F.sum("day_orders"), F.lit(0)).cast("long").alias("orders"),
                 F.coalesce(F.sum("day_amount"), F.lit(0)).cast(TOTAL_MONEY).alias("net_amount")))
