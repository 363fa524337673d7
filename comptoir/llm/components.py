"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in the (a, b) rows; component is the smallest node reachable.

    In each pass every node tells the smallest component among its neighbours
    to itself and to the component it is in, and then moves on to the component
    of its new one; the passes needed grow with the logarithm of the longest
    path. Links and labels stay in tables; what is told to a node is summed up
    before the shuffle, and the joins may split a node with very many links.
    """
    ways = materialize(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(), "links")
    labels = materialize(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component")), "components")
    while True:
        near = (ways.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        told = (labels.join(near, "node")
                .select(F.explode(F.array("node", "component")).alias("node"), F.least("component", "near").alias("near"))
                .groupBy("node").agg(F.min("near").alias("near")))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        better = materialize(
            labels.withColumnRenamed("component", "before").join(told, "node").join(onward, "near")
            .select("node", "before", F.least("near", "far").alias("component")), "components")
        labels = better.select("node", "component")
        if better.where("component < before").isEmpty():
            return labels
