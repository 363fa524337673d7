"""Mix sources to target weights without sorting documents.

Each source gets a target number of words. It is taken whole as often as the
target holds it, and the rest of the target by a threshold on a hash of the
document id: words are summed by source and hash bucket, the bucket in which
the running sum passes the target is cut into finer buckets, and so on until
the threshold is exact. Only that one bucket per source is ever refined, and
the final choice is a comparison in each row.

Everything here is made of DataFrame functions. Documents without words are
taken along at no cost, a source without words is left out, a null source is
a source of its own, and rows that repeat an id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.llm.rows import packed, unpacked
from comptoir.llm.words import SPACED_WORD
from comptoir.session import materialize

MAX_REPEATS = 3
_BITS, _LEVELS = 10, 5  # 1,024 buckets per source in each of five passes


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def _ticket(doc_id: Column) -> Column:
    """A number below 2**50 that draws the document."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - _BITS * _LEVELS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, get the weights in turn and share
    all words by them. No target exceeds ``max_repeats`` times its source; what
    is over is shared again by weight. Sources are ranked in one task, which
    reads one row for each.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[place % len(weights)]
    full = (F.col("source_size") * max_repeats).cast("double")
    # Sources fill up in the order of limit to weight. Among the levels that the others would then
    # share, the highest is the one at which no further source fills up.
    ahead = Window.orderBy(F.col("fill"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(ahead), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(ahead), F.lit(0.0))
    return (total.withColumn("weight", weight).withColumn("full", full)
            .withColumn("fill", F.col("full") / F.col("weight"))
            .withColumn("level", left / weight_left)
            .withColumn("target", F.least("full", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, rounds, below): take every document ``rounds`` times, and once more if its ticket is below."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(targets.withColumn("rounds", rounds), "mix-targets")
    edge = plan.select(F.col("source").alias("edge_source"), F.lit(0).cast("long").alias("edge"),
                       (F.col("target") - F.col("rounds") * F.col("source_size")).alias("missing"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    for level in range(1, _LEVELS + 1):
        shift = _BITS * (_LEVELS - level)
        buckets = (sizes.join(edge, F.col("source").eqNullSafe(F.col("edge_source")))
                   .where(F.shiftright("ticket", shift + _BITS) == F.col("edge"))
                   .groupBy("source", "missing", F.shiftright("ticket", shift).alias("bucket"))
                   .agg(F.sum("size").alias("words")))
        edge = materialize(
            buckets.withColumn("running", running).where(F.col("running") > F.col("missing"))
            .groupBy(F.col("source").alias("edge_source"))
            .agg(F.min_by(F.struct(F.col("bucket").alias("edge"), "words",
                                   (F.col("missing") - F.col("running") + F.col("words")).alias("missing")),
                          "bucket").alias("at"))
            .select("edge_source", "at.*"), "mix-edge")
    nearer = (F.col("missing") * 2 > F.col("words")).cast("long")  # with the last document or without it
    return (plan.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left")
            .select("source", "source_size", "target", "rounds",
                    F.coalesce(F.col("edge") + nearer, F.lit(0)).alias("below")))


def _drawn(docs: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """(doc, size, source_size, target, copies) for each row of ``docs``."""
    sizes = materialize(docs.select("source", word_count(F.col("text")).alias("size"),
                                    _ticket(F.col("doc_id")).alias("ticket")), "mix-sizes")
    plan = materialize(_thresholds(sizes, source_targets(sizes, weights, max_repeats)), "mix-plan")
    copies = F.col("rounds") + (_ticket(F.col("doc.doc_id")) < F.col("below")).cast("long")
    return (packed(docs).join(plan, F.col("doc.source").eqNullSafe(F.col("source")))
            .select("doc", word_count(F.col("doc.text")).alias("size"), "source_size", "target", copies.alias("copies")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with size, source_size, target and ``copies``: how often the mix takes the document."""
    return unpacked(_drawn(docs, weights, max_repeats), "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it."""
    taken = _drawn(docs, weights, max_repeats).where(F.col("copies") > 0)
    return unpacked(taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))))
