"""A corpus in random order, written as equal shards for training.

Two passes put any number of documents in random order with the memory of one
bucket. The first deals them out to buckets by a seeded hash, so that each
bucket is a random part of the corpus that fits into memory. The second
shuffles every bucket and writes it. Buckets in their order make up the order
of the corpus, and the shards are equal slices of it: their numbers of
documents differ by one at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.rows import packed, unpacked
from comptoir.session import materialize, scratch_path

BUCKET_BYTES = 32 << 20  # text in a bucket, which one task holds in memory
_CELLS = 1 << 24  # a bucket is a range of hash cells, so that one count of the cells sizes all buckets


def write_shards(docs: DataFrame, shards: int = 16, seed: int = 0, folder: str | None = None,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` (doc_id, text, ...) to ``shards`` folders in random order; returns what was written.

    Rows get their ``shard`` and their ``slot`` in it, both from 0 and without
    gaps; columns of these names are replaced. The same rows and seed give the
    same shards. Null ids and texts are values like any other. Copies of a
    text are spread by their ids; rows equal in both share a bucket. An empty
    table gives an empty one. ``folder`` must be new and shared by all
    executors; by default it is one below the checkpoint folder.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "shards")
    rows = packed(docs).withColumn("cell", F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(_CELLS)))
    cells = materialize(rows.groupBy("cell").agg(
        F.count("*").alias("rows"), F.sum(F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")).alias("bytes")), "cells")
    total, size = cells.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    buckets = min(_CELLS, size // bucket_bytes + 1)
    bucket = F.floor(F.col("cell") * buckets / _CELLS).cast("int")
    held = np.zeros(buckets, dtype=np.int64)
    for number, count in cells.groupBy(bucket.alias("bucket")).agg(F.sum("rows")).toLocalIterator():  # one row for each bucket
        held[number] = count
    before = spark.sparkContext.broadcast(np.cumsum(held) - held)

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = list(batches)
        if not whole:
            return
        table = pa.Table.from_batches(whole)
        number = table["bucket"][0].as_py()
        order = np.random.default_rng([abs(seed), number]).permutation(len(table))  # a Fisher-Yates shuffle
        place = before.value[number] + np.arange(len(table))
        shard = place * shards // total
        slot = place + (-shard * total) // shards  # less the places of all shards before it
        shuffled = pa.table([table["doc"].take(order), pa.array(shard, pa.int32()), pa.array(slot)], ["doc", "shard", "slot"])
        yield from shuffled.to_batches(max_chunksize=1000)

    dealt = (rows.select("doc", bucket.alias("bucket")).repartitionById(buckets, "bucket")
             .sortWithinPartitions("doc.doc_id", "doc.text"))  # the shuffle starts from the same order in every run
    schema = rows.select("doc", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")).schema
    placed = dealt.mapInArrow(shuffle, schema).sortWithinPartitions("shard", "slot")
    placed.write.partitionBy("shard").parquet(folder)
    return unpacked(spark.read.schema(schema).parquet(folder), "shard", "slot")
