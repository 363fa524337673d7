"""From raw documents to token files: the steps that turn a corpus into training data.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
labels and benchmark, and works on all documents that the stage before it
kept. Results are written between stages, so a lost executor costs no earlier
stage. All stages but the last return the columns of ``documents``; empty
tables, null or empty texts, repeated rows and further columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import decontamination, jaccard_join, mixing, quality, token_files
from comptoir.session import materialize
from comptoir.sources.io import table_path

#: Documents below this quality score go.
LEAST_QUALITY = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones among them, accepts."""
    trees = quality.fit(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs.where(quality.quality_score(F.col("text"), trees) >= LEAST_QUALITY)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles overlap by 80 % or more."""
    return jaccard_join.keep_first(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_documents(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with the sources weighing 1, 2, 3 in turn."""
    return mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document, read back from the token files written for training.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_files.read_token_files(token_files.write_token_files(docs, tokenizer))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_clean),
    ("mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
