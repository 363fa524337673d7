"""The corpus jobs: each applies one operation to a whole table of a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import (alignment, collocations, decontamination, jaccard_join, licenses, main_text, mixing, quality,
                          repeated_passages, sharding, token_files, vector_dedup, warc)
from comptoir.session import materialize
from comptoir.sources.io import table_path


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by the weights 1, 2, 3 takes from each document."""
    mixed = mixing.mix_sources(_read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the test items, and in which."""
    benchmark = _read(spark, folder, "benchmark")
    found = decontamination.find_leaks(_read(spark, folder, "documents").select("doc_id", "text"), benchmark)
    found = materialize(found.select(
        "doc_id", "n_words", decontamination.words_hit(F.col("leaks")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.col("leaks.window"))).alias("leaked")), "leaks")
    items = F.coalesce("items", F.array().cast("array<string>"))
    leaks = F.size("leaked") > 0  # clean documents have nothing to look up
    named = found.where(leaks).join(decontamination.leaked_items(found, benchmark), "leaked", "left")
    return (named.unionByName(found.where(~leaks), allowMissingColumns=True)
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels are kept for measuring the classifier."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with its labels of the held-out quarter unseen."""
    docs = _read(spark, folder, "documents")
    trees = quality.fit(docs, _read(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(F.col("text"), trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in the token files of the corpus, read back from them.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, unless a file is given.
    """
    files = token_files.write_token_files(_read(spark, folder, "documents"), tokenizer_file or _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % or more."""
    return jaccard_join.near_duplicates(_read(spark, folder, "documents"), width=4, similar=(85, 100))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the same label with a cosine of 0.93 or more, and the groups they make up."""
    return vector_dedup.near_duplicate_vectors(_read(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or noted in each document, and where their names stand."""
    names = F.filter("found", lambda x: x["name"])
    label = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    starts = F.transform(names, lambda x: x["start"])
    return licenses.scan_licenses(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), label(names).alias("base_labels"), label(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = _read(spark, folder, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Payload length, digest and kind of record of every page, read back from the archives it was written to."""
    return warc.read_archives(warc.write_archives(_read(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    left = repeated_passages.remove_repeats(_read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str, byte_bpe: str | None = None, sentence_pieces: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers fit together in each document.

    Unless files are given, they are byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    byte_bpe, sentence_pieces = byte_bpe or _tokenizer("byte_bpe_50k.json"), sentence_pieces or _tokenizer("piece_bpe_32k.model")
    aligned = alignment.align_tokens(_read(spark, folder, "documents").select("doc_id", "text"), byte_bpe, sentence_pieces)
    aligned = materialize(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", (F.octet_length("links") / 8).cast("long").alias("n_links"), "links",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")), "aligned")
    return alignment.rate_links(aligned, sentence_pieces)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, among those that occur 100 times."""
    phrases = collocations.mine_phrases(_read(spark, folder, "documents").select("lang", "text"))
    return collocations.best_phrases(phrases, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shards in random order, whose numbers of documents differ by one at most."""
    written = sharding.write_shards(_read(spark, folder, "documents").select("doc_id", "text"))
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
