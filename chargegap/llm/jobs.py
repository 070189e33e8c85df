"""Entry points: each job reads the tables under a folder ``root`` and returns one
result DataFrame that covers every row of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sources.tables import read_table
from . import decontamination, language_id, lexical_search, line_dedup, mixing, near_duplicates, nearest, sharding, token_counts, url_filter, warc

# Capture time stated in archives; a fixed one makes reruns write equal records.
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
CONTEXT_TOKENS = 4096
SHARDS = 40


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents").withColumn(
        "held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder, then read all records back
    through the index."""
    folder = new_run_folder(spark, "warc")
    pages = read_table(spark, root, "pages")
    warc.write_archive(pages, f"{folder}/records", ARCHIVE_DATE).write.parquet(f"{folder}/index")
    records = warc.read_records(spark.read.parquet(f"{folder}/index"), f"{folder}/records")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the context."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).withColumn(
        "n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(docs, model)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge(read_table(spark, root, "pages", ["page_id", "url"])).drop("url")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie inside a passage of the benchmark, and the items."""
    found = decontamination.find_benchmark_text(
        read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"),
        new_run_folder(spark, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of sources weighted 1, 2, 3 in turn takes of every document."""
    folder = new_run_folder(spark, "mix")
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    docs.select(F.col("doc_id").alias("key"), "source", mixing.count_words(F.col("text")).alias("size"),
                F.xxhash64("doc_id", "text").alias("content")).write.parquet(f"{folder}/sizes")
    plan = mixing.plan_mix(spark.read.parquet(f"{folder}/sizes"), folder)
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "shards")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; shards have equal counts and equal mixtures."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"]).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard(docs, new_run_folder(spark, "shards"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return nearest.nearest(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of nearly equal texts of every document; group_id is the document that stays."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = near_duplicates.find_near_duplicates(docs, new_run_folder(spark, "near-duplicates"))
    return found.select("doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the passages cut that an earlier document already has."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return line_dedup.remove_repeated_passages(docs, new_run_folder(spark, "passages"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, root, "documents", ["doc_id", "text"]),
                                 read_table(spark, root, "benchmark", ["item_id", "text"]))
