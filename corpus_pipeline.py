"""Training corpus from raw documents: keep texts in a known language, one document of each
group of near copies and nothing from the benchmark, mix the sources, and shard the result.

    python -c "import corpus_pipeline as c; c.run(spark, '/path/to/tables')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargegap.llm import decontamination, language_id, mixing, near_duplicates, sharding
from chargegap.session import new_run_folder
from chargegap.sources.tables import read_table

SHARDS = 40
# Words of a benchmark item that only a copy of it holds in this order.
ITEM_WORDS = 10


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, least_score: float = 0.35,
                         profile_chars: int = 200) -> DataFrame:
    """Drop texts without letters, NULL and empty ones included, and those that resemble no
    language by ``least_score``.  Texts under ``profile_chars`` characters have no stable letter
    profile and are not judged by it; 0 judges all."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    found = language_id.identify(rows, language_id.train(docs))
    alien = (F.length("text") >= profile_chars) & (F.col("score") < least_score)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~alien).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies, and
    every row whose text is NULL."""
    return near_duplicates.drop_near_duplicates(docs, new_run_folder(spark, "near-duplicates"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.  Items of a few words, which clean
    documents use too, don't decide; NULL and empty texts stay."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    items = read_table(spark, sf_dir, "benchmark").where(mixing.count_words(F.col("text")) >= ITEM_WORDS)
    found = decontamination.find_benchmark_text(rows, items,
                                                new_run_folder(spark, "benchmark"))
    return found.where(~F.col("contaminated")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the weight of its source asks: up to three times."""
    rows = docs.select(F.struct("*").alias("row"), "text", "source")
    return mixing.mix(rows, new_run_folder(spark, "mix")).select("row.*")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add shard and slot, with the same mixture in every shard."""
    return sharding.shard(docs, new_run_folder(spark, "shards"), SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads what the one before it wrote."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
