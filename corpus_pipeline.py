"""Cleaning of a text corpus for language-model training, stage by stage.

``run(spark, data_dir)`` takes the table ``documents`` of a folder through all stages. Each stage
is written to the shared folder and read again before the next one starts, so a lost executor
repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe_tree, containment, exact_sort, jobs, order_minhash, quality_compression
from feedlens.llm.tables import stored, without
from feedlens.sources.logs import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below the bar."""
    model = jobs.quality_model(spark, docs, data_dir)
    scored = quality_compression.with_quality(docs, model, into="_quality")
    return scored.filter(F.col("_quality") >= jobs.GOOD_QUALITY).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return without(docs, stored(exact_sort.exact_groups(docs).filter("NOT kept").select("doc_id"), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return without(docs, stored(order_minhash.near_groups(docs).filter("NOT kept").select("doc_id"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    found = containment.benchmark_matches(docs, benchmark)
    return without(docs, stored(found.select("doc_id").distinct(), "leaks"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every document."""
    encoded = bpe_tree.encode_texts(docs, jobs.word_tokenizer())
    return encoded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokenized documents that pass all stages."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
