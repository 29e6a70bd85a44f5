"""Training-data jobs over a folder of tables: each reads its whole tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    bitmask_codes,
    bpe_tree,
    containment,
    exact_sort,
    hyperdim_language,
    jump_shards,
    level_products,
    order_minhash,
    quality_compression,
    repeated_spans,
    restaurant_lm,
    url_markov,
)
from feedlens.llm.tables import fit_part
from feedlens.sources.logs import table_path

SHARDS = 24
GOOD_QUALITY = 0.7


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level tokenizer in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each group stays."""
    return exact_sort.exact_groups(_read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal texts, and which one of each group stays."""
    return order_minhash.near_groups(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return containment.benchmark_matches(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's tokens and of their decoded text."""
    return bpe_tree.token_digests(_read(spark, data_dir, "documents"), word_tokenizer())


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards and for one more."""
    return jump_shards.shard_rows(_read(spark, data_dir, "documents"), SHARDS).withColumn("law", F.lit("key"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _read(spark, data_dir, "documents")
    prototypes = hyperdim_language.learn_prototypes(docs.filter(fit_part()))
    named = hyperdim_language.with_language(docs.select("doc_id", "text"), prototypes)
    return named.select("doc_id", (~fit_part()).alias("held_out"), "language.lang_pred", "language.score")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality_compression.QualityModel:
    """A quality model from the labels outside the held-out quarter."""
    labels = _read(spark, data_dir, "labels").filter(fit_part()).select("doc_id", F.col("quality").alias("label"))
    return quality_compression.fit_quality(docs, labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it reaches the bar."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality_compression.with_quality(docs, quality_model(spark, docs, data_dir), into="score")
    return scored.select("doc_id", (~fit_part()).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    cleaned = repeated_spans.without_repeats(_read(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# Longest match decides; a rule covers the host with its subdomains and the paths below it.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by likeness to ruled URLs."""
    return url_markov.judge_urls(_read(spark, data_dir, "pages"), URL_RULES)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with what they lose per vector and label."""
    return bitmask_codes.compressed_vectors(_read(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which words most."""
    return level_products.source_divergence(_read(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of six sevenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scored = restaurant_lm.text_scores(_read(spark, data_dir, "documents"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
