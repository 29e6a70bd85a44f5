"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a ring table.
With one shard more, a row either stays where it is or moves into the new shard, and only
the 1 / (n + 1) of the rows that must move do so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard are numbered in blocks of about this many, each sorted by its own task.
BLOCK_ROWS = 200_000


def jump_hash(key: Column, shards: int) -> Column:
    """Shard of ``key`` in ``[0, shards)``.

    Starting at shard 0, each step draws the next shard count at which the key would move; the
    last one below ``shards`` holds it. Every step advances by at least one, so ``shards`` steps
    always suffice. Draws are hashes of (key, position), which repeat on every machine.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1).cast("double") / float(1 << 31)
        moved = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).cast("long").alias("next"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda at: at["shard"].cast("int"))


def shard_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in a shard and number the rows of each shard from 0 without gaps.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8 for the id), ``text_crc32``,
    ``shard``, ``slot`` and ``grown_shard``, the shard if there were one more. A null text
    counts as empty. Repeated ids share a shard and get slots of their own; rows with a null id
    all go to one shard. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_hash(F.col(id_col), shards).alias("shard"),
        jump_hash(F.col(id_col), shards + 1).alias("grown_shard"),
    )
    # Number rows inside small blocks in parallel; a block starts where the blocks before it end.
    blocks = max(1, docs.count() // (shards * BLOCK_ROWS))
    block = F.pmod(F.xxhash64("doc_id", F.lit("block")), F.lit(blocks)).alias("block")
    sizes = docs.select(F.col(id_col).alias("doc_id"), jump_hash(F.col(id_col), shards).alias("shard"))
    sizes = sizes.select("shard", block).groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        placed.select("*", block)
        .withColumn("slot", F.row_number().over(inside) - 1)
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` as one folder per shard, ``shard=<n>``; large shards get several files."""
    (
        docs.withColumn("shard", jump_hash(F.col(id_col), shards))
        .repartition("shard", F.pmod(F.xxhash64(id_col), F.lit(8)))
        .write.partitionBy("shard")
        .parquet(path)
    )
