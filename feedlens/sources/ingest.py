"""Ingestion of the raw event logs: declared schemas, row checks, partitioned tables and a
quarantine for rows that fail the checks.

Each log is scanned once and written once under the name of its batch, partitioned by
``status`` and UTC ``event_date``. Valid rows (repeats included) form a table partitioned by
date; bad rows are the quarantine and carry a ``reason``. A write replaces only the rows of its
own batch: late rows in a new batch add to the days before, and running a batch again leaves
the tables unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SOURCE_SCHEMA


def _reason(checks: list[tuple[Column, str]]) -> Column:
    # All failed checks, comma separated; NULL for a valid row.
    parts = [F.when(cond, F.lit(text)) for cond, text in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined == "", F.lit(None).cast("string")).otherwise(joined)


def feed_reason() -> Column:
    """Why a feed row is bad: a missing key or time, or an action other than exactly view/like."""
    return _reason(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("post_id").isNull(), "null post_id"),
            (F.col("time").isNull(), "null time"),
            (~F.coalesce(F.col("action").isin(VIEW, LIKE), F.lit(False)), "bad action"),
        ]
    )


def message_reason() -> Column:
    """Why a message row is bad: a missing sender, receiver or time."""
    return _reason(
        [
            (F.col("user_id").isNull(), "null user_id"),
            (F.col("reciever_id").isNull(), "null reciever_id"),
            (F.col("time").isNull(), "null time"),
        ]
    )


def read_raw(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read with the declared schema instead of trusting the files' own."""
    return spark.read.schema(schema).parquet(path)


def checked(df: DataFrame, reason: Column) -> DataFrame:
    return df.withColumn("event_date", F.to_date("time")).withColumn("reason", reason)


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from the root on, however it was written."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


def batch_name(spark: SparkSession, *paths: str) -> str:
    """A name for the batch read from ``paths``: the same places give the same name."""
    return "b" + hashlib.sha256("\n".join(full_path(spark, p) for p in paths).encode()).hexdigest()[:16]


def ingest_log(df: DataFrame, reason: Column, target: str, log: str, batch: str) -> None:
    rows = checked(df, reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    )
    # Rows of a partition meet before the write, so late dates don't leave a small file per task;
    # large partitions are split again by size.
    together = rows.hint("rebalance", F.col("status"), F.col("event_date"))
    (
        together.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("status", "event_date")
        .parquet(f"{target}/{log}/batch={batch}")
    )


def valid_rows(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The valid rows of one log, partitioned by ``event_date``."""
    return spark.read.parquet(f"{target}/{log}").where("status = 'valid'").drop("batch", "status", "reason")


def quarantined_rows(spark: SparkSession, target: str, log: str) -> DataFrame:
    """The rows of one log that failed a check, with the ``reason``."""
    return spark.read.parquet(f"{target}/{log}").where("status = 'quarantined'").drop("batch", "status")


def ingest_logs(spark: SparkSession, feed_path: str, messages_path: str, target: str, batch: str | None = None) -> None:
    """Add one batch of both logs to ``target``, by default named after its paths."""
    batch = batch or batch_name(spark, feed_path, messages_path)
    ingest_log(read_raw(spark, feed_path, FEED_SCHEMA), feed_reason(), target, "feed", batch)
    ingest_log(read_raw(spark, messages_path, MESSAGE_SOURCE_SCHEMA), message_reason(), target, "messages", batch)


def ingest_summary(spark: SparkSession, target: str) -> DataFrame:
    """Rows per (log, event_date, status) of the written tables."""
    parts = [
        spark.read.parquet(f"{target}/{log}")
        .groupBy(F.col("event_date").cast("date").alias("event_date"), "status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(log).alias("log"), "event_date", "status", "rows")
        for log in ("feed", "messages")
    ]
    return parts[0].unionByName(parts[1])
