"""Streaming jobs run over a data folder whose tables are read as file streams.

Each call processes what is available (``availableNow``) and returns what its sink holds;
a second call with the same ``target`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import run_dir, use_utc
from feedlens.sources import sinks
from feedlens.sources.logs import read_outbox, table_path
from feedlens.streaming import streams



def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that fits only the table's path: a file stream takes a folder or a pattern, and a
    pattern also fits a table that is a single file."""
    return table_path(data_dir, f"{{{name}}}")


def stream_bucket_metrics(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bucket metrics from both logs read as streams; returns the emitted buckets."""
    use_utc(spark)
    target = target or run_dir(spark, "stream_buckets")
    metrics = streams.stream_bucket_metrics(
        streams.feed_stream(spark, table_pattern(data_dir, "feed_actions")), streams.message_stream(spark, table_pattern(data_dir, "message_actions"))
    )
    streams.to_files(metrics, f"{target}/out", f"{target}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{target}/out")


def stream_daily_feed_kpis(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily feed KPIs from the feed log read as a stream; returns the emitted days.

    The users of open days are kept in state, so the state is kept on disk."""
    use_utc(spark)
    target = target or run_dir(spark, "stream_daily")
    kpis = streams.stream_daily_feed_kpis(streams.feed_stream(spark, table_pattern(data_dir, "feed_actions")))
    with streams.disk_state(spark):
        query = streams.to_files(kpis, f"{target}/out", f"{target}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{target}/out")


def alert_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The continuous alert job; returns the outbox rows it added."""
    use_utc(spark)
    target = target or run_dir(spark, "alert_stream")
    outbox = f"{target}/outbox"
    seed = read_outbox(spark, table_path(data_dir, "alert_outbox"))
    sinks.seed_table(seed, outbox)
    metrics = streams.stream_bucket_metrics(
        streams.feed_stream(spark, table_pattern(data_dir, "feed_actions")), streams.message_stream(spark, table_pattern(data_dir, "message_actions"))
    )
    streams.run_alert_stream(metrics, f"{target}/buckets", outbox, f"{target}/checkpoint").awaitTermination()
    key = sinks.OUTBOX_KEY
    held = seed.select(*key).distinct()
    return read_outbox(spark, outbox).where(F.col("kind") == "alert").join(held, key, "left_anti")
