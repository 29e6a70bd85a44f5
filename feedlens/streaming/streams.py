"""Streaming jobs over the event logs read as file streams.

Distinct users per window are exact without one large list per window in state: each task first
packs its rows into one row per window and slice of users, a windowed aggregation gathers these
lists, and a chained second aggregation adds up the distinct users per window. Both run in append
mode behind one event-time watermark, so each window is emitted once, after it closes. Sinks are file sinks or idempotent
``foreachBatch`` writers, and every query keeps its progress in a checkpoint, so a stop
and restart neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.columns import is_like, is_view, ratio
from feedlens.operators import anomaly
from feedlens.sources import sinks
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SOURCE_SCHEMA

WATERMARK = "10 minutes"
# Users of one window are kept in so many lists. A list is one row of state, which costs far less
# than a row per user, and no list grows large while a window has millions of users.
SLICES = 64
# Log rows that a task packs at once.
PACKED_ROWS = 1_000_000


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        keys, sums = ["start", "slice"], ["n", "v", "l"]
        per_user = pa.Table.from_batches(held).group_by([*keys, "user_id"], use_threads=False)
        users = per_user.aggregate([("time", "max"), ("time", "count"), ("v", "sum"), ("l", "sum")])
        users = users.rename_columns([*keys, "user_id", "time", *sums])
        slices = users.group_by(keys, use_threads=False).aggregate([("time", "max"), ("user_id", "list"), *((c, "sum") for c in sums)])
        return slices.rename_columns([*keys, "time", "users", *sums]).drop_columns("start").to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= PACKED_ROWS:
            yield from packed(held)
            held, rows = [], 0
    if rows:
        yield from packed(held)


def packed_users(log: DataFrame, window: str, views: Column, likes: Column) -> DataFrame:
    """The rows of a log packed by window and slice of users: ``users``, each once, the number of
    rows ``n``, the sums ``v`` and ``l`` and the latest ``time``.

    Each task packs its own rows, so a window and slice can have several packed rows.
    """
    rows = log.where("time IS NOT NULL").select(
        "time",
        F.window("time", window).start.cast("long").alias("start"),
        F.pmod(F.xxhash64("user_id"), F.lit(SLICES)).alias("slice"),
        "user_id",
        views.cast("long").alias("v"),
        likes.cast("long").alias("l"),
    )
    return rows.mapInArrow(_pack, "slice long, time timestamp, users array<long>, n long, v long, l long")


def _distinct_users() -> Column:
    """How many users the packed rows of a group have; rows without a user count for none."""
    return F.size(F.array_compact(F.array_distinct(F.flatten(F.collect_list("users"))))).cast("long")


def read_stream(spark: SparkSession, folder: str, schema, pattern: str | None = None, max_files: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in ``folder`` (optionally only names matching
    ``pattern``), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def feed_stream(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    return read_stream(spark, folder, FEED_SCHEMA, pattern)


def message_stream(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    return read_stream(spark, folder, MESSAGE_SOURCE_SCHEMA, pattern).withColumnRenamed("reciever_id", "receiver_id")


def stream_bucket_metrics(feed: DataFrame, messages: DataFrame, watermark: str = WATERMARK, bucket: str = anomaly.BUCKET) -> DataFrame:
    """The six alert metrics per bucket present in both logs, emitted once per closed bucket."""
    # Each log has its own watermark and the slower one counts, so a log that lags loses no buckets.
    none = F.lit(0)
    events = (
        packed_users(feed, bucket, is_view(), is_like())
        .withWatermark("time", watermark)
        .withColumn("kind", F.lit("feed"))
        .unionByName(packed_users(messages, bucket, none, none).withWatermark("time", watermark).withColumn("kind", F.lit("messages")))
    )
    per_slice = events.groupBy(F.window("time", bucket).alias("w"), "kind", "slice").agg(
        _distinct_users().alias("users"), F.sum("n").alias("n"), F.sum("v").alias("v"), F.sum("l").alias("l")
    )
    feed_row = F.col("kind") == "feed"
    per_bucket = per_slice.groupBy(F.window(F.window_time("w"), bucket).alias("b")).agg(
        F.coalesce(F.sum(F.when(feed_row, F.col("users"))), F.lit(0)).alias("users_feed"),
        F.coalesce(F.sum(F.when(feed_row, F.col("v"))), F.lit(0)).alias("views"),
        F.coalesce(F.sum(F.when(feed_row, F.col("l"))), F.lit(0)).alias("likes"),
        F.coalesce(F.sum(F.when(~feed_row, F.col("users"))), F.lit(0)).alias("users_messages"),
        F.coalesce(F.sum(F.when(~feed_row, F.col("n"))), F.lit(0)).alias("messages"),
    )
    return per_bucket.where((F.col("users_feed") > 0) & (F.col("users_messages") > 0)).select(
        F.col("b.start").alias("period"),
        "users_feed",
        "views",
        "likes",
        F.bround(ratio("likes", "views"), 3).alias("ctr"),
        "users_messages",
        "messages",
    )


def stream_daily_feed_kpis(feed: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Daily feed KPIs, each day emitted once after it closes."""
    per_slice = (
        packed_users(feed, "1 day", is_view(), is_like())
        .withWatermark("time", watermark)
        .groupBy(F.window("time", "1 day").alias("w"), "slice")
        .agg(_distinct_users().alias("users"), F.coalesce(F.sum("v"), F.lit(0)).alias("v"), F.coalesce(F.sum("l"), F.lit(0)).alias("l"))
    )
    per_day = per_slice.groupBy(F.window(F.window_time("w"), "1 day").alias("d")).agg(
        F.sum("users").alias("dau"), F.sum("v").alias("views"), F.sum("l").alias("likes")
    )
    return per_day.select(F.to_date(F.col("d.start")).alias("date"), "dau", "views", "likes", ratio("likes", "views").alias("ctr"))


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk, instead of on the heap.

    A query that resumes keeps the kind of state store it was first started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def to_files(df: DataFrame, path: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file-sink semantics."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


class AlertSink:
    """``foreachBatch`` writer of the alert stream.

    The detectors judge the newly closed buckets of a micro-batch together with the few buckets
    before them, and alerts are appended to the outbox unless their (kind, period, metric) is
    queued already. A verdict uses only buckets up to its own, so it equals the batch replay.
    Two folders take turns in holding the buckets of the last micro-batch: work and storage
    don't grow with the stream's age, and a repeated micro-batch finds its predecessor's folder
    unchanged.
    """

    def __init__(self, buckets: str, outbox: str):
        self.buckets = buckets
        self.outbox = outbox

    def _folder(self, batch_id: int) -> str:
        return f"{self.buckets}/turn-{batch_id % 2}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("fresh", F.lit(True))
        if batch_id > 0:
            before = spark.read.parquet(self._folder(batch_id - 1))
            latest = before.orderBy(F.col("period").desc()).limit(anomaly.ROWS_BEFORE)
            rows = rows.unionByName(latest.withColumn("fresh", F.lit(False)))
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        held = spark.read.parquet(self._folder(batch_id))
        alerts = anomaly.consensus_alerts(anomaly.to_long(held), latest_only=False)
        new = alerts.join(held.where("fresh").select("period"), "period", "left_semi")
        payload = anomaly.alert_payload(new)
        sinks.write_outbox(payload.select(F.lit("alert").alias("kind"), "period", "metric", "text"), self.outbox)


def run_alert_stream(metrics: DataFrame, buckets: str, outbox: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = metrics.writeStream.foreachBatch(AlertSink(buckets, outbox)).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
