"""Fifteen-minute alert jobs: bucket metrics, detector bands, alerts and their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import label
from feedlens.operators import anomaly
from feedlens.session import run_dir, use_utc
from feedlens.sources import sinks
from feedlens.sources.logs import Logs, read_outbox, table_path

AS_OF = "2024-06-22 19:45:00"
# Known incidents (UTC, end exclusive): a feed outage, a burst on one post, a jump in new ad users.
INCIDENTS = (
    ("2024-06-20 13:00:00", "2024-06-20 13:45:00"),
    ("2024-06-22 19:30:00", "2024-06-22 19:45:00"),
    ("2024-06-12 00:00:00", "2024-06-13 00:00:00"),
)


def feed_bucket_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.feed_bucket_metrics(Logs.load(spark, data_dir).feed, as_of)


def message_bucket_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.message_bucket_metrics(Logs.load(spark, data_dir).messages, as_of)


def bucket_metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return anomaly.bucket_metrics(logs.feed, logs.messages, as_of)


def bucket_metrics_filled(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return anomaly.bucket_metrics_filled(logs.feed, logs.messages, as_of)


def bucket_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket metrics over the whole log with approximate distinct counts."""
    logs = Logs.load(spark, data_dir)
    return anomaly.bucket_metrics(logs.feed, logs.messages, None, approx=True)


def _series(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    logs = Logs.load(spark, data_dir)
    return anomaly.to_long(anomaly.bucket_metrics(logs.feed, logs.messages, as_of))


def sigma_band(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.sigma_band(_series(spark, data_dir, as_of)).select("metric", "period", "value", "low", "up", "is_anomaly")


def iqr_band(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.iqr_band(_series(spark, data_dir, as_of)).select("metric", "period", "value", "low", "up", "is_anomaly")


def consensus_alerts(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.consensus_alerts(_series(spark, data_dir, as_of)).drop("previous")


def alert_payload(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return anomaly.alert_payload(anomaly.consensus_alerts(_series(spark, data_dir, as_of)))


def alert_context(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    series = _series(spark, data_dir, as_of)
    return anomaly.alert_context(series, anomaly.consensus_alerts(series))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-detector rule replayed over every bucket of the whole log."""
    logs = Logs.load(spark, data_dir)
    return anomaly.alert_backtest(anomaly.to_long(anomaly.bucket_metrics(logs.feed, logs.messages)))


def alert_backtest_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule replayed per operating system (NULL os labelled ``unknown``)."""
    logs = Logs.load(spark, data_dir)
    metrics = anomaly.bucket_metrics_by(logs.feed, logs.messages, "os", label("os"))
    series = anomaly.to_long(metrics, keys=("os", "period"))
    return anomaly.alert_backtest(series, by=("os", "metric"))


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every replayed alert's metric per profile value, against the bucket before."""
    logs = Logs.load(spark, data_dir)
    # A few rows per bucket, used several times.
    series = anomaly.to_long(anomaly.bucket_metrics(logs.feed, logs.messages)).cache()
    return anomaly.alert_breakdown(logs.feed, logs.messages, series)


def alert_precision_by_metric(spark: SparkSession, data_dir: str, incidents=INCIDENTS) -> DataFrame:
    """Share of replayed alerts per metric that fall on known incidents, for twelve detector settings."""
    logs = Logs.load(spark, data_dir)
    return anomaly.alert_precision(anomaly.to_long(anomaly.bucket_metrics(logs.feed, logs.messages)), incidents)


def outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule replayed over every bucket, so that a log that falls silent raises an alert."""
    logs = Logs.load(spark, data_dir)
    return anomaly.outage_alerts(anomaly.unbroken_series(logs.feed, logs.messages))


def alert_check(spark: SparkSession, data_dir: str, as_of=AS_OF, outbox: str | None = None, charts: str | None = None) -> DataFrame:
    """The fifteen-minute job: judge the latest bucket of each metric, queue each alert once
    in the outbox, and keep the alert chart data in ``charts``. Returns the payloads."""
    use_utc(spark)
    if outbox is None:
        outbox = run_dir(spark, "outbox")
        sinks.seed_table(read_outbox(spark, table_path(data_dir, "alert_outbox")), outbox)
    charts = charts or run_dir(spark, "alert_charts")
    series = _series(spark, data_dir, as_of).cache()  # one row per metric and bucket of a day
    alerts = anomaly.consensus_alerts(series)
    payload = anomaly.alert_payload(alerts)
    sinks.write_outbox(payload.select(F.lit("alert").alias("kind"), "period", "metric", "text"), outbox)
    anomaly.alert_context(series, alerts).write.mode("overwrite").parquet(charts)
    return payload
