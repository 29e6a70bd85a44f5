"""Sinks, reruns, streams and plans of the end-to-end jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from feedlens.operators import anomaly
from feedlens.plans import alert_jobs, etl_jobs, report_jobs, stream_jobs
from feedlens.sources.logs import Logs, read_outbox, table_path


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_load_rerun_changes_nothing(spark, sf001):
    target = tempfile.mkdtemp(prefix="cube-")
    os.rmdir(target)
    first = _sorted(etl_jobs.daily_dimension_load(spark, sf001, target=target))
    second = _sorted(etl_jobs.daily_dimension_load(spark, sf001, target=target))
    assert first == second
    day = [r for r in first if str(r[0]) == "2024-05-28"]
    keys = [(r[1], r[2]) for r in day]
    assert len(keys) == len(set(keys))


def test_cube_dimensions_share_totals(spark, sf001):
    cube = etl_jobs.dimension_cube(spark, sf001)
    totals = cube.groupBy("event_date", "dimension").agg(F.sum("views").alias("v"), F.sum("messages_sent").alias("s"), F.sum("messages_received").alias("r"))
    per_date = {}
    for r in totals.collect():
        per_date.setdefault(r.event_date, set()).add((r.v, r.s))
        assert r.s == r.r
    assert all(len(v) == 1 for v in per_date.values())


def test_top_posts_file_is_pipe_separated(spark, sf001):
    base = tempfile.mkdtemp(prefix="report-")
    out = report_jobs.app_daily_report(spark, sf001, outbox=f"{base}/outbox", top_posts_file=f"{base}/top", charts=f"{base}/charts")
    assert {r.metric for r in out.collect()} == {"dau", "views", "likes", "messages", "new_users", "retention_rate"}
    files = [f for f in os.listdir(f"{base}/top") if f.endswith(".csv")]
    assert len(files) == 1
    lines = open(os.path.join(base, "top", files[0])).read().splitlines()
    assert lines[0] == "post_id|views|likes" and len(lines) == 51


def test_stream_equals_batch_and_restart(spark, sf001):
    target = tempfile.mkdtemp(prefix="stream-")
    streamed = _sorted(stream_jobs.stream_bucket_metrics(spark, sf001, target=target))
    again = _sorted(stream_jobs.stream_bucket_metrics(spark, sf001, target=target))
    assert streamed == again
    logs = Logs.load(spark, sf001)
    latest = logs.feed.select("time").unionByName(logs.messages.select("time")).agg(F.max("time")).first()[0]
    batch = anomaly.bucket_metrics(logs.feed, logs.messages)
    cutoff = latest - dt.timedelta(minutes=10)
    closed = _sorted(batch.where(F.col("period") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cutoff)))
    got = {r[0]: r for r in streamed}
    assert all(got.get(r[0]) == r for r in closed)


def test_alert_stream_matches_backtest(spark, sf001):
    target = tempfile.mkdtemp(prefix="alerts-")
    added = _sorted(stream_jobs.alert_stream(spark, sf001, target=target).select("period", "metric"))
    again = _sorted(stream_jobs.alert_stream(spark, sf001, target=target).select("period", "metric"))
    assert added == again
    held = read_outbox(spark, table_path(sf001, "alert_outbox")).where("kind = 'alert'").select("period", "metric")
    back = alert_jobs.alert_backtest(spark, sf001).select("period", "metric").join(held, ["period", "metric"], "left_anti")
    expected = set(_sorted(back))
    # Only buckets that may still be open at the end of the logs can lack their alerts.
    logs = Logs.load(spark, sf001)
    latest = min(log.agg(F.max("time")).first()[0] for log in (logs.feed, logs.messages))
    open_from = latest - dt.timedelta(minutes=10 + 15)
    assert {r for r in expected if r[0] <= open_from} <= set(added) <= expected


def test_ingest_rerun_and_counts(spark, odd):
    target = tempfile.mkdtemp(prefix="ingest-")
    first = _sorted(etl_jobs.event_log_ingest(spark, odd, target=target))
    second = _sorted(etl_jobs.event_log_ingest(spark, odd, target=target))
    assert first == second
    total = duckdb.sql(f"select count(*) from '{odd}/feed_actions.parquet'").fetchall()[0][0]
    assert sum(r[3] for r in first if r[0] == "feed") == total
    from feedlens.sources import ingest

    q = ingest.quarantined_rows(spark, target, "feed")
    assert q.count() > 0 and q.where("reason is null").count() == 0
    valid = ingest.valid_rows(spark, target, "feed")
    assert valid.where("action not in ('view', 'like')").count() == 0
    assert "event_date" in valid.columns


def test_sql_template(spark, sf001):
    out = report_jobs.sql_template_query(spark, sf001)
    assert set(out.columns) == {"date", "os", "users", "views", "likes", "messages"}
    assert out.count() > 0
