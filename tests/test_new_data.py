"""Late rows, days without rows, logs that fall silent, and reads from the catalog.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.operators import anomaly, etl, experiments
from feedlens.plans import etl_jobs, report_jobs
from feedlens.sources import ingest
from feedlens.sources.logs import Logs, read_dimension_table, read_feed, read_outbox, table_path
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, MESSAGE_SOURCE_SCHEMA, PROFILE_SNAPSHOT_SCHEMA
from feedlens.streaming.streams import AlertSink


def _feed(spark, rows):
    return spark.createDataFrame([(u, 1, "view", t, os, 1, 20, "c", "ads", 1) for u, t, os in rows], FEED_SCHEMA)


def _messages(spark, rows, schema=MESSAGE_SCHEMA):
    return spark.createDataFrame([(u, r, t, "iOS", 1, 20, "c", "ads") for u, r, t in rows], schema)


def test_a_batch_with_late_rows_adds_to_earlier_days(spark):
    base = tempfile.mkdtemp(prefix="late-")
    day = dt.datetime(2024, 6, 1, 12)
    for name, n in (("one", 5), ("two", 2)):
        _feed(spark, [(i, day, "iOS") for i in range(n)]).write.parquet(f"{base}/{name}/feed_actions.parquet")
        _messages(spark, [(1, 2, day)] * n, MESSAGE_SOURCE_SCHEMA).write.parquet(f"{base}/{name}/message_actions.parquet")
    for name, expected in (("one", 5), ("two", 7), ("one", 7), ("two", 7)):
        counts = etl_jobs.event_log_ingest(spark, f"{base}/{name}", target=f"{base}/out").collect()
        assert {(r.log, r.rows) for r in counts} == {("feed", expected), ("messages", expected)}
    assert ingest.valid_rows(spark, f"{base}/out", "feed").count() == 7


def test_a_day_without_log_rows_keeps_no_old_rows(spark, sf001):
    before = read_dimension_table(spark, table_path(sf001, "dimension_loads"))
    assert before.where("event_date = '2024-05-25'").count() > 0
    after = etl_jobs.daily_dimension_load(spark, sf001, as_of="2024-05-26")
    assert after.where("event_date = '2024-05-25'").count() == 0
    assert after.count() == before.where("event_date <> '2024-05-25'").count()


def test_no_report_for_a_day_without_rows(spark, sf001):
    outbox = f"{tempfile.mkdtemp(prefix='no-day-')}/outbox"
    end = Logs.load(spark, sf001).feed.agg(F.max("time")).first()[0].date()
    as_of = end + dt.timedelta(days=3)
    spark.createDataFrame([], read_outbox(spark, table_path(sf001, "alert_outbox")).schema).write.parquet(outbox)
    assert report_jobs.feed_daily_report(spark, sf001, as_of=as_of, outbox=outbox).count() > 0
    assert read_outbox(spark, outbox).count() == 0


def test_snapshot_of_all_days_equals_the_full_history(spark, sf001):
    logs = Logs.load(spark, sf001)
    state = spark.createDataFrame([], PROFILE_SNAPSHOT_SCHEMA)
    for as_of, days in (("2024-06-10", 60), ("2024-06-20", 12), ("2024-06-20", 12), ("2024-07-20", 32)):
        state = etl.updated_profiles(state, logs.feed, logs.messages, as_of, days)
    kept = {(r.user_id, r.log): (r.os, r.gender, r.age) for r in state.collect()}
    for r in etl.user_profiles(logs.feed, logs.messages).collect():
        if r.profile_source != "none":
            assert kept[r.user_id, r.profile_source] == (r.os, r.gender, r.age)


def test_an_empty_bucket_raises_an_alert(spark):
    start = dt.datetime(2024, 6, 1)
    at = [start + dt.timedelta(minutes=15 * i) for i in range(14)]
    feed = _feed(spark, [(u, t, "iOS") for t in at if t != at[10] for u in range(4)])
    messages = _messages(spark, [(u, 9, t) for t in at for u in range(3)])
    alerts = anomaly.outage_alerts(anomaly.unbroken_series(feed, messages)).where(F.col("period") == F.lit(at[10])).collect()
    assert {(r.metric, r.value, r.silent) for r in alerts} == {("users_feed", 0.0, True), ("views", 0.0, True)}


def test_audit_names_each_kind_of_difference(spark):
    columns = "event_date string, dimension string, dimension_value string, " + ", ".join(f"{c} long" for c in etl.COUNTERS)

    def cube(*rows):
        return spark.createDataFrame([(d, "os", v, n, 0, 0, 0, 0, 0) for d, v, n in rows], columns)

    stored = cube(("d1", "a", 1), ("d1", "a", 1), ("d1", "b", 2), ("d1", "c", 3), ("d2", "a", 1), ("d3", "a", 1))
    fresh = cube(("d1", "a", 1), ("d1", "b", 9), ("d1", "d", 1), ("d3", "a", 1))
    found = {r.event_date: tuple(r)[1:] for r in etl.audit_cube(stored, fresh).collect()}
    assert found == {"d1": (1, 1, 1, 0, 1, True), "d2": (0, 0, 1, 0, 0, False), "d3": (0, 0, 0, 1, 0, False)}


def test_logs_can_be_read_by_table_name(spark, sf001):
    Logs.load(spark, sf001).feed.createOrReplaceTempView("feed_by_name")
    assert read_feed(spark, "feed_by_name", "table").count() == read_feed(spark, table_path(sf001, "feed_actions")).count()


@pytest.mark.parametrize("operator", ["smoothed", "histogram"])
def test_users_are_not_shuffled_by_group(spark, operator):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        units = spark.range(100).selectExpr("id % 2 AS exp_group", "id AS user_id", "1L AS likes", "id AS views", "id / 100 AS ctr")
        out = experiments.smoothed_ctr(units) if operator == "smoothed" else experiments.histogram(units, "ctr")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [exp_group" in plan
        assert out.count() == (100 if operator == "smoothed" else 100)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_alerts_do_not_depend_on_micro_batches(spark, sf001):
    logs = Logs.load(spark, sf001)
    metrics = anomaly.bucket_metrics(logs.feed, logs.messages).where("period < '2024-06-01'").cache()
    expected = {tuple(r) for r in anomaly.alert_backtest(anomaly.to_long(metrics)).select("period", "metric").collect()}
    base = tempfile.mkdtemp(prefix="turns-")
    sink = AlertSink(f"{base}/buckets", f"{base}/outbox")
    periods = sorted(r.period for r in metrics.select("period").collect())
    cuts = [periods[0], periods[len(periods) // 2], periods[len(periods) // 2 + 3], periods[-1] + dt.timedelta(minutes=1)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = metrics.where((F.col("period") >= F.lit(a)) & (F.col("period") < F.lit(b)))
        sink(part, i)
        sink(part, i)  # a repeated micro-batch changes nothing
    got = [tuple(r) for r in read_outbox(spark, f"{base}/outbox").select("period", "metric").collect()]
    assert len(got) == len(set(got)) and set(got) == expected
