"""Steps that deal their rows to more tasks as tables grow. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import quality, recommend
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

NOON = dt.datetime(2024, 6, 10, 12)
PROFILE = ("iOS", 1, 20, "c", "ads")


def _feed(spark, n):
    rows = [(user, user % 7, action, NOON, *PROFILE, 1) for user in range(n // 2) for action in ("view", "like")]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def test_audit_compares_few_rows_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_AT_ONCE", 10, raising=False)
    feed, messages = _feed(spark, 2000), spark.createDataFrame([(1, 2, NOON, *PROFILE)] * 2, MESSAGE_SCHEMA)
    found = quality.log_quality(feed, messages)
    assert ", 200)" in _plan(found)
    failing = {(r.log, r.check_name): r.failing for r in found.collect()}
    assert {k for k, n in failing.items() if n} == {("messages", "repeated")} and failing["messages", "repeated"] == 1


def test_recommendations_are_dealt_by_user_once(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ROWS_AT_ONCE", 10, raising=False)
    plan = _plan(recommend.recommendations(_feed(spark, 2000), NOON + dt.timedelta(days=1)))
    assert ", 200)" in plan and "LeftAnti" not in plan
