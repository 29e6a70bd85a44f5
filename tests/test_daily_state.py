"""Profiles kept from run to run, sessions, and charts of resampled results.

Rows written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import experiments, sessions
from feedlens.plans import experiment_jobs
from feedlens.sources import ingest
from feedlens.sources.logs import Logs
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.datetime(2024, 6, 1)


def _feed(spark, rows):
    return spark.createDataFrame([(u, 1, "view", t, "iOS", 1, 20, "c", "ads", 1) for u, t in rows], FEED_SCHEMA)


def _messages(spark, rows):
    return spark.createDataFrame([(u, 99, t, "iOS", 1, 20, "c", "ads") for u, t in rows], MESSAGE_SCHEMA)


def test_sessions_by_hand(spark):
    minutes = [0, 30, 61, 61, 1425, 1450]
    feed = _feed(spark, [(1, DAY + dt.timedelta(minutes=m)) for m in minutes])
    never_resting = [(2, DAY + dt.timedelta(minutes=20 * i)) for i in range(300)]
    messages = _messages(spark, [(1, DAY + dt.timedelta(minutes=1430)), *never_resting])
    found = sessions.user_sessions(feed, messages)
    rows = [((r.started - DAY).total_seconds() / 60, (r.ended - DAY).total_seconds() / 60, r.used_messenger) for r in found.where("user_id = 1").orderBy("started").collect()]
    assert rows == [(0, 30, False), (61, 61, False), (1425, 1450, True)]
    assert found.where("user_id = 2").count() == 1
    day = sessions.session_days(found).collect()
    assert [(r.users, r.sessions, r.both_services, r.mean_minutes, r.median_minutes) for r in day] == [(2, 4, 1, pytest.approx(6035 / 4), 27.5)]
    assert sessions.session_days(sessions.user_sessions(feed.limit(0), messages.limit(0))).count() == 0


def test_resampled_series_keep_their_sizes(spark, sf001):
    def sizes(sample):
        found = experiment_jobs.resampling_distributions(spark, sf001, sample_size=sample)
        return {r.series: (r.n, r.bins) for r in found.groupBy("series").agg(F.sum("n").alias("n"), F.max("bin").alias("bins")).collect()}

    units = experiments.user_ctr(Logs.load(spark, sf001).feed, *experiment_jobs.WEEK, (1, 2))
    buckets = {r.exp_group: r.n for r in experiments.bucket_ctr(units).groupBy("exp_group").agg(F.count("bucket_ctr").alias("n")).collect()}
    few = sizes(50)
    assert {k: n for k, (n, _) in few.items()} == {
        "control_ctr": 1000, "treatment_ctr": 1000, "diff": 1000, "bucket_control": buckets[1], "bucket_treatment": buckets[2], "aa_p_value": 10000,
    }
    assert few["bucket_control"][1] == few["bucket_treatment"][1] == 20
    assert "aa_p_value" not in sizes(100_000)


def test_a_batch_has_one_name_however_its_path_is_written(spark, tmp_path):
    path = str(tmp_path / "feed")
    assert ingest.batch_name(spark, path) == ingest.batch_name(spark, f"file:{path}") == ingest.batch_name(spark, path + "/")
