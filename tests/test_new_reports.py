"""Charts, weekly audience flow, log audit, segment effects and detector precision on small rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import anomaly, distributions, experiments, quality, significance
from feedlens.plans import etl_jobs, experiment_jobs
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

NOON = dt.datetime(2024, 6, 12, 12)


def _feed(spark, rows):
    """Rows of (user, post, action, time)."""
    return spark.createDataFrame([(u, p, a, t, "iOS", 1, 20, "c", "ads", 1) for u, p, a, t in rows], FEED_SCHEMA)


def _messages(spark, rows):
    """Rows of (sender, receiver, time)."""
    return spark.createDataFrame([(u, r, t, "iOS", 1, 20, "c", "ads") for u, r, t in rows], MESSAGE_SCHEMA)


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(5)
    series = {"even": np.arange(8.0), "ties": rng.integers(0, 4, 501).astype(float), "wide": rng.normal(size=1000), "one": np.array([3.5])}
    rows = [(name, float(x)) for name, xs in series.items() for x in xs] + [("ties", None)]
    ranges = distributions.value_ranges(spark.createDataFrame(rows, "name string, x double"), ["name"], "x")
    for r in distributions.quantiles(ranges, ["name"], (0.25, 0.5, 0.9)).collect():
        assert r["n"] == len(series[r["name"]])
        assert r["quantiles"] == pytest.approx(np.quantile(series[r["name"]], [0.25, 0.5, 0.9]))


def test_automatic_bins_by_hand(spark):
    # 8 values: log2(8) + 1 = 4; spread 7 over width 2 * 3.5 / 2 = 3.5 gives 2 bins, so 4 stay.
    # One far value: the spread is 70, the quartiles hardly move, and the second rule gives more.
    near, far = [float(i) for i in range(8)], [float(i) for i in range(7)] + [70.0]
    rows = [("near", x) for x in near] + [("far", x) for x in far] + [("flat", 2.0)] * 3
    found = distributions.histograms(spark.createDataFrame(rows, "s string, value double"), ["s"], count="n").collect()
    by = {s: sorted((r.bin, r.bin_low, r.bin_high, r.n) for r in found if r.s == s) for s in ("near", "far", "flat")}
    assert by["near"] == [(1, 0.0, 1.75, 2), (2, 1.75, 3.5, 2), (3, 3.5, 5.25, 2), (4, 5.25, 7.0, 2)]
    assert len(by["far"]) == 20 and by["far"][0][3] == 4 and by["far"][-1][3] == 1
    assert by["flat"] == [(1, 2.0, 2.0, 3)]
    every = experiments.histogram(spark.createDataFrame([(1, x) for x in near], "exp_group int, ctr double"), "ctr", bins=None)
    assert every.count() == 4


def test_histograms_of_nothing(spark):
    empty = spark.createDataFrame([("a", None)], "s string, value double")
    assert distributions.histograms(empty, ["s"]).count() == 0


def test_a_like_before_its_view_fails_the_audit(spark):
    minute = dt.timedelta(minutes=1)
    feed = _feed(spark, [
        (1, 7, "like", NOON), (1, 7, "view", NOON + minute),
        (2, 7, "view", NOON), (2, 7, "like", NOON), (2, 8, "like", NOON), (2, 8, "like", NOON),
        (3, 7, "View", NOON - minute), (3, 7, "like", NOON),
    ])
    messages = _messages(spark, [(1, 1, NOON), (1, 99, NOON), (9, 2, NOON), (9, 2, NOON)])
    found = {(r.log, r.check_name): (r.total, r.failing) for r in quality.log_quality(feed, messages).collect()}
    assert found == {
        ("feed", "repeated"): (8, 1), ("feed", "incomplete_profile"): (8, 0), ("feed", "unknown_action"): (8, 1),
        ("feed", "like_without_view"): (8, 4),
        ("messages", "repeated"): (4, 1), ("messages", "incomplete_profile"): (4, 0), ("messages", "self_message"): (4, 1),
        ("messages", "unknown_receiver"): (4, 1),
    }


def test_the_audit_reads_catalog_tables(spark):
    _feed(spark, [(1, 7, "view", NOON)]).createOrReplaceTempView("audited_feed")
    _messages(spark, [(1, 2, NOON)]).createOrReplaceTempView("audited_messages")
    assert etl_jobs.log_quality_audit(spark, None, "audited_feed", "audited_messages").where("total = 1").count() == 8


def test_segment_effects_equal_single_tests(spark, sf001):
    units = experiments.profiled_units(experiment_jobs.Logs.load(spark, sf001).feed, "2024-06-10", "2024-06-16", (1, 2)).cache()
    rows = experiments.effect_by_segment(units, 1, 2).collect()
    for dimension in experiments.SEGMENTS:
        of = [r for r in rows if r.dimension == dimension]
        assert sum(r.control_users for r in of) == units.where("exp_group = 1").count()
        assert sum(r.treatment_users for r in of) == units.where("exp_group = 2").count()
    for r in [r for r in rows if r.dimension in ("os", "source")]:
        here = units.where(F.coalesce(F.col(r.dimension), F.lit("unknown")) == r.dimension_value)
        values = here.withColumn("x", F.col("likes") - F.lit(r.control_ctr) * F.col("views"))
        assert r.p_value == pytest.approx(significance.welch_ttest(values, "x", "exp_group", 1, 2).first().p_value, abs=1e-9)


def test_every_setting_and_metric_has_a_precision_row(spark):
    start = dt.datetime(2024, 6, 1)
    at = [start + dt.timedelta(minutes=15 * i) for i in range(40)]
    rows = [("views", t, 500.0 if i == 30 else 10.0 + i % 3) for i, t in enumerate(at)]
    series = spark.createDataFrame(rows, "metric string, period timestamp, value double")
    incidents = [(at[30], at[31]), (at[5], at[6])]
    found = anomaly.alert_precision(series, incidents).collect()
    assert len(found) == 12 * 6
    for r in found:
        assert (r.alerts, r.hits, r.precision, r.incidents_found) == ((1, 1, 1.0, 1) if r.metric == "views" else (0, 0, None, 0))
