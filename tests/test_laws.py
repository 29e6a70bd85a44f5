"""Laws and brute-force checks of the jobs that have no reference SQL."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import significance
from feedlens.plans import experiment_jobs, report_jobs
from feedlens.sources.logs import Logs


def _welch(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    ea, eb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(ea + eb)
    dof = (ea + eb) ** 2 / (ea**2 / (len(a) - 1) + eb**2 / (len(b) - 1))
    return t, dof


def _u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(a, b))


def test_app_user_daily_laws(spark, sf001):
    out = report_jobs.app_user_daily(spark, sf001)
    logs = Logs.load(spark, sf001)
    per_day = out.groupBy("date", "user_id").agg(F.sum("messages").alias("m"), F.count_if(F.col("messages") > 0).alias("rows_with"))
    sent = logs.messages.groupBy(F.to_date("time").alias("date"), "user_id").agg(F.count("*").alias("n"))
    joined = per_day.join(sent, ["date", "user_id"], "left").where(F.coalesce("n", F.lit(0)) != F.col("m"))
    assert joined.count() == 0
    assert per_day.where("rows_with > 1").count() == 0
    tot = out.agg(F.sum("views"), F.sum("likes")).first()
    raw = logs.feed.agg(F.count_if(F.col("action") == "view"), F.count_if(F.col("action") == "like")).first()
    assert tuple(tot) == tuple(raw)


def test_welch_and_mann_whitney_on_real_units(spark, sf001):
    units = experiment_jobs.user_ctr(spark, sf001, groups=(1, 2)).where("ctr is not null").collect()
    a = [r.ctr for r in units if r.exp_group == 1]
    b = [r.ctr for r in units if r.exp_group == 2]
    w = experiment_jobs.welch_ttest(spark, sf001).first()
    t, dof = _welch(a, b)
    assert (w.control_n, w.treatment_n) == (len(a), len(b))
    assert w.t == pytest.approx(t, rel=1e-9) and w.dof == pytest.approx(dof, rel=1e-9)
    assert 0.0 <= w.p_value <= 1.0
    m = experiment_jobs.mann_whitney(spark, sf001).first()
    assert m.u == pytest.approx(_u(a, b))


def test_battery_equals_its_parts(spark, sf001):
    battery = {(r.test, r.metric): tuple(r)[2:] for r in experiment_jobs.ab_test_battery(spark, sf001).collect()}
    assert len(battery) == 7
    methods = {(r.test, r.metric): tuple(r)[2:] for r in experiment_jobs.ab_methods_report(spark, sf001).collect()}
    buckets = {(r.test, "bucket_ctr"): tuple(r)[1:] for r in experiment_jobs.bucket_ctr_tests(spark, sf001).collect()}
    for key, row in list(methods.items()) + list(buckets.items()):
        for got, want in zip(battery[key], row):
            assert got == want if want is None else got == pytest.approx(want, rel=1e-9)
    lin = {r.metric: r for r in experiment_jobs.ab_linearized_report(spark, sf001, pairs=((1, 2),)).collect()}
    assert battery[("welch", "linearized_likes")][2] == pytest.approx(lin["linearized_likes"].t, rel=1e-9)


def test_all_pairs_equal_single_pair_tests(spark, sf001):
    rows = experiment_jobs.ab_all_pairs(spark, sf001).collect()
    units = experiment_jobs.user_ctr(spark, sf001, groups=None)
    groups = sorted(r.exp_group for r in units.select("exp_group").distinct().collect())
    assert {(r.control, r.treatment) for r in rows} == set(itertools.combinations(groups, 2))
    for r in rows:
        if (r.control, r.treatment) != (1, 3):
            continue
        single = significance.compare(units, "ctr", "exp_group", 1, 3).where(F.col("test") == r.test).first()
        assert (r.control_n, r.treatment_n) == (single.control_n, single.treatment_n)
        assert r.statistic == pytest.approx(single.statistic, rel=1e-9)
        assert r.p_value == pytest.approx(single.p_value, rel=1e-9)


def test_report_summaries_show_input_numbers(spark, sf001):
    kpis = report_jobs.feed_daily_kpis(spark, sf001).orderBy(F.col("date").desc()).first()
    s = report_jobs.feed_report_summary(spark, sf001).first()
    assert (s.date, s.dau, s.views, s.likes) == (kpis.date, kpis.dau, kpis.views, kpis.likes)
    assert s.ctr_pct == pytest.approx(round(100 * kpis.ctr, 2), abs=0.005)
    assert str(kpis.dau) in s.text and f"{s.ctr_pct:.2f}%" in s.text
    changes = {r.metric: r for r in report_jobs.day_over_day(spark, sf001).where("date = date'2024-06-12'").collect()}
    summary = report_jobs.app_report_summary(spark, sf001).first()
    assert f"dau {int(changes['dau'].value)}" in summary.audience
    assert f"views {int(changes['views'].value)}" in summary.events
    assert f"{round(100 * changes['retention_rate'].value, 2):.2f}".rstrip("0").rstrip(".") in summary.audience
