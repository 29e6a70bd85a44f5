"""Known answers and brute-force checks of the experiment statistics."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.functions.draws import poisson_cdf
from feedlens.functions.stats import normal_two_sided, student_t_two_sided
from feedlens.operators import experiments, significance

# Two made-up groups of five users with ten or twenty views each.
VIEWS = [10, 10, 10, 10, 20]
CONTROL_LIKES = [1, 2, 3, 4, 5]
TREATMENT_LIKES = [3, 5, 6, 4, 12]


@pytest.fixture(scope="module")
def units(spark):
    rows = [(0, i, l, v) for i, (l, v) in enumerate(zip(CONTROL_LIKES, VIEWS))]
    rows += [(1, 100 + i, l, v) for i, (l, v) in enumerate(zip(TREATMENT_LIKES, VIEWS))]
    df = spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", F.col("likes") / F.col("views"))


def test_tails(spark):
    row = spark.range(1).select(
        student_t_two_sided(F.lit(2.0), F.lit(10.0)).alias("t"), normal_two_sided(F.lit(1.96)).alias("z")
    ).first()
    assert row.t == pytest.approx(0.073388, abs=1e-6)
    assert row.z == pytest.approx(0.049996, abs=1e-6)


def test_poisson_cdf():
    assert poisson_cdf(1.0, 5) == pytest.approx([0.367879, 0.735759, 0.919699, 0.981012, 0.996340, 0.999406], abs=1e-6)


def test_global_and_smoothed_ctr(units):
    g = {r.exp_group: r.global_ctr for r in experiments.global_ctr(units).collect()}
    assert g == {0: pytest.approx(0.25), 1: pytest.approx(0.5)}
    s = {(r.exp_group, r.user_id): r.smoothed_ctr for r in experiments.smoothed_ctr(units, 5).collect()}
    assert s[(0, 0)] == pytest.approx(0.15)
    assert s[(1, 100)] == pytest.approx(0.366667, abs=1e-6)
    raw = {(r.exp_group, r.user_id): r.smoothed_ctr for r in experiments.smoothed_ctr(units, 0).collect()}
    assert raw[(1, 104)] == pytest.approx(12 / 20)


def test_welch_on_ctr(units):
    r = significance.welch_ttest(units, "ctr", "exp_group", 0, 1).first()
    assert (r.t, r.dof, r.p_value) == (pytest.approx(-2.994345, abs=1e-6), pytest.approx(7.818080, abs=1e-6), pytest.approx(0.017678, abs=1e-6))


def test_mann_whitney_on_ctr(units):
    r = significance.mann_whitney(units, "ctr", "exp_group", 0, 1).first()
    assert r.u == 2
    assert r.z == pytest.approx(2.108185, abs=1e-6)
    assert r.p_value == pytest.approx(0.035015, abs=1e-6)


def test_linearized_likes_and_welch(units):
    lin = experiments.linearize(units, 0, 1)
    vals = {(r.exp_group, r.user_id): r.linearized_likes for r in lin.collect()}
    assert [vals[(0, i)] for i in range(5)] == pytest.approx([-1.5, -0.5, 0.5, 1.5, 0.0])
    assert [vals[(1, 100 + i)] for i in range(5)] == pytest.approx([0.5, 2.5, 3.5, 1.5, 7.0])
    r = significance.welch_ttest(lin, "linearized_likes", "exp_group", 0, 1).first()
    assert (r.t, r.dof, r.p_value) == (pytest.approx(-2.449490, abs=1e-6), pytest.approx(5.538462, abs=1e-6), pytest.approx(0.053196, abs=1e-6))


def test_welch_null_cases(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 1.0), (1, 1.0), (1, 1.0), (1, 2.0)], "g int, v double")
    r = significance.welch_ttest(df.where("g = 0 or v = 1.0"), "v", "g", 0, 1).first()
    assert r.t is None and r.p_value is None
    one = significance.welch_ttest(df.where("g = 1 or v < 0"), "v", "g", 0, 1).first()
    assert one.control_n == 0 and one.t is None


def _brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x, y in itertools.product(a, b))


@pytest.mark.parametrize("slices", [1, 3, 16])
def test_mann_whitney_brute_force(spark, slices):
    rnd = random.Random(7)
    rows = [(0, float(rnd.randint(0, 20))) for _ in range(60)] + [(1, float(rnd.randint(3, 25))) for _ in range(45)]
    rows += [(0, None), (1, None), (2, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    r = significance.mann_whitney(df, "v", "g", 0, 1, slices=slices).first()
    a = [v for g, v in rows if g == 0 and v is not None]
    b = [v for g, v in rows if g == 1 and v is not None]
    u = _brute_u(a, b)
    assert r.u == pytest.approx(u)
    n1, n2 = len(a), len(b)
    counts = {}
    for x in a + b:
        counts[x] = counts.get(x, 0) + 1
    n = n1 + n2
    ties = sum(t**3 - t for t in counts.values())
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    assert r.z == pytest.approx(z)
    assert r.p_value == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))))


def test_mann_whitney_by_key(spark):
    rows = [("a", 0, 1.0), ("a", 1, 2.0), ("a", 0, 3.0), ("b", 0, 5.0), ("b", 1, 4.0), ("b", 1, 4.0)]
    df = spark.createDataFrame(rows, "k string, g int, v double")
    got = {r.k: r.u for r in significance.mann_whitney(df, "v", "g", 0, 1, by=["k"]).collect()}
    assert got == {"a": 1.0, "b": 2.0}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 1.0), (2, 0.5), (2, 1.0), (2, None)], "exp_group int, ctr double")
    h = experiments.histogram(df, "ctr", bins=4).orderBy("exp_group", "bin").collect()
    assert len(h) == 8
    assert [r.users for r in h if r.exp_group == 1] == [1, 0, 0, 1]
    assert [r.users for r in h if r.exp_group == 2] == [0, 0, 1, 1]
    flat = experiments.histogram(df.where("ctr = 1.0"), "ctr", bins=4).collect()
    assert [(r.bin, r.bin_low, r.bin_high, r.users) for r in sorted(flat)] == [(1, 1.0, 1.0, 1), (1, 1.0, 1.0, 1)]


def test_bucket_ctr_laws(spark, sf001):
    from feedlens.plans import experiment_jobs

    units = experiment_jobs.user_ctr(spark, sf001, groups=(1, 2))
    b = experiments.bucket_ctr(units, 50)
    per_group = {r.exp_group: (r.u, r.l, r.v, r.n) for r in b.groupBy("exp_group").agg(
        F.sum("users").alias("u"), F.sum("likes").alias("l"), F.sum("views").alias("v"), F.count("*").alias("n")).collect()}
    totals = {r.exp_group: (r.users, r.likes, r.views) for r in units.groupBy("exp_group").agg(
        F.count("*").alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views")).collect()}
    for g, (u, l, v, n) in per_group.items():
        assert (u, l, v) == totals[g] and n <= 50


def test_poisson_bootstrap_bounds_and_partitioning(spark, sf001):
    from feedlens.plans import experiment_jobs

    units = experiment_jobs.user_ctr(spark, sf001, groups=(1, 2))
    reps = experiments.poisson_bootstrap(units, replicates=1000, seed=11)
    again = experiments.poisson_bootstrap(units.repartition(3), replicates=1000, seed=11, partitions=5)
    a = sorted(reps.collect())
    assert a == sorted(again.collect())
    stats = units.groupBy("exp_group").agg((F.sum("likes") / F.sum("views")).alias("g")).collect()
    for s in stats:
        g = s.g
        S = units.where(F.col("exp_group") == s.exp_group).agg(
            (F.sqrt(F.sum((F.col("likes") - g * F.col("views")) ** 2)) / F.sum("views")).alias("s")
        ).first().s
        m = reps.where(F.col("exp_group") == s.exp_group).agg(F.avg("ctr").alias("m"), F.stddev_samp("ctr").alias("sd")).first()
        assert abs(m.m - g) <= 5 * S / math.sqrt(1000) + 0.002
        assert abs(m.sd - S) <= 0.1 * S


def test_bootstrap_diff_law(spark, sf001):
    from feedlens.plans import experiment_jobs

    d = experiment_jobs.bootstrap_diff(spark, sf001, replicates=200)
    rows = d.collect()
    assert len(rows) == 200
    assert all(r.diff == pytest.approx(r.treatment_ctr - r.control_ctr) for r in rows)


def test_aa_pvalues_calibrated_on_identical_groups(spark):
    # Made-up population: both groups drawn from one normal distribution.
    rnd = random.Random(3)
    rows = [(g, g * 10000 + i, rnd.gauss(0.2, 0.05)) for g in (2, 3) for i in range(1500)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, ctr double")
    p = experiments.aa_pvalues(units, 2, 3, iterations=2000, sample_size=50, seed=5)
    rate = experiments.false_positive_rate(p, 2000).first()
    assert rate.iterations == 2000
    assert 3.5 <= rate.fpr_pct <= 6.5
    vals = sorted(r.p_value for r in p.collect())
    ks = max(max(abs((i + 1) / len(vals) - v), abs(i / len(vals) - v)) for i, v in enumerate(vals))
    assert ks <= 0.04
    # The same draws however the units are partitioned; sums may differ in the last bits.
    again = {r.iteration: r.p_value for r in experiments.aa_pvalues(units.repartition(7), 2, 3, 2000, 50, 5).collect()}
    assert all(again[r.iteration] == pytest.approx(r.p_value, abs=1e-9) for r in p.collect())


def test_aa_sample_sizes_are_exact(spark):
    rows = [(g, g * 1000 + i, float(i % 7)) for g in (0, 1) for i in range(60)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, ctr double")
    from feedlens.operators.experiments import dense_index

    idx = dense_index(units, "exp_group", "user_id", slices=4)
    got = sorted((r.exp_group, r._idx) for r in idx.collect())
    assert got == sorted((g, i) for g in (0, 1) for i in range(60))


def test_aa_group_too_small_is_an_error(spark):
    units = spark.createDataFrame([(0, i, 0.1 * i) for i in range(5)] + [(1, 10 + i, 0.2) for i in range(50)], "exp_group int, user_id long, ctr double")
    with pytest.raises(Exception):
        experiments.aa_pvalues(units, 0, 1, iterations=5, sample_size=10).collect()
