"""Two-sample tests as aggregations: Welch's t-test and the Mann-Whitney rank-sum test.

Both take a long table of (by..., group, value) and return one row per ``by`` key, so
many tests (metric variants, group pairs, A/A iterations) run as one distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.stats import normal_two_sided, student_t_two_sided
from feedlens.session import shared_dir

TEST_COLUMNS = ["control_n", "treatment_n", "statistic", "dof", "p_value"]


def _tested(df: DataFrame, value: str, group: str, control, treatment) -> DataFrame:
    return df.where(F.col(value).isNotNull() & F.col(group).isin(control, treatment))


def welch_of_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Welch's test from (by..., control_n, treatment_n, control_mean, treatment_mean, _vc, _vt),
    the last two being the sample variances."""
    ec = F.col("_vc") / F.col("control_n")
    et = F.col("_vt") / F.col("treatment_n")
    valid = (F.col("control_n") >= 2) & (F.col("treatment_n") >= 2) & ~((F.col("_vc") == 0) & (F.col("_vt") == 0))
    t = F.when(valid, (F.col("control_mean") - F.col("treatment_mean")) / F.sqrt(ec + et))
    dof = F.when(
        valid,
        (ec + et) * (ec + et) / (ec * ec / (F.col("control_n") - 1) + et * et / (F.col("treatment_n") - 1)),
    )
    out = moments.select(*by, "control_n", "treatment_n", "control_mean", "treatment_mean", t.alias("t"), dof.alias("dof"))
    return out.withColumn("p_value", student_t_two_sided(F.col("t"), F.col("dof")))


def welch_ttest(df: DataFrame, value: str, group: str, control, treatment, by: Sequence[str] = ()) -> DataFrame:
    """Two-sided Welch t-test of ``value`` between two groups, control first.

    Returns (by..., control_n, treatment_n, control_mean, treatment_mean, t, dof, p_value).
    ``t``, ``dof`` and ``p_value`` are NULL when a group has fewer than two values or both
    variances are 0. One aggregation with partial aggregation; the tail is computed once
    per result row.
    """
    rows = _tested(df, value, group, control, treatment)
    is_c = F.col(group) == F.lit(control)
    is_t = F.col(group) == F.lit(treatment)
    v = F.col(value).cast("double")
    agg = rows.groupBy(*by).agg(
        F.count(F.when(is_c, v)).alias("control_n"),
        F.count(F.when(is_t, v)).alias("treatment_n"),
        F.avg(F.when(is_c, v)).alias("control_mean"),
        F.avg(F.when(is_t, v)).alias("treatment_mean"),
        F.var_samp(F.when(is_c, v)).alias("_vc"),
        F.var_samp(F.when(is_t, v)).alias("_vt"),
    )
    return welch_of_moments(agg, by)


def mann_whitney(df: DataFrame, value: str, group: str, control, treatment, by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Two-sided Mann-Whitney test, normal approximation with tie and continuity corrections.

    ``u`` is the number of (control, treatment) pairs with the control value larger, ties
    counting one half. Values are collapsed to counts per distinct value, cut into
    value-range slices, and the count of treatment values below each value is a running
    sum inside its slice plus the totals of lower slices. No task ever holds all values.
    Returns (by..., control_n, treatment_n, u, z, p_value).
    """
    rows = _tested(df, value, group, control, treatment)
    v = F.col(value).cast("double")
    counts = rows.groupBy(*by, v.alias("_v")).agg(
        F.count_if(F.col(group) == F.lit(control)).alias("_c1"),
        F.count_if(F.col(group) == F.lit(treatment)).alias("_c2"),
    )
    spark = df.sparkSession
    n_slices = slices or max(8, spark.sparkContext.defaultParallelism)
    # Range partitioning gives contiguous value ranges in partition order; the partition
    # id is the slice number. Range bounds come from sampling, so the slices are written
    # once (a reliable checkpoint in the shared folder) and both uses below read the same
    # assignment, also after a lost executor.
    shared_dir(spark)
    ranged = counts.repartitionByRange(n_slices, *by, "_v").withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy(*by, "_slice").agg(F.sum("_c2").alias("_s2"))
    below_slices = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_slice", F.coalesce(F.sum("_s2").over(below_slices), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*by, "_slice").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(offsets, [*by, "_slice"]).select(
        *by,
        "_c1",
        "_c2",
        (F.col("_off") + F.coalesce(F.sum("_c2").over(within), F.lit(0))).alias("_below"),
    )
    t = (F.col("_c1") + F.col("_c2")).cast("double")
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_c1"), F.lit(0)).alias("control_n"),
        F.coalesce(F.sum("_c2"), F.lit(0)).alias("treatment_n"),
        F.sum(F.col("_c1") * (F.col("_below") + F.col("_c2") / 2.0)).alias("u"),
        F.sum(t * t * t - t).alias("_ties"),
    )
    n1 = F.col("control_n").cast("double")
    n2 = F.col("treatment_n").cast("double")
    n = n1 + n2
    var = n1 * n2 / 12.0 * (n + 1.0 - F.col("_ties") / (n * (n - 1.0)))
    sigma = F.when((n1 > 0) & (n2 > 0) & (var > 0), F.sqrt(var))
    z = (F.greatest(F.col("u"), n1 * n2 - F.col("u")) - n1 * n2 / 2.0 - 0.5) / sigma
    out = agg.select(*by, "control_n", "treatment_n", F.coalesce("u", F.lit(0.0)).alias("u"), z.alias("z"))
    out = out.withColumn("p_value", normal_two_sided(F.col("z")))
    return out


def compare(df: DataFrame, value: str, group: str, control, treatment, by: Sequence[str] = (), tests: Sequence[str] = ("welch", "mann_whitney")) -> DataFrame:
    """Run the chosen tests; one row per (by..., test) with a common result layout."""
    parts = []
    if "welch" in tests:
        w = welch_ttest(df, value, group, control, treatment, by)
        parts.append(w.select(*by, F.lit("welch").alias("test"), "control_n", "treatment_n", F.col("t").alias("statistic"), "dof", "p_value"))
    if "mann_whitney" in tests:
        m = mann_whitney(df, value, group, control, treatment, by)
        parts.append(
            m.select(*by, F.lit("mann_whitney").alias("test"), "control_n", "treatment_n", F.col("u").alias("statistic"), F.lit(None).cast("double").alias("dof"), "p_value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*by, "test", F.col("control_n").cast("long"), F.col("treatment_n").cast("long"), "statistic", "dof", "p_value")
