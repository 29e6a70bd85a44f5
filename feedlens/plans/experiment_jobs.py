"""Experiment analysis jobs over the feed log's experiment groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import circles, distributions, experiments, significance
from feedlens.session import run_dir
from feedlens.sources.logs import Logs

WEEK = ("2024-06-10", "2024-06-16")
AA_WEEK = ("2024-06-03", "2024-06-09")
PRIOR_WEEKS = ("2024-05-27", "2024-06-09")
GROUPS = (0, 1, 2, 3)


# Reports that compare the same units in several ways cache them, so the log is read once.
def _units(spark: SparkSession, data_dir: str, dates=WEEK, groups=GROUPS) -> DataFrame:
    return experiments.user_ctr(Logs.load(spark, data_dir).feed, dates[0], dates[1], groups)


def user_ctr(spark: SparkSession, data_dir: str, dates=WEEK, groups=GROUPS) -> DataFrame:
    return _units(spark, data_dir, dates, groups)


def group_sizes(spark: SparkSession, data_dir: str, dates=WEEK, groups=GROUPS) -> DataFrame:
    return experiments.group_sizes(_units(spark, data_dir, dates, groups))


def global_ctr(spark: SparkSession, data_dir: str, dates=WEEK, groups=GROUPS) -> DataFrame:
    return experiments.global_ctr(_units(spark, data_dir, dates, groups))


def experiment_daily_ctr(spark: SparkSession, data_dir: str, dates=WEEK, groups=GROUPS) -> DataFrame:
    """Pooled CTR per group and day of the experiment week."""
    return experiments.group_daily_ctr(Logs.load(spark, data_dir).feed, dates[0], dates[1], groups)


def welch_ttest(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2) -> DataFrame:
    units = _units(spark, data_dir, WEEK, (control, treatment))
    return significance.welch_ttest(units, "ctr", "exp_group", control, treatment).select(
        F.col("control_n").cast("long"), F.col("treatment_n").cast("long"), "control_mean", "treatment_mean", "t", "dof", "p_value"
    )


def mann_whitney(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2) -> DataFrame:
    units = _units(spark, data_dir, WEEK, (control, treatment))
    return significance.mann_whitney(units, "ctr", "exp_group", control, treatment).select(
        F.col("control_n").cast("long"), F.col("treatment_n").cast("long"), "u", "z", "p_value"
    )


def smoothed_ctr(spark: SparkSession, data_dir: str, groups=(1, 2), alpha: float = 5.0) -> DataFrame:
    return experiments.smoothed_ctr(_units(spark, data_dir, WEEK, groups), alpha)


def linearized_likes(spark: SparkSession, data_dir: str, control: int = 0, treatment: int = 3) -> DataFrame:
    return experiments.linearize(_units(spark, data_dir, WEEK, (control, treatment)), control, treatment)


def ctr_histogram(spark: SparkSession, data_dir: str, groups=(1, 2), bins: int = 50) -> DataFrame:
    return experiments.histogram(_units(spark, data_dir, WEEK, groups), "ctr", "exp_group", bins)


def bucket_ctr(spark: SparkSession, data_dir: str, groups=(1, 2), buckets: int = 50) -> DataFrame:
    return experiments.bucket_ctr(_units(spark, data_dir, WEEK, groups), buckets)


def bucket_ctr_tests(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, buckets: int = 50) -> DataFrame:
    b = experiments.bucket_ctr(_units(spark, data_dir, WEEK, (control, treatment)), buckets)
    return significance.compare(b, "bucket_ctr", "exp_group", control, treatment)


def poisson_bootstrap(spark: SparkSession, data_dir: str, groups=(1, 2), replicates: int = 1000, seed: int = 0) -> DataFrame:
    return experiments.poisson_bootstrap(_units(spark, data_dir, WEEK, groups), replicates, seed)


def bootstrap_diff(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, replicates: int = 1000, seed: int = 0) -> DataFrame:
    reps = experiments.poisson_bootstrap(_units(spark, data_dir, WEEK, (control, treatment)), replicates, seed)
    return experiments.bootstrap_diff(reps, control, treatment)


def aa_pvalues(spark: SparkSession, data_dir: str, a: int = 2, b: int = 3, iterations: int = 10000, sample_size: int = 500, seed: int = 0) -> DataFrame:
    units = _units(spark, data_dir, AA_WEEK, (a, b))
    return experiments.aa_pvalues(units, a, b, iterations, sample_size, seed)


def aa_test_check(spark: SparkSession, data_dir: str, a: int = 2, b: int = 3, iterations: int = 10000, sample_size: int = 500, alpha: float = 0.05, seed: int = 0) -> DataFrame:
    """Share of significant A/A tests between two groups that saw the same feed."""
    pvalues = aa_pvalues(spark, data_dir, a, b, iterations, sample_size, seed)
    return experiments.false_positive_rate(pvalues, iterations, alpha)


def resampling_distributions(
    spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, aa_groups=(2, 3), sample_size: int = 500, seed: int = 0
) -> DataFrame:
    """How far an experiment's result scatters: histograms of the bootstrapped CTRs and their
    difference, of the CTR per hashed bucket, and of the p-values of A/A tests.

    The p-values are left out where a group has fewer users than one sample of them.
    """
    week = _units(spark, data_dir, WEEK, (control, treatment)).cache()
    replicates = experiments.bootstrap_diff(experiments.poisson_bootstrap(week, 1000, seed), control, treatment)
    names = F.when(F.col("exp_group") == control, "bucket_control").otherwise("bucket_treatment")
    values = replicates.unpivot([], ["control_ctr", "treatment_ctr", "diff"], "series", "value").unionByName(
        experiments.bucket_ctr(week).select(names.alias("series"), F.col("bucket_ctr").alias("value"))
    )
    same_feed = _units(spark, data_dir, AA_WEEK, aa_groups).cache()
    sizes = same_feed.where("ctr IS NOT NULL").groupBy("exp_group").count()
    if sizes.where(F.col("count") >= sample_size).count() == len(aa_groups):
        pvalues = experiments.aa_pvalues(same_feed, *aa_groups, sample_size=sample_size, seed=seed)
        values = values.unionByName(pvalues.select(F.lit("aa_p_value").alias("series"), F.col("p_value").alias("value")))
    bins = F.when(F.startswith("series", F.lit("bucket_")), 20)
    return distributions.histograms(values, ["series"], bins=bins, count="n")


def ab_methods_report(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, alpha: float = 5.0) -> DataFrame:
    return experiments.methods_report(_units(spark, data_dir, WEEK, (control, treatment)).cache(), control, treatment, alpha)


def ab_linearized_report(spark: SparkSession, data_dir: str, pairs=((0, 3), (1, 2))) -> DataFrame:
    groups = sorted({g for p in pairs for g in p})
    return experiments.linearized_report(_units(spark, data_dir, WEEK, groups).cache(), pairs)


def ab_prior_adjusted_report(spark: SparkSession, data_dir: str, pairs=((0, 3), (1, 2)), dates=WEEK, prior_dates=PRIOR_WEEKS) -> DataFrame:
    """Both experiments with the users' habits of the two weeks before taken out, which shows smaller effects."""
    return experiments.prior_adjusted_report(Logs.load(spark, data_dir).feed, dates, prior_dates, pairs)


def ab_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.all_pairs(_units(spark, data_dir, WEEK, None))


def ab_test_battery(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    return experiments.test_battery(_units(spark, data_dir, WEEK, (control, treatment)).cache(), control, treatment, alpha, buckets)


def treatment_effect_by_segment(spark: SparkSession, data_dir: str, control: int = 1, treatment: int = 2, dates=WEEK) -> DataFrame:
    """Which users an experiment moved: its effect per os, gender, age, country and traffic source."""
    units = experiments.profiled_units(Logs.load(spark, data_dir).feed, dates[0], dates[1], (control, treatment))
    return experiments.effect_by_segment(units, control, treatment)


def experiment_distributions(spark: SparkSession, data_dir: str, bins: int = 50, alpha: float = 5.0) -> DataFrame:
    """Data of the distribution charts: CTR of the A/A groups with automatic bins, smoothed CTR on
    each group's own edges, and linearized likes of both experiments."""
    def chart(name: str, df: DataFrame, value: str, own_edges: bool = False) -> DataFrame:
        scale = F.col("exp_group") if own_edges else F.lit(-1)
        return df.select(F.lit(name).alias("chart"), scale.alias("scale"), "exp_group", F.col(value).alias("value"))

    week = _units(spark, data_dir).cache()
    values = (
        chart("aa_ctr", _units(spark, data_dir, AA_WEEK, (2, 3)), "ctr")
        .unionByName(chart("smoothed_ctr", experiments.smoothed_ctr(week.where("exp_group IN (1, 2)"), alpha), "smoothed_ctr", own_edges=True))
        .unionByName(chart("linearized_0_3", experiments.linearize(week, 0, 3), "linearized_likes"))
        .unionByName(chart("linearized_1_2", experiments.linearize(week, 1, 2), "linearized_likes"))
    )
    fixed = F.when(F.col("chart") != "aa_ctr", bins)
    return distributions.histograms(values, ["chart", "scale"], "value", ["exp_group"], fixed).drop("scale")


def messenger_experiment_split(spark: SparkSession, data_dir: str, groups: int = 5, target: str | None = None) -> DataFrame:
    """Experiment groups for the messenger that keep people who write each other together, stored in ``target``."""
    target = target or run_dir(spark, "messenger_split")
    split = circles.split_circles(circles.circles(Logs.load(spark, data_dir).messages), groups)
    split.write.mode("overwrite").parquet(target)
    return spark.read.schema(split.schema).parquet(target)
