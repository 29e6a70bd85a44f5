"""Experiment analysis on per-user units: CTR, smoothing, linearization, buckets,
histograms, Poisson bootstrap and the A/A check.

Units are one row per (exp_group, user_id). Group-level scalars (pooled CTR, histogram
edges) are aggregated to one row per experiment group, of which there are only a few, and
broadcast, so users are not shuffled by group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import in_days, is_like, is_view, likes, ratio, views
from feedlens.functions.draws import hashed_uniform, poisson_from_uniform
from feedlens.operators.distributions import histograms
from feedlens.operators.significance import compare, welch_of_moments, welch_ttest
from feedlens.session import shared_dir

SEGMENTS = ("os", "gender", "age", "country", "source")


def user_ctr(feed: DataFrame, start, end, groups: Sequence[int] | None = None) -> DataFrame:
    """Likes, views and CTR per (exp_group, user_id) over an inclusive date range."""
    rows = feed.where(in_days(start, end))
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(list(groups)))
    return (
        rows.groupBy("exp_group", "user_id")
        .agg(likes(), views())
        .select("exp_group", "user_id", "likes", "views", ratio("likes", "views").alias("ctr"))
    )


def group_daily_ctr(feed: DataFrame, start, end, groups: Sequence[int] | None = None) -> DataFrame:
    """Per experiment group and UTC date: active users, likes, views and pooled CTR, the
    daily series behind an experiment dashboard."""
    rows = feed.where(in_days(start, end))
    if groups is not None:
        rows = rows.where(F.col("exp_group").isin(list(groups)))
    return (
        rows.groupBy(F.to_date("time").alias("date"), "exp_group")
        .agg(F.count_distinct("user_id").alias("users"), likes(), views())
        .withColumn("global_ctr", ratio("likes", "views"))
    )


def group_sizes(units: DataFrame) -> DataFrame:
    """Users per group and those with at least one view."""
    return units.groupBy("exp_group").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("views") > 0).alias("users_with_views")
    )


def global_ctr(units: DataFrame) -> DataFrame:
    """Pooled CTR per group: summed likes over summed views."""
    return (
        units.groupBy("exp_group")
        .agg(F.sum("likes").cast("long").alias("likes"), F.sum("views").cast("long").alias("views"))
        .withColumn("global_ctr", ratio("likes", "views"))
    )


def smoothed_ctr(units: DataFrame, alpha: float = 5.0) -> DataFrame:
    """(likes + alpha * G) / (views + alpha) with G the pooled CTR of the user's own group."""
    g = global_ctr(units).select("exp_group", F.col("global_ctr").alias("_g"))
    smoothed = ratio(F.col("likes") + F.lit(alpha) * F.col("_g"), F.col("views") + F.lit(alpha))
    return units.join(F.broadcast(g), "exp_group").select("exp_group", "user_id", "likes", "views", smoothed.alias("smoothed_ctr"))


def linearize(units: DataFrame, control: int, treatment: int) -> DataFrame:
    """likes - G * views for both groups, with G the control group's pooled CTR."""
    g = units.where(F.col("exp_group") == control).agg(ratio(F.sum("likes"), F.sum("views")).alias("_g"))
    keyed = g.select(F.explode(F.array(F.lit(control), F.lit(treatment))).alias("exp_group"), "_g")
    pair = units.where(F.col("exp_group").isin(control, treatment))
    return pair.join(F.broadcast(keyed), "exp_group").select(
        "exp_group", "user_id", "likes", "views", (F.col("likes") - F.col("_g") * F.col("views")).alias("linearized_likes")
    )


def bucket_of(user_col: str, buckets: int) -> F.Column:
    """A fixed bucket 0..buckets-1 from a hash of the user id alone."""
    return F.pmod(F.xxhash64(F.col(user_col)), F.lit(buckets)).cast("int")


def bucket_ctr(units: DataFrame, buckets: int = 50) -> DataFrame:
    """Users, likes, views and pooled CTR per (exp_group, bucket)."""
    return (
        units.groupBy("exp_group", bucket_of("user_id", buckets).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.sum("likes").cast("long").alias("likes"),
            F.sum("views").cast("long").alias("views"),
        )
        .withColumn("bucket_ctr", ratio("likes", "views"))
    )


def histogram(df: DataFrame, value: str, group: str = "exp_group", bins: int | None = 50) -> DataFrame:
    """Equal-width bin counts per group on edges shared by all groups, empty bins included.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum belongs to the last bin. If every
    value is equal there is one bin with equal edges. Without ``bins`` their number follows
    from the values.
    """
    if bins is None:
        return histograms(df.withColumn("_all", F.lit(0)), ["_all"], value, [group]).drop("_all")
    vals = df.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_x"))
    per_group = vals.groupBy(group).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    everyone = Window.partitionBy()
    edges = per_group.select(group, F.min("_mn").over(everyone).alias("_lo"), F.max("_mx").over(everyone).alias("_hi"))
    flat = F.col("_hi") == F.col("_lo")
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    b = F.when(flat, F.lit(1)).otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = vals.join(F.broadcast(edges), group).groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    spine = edges.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.when(flat, 1).otherwise(bins))).alias("bin"))
    low = F.when(flat, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    high = F.when(flat, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width)
    return spine.join(counts, [group, "bin"], "left").select(
        group, F.col("bin").cast("int"), low.alias("bin_low"), high.alias("bin_high"), F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def poisson_bootstrap(units: DataFrame, replicates: int = 2000, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """Pooled CTR per (exp_group, replicate) under independent Poisson(1) user weights.

    Weights come from a hash of (seed, group, replicate, user), so results do not depend
    on partitioning. Units are spread over tasks first; each task expands its units by
    the replicates and pre-aggregates, so only groups x replicates rows per task shuffle.
    """
    n = partitions or max(8, units.sparkSession.sparkContext.defaultParallelism)
    spread = units.repartition(n, "user_id")
    expanded = spread.select("exp_group", "user_id", "likes", "views", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    w = poisson_from_uniform(hashed_uniform(seed, "exp_group", "replicate", "user_id"))
    weighted = expanded.select("exp_group", "replicate", w.alias("_w"), "likes", "views")
    return (
        weighted.groupBy("exp_group", "replicate")
        .agg(F.sum(F.col("_w") * F.col("likes")).alias("_l"), F.sum(F.col("_w") * F.col("views")).alias("_v"))
        .select("exp_group", F.col("replicate").cast("int"), ratio("_l", "_v").alias("ctr"))
    )


def bootstrap_diff(replicates: DataFrame, control: int, treatment: int) -> DataFrame:
    """Treatment minus control CTR in each replicate."""
    return (
        replicates.groupBy("replicate")
        .agg(
            F.max(F.when(F.col("exp_group") == control, F.col("ctr"))).alias("control_ctr"),
            F.max(F.when(F.col("exp_group") == treatment, F.col("ctr"))).alias("treatment_ctr"),
        )
        .withColumn("diff", F.col("treatment_ctr") - F.col("control_ctr"))
    )


def profiled_units(feed: DataFrame, start, end, groups: Sequence[int]) -> DataFrame:
    """Likes and views per (exp_group, user_id) with the profile of the unit's earliest row.

    All five profile columns come from one row; ties in time go to the largest profile, compared
    column by column with NULL lowest. Raw rows are hashed down to one per profile first.
    """
    rows = feed.where(in_days(start, end) & F.col("exp_group").isin(list(groups)))
    profiles = rows.groupBy("exp_group", "user_id", *SEGMENTS).agg(F.min("time").alias("_first"), likes(), views())
    earliest = F.max(F.struct((-F.unix_micros("_first")).alias("_age"), *SEGMENTS)).alias("_p")
    units = profiles.groupBy("exp_group", "user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"), earliest)
    return units.select("exp_group", "user_id", "likes", "views", *[F.col(f"_p.{c}").alias(c) for c in SEGMENTS])


def effect_by_segment(units: DataFrame, control: int, treatment: int) -> DataFrame:
    """The effect of an experiment on the users of each profile value.

    Per dimension and value (NULL is ``unknown``): units and pooled CTR of both groups, the lift in
    percent, and Welch's test of linearized likes against the control CTR of the same users.
    Linearized likes are a linear function of likes and views, so their mean and variance follow
    from those of likes and views: all segments are tested in one aggregation, whose shuffle
    carries one row per segment and task. A variance under 1e-12 counts as 0.
    """
    segment = F.explode(F.array(*[
        F.struct(F.lit(c).alias("dimension"), F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias("dimension_value")) for c in SEGMENTS
    ]))
    pair = units.where(F.col("exp_group").isin(control, treatment))
    rows = pair.select("exp_group", F.col("likes").cast("double").alias("l"), F.col("views").cast("double").alias("v"), segment.alias("s"))
    sides = {"control": F.col("exp_group") == control, "treatment": F.col("exp_group") == treatment}
    moments = rows.groupBy("s.dimension", "s.dimension_value").agg(*[
        figure.alias(f"{side}_{name}")
        for side, here in sides.items()
        for l, v in [(F.when(here, F.col("l")), F.when(here, F.col("v")))]
        for name, figure in {
            "n": F.count(l), "likes": F.sum(l), "views": F.sum(v), "ll": F.var_samp(l), "vv": F.var_samp(v), "lv": F.covar_samp(l, v),
        }.items()
    ])

    g = F.col("control_ctr")
    rated = moments.withColumns({f"{side}_ctr": ratio(f"{side}_likes", f"{side}_views") for side in sides})
    for side in sides:
        likes_, views_, n = F.col(f"{side}_likes"), F.col(f"{side}_views"), F.col(f"{side}_n")
        variance = F.col(f"{side}_ll") + g * g * F.col(f"{side}_vv") - 2.0 * g * F.col(f"{side}_lv")
        rated = rated.withColumns({
            f"{side}_mean": F.try_divide(likes_ - g * views_, n),
            "_v" + side[0]: F.when(variance < 1e-12, 0.0).otherwise(variance),
        })
    keys = ["dimension", "dimension_value", "control_ctr", "treatment_ctr"]
    tested = welch_of_moments(rated, keys)
    return tested.select(
        "dimension",
        "dimension_value",
        F.col("control_n").alias("control_users"),
        F.col("treatment_n").alias("treatment_users"),
        "control_ctr",
        "treatment_ctr",
        (100.0 * (ratio("treatment_ctr", "control_ctr") - 1.0)).alias("lift_pct"),
        "p_value",
    )


def dense_index(df: DataFrame, group: str, order: str, slices: int = 256) -> DataFrame:
    """Number the rows of each group 0..N-1 without a whole-group task.

    Rows are hashed into slices; slice sizes (a small table) give each slice its offset,
    and a row number inside the slice completes the index. Adds ``_idx`` and ``_n``.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(order)), F.lit(slices)))
    sizes = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "_slice", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"), F.sum("_cnt").over(Window.partitionBy(group)).alias("_n")
    )
    inside = Window.partitionBy(group, "_slice").orderBy(order)
    return sliced.join(offsets, [group, "_slice"]).withColumn("_idx", F.col("_off") + F.row_number().over(inside) - 1).drop("_slice", "_off")


def _draw_indices(seed: int, sample_size: int):
    def draw(batches: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for b in batches:
            its, groups, idx = [], [], []
            for it, g, n in zip(b["iteration"].to_numpy(), b["group"].to_numpy(), b["n"].to_numpy()):
                rng = np.random.default_rng([int(seed), int(it), int(g)])
                picked = rng.choice(int(n), size=sample_size, replace=False)
                idx.append(picked)
                its.append(np.full(sample_size, it, dtype=np.int64))
                groups.append(np.full(sample_size, g, dtype=np.int64))
            if idx:
                yield pd.DataFrame({"iteration": np.concatenate(its), "group": np.concatenate(groups), "idx": np.concatenate(idx)})

    return draw


def aa_pvalues(units: DataFrame, a: int, b: int, iterations: int = 10000, sample_size: int = 500, seed: int = 0, value: str = "ctr") -> DataFrame:
    """Welch p-values of ``iterations`` A/A tests, each on ``sample_size`` users drawn
    uniformly without replacement from each of groups ``a`` and ``b``.

    Users get a dense index per group; each (iteration, group) draws its indices with a
    generator seeded by (seed, iteration, group), inside tasks spread over iterations.
    The draws join the indexed users, and all tests run as one aggregation keyed by
    iteration. Work grows with iterations x sample_size, not with the group sizes.
    A group smaller than ``sample_size`` raises an error.
    """
    spark = units.sparkSession
    vals = units.where(F.col(value).isNotNull() & F.col("exp_group").isin(a, b)).select("exp_group", "user_id", value)
    # The users are needed several times, so they are written once.
    shared_dir(spark)
    vals = vals.checkpoint()
    indexed = dense_index(vals, "exp_group", "user_id")
    sizes = vals.groupBy("exp_group").agg(F.count(F.lit(1)).alias("n"))
    both = spark.createDataFrame([(a,), (b,)], "exp_group int").join(sizes, "exp_group", "left")
    checked = both.select(
        F.col("exp_group").alias("group"),
        F.when(
            F.coalesce(F.col("n"), F.lit(0)) < sample_size,
            F.raise_error(F.concat(F.lit("group "), F.col("exp_group").cast("string"), F.lit(f" has fewer than {sample_size} users"))),
        ).otherwise(F.col("n")).cast("long").alias("n"),
    )
    tasks = checked.select("group", "n", F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("iteration"))
    n_parts = max(8, spark.sparkContext.defaultParallelism)
    draws = tasks.repartition(n_parts, "iteration").mapInPandas(_draw_indices(seed, sample_size), "iteration long, group long, idx long")
    sampled = draws.join(
        indexed.select(F.col("exp_group").cast("long").alias("group"), F.col("_idx").alias("idx"), value), ["group", "idx"]
    )
    tests = welch_ttest(sampled, value, "group", a, b, by=["iteration"])
    return tests.select(F.col("iteration").cast("int"), "p_value")


def false_positive_rate(pvalues: DataFrame, iterations: int, alpha: float = 0.05) -> DataFrame:
    """Count and percentage of p-values at or below ``alpha``."""
    return pvalues.agg(F.count_if(F.col("p_value") <= alpha).alias("significant")).select(
        F.lit(iterations).cast("long").alias("iterations"),
        F.col("significant").cast("long"),
        (F.col("significant") * 100.0 / F.lit(iterations)).alias("fpr_pct"),
    )


def stacked_values(units: DataFrame, control: int, treatment: int, alpha: float = 5.0, buckets: int | None = None) -> DataFrame:
    """(metric, exp_group, value) for raw CTR (nulls left out), smoothed CTR and, when
    ``buckets`` is given, bucket CTR of the pair's units."""
    pair = units.where(F.col("exp_group").isin(control, treatment))
    parts = [
        pair.select(F.lit("ctr").alias("metric"), "exp_group", F.col("ctr").alias("value")),
        smoothed_ctr(pair, alpha).select(F.lit("smoothed_ctr").alias("metric"), "exp_group", F.col("smoothed_ctr").alias("value")),
    ]
    if buckets:
        parts.append(bucket_ctr(pair, buckets).select(F.lit("bucket_ctr").alias("metric"), "exp_group", F.col("bucket_ctr").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def methods_report(units: DataFrame, control: int, treatment: int, alpha: float = 5.0) -> DataFrame:
    """Welch and Mann-Whitney on raw and smoothed CTR: one row per (test, metric)."""
    vals = stacked_values(units, control, treatment, alpha)
    return compare(vals, "value", "exp_group", control, treatment, by=["metric"]).select(
        "test", "metric", "control_n", "treatment_n", "statistic", "dof", "p_value"
    )


def linearized_report(units: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Welch on CTR and on linearized likes for each (control, treatment) pair."""
    parts = []
    for c, t in pairs:
        pair = units.where(F.col("exp_group").isin(c, t))
        lin = linearize(units, c, t)
        vals = pair.select(F.lit("ctr").alias("metric"), "exp_group", F.col("ctr").alias("value")).unionByName(
            lin.select(F.lit("linearized_likes").alias("metric"), "exp_group", F.col("linearized_likes").alias("value"))
        )
        w = welch_ttest(vals, "value", "exp_group", c, t, by=["metric"])
        parts.append(
            w.select(F.lit(c).alias("control"), F.lit(t).alias("treatment"), "metric", F.col("control_n").cast("long"), F.col("treatment_n").cast("long"), "t", "dof", "p_value")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_battery(units: DataFrame, control: int, treatment: int, alpha: float = 5.0, buckets: int = 50) -> DataFrame:
    """Welch and Mann-Whitney on raw, smoothed and bucket CTR, and Welch on linearized
    likes: seven rows, all computed in one job keyed by metric."""
    vals = stacked_values(units, control, treatment, alpha, buckets)
    both = compare(vals, "value", "exp_group", control, treatment, by=["metric"])
    lin = linearize(units, control, treatment).select(
        F.lit("linearized_likes").alias("metric"), "exp_group", F.col("linearized_likes").alias("value")
    )
    lin_test = compare(lin, "value", "exp_group", control, treatment, by=["metric"], tests=("welch",))
    return both.unionByName(lin_test).select("test", "metric", "control_n", "treatment_n", "statistic", "dof", "p_value")


def all_pairs(units: DataFrame) -> DataFrame:
    """Welch and Mann-Whitney of CTR for every pair of groups a < b, a as control.

    The pairs come from the sorted set of group ids (one small row); each unit is fanned
    out to the pairs its group belongs to by one equi-join on exp_group, and all tests
    then run keyed by pair.
    """
    ids = units.agg(F.array_sort(F.collect_set("exp_group")).alias("_g"))
    pair_list = F.flatten(
        F.transform("_g", lambda a: F.transform(F.filter("_g", lambda b: b > a), lambda b: F.struct(a.alias("control"), b.alias("treatment"))))
    )
    pairs = ids.select(F.explode(pair_list).alias("p")).select("p.control", "p.treatment")
    membership = pairs.select("control", "treatment", F.explode(F.array(
        F.struct(F.lit(0).alias("role"), F.col("control").alias("exp_group")),
        F.struct(F.lit(1).alias("role"), F.col("treatment").alias("exp_group")),
    )).alias("m")).select("control", "treatment", "m.role", "m.exp_group")
    fanned = units.where(F.col("ctr").isNotNull()).join(membership, "exp_group").select("control", "treatment", "role", "ctr")
    return compare(fanned, "ctr", "role", 0, 1, by=["control", "treatment"]).select(
        F.col("control").cast("int"), F.col("treatment").cast("int"), "test", "control_n", "treatment_n", "statistic", "dof", "p_value"
    )


def _variance(value: Column) -> Column:
    """Sample variance, with rounding noise taken for 0."""
    return F.when(F.var_samp(value) < 1e-12, 0.0).otherwise(F.var_samp(value))


def prior_adjusted_report(feed: DataFrame, dates: tuple, prior_dates: tuple, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Effect on linearized likes with and without what users already did before the experiment.

    ``adjusted = y - theta * (x - mean x)``: y is the user's linearized likes in ``dates``, x those in
    ``prior_dates`` (0 for users without rows then), and theta the slope of y on x over both groups.
    The split owes nothing to x, so the effect keeps its mean and loses the variance that x explains.
    A variance under 1e-12 counts as 0. Without control views in ``dates`` all but the counts are NULL.
    """
    during, before = in_days(*dates), in_days(*prior_dates)
    rows = feed.where((during | before) & F.col("exp_group").isin(sorted({g for pair in pairs for g in pair})))
    units = rows.groupBy("exp_group", "user_id").agg(
        F.bool_or(during).alias("in_experiment"),
        F.count_if(during & is_like()).alias("likes"),
        F.count_if(during & is_view()).alias("views"),
        F.count_if(before & is_like()).alias("prior_likes"),
        F.count_if(before & is_view()).alias("prior_views"),
    ).cache()

    listed = feed.sparkSession.createDataFrame(list(pairs), "control int, treatment int")
    pooled = units.groupBy(F.col("exp_group").alias("control")).agg(
        ratio(F.sum("likes"), F.sum("views")).alias("g"), ratio(F.sum("prior_likes"), F.sum("prior_views")).alias("prior_g")
    )
    sides = listed.join(pooled, "control", "left").withColumn("exp_group", F.explode(F.array("control", "treatment")))
    values = units.where("in_experiment").join(F.broadcast(sides), "exp_group").select(
        "control",
        "treatment",
        (F.col("exp_group") == F.col("control")).alias("is_control"),
        (F.col("likes") - F.col("g") * F.col("views")).alias("y"),
        F.coalesce(F.col("prior_likes") - F.col("prior_g") * F.col("prior_views"), F.lit(0.0)).alias("x"),
    )

    pair = ["control", "treatment"]
    spread = _variance(F.col("x"))
    slope = F.when(F.count("y") > 0, F.when(spread == 0, 0.0).otherwise(F.try_divide(F.covar_samp("x", "y"), spread)))
    slopes = values.groupBy(*pair).agg(slope.alias("theta"), F.avg("x").alias("x_mean"))
    adjusted = F.col("y") - F.col("theta") * (F.col("x") - F.col("x_mean"))
    both = values.join(F.broadcast(slopes), pair).select(
        *pair, "theta", "is_control", F.explode(F.create_map(F.lit("plain"), "y", F.lit("adjusted"), adjusted)).alias("test", "value")
    )
    control, treatment = F.when(F.col("is_control"), F.col("value")), F.when(~F.col("is_control"), F.col("value"))
    moments = both.groupBy(*pair, "theta", "test").agg(
        F.count_if("is_control").alias("control_n"),
        F.count_if(~F.col("is_control")).alias("treatment_n"),
        F.avg(control).alias("control_mean"),
        F.avg(treatment).alias("treatment_mean"),
        _variance(control).alias("_vc"),
        _variance(treatment).alias("_vt"),
        _variance(F.col("value")).alias("variance"),
    )

    def of(test: str, value: Column) -> Column:
        return F.max(F.when(F.col("test") == test, value))

    effect = F.col("treatment_mean") - F.col("control_mean")
    report = welch_of_moments(moments, [*pair, "theta", "test", "variance"]).groupBy(*pair).agg(
        F.max("control_n").alias("control_n"),
        F.max("treatment_n").alias("treatment_n"),
        F.max("theta").alias("theta"),
        of("plain", effect).alias("effect"),
        of("adjusted", effect).alias("adjusted_effect"),
        of("plain", F.col("p_value")).alias("p_value"),
        of("adjusted", F.col("p_value")).alias("adjusted_p_value"),
        ratio(of("adjusted", F.col("variance")), of("plain", F.col("variance"))).alias("variance_ratio"),
    )
    return listed.join(report, pair, "left").fillna(0, ["control_n", "treatment_n"])
