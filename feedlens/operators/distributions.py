"""Histograms of many value series in one job, with bin counts chosen from the data.

Values are collapsed to counts per distinct value and cut into value ranges, which are
written once. Extremes, quartiles and bin counts all come from those ranges, so no task
ever holds a whole series and the source of the values is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import shared_dir

# A value this close below an edge counts as on it, so that rounding noise moves no value.
EDGE_TOLERANCE = 1e-9


def value_ranges(values: DataFrame, by: Sequence[str], value: str, groups: Sequence[str] = ()) -> DataFrame:
    """(by..., groups..., _x, _count, _slice): rows per distinct non-null value, cut into
    slices that follow each other in the order of (by..., value)."""
    x = F.col(value).cast("double")
    counts = values.where(x.isNotNull()).groupBy(*by, *groups, x.alias("_x")).agg(F.count(F.lit(1)).alias("_count"))
    # The bounds of the ranges are sampled, so the slices are written before they are used twice.
    shared_dir(values.sparkSession)
    return counts.repartitionByRange(*by, "_x").withColumn("_slice", F.spark_partition_id()).checkpoint()


def quantiles(ranges: DataFrame, by: Sequence[str], at: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """(by..., n, low, high, quantiles): exact figures of each series of ``value_ranges``.

    ``quantiles`` is an array in the order of ``at``, interpolated linearly between neighbours.
    The rank of a value is its rank inside its slice plus the sizes of the slices before it.
    """
    sizes = ranges.groupBy(*by, "_slice").agg(F.sum("_count").alias("_size"))
    whole = Window.partitionBy(*by)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *by, "_slice", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"), F.sum("_size").over(whole).alias("_n")
    )
    inside = Window.partitionBy(*by, "_slice").orderBy("_x")
    upto = F.col("_before") + F.sum("_count").over(inside)
    ranked = ranges.join(offsets, [*by, "_slice"]).select(*by, "_x", "_n", upto.alias("_upto"))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("_x")))

    places = [(F.col("_n") - 1) * float(q) for q in at]
    found = ranked.groupBy(*by).agg(
        F.max("_n").alias("n"), F.min("_x").alias("low"), F.max("_x").alias("high"),
        *[c for i, p in enumerate(places) for c in (
            value_at(F.floor(p)).alias(f"_a{i}"), value_at(F.ceil(p)).alias(f"_b{i}"), F.max(p - F.floor(p)).alias(f"_part{i}"))],
    )
    between = [F.col(f"_a{i}") + F.col(f"_part{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}")) for i in range(len(places))]
    return found.select(*by, "n", "low", "high", F.array(*between).alias("quantiles"))


def automatic_bins(n: Column, low: Column, high: Column, iqr: Column) -> Column:
    """The larger of log2(n) + 1 and the bins of width 2 * IQR / n^(1/3) that span the values,
    rounded up; the first alone when the quartiles are equal."""
    few = F.log2(n) + 1.0
    fine = F.try_divide((high - low) * F.cbrt(n), 2.0 * iqr)
    return F.ceil(F.greatest(few, fine) - EDGE_TOLERANCE).cast("int")


def histograms(
    values: DataFrame, by: Sequence[str], value: str = "value", groups: Sequence[str] = (), bins: Column | None = None, count: str = "users"
) -> DataFrame:
    """Equal-width bin counts of every series, empty bins included.

    Rows equal in ``by`` share edges, which run from their lowest to their highest value;
    ``groups`` split the counts. ``bins`` gives the number of bins from the columns ``by``, and
    where it is NULL the number follows from the values (``automatic_bins``). Bin b covers
    [low + (b-1)w, low + bw) and the highest value belongs to the last bin. Equal values give one
    bin with equal edges. NULL values are left out, and a series without others has no rows.
    """
    ranges = value_ranges(values, by, value, groups)
    span = quantiles(ranges, by, (0.25, 0.75))
    iqr = F.col("quantiles")[1] - F.col("quantiles")[0]
    chosen = automatic_bins(F.col("n"), F.col("low"), F.col("high"), iqr)
    flat = F.col("low") == F.col("high")
    number = F.when(flat, 1).otherwise(chosen if bins is None else F.coalesce(bins, chosen))
    edges = span.select(*by, F.col("low").alias("_low"), F.col("high").alias("_high"), number.cast("int").alias("_bins"))

    width = (F.col("_high") - F.col("_low")) / F.col("_bins")
    steps = F.floor(F.try_divide(F.col("_x") - F.col("_low") + EDGE_TOLERANCE, width))
    place = F.least(F.coalesce(steps, F.lit(0)) + 1, F.col("_bins")).cast("int")
    counts = ranges.join(edges, list(by)).groupBy(*by, *groups, place.alias("bin")).agg(F.sum("_count").alias("_users"))
    series = edges.join(ranges.select(*by, *groups).distinct(), list(by)) if groups else edges
    every = series.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_bins"))))
    return every.join(counts, [*by, *groups, "bin"], "left").select(
        *by,
        *groups,
        "bin",
        (F.col("_low") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("_low") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("_users", F.lit(0)).cast("long").alias(count),
    )
