"""Fifteen-minute bucket metrics and the two alert detectors.

Bucket metrics are grouped aggregates over a time range. The detectors are window
functions over each metric's series, ordered by bucket; the series is keyed by
``metric`` (and any extra key such as ``os``), so series spread over tasks. A series
holds one row per bucket, so its length depends on the time span, not on event volume.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import as_timestamp, in_range, label, likes, ratio, ts_lit, views

BUCKET = "15 minutes"
BUCKET_SECONDS = 900
METRICS = ["users_feed", "views", "likes", "ctr", "users_messages", "messages"]
FEED_COLUMNS = ["users_feed", "views", "likes", "ctr"]
MESSAGE_COLUMNS = ["users_messages", "messages"]
# Profile columns that an alert is broken down by.
DRILL_DOWN = ["os", "gender", "age", "country", "source"]
# A verdict depends on this many buckets before its own: seven for the quartiles of a raw band,
# which is averaged over three more.
ROWS_BEFORE = 10
# A value this close to a bound is not outside it, so that a value lying exactly on a band
# edge is not flagged because of floating-point noise.
BOUND_TOLERANCE = 1e-9


def period_of(time: str = "time") -> Column:
    """Start of the 15-minute UTC bucket holding ``time``."""
    return F.window(F.col(time), BUCKET).start


def _lookback(as_of, lookback: dt.timedelta) -> tuple[dt.datetime, dt.datetime]:
    hi = as_timestamp(as_of)
    return hi - lookback, hi


def _distinct(col: str, approx: bool) -> Column:
    return F.approx_count_distinct(col, rsd=0.01) if approx else F.count_distinct(col)


def feed_bucket_metrics(feed: DataFrame, as_of=None, lookback: dt.timedelta = dt.timedelta(days=1), approx: bool = False) -> DataFrame:
    """Per closed bucket of the ``lookback`` before ``as_of`` (the whole log when ``as_of`` is
    None): distinct users, views, likes and CTR rounded to three places, halves to even."""
    rows = feed if as_of is None else feed.where(in_range(*_lookback(as_of, lookback)))
    return rows.groupBy(period_of().alias("period")).agg(
        _distinct("user_id", approx).alias("users_feed"), views(), likes()
    ).withColumn("ctr", F.bround(ratio("likes", "views"), 3))


def message_bucket_metrics(messages: DataFrame, as_of=None, lookback: dt.timedelta = dt.timedelta(days=1), approx: bool = False) -> DataFrame:
    """Per closed bucket: distinct senders and messages."""
    rows = messages if as_of is None else messages.where(in_range(*_lookback(as_of, lookback)))
    return rows.groupBy(period_of().alias("period")).agg(
        _distinct("user_id", approx).alias("users_messages"), F.count(F.lit(1)).alias("messages")
    )


def bucket_metrics(feed: DataFrame, messages: DataFrame, as_of=None, lookback: dt.timedelta = dt.timedelta(days=1), approx: bool = False) -> DataFrame:
    """The six alert metrics per bucket present in both logs (inner join on ``period``)."""
    return (
        feed_bucket_metrics(feed, as_of, lookback, approx)
        .join(message_bucket_metrics(messages, as_of, lookback, approx), "period", "inner")
        .select("period", *METRICS)
    )


def bucket_metrics_filled(feed: DataFrame, messages: DataFrame, as_of, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Every bucket of the lookback from a bucket spine; empty buckets are zero, CTR NULL."""
    lo, hi = _lookback(as_of, lookback)
    spark = feed.sparkSession
    spine = spark.range(1).select(
        F.explode(
            F.sequence(ts_lit(lo), ts_lit(hi - dt.timedelta(seconds=BUCKET_SECONDS)), F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS"))
        ).alias("period")
    )
    f = feed_bucket_metrics(feed, as_of, lookback).drop("ctr")
    m = message_bucket_metrics(messages, as_of, lookback)
    out = spine.join(f, "period", "left").join(m, "period", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["users_feed", "views", "likes", "users_messages", "messages"]}
    return out.select(
        "period",
        counts["users_feed"],
        counts["views"],
        counts["likes"],
        F.bround(ratio(F.coalesce("likes", F.lit(0)), F.coalesce("views", F.lit(0))), 3).alias("ctr"),
        counts["users_messages"],
        counts["messages"],
    )


def to_long(metrics: DataFrame, keys: Sequence[str] = ("period",), names: Sequence[str] = METRICS) -> DataFrame:
    """Wide bucket metrics to detector input (keys..., metric, value double)."""
    return metrics.select(*keys, *[F.col(m).cast("double").alias(m) for m in names]).unpivot(
        list(keys), list(names), "metric", "value"
    )


def _series_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy("period")


def sigma_bounds(value: Column, w: Window, n: int = 5, a: float = 3.0) -> tuple[Column, Column]:
    """Raw band: mean and sample deviation of the previous ``n`` rows, NULL unless all exist."""
    frame = w.rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    m = F.avg(value).over(frame)
    s = F.stddev_samp(value).over(frame)
    return F.when(full, m - a * s), F.when(full, m + a * s)


def iqr_bounds(value: Column, w: Window, n: int = 7, a: float = 3.0) -> tuple[Column, Column]:
    """Raw band: Q1 - a*IQR to Q3 + a*IQR of the previous ``n`` rows (linear interpolation)."""
    frame = w.rowsBetween(-n, -1)
    full = F.count(value).over(frame) == n
    q1 = F.percentile(value, 0.25).over(frame)
    q3 = F.percentile(value, 0.75).over(frame)
    return F.when(full, q1 - a * (q3 - q1)), F.when(full, q3 + a * (q3 - q1))


def _flag(value: Column, low: Column, up: Column) -> Column:
    return F.coalesce((value < low - BOUND_TOLERANCE) | (value > up + BOUND_TOLERANCE), F.lit(False))


def _smooth(col: str, w: Window, before: int, after: int) -> Column:
    return F.avg(F.col(col)).over(w.rowsBetween(-before, after))


def _span(n: int, smoothing: str) -> tuple[int, int]:
    return (n // 2, 0) if smoothing == "causal" else (n // 2, (n - 1) // 2)


def detector_bands(
    series: DataFrame,
    by: Sequence[str] = ("metric",),
    sigma_n: int = 5,
    sigma_a: float = 3.0,
    iqr_n: int = 7,
    iqr_a: float = 3.0,
    smoothing: str = "causal",
) -> DataFrame:
    """Both detectors over each series of (by..., period, value).

    Raw bands are averaged over the current row and the ``n // 2`` rows before it
    (``causal``: a row's verdict uses only rows up to it), or over ``n // 2`` rows before
    and ``(n - 1) // 2`` after (``centered``, for charts). Adds ``sigma_low``,
    ``sigma_up``, ``sigma_anomaly``, ``iqr_low``, ``iqr_up`` and ``iqr_anomaly``.
    """
    w = _series_window(by)
    v = F.col("value")
    s_lo, s_hi = sigma_bounds(v, w, sigma_n, sigma_a)
    i_lo, i_hi = iqr_bounds(v, w, iqr_n, iqr_a)
    raw = series.select(
        *series.columns,
        s_lo.alias("_s_lo"), s_hi.alias("_s_hi"), i_lo.alias("_i_lo"), i_hi.alias("_i_hi"),
    )

    sb, sa = _span(sigma_n, smoothing)
    ib, ia = _span(iqr_n, smoothing)
    banded = raw.select(
        *series.columns,
        _smooth("_s_lo", w, sb, sa).alias("sigma_low"),
        _smooth("_s_hi", w, sb, sa).alias("sigma_up"),
        _smooth("_i_lo", w, ib, ia).alias("iqr_low"),
        _smooth("_i_hi", w, ib, ia).alias("iqr_up"),
    )
    return banded.withColumn("sigma_anomaly", _flag(v, F.col("sigma_low"), F.col("sigma_up"))).withColumn(
        "iqr_anomaly", _flag(v, F.col("iqr_low"), F.col("iqr_up"))
    )


def _band(bounds, series: DataFrame, n: int, a: float, by: Sequence[str], smoothing: str) -> DataFrame:
    w = _series_window(by)
    lo, hi = bounds(F.col("value"), w, n, a)
    raw = series.select(*series.columns, lo.alias("_lo"), hi.alias("_hi"))
    span = _span(n, smoothing)
    out = raw.select(*series.columns, _smooth("_lo", w, *span).alias("low"), _smooth("_hi", w, *span).alias("up"))
    return out.withColumn("is_anomaly", _flag(F.col("value"), F.col("low"), F.col("up")))


def sigma_band(series: DataFrame, n: int = 5, a: float = 3.0, by: Sequence[str] = ("metric",), smoothing: str = "causal") -> DataFrame:
    """Rolling mean +- ``a`` sample deviations of the previous ``n`` rows, smoothed, flagged."""
    return _band(sigma_bounds, series, n, a, by, smoothing)


def iqr_band(series: DataFrame, n: int = 7, a: float = 3.0, by: Sequence[str] = ("metric",), smoothing: str = "causal") -> DataFrame:
    """Rolling Q1 - a*IQR to Q3 + a*IQR of the previous ``n`` rows, smoothed, flagged."""
    return _band(iqr_bounds, series, n, a, by, smoothing)


BAND_COLUMNS = ["value", "sigma_low", "sigma_up", "iqr_low", "iqr_up"]


def alert_backtest(series: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    """Every (by..., period) whose row fails both detectors (causal bands)."""
    bands = detector_bands(series, by)
    return bands.where(F.col("sigma_anomaly") & F.col("iqr_anomaly")).select(*by, "period", *BAND_COLUMNS)


def alert_precision(
    series: DataFrame,
    incidents: Sequence[tuple],
    sigma_sizes: Sequence[int] = (5, 10),
    iqr_sizes: Sequence[int] = (7, 14),
    widths: Sequence[int] = (2, 3, 4),
    names: Sequence[str] = METRICS,
) -> DataFrame:
    """How well the replayed alerts of each detector setting point at known incidents.

    A setting is a number of rows for each detector and one width ``a`` for both; ``incidents``
    are (start, end) in UTC, end exclusive. Per setting and metric: ``alerts``, ``hits`` (alerts
    inside an incident), ``precision`` and ``incidents_found``. Bands are linear in ``a``, so
    each window is computed once for all widths, and all settings are judged in one pass.
    """
    w = _series_window(("metric",))
    v = F.col("value")
    raw = series
    for n in sigma_sizes:
        low, up = sigma_bounds(v, w, n, 1.0)
        raw = raw.withColumns({f"_s{n}": (low + up) / 2.0, f"_sd{n}": (up - low) / 2.0})
    for n in iqr_sizes:
        low, up = iqr_bounds(v, w, n, 0.0)
        raw = raw.withColumns({f"_q{n}": low, f"_r{n}": up})
    made = [c for c in raw.columns if c not in series.columns]
    smooth = raw.select("metric", "period", "value", *[_smooth(c, w, int(c.lstrip("_sdqr")) // 2, 0).alias(c) for c in made])

    settings = []
    for s, q, a in itertools.product(sigma_sizes, iqr_sizes, widths):
        centre, deviation, q1, q3 = (F.col(f"{c}{n}") for c, n in (("_s", s), ("_sd", s), ("_q", q), ("_r", q)))
        both = _flag(v, centre - a * deviation, centre + a * deviation) & _flag(v, q1 - a * (q3 - q1), q3 + a * (q3 - q1))
        settings.append(F.struct(F.lit(s).alias("sigma_n"), F.lit(q).alias("iqr_n"), F.lit(a).alias("a"), both.alias("alert")))
    judged = smooth.select("metric", "period", F.explode(F.array(*settings)).alias("s")).select("metric", "period", "s.*")

    keys = ["sigma_n", "iqr_n", "a", "metric"]
    inside = [F.col("alert") & in_range(lo, hi, "period") for lo, hi in incidents]
    hit = functools.reduce(lambda x, y: x | y, inside, F.lit(False))
    found = [F.coalesce(F.bool_or(i), F.lit(False)).cast("long") for i in inside]
    counts = judged.groupBy(*keys).agg(
        F.count_if("alert").alias("alerts"), F.count_if(hit).alias("hits"), sum(found, F.lit(0).cast("long")).alias("incidents_found")
    )
    every = series.sparkSession.createDataFrame(list(itertools.product(sigma_sizes, iqr_sizes, widths, names)), "sigma_n int, iqr_n int, a int, metric string")
    filled = every.join(counts, keys, "left").select(*keys, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("alerts", "hits", "incidents_found")])
    return filled.select(*keys, "alerts", "hits", ratio("hits", "alerts").alias("precision"), "incidents_found")


def unbroken_series(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(metric, period, value, silent) for every bucket from the first one with rows in either log
    up to the last one, which may still be open and is left out.

    A log without rows in a bucket counts as zero there and is ``silent``; CTR without views is
    NULL. Gaps are filled between neighbouring buckets, so each log is read once.
    """
    found = feed_bucket_metrics(feed).drop("ctr").withColumn("_feed", F.lit(True)).join(
        message_bucket_metrics(messages).withColumn("_messages", F.lit(True)), "period", "full"
    ).where(F.col("period").isNotNull())
    step = F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")
    following = found.withColumn("_next", F.lead("period").over(Window.orderBy("period"))).where(F.col("_next").isNotNull())
    every = following.withColumn("_at", F.explode(F.sequence("period", F.col("_next") - step, step)))
    here = F.col("_at") == F.col("period")
    counts = [F.coalesce(F.when(here, F.col(c)), F.lit(0)).alias(c) for c in METRICS if c != "ctr"]
    seen = [F.coalesce(here & F.col(c), F.lit(False)).alias(c) for c in ("_feed", "_messages")]
    filled = every.select(F.col("_at").alias("period"), *counts, *seen).withColumn("ctr", F.bround(ratio("likes", "views"), 3))
    silent = ~F.when(F.col("metric").isin(FEED_COLUMNS), F.col("_feed")).otherwise(F.col("_messages"))
    return to_long(filled, ("period", "_feed", "_messages")).select("metric", "period", "value", silent.alias("silent"))


def outage_alerts(series: DataFrame) -> DataFrame:
    """Every bucket of an unbroken series that fails both detectors, silent ones included."""
    bands = detector_bands(series)
    return bands.where(F.col("sigma_anomaly") & F.col("iqr_anomaly")).select("metric", "period", *BAND_COLUMNS, "silent")


def with_previous(series: DataFrame, by: Sequence[str] = ("metric",)) -> DataFrame:
    return series.withColumn("previous", F.lag("value").over(_series_window(by)))


def consensus_alerts(series: DataFrame, by: Sequence[str] = ("metric",), latest_only: bool = True) -> DataFrame:
    """Metrics whose latest bucket fails both detectors; ``latest_only=False`` replays all.

    Carries ``previous`` (the value of the row before) for the alert message.
    """
    bands = detector_bands(with_previous(series, by), by)
    if latest_only:
        bands = bands.withColumn("_last", F.max("period").over(Window.partitionBy(*by))).where(F.col("period") == F.col("_last"))
    return bands.where(F.col("sigma_anomaly") & F.col("iqr_anomaly")).select(*by, "period", *BAND_COLUMNS, "previous")


def alert_payload(alerts: DataFrame) -> DataFrame:
    """Message fields per alert: label 'dd.MM.yyyy | HH:mm', deviation from the previous
    bucket in percent (two places, halves to even; NULL when previous is NULL or 0)."""
    dev = F.bround(F.abs(ratio("value", "previous") - 1.0) * 100.0, 2)
    label = F.date_format("period", "dd.MM.yyyy | HH:mm")
    value_txt = F.when(F.col("value") == F.floor("value"), F.format_string("%d", F.col("value").cast("long"))).otherwise(
        F.format_string("%.3f", "value")
    )
    text = F.concat(
        F.lit("Alert "), label, F.lit(": metric "), F.col("metric"), F.lit(" is "), value_txt,
        F.coalesce(F.concat(F.lit(", deviation "), F.format_string("%.2f", dev), F.lit("% from the previous bucket")), F.lit("")),
    )
    return alerts.select(
        "period", label.alias("period_label"), "metric", "value", "previous", dev.alias("deviation_pct"), text.alias("text")
    )


def alert_context(series: DataFrame, alerts: DataFrame, n: int = 7, a: float = 3.0) -> DataFrame:
    """The full series of each alerting metric with a centred quartile band, for the chart."""
    band = iqr_band(series, n, a, smoothing="centered")
    return band.join(alerts.select("metric").distinct(), "metric", "left_semi").select("metric", "period", "value", "low", "up")


def bucket_metrics_by(feed: DataFrame, messages: DataFrame, key: str, labelled: Column) -> DataFrame:
    """Bucket metrics per value of a row attribute (e.g. os), buckets present in both logs
    for that value."""
    f = feed.groupBy(labelled.alias(key), period_of().alias("period")).agg(
        F.count_distinct("user_id").alias("users_feed"), views(), likes()
    ).withColumn("ctr", F.bround(ratio("likes", "views"), 3))
    m = messages.groupBy(labelled.alias(key), period_of().alias("period")).agg(
        F.count_distinct("user_id").alias("users_messages"), F.count(F.lit(1)).alias("messages")
    )
    return f.join(m, [key, "period"], "inner").select(key, "period", *METRICS)


def _metrics_by_value(rows: DataFrame, *figures: Column) -> DataFrame:
    """Per bucket, profile column and value: distinct ``users`` and the sums of ``figures``.

    Rows are summed up per user and profile before they are copied for the five columns.
    """
    names = [f"_f{i}" for i in range(len(figures))]
    profiles = rows.groupBy("bucket", "user_id", *DRILL_DOWN).agg(*[f.alias(n) for f, n in zip(figures, names)])
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("dimension"), label(c).alias("dimension_value")) for c in DRILL_DOWN])).alias("d")
    users = profiles.select("bucket", "user_id", value, *names).groupBy("bucket", "d", "user_id").agg(*[F.sum(n).alias(n) for n in names])
    return users.groupBy("bucket", "d.dimension", "d.dimension_value").agg(F.count("user_id").alias("users"), *[F.sum(n).alias(n) for n in names])


def alert_breakdown(feed: DataFrame, messages: DataFrame, series: DataFrame) -> DataFrame:
    """Who caused each alert of a replay over ``series``: its metric per os, gender, age, country and
    source, in the alert's bucket and in the one before it.

    Counts of a value that one of the buckets lacks are 0 there, and a CTR without views is NULL.
    """
    before = series.select("metric", "period", F.lag("period").over(_series_window(["metric"])).alias("_before"))
    alerts = alert_backtest(series).select("metric", "period").join(before, ["metric", "period"])
    sides = F.explode(F.array(F.struct(F.col("period").alias("bucket"), F.lit(1).alias("now")), F.struct(F.col("_before").alias("bucket"), F.lit(0).alias("now"))))
    wanted = alerts.select("metric", "period", sides.alias("_s")).select("metric", "period", "_s.*")
    # At most one row per bucket of the time span, however many events there are.
    buckets = F.broadcast(wanted.select("bucket").distinct())

    def rows(log: DataFrame) -> DataFrame:
        return log.withColumn("bucket", period_of()).join(buckets, "bucket", "left_semi")

    keys = ("bucket", "dimension", "dimension_value")
    in_feed = _metrics_by_value(rows(feed), views(), likes()).withColumnsRenamed({"users": "users_feed", "_f0": "views", "_f1": "likes"})
    in_messages = _metrics_by_value(rows(messages), F.count(F.lit(1))).withColumnsRenamed({"users": "users_messages", "_f0": "messages"})
    figures = to_long(in_feed.withColumn("ctr", F.bround(ratio("likes", "views"), 3)), keys, FEED_COLUMNS).unionByName(
        to_long(in_messages, keys, MESSAGE_COLUMNS)
    )
    pairs = wanted.join(figures, ["metric", "bucket"]).groupBy("metric", "period", "dimension", "dimension_value").agg(
        F.max(F.when(F.col("now") == 1, F.col("value"))).alias("value"), F.max(F.when(F.col("now") == 0, F.col("value"))).alias("previous")
    )
    absent = F.when(F.col("metric") != "ctr", 0.0)
    filled = pairs.withColumns({c: F.coalesce(c, absent) for c in ("value", "previous")})
    return filled.withColumn("change", F.col("value") - F.col("previous"))
