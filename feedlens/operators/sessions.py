"""Sessions: runs of one user's feed and messenger actions without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.distributions import quantiles, value_ranges

PAUSE_MINUTES = 30


def user_sessions(feed: DataFrame, messages: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per session: ``date`` (of its start), ``user_id``, ``started``, ``ended``, and whether
    it ``used_feed`` and ``used_messenger``.

    A session goes on while each action follows the one before by at most ``pause_minutes``. Actions
    in one slot of that length always share a session, so they are first summed up per slot: a
    user who never rests reaches the ordering step as a few rows an hour, not as raw rows.
    """
    pause = pause_minutes * 60_000_000
    actions = feed.select("user_id", "time", F.lit(True).alias("in_feed")).unionByName(
        messages.select("user_id", "time", F.lit(False).alias("in_feed"))
    )
    slots = actions.groupBy("user_id", F.floor(F.unix_micros("time") / pause).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.bool_or("in_feed").alias("feed"), F.bool_or(~F.col("in_feed")).alias("messenger")
    )
    order = Window.partitionBy("user_id").orderBy("slot")
    waited = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opened = slots.withColumn("opens", F.coalesce(waited > pause, F.lit(True)).cast("int"))
    numbered = opened.withColumn("session", F.sum("opens").over(order))
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("first").alias("started"),
            F.max("last").alias("ended"),
            F.bool_or("feed").alias("used_feed"),
            F.bool_or("messenger").alias("used_messenger"),
        )
        .select(F.to_date("started").alias("date"), "user_id", "started", "ended", "used_feed", "used_messenger")
    )


def session_days(sessions: DataFrame) -> DataFrame:
    """Per date on which sessions start: distinct users, sessions, those that used both services,
    and the mean and exact median length in minutes."""
    minutes = (F.unix_micros("ended") - F.unix_micros("started")) / 60_000_000.0
    timed = sessions.withColumn("minutes", minutes)
    days = timed.groupBy("date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("used_feed") & F.col("used_messenger")).alias("both_services"),
        F.avg("minutes").alias("mean_minutes"),
    )
    medians = quantiles(value_ranges(timed, ["date"], "minutes"), ["date"], (0.5,))
    return days.join(medians.select("date", F.col("quantiles")[0].alias("median_minutes")), "date")
