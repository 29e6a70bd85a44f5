"""Daily data-quality counts of the event logs.

Rows are compared with other rows through grouped counts and keyed joins only: repeated rows by
all their columns, likes with the first view of the same user and post, receivers with the users
that ever acted. The last step adds up one row per log and day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import LIKE, VIEW, is_like, is_view, utc_date
from feedlens.session import tasks_for

PROFILE_COLUMNS = ("os", "gender", "age", "country", "source")
FEED_CHECKS = ("repeated", "incomplete_profile", "unknown_action", "like_without_view")
MESSAGE_CHECKS = ("repeated", "incomplete_profile", "self_message", "unknown_receiver")
# Rows that one task compares. They are dealt before they are grouped: nearly all differ, so that
# grouping them where they are read would only fill memory.
ROWS_AT_ONCE = 1_000_000


def _row_checks(log: DataFrame, tasks: int, **checks: Column) -> DataFrame:
    """Per date: all rows, copies beyond the first of equal rows, and rows that meet each check."""
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in PROFILE_COLUMNS])
    copies = log.repartition(tasks, *log.columns).groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    failing = {"incomplete_profile": incomplete, **checks}
    return copies.groupBy(utc_date().alias("event_date")).agg(
        F.sum("_n").alias("total"),
        F.sum(F.col("_n") - 1).alias("repeated"),
        *[F.sum(F.when(c, F.col("_n")).otherwise(0)).alias(name) for name, c in failing.items()],
    )


def likes_without_view(feed: DataFrame, tasks: int) -> DataFrame:
    """Per date: likes that no view of the same user and post precedes or meets in time."""
    pair = ["user_id", "post_id"]
    first_views = feed.where(is_view()).select(*pair, "time").repartition(tasks, *pair).groupBy(*pair).agg(F.min("time").alias("_viewed"))
    early = F.col("_viewed").isNull() | (F.col("_viewed") > F.col("time"))
    liked = feed.where(is_like()).select(*pair, "time").repartition(tasks, *pair).join(first_views, pair, "left").where(early)
    return liked.groupBy(utc_date().alias("event_date")).agg(F.count(F.lit(1)).alias("like_without_view"))


def unknown_receivers(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per date: messages to users without a feed row and without a sent message on any date."""
    acting = feed.select("user_id").distinct().unionByName(messages.select("user_id").distinct())
    received = messages.groupBy(utc_date().alias("event_date"), F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_n"))
    return received.join(acting, "user_id", "left_anti").groupBy("event_date").agg(F.sum("_n").alias("unknown_receiver"))


def _as_checks(log: str, checks: tuple[str, ...], rows: DataFrame, compared: DataFrame) -> DataFrame:
    counts = rows.join(compared, "event_date", "left")
    filled = counts.select("event_date", "total", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in checks])
    long = filled.unpivot(["event_date", "total"], list(checks), "check_name", "failing")
    return long.select(F.lit(log).alias("log"), "event_date", "check_name", "total", "failing")


def log_quality(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(log, event_date, check_name, total, failing) for every date with rows in a log.

    ``total`` counts the log's rows of the date, ``failing`` those that fail the check, copies
    included; only ``repeated`` counts copies beyond the first. Checks of both logs: ``repeated``
    and ``incomplete_profile`` (a profile column is NULL). Of the feed: ``unknown_action`` and
    ``like_without_view``. Of the messages: ``self_message`` and ``unknown_receiver``.
    """
    feed_tasks, message_tasks = tasks_for(feed, ROWS_AT_ONCE), tasks_for(messages, ROWS_AT_ONCE)
    feed_rows = _row_checks(feed, feed_tasks, unknown_action=~F.coalesce(F.col("action").isin(VIEW, LIKE), F.lit(False)))
    message_rows = _row_checks(messages, message_tasks, self_message=F.col("user_id") == F.col("receiver_id"))
    return _as_checks("feed", FEED_CHECKS, feed_rows, likes_without_view(feed, feed_tasks)).unionByName(
        _as_checks("messages", MESSAGE_CHECKS, message_rows, unknown_receivers(feed, messages))
    )
