"""Daily roll-up of feed and messenger activity by os, gender and age.

The chain is: per-user feed counters and per-user message counters of each day, merged
per user and profile, then summed by one dimension at a time. All steps are aggregations
with map-side partial aggregation, so a hot user, post or sender never reaches a single
task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, in_days, label, likes, utc_date, views
from feedlens.sources.schemas import COUNTERS, PROFILE_SNAPSHOT_SCHEMA

PROFILE = ["os", "gender", "age"]
DIMENSIONS = ("os", "gender", "age")


def _dated(df: DataFrame, start, end) -> DataFrame:
    """Rows dated in ``[start, end]`` (one day when ``end`` is None; all rows when
    ``start`` is None)."""
    return df if start is None else df.where(in_days(start, end or start))


def feed_user_daily(feed: DataFrame, start, end=None) -> DataFrame:
    """Views and likes per date, user and (os, gender, age) combination.

    Every row counts, repeats included. A combination whose rows are all neither view nor
    like still appears with zeros; null attributes form their own groups.
    """
    rows = _dated(feed, start, end)
    return rows.groupBy(utc_date().alias("event_date"), "user_id", *PROFILE).agg(views(), likes())


def message_active_users(messages: DataFrame, start, end=None) -> DataFrame:
    """Distinct (event_date, user_id) of everyone who sent or received a message."""
    rows = _dated(messages, start, end)
    return rows.select(
        utc_date().alias("event_date"), F.explode(F.array("user_id", "receiver_id")).alias("user_id")
    ).distinct()


def _latest_profile(df: DataFrame, users: DataFrame | None = None) -> DataFrame:
    # The latest row by time wins; ties go to the largest (os, gender, age) with nulls
    # lowest, which is Spark's struct ordering. Raw rows are first hashed down to one per user
    # and profile, as the maximum of a struct would sort them.
    seen = df.groupBy("user_id", *PROFILE).agg(F.max("time").alias("time"))
    if users is not None:
        seen = seen.join(users, "user_id", "left_semi")
    return seen.groupBy("user_id").agg(F.max(F.struct("time", *PROFILE)).alias("p"))


def user_profiles(feed: DataFrame, messages: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One (os, gender, age) per known user from all history: feed first, then sent messages.

    Users are every sender, receiver and feed user, or only those in the ``user_id`` column of
    ``users``. The whole triple comes from one row.
    Built as one aggregation over three partial aggregates instead of a distinct and two
    joins.
    """
    feed_p = _latest_profile(feed, users).select("user_id", F.col("p").alias("fp"), F.lit(None).alias("mp"))
    msg_p = _latest_profile(messages, users).select("user_id", F.lit(None).alias("fp"), F.col("p").alias("mp"))
    receivers = messages.select(F.col("receiver_id").alias("user_id")).distinct()
    if users is not None:
        receivers = receivers.join(users, "user_id", "left_semi")
    receivers = receivers.select("user_id", F.lit(None).alias("fp"), F.lit(None).alias("mp"))
    merged = (
        feed_p.unionByName(msg_p, allowMissingColumns=False)
        .unionByName(receivers)
        .groupBy("user_id")
        .agg(F.max("fp").alias("fp"), F.max("mp").alias("mp"))
    )
    p = F.coalesce(F.col("fp"), F.col("mp"))
    return merged.select(
        "user_id",
        p["os"].alias("os"),
        p["gender"].alias("gender"),
        p["age"].alias("age"),
        F.when(F.col("fp").isNotNull(), "feed")
        .when(F.col("mp").isNotNull(), "messages")
        .otherwise("none")
        .alias("profile_source"),
    )


def messenger_profiles(feed: DataFrame, messages: DataFrame, start=None, end=None) -> DataFrame:
    """Profiles, from all history, of the users who sent or received a message in ``[start, end]``."""
    users = None if start is None else message_active_users(messages, start, end).select("user_id").distinct()
    return user_profiles(feed, messages, users)


def updated_profiles(snapshot: DataFrame, feed: DataFrame, messages: DataFrame, as_of, days: int = 3) -> DataFrame:
    """The latest profile per (user_id, log) among ``snapshot`` and the rows of the last ``days``
    dates before ``as_of``.

    ``last_time`` is the latest time; os, gender and age come from one row with that time, ties
    going to the largest triple, nulls lowest. Rows may arrive late by ``days`` - 1 dates. Taking
    rows in twice changes nothing. Rows without a user are left out.
    """
    end = as_date(as_of) - dt.timedelta(days=1)
    start = end - dt.timedelta(days=days - 1)
    return latest_profiles(snapshot, _dated(feed, start, end), _dated(messages, start, end))


def latest_profiles(known: DataFrame | None, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The latest profile per (user_id, log) among the profiles ``known`` and all given log rows."""
    keys = ["user_id", "log", *PROFILE]
    rows = (feed.sparkSession.createDataFrame([], PROFILE_SNAPSHOT_SCHEMA) if known is None else known).select(*keys, "last_time")
    for log, df in (("feed", feed), ("messages", messages)):
        new = df.where(F.col("user_id").isNotNull()).withColumn("log", F.lit(log))
        rows = rows.unionByName(new.select(*keys, F.col("time").alias("last_time")))
    seen = rows.groupBy(*keys).agg(F.max("last_time").alias("last_time"))
    latest = seen.groupBy("user_id", "log").agg(F.max(F.struct("last_time", *PROFILE)).alias("p"))
    return latest.select("user_id", "log", "p.*")


def preferred_profiles(latest: DataFrame) -> DataFrame:
    """One (os, gender, age) per user of ``latest_profiles``: that of the feed, else of the messenger."""
    profile = F.struct(*PROFILE)
    sides = latest.groupBy("user_id").agg(*[F.max(F.when(F.col("log") == log, profile)).alias(log) for log in ("feed", "messages")])
    return sides.select("user_id", F.coalesce("feed", "messages").alias("p")).select("user_id", "p.*")


def message_counters(messages: DataFrame, start, end=None) -> DataFrame:
    """Per date and user: messages and distinct counterparts, sent and received.

    One aggregate per (sender, receiver) pair feeds both directions, so the log is
    scanned once. A self-message counts in both directions.
    """
    rows = _dated(messages, start, end)
    pairs = rows.groupBy(utc_date().alias("event_date"), F.col("user_id").alias("sender"), F.col("receiver_id").alias("receiver")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sent = pairs.groupBy("event_date", F.col("sender").alias("user_id")).agg(
        F.sum("n").alias("messages_sent"), F.count(F.lit(1)).alias("users_sent")
    )
    received = pairs.groupBy("event_date", F.col("receiver").alias("user_id")).agg(
        F.sum("n").alias("messages_received"), F.count(F.lit(1)).alias("users_received")
    )
    zero = F.lit(0).cast("long")
    both = sent.select(
        "event_date", "user_id", zero.alias("messages_received"), "messages_sent", zero.alias("users_received"), "users_sent"
    ).unionByName(
        received.select(
            "event_date", "user_id", "messages_received", zero.alias("messages_sent"), "users_received", zero.alias("users_sent")
        )
    )
    cols = ["messages_received", "messages_sent", "users_received", "users_sent"]
    return both.groupBy("event_date", "user_id").agg(*[F.sum(c).alias(c) for c in cols])


def message_user_daily(messages: DataFrame, profiles: DataFrame, start, end=None) -> DataFrame:
    """Message counters of each messenger-active user and day, with the user's profile."""
    counters = message_counters(messages, start, end)
    return counters.join(profiles.select("user_id", *PROFILE), "user_id", "left").select(
        "event_date", "user_id", *PROFILE, "messages_received", "messages_sent", "users_received", "users_sent"
    )


def user_daily_activity(feed_daily: DataFrame, message_daily: DataFrame) -> DataFrame:
    """Full outer merge of feed and message counters on (event_date, user_id, os, gender, age).

    Written as a union and a grouped sum: grouping matches nulls with nulls, needs one
    shuffle with partial aggregation, and equals the null-safe full outer join because
    each side is unique on the key.
    """
    keys = ["event_date", "user_id", *PROFILE]
    zero = F.lit(0).cast("long")
    feed_side = feed_daily.select(*keys, *[F.col(c) if c in ("views", "likes") else zero.alias(c) for c in COUNTERS])
    msg_side = message_daily.select(*keys, *[zero.alias(c) if c in ("views", "likes") else F.col(c) for c in COUNTERS])
    return feed_side.unionByName(msg_side).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def dimension_slice(activity: DataFrame, dimension: str) -> DataFrame:
    """The six counters summed by date and one dimension, tagged with its name and value label."""
    return (
        activity.groupBy("event_date", label(dimension).alias("dimension_value"))
        .agg(*[F.sum(c).alias(c) for c in COUNTERS])
        .select("event_date", F.lit(dimension).alias("dimension"), "dimension_value", *COUNTERS)
    )


def dimension_cube(activity: DataFrame, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """All slices stacked into one long table in a single pass (grouping sets).

    Dimension values are labelled before grouping, so a grouping-set null never mixes
    with a real null: real nulls are already ``unknown``.
    """
    labelled = activity.select("event_date", *[label(d).alias(f"_{d}") for d in dimensions], *COUNTERS)
    sets = [["event_date", f"_{d}"] for d in dimensions]
    agg = labelled.groupingSets(sets, "event_date", *[f"_{d}" for d in dimensions]).agg(
        *[F.sum(c).alias(c) for c in COUNTERS]
    )
    dim_name = F.lit(None).cast("string")
    dim_value = F.lit(None).cast("string")
    for d in reversed(dimensions):
        dim_name = F.when(F.col(f"_{d}").isNotNull(), F.lit(d)).otherwise(dim_name)
        dim_value = F.when(F.col(f"_{d}").isNotNull(), F.col(f"_{d}")).otherwise(dim_value)
    return agg.select("event_date", dim_name.alias("dimension"), dim_value.alias("dimension_value"), *COUNTERS)


def daily_cube(
    feed: DataFrame, messages: DataFrame, start=None, end=None, dimensions: Sequence[str] = DIMENSIONS, profiles: DataFrame | None = None
) -> DataFrame:
    """The roll-up rows for every date in ``[start, end]`` (all dates when ``start`` is None).

    Without ``profiles`` (one per user) they are worked out from all history of both logs."""
    if profiles is None:
        profiles = messenger_profiles(feed, messages, start, end)
    activity = user_daily_activity(
        feed_user_daily(feed, start, end), message_user_daily(messages, profiles, start, end)
    )
    return dimension_cube(activity, dimensions)


def audit_cube(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per date, how the stored roll-up differs from one recomputed from the logs.

    Each (date, dimension, value) counts as repeated (stored more than once), missing (not
    stored), extra (stored only), equal or different. ``reload`` marks dates that the logs can
    mend: they have log rows and a key that is not equal.
    """
    key = ["event_date", "dimension", "dimension_value"]
    both = stored.select(*key, *COUNTERS, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        recomputed.select(*key, *COUNTERS, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    same = F.lit(True)
    for c in COUNTERS:
        same = same & (F.count(c) == 2) & (F.min(c) == F.max(c))
    keys = both.groupBy(*key).agg(F.sum("old").alias("old"), F.sum("new").alias("new"), F.coalesce(same, F.lit(False)).alias("same"))
    old, new = F.col("old"), F.col("new")
    classes = {
        "repeated_keys": old > 1,
        "missing_keys": old == 0,
        "extra_keys": (old == 1) & (new == 0),
        "equal_keys": (old == 1) & (new == 1) & F.col("same"),
        "different_keys": (old == 1) & (new == 1) & ~F.col("same"),
    }
    days = keys.groupBy("event_date").agg(
        *[F.count_if(test).alias(name) for name, test in classes.items()], F.max("new").alias("_new"), F.count("*").alias("_keys")
    )
    return days.select("event_date", *classes, ((F.col("_new") > 0) & (F.col("equal_keys") < F.col("_keys"))).alias("reload"))
