"""Daily roll-up jobs and the tables they load.

Defaults are the job's own run parameters; a scheduler passes ``as_of`` (the run date)
and the target folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import as_date, ts_lit
from feedlens.operators import etl, quality
from feedlens.session import run_dir, use_utc
from feedlens.sources import ingest, sinks
from feedlens.sources.logs import Logs, read_dimension_table, read_feed, read_messages, read_profile_snapshot, table_path

DAY = "2024-06-20"
# Log rows can arrive up to this many dates after their time.
LATE_DAYS = 3


def feed_user_daily(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Views and likes per user and profile combination for one day."""
    logs = Logs.load(spark, data_dir)
    return etl.feed_user_daily(logs.feed, day)


def message_active_users(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Everyone who sent or received a message on ``day``."""
    logs = Logs.load(spark, data_dir)
    return etl.message_active_users(logs.messages, day)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (os, gender, age) per known user from all history."""
    logs = Logs.load(spark, data_dir)
    return etl.user_profiles(logs.feed, logs.messages)


def message_user_daily(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """Message counters of each messenger-active user on ``day``, with the profile."""
    logs = Logs.load(spark, data_dir)
    return etl.message_user_daily(logs.messages, etl.messenger_profiles(logs.feed, logs.messages, day), day)


def user_daily_activity(spark: SparkSession, data_dir: str, day=DAY) -> DataFrame:
    """The user-day fact table behind the roll-up, for one day."""
    logs = Logs.load(spark, data_dir)
    profiles = etl.messenger_profiles(logs.feed, logs.messages, day)
    return etl.user_daily_activity(etl.feed_user_daily(logs.feed, day), etl.message_user_daily(logs.messages, profiles, day))


def dimension_slice(spark: SparkSession, data_dir: str, day=DAY, dimension: str = "age") -> DataFrame:
    """One day's counters summed by one dimension."""
    return etl.dimension_slice(user_daily_activity(spark, data_dir, day), dimension)


def dimension_cube(spark: SparkSession, data_dir: str, start="2024-05-27", end="2024-06-23") -> DataFrame:
    """The roll-up rows of every date in ``[start, end]``."""
    logs = Logs.load(spark, data_dir)
    return etl.daily_cube(logs.feed, logs.messages, start, end)


def _prepare_table(spark: SparkSession, data_dir: str, target: str | None, name: str) -> str:
    """A roll-up table to load into; a fresh one is seeded from the data folder's
    ``dimension_loads`` (the table's state before the run)."""
    if target is None:
        target = run_dir(spark, name)
        sinks.seed_table(read_dimension_table(spark, table_path(data_dir, "dimension_loads")), target, "event_date")
    return target


def profiles_as_of(spark: SparkSession, logs: Logs, as_of, state: str) -> DataFrame:
    """The latest profile per user and log, brought up to date in the folder ``state``.

    The first run reads all history. Later ones read the profiles of the run before them and only
    the log rows that may be new: those from ``LATE_DAYS`` dates before the latest row it knew.
    """
    known, seen_to = sinks.read_profile_state(spark, state, as_of)
    feed, messages = logs.feed, logs.messages
    if known is not None:
        new = F.col("time") >= ts_lit(as_date(seen_to) - dt.timedelta(days=LATE_DAYS))
        feed, messages = feed.where(new), messages.where(new)
    return sinks.write_profile_state(etl.latest_profiles(known, feed, messages), state, as_of)


def load_day(spark: SparkSession, data_dir: str, as_of, target: str, profiles: str | None = None) -> None:
    """Roll up the day before ``as_of`` and replace that day's rows in ``target``, also when the
    logs hold no rows for it.

    The users' profiles are kept from run to run in the folder ``profiles``, by default beside
    ``target``, so a daily run doesn't read old log rows again."""
    logs = Logs.load(spark, data_dir)
    day = as_date(as_of) - dt.timedelta(days=1)
    latest = profiles_as_of(spark, logs, as_of, profiles or target.rstrip("/") + "-profiles")
    cube = etl.daily_cube(logs.feed, logs.messages, day, profiles=etl.preferred_profiles(latest))
    sinks.write_cube_day(cube, target, day)


def daily_dimension_load(spark: SparkSession, data_dir: str, as_of="2024-05-29", target: str | None = None) -> DataFrame:
    """The daily job: load yesterday's roll-up, replacing that day; returns the whole table."""
    use_utc(spark)
    target = _prepare_table(spark, data_dir, target, "dimension_table")
    load_day(spark, data_dir, as_of, target)
    return sinks.read_cube(spark, target)


def backfill(spark: SparkSession, data_dir: str, target: str) -> None:
    """Rebuild every date that has log rows in one pass; other dates stay as they are.

    The roll-up covers exactly the dates with rows, and dynamic overwrite replaces exactly
    those partitions.
    """
    logs = Logs.load(spark, data_dir)
    sinks.write_cube(etl.daily_cube(logs.feed, logs.messages), target)


def cube_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the roll-up for every date in the logs; returns the whole table."""
    use_utc(spark)
    target = _prepare_table(spark, data_dir, target, "dimension_table")
    backfill(spark, data_dir, target)
    return sinks.read_cube(spark, target)


def user_profile_snapshot(spark: SparkSession, data_dir: str, as_of="2024-06-21", snapshot: str | None = None, target: str | None = None) -> DataFrame:
    """The daily update of the latest profile per user and log; reads three days of the logs.

    ``snapshot`` is the state before the run (by default the data folder's ``profile_snapshot``)
    and stays as it is, so a rerun starts from the same state. The new state goes to ``target``,
    another folder, for the next day's run.
    """
    logs = Logs.load(spark, data_dir)
    target = target or run_dir(spark, "profile_snapshot")
    before = read_profile_snapshot(spark, snapshot or table_path(data_dir, "profile_snapshot"))
    etl.updated_profiles(before, logs.feed, logs.messages, as_of).write.mode("overwrite").parquet(target)
    return read_profile_snapshot(spark, target)


def dimension_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the stored roll-up that were loaded twice, are stale or were never loaded."""
    logs = Logs.load(spark, data_dir)
    stored = read_dimension_table(spark, table_path(data_dir, "dimension_loads"))
    return etl.audit_cube(stored, etl.daily_cube(logs.feed, logs.messages))


def log_quality_audit(
    spark: SparkSession, data_dir: str | None, feed_table: str = "feed_actions", message_table: str = "message_actions"
) -> DataFrame:
    """Rows of each log and day that are repeated, incomplete or inconsistent with other rows.

    Both logs are read from the catalog by name. With a folder, its tables are first registered
    under these names as temporary views of the session; without one, the catalog must hold them.
    """
    use_utc(spark)
    if data_dir is not None:
        for name in (feed_table, message_table):
            spark.read.parquet(table_path(data_dir, name)).createOrReplaceTempView(name)
    return quality.log_quality(read_feed(spark, feed_table, "table"), read_messages(spark, message_table, "table"))


def event_log_ingest(spark: SparkSession, data_dir: str, target: str | None = None, batch: str | None = None) -> DataFrame:
    """Validate a batch of both logs into partitioned tables and a quarantine; returns row
    counts per (log, event_date, status) of all batches in ``target``."""
    use_utc(spark)
    target = target or run_dir(spark, "ingest")
    ingest.ingest_logs(spark, table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions"), target, batch)
    return ingest.ingest_summary(spark, target)
