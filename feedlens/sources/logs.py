"""Readers for the two event logs and the two sink tables, with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import use_utc
from feedlens.sources.schemas import (
    DIMENSION_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    OUTBOX_SCHEMA,
    PROFILE_SNAPSHOT_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, schema) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _scan(spark: SparkSession, source: str | None, fmt: str, options: dict[str, str]) -> DataFrame:
    if fmt == "table":
        return spark.read.options(**options).table(source)
    return spark.read.format(fmt).options(**options).load(source)


def read_feed(spark: SparkSession, source: str | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan the feed log (one row per view or like) into ``FEED_SCHEMA``.

    ``source`` is a path, or with ``fmt="table"`` the name of a catalog table or view. Options go
    to the reader, so ``fmt="jdbc"`` with ``url`` and ``dbtable`` reads a database without a path.
    """
    return _typed(_scan(spark, source, fmt, options), FEED_SCHEMA)


def read_messages(spark: SparkSession, source: str | None = None, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan the message log into ``MESSAGE_SCHEMA``; accepts ``reciever_id`` or ``receiver_id``.

    ``source``, ``fmt`` and options are those of ``read_feed``.
    """
    raw = _scan(spark, source, fmt, options)
    if "reciever_id" in raw.columns and "receiver_id" not in raw.columns:
        raw = raw.withColumnRenamed("reciever_id", "receiver_id")
    return _typed(raw, MESSAGE_SCHEMA)


def read_dimension_table(spark: SparkSession, path: str) -> DataFrame:
    """The daily roll-up table, whether stored flat or partitioned by ``event_date``."""
    return _typed(spark.read.parquet(path), DIMENSION_SCHEMA)


def read_profile_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The stored latest profile per user and log."""
    return _typed(spark.read.parquet(path), PROFILE_SNAPSHOT_SCHEMA)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox of report and alert messages."""
    return _typed(spark.read.parquet(path), OUTBOX_SCHEMA)


@dataclass(frozen=True)
class Logs:
    """Both event logs of one data folder."""

    feed: DataFrame
    messages: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Logs":
        use_utc(spark)
        return cls(
            read_feed(spark, table_path(data_dir, "feed_actions")),
            read_messages(spark, table_path(data_dir, "message_actions")),
        )
