"""Declared schemas of the event logs and of the two tables the jobs write to."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        StructField("time", TimestampType()),
        StructField("os", StringType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("source", StringType()),
        StructField("exp_group", IntegerType()),
    ]
)

# The upstream database spells the receiver column ``reciever_id``; the library uses
# ``receiver_id`` and the readers accept either spelling.
MESSAGE_SOURCE_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("reciever_id", LongType()),
        StructField("time", TimestampType()),
        StructField("os", StringType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
        StructField("country", StringType()),
        StructField("source", StringType()),
    ]
)

MESSAGE_SCHEMA = StructType(
    [StructField("receiver_id", LongType()) if f.name == "reciever_id" else f for f in MESSAGE_SOURCE_SCHEMA.fields]
)

COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

DIMENSION_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("dimension", StringType()),
        StructField("dimension_value", StringType()),
    ]
    + [StructField(c, LongType()) for c in COUNTERS]
)

OUTBOX_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("period", TimestampType()),
        StructField("metric", StringType()),
        StructField("text", StringType()),
    ]
)

PROFILE_SNAPSHOT_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("log", StringType()),
        StructField("last_time", TimestampType()),
        StructField("os", StringType()),
        StructField("gender", IntegerType()),
        StructField("age", IntegerType()),
    ]
)
