"""Churn: the chance that a recently active user stays away for the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import as_timestamp, in_range, ts_lit

WEEK = dt.timedelta(days=7)
FEATURES = [
    "silent_days", "silent_root", "days_this_week", "days_week_before", "known_days",
    "actions_this_week", "actions_week_before", "messages_this_week", "habit", "silence_by_habit", "missed_visits", "missed_visits_log",
    *[f"active_day_{d}" for d in range(1, 8)],
]


def activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, time, message): feed rows of any action and sent messages."""
    return feed.select("user_id", "time", F.lit(False).alias("message")).unionByName(messages.select("user_id", "time", F.lit(True).alias("message")))


def habits(actions: DataFrame, at) -> DataFrame:
    """What the two weeks before ``at`` tell of each user active in the second of them."""
    at = as_timestamp(at)
    age = (F.unix_micros(ts_lit(at)) - F.unix_micros("time")) / 86_400_000_000.0
    rows = actions.where(in_range(at - 2 * WEEK, at)).select("user_id", "time", "message", age.alias("age"), F.ceil(age).cast("int").alias("day"))
    # One row per user and day first, so that a very active user reaches the next step as 15 rows at most.
    days = rows.groupBy("user_id", "day").agg(
        F.max("time").alias("last"), F.min("age").alias("nearest"), F.max("age").alias("farthest"), F.count(F.lit(1)).alias("actions"), F.count_if("message").alias("messages")
    )
    this_week = F.col("day") <= 7
    users = days.groupBy("user_id").agg(
        F.max("last").alias("last_active"),
        F.min("nearest").alias("silent_days"),
        F.sqrt(F.min("nearest")).alias("silent_root"),
        F.count_if(this_week).alias("days_this_week"),
        F.count_if(~this_week).alias("days_week_before"),
        F.max("farthest").alias("known_days"),
        F.log1p(F.sum(F.when(this_week, F.col("actions")).otherwise(0))).alias("actions_this_week"),
        F.log1p(F.sum(F.when(this_week, 0).otherwise(F.col("actions")))).alias("actions_week_before"),
        F.log1p(F.sum(F.when(this_week, F.col("messages")).otherwise(0))).alias("messages_this_week"),
        *[F.max((F.col("day") == d).cast("int")).alias(f"active_day_{d}") for d in range(1, 8)],
    )
    # A silence says more about someone who used to come every day.
    visits = F.col("days_this_week") + F.col("days_week_before")
    missed = F.col("silent_days") * visits / F.greatest("known_days", F.lit(1.0))
    return users.where(F.col("days_this_week") > 0).withColumns({
        "habit": F.log(visits.cast("double")),
        "silence_by_habit": F.col("silent_days") * F.log(visits.cast("double")),
        "missed_visits": missed,
        "missed_visits_log": F.log(missed + 0.1),
    })


def churn_scores(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """(user_id, last_active, churn_probability) of all users active in the seven days before ``as_of``.

    A logistic regression learns from the week before ``as_of`` who of those active in the week before
    that stayed away, and is applied to the same figures one week later. Only rows before ``as_of`` are
    used. Where that week shows no user who stayed away or none who returned, there is nothing to learn,
    and the probability grows with the days since the last activity.
    """
    as_of = as_timestamp(as_of)
    actions = activity(feed, messages)
    returned = actions.where(in_range(as_of - WEEK, as_of)).select("user_id", F.lit(0.0).alias("seen")).distinct()
    lessons = habits(actions, as_of - WEEK).join(returned, "user_id", "left").withColumn("stayed_away", F.coalesce("seen", F.lit(1.0))).cache()
    users = habits(actions, as_of)
    outcomes = lessons.agg(F.count_distinct("stayed_away").alias("n")).first()["n"]
    if outcomes < 2:
        return users.select("user_id", "last_active", ((F.col("silent_days") + 0.5) / 8.0).alias("churn_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="figures"),
        LogisticRegression(featuresCol="figures", labelCol="stayed_away", regParam=0.001, maxIter=100),
    ]).fit(lessons)
    return model.transform(users).select("user_id", "last_active", vector_to_array("probability")[1].alias("churn_probability"))
