"""Related posts from shared likes, and feed recommendations built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import as_timestamp, in_range, is_like, ts_lit
from feedlens.session import tasks_for

# Likes of one user that a task pairs with the user's other likes.
PIECE = 1000
# Feed rows per task that scores posts; their likes bring several times as many neighbours.
ROWS_AT_ONCE = 500_000
# Popular posts that can fill up a feed.
POPULAR = 200


def _best(rows: DataFrame, by: str, k: int, *order) -> DataFrame:
    """The first ``k`` rows of each ``by`` with their ``rank``; tasks cut their own rows before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def liked_pairs(likes: DataFrame, least: int = 2) -> DataFrame:
    """(low, high, shared): posts ``low < high`` that at least ``least`` users both like.

    ``likes`` holds distinct (user_id, post_id). A user of n likes adds n * n / 2 pairs, so the likes of
    very active users are cut into pieces, each of which meets all likes of the user in a task of
    its own. Pairs are counted before they are shuffled.
    """
    pieces = likes.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    sized = likes.join(pieces, "user_id")
    low = sized.select("user_id", F.pmod(F.xxhash64("post_id"), "pieces").alias("piece"), F.col("post_id").alias("low"))
    high = sized.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"), F.col("post_id").alias("high"))
    met = low.join(high, ["user_id", "piece"]).where(F.col("low") < F.col("high"))
    return met.groupBy("low", "high").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= least)


def related_posts(feed: DataFrame, k: int = 10, least: int = 2) -> DataFrame:
    """For each post the ``k`` posts whose likers overlap most with its own.

    ``similarity`` is the number of users who like both posts over those who like either; ties go
    to the smaller id. Repeated likes count once, views not at all. Posts that fewer than ``least``
    users like can't have a partner and are left out before posts are paired.
    """
    likes = feed.where(is_like()).select("user_id", "post_id").distinct()
    likers = likes.groupBy("post_id").agg(F.count(F.lit(1)).alias("likers")).where(F.col("likers") >= least)
    pairs = liked_pairs(likes.join(likers, "post_id", "left_semi"), least)
    sized = pairs.join(likers.toDF("low", "low_likers"), "low").join(likers.toDF("high", "high_likers"), "high")
    either = F.col("low_likers") + F.col("high_likers") - F.col("shared")
    directions = F.explode(F.array(
        F.struct(F.col("low").alias("post_id"), F.col("high").alias("related_post_id")),
        F.struct(F.col("high").alias("post_id"), F.col("low").alias("related_post_id")),
    ))
    both_ways = sized.select(directions.alias("p"), "shared", (F.col("shared") / either).alias("similarity")).select("p.*", "shared", "similarity")
    return _best(both_ways, "post_id", k, F.desc("similarity"), "related_post_id").select(
        "post_id", "rank", "related_post_id", "shared", "similarity"
    )


def recommendations(feed: DataFrame, as_of, k: int = 20, days: int = 7, neighbours: int = 50) -> DataFrame:
    """The ``k`` best unseen posts of each user with a feed row in the ``days`` before ``as_of``.

    A post's ``score`` is the sum of its similarities to the posts that the user likes. Users for whom
    that finds fewer than ``k`` posts, new ones above all, get the posts that most users liked in those
    days after them, with score 0. A post is seen once the user has any row with it. Rows from ``as_of`` on
    change nothing.
    """
    known = feed.where(F.col("time") < ts_lit(as_of))
    recent = known.where(in_range(as_timestamp(as_of) - dt.timedelta(days=days), as_of))
    active = recent.select("user_id").distinct()
    seen = known.select("user_id", "post_id")

    likes = known.where(is_like()).select("user_id", F.col("post_id").alias("liked")).distinct().join(active, "user_id", "left_semi")
    related = related_posts(known, neighbours).select(F.col("post_id").alias("liked"), F.col("related_post_id").alias("post_id"), "similarity")
    # Every liked post brings its neighbours, by far the most rows here. They are dealt by user once,
    # with the posts seen, which have no similarity; scores and ranks need no other shuffle.
    found = likes.join(related, "liked").select("user_id", "post_id", "similarity").unionByName(seen.withColumn("similarity", F.lit(None).cast("double")))
    scored = found.repartition(tasks_for(known, ROWS_AT_ONCE), "user_id").groupBy("user_id", "post_id").agg(
        F.sum("similarity").alias("score"), F.every(F.col("similarity").isNotNull()).alias("unseen")
    )
    personal = _best(scored.where("unseen"), "user_id", k, F.desc("score"), "post_id")
    own = personal.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "post_id", "score"))).alias("own"))

    popular = recent.where(is_like()).groupBy("post_id").agg(F.count_distinct("user_id").alias("likers"))
    top = popular.orderBy(F.desc("likers"), "post_id").limit(POPULAR)
    ordered = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("likers")).alias("order"), "post_id"))).alias("top"))
    known_top = seen.join(F.broadcast(top.select("post_id")), "post_id", "left_semi").groupBy("user_id").agg(F.collect_set("post_id").alias("known_top"))

    users = active.join(own, "user_id", "left").join(known_top, "user_id", "left").crossJoin(F.broadcast(ordered))
    none = F.array().cast("array<bigint>")
    given, passed = F.coalesce(F.col("own.post_id"), none), F.coalesce("known_top", none)
    fresh = F.array_except(F.array_except("top.post_id", given), passed)
    filled = F.concat(
        F.transform(F.coalesce("own", F.array().cast("array<struct<rank:int,post_id:bigint,score:double>>")), lambda p: F.struct(p.post_id.alias("post_id"), p.score.alias("score"))),
        F.transform(F.slice(fresh, 1, k - F.size(given)), lambda p: F.struct(p.alias("post_id"), F.lit(0.0).alias("score"))),
    )
    return users.select("user_id", F.posexplode(filled).alias("at", "p")).select("user_id", (F.col("at") + 1).alias("rank"), "p.post_id", "p.score")
