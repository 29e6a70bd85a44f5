"""Circles of users who mostly write each other, and experiment groups that keep them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import shared_dir

ROUNDS = 10
# A circle holds at most this share of all users, so that the groups stay equal.
LARGEST = 0.01
# Links below this share of either partner's messages join no circles: a user keeps at most a thousand.
LEAST_LINK = 0.001
# Circles above this share of all users are few enough to be dealt in order of size.
DEALT_IN_ORDER = 0.0001


def _links(messages: DataFrame) -> DataFrame:
    """(a, b, weight) in both directions: messages between two users, either way."""
    sent = messages.where(F.col("user_id") != F.col("receiver_id")).select(F.col("user_id").alias("a"), F.col("receiver_id").alias("b"))
    once = sent.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("weight"))
    both = once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
    totals = both.groupBy("a").agg((F.sum("weight") * LEAST_LINK).alias("least"))
    kept = both.join(totals, "a").where(F.col("weight") >= F.col("least")).select("a", "b", "weight")
    return kept.join(kept.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_semi")


def _hosts(circle: str, step: int) -> Column:
    return F.pmod(F.xxhash64(circle, F.lit(step)), F.lit(2)) == 0


def circles(messages: DataFrame, rounds: int = ROUNDS, largest: float = LARGEST) -> DataFrame:
    """(user_id, cluster_id) of every sender and receiver.

    Each user starts alone. In each round a hash splits the circles into hosts and guests; a guest
    joins the host with which it exchanges most messages for the host's size, closest guests first, as
    long as the host stays below its largest size. Hashes replace random draws, so reruns agree.
    """
    shared_dir(messages.sparkSession)
    users = messages.select("user_id").union(messages.select("receiver_id")).distinct()
    members = users.select("user_id", F.col("user_id").alias("cluster_id")).checkpoint()
    room = max(1, int(members.count() * largest))
    links = _links(messages).checkpoint()
    for step in range(rounds):
        sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
        offers = links.where(~_hosts("a", step) & _hosts("b", step)).join(sizes.toDF("b", "host_size"), "b")
        closest = F.max(F.struct((F.col("weight") / F.col("host_size")).alias("closeness"), F.xxhash64("b").alias("tie"), "b", "host_size"))
        guests = offers.groupBy("a").agg(closest.alias("best")).select("a", "best.*").join(sizes.toDF("a", "size"), "a")
        queue = Window.partitionBy("b").orderBy(F.desc("closeness"), F.xxhash64("a"), "a").rowsBetween(Window.unboundedPreceding, 0)
        moves = guests.withColumn("filled", F.col("host_size") + F.sum("size").over(queue)).where(F.col("filled") <= room).select("a", F.col("b").alias("host"))
        members = members.join(moves.toDF("cluster_id", "host"), "cluster_id", "left").select("user_id", F.coalesce("host", "cluster_id").alias("cluster_id")).checkpoint()
        moved = links.join(moves, "a", "left").select(F.coalesce("host", "a").alias("a"), "b", "weight")
        moved = moved.join(moves.toDF("b", "host"), "b", "left").select("a", F.coalesce("host", "b").alias("b"), "weight")
        links = moved.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(F.sum("weight").alias("weight")).checkpoint()
    return members


def split_circles(members: DataFrame, groups: int = 5) -> DataFrame:
    """Adds ``exp_group``, the same for all users of a circle, with groups of nearly equal size.

    The larger circles are dealt to the groups there and back in order of size; the many small ones go by hash.
    """
    sizes = members.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    bar = members.count() * DEALT_IN_ORDER
    hashed = F.xxhash64("cluster_id")
    turn = F.pmod(F.row_number().over(Window.orderBy(F.desc("size"), hashed, "cluster_id")) - 1, F.lit(2 * groups))
    dealt = sizes.where(F.col("size") > bar).select("cluster_id", F.least(turn, 2 * groups - 1 - turn).alias("exp_group"))
    small = sizes.where(F.col("size") <= bar).select("cluster_id", F.pmod(hashed, F.lit(groups)).alias("exp_group"))
    return members.join(dealt.unionByName(small), "cluster_id").select("user_id", "cluster_id", F.col("exp_group").cast("int"))
