"""Streams over tables stored as one file and as folders of several files."""

from pyspark.sql import functions as F

from feedlens.plans import stream_jobs
from feedlens.sources.logs import table_path
from feedlens.streaming import streams


def test_folder_tables_stream_like_single_files(spark, sf001, tmp_path):
    for name in ("feed_actions", "message_actions"):
        spark.read.parquet(table_path(sf001, name)).repartition(3).write.parquet(table_path(str(tmp_path), name))
    for job in (stream_jobs.stream_bucket_metrics, stream_jobs.stream_daily_feed_kpis):
        one, several = (sorted(map(tuple, job(spark, folder).collect())) for folder in (sf001, str(tmp_path)))
        assert one and one == several


def test_state_has_far_fewer_rows_than_users(spark, tmp_path):
    time = F.timestamp_seconds(F.lit(1_717_400_000) + F.col("id") % 60)
    users = spark.range(5000).select(F.col("id").alias("user_id"), F.lit("view").alias("action"), time.alias("time"))
    later = users.limit(1).withColumn("time", F.col("time") + F.expr("INTERVAL 1 DAY"))
    users.unionByName(users).unionByName(later).write.parquet(f"{tmp_path}/feed")
    users.unionByName(later).withColumn("reciever_id", F.col("user_id")).drop("action").write.parquet(f"{tmp_path}/messages")
    metrics = streams.stream_bucket_metrics(
        streams.feed_stream(spark, f"{tmp_path}/feed"), streams.message_stream(spark, f"{tmp_path}/messages")
    )
    query = streams.to_files(metrics, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    rows = [o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]]
    assert 0 < max(rows) <= 2 * (streams.SLICES + 1)
    found = spark.read.parquet(f"{tmp_path}/out").select("users_feed", "views", "likes", "users_messages", "messages").collect()
    assert [tuple(r) for r in found] == [(5000, 10000, 0, 5000, 5000)]


def test_tasks_pack_their_rows_before_the_shuffle(spark):
    time = F.timestamp_seconds(F.lit(1_717_400_000) + F.col("id") % 60)
    user = F.when(F.col("id") % 5000 > 0, F.col("id") % 5000)
    log = spark.range(0, 20_000, 1, 2).select(user.alias("user_id"), time.alias("time"))
    packed = streams.packed_users(log, "15 minutes", F.lit(True), F.lit(None)).collect()
    assert len(packed) <= 2 * streams.SLICES
    assert (sum(r["n"] for r in packed), sum(r["v"] for r in packed)) == (20_000, 20_000)
    assert sorted(u for r in packed for u in r["users"] if u) == sorted([*range(1, 5000)] * 2)
    assert max(r["time"].timestamp() for r in packed) == 1_717_400_059
