"""Session helpers: UTC pinning and shared working folders for sinks and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "feedlens") -> SparkSession:
    """A session configured the way the library expects: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC; dates and bucket boundaries are computed in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    When the setting is unset and the session runs in local mode (tests, a laptop),
    a fresh local folder is created and registered as the checkpoint folder.
    A cluster session without the setting is an error: machine-local folders are not
    visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedlens jobs")
        base = tempfile.mkdtemp(prefix="feedlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/feedlens/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(rows: DataFrame, each: int) -> int:
    """How many tasks take ``each`` of the rows at most, and no fewer than run at once: the memory of
    one task then doesn't grow with the table. Counts the rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // each))
