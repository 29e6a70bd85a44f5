"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import run_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few megabytes at a time, unless the session has a limit of its own.

    A batch is held several times, by the executor and by the worker, and its size would else
    grow with the length of the texts.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage at a table that every executor can read, so a lost executor never
    forces the steps before it to run again, and later readers see one fixed result.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fit_part(id_col: str = "doc_id") -> Column:
    """True for rows that models may learn from: crc32 of the id's decimal text, modulo 4, is
    not 2. The other quarter is held out."""
    return F.crc32(F.col(id_col).cast("string")) % 4 != 2


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose id is in ``dropped``; a null id is never dropped."""
    return docs.join(dropped.select(F.col(id_col)), id_col, "left_anti").select(docs.columns)
