"""Intermediate tables in the folder all executors share, and the size of what is handed to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendflow.session import work_dir

#: Bytes of rows in one Arrow batch. Each running task holds several batches, in the JVM's own memory and in Python.
BATCH_BYTES = 4 << 20


def hand_over_small_batches(spark: SparkSession) -> None:
    """Have Spark hand rows to Python a few megabytes at a time, for the rest of the session.

    Its own limit of 64 MB is for numbers. With whole texts, every task would
    fill it, in several copies, outside of the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh shared folder and read it back.

    A lost executor then costs a re-read, not the whole computation. The
    folder stays, as the returned DataFrame reads from it.
    """
    hand_over_small_batches(df.sparkSession)
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
