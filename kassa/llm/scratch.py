"""Intermediate tables, kept where every executor can read them again."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from kassa.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return the written table.

    Later steps read the result instead of computing it again, and losing an
    executor costs no more than the tasks it was running.  The table is removed
    when the Python process ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"llm-{uuid.uuid4().hex}")
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a table that :func:`stored` wrote; a stopped session leaves it in place."""
    if spark.sparkContext._jsc is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
