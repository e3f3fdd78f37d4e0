"""The append-only ledger sink.

Accepted movements of a batch are written as one ``batch_id=<id>``
partition of a Parquet folder.  Writing uses dynamic partition overwrite, so
replaying a batch (after a failure half-way, or on purpose) replaces exactly
that partition and never duplicates rows; other batches are untouched.  The
exported ledger stays where it is: :func:`read_ledger` gives every exported row
once, with ``batch_id`` NULL, plus the rows of every batch.  Posting a small
batch thus costs the same however long the history is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kassa.operators.ids import current_maxima
from kassa.sources.schemas import LEDGER

SINK_COLUMNS = [f.name for f in LEDGER.fields]
SINK_SCHEMA = StructType(list(LEDGER.fields) + [StructField("batch_id", StringType(), True)])


def create_ledger(spark: SparkSession, path: str) -> None:
    """Make the sink's folder, so that it can be read before its first batch; existing batches stay."""
    spark.createDataFrame([], SINK_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(path)


def append_ledger(movements: DataFrame, path: str, batch_id: str) -> None:
    """Write one batch of numbered movements; replaying ``batch_id`` replaces it."""
    (
        movements.select(*SINK_COLUMNS)
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, but: str | None = None) -> DataFrame:
    """The rows of all batches in the sink, ``but`` for one.

    Read with an explicit schema so a numeric batch id stays text.
    """
    return spark.read.schema(SINK_SCHEMA).parquet(path).filter(~F.col("batch_id").eqNullSafe(F.lit(but)))


def read_ledger(exported: DataFrame, path: str) -> DataFrame:
    """The exported ledger (one row per ``log_id``) and the rows of all batches."""
    history = exported.select(*SINK_COLUMNS).dropDuplicates(["log_id"])
    return history.withColumn("batch_id", F.lit(None).cast(StringType())).unionByName(
        read_batches(exported.sparkSession, path)
    )


def last_log_id(exported: DataFrame, path: str, batch_id: str) -> int:
    """The largest ``log_id`` outside batch ``batch_id``, so that a replay gets the same ids and batches never share any."""
    others = read_batches(exported.sparkSession, path, but=batch_id)
    return max(current_maxima([(exported, "log_id"), (others, "log_id")]))
