"""Dense, repeatable ids for new rows.

New orders, lines and ledger rows get ids above the current maximum, in a
fixed order, with no gaps whatever the partitioning.  A global
``row_number()`` would pull every row into one task, so the rows are
range-partitioned on the ordering columns instead, numbered inside each
partition, and shifted by the number of rows in all lower partitions.  The
offsets table has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_max(df: DataFrame, col: str) -> int:
    """The largest value of ``col`` (0 for an empty table); one aggregated row."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def current_maxima(pairs: list[tuple[DataFrame, str]]) -> list[int]:
    """Maxima of several columns in one job: one aggregated row per column, unioned."""
    union = None
    for i, (df, col) in enumerate(pairs):
        one = df.agg(F.max(F.col(col).cast("bigint")).alias("m")).select(F.lit(i).alias("i"), "m")
        union = one if union is None else union.unionByName(one)
    found = {r["i"]: r["m"] for r in union.collect()}
    return [int(found[i]) if found.get(i) is not None else 0 for i in range(len(pairs))]


def highest_ids(pairs: list[tuple[DataFrame, str]]) -> list[DataFrame]:
    """For each table and id column a one-row table with its largest id, enough to number new rows above it."""
    tops = current_maxima(pairs)
    return [df.sparkSession.range(top, top + 1).toDF(col) for (df, col), top in zip(pairs, tops, strict=True)]


def dense_rank_ids(df: DataFrame, order: list[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = ``start`` + the 1-based position of each row in ``order``.

    ``order`` must be unique per row.  The range-partitioned rows are
    checkpointed to the shared checkpoint folder so the per-partition
    counts and the numbering see exactly the same rows.
    """
    from kassa.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", "_first", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.lit(start) + F.col("_off") + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_pid", "_mid", "_first", "_off")
    )
