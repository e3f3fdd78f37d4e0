"""Running sums per key that stay parallel however busy one key is.

``sum(...).over(Window.partitionBy(key).orderBy(...))`` puts all rows of a
key into one task.  Here the rows are range-partitioned on ``(key, order)``
instead, so a busy key spans several segments, summed inside each segment and
shifted by the totals of the key's earlier segments.  Segments are contiguous,
so at most one key continues into each of them: the shifts are fewer than the
segments, a proven bound, and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.session import checkpoint_dir


def running_sums(
    df: DataFrame,
    key: str,
    order: list[str],
    sums: dict[str, Column],
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add one column per entry of ``sums``: the running sum of that value per ``key``.

    ``order`` must be unique within a key; rows without a key form one group.
    With ``inclusive`` the current row counts; otherwise only earlier rows do
    (NULL sums become 0 either way).  ``partitions`` is the number of
    segments; by default Spark sizes them.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), key, *order)
    # Written once: a second run of the range shuffle could cut the segments elsewhere.
    segments = ranged.withColumn("_seg", F.spark_partition_id()).checkpoint(eager=True)

    upper = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_seg", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    earlier = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    totals = segments.groupBy(F.col("_seg").alias("_from"), F.col(key).alias("_key")).agg(
        *[F.sum(value).alias(f"_t_{name}") for name, value in sums.items()]
    )
    shifts = totals.select(
        "_from",
        "_key",
        F.count(F.lit(1)).over(earlier).alias("_segments_before"),
        *[F.sum(f"_t_{name}").over(earlier).alias(f"_s_{name}") for name in sums],
    ).filter("_segments_before > 0")
    same = (F.col("_seg") == F.col("_from")) & F.col(key).eqNullSafe(F.col("_key"))
    summed = segments.select("*", *[F.sum(value).over(within).alias(f"_w_{name}") for name, value in sums.items()])
    return summed.join(F.broadcast(shifts), same, "left").select(
        *df.columns,
        *[(F.coalesce(f"_w_{name}", F.lit(0)) + F.coalesce(f"_s_{name}", F.lit(0))).alias(name) for name in sums],
    )
