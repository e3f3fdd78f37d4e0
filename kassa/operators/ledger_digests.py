"""Checking that a large ledger only grew, by comparing digests of id ranges.

Comparing two snapshots row by row moves every row of both.  A digest per range of
``log_id`` moves two numbers a row, and yesterday's digests can be kept, so that a daily check
reads whole rows only where a range differs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.quality import LEDGER_COMPARED, ledger_append_only_check
from kassa.session import written

#: Number of ids in a range.
BLOCK_IDS = 10_000


def with_block(ledger: DataFrame, block_ids: int) -> DataFrame:
    return ledger.withColumn("block", F.expr(f"log_id div {block_ids}"))


def block_digests(ledger: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``block``, its number of rows and a digest that neither row order nor repeated deliveries change."""
    # Hashes skip nulls, so a value that moves to the next column needs the null flags to show.
    content = F.xxhash64("log_id", *LEDGER_COMPARED, *[F.col(c).isNull() for c in LEDGER_COMPARED])
    return (
        with_block(ledger, block_ids)
        .select("block", "log_id", content.alias("content"))
        .repartition("block")
        .dropDuplicates(["block", "log_id"])
        .groupBy("block")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("content").cast("decimal(20,0)")).alias("digest"))
    )


def changed_blocks(
    before: DataFrame, after: DataFrame, block_ids: int = BLOCK_IDS, digests: DataFrame | None = None
) -> DataFrame:
    """Ranges of ``before`` that ``after`` does not hold unchanged, with the rows edited and deleted.

    ``digests`` are those of ``before``, if they were kept.  Ranges with equal digests are
    not looked at again.  New rows in ``after`` are allowed; a range is listed only when one of
    its old rows was edited or is gone.
    """
    old = block_digests(before, block_ids) if digests is None else digests
    new = block_digests(after, block_ids).select("block", F.col("rows").alias("rows_after"), F.col("digest").alias("_new"))
    differing = written(
        old.join(new, "block", "left")
        .filter(~F.col("digest").eqNullSafe(F.col("_new")))
        .select("block", F.col("rows").alias("rows_before"), F.coalesce("rows_after", F.lit(0)).alias("rows_after"))
    )

    def rows(ledger: DataFrame) -> DataFrame:
        in_question = with_block(ledger, block_ids).join(differing.select("block"), "block", "left_semi")
        return in_question.select(*ledger.columns).dropDuplicates(["log_id"])

    found = with_block(ledger_append_only_check(rows(before), rows(after)), block_ids)
    return (
        found.groupBy("block")
        .agg(
            F.count_if(F.col("error_code") == "LEDGER_EDITED").alias("edited"),
            F.count_if(F.col("error_code") == "LEDGER_DELETED").alias("deleted"),
        )
        .join(differing, "block")
        .select(
            (F.col("block") * block_ids).alias("first_log_id"),
            ((F.col("block") + 1) * block_ids - 1).alias("last_log_id"),
            "rows_before",
            "rows_after",
            "edited",
            "deleted",
        )
    )
