"""Periods in which a product was out of stock, and the demand that fell into them.

Both questions are answered with running sums per product, which stay parallel for
a busy product: a period begins where the stock falls to zero or below, and a
request falls into a period when more periods have begun than ended before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.running import running_sums
from kassa.session import written


def out_of_stock_periods(ledger: DataFrame) -> DataFrame:
    """The longest stretches with a stock of 0 or less, numbered per product from 1 (``period``).

    Stock counts movements by ``changed_at``, those of one moment together.
    ``ended_at`` is NULL while the product is still out of stock.
    """
    dated = ledger.filter("product_id IS NOT NULL AND changed_at IS NOT NULL")
    moments = dated.groupBy("product_id", "changed_at").agg(F.coalesce(F.sum("change_amount"), F.lit(0)).alias("change"))
    counted = running_sums(moments, "product_id", ["changed_at"], {"stock": F.col("change"), "moment": F.lit(1)})
    out, was_out = F.col("stock") <= 0, (F.col("moment") > 1) & (F.col("stock") - F.col("change") <= 0)
    events = counted.select("product_id", "changed_at", "stock", (out & ~was_out).cast("int").alias("begins"), out.alias("out")).filter(out | was_out)
    numbered = running_sums(events, "product_id", ["changed_at"], {"period": F.col("begins")})
    return numbered.groupBy("product_id", "period").agg(
        F.min("changed_at").alias("started_at"),
        F.max(F.when(~F.col("out"), F.col("changed_at"))).alias("ended_at"),
        F.min(F.when(F.col("out"), F.col("stock"))).cast("bigint").alias("lowest_stock"),
    )


def demand_in_periods(periods: DataFrame, asked: DataFrame) -> DataFrame:
    """``periods`` with the ``requests`` made in each and the ``units_asked``.

    ``asked``: ``seq``, ``product_id``, ``quantity`` and ``received_at`` of requested items.
    """
    none = F.lit(None)

    def boundaries(at: str, begun: int, ended: int) -> DataFrame:
        return periods.filter(F.col(at).isNotNull()).select(
            "product_id", F.col(at).alias("at"), F.lit(-1 - ended).cast("bigint").alias("seq"), none.cast("bigint").alias("quantity"),
            F.lit(begun).alias("begun"), F.lit(ended).alias("ended"),
        )

    wanted = asked.filter("quantity > 0 AND received_at IS NOT NULL").join(periods.select("product_id").distinct(), "product_id", "left_semi")
    # At one moment boundaries come before requests: one at the start counts, one at the end does not.
    events = (
        wanted.select("product_id", F.col("received_at").alias("at"), "seq", "quantity", F.lit(0).alias("begun"), F.lit(0).alias("ended"), F.lit(1).alias("kind"))
        .unionByName(boundaries("started_at", 1, 0).withColumn("kind", F.lit(0)))
        .unionByName(boundaries("ended_at", 0, 1).withColumn("kind", F.lit(0)))
    )
    sums = {"period": F.col("begun"), "over": F.col("ended")}
    placed = running_sums(events, "product_id", ["at", "kind", "seq"], sums).filter("kind = 1 AND period > over")
    demand = placed.groupBy("product_id", "period").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(F.col("quantity").cast("decimal(38,0)")).alias("units_asked")
    )
    return periods.join(demand, ["product_id", "period"], "left").select(
        "product_id",
        "started_at",
        "ended_at",
        "lowest_stock",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("units_asked", F.lit(0)).cast("decimal(38,0)").alias("units_asked"),
    )


def stockout_periods(ledger: DataFrame, asked: DataFrame) -> DataFrame:
    """Every period out of stock with the demand it met."""
    return demand_in_periods(written(out_of_stock_periods(ledger)), asked)
