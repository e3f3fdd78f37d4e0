"""Closing the stock ledger month by month, and past stock from the stored balances.

A ledger only grows, so the stock at a past moment costs more to sum every year.
:func:`monthly_balances` sums it once into one row per product and month;
:func:`stock_from_balances` then needs one month of these rows and the movements since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.time import instant
from kassa.operators.running import running_sums

BALANCE_COLUMNS = [
    "product_id", "month", "opening_stock", "units_in", "units_out", "closing_stock", "lowest_stock",
]


def month_start(moment: dt.datetime) -> dt.datetime:
    return moment.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def _months_of_movements(movements: DataFrame) -> DataFrame:
    """Per product and month with movements: units in and out, and the lowest running sum at any moment.

    The running sum is cut into segments, so a busy product does not end up in one task.
    """
    change = F.col("change_amount")
    moments = movements.groupBy("product_id", "changed_at").agg(
        F.sum(change).alias("net"),
        F.sum(F.greatest(change, F.lit(0))).alias("units_in"),
        F.sum(F.greatest(-change, F.lit(0))).alias("units_out"),
        F.count(F.lit(1)).alias("movements"),
    )
    return (
        running_sums(moments, "product_id", ["changed_at"], {"stock": F.col("net")})
        .groupBy("product_id", F.trunc("changed_at", "month").alias("month"))
        .agg(
            F.sum("net").alias("net"),
            F.sum("units_in").alias("units_in"),
            F.sum("units_out").alias("units_out"),
            F.min("stock").alias("lowest"),
            F.sum("movements").alias("movements"),
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
        )
    )


def monthly_balances(
    ledger: DataFrame, as_of: dt.datetime, closed: DataFrame | None = None, closed_month: dt.date | None = None
) -> DataFrame:
    """One row per product and month that has ended by ``as_of``, from its first movement on.

    Months go by ``changed_at``, so a late posting counts in the month it belongs to.
    Besides :data:`BALANCE_COLUMNS` a row has ``movements`` and ``last_change_at``, both
    counted from the product's first movement.  ``lowest_stock`` looks at the stock after
    all movements of a moment.  Ledger rows delivered twice count once; rows without a
    product or a time are left out.

    With ``closed``, the stored balances of ``closed_month``, only later months are
    returned and only their movements read.  A movement posted late into a closed month
    needs that month and those after it closed again.
    """
    end = month_start(as_of)
    rows = ledger.filter((F.col("changed_at") < instant(end)) & F.col("product_id").isNotNull())
    if closed is not None:
        begin = (closed_month.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
        rows = rows.filter(F.col("changed_at") >= instant(dt.datetime(begin.year, begin.month, 1)))
    months = _months_of_movements(
        rows.select("log_id", "product_id", "change_amount", "changed_at").dropDuplicates(["log_id"])
    )
    products = months.groupBy("product_id").agg(F.min("month").alias("first"))
    if closed is None:
        products = products.select(
            "*", F.lit(None).cast("bigint").alias("base"), F.lit(0).alias("moved"), F.lit(None).cast("timestamp").alias("since")
        )
    else:
        before = closed.filter(F.col("month") == F.lit(closed_month)).select(
            "product_id",
            F.col("closing_stock").alias("base"),
            F.col("movements").alias("moved"),
            F.col("last_change_at").alias("since"),
        )
        first = F.when(F.col("base").isNotNull(), F.lit(begin)).otherwise(F.col("first"))
        products = products.join(before, "product_id", "full").withColumn("first", first)
    last = F.lit((end - dt.timedelta(days=1)).date().replace(day=1))
    every = products.filter(F.col("first") <= last).withColumn(
        "month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH")))
    )
    # One row per month: a product's share of this window stays small, however busy it is.
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base, net = F.coalesce("base", F.lit(0)), F.coalesce("net", F.lit(0))
    closing = base + F.sum(net).over(so_far)
    opening = F.col("closing_stock") - net
    stood = (F.col("base").isNotNull() | (F.col("month") > F.col("first"))) & ~F.col("first_at").eqNullSafe(
        F.col("month").cast("timestamp")
    )
    return (
        every.join(months, ["product_id", "month"], "left")
        .withColumn("closing_stock", closing)
        .withColumn("_moved", F.coalesce("moved", F.lit(0)) + F.sum(F.coalesce("movements", F.lit(0))).over(so_far))
        .withColumn("_last", F.coalesce(F.max("last_at").over(so_far), "since"))
        .select(
            "product_id",
            "month",
            opening.cast("bigint").alias("opening_stock"),
            F.coalesce("units_in", F.lit(0)).cast("bigint").alias("units_in"),
            F.coalesce("units_out", F.lit(0)).cast("bigint").alias("units_out"),
            F.col("closing_stock").cast("bigint"),
            F.least(base + F.col("lowest"), F.when(stood, opening)).cast("bigint").alias("lowest_stock"),
            F.col("_moved").cast("bigint").alias("movements"),
            F.col("_last").alias("last_change_at"),
        )
    )


def stock_from_balances(
    products: DataFrame, balances: DataFrame, closed_until: dt.date, ledger: DataFrame, moment: dt.datetime
) -> DataFrame:
    """Each catalogue product's stock at ``moment``: one stored month and the movements after it.

    ``closed_until`` is the last month in ``balances``.  Both bounds are literals, so Spark
    reads one month of the balances and skips the ledger's older row groups.  Columns as in
    :func:`kassa.plans.reports.stock_as_of`.
    """
    # The last month that had ended at the moment and is closed.
    ended = (month_start(moment) - dt.timedelta(days=1)).date().replace(day=1)
    month = min(ended, closed_until)
    after = (month + dt.timedelta(days=31)).replace(day=1)
    since = instant(dt.datetime(after.year, after.month, 1))
    base = balances.filter(F.col("month") == F.lit(month)).select(
        "product_id", F.col("closing_stock").alias("stock_at"), "movements", "last_change_at"
    )
    later = (
        ledger.filter((F.col("changed_at") >= since) & (F.col("changed_at") <= instant(moment)))
        .select("log_id", "product_id", "change_amount", "changed_at")
        .dropDuplicates(["log_id"])
        .groupBy("product_id")
        .agg(
            F.sum("change_amount").alias("_change"),
            F.count(F.lit(1)).alias("_count"),
            F.max("changed_at").alias("_last"),
        )
    )

    def total(*columns: str) -> Column:
        return sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0)).cast("bigint")

    return (
        products.select("product_id")
        .join(base, "product_id", "left")
        .join(later, "product_id", "left")
        .select(
            "product_id",
            total("stock_at", "_change").alias("stock_at"),
            total("movements", "_count").alias("movements"),
            F.coalesce("_last", "last_change_at").alias("last_change_at"),
        )
    )
