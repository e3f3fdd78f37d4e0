"""Line and order pricing with two stacked discounts.

A line gets a bulk rate from the band of its quantity unless a manual
non-zero rate was stored; the rate applies to all its units.  An order gets
a spend rate from its value *after* the bulk discount.  ``r2`` rounds half
away from zero to cents, per line and again per order:

- ``after_bulk`` = sum over lines of ``r2(quantity * unit_price * (1 - line_rate))``
- ``subtotal``   = sum of ``quantity * unit_price``
- ``bulk_discount`` = ``subtotal - after_bulk``
- ``order_discount`` = ``r2(after_bulk * order_rate)``
- ``total``      = ``r2(after_bulk * (1 - order_rate))``, rounded on its own,
  so discount and total may not add up to ``after_bulk``.

All arithmetic is on decimals, and line-level rounding happens before the
per-order sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import r2, to_money, to_rate
from kassa.functions.rules import RuleSet
from kassa.sources.schemas import RATE


def bulk_band_rate(quantity: Column, rules: RuleSet) -> Column:
    """Rate of the highest bulk band whose minimum units is at most ``quantity``."""
    return (
        F.when(quantity >= rules.lit("bulk_t3_min_units"), rules.lit("bulk_t3_rate"))
        .when(quantity >= rules.lit("bulk_t2_min_units"), rules.lit("bulk_t2_rate"))
        .when(quantity >= rules.lit("bulk_t1_min_units"), rules.lit("bulk_t1_rate"))
        .otherwise(F.lit(0))
        .cast(RATE)
    )


def has_manual_rate(stored_rate: Column) -> Column:
    return stored_rate.isNotNull() & (stored_rate != 0)


def line_rate(quantity: Column, stored_rate: Column, rules: RuleSet) -> Column:
    """A stored non-zero rate wins (even out of range); 0 or NULL means "use the bands"."""
    return F.when(has_manual_rate(stored_rate), stored_rate).otherwise(bulk_band_rate(quantity, rules)).cast(RATE)


def rate_source(quantity: Column, stored_rate: Column, rules: RuleSet) -> Column:
    return (
        F.when(has_manual_rate(stored_rate), F.lit("MANUAL"))
        .when(bulk_band_rate(quantity, rules) != 0, F.lit("BAND"))
        .otherwise(F.lit("NONE"))
    )


def apply_bulk_discount(lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Order lines with their resolved rate and where it came from."""
    q, d = F.col("quantity"), F.col("discount_rate")
    return lines.select(
        "order_detail_id",
        "quantity",
        line_rate(q, d, rules).alias("discount_rate"),
        rate_source(q, d, rules).alias("rate_source"),
    )


def _kept_rate(df: DataFrame, rate: Column) -> Column:
    """The row's ``stored_rate`` where it has one, else ``rate``."""
    return F.coalesce("stored_rate", rate) if "stored_rate" in df.columns else rate


def priced_lines(lines: DataFrame, rules: RuleSet, rate_col: str | None = None) -> DataFrame:
    """Lines plus ``line_rate``, ``line_list``, ``line_after_bulk`` and ``line_back``.

    ``rate_col`` names an already resolved rate column; by default the rate
    is resolved from ``discount_rate`` and the bands.  A line that carries a
    ``stored_rate`` keeps it, 0 included.
    """
    q, p = F.col("quantity"), F.col("unit_price")
    rate = F.col(rate_col) if rate_col else _kept_rate(lines, line_rate(q, F.col("discount_rate"), rules))
    return (
        lines.withColumn("line_rate", rate)
        .withColumn("line_list", q * p)
        .withColumn("line_after_bulk", r2(q * p * (F.lit(1) - F.col("line_rate"))))
        .withColumn(
            "line_back", r2(F.col("returned_quantity") * p * (F.lit(1) - F.col("line_rate")))
        )
    )


def order_line_totals(priced: DataFrame) -> DataFrame:
    """Per-order sums of priced lines (one shuffle on ``order_id``, map-side combined)."""
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("number_of_lines"),
        F.sum("quantity").cast("bigint").alias("units_ordered"),
        F.sum("returned_quantity").cast("bigint").alias("units_returned"),
        F.sum("line_list").alias("subtotal_raw"),
        F.sum("line_after_bulk").alias("after_bulk"),
        F.sum("line_back").alias("back"),
    )


def spend_rate(after_bulk: Column, rules: RuleSet) -> Column:
    return (
        F.when(after_bulk >= rules.lit("spend_t2_min"), rules.lit("spend_t2_rate"))
        .when(after_bulk >= rules.lit("spend_t1_min"), rules.lit("spend_t1_rate"))
        .otherwise(F.lit(0))
        .cast(RATE)
    )


def money_columns(after_bulk: Column, subtotal: Column, order_rate: Column) -> list[Column]:
    """Header amounts from ``after_bulk``, the raw subtotal and the order rate."""
    return [
        to_money(subtotal).alias("subtotal_amount"),
        to_money(subtotal - after_bulk).alias("bulk_discount_amount"),
        to_rate(order_rate).alias("order_discount_rate"),
        to_money(r2(after_bulk * order_rate)).alias("order_discount_amount"),
        to_money(r2(after_bulk * (F.lit(1) - order_rate))).alias("total_amount"),
    ]


def price_orders(orders: DataFrame, lines: DataFrame, rules: RuleSet, keep: list[str] | None = None) -> DataFrame:
    """Price order headers from their lines and the rules.

    One row per order in ``orders``.  Besides the header amounts the result
    keeps the line statistics (``number_of_lines``, ``units_ordered``,
    ``units_returned``, ``after_bulk``, ``back``) that the reports need, so
    the lines are aggregated once per plan.  An order that carries a
    ``stored_rate`` keeps it, whatever its lines add up to now.
    """
    totals = order_line_totals(priced_lines(lines, rules))
    zero = F.lit(0)
    joined = orders.join(totals, "order_id", "left")
    after = F.coalesce(F.col("after_bulk"), zero.cast("decimal(38,2)"))
    sub = F.coalesce(F.col("subtotal_raw"), zero.cast("decimal(38,2)"))
    rate = _kept_rate(orders, spend_rate(after, rules))
    base = keep if keep is not None else orders.columns
    return joined.select(
        *base,
        *money_columns(after, sub, rate),
        F.coalesce("number_of_lines", zero).cast("bigint").alias("number_of_lines"),
        F.coalesce("units_ordered", zero).cast("bigint").alias("units_ordered"),
        F.coalesce("units_returned", zero).cast("bigint").alias("units_returned"),
        after.alias("after_bulk"),
        F.coalesce(F.col("back"), zero.cast("decimal(38,2)")).alias("back"),
    )


ORDER_HISTORY_COLUMNS = [
    "order_id",
    "customer_id",
    "placed_at",
    "status",
    "subtotal_amount",
    "bulk_discount_amount",
    "order_discount_rate",
    "order_discount_amount",
    "total_amount",
]


def import_order_history(orders: DataFrame, lines: DataFrame, rules: RuleSet) -> DataFrame:
    """Priced order headers for the exported history (status already normalised)."""
    return price_orders(orders, lines, rules).select(*ORDER_HISTORY_COLUMNS)


def with_stored_rates(orders: DataFrame, lines: DataFrame, rules: RuleSet) -> DataFrame:
    """``orders`` with the rate they are given now as ``stored_rate``, for later edits to leave alone."""
    rated = price_orders(orders.select("order_id"), lines, rules)
    return orders.join(rated.select("order_id", F.col("order_discount_rate").alias("stored_rate")), "order_id")


def history_postings(orders: DataFrame, lines: DataFrame, products: DataFrame, rules: RuleSet) -> tuple[DataFrame, DataFrame]:
    """Lines with their resolved rate, and one ORDER ledger row per line at the order time.

    The balance before the history is the stored balance plus every unit the
    history took out, so posting the whole history ends at the stored balance.
    """
    from kassa.operators.stock import post_movements

    rated = lines.withColumn("discount_rate", line_rate(F.col("quantity"), F.col("discount_rate"), rules))
    moves = rated.join(orders.select("order_id", "placed_at"), "order_id").select(
        "order_detail_id",
        "product_id",
        "order_id",
        (-F.col("quantity")).alias("change_amount"),
        F.lit("ORDER").alias("reason"),
        F.lit(None).cast("string").alias("note"),
        F.col("placed_at").cast("timestamp").alias("changed_at"),
    )
    taken = moves.groupBy("product_id").agg(F.sum(-F.col("change_amount")).alias("_taken"))
    opening = products.join(taken, "product_id", "left").select(
        "product_id", (F.col("stock_quantity") + F.coalesce("_taken", F.lit(0))).alias("stock_quantity")
    )
    return rated, post_movements(opening, moves, ["changed_at", "order_id", "order_detail_id"])
