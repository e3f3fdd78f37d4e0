"""Sales analyses: categories by month, other discount rules, products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import r2
from kassa.functions.rules import RuleSet
from kassa.functions.text import fold_case_accents
from kassa.operators.pricing import line_rate, money_columns, price_orders, priced_lines, spend_rate
from kassa.sources.tables import ShopTables

AMOUNT = "decimal(20,2)"


def product_categories(products: DataFrame) -> DataFrame:
    """``product_id`` and its category, spelled as on the lowest product id that has it.

    Spellings that differ in case or accents only are one category; spaces count.
    """
    folded = products.select("product_id", "category", fold_case_accents("category").alias("_same"))
    names = folded.filter("category IS NOT NULL").groupBy("_same").agg(F.min_by("category", "product_id").alias("_name"))
    return folded.join(names, "_same", "left").select("product_id", F.col("_name").alias("category"))


def category_sales_by_month(t: ShopTables, rules: RuleSet) -> DataFrame:
    """Orders, units and net revenue per calendar month and category.

    Counts the lines of known products in orders that are not cancelled.  A line's revenue is
    what was charged for it after both discounts, less its returned units at the same
    rates; it is rounded once, after summing.
    """
    orders = price_orders(t.orders.filter("status != 'cancelled'"), t.lines, rules, keep=["order_id", "placed_at"]).select(
        "order_id", F.trunc("placed_at", "month").alias("month"), "order_discount_rate"
    )
    left = (F.col("line_after_bulk") - F.col("line_back")).cast(AMOUNT)
    charged = left * (F.lit(1) - F.col("order_discount_rate")).cast("decimal(5,4)")
    # Summed per order first: orders can then be counted without a distinct.
    per_order = (
        priced_lines(t.lines, rules)
        .join(orders, "order_id")
        .join(product_categories(t.products), "product_id")
        .groupBy("order_id", "month", "category")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("returned_quantity").alias("returned"),
            F.sum(charged).alias("net"),
        )
    )
    return per_order.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("returned"), F.lit(0)).cast("bigint").alias("units_returned"),
        r2(F.sum("net")).cast(AMOUNT).alias("net_revenue"),
    )


def discount_scenarios(
    t: ShopTables, rules: RuleSet, scenarios: list[tuple[str, list[tuple[str, float | int]]]]
) -> DataFrame:
    """What the orders of each month would have been charged under changed discount rules.

    ``scenarios``: names, each with rule changes.  ``difference`` compares with the rules as
    they are.  The lines are read and summed per order once, whatever the number of scenarios.
    """
    variants = [rules] + [rules.with_changes(changes) for _, changes in scenarios]
    q, p = F.col("quantity"), F.col("unit_price")

    def after_bulk(changed: RuleSet) -> Column:
        return r2(q * p * (F.lit(1) - line_rate(q, F.col("discount_rate"), changed)))

    totals = t.lines.groupBy("order_id").agg(
        F.sum(q * p).alias("_list"), *[F.sum(after_bulk(v)).alias(f"_after{n}") for n, v in enumerate(variants)]
    )
    orders = (
        t.orders.filter("status != 'cancelled'")
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .join(totals, "order_id", "left")
    )

    def amounts(number: int, changed: RuleSet) -> Column:
        after, full = (F.coalesce(c, F.lit(0).cast("decimal(38,2)")) for c in (f"_after{number}", "_list"))
        return F.struct(*money_columns(after, full, spend_rate(after, changed))).alias(f"_{number}")

    priced = orders.select(F.trunc("placed_at", "month").alias("month"), *[amounts(n, v) for n, v in enumerate(variants)])

    def total(number: int, column: str) -> Column:
        return F.coalesce(F.sum(f"_{number}.{column}"), F.lit(0)).cast(AMOUNT)

    rows = [
        F.struct(
            F.lit(name).alias("scenario"),
            total(n, "bulk_discount_amount").alias("bulk_discount"),
            total(n, "order_discount_amount").alias("order_discount"),
            total(n, "total_amount").alias("charged"),
            (total(n, "total_amount") - total(0, "total_amount")).cast(AMOUNT).alias("difference"),
        )
        for n, (name, _) in enumerate(scenarios, 1)
    ]
    return (
        priced.groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), F.array(*rows).alias("_rows"))
        .select("month", "orders", F.explode("_rows").alias("r"))
        .select("r.scenario", "month", "orders", "r.bulk_discount", "r.order_discount", "r.charged", "r.difference")
    )


def bought_together(t: ShopTables, partners: int) -> DataFrame:
    """For each product, the ``partners`` products that most orders contain with it.

    Ties go to the smaller id.  Cancelled orders, unknown products and lines without units
    don't count.  Pairs are formed inside one order, whose size is that of a basket, and
    counted before they are shuffled.
    """
    orders = t.orders.filter("status != 'cancelled'").select("order_id")
    baskets = (
        t.lines.filter("quantity > 0")
        .join(orders, "order_id", "left_semi")
        .join(t.products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("basket"))
    )
    each = baskets.select("basket", F.explode("basket").alias("product_id"))
    counts = each.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    shared = (
        each.select("product_id", F.explode("basket").alias("partner_id"))
        .filter("product_id != partner_id")
        .groupBy("product_id", "partner_id")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "partner_id")
    return (
        shared.withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= partners)
        .join(counts, "product_id")
        .select(
            "product_id",
            "partner_id",
            "place",
            "orders",
            "shared_orders",
            (F.col("shared_orders") / F.col("orders")).alias("share"),
        )
    )
