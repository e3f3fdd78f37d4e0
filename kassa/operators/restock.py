"""Placing orders with a restock in between: what the stock cannot serve at first gets a second chance."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.baskets import parse_order_items
from kassa.functions.rules import RuleSet
from kassa.functions.time import instant
from kassa.operators.intake import allocate_stock, new_orders, validate_order_requests
from kassa.operators.stock import post_movements, replenish_all
from kassa.session import written
from kassa.sources.tables import ShopTables, spread

#: The largest amount that an order header can hold.
LARGEST_AMOUNT = "99999999.99"


@dataclass
class RestockedOrders:
    outcome: DataFrame
    orders: DataFrame
    lines: DataFrame
    movements: DataFrame
    products: DataFrame


def _left_after(products: DataFrame, placed: DataFrame) -> DataFrame:
    """``products`` without the units of the ``placed`` items."""
    taken = placed.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    left = F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))
    return products.join(taken, "product_id", "left").withColumn("stock_quantity", left.cast("int")).select(*products.columns)


def too_large(items: DataFrame, products: DataFrame) -> DataFrame:
    """``seq`` of the requests whose value at today's prices no order header can hold."""
    value = F.col("quantity").cast("decimal(20,0)") * F.col("price")
    totals = items.join(products.select("product_id", "price"), "product_id").groupBy("seq").agg(F.sum(value).alias("_value"))
    return totals.filter(F.abs("_value") > F.lit(LARGEST_AMOUNT).cast("decimal(10,2)")).select("seq")


def restock_and_retry(requests: DataFrame, t: ShopTables, rules: RuleSet, note: str, as_of: dt.datetime) -> RestockedOrders:
    """Place the valid ``requests``, restock what ran low, and try the refused ones once more.

    Both times requests take stock as if one at a time in ``seq`` order, all or
    nothing.  ``outcome`` has one row per valid request; for INSUFFICIENT_STOCK it
    names the lowest product that the request was short of at its second turn.
    """
    requests = spread(requests)
    verdicts, items = validate_order_requests(requests, t.customers, t.products, written(parse_order_items(requests)))
    valid = written(items.join(verdicts.filter("error_code IS NULL").select("seq"), "seq", "left_semi"))
    products = written(t.products)
    overflow = written(too_large(valid, products))

    priced = valid.join(overflow, "seq", "left_anti")
    first = written(allocate_stock(priced, products).verdicts)
    placed_first = priced.join(first.filter("accepted").select("seq"), "seq", "left_semi")
    refused = priced.join(first.filter("NOT accepted").select("seq"), "seq", "left_semi")

    _, restock, restocked = replenish_all(written(_left_after(products, placed_first)), rules, note, as_of)
    restock, restocked = written(restock), written(restocked)
    second = written(allocate_stock(refused, restocked).verdicts)
    placed_second = refused.join(second.filter("accepted").select("seq"), "seq", "left_semi")

    turn = F.lit(1).alias("turn")
    placed = written(placed_first.select("*", turn).unionByName(placed_second.select("*", F.lit(3).alias("turn"))))
    new = new_orders(requests, placed, products, t.orders, t.lines, t.ledger, rules, as_of)
    sold = new.detail.join(placed.select("seq", "product_id", "turn"), ["seq", "product_id"]).select(
        "turn",
        "seq",
        "product_id",
        "order_id",
        (-F.col("quantity")).alias("change_amount"),
        F.lit("ORDER").alias("reason"),
        F.lit(None).cast("string").alias("note"),
        instant(as_of).alias("changed_at"),
    )
    delivered = restock.select(F.lit(2).alias("turn"), F.lit(0).cast("bigint").alias("seq"), *sold.columns[2:])
    short = F.col("short_product_id").isNotNull()
    detail = F.format_string("Insufficient stock for product_id %d: asked %d, available %d", "short_product_id", "asked", "available")
    none = F.lit(None).cast("bigint")
    retried = second.select(
        "seq",
        F.when(F.col("accepted"), "PLACED_AFTER_RESTOCK").otherwise("INSUFFICIENT_STOCK").alias("outcome"),
        F.col("short_product_id").alias("product_id"),
        "asked",
        "available",
        F.when(short, detail).alias("detail"),
    )

    def plain(rows: DataFrame, outcome: str) -> DataFrame:
        empty = [none.alias(c) for c in ("product_id", "asked", "available")]
        return rows.select("seq", F.lit(outcome).alias("outcome"), *empty, F.lit(None).cast("string").alias("detail"))

    outcome = plain(first.filter("accepted"), "PLACED").unionByName(retried).unionByName(plain(overflow, "AMOUNT_OVERFLOW"))
    return RestockedOrders(
        outcome=outcome,
        orders=new.orders,
        lines=new.lines,
        movements=post_movements(products, sold.unionByName(delivered), ["turn", "seq"]),
        products=_left_after(restocked, placed_second),
    )
