"""Bringing customer tiers up to date from the orders that changed, instead of pricing the whole window again.

What a day starts from are the net amounts of the orders in the window and each
customer's total.  A day adds new orders, changes edited ones and drops those that
the window leaves behind: each is a signed difference for its customer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.rules import RuleSet
from kassa.functions.time import wall_clock
from kassa.operators.lifecycle import LifecycleResult
from kassa.plans.daily import after_edits
from kassa.plans.reports import order_nets, tier_of, tier_window_start
from kassa.session import written
from kassa.sources.tables import ShopTables


@dataclass
class TierState:
    """``orders``: the counted orders (order_id, customer_id, placed_at, net_amount).
    ``customers``: every customer (customer_id, net_spend, orders_in_window, customer_tier)."""

    orders: DataFrame
    customers: DataFrame


def _graded(customers: DataFrame, rules: RuleSet) -> DataFrame:
    spend = F.coalesce("net_spend", F.lit(0)).cast("decimal(20,2)")
    count = F.coalesce("orders_in_window", F.lit(0)).cast("bigint")
    return customers.select("customer_id", spend.alias("net_spend"), count.alias("orders_in_window")).withColumn(
        "customer_tier", tier_of(F.col("net_spend"), rules)
    )


def first_state(t: ShopTables, rules: RuleSet, as_of: dt.datetime) -> TierState:
    """The state on a day with no earlier one, from all orders of the window."""
    orders = written(order_nets(t, rules, tier_window_start(as_of, rules)))
    spend = orders.groupBy("customer_id").agg(
        F.sum("net_amount").alias("net_spend"), F.count(F.lit(1)).alias("orders_in_window")
    )
    customers = t.customers.select("customer_id").join(spend, "customer_id", "left")
    return TierState(orders, written(_graded(customers, rules)))


def edited_orders(t: ShopTables, edits: LifecycleResult, rules: RuleSet, since: dt.datetime) -> DataFrame:
    """Net amounts of the orders that line edits touched; each keeps the discount rate it was given."""
    touched = written(edits.outcome.select("order_id"))
    before = t.with_(orders=t.orders.join(touched, "order_id", "left_semi"), lines=t.lines.join(touched, "order_id", "left_semi"))
    after = after_edits(before, edits, rules)
    return order_nets(after.with_(lines=after.lines.join(touched, "order_id", "left_semi")), rules, since)


def refresh(state: TierState, changed: DataFrame, rules: RuleSet, as_of: dt.datetime) -> tuple[TierState, DataFrame]:
    """The state at ``as_of`` and the customers whose figures moved.

    ``changed``: new and edited orders, one row each, as in ``TierState.orders``.
    """
    start = wall_clock(tier_window_start(as_of, rules))
    changed = written(changed.filter(F.col("placed_at") >= start).select(*state.orders.columns))
    expired = state.orders.filter(F.col("placed_at") < start)
    was = state.orders.select("order_id", F.col("net_amount").alias("_was"), F.lit(True).alias("_counted"))
    new = F.col("_counted").isNull()
    net, zero = F.coalesce("net_amount", F.lit(0)), F.lit(0)
    differences = changed.join(was, "order_id", "left").select(
        "customer_id",
        (net - F.coalesce("_was", zero)).alias("spend"),
        new.cast("int").alias("added"),
        (~new & ~F.col("net_amount").eqNullSafe(F.col("_was"))).cast("int").alias("edited"),
        zero.alias("expired"),
    )
    gone = expired.select("customer_id", (-net).alias("spend"), zero.alias("added"), zero.alias("edited"), F.lit(1).alias("expired"))
    moved = written(
        differences.unionByName(gone)
        .groupBy("customer_id")
        .agg(
            F.sum("spend").alias("_spend"),
            F.sum("added").alias("orders_added"),
            F.sum("edited").alias("orders_edited"),
            F.sum("expired").alias("orders_expired"),
        )
    )
    joined = state.customers.join(moved, "customer_id", "left")
    count = F.col("orders_in_window") + F.coalesce("orders_added", zero) - F.coalesce("orders_expired", zero)
    spend = F.col("net_spend") + F.coalesce("_spend", zero)
    customers = written(_graded(joined.select("customer_id", spend.alias("net_spend"), count.alias("orders_in_window")), rules))
    kept = state.orders.filter(F.col("placed_at") >= start).join(changed, "order_id", "left_anti")
    old = state.customers.select(
        "customer_id", F.col("net_spend").alias("old_net_spend"), F.col("customer_tier").alias("old_tier"), F.col("orders_in_window").alias("_orders")
    )
    report = (
        moved.join(old, "customer_id")
        .join(customers, "customer_id")
        .filter("old_net_spend != net_spend OR _orders != orders_in_window OR old_tier != customer_tier")
        .select(
            "customer_id",
            "orders_added",
            "orders_edited",
            "orders_expired",
            "old_net_spend",
            F.col("net_spend").alias("new_net_spend"),
            "old_tier",
            F.col("customer_tier").alias("new_tier"),
        )
    )
    return TierState(written(kept.unionByName(changed)), customers), report
