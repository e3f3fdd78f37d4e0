"""The shop's read-side reports.

Each report is a lazy DataFrame over the typed tables, so Catalyst inlines
the shared pricing plan, prunes columns and pushes filters into the scans.
Line data is aggregated per order before it meets the customer table, so
the wide joins run on one row per order rather than one per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import r2, to_money
from kassa.functions.rules import RuleSet, months_before
from kassa.functions.time import instant, wall_clock
from kassa.operators.pricing import line_rate, price_orders
from kassa.session import written
from kassa.sources.schemas import RATE
from kassa.sources.tables import ShopTables, collapse_copies

SUMMARY_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "customer_is_active",
    "order_date",
    "status",
    "list_price_total",
    "bulk_discount_amount",
    "order_discount_rate",
    "order_discount_amount",
    "charged_amount",
    "number_of_lines",
    "units_ordered",
    "units_returned",
    "refunded_amount",
    "net_amount",
]


def _live_orders(t: ShopTables, placed_from: dt.datetime | None = None) -> DataFrame:
    orders = t.orders.filter(F.col("status") != "cancelled")
    if placed_from is not None:
        # A literal bound: pushed into the Parquet scan of the orders.
        orders = orders.filter(F.col("placed_at") >= wall_clock(placed_from))
    return orders


def _summary(orders: DataFrame, t: ShopTables, rules: RuleSet, window: bool = False) -> DataFrame:
    # For a time window only the window's lines are priced (see ShopTables.lines_of).
    priced = price_orders(orders, t.lines_of(orders) if window else t.lines, rules)
    customers = t.customers.select(
        "customer_id", F.col("name").alias("customer_name"), F.col("is_active").alias("customer_is_active")
    )
    returned_value = F.col("back") * (F.lit(1) - F.col("order_discount_rate"))
    return priced.join(customers, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_name",
        "customer_is_active",
        F.to_date("placed_at").alias("order_date"),
        "status",
        F.col("subtotal_amount").alias("list_price_total"),
        "bulk_discount_amount",
        "order_discount_rate",
        "order_discount_amount",
        F.col("total_amount").alias("charged_amount"),
        "number_of_lines",
        "units_ordered",
        "units_returned",
        to_money(r2(returned_value)).alias("refunded_amount"),
        to_money(r2(F.col("total_amount") - returned_value)).alias("net_amount"),
        "placed_at",
    )


def order_summary(t: ShopTables, rules: RuleSet) -> DataFrame:
    """One row per non-cancelled order of a known customer, with refunds and net revenue.

    ``refunded_amount = r2(back * (1 - order_rate))`` and
    ``net_amount = r2(charged - back * (1 - order_rate))``, where ``back`` is
    the sum of per-line rounded returned value; net therefore need not equal
    charged minus refunded.
    """
    return _summary(_live_orders(t), t, rules).select(*SUMMARY_COLUMNS)


def restated_revenue(before: ShopTables, after: ShopTables, edited: DataFrame, rules: RuleSet) -> DataFrame:
    """Net revenue per calendar month in two states of the shop that hold the same orders.

    ``edited``: the ``order_id`` of the orders that differ.
    """
    old = order_summary(before, rules).select("order_id", F.trunc("order_date", "month").alias("month"), "net_amount")
    new = order_summary(after, rules).select("order_id", F.col("net_amount").alias("_new"))
    touched = edited.select("order_id", F.lit(1).alias("_edited"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,2)")

    return (
        old.join(new, "order_id")
        .join(touched, "order_id", "left")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("_edited").alias("edited_orders"),
            total("net_amount").alias("net_before"),
            total("_new").alias("net_after"),
        )
        .withColumn("difference", (F.col("net_after") - F.col("net_before")).cast("decimal(20,2)"))
    )


def tier_window_start(as_of: dt.datetime, rules: RuleSet) -> dt.datetime:
    return months_before(as_of, rules.tier_window_months)


def tier_of(spend: Column, rules: RuleSet) -> Column:
    """Gold, Silver or Bronze for a net spend."""
    return (
        F.when(spend >= rules.lit("tier_gold_min"), F.lit("Gold"))
        .when(spend >= rules.lit("tier_silver_min"), F.lit("Silver"))
        .otherwise(F.lit("Bronze"))
    )


def order_nets(t: ShopTables, rules: RuleSet, start: dt.datetime) -> DataFrame:
    """``order_id``, ``customer_id``, ``placed_at`` and ``net_amount`` of the live orders from ``start`` on."""
    summary = _summary(_live_orders(t, start), t, rules, window=True)
    return summary.select("order_id", "customer_id", "placed_at", "net_amount")


def _spend_in_window(t: ShopTables, rules: RuleSet, start: dt.datetime) -> DataFrame:
    """Net spend and order count per customer from ``start`` on (no upper bound)."""
    return order_nets(t, rules, start).groupBy("customer_id").agg(
        F.sum("net_amount").alias("spend"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_tiers(t: ShopTables, rules: RuleSet, as_of: dt.datetime) -> DataFrame:
    """Grade every customer Gold, Silver or Bronze on net spend in the rule window.

    Inactive customers and customers with no orders are included (left join
    from the customers after aggregating, so idle customers are not lost).
    """
    start = tier_window_start(as_of, rules)
    spend = _spend_in_window(t, rules, start)
    net = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    return (
        t.customers.select("customer_id", "name", "is_active")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            "name",
            "is_active",
            net.alias("net_spend_in_window"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders_in_window"),
            tier_of(net, rules).alias("customer_tier"),
        )
    )


def merged_customers(t: ShopTables, rules: RuleSet, accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Tier of each account before a merge, and spend and tier of the customer it becomes part of.

    ``accounts``: ``customer_id`` and ``survivor_id``.  An order's net amount does not
    depend on its customer, so the merged spend is the sum over the accounts.
    """
    graded = customer_tiers(t, rules, as_of).select("customer_id", "net_spend_in_window", "customer_tier")
    orders = t.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    each = written(accounts.join(graded, "customer_id").join(orders, "customer_id", "left"))
    spend = F.sum("net_spend_in_window").cast("decimal(20,2)")
    merged = each.groupBy("survivor_id").agg(spend.alias("merged_net_spend"))
    moved = F.when(F.col("customer_id") == F.col("survivor_id"), 0).otherwise(F.coalesce("_orders", F.lit(0)))
    return each.join(merged, "survivor_id").select(
        "customer_id",
        "survivor_id",
        moved.cast("bigint").alias("orders_moved"),
        F.col("customer_tier").alias("old_tier"),
        "merged_net_spend",
        tier_of(F.col("merged_net_spend"), rules).alias("merged_tier"),
    )


def customer_tiers_after_rule_change(
    t: ShopTables, rules: RuleSet, changed: RuleSet, as_of: dt.datetime
) -> DataFrame:
    """Tiers under the current rules beside tiers under changed tier rules.

    Order amounts stay priced with the current rules (stored rates are
    frozen); only the window and thresholds take the new values.  The orders
    of the wider window are summarised once and one aggregation per customer
    computes both sides.
    """
    old_start = tier_window_start(as_of, rules)
    new_start = tier_window_start(as_of, changed)
    summary = _summary(_live_orders(t, min(old_start, new_start)), t, rules, window=True)
    in_old = F.col("placed_at") >= wall_clock(old_start)
    in_new = F.col("placed_at") >= wall_clock(new_start)
    zero = F.lit(0).cast("decimal(20,2)")
    per = summary.groupBy("customer_id").agg(
        F.sum(F.when(in_old, F.col("net_amount"))).alias("old_spend"),
        F.count(F.when(in_old, F.lit(1))).alias("old_orders"),
        F.sum(F.when(in_new, F.col("net_amount"))).alias("new_spend"),
        F.count(F.when(in_new, F.lit(1))).alias("new_orders"),
    )
    joined = t.customers.select("customer_id").join(per, "customer_id", "left")
    old_net = F.coalesce("old_spend", zero).cast("decimal(20,2)")
    new_net = F.coalesce("new_spend", zero).cast("decimal(20,2)")
    old_tier = tier_of(old_net, rules)
    new_tier = tier_of(new_net, changed)
    return joined.select(
        "customer_id",
        old_net.alias("old_net_spend"),
        new_net.alias("new_net_spend"),
        F.coalesce("old_orders", F.lit(0)).cast("bigint").alias("old_orders"),
        F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"),
        old_tier.alias("old_tier"),
        new_tier.alias("new_tier"),
        (old_tier != new_tier).alias("moved"),
    )


def order_discounts(t: ShopTables, rules: RuleSet) -> DataFrame:
    """Both discounts of each non-cancelled order, their sum and the effective rate.

    The effective rate is ``1 - total / subtotal`` rounded half away from zero
    to four places from the exact quotient, computed in integer cents so no
    digits depend on decimal division scale.
    """
    priced = price_orders(_live_orders(t), t.lines, rules)
    customers = t.customers.select("customer_id", F.col("name").alias("customer_name"))
    # Exact 1 - total/subtotal in ten-thousandths, rounded half away from zero,
    # with 64-bit integer arithmetic on cents: q = (2|n| + |s|) div (2|s|).
    priced = (
        priced.withColumn("_s", (F.col("subtotal_amount") * 100).cast("bigint"))
        .withColumn("_n", ((F.col("subtotal_amount") - F.col("total_amount")) * 100).cast("bigint") * 10000)
        .withColumn("_q", F.expr("(2 * abs(_n) + abs(_s)) div nullif(2 * abs(_s), 0)"))
    )
    signed = F.when((F.col("_n") < 0) != (F.col("_s") < 0), -F.col("_q")).otherwise(F.col("_q"))
    eff = F.when(F.col("_s") == 0, F.lit(0)).otherwise(signed.cast("decimal(20,0)") / 10000)
    return priced.join(customers, "customer_id").select(
        "order_id",
        "customer_name",
        F.to_date("placed_at").alias("order_date"),
        F.col("subtotal_amount").alias("list_price_total"),
        "bulk_discount_amount",
        "order_discount_rate",
        "order_discount_amount",
        (F.col("bulk_discount_amount") + F.col("order_discount_amount")).cast("decimal(11,2)").alias("total_discount"),
        F.col("total_amount").alias("charged_amount"),
        eff.try_cast(RATE).alias("effective_discount_rate"),
    )


def order_line_detail(t: ShopTables, rules: RuleSet) -> DataFrame:
    """Every line whose order and product exist, whatever the order's status.

    List price, bulk discount and price after bulk are each rounded on their
    own, so they need not add up.
    """
    q, p = F.col("quantity"), F.col("unit_price")
    rate = line_rate(q, F.col("discount_rate"), rules)
    orders = t.orders.select("order_id", F.to_date("placed_at").alias("order_date"))
    products = t.products.select(
        "product_id", F.col("name").alias("product_name"), "category"
    )
    lines = t.lines.withColumn("bulk_discount_rate", rate)
    return (
        lines.join(orders, "order_id")
        .join(products, "product_id")
        .select(
            "order_detail_id",
            "order_id",
            "order_date",
            "product_id",
            "product_name",
            "category",
            "quantity",
            "unit_price",
            r2(q * p).cast("decimal(20,2)").alias("line_list_price"),
            "bulk_discount_rate",
            r2(q * p * F.col("bulk_discount_rate")).cast("decimal(20,2)").alias("bulk_discount_amount"),
            r2(q * p * (F.lit(1) - F.col("bulk_discount_rate"))).cast("decimal(20,2)").alias("line_after_bulk"),
            "returned_quantity",
            "return_date",
        )
    )


def order_subtotal_reconciliation(orders_priced: DataFrame, lines: DataFrame) -> DataFrame:
    """Order headers whose stored subtotal differs from the sum of their lines.

    ``orders_priced`` carries a stored ``subtotal_amount``; orders with no
    lines are not compared.
    """
    sums = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_subtotal"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return (
        orders_priced.select("order_id", "subtotal_amount")
        .join(sums, "order_id")
        .filter(F.col("subtotal_amount") != F.col("lines_subtotal"))
        .select(
            "order_id",
            F.col("subtotal_amount").alias("stored_subtotal"),
            F.col("lines_subtotal").cast("decimal(20,2)").alias("lines_subtotal"),
            (F.col("subtotal_amount") - F.col("lines_subtotal")).cast("decimal(20,2)").alias("difference"),
            F.col("line_count").cast("bigint").alias("line_count"),
        )
    )


# ---------------------------------------------------------------- stock side


def flag_low_stock(products: DataFrame) -> DataFrame:
    """``is_low_stock`` = stock at or below the reorder level; NULL when the level is NULL."""
    return products.select(
        "product_id",
        "stock_quantity",
        "reorder_level",
        (F.col("stock_quantity") <= F.col("reorder_level")).alias("is_low_stock"),
    )


def _severity(stock):
    return F.when(stock == 0, F.lit("OUT_OF_STOCK")).otherwise(F.lit("LOW"))


def low_stock_report(products: DataFrame) -> DataFrame:
    """Products at or below their reorder level with shortfall and severity."""
    return products.filter(F.col("stock_quantity") <= F.col("reorder_level")).select(
        "product_id",
        "name",
        "category",
        "stock_quantity",
        "reorder_level",
        F.greatest(F.col("reorder_level") - F.col("stock_quantity"), F.lit(0)).alias("units_below_reorder_point"),
        _severity(F.col("stock_quantity")).alias("severity"),
    )


def restock_amount(reorder_level, stock, rules: RuleSet):
    """``max(round(level * multiplier) - stock, 1)``, rounding half away from zero."""
    target = F.round(reorder_level * rules.lit("replenishment_buffer_multiplier"), 0)
    return F.greatest(target - stock, F.lit(1)).cast("bigint")


def replenishment_plan(products: DataFrame, rules: RuleSet) -> DataFrame:
    """How many units to order for each low-stock product to reach the buffer target."""
    low = low_stock_report(products)
    return low.select(
        "product_id",
        "name",
        "category",
        "stock_quantity",
        "reorder_level",
        "severity",
        restock_amount(F.col("reorder_level"), F.col("stock_quantity"), rules).alias("restock_by"),
    )


def stock_reconciliation(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored balance against the ledger sum for every catalogue product.

    The ledger is summed per product first (map-side combined, so a hot
    product costs one partial sum per task) and then joined.
    """
    sums = ledger.groupBy("product_id").agg(F.sum("change_amount").alias("sum_of_ledger"))
    total = F.coalesce(F.col("sum_of_ledger"), F.lit(0)).cast("bigint")
    diff = (F.col("stock_quantity") - total).cast("bigint")
    return products.join(sums, "product_id", "left").select(
        "product_id",
        "name",
        F.col("stock_quantity").alias("balance_on_product"),
        total.alias("sum_of_ledger"),
        diff.alias("difference"),
        (diff == 0).alias("is_balanced"),
    )


def order_stock_reconciliation(orders: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Orders and products whose ledger movements do not add up to the order's lines.

    ``lines`` and ``ledger`` may hold rows delivered twice.  A line expects its units less
    those returned to have left the stock, nothing when the order is cancelled.
    ``finding``: NOT_BOOKED (no movement names the pair), NO_LINE or WRONG_UNITS.
    Everything is clustered by order, so copies, sums and the status share one shuffle a side.
    """
    pair = ["order_id", "product_id"]
    wanted = collapse_copies(lines, "order_detail_id", "order_id").select(
        *pair, (F.col("quantity") - F.col("returned_quantity")).alias("units"), F.lit(None).cast("bigint").alias("booked")
    )
    moved = collapse_copies(ledger.filter("order_id IS NOT NULL"), "log_id", "order_id").select(
        *pair, F.lit(None).cast("bigint").alias("units"), (-F.col("change_amount")).cast("bigint").alias("booked")
    )
    sums = (
        wanted.withColumn("_line", F.lit(1))
        .unionByName(moved.withColumn("_line", F.lit(0)))
        .groupBy(*pair)
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("_units"),
            F.coalesce(F.sum("booked"), F.lit(0)).alias("booked_units"),
            F.max("_line").alias("_lines"),
            F.min("_line").alias("_only_lines"),
        )
    )
    expected = F.when(F.col("status") == "cancelled", 0).otherwise(F.col("_units")).cast("bigint")
    return (
        sums.join(orders.select("order_id", "status"), "order_id", "left")
        .withColumn("expected_units", expected)
        .filter("expected_units != booked_units")
        .select(
            *pair,
            F.when(F.col("_only_lines") == 1, F.lit("NOT_BOOKED"))
            .when(F.col("_lines") == 0, F.lit("NO_LINE"))
            .otherwise(F.lit("WRONG_UNITS"))
            .alias("finding"),
            "status",
            "expected_units",
            "booked_units",
        )
    )


def stock_movement_summary(ledger: DataFrame) -> DataFrame:
    """Movement count, units in, units out and net per product and reason."""
    c = F.col("change_amount")
    return ledger.groupBy("product_id", "reason").agg(
        F.count(F.lit(1)).alias("movements"),
        F.coalesce(F.sum(F.when(c > 0, c)), F.lit(0)).cast("bigint").alias("units_in"),
        F.coalesce(F.sum(F.when(c < 0, -c)), F.lit(0)).cast("bigint").alias("units_out"),
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("net"),
    )


def stock_as_of(products: DataFrame, ledger: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each catalogue product's stock at ``moment`` from the ledger, by ``changed_at``.

    Late-posted rows (higher ``log_id``, earlier ``changed_at``) count by
    their own time.  ``ledger`` may hold rows delivered twice: copies are
    identical, so the time bound (a literal, pushed into the scan) is applied
    before they are collapsed.
    """
    upto = (
        ledger.filter(F.col("changed_at") <= instant(moment))
        .select("log_id", "product_id", "change_amount", "changed_at")
        .dropDuplicates(["log_id"])
    )
    sums = upto.groupBy("product_id").agg(
        F.sum("change_amount").alias("stock_at"),
        F.count(F.lit(1)).alias("movements"),
        F.max("changed_at").alias("last_change_at"),
    )
    return products.select("product_id").join(sums, "product_id", "left").select(
        "product_id",
        F.coalesce("stock_at", F.lit(0)).cast("bigint").alias("stock_at"),
        F.coalesce("movements", F.lit(0)).cast("bigint").alias("movements"),
        "last_change_at",
    )


def stockout_demand(verdicts: DataFrame, items: DataFrame, products: DataFrame, rules: RuleSet) -> DataFrame:
    """Demand the stock could not serve, per product that blocked at least one request.

    ``stock_left`` is the stock after all accepted requests; ``restock_by`` is
    the replenishment plan value at that level (NULL above the reorder level).
    """
    blocked = (
        verdicts.filter(~F.col("accepted") & F.col("short_product_id").isNotNull())
        .groupBy(F.col("short_product_id").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("blocked_requests"), F.sum("asked").cast("bigint").alias("units_asked"))
    )
    taken = (
        items.join(verdicts.filter("accepted").select("seq"), "seq", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("_taken"))
    )
    left = (F.col("stock_quantity") - F.coalesce(F.col("_taken"), F.lit(0))).cast("bigint")
    return (
        blocked.join(products.select("product_id", "stock_quantity", "reorder_level"), "product_id", "left")
        .join(taken, "product_id", "left")
        .withColumn("stock_left", left)
        .select(
            "product_id",
            F.col("blocked_requests").cast("bigint"),
            "units_asked",
            "stock_left",
            F.when(
                F.col("stock_left") <= F.col("reorder_level"),
                restock_amount(F.col("reorder_level"), F.col("stock_left"), rules),
            ).alias("restock_by"),
        )
    )


def rejection_summary(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Requests per feed and outcome (ACCEPTED or the error code) and their share of the feed."""
    parts = None
    for feed, df in outcomes.items():
        part = df.select(F.lit(feed).alias("feed"), F.coalesce(F.col("error_code"), F.lit("ACCEPTED")).alias("outcome"))
        parts = part if parts is None else parts.unionByName(part)
    counts = parts.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("requests"))
    totals = counts.groupBy("feed").agg(F.sum("requests").alias("_total"))
    return counts.join(totals, "feed").select(
        "feed", "outcome", F.col("requests").cast("bigint"), (F.col("requests") / F.col("_total")).cast("double").alias("share")
    )
