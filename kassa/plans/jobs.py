"""Job entry points: each takes a session and the folder holding the exports.

A job reads the tables it needs with explicit schemas, resolves the
business rules once, and returns its result as a DataFrame.  Jobs that
change the shop also write their new tables (see :mod:`kassa.plans.publish`).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.baskets import parse_order_items
from kassa.functions.rules import load_ruleset, resolve_rules, update_rules
from kassa.operators import cleaning, deletes, intake, lifecycle, merging, pricing, quality, restock, stockouts, upserts
from kassa.operators import stock as stock_ops
from kassa.operators.ids import dense_rank_ids
from kassa.operators.ledger_digests import changed_blocks
from kassa.plans import catalog, daily, lookups, month_close, publish, reports, sales, tier_refresh
from kassa.session import scratch_path, written
from kassa.sources import ledger_sink
from kassa.sources.schemas import LEDGER
from kassa.sources.tables import load_report, load_tables, normalise_codes, read_export, read_feed, spread
from kassa.streaming import jobs as stream_jobs

# The moment the exports were taken: history runs to the end of 2024.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)


def _tables(spark: SparkSession, base: str, **kw):
    t = load_tables(spark, base, **kw)
    return t, load_ruleset(t.rules)


# ----------------------------------------------------------------- reports


def load_shop_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per export: rows read, rows kept after collapsing exact copies, copies dropped, distinct keys."""
    t = load_tables(spark, base)
    publish.publish(
        spark,
        "load_shop_tables",
        {
            "shop_customers": t.customers, "shop_products": t.products, "shop_orders": t.orders,
            "order_lines": t.lines, "stock_ledger": t.ledger, "business_rules": t.rules,
        },
    )
    return load_report(spark, base)


def resolve_shop_rules(spark: SparkSession, base: str) -> DataFrame:
    """The fourteen rule values the shop uses; fails on a missing or doubled key."""
    return resolve_rules(read_export(spark, base, "business_rules"))


def import_order_history(spark: SparkSession, base: str) -> DataFrame:
    """Priced headers; with an output folder also the rated lines and the ORDER ledger rows."""
    t, rules = _tables(spark, base)
    headers = pricing.import_order_history(t.orders, t.lines, rules)
    lines, movements = pricing.history_postings(t.orders, t.lines, t.products, rules)
    raw_ledger = read_export(spark, base, "stock_ledger")
    publish.publish(
        spark, "import_order_history", {"orders": headers, "order_lines": lines}, movements, raw_ledger,
        ["changed_at", "order_id", "order_detail_id"],
    )
    return headers


def apply_bulk_discount(spark: SparkSession, base: str) -> DataFrame:
    """Each order line's rate (manual, from its quantity band, or none)."""
    t, rules = _tables(spark, base, lines_cluster=None)
    return pricing.apply_bulk_discount(t.lines, rules)


def order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Non-cancelled orders of known customers with units, refund and net revenue."""
    t, rules = _tables(spark, base)
    return reports.order_summary(t, rules)


def customer_tiers(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every customer graded Gold, Silver or Bronze on net spend in the rule window."""
    t, rules = _tables(spark, base)
    return reports.customer_tiers(t, rules, as_of)


# A typical what-if: a stricter Gold threshold.
DEFAULT_TIER_CHANGES = [("tier_gold_min", 200)]


def customer_tiers_after_rule_change(
    spark: SparkSession, base: str, changes=None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Old and new tier per customer when tier rules change (default: Gold at 200)."""
    t, rules = _tables(spark, base)
    changed = rules.with_changes(changes if changes is not None else DEFAULT_TIER_CHANGES)
    return reports.customer_tiers_after_rule_change(t, rules, changed, as_of)


def update_business_rules(
    spark: SparkSession, base: str, changes=None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The rules table after a list of changes; updated_at moves only on a real change."""
    rules = read_export(spark, base, "business_rules")
    new_rules, rejected = update_rules(spark, rules, changes if changes is not None else DEFAULT_TIER_CHANGES, as_of)
    publish.publish(spark, "update_business_rules", {"business_rules": new_rules, "rejected": rejected})
    return new_rules


def order_discounts_report(spark: SparkSession, base: str) -> DataFrame:
    """Both discounts, their sum and the effective overall rate per non-cancelled order."""
    t, rules = _tables(spark, base)
    return reports.order_discounts(t, rules)


def order_line_detail(spark: SparkSession, base: str) -> DataFrame:
    """Every line with list price, bulk discount and price after bulk, each rounded on its own."""
    # Lines clustered on order_id: collapsing copies and the join to orders share one shuffle.
    t, rules = _tables(spark, base)
    return reports.order_line_detail(t, rules)


def flag_low_stock(spark: SparkSession, base: str) -> DataFrame:
    """Each product's low-stock flag (stock at or below its reorder level)."""
    t = load_tables(spark, base)
    return reports.flag_low_stock(t.products)


def low_stock_report(spark: SparkSession, base: str) -> DataFrame:
    """Products at or below their reorder level, with shortfall and severity."""
    t = load_tables(spark, base)
    return reports.low_stock_report(t.products)


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    """Units to restock for each low-stock product to reach the buffer target."""
    t, rules = _tables(spark, base)
    return reports.replenishment_plan(t.products, rules)


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored balance against the ledger sum for every catalogue product."""
    t = load_tables(spark, base)
    return reports.stock_reconciliation(t.products, t.ledger)


def stock_movement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Movements, units in, units out and net per product and reason."""
    t = load_tables(spark, base)
    return reports.stock_movement_summary(t.ledger)


# Mid-history audit point for the stock-at-a-moment report.
DEFAULT_STOCK_MOMENT = dt.datetime(2024, 6, 30, 23, 59, 59)


def stock_as_of(spark: SparkSession, base: str, moment: dt.datetime = DEFAULT_STOCK_MOMENT) -> DataFrame:
    """Each product's stock at a past moment, counting movements by their own time."""
    t = load_tables(spark, base)
    return reports.stock_as_of(t.products, read_export(spark, base, "stock_ledger"), moment)


def monthly_stock_balances(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Opening, closing and lowest stock per product and closed month, stored by month.

    The stored table answers later questions about past stock (see
    :func:`kassa.plans.month_close.stock_from_balances`).
    """
    balances = month_close.monthly_balances(read_export(spark, base, "stock_ledger"), as_of)
    target = os.path.join(publish.output_root(spark), "monthly_stock_balances", "balances")
    # Few files a month, however many tasks computed them.
    balances.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(target)
    return spark.read.schema(balances.schema).parquet(target).select(*month_close.BALANCE_COLUMNS)


def order_stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose stock movements disagree with their lines."""
    return reports.order_stock_reconciliation(
        _raw(spark, base, "shop_orders"), read_export(spark, base, "order_lines"), read_export(spark, base, "stock_ledger")
    )


# ------------------------------------------------------------------- sales


def category_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Orders, units and net revenue per month and product category."""
    t, rules = _tables(spark, base)
    return sales.category_sales_by_month(t, rules)


# The rules as they are, a higher first bulk rate, and a first band that starts earlier.
DEFAULT_SCENARIOS = [
    ("current", []),
    ("bulk_t1_rate=0.07", [("bulk_t1_rate", 0.07)]),
    ("bulk_t1_min_units=2", [("bulk_t1_min_units", 2)]),
]


def discount_scenarios(spark: SparkSession, base: str, scenarios=None) -> DataFrame:
    """What past orders would have been charged under other discount rules, month by month."""
    t, rules = _tables(spark, base)
    return sales.discount_scenarios(t, rules, DEFAULT_SCENARIOS if scenarios is None else scenarios)


def bought_together(spark: SparkSession, base: str, partners: int = 5) -> DataFrame:
    """The products most often bought in one order with each product."""
    return sales.bought_together(load_tables(spark, base), partners)


# ----------------------------------------------------------------- quality


def _raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    return normalise_codes(name, read_export(spark, base, name))


def check_customer_product_rows(spark: SparkSession, base: str) -> DataFrame:
    """Customer and product rows breaking a column rule."""
    return quality.check_customer_product_rows(_raw(spark, base, "shop_customers"), _raw(spark, base, "shop_products"))


def check_order_rows(spark: SparkSession, base: str) -> DataFrame:
    """Order headers and lines breaking a rule on status, amounts, quantities, rates or returns."""
    t, rules = _tables(spark, base)
    priced = pricing.price_orders(t.orders, t.lines, rules)
    return quality.check_order_rows(priced, _raw(spark, base, "order_lines"))


def check_ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ledger and rule rows breaking a declared rule."""
    return quality.check_ledger_rows(_raw(spark, base, "stock_ledger"), _raw(spark, base, "business_rules"))


def _raw_all(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    names = ["shop_customers", "shop_products", "shop_orders", "order_lines", "stock_ledger", "business_rules"]
    return {n: read_export(spark, base, n) for n in names}


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Duplicated keys, emails equal up to case and accents, repeated (order, product) pairs."""
    t = load_tables(spark, base, lines_cluster=None)
    return quality.check_unique(_raw_all(spark, base), t.customers, t.lines)


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows referring to a customer, order or product that does not exist."""
    raw = _raw_all(spark, base)
    return quality.check_foreign_keys(
        raw["shop_customers"], raw["shop_products"], raw["shop_orders"], raw["order_lines"], raw["stock_ledger"]
    )


def check_future_orders(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Orders placed after the given moment."""
    return quality.check_future_orders(read_export(spark, base, "shop_orders"), as_of)


def nightly_quality_audit(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """All quality findings counted per table and rule, with the smallest key as a sample."""
    future = check_future_orders(spark, base, as_of).select(
        F.lit("shop_orders").alias("table_name"),
        F.col("order_id").cast("string").alias("row_key"),
        F.lit("FUTURE_ORDER").alias("rule"),
    )
    checks = {
        "check_customer_product_rows": check_customer_product_rows(spark, base),
        "check_order_rows": check_order_rows(spark, base),
        "check_ledger_rows": check_ledger_rows(spark, base),
        "check_unique": check_unique(spark, base),
        "check_foreign_keys": check_foreign_keys(spark, base),
        "check_future_orders": future,
    }
    summary = quality.quality_summary(list(checks.values()))
    publish.publish(spark, "nightly_quality_audit", {**checks, "summary": summary})
    return summary


def publish_clean_shop(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load what satisfies all constraints; list every other row with the stage and the rules it fails."""
    judged = cleaning.judge_shop(load_tables(spark, base), as_of)
    clean = {name: cleaning.published(rows) for name, rows in judged.items()}
    apart = {f"quarantine_{name}": rows.filter("stage IS NOT NULL") for name, rows in judged.items()}
    publish.publish(spark, "publish_clean_shop", clean | apart)
    return cleaning.quarantine_report(judged)


# ------------------------------------------------------------------- stock


def _stock_outcome(res, with_low_stock: bool = True) -> DataFrame:
    cols = ["seq", "product_id", "error_code", "balance_after"]
    return res.outcome.select(*(cols + (["is_low_stock"] if with_low_stock else [])))


def _publish_stock(spark: SparkSession, base: str, job: str, t, res) -> None:
    raw_ledger = read_export(spark, base, "stock_ledger")
    publish.publish(spark, job, {"products": res.products, "rejected": res.rejected}, res.movements, raw_ledger)


def record_stock_changes_batch(spark: SparkSession, base: str) -> DataFrame:
    """Verdict, balance and low-stock flag of each signed stock change, in seq order."""
    t = load_tables(spark, base)
    res = stock_ops.record_stock_changes(t.products, read_feed(spark, base, "stock_requests"), t.orders)
    _publish_stock(spark, base, "record_stock_changes", t, res)
    return _stock_outcome(res)


def replenish_stock_batch(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and balance of each delivery (REPLENISHMENT request)."""
    t = load_tables(spark, base)
    res = stock_ops.replenish_stock(t.products, read_feed(spark, base, "stock_requests"))
    _publish_stock(spark, base, "replenish_stock", t, res)
    return _stock_outcome(res, with_low_stock=False)


def adjust_stock_batch(spark: SparkSession, base: str) -> DataFrame:
    """Verdict and balance of each manual correction (ADJUSTMENT request)."""
    t = load_tables(spark, base)
    res = stock_ops.adjust_stock(t.products, read_feed(spark, base, "stock_requests"))
    _publish_stock(spark, base, "adjust_stock", t, res)
    return _stock_outcome(res, with_low_stock=False)


def replenish_all_low_stock(
    spark: SparkSession, base: str, note: str = "restock to buffer", as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One restock outcome per product of the replenishment plan."""
    t, rules = _tables(spark, base)
    outcome, movements, products = stock_ops.replenish_all(t.products, rules, note, as_of)
    raw_ledger = read_export(spark, base, "stock_ledger")
    publish.publish(spark, "replenish_all", {"products": products, "outcome": outcome}, movements, raw_ledger, ["product_id"])
    return outcome


def load_opening_stock(spark: SparkSession, base: str) -> DataFrame:
    """An opening ledger: one INITIAL movement per product holding stock."""
    t = load_tables(spark, base)
    opening = stock_ops.load_opening_stock(t.products)
    publish.publish(spark, "load_opening_stock", {"stock_ledger": opening})
    return opening


def ledger_running_balance(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger row's rebuilt running balance against the stored one."""
    t = load_tables(spark, base)
    return stock_ops.ledger_running_balance(t.ledger)


def stockout_periods(spark: SparkSession, base: str) -> DataFrame:
    """When each product was out of stock, how deep, and how much was asked for meanwhile."""
    t = load_tables(spark, base)
    requests = read_feed(spark, base, "order_requests")
    asked = parse_order_items(spread(requests)).join(requests.select("seq", "received_at"), "seq")
    return stockouts.stockout_periods(t.ledger, asked)


# ------------------------------------------------------------------ intake


def parse_order_baskets(spark: SparkSession, base: str) -> DataFrame:
    """Merged items per order request and product from the JSON baskets."""
    return parse_order_items(spread(read_feed(spark, base, "order_requests")))


def validate_order_requests(spark: SparkSession, base: str) -> DataFrame:
    """The first validation failure of each order request, before stock is looked at."""
    t = load_tables(spark, base)
    verdicts, _items = intake.validate_order_requests(spread(read_feed(spark, base, "order_requests")), t.customers, t.products)
    return verdicts


def _valid_items(spark: SparkSession, base: str, t):
    from kassa.session import checkpoint_dir

    checkpoint_dir(spark)
    requests = spread(read_feed(spark, base, "order_requests"))
    items = parse_order_items(requests).checkpoint(eager=True)
    verdicts, items = intake.validate_order_requests(requests, t.customers, t.products, items)
    return items.join(verdicts.filter(F.col("error_code").isNull()).select("seq"), "seq", "left_semi")


def allocate_stock(spark: SparkSession, base: str) -> DataFrame:
    """Which valid order requests the stock serves (serial order, all or nothing per order)."""
    t = load_tables(spark, base)
    return intake.allocate_stock(_valid_items(spark, base, t), t.products).verdicts


def place_orders(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF):
    t, rules = _tables(spark, base)
    return intake.place_orders(
        read_feed(spark, base, "order_requests"), t.customers, t.products, t.orders, t.lines, t.ledger, rules, as_of
    )


def place_orders_batch(spark: SparkSession, base: str) -> DataFrame:
    """One outcome per order request: new order id and amounts, or the error code."""
    placed = place_orders(spark, base)
    raw_ledger = read_export(spark, base, "stock_ledger")
    ledger_rows = placed.movements.drop("log_id")
    publish.publish(
        spark,
        "place_orders",
        {"orders": placed.orders, "order_lines": placed.lines, "products": placed.products, "rejected": placed.rejected},
        ledger_rows,
        raw_ledger,
        ["seq", "product_id"],
    )
    return placed.outcome


def restock_and_retry_orders(
    spark: SparkSession, base: str, note: str = "restock to buffer", as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Place the order requests, restock what ran low, retry the refused; one outcome per valid request."""
    t, rules = _tables(spark, base)
    done = restock.restock_and_retry(read_feed(spark, base, "order_requests"), t, rules, note, as_of)
    raw_ledger = read_export(spark, base, "stock_ledger")
    refused = done.outcome.filter(F.col("outcome").isin("INSUFFICIENT_STOCK", "AMOUNT_OVERFLOW"))
    tables = {"orders": done.orders, "order_lines": done.lines, "products": done.products, "refused": refused}
    publish.publish(spark, "restock_and_retry_orders", tables, done.movements, raw_ledger, ["turn", "seq", "product_id"])
    return done.outcome


def assign_new_ids(spark: SparkSession, base: str) -> DataFrame:
    """The dense new ids of accepted orders, their lines and ledger rows."""
    return place_orders(spark, base).ids


# --------------------------------------------------------------- lifecycle


def _publish_lifecycle(spark: SparkSession, base: str, job: str, res, order=None) -> None:
    tables = {k: v for k, v in res.tables.items() if k not in ("movements", "verdicts")}
    tables["rejected"] = res.rejected
    movements = res.tables.get("movements")
    raw_ledger = read_export(spark, base, "stock_ledger") if movements is not None else None
    cols = ["product_id", "order_id", "change_amount", "reason", "note", "changed_at", "seq"]
    extra = ["order_detail_id"] if movements is not None and "order_detail_id" in movements.columns else []
    moved = movements.select(*cols, *extra, "balance_after") if movements is not None else None
    publish.publish(spark, job, tables, moved, raw_ledger, order or ["seq"])


def apply_status_changes_batch(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of each requested status move, applied per order in seq order."""
    t = load_tables(spark, base)
    res = lifecycle.apply_status_changes(t.orders, read_feed(spark, base, "status_changes"))
    _publish_lifecycle(spark, base, "apply_status_changes", res)
    return res.outcome.select("seq", "order_id", "from_status", "to_status", "new_status", "error_code")


def cancel_orders_batch(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Verdict of each cancellation, with the units returned to stock."""
    t = load_tables(spark, base)
    res = lifecycle.cancel_orders(t.orders, t.lines, t.products, read_feed(spark, base, "cancel_requests"), as_of)
    _publish_lifecycle(spark, base, "cancel_orders", res, ["seq", "order_detail_id"])
    return res.outcome


def return_order_lines_batch(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Verdict of each return, the line's new returned total and whether it closed the order."""
    t = load_tables(spark, base)
    res = lifecycle.return_order_lines(t.orders, t.lines, t.products, read_feed(spark, base, "return_requests"), as_of)
    _publish_lifecycle(spark, base, "return_order_lines", res)
    return res.outcome


def close_returned_orders(spark: SparkSession, base: str) -> DataFrame:
    """Delivered orders whose lines have no units outstanding, to be marked returned."""
    t = load_tables(spark, base)
    closed = lifecycle.close_returned_orders(t.orders, t.lines)
    orders = t.orders.join(closed.select("order_id", F.col("new_status").alias("_new")), "order_id", "left")
    orders = orders.withColumn("status", F.coalesce("_new", "status")).drop("_new")
    publish.publish(spark, "close_returned_orders", {"orders": orders})
    return closed


def apply_line_changes_batch(spark: SparkSession, base: str) -> DataFrame:
    """Re-priced headers of the orders touched by direct line edits."""
    t, rules = _tables(spark, base)
    res = lifecycle.apply_line_changes(t.orders, t.lines, read_feed(spark, base, "line_changes"), rules)
    _publish_lifecycle(spark, base, "apply_line_changes", res)
    return res.outcome


def restate_revenue_after_edits(spark: SparkSession, base: str) -> DataFrame:
    """Net revenue per month before and after direct line edits, order rates kept."""
    t, rules = _tables(spark, base)
    edits = lifecycle.apply_line_changes(t.orders, t.lines, read_feed(spark, base, "line_changes"), rules)
    edited = daily.after_edits(t, edits, rules)
    headers = pricing.price_orders(edited.orders, edited.lines, rules).select(*pricing.ORDER_HISTORY_COLUMNS)
    publish.publish(spark, "restate_revenue_after_edits", {"orders": headers})
    return reports.restated_revenue(t, edited, edits.outcome, rules)


def refresh_customer_tiers(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers whose spend or tier moves with a day's new, edited and expired orders."""
    t, rules = _tables(spark, base)
    next_day = as_of + dt.timedelta(days=1)
    since = reports.tier_window_start(next_day, rules)
    edits = lifecycle.apply_line_changes(t.orders, t.lines, read_feed(spark, base, "line_changes"), rules)
    placed = place_orders(spark, base, as_of)
    new = reports.order_nets(t.with_(orders=written(placed.orders), lines=written(placed.lines)), rules, since)
    changed = tier_refresh.edited_orders(t, edits, rules, since).unionByName(new)
    state, moved = tier_refresh.refresh(tier_refresh.first_state(t, rules, as_of), changed, rules, next_day)
    publish.publish(spark, "refresh_customer_tiers", {"tiers": state.customers, "window_orders": state.orders})
    return moved


# ------------------------------------------------------------ master data


def customer_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """What became of each addition or edit of a customer, applied in seq order."""
    t = load_tables(spark, base)
    res = upserts.upsert_customers(t.customers, read_feed(spark, base, "customer_changes"))
    publish.publish(spark, "customer_change_feed", {"customers": res.table, "rejected": res.rejected})
    return res.outcome.select("seq", "customer_id", "outcome", "error_code", "created_at", "updated_at")


def product_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """What became of each addition or edit of a product; stock never moves."""
    t = load_tables(spark, base)
    res = upserts.upsert_products(t.products, read_feed(spark, base, "product_changes"))
    publish.publish(spark, "product_change_feed", {"products": res.table, "rejected": res.rejected})
    return res.outcome.select(
        "seq", "product_id", "outcome", "error_code", "stock_quantity", "is_low_stock", "created_at", "updated_at"
    )


def merge_duplicate_customers(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts that share an email, the customer each becomes part of, and that customer's tier."""
    t, rules = _tables(spark, base)
    accounts = written(merging.duplicate_accounts(t.customers))
    merged = merging.merge_accounts(t, accounts)
    publish.publish(spark, "merge_duplicate_customers", {"customers": merged.customers, "orders": merged.orders})
    return reports.merged_customers(t, rules, accounts, as_of)


# ----------------------------------------------------------------- lookups


def find_orders_by_status(spark: SparkSession, base: str, status: str = "shipped") -> DataFrame:
    """Orders in one status (trimmed, case-insensitive)."""
    return lookups.find_orders_by_status(read_export(spark, base, "shop_orders"), status)


# The reseller account is the busiest customer: a useful default for the lookup.
def customer_recent_orders(
    spark: SparkSession, base: str, customer_id: int = 1, months: int = 3, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One customer's orders over the recent months."""
    return lookups.customer_recent_orders(read_export(spark, base, "shop_orders"), customer_id, months, as_of)


def orders_in_date_range(
    spark: SparkSession,
    base: str,
    start: dt.datetime = dt.datetime(2024, 12, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Orders placed within a wall-clock time range."""
    return lookups.orders_in_date_range(read_export(spark, base, "shop_orders"), start, end)


def products_in_category(spark: SparkSession, base: str, category: str = "electronics") -> DataFrame:
    """Catalogue rows of one category, ignoring case and accents."""
    t = load_tables(spark, base)
    return lookups.products_in_category(t.products, category)


def stock_history(
    spark: SparkSession,
    base: str,
    product_ids=(1, 2, 3),
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """Ledger rows of chosen products over a time range, by product and log id."""
    return lookups.stock_history(read_export(spark, base, "stock_ledger"), list(product_ids), start, end)


# ------------------------------------------------------ sinks and summaries


def output_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its tables: ``spark.kassa.output.dir`` or a new folder
    below the checkpoint folder."""
    import uuid

    configured = spark.conf.get("spark.kassa.output.dir", None)
    base = configured if configured else scratch_path(spark, "kassa-output")
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def append_ledger_batch(spark: SparkSession, base: str, batch_id: str = "stock-requests", sink: str | None = None) -> DataFrame:
    """Post the accepted stock requests to the ledger sink as one replay-safe batch."""
    t = load_tables(spark, base)
    res = stock_ops.record_stock_changes(t.products, read_feed(spark, base, "stock_requests"), t.orders)
    path = sink or f"{publish.output_root(spark)}/append_ledger/ledger"
    exported = read_export(spark, base, "stock_ledger")
    ledger_sink.create_ledger(spark, path)
    last = ledger_sink.last_log_id(exported, path, batch_id)
    ledger_sink.append_ledger(dense_rank_ids(res.movements, ["seq"], "log_id", last), path, batch_id)
    return ledger_sink.read_ledger(exported, path).select(
        "log_id", "product_id", "order_id", "change_amount", "balance_after", "reason", "batch_id"
    )


def _ledger_snapshot(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(f"{base}/{table}.parquet")


def ledger_changed_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Ranges of ledger ids in which the snapshot of a day later edits or lacks old rows."""
    return changed_blocks(_ledger_snapshot(spark, base, "stock_ledger"), _ledger_snapshot(spark, base, "stock_ledger_after"))


def ledger_snapshot_after(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows edited or removed in the snapshot of a day later, with the units that each version books."""
    before, after = (
        _ledger_snapshot(spark, base, table).dropDuplicates(["log_id"]) for table in ("stock_ledger", "stock_ledger_after")
    )
    was = before.select("log_id", "product_id", F.col("change_amount").alias("units_before"))
    now = after.select("log_id", F.col("change_amount").alias("units_after"))
    found = quality.ledger_append_only_check(before, after)
    return found.join(was, "log_id").join(now, "log_id", "left")


def stockout_demand_report(spark: SparkSession, base: str) -> DataFrame:
    """Demand the stock could not serve, per product that blocked orders."""
    t, rules = _tables(spark, base)
    items = _valid_items(spark, base, t)
    alloc = intake.allocate_stock(items, t.products)
    return reports.stockout_demand(alloc.verdicts, items, t.products, rules)


def request_rejection_summary(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accepted and rejected requests per feed and error code, with their share."""
    t, rules = _tables(spark, base)
    feed = lambda name: read_feed(spark, base, name)
    outcomes = {
        "order_requests": intake.place_orders(
            feed("order_requests"), t.customers, t.products, t.orders, t.lines, t.ledger, rules, as_of
        ).outcome,
        "status_changes": lifecycle.apply_status_changes(t.orders, feed("status_changes")).outcome,
        "stock_requests": stock_ops.record_stock_changes(t.products, feed("stock_requests"), t.orders).outcome,
        "return_requests": lifecycle.return_order_lines(t.orders, t.lines, t.products, feed("return_requests"), as_of).outcome,
        "cancel_requests": lifecycle.cancel_orders(t.orders, t.lines, t.products, feed("cancel_requests"), as_of).outcome,
        "line_changes": lifecycle.apply_line_changes(t.orders, t.lines, feed("line_changes"), rules).tables["verdicts"],
    }
    return reports.rejection_summary(outcomes)


def delete_rows_guarded(spark: SparkSession, base: str, table: str = "shop_customers", keys=None) -> DataFrame:
    """By default: purge the inactive customers, refusing those who still have orders."""
    t = load_tables(spark, base)
    if keys is None:
        keys = t.customers.filter(~F.col("is_active")).select("customer_id")
    elif not isinstance(keys, DataFrame):
        keys = spark.createDataFrame([(int(k),) for k in keys], "row_key bigint")
    result = deletes.delete_rows(t, table, keys)
    publish.publish(spark, f"delete_rows_{table}", result.tables)
    return result.outcome


def register_sql_catalog(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Register the catalogue, then answer a typical analyst question in SQL."""
    t, rules = _tables(spark, base)
    catalog.register_sql(spark, t, rules, as_of)
    return spark.sql(
        """
        SELECT customer_tier,
               count(*)                 AS customers,
               sum(net_spend_in_window) AS net_spend,
               max(get_rule('tier_gold_min'))   AS gold_min,
               max(get_rule('tier_silver_min')) AS silver_min
        FROM v_customer_tiers
        GROUP BY customer_tier
        """
    )


def order_subtotal_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Headers priced at export time against the lines after the day's direct line edits."""
    t, rules = _tables(spark, base)
    headers = pricing.price_orders(t.orders, t.lines, rules)
    edited = lifecycle.apply_line_changes(t.orders, t.lines, read_feed(spark, base, "line_changes"), rules)
    return reports.order_subtotal_reconciliation(headers, edited.tables["lines"])


# ---------------------------------------------------------------- streams


def stock_ledger_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stock changes applied from a stream: one verdict per request with balance and flag."""
    t = load_tables(spark, base)
    paths = stream_jobs.run_stock_stream(spark, base, t, out_dir or output_dir(spark, "stock-stream"))
    return spark.read.parquet(paths["verdicts"]).select(
        "seq", "product_id", "verdict", "error_code", "balance_after", "is_low_stock"
    )


def low_stock_alerts_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Alerts raised when a streamed stock change takes a product to its reorder level or below."""
    t = load_tables(spark, base)
    paths = stream_jobs.run_stock_stream(spark, base, t, out_dir or output_dir(spark, "stock-stream"))
    return stream_jobs.read_alerts(spark, paths["alerts"]).select(
        "seq",
        "product_id",
        F.col("balance_after").alias("stock"),
        "reorder_level",
        F.when(F.col("balance_after") == 0, F.lit("OUT_OF_STOCK")).otherwise(F.lit("LOW")).alias("severity"),
    )


def order_status_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Status moves applied from a stream: accepted, rejected or late, per request."""
    t = load_tables(spark, base)
    target = out_dir or output_dir(spark, "status-stream")
    paths = stream_jobs.run_status_stream(spark, base, t.orders, target)
    # The orders table with every accepted streamed move applied.
    orders = stream_jobs.orders_with_streamed_status(spark, t.orders, paths["status_changes"])
    orders.write.mode("overwrite").parquet(f"{target.rstrip('/')}/orders")
    return spark.read.parquet(paths["verdicts"]).select("seq", "order_id", "verdict", "error_code", "new_status")


def order_intake_stream(
    spark: SparkSession, base: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Orders placed from a stream of JSON requests, micro-batch after micro-batch."""
    t, rules = _tables(spark, base)
    paths = stream_jobs.run_intake_stream(spark, base, t, rules, as_of, out_dir or output_dir(spark, "intake-stream"))
    return spark.read.parquet(paths["outcome"]).select(
        "seq", "error_code", "order_id", "line_count", "units", "total_amount"
    )


# ------------------------------------------------------------- daily run


FEED_NAMES = ["order_requests", "status_changes", "stock_requests", "return_requests", "cancel_requests", "line_changes"]


def daily_order_lifecycle(
    spark: SparkSession, base: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """All feeds applied in order against the exports; lists the tables and reports published."""
    t, rules = _tables(spark, base)
    feeds = {name: read_feed(spark, base, name) for name in FEED_NAMES}
    return daily.run_day(spark, t, feeds, rules, as_of, out_dir or output_dir(spark, "daily"))
