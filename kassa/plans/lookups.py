"""Selective lookups: orders by status, customer or time, products by category,
and the stock audit trail.

These are the access paths an index would serve in a database.  Here they
are filters on stored columns, so Catalyst pushes literal bounds into the
Parquet scan (row-group skipping on ``placed_at``, ``changed_at``,
``customer_id``) and prunes every unused column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.rules import months_before
from kassa.functions.text import fold_case_accents, norm_status
from kassa.functions.time import instant, wall_clock

ORDER_COLUMNS = ["order_id", "customer_id", "placed_at", "status", "created_at", "updated_at"]


def find_orders_by_status(raw_orders: DataFrame, status: str) -> DataFrame:
    """Orders in ``status``; both sides trimmed and lower-cased, columns unchanged."""
    wanted = status.strip(" ").lower()
    return raw_orders.filter(norm_status("status") == F.lit(wanted)).select(*ORDER_COLUMNS)


def customer_recent_orders(raw_orders: DataFrame, customer_id: int, months: int, as_of: dt.datetime) -> DataFrame:
    """One customer's orders placed from ``as_of`` minus ``months`` up to ``as_of``."""
    start = months_before(as_of, months)
    return raw_orders.filter(
        (F.col("customer_id") == F.lit(customer_id))
        & (F.col("placed_at") >= wall_clock(start))
        & (F.col("placed_at") <= wall_clock(as_of))
    ).select(*ORDER_COLUMNS)


def orders_in_date_range(raw_orders: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Orders with ``start <= placed_at < end`` as wall-clock time."""
    return raw_orders.filter(
        (F.col("placed_at") >= wall_clock(start))
        & (F.col("placed_at") < wall_clock(end))
    ).select(*ORDER_COLUMNS)


def products_in_category(products: DataFrame, category: str) -> DataFrame:
    """Catalogue rows whose category equals ``category`` ignoring case and accents."""
    return products.filter(fold_case_accents("category") == fold_case_accents(F.lit(category))).select(
        "product_id", "name", "category", "price", "stock_quantity", "reorder_level"
    )


def stock_history(ledger: DataFrame, product_ids: list[int], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Ledger rows of the chosen products with ``start <= changed_at < end``, by product then log id.

    ``ledger`` may hold rows delivered twice: copies are identical, so the
    filter runs first (the product set and the time bounds are literals,
    pushed into the scan) and only the few rows left are collapsed.  An
    empty product set gives no rows.
    """
    if not product_ids:
        return ledger.limit(0).select(*LEDGER_COLUMNS)
    return (
        ledger.filter(
            F.col("product_id").isin(list(product_ids))
            & (F.col("changed_at") >= instant(start))
            & (F.col("changed_at") < instant(end))
        )
        .select(*LEDGER_COLUMNS)
        .dropDuplicates(["log_id"])
        .orderBy("product_id", "log_id")
    )


LEDGER_COLUMNS = ["log_id", "product_id", "order_id", "change_amount", "balance_after", "reason", "note", "changed_at"]
