"""Loading only what satisfies the shop's constraints, and keeping the rest apart with the reasons.

Rows are judged in three stages and fail at the first that they do not pass:
their own values; uniqueness among the rows that passed; and references, which
must lead to a row that is published itself.  Customers and products refer to
nothing, orders refer to customers, lines and ledger rows to orders and products,
so one pass in that order carries a quarantine along the references.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.text import fold_case_accents
from kassa.functions.time import wall_clock
from kassa.operators import quality
from kassa.session import written
from kassa.sources.tables import ShopTables

KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "order_lines": "order_detail_id",
    "stock_ledger": "log_id",
}


def _own_values(rows: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return rows.withColumn("_own", quality.broken_rules(rules))


def _repeated(rows: DataFrame, key: str, values: list[Column], rule: str) -> DataFrame:
    """Mark rows whose ``values`` a row with a smaller key has, among those whose own values pass."""
    named = rows.select("*", *[value.alias(f"_v{i}") for i, value in enumerate(values)])
    names = [f"_v{i}" for i in range(len(values))]
    first = named.filter(F.size("_own") == 0).groupBy(*names).agg(F.min(key).alias("_first"))
    later = (F.size("_own") == 0) & (F.col(key) > F.col("_first"))
    marked = named.join(first, names, "left").withColumn("_unique", quality.broken_rules([(rule, later)]))
    return marked.drop(*names, "_first")


def _settled(rows: DataFrame, references: list[tuple[str, str, DataFrame, str]] = ()) -> DataFrame:
    """Each row with its ``stage`` and ``rules``, both NULL where it can be published; written once.

    ``references``: rule, referring column, the published table and its key.
    """
    missing = []
    for rule, column, published, key in references:
        known = published.select(F.col(key).alias(column), F.lit(True).alias(f"_has_{rule}"))
        rows = rows.join(known, column, "left")
        missing.append((rule, F.col(column).isNotNull() & F.col(f"_has_{rule}").isNull()))
    none = F.array().cast("array<string>")
    stages = [F.col("_own"), F.col("_unique") if "_unique" in rows.columns else none, quality.broken_rules(missing) if missing else none]
    failed = F.array(*stages)
    stage = F.array_position(F.transform(failed, lambda rules: F.size(rules) > 0), True).cast("int")
    judged = rows.withColumn("_failed", failed).withColumn("stage", F.when(stage > 0, stage))
    judged = judged.withColumn("rules", F.when(stage > 0, F.array_sort(F.get("_failed", F.col("stage") - 1))))
    return written(judged.drop("_own", "_unique", "_failed", *[f"_has_{rule}" for rule, *_ in references]))


def published(judged: DataFrame) -> DataFrame:
    return judged.filter("stage IS NULL").drop("stage", "rules")


def judge_shop(t: ShopTables, as_of: dt.datetime) -> dict[str, DataFrame]:
    """All rows of the five exports by table name, each with the ``stage`` at which it fails and the ``rules`` it breaks there."""
    customers = _own_values(t.customers, quality.customer_rules())
    customers = _settled(_repeated(customers, "customer_id", [fold_case_accents("email")], "uq_customers_email"))
    products = _settled(_own_values(t.products, quality.product_rules()))
    future = ("FUTURE_ORDER", F.col("placed_at") > wall_clock(as_of))
    orders = _settled(
        _own_values(t.orders, [*quality.order_rules(), future]),
        [("fk_orders_customer", "customer_id", published(customers), "customer_id")],
    )
    lines = _own_values(t.lines, quality.line_rules())
    pair = [F.col("order_id"), F.col("product_id")]
    to_order, to_product = (published(orders), "order_id"), (published(products), "product_id")
    lines = _settled(
        _repeated(lines, "order_detail_id", pair, "uq_order_details_order_product"),
        [("fk_od_order", "order_id", *to_order), ("fk_od_product", "product_id", *to_product)],
    )
    ledger = _settled(
        _own_values(t.ledger, quality.ledger_rules()),
        [("fk_logs_product", "product_id", *to_product), ("fk_logs_order", "order_id", *to_order)],
    )
    judged = (customers, products, orders, lines, ledger)
    tables = (t.customers, t.products, t.orders, t.lines, t.ledger)
    return {name: rows.select(*own.columns, "stage", "rules") for name, rows, own in zip(KEYS, judged, tables, strict=True)}


def quarantine_report(judged: dict[str, DataFrame]) -> DataFrame:
    """One row per row that was kept apart: its table, key, stage and rules."""
    parts = [
        rows.filter("stage IS NOT NULL").select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_key"), "stage", "rules")
        for name, rows in judged.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
