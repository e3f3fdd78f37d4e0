"""The daily run: apply a day's feeds in a fixed order and publish the reports.

Order of the steps, each against the state the previous one left:

1. direct line edits (re-pricing the touched orders),
2. new orders from the JSON requests (stock allocated exactly),
3. status moves,
4. cancellations (unreturned units back to stock),
5. returns (restock, close fully returned orders),
6. signed stock changes.

After each step its tables are written to the output folder and read back,
which cuts the lineage (the plan of step 6 does not replay steps 1-5) and
leaves a restartable trail.  The new ledger rows of each step are numbered
above the ledger so far.  Finally the reports are computed on the final
state and written; the result lists what was published.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.rules import RuleSet
from kassa.operators import intake, lifecycle
from kassa.operators import stock as stock_ops
from kassa.operators.pricing import with_stored_rates
from kassa.plans import reports
from kassa.sources.schemas import LEDGER
from kassa.sources.tables import ShopTables

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def store_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table to its own folder below ``folder``, all at the same time; returns the paths.

    One after another, the last tasks of each table would leave most cores idle.
    """
    paths = {name: os.path.join(folder, name) for name in tables}
    with ThreadPoolExecutor(len(tables)) as pool:
        # Wrapped once per table: each thread needs its own copy of the caller's job properties.
        writes = [
            pool.submit(inheritable_thread_target(df.sparkSession)(df.write.mode("overwrite").parquet), paths[name])
            for name, df in tables.items()
        ]
    for write in writes:
        write.result()
    return paths


def _checkpoint_tables(spark: SparkSession, t: ShopTables, path: str) -> ShopTables:
    frames = {
        "customers": t.customers,
        "products": t.products,
        "orders": t.orders,
        "lines": t.lines,
        "ledger": t.ledger,
    }
    return t.with_(**{name: spark.read.parquet(target) for name, target in store_tables(frames, path).items()})


def _add_ledger(ledger: DataFrame, movements: DataFrame, order: list[str]) -> DataFrame:
    numbered = stock_ops.number_movements(movements, ledger, order)
    return ledger.unionByName(numbered.select(*LEDGER_COLUMNS))


def after_edits(t: ShopTables, edits: lifecycle.LifecycleResult, rules: RuleSet) -> ShopTables:
    """The shop with the edited lines; orders and lines keep the rates they had or were given."""
    lines = edits.tables["lines"].withColumn("stored_rate", F.col("discount_rate"))
    return t.with_(orders=with_stored_rates(t.orders, t.lines, rules), lines=lines)


def _products(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def run_day(
    spark: SparkSession,
    t: ShopTables,
    feeds: dict[str, DataFrame],
    rules: RuleSet,
    as_of: dt.datetime,
    out_dir: str,
) -> DataFrame:
    """Run the day's feeds; returns ``(step, table, rows)`` for every table written."""
    pcols = t.products.columns
    published: list[tuple[str, str, str]] = []

    def save(step: str, state: ShopTables) -> ShopTables:
        path = os.path.join(out_dir, step)
        saved = _checkpoint_tables(spark, state, path)
        for name in ("products", "orders", "lines", "ledger"):
            published.append((step, name, os.path.join(path, name)))
        return saved

    # 1. line edits
    edits = lifecycle.apply_line_changes(t.orders, t.lines, feeds["line_changes"], rules)
    t = save("1_line_edits", after_edits(t, edits, rules))

    # 2. new orders
    placed = intake.place_orders(feeds["order_requests"], t.customers, t.products, t.orders, t.lines, t.ledger, rules, as_of)
    t = save(
        "2_new_orders",
        t.with_(
            orders=t.orders.unionByName(placed.orders.select(*t.orders.columns)),
            lines=t.lines.unionByName(placed.lines.select(*t.lines.columns)),
            ledger=t.ledger.unionByName(placed.movements.select(*LEDGER_COLUMNS)),
            products=_products(placed.products, pcols),
        ),
    )

    # 3. status moves
    moves = lifecycle.apply_status_changes(t.orders, feeds["status_changes"])
    t = save("3_status_moves", t.with_(orders=moves.tables["orders"]))

    # 4. cancellations
    cancels = lifecycle.cancel_orders(t.orders, t.lines, t.products, feeds["cancel_requests"], as_of)
    t = save(
        "4_cancellations",
        t.with_(
            orders=cancels.tables["orders"],
            ledger=_add_ledger(t.ledger, cancels.tables["movements"], ["seq", "order_detail_id"]),
            products=_products(cancels.tables["products"], pcols),
        ),
    )

    # 5. returns
    returns = lifecycle.return_order_lines(t.orders, t.lines, t.products, feeds["return_requests"], as_of)
    t = save(
        "5_returns",
        t.with_(
            orders=returns.tables["orders"],
            lines=returns.tables["lines"],
            ledger=_add_ledger(t.ledger, returns.tables["movements"], ["seq"]),
            products=_products(returns.tables["products"], pcols),
        ),
    )

    # 6. stock changes
    changes = stock_ops.record_stock_changes(t.products, feeds["stock_requests"], t.orders)
    t = save(
        "6_stock_changes",
        t.with_(
            ledger=_add_ledger(t.ledger, changes.movements, ["seq"]),
            products=_products(changes.products, pcols),
        ),
    )

    report_frames = {
        "order_summary": reports.order_summary(t, rules),
        "customer_tiers": reports.customer_tiers(t, rules, as_of),
        "order_discounts": reports.order_discounts(t, rules),
        "low_stock": reports.low_stock_report(t.products),
        "replenishment_plan": reports.replenishment_plan(t.products, rules),
        "stock_reconciliation": reports.stock_reconciliation(t.products, t.ledger),
    }
    for name, path in store_tables(report_frames, os.path.join(out_dir, "reports")).items():
        published.append(("reports", name, path))

    rows = None
    for step, name, path in published:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(step).alias("step"), F.lit(name).alias("table_name"), F.col("rows").cast("bigint")
        )
        rows = part if rows is None else rows.unionByName(part)
    return rows
