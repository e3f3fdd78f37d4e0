"""Stock write jobs: signed changes, deliveries, adjustments, restocking, ledger.

Every job takes a table of requests (each with a unique ``seq``) and gives
the same outcome as applying them one at a time in ``seq`` order.  Checks
that do not depend on the balance are plain column expressions evaluated
before the fold; only requests that could move stock enter the ordered fold
per product (:mod:`kassa.operators.product_folds`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from kassa.functions.rules import RuleSet
from kassa.functions.text import LEDGER_REASONS, norm_reason
from kassa.functions.time import instant
from kassa.operators.folds import INT32_MAX
from kassa.operators.ids import dense_rank_ids
from kassa.operators.product_folds import fold_products
from kassa.plans.reports import replenishment_plan
from kassa.session import written


@dataclass
class StockResult:
    """Outcome of a stock job.

    ``outcome``: one row per request.  ``movements``: accepted ledger rows
    (without ``log_id``; see :func:`number_movements`).  ``products``: the
    catalogue with new balances and low-stock flags.  ``rejected``: refused
    requests with their error code.
    """

    outcome: DataFrame
    movements: DataFrame
    products: DataFrame
    rejected: DataFrame


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that fails, or NULL."""
    expr = None
    for code, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(None).cast(StringType())) if expr is not None else F.lit(None).cast(StringType())


def with_known_orders(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """``requests`` with ``_known_order``: true where their order exists, else NULL.

    Many stock changes belong to no order.  A join on ``order_id`` alone would
    send all of them to one task; the second key spreads them over all tasks.
    """
    known = orders.select("order_id", F.col("order_id").alias("_spread"), F.lit(True).alias("_known_order"))
    keyed = requests.withColumn("_spread", F.coalesce("order_id", "seq"))
    return keyed.join(known, ["order_id", "_spread"], "left").drop("_spread")


FOLD_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("accepted", BooleanType()),
        StructField("error_code", StringType()),
        StructField("balance_after", LongType()),
        StructField("product_id", LongType()),
        StructField("reorder_level", IntegerType()),
    ]
)


def apply_stock_changes(
    products: DataFrame,
    requests: DataFrame,
    pre_checks: list[tuple[str, Column]],
    post_checks: list[tuple[str, Column]],
    reason: Column,
    order_id: Column,
    partitions: int | None = None,
) -> StockResult:
    """Shared core of the stock jobs.

    ``requests`` needs ``seq, product_id, change_amount, note, requested_at``.
    ``pre_checks`` run before the balance check (in order; the first failure
    wins), ``post_checks`` after it.  ``_known_product`` may be used in the
    checks.  The starting balance of a product is its ``stock_quantity``.
    Verdicts and movements are stored, since every result reads them.
    """
    stock = products.select(
        "product_id",
        F.col("stock_quantity").alias("start_balance"),
        "reorder_level",
        F.lit(True).alias("_known_product"),
    )
    req = (
        requests.join(stock, "product_id", "left")
        .withColumn("_reason", reason)
        .withColumn("_order_id", order_id)
        .withColumn("pre_error", first_failure(pre_checks))
        .withColumn("post_error", first_failure(post_checks))
    )
    early = req.filter(F.col("pre_error").isNotNull()).select(
        "seq",
        F.lit(False).alias("accepted"),
        F.col("pre_error").alias("error_code"),
        F.lit(None).cast(LongType()).alias("balance_after"),
        "product_id",
        "reorder_level",
    )
    todo = req.filter(F.col("pre_error").isNull()).select(
        "seq", "product_id", "reorder_level", "start_balance", "change_amount", "pre_error", "post_error"
    )
    folded = fold_products(todo, FOLD_SCHEMA, ("product_id", "reorder_level"), partitions)
    verdicts = early.unionByName(folded)
    outcome = verdicts.select(
        "seq",
        "product_id",
        "error_code",
        F.col("balance_after").cast(IntegerType()).alias("balance_after"),
        (F.col("balance_after") <= F.col("reorder_level")).alias("is_low_stock"),
    )
    accepted = verdicts.filter("accepted").select("seq", "balance_after")
    movements = written(
        accepted.join(req, "seq").select(
            "seq",
            "product_id",
            F.col("_order_id").cast(LongType()).alias("order_id"),
            "change_amount",
            F.col("balance_after").cast(IntegerType()).alias("balance_after"),
            F.col("_reason").alias("reason"),
            "note",
            F.col("requested_at").alias("changed_at"),
        )
    )
    new_products = refresh_balances(products, movements)
    rejected = verdicts.filter(~F.col("accepted")).select(
        "seq", "error_code", F.concat_ws(" ", F.lit("product"), F.col("product_id").cast("string")).alias("error_detail")
    )
    return StockResult(outcome, movements, new_products, rejected)


def refresh_balances(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Products with ``stock_quantity`` moved by the accepted movements and ``is_low_stock``.

    The movements are summed per product first (map-side combined), so a
    busy product adds one partial sum per task.
    """
    sums = movements.groupBy("product_id").agg(F.sum("change_amount").alias("_moved"))
    moved = products.join(sums, "product_id", "left")
    new_stock = (F.col("stock_quantity") + F.coalesce("_moved", F.lit(0))).cast(IntegerType())
    cols = [new_stock.alias(c) if c == "stock_quantity" else F.col(c) for c in products.columns]
    out = moved.select(*cols)
    return out.withColumn("is_low_stock", F.col("stock_quantity") <= F.col("reorder_level"))


def _note_too_long() -> Column:
    return F.char_length("note") > 255


def record_stock_changes(
    products: DataFrame, requests: DataFrame, orders: DataFrame, partitions: int | None = None
) -> StockResult:
    """Signed stock changes of any reason, refused when they would go below zero.

    First failure wins: ZERO_CHANGE, UNKNOWN_PRODUCT, NULL_CHANGE,
    NEGATIVE_STOCK, BAD_REASON, NOTE_TOO_LONG, UNKNOWN_ORDER.
    """
    req = with_known_orders(requests, orders.select("order_id").distinct())
    reason = norm_reason("reason")
    return apply_stock_changes(
        products,
        req,
        pre_checks=[
            ("ZERO_CHANGE", F.col("change_amount") == 0),
            ("UNKNOWN_PRODUCT", F.col("_known_product").isNull()),
            ("NULL_CHANGE", F.col("change_amount").isNull()),
        ],
        post_checks=[
            ("BAD_REASON", reason.isNull() | ~reason.isin(*LEDGER_REASONS)),
            ("NOTE_TOO_LONG", _note_too_long()),
            ("UNKNOWN_ORDER", F.col("order_id").isNotNull() & F.col("_known_order").isNull()),
        ],
        reason=reason,
        order_id=F.col("order_id"),
        partitions=partitions,
    )


def replenish_stock(products: DataFrame, requests: DataFrame) -> StockResult:
    """Deliveries (the REPLENISHMENT requests), posted with no order id.

    BAD_QUANTITY (NULL or not above 0), then UNKNOWN_PRODUCT, then NOTE_TOO_LONG.
    """
    req = requests.filter(norm_reason("reason") == "REPLENISHMENT")
    return apply_stock_changes(
        products,
        req,
        pre_checks=[
            ("BAD_QUANTITY", F.col("change_amount").isNull() | (F.col("change_amount") <= 0)),
            ("UNKNOWN_PRODUCT", F.col("_known_product").isNull()),
        ],
        post_checks=[("NOTE_TOO_LONG", _note_too_long())],
        reason=F.lit("REPLENISHMENT"),
        order_id=F.lit(None).cast(LongType()),
    )


def note_missing(note: Column) -> Column:
    """NULL or empty after removing spaces; a tab is not a space."""
    return note.isNull() | (F.length(F.regexp_replace(note, " ", "")) == 0)


def adjust_stock(products: DataFrame, requests: DataFrame) -> StockResult:
    """Manual corrections (the ADJUSTMENT requests), each needing a note, never below zero.

    NOTE_REQUIRED, ZERO_CHANGE, UNKNOWN_PRODUCT, NULL_CHANGE, NEGATIVE_STOCK, NOTE_TOO_LONG.
    """
    req = requests.filter(norm_reason("reason") == "ADJUSTMENT")
    return apply_stock_changes(
        products,
        req,
        pre_checks=[
            ("NOTE_REQUIRED", note_missing(F.col("note"))),
            ("ZERO_CHANGE", F.col("change_amount") == 0),
            ("UNKNOWN_PRODUCT", F.col("_known_product").isNull()),
            ("NULL_CHANGE", F.col("change_amount").isNull()),
        ],
        post_checks=[("NOTE_TOO_LONG", _note_too_long())],
        reason=F.lit("ADJUSTMENT"),
        order_id=F.lit(None).cast(LongType()),
    )


def replenish_all(products: DataFrame, rules: RuleSet, note: str, as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Restock every product of the replenishment plan once.

    Each product gets one REPLENISHMENT of its ``restock_by``; a product whose
    balance would pass the 32-bit limit fails on its own.  Returns
    ``(outcome, movements, products)``.  No fold is needed: each product has
    exactly one movement.
    """
    plan = replenishment_plan(products, rules)
    new_total = F.col("stock_quantity").cast("bigint") + F.col("restock_by")
    fits = new_total <= INT32_MAX
    outcome = plan.select(
        "product_id",
        "name",
        F.col("stock_quantity").alias("previous_stock"),
        F.col("restock_by").try_cast(IntegerType()).alias("restocked_by"),
        F.when(fits, F.lit("OK")).otherwise(F.lit("FAILED")).alias("status"),
        F.when(fits, F.lit(None).cast(StringType()))
        .otherwise(F.format_string("balance %d + %d exceeds %d", F.col("stock_quantity"), F.col("restock_by"), F.lit(INT32_MAX)))
        .alias("detail"),
        F.when(fits, new_total).otherwise(F.col("stock_quantity")).cast(IntegerType()).alias("new_stock"),
    )
    movements = outcome.filter(F.col("status") == "OK").select(
        "product_id",
        F.lit(None).cast(LongType()).alias("order_id"),
        F.col("restocked_by").alias("change_amount"),
        F.col("new_stock").alias("balance_after"),
        F.lit("REPLENISHMENT").alias("reason"),
        F.lit(note).alias("note"),
        instant(as_of).alias("changed_at"),
    )
    return outcome, movements, refresh_balances(products, movements)


def load_opening_stock(products: DataFrame) -> DataFrame:
    """One INITIAL movement per product holding stock, numbered 1, 2, ... by product id."""
    stocked = products.filter(F.col("stock_quantity") > 0).select(
        "product_id",
        F.lit(None).cast(LongType()).alias("order_id"),
        F.col("stock_quantity").alias("change_amount"),
        F.col("stock_quantity").alias("balance_after"),
        F.lit("INITIAL").alias("reason"),
    )
    return dense_rank_ids(stocked, ["product_id"], "log_id").select(
        "log_id", "product_id", "order_id", "change_amount", "balance_after", "reason"
    )


def ledger_running_balance(ledger: DataFrame) -> DataFrame:
    """Each ledger row's balance rebuilt as the running sum of its product's changes.

    Posting order (``log_id``) decides, not ``changed_at``.  A product with no
    opening row starts from 0.
    """
    from kassa.operators.running import running_sums

    rows = ledger.select("log_id", "product_id", "change_amount", "balance_after")
    rebuilt = running_sums(rows, "product_id", ["log_id"], {"rebuilt_balance": F.col("change_amount").cast("bigint")})
    return rebuilt.select(
        "log_id",
        "product_id",
        F.col("rebuilt_balance").cast("bigint").alias("rebuilt_balance"),
        F.col("balance_after").alias("stored_balance"),
    ).withColumn("matches", F.col("rebuilt_balance") == F.col("stored_balance"))


def post_movements(products: DataFrame, movements: DataFrame, order: list[str]) -> DataFrame:
    """Give accepted movements their ``balance_after``: opening stock plus a running sum.

    Used for movements that can never be refused (cancellations, returns,
    placed orders whose stock was already allocated).
    """
    from kassa.operators.running import running_sums

    start = products.select("product_id", F.col("stock_quantity").alias("_start"))
    summed = running_sums(
        movements.join(start, "product_id", "left"),
        "product_id",
        order,
        {"_moved": F.col("change_amount").cast("bigint")},
    )
    return summed.withColumn(
        "balance_after", (F.coalesce("_start", F.lit(0)) + F.col("_moved")).try_cast(IntegerType())
    ).drop("_start", "_moved")


def number_movements(movements: DataFrame, ledger: DataFrame, order: list[str]) -> DataFrame:
    """Give new ledger rows ``log_id`` = max(existing) + 1, + 2, ... in ``order``."""
    from kassa.operators.ids import current_max

    return dense_rank_ids(movements, order, "log_id", current_max(ledger, "log_id"))
