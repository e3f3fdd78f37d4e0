"""Additions and edits of customers and products from a change feed.

A change carries the key, the row's whole new values and ``changed_at``.
Changes apply in ``seq`` order; a refused one changes nothing.  ``created_at``
is kept for existing rows, and ``updated_at`` moves only when some value really
changes (NULL equals NULL).  Product stock is never set here: it moves only
through the ledger jobs, and a new product starts with none.

Whether an email is taken depends on which earlier changes were accepted, so
:func:`_taken` repeats one pass until nothing changes: count the holders of each
email before each change, given the verdicts so far.  A verdict depends on
earlier changes only, so a pass that changes nothing has found the serial answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kassa.functions.text import fold_case_accents
from kassa.operators.running import running_sums
from kassa.session import written
from kassa.sources.schemas import TEXT_LIMITS

CUSTOMER_COLUMNS = ["name", "email", "phone_number", "is_active"]
PRODUCT_COLUMNS = ["name", "category", "price", "reorder_level"]


@dataclass
class UpsertResult:
    """``outcome``: one row per change; ``table``: the rows afterwards; ``rejected``: ``seq, error_code``."""

    outcome: DataFrame
    table: DataFrame
    rejected: DataFrame


def _any(conditions: list[Column]) -> Column:
    return F.coalesce(F.array_contains(F.array(*conditions), True), F.lit(False))


def _first_error(table: str, required: list[str], others: list[tuple[str, Column]]) -> Column:
    """NULL_VALUE, TOO_LONG or the first of ``others`` that holds, else NULL."""
    limits = TEXT_LIMITS[table]
    code = F.when(_any([F.col(c).isNull() for c in required]), "NULL_VALUE").when(
        _any([F.char_length(c) > size for c, size in limits.items()]), "TOO_LONG"
    )
    for name, broken in others:
        code = code.when(broken, name)
    return code


def _apply(existing: DataFrame, judged: DataFrame, key: str, columns: list[str]) -> UpsertResult:
    """Apply the changes without ``error_code``; columns a change does not carry start as 0."""
    carried = [c for c in existing.columns if c not in (key, *columns, "created_at", "updated_at")]
    values = F.struct(*columns).alias("_new")
    start = existing.select(key, F.lit(None).cast("bigint").alias("seq"), values, *carried, "created_at", "updated_at")
    accepted = judged.filter(F.col("error_code").isNull()).select(
        key,
        "seq",
        values,
        *[F.lit(0).cast(existing.schema[c].dataType).alias(c) for c in carried],
        F.col("changed_at").alias("created_at"),
        F.col("changed_at").alias("updated_at"),
    )
    history = Window.partitionBy(key).orderBy("seq")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (
        start.unionByName(accepted)
        .withColumn("_old", F.lag("_new").over(history))
        .withColumn("_last", F.lead("_new").over(history).isNull())
        .withColumn(
            "outcome",
            F.when(F.col("_old").isNull(), "INSERTED").when(F.col("_old") == F.col("_new"), "UNCHANGED").otherwise("UPDATED"),
        )
        .withColumn("updated_at", F.last(F.when(F.col("outcome") != "UNCHANGED", F.col("updated_at")), True).over(so_far))
        .select(
            key,
            "seq",
            "outcome",
            "_last",
            "_new.*",
            *[F.first(c).over(so_far).alias(c) for c in [*carried, "created_at"]],
            "updated_at",
        )
    )
    refused = judged.filter(F.col("error_code").isNotNull()).select("seq", key, F.lit("REJECTED").alias("outcome"), "error_code")
    outcome = (
        states.filter(F.col("seq").isNotNull())
        .drop("_last")
        .withColumn("error_code", F.lit(None).cast(StringType()))
        .unionByName(refused, allowMissingColumns=True)
    )
    return UpsertResult(outcome, states.filter("_last").select(*existing.columns), refused.select("seq", "error_code"))


def _taken(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """``seq`` of the changes whose email another customer holds at that point."""
    claims = customers.select("customer_id", F.lit(None).cast("bigint").alias("seq"), "email").unionByName(
        changes.select("customer_id", "seq", "email")
    )
    # Emails that differ only in case or accents share the smallest spelling.
    spellings = claims.select("email").distinct().select(
        "email", F.min("email").over(Window.partitionBy(fold_case_accents("email"))).alias("address")
    )
    claims = claims.join(spellings, "email").select("customer_id", "seq", "address", F.lit(False).alias("taken"))
    # Only customers with an address that somebody else claims too can matter.
    shared = claims.groupBy("address").agg(
        F.min("customer_id").alias("_a"), F.max("customer_id").alias("_b"), F.count("seq").alias("_changes")
    ).filter("_a <> _b AND _changes > 0")
    involved = claims.join(shared, "address", "left_semi").select("customer_id").distinct()
    claims = written(claims.join(involved, "customer_id", "left_semi"))

    earlier = Window.partitionBy("customer_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    while True:
        held = F.last(F.when(~F.col("taken"), F.col("address")), True).over(earlier)
        moves = claims.withColumn("_held", held).withColumn("_own", F.col("address").eqNullSafe(F.col("_held")))
        arrivals = moves.select("*", F.when(F.col("taken") | F.col("_own"), 0).otherwise(1).alias("_change"))
        leavings = arrivals.filter("_change = 1 AND _held IS NOT NULL").select(
            "customer_id", "seq", F.col("_held").alias("address"), F.lit(-1).alias("_change")
        )
        holders = running_sums(
            arrivals.unionByName(leavings, allowMissingColumns=True),
            "address",
            ["seq", "customer_id"],
            {"_holders": F.col("_change")},
            inclusive=False,
        ).filter("_own IS NOT NULL")
        taken = F.col("seq").isNotNull() & (F.col("_holders") > F.col("_own").cast("int"))
        claims = written(
            holders.select("customer_id", "seq", "address", taken.alias("taken"), (taken != F.col("taken")).alias("_moved"))
        )
        if claims.filter("_moved").isEmpty():
            return claims.filter("taken").select("seq")
        claims = claims.drop("_moved")


def upsert_customers(customers: DataFrame, changes: DataFrame) -> UpsertResult:
    """Apply customer changes: name, email, phone number and active flag.

    Error codes, the first one winning: NULL_VALUE, TOO_LONG, BAD_EMAIL and
    EMAIL_TAKEN (another customer has the email by then, up to case and accents).
    """
    code = _first_error(
        "shop_customers",
        ["customer_id", "name", "email", "is_active"],
        [("BAD_EMAIL", ~F.col("email").like("%_@_%._%"))],
    )
    judged = changes.withColumn("error_code", code)
    taken = _taken(customers, judged.filter(F.col("error_code").isNull())).withColumn("_taken", F.lit("EMAIL_TAKEN"))
    judged = judged.join(taken, "seq", "left").withColumn("error_code", F.coalesce("error_code", "_taken"))
    return _apply(customers, judged, "customer_id", CUSTOMER_COLUMNS)


def upsert_products(products: DataFrame, changes: DataFrame) -> UpsertResult:
    """Apply product changes: name, category, price and reorder level, never stock.

    Error codes, the first one winning: NULL_VALUE, TOO_LONG and NEGATIVE_VALUE.
    """
    code = _first_error(
        "shop_products",
        ["product_id", "name", "price", "reorder_level"],
        [("NEGATIVE_VALUE", (F.col("price") < 0) | (F.col("reorder_level") < 0))],
    )
    result = _apply(products, changes.withColumn("error_code", code), "product_id", PRODUCT_COLUMNS)
    low = F.col("stock_quantity") <= F.col("reorder_level")
    return UpsertResult(result.outcome.withColumn("is_low_stock", low), result.table, result.rejected)
