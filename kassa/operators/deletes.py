"""Guarded bulk deletes.

A key is refused while another table still refers to it; a deleted order
takes its lines with it; ledger rows are never deleted.  Refusals look at
the tables as they were before any deletion in the batch.  The key set is a
DataFrame, so a purge of millions of keys is a set of semi and anti joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from kassa.sources.tables import ShopTables

TABLE_KEYS = {
    "shop_customers": "customer_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
    "stock_ledger": "log_id",
}


@dataclass
class DeleteResult:
    outcome: DataFrame
    tables: dict[str, DataFrame]


def _flag(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.select(F.col(col).alias("row_key")).filter(F.col("row_key").isNotNull()).distinct().withColumn(name, F.lit(True))


def delete_rows(t: ShopTables, table: str, keys: DataFrame) -> DeleteResult:
    """Delete ``keys`` (a one-column DataFrame of key values) from ``table``."""
    key = TABLE_KEYS[table]
    source = {"shop_customers": t.customers, "shop_products": t.products, "shop_orders": t.orders, "stock_ledger": t.ledger}[table]
    req = keys.select(F.col(keys.columns[0]).cast(LongType()).alias("row_key")).distinct()
    req = req.join(_flag(source, key, "_exists"), "row_key", "left")
    blockers: list[tuple[str, DataFrame]] = []
    if table == "shop_customers":
        blockers = [("fk_orders_customer", t.orders.select("customer_id").withColumnRenamed("customer_id", "k"))]
    elif table == "shop_products":
        blockers = [
            ("fk_od_product", t.lines.select(F.col("product_id").alias("k"))),
            ("fk_logs_product", t.ledger.select(F.col("product_id").alias("k"))),
        ]
    elif table == "shop_orders":
        blockers = [("fk_logs_order", t.ledger.select(F.col("order_id").alias("k")))]
    for i, (_rule, ref) in enumerate(blockers):
        req = req.join(_flag(ref, "k", f"_b{i}"), "row_key", "left")
    rule = F.lit(None).cast(StringType())
    if table == "stock_ledger":
        rule = F.lit("LEDGER_DELETED")
    else:
        for i in reversed(range(len(blockers))):
            rule = F.when(F.col(f"_b{i}").isNotNull(), F.lit(blockers[i][0])).otherwise(rule)
    req = req.withColumn("rule", F.when(F.col("_exists").isNotNull(), rule))
    outcome_col = (
        F.when(F.col("_exists").isNull(), F.lit("UNKNOWN"))
        .when(F.col("rule").isNotNull(), F.lit("REFUSED"))
        .otherwise(F.lit("DELETED"))
    )
    req = req.withColumn("outcome", outcome_col)
    if table == "shop_orders":
        counts = t.lines.groupBy(F.col("order_id").alias("row_key")).agg(F.count(F.lit(1)).alias("_lines"))
        req = req.join(counts, "row_key", "left")
        removed = F.when(F.col("outcome") == "DELETED", F.coalesce("_lines", F.lit(0))).otherwise(F.lit(0))
    else:
        removed = F.lit(0)
    outcome = req.select(
        F.lit(table).alias("table_name"), "row_key", "outcome", "rule", removed.cast(LongType()).alias("lines_removed")
    )
    gone = outcome.filter(F.col("outcome") == "DELETED").select(F.col("row_key").alias(key))
    tables = {table: source.join(gone, key, "left_anti")}
    if table == "shop_orders":
        tables["order_lines"] = t.lines.join(gone, "order_id", "left_anti")
    return DeleteResult(outcome, tables)
