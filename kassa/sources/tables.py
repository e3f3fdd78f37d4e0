"""Reading the shop exports and request feeds.

Every export is read with its declared schema.  Coded text is normalised
(order status lower case, ledger reason upper case, rule keys lower case);
every other value is kept as delivered, NULLs included.

Exports may contain rows delivered twice.  Such copies are identical in
every column, so they are collapsed on the table's key.  Collapsing is a
shuffle; :func:`collapse_copies` lets the caller name the column the next
aggregation groups by, so one shuffle serves both.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.text import norm_key, norm_reason, norm_status
from kassa.sources.schemas import EXPORTS, FEEDS, key_of


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_export(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one export or feed with its explicit schema (no inference)."""
    schema = EXPORTS.get(name) or FEEDS[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def normalise_codes(name: str, df: DataFrame) -> DataFrame:
    """Trim and fix the case of the coded columns of one export."""
    if name == "shop_orders":
        return df.withColumn("status", norm_status("status"))
    if name == "stock_ledger":
        return df.withColumn("reason", norm_reason("reason"))
    if name == "business_rules":
        return df.withColumn("rule_key", norm_key("rule_key"))
    return df


def collapse_copies(df: DataFrame, key: str, cluster: str | None = None) -> DataFrame:
    """Keep one row of each group of exact copies.

    Copies agree in every column, so the key alone identifies them.  With
    ``cluster`` (a column the copies also share, such as ``order_id`` for
    order lines) the data is hash-partitioned on that column first; the
    de-duplication and any later aggregation or join on ``cluster`` then
    reuse that single shuffle.
    """
    if cluster is None or cluster == key:
        return df.dropDuplicates([key])
    return df.repartition(cluster).dropDuplicates([cluster, key])


@dataclass(frozen=True)
class ShopTables:
    """The six shop tables, typed, normalised and free of exact copies."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    lines: DataFrame
    ledger: DataFrame
    rules: DataFrame
    raw_lines: DataFrame | None = None

    def with_(self, **tables: DataFrame) -> "ShopTables":
        # Derived tables no longer match the raw export lines.
        extra = {} if "lines" not in tables else {"raw_lines": None}
        return replace(self, **{**extra, **tables})

    def lines_of(self, orders: DataFrame) -> DataFrame:
        """Collapsed lines of ``orders`` only.

        With the raw export at hand, the lines are semi-joined with the order
        ids *before* copies are collapsed, so a selective order filter (a
        time window) also cuts the lines that get shuffled; AQE broadcasts
        the id set when it is small.
        """
        if self.raw_lines is None:
            return self.lines
        kept = self.raw_lines.join(orders.select("order_id"), "order_id", "left_semi")
        return collapse_copies(kept, "order_detail_id", "order_id")


def load_tables(spark: SparkSession, base: str, lines_cluster: str | None = "order_id") -> ShopTables:
    """Read the six exports; normalise codes and collapse copies.

    Order lines are clustered on ``order_id`` by default because almost
    every consumer aggregates them per order.
    """

    def read(name: str) -> DataFrame:
        return normalise_codes(name, read_export(spark, base, name))

    raw_lines = read("order_lines")
    return ShopTables(
        customers=collapse_copies(read("shop_customers"), "customer_id"),
        products=collapse_copies(read("shop_products"), "product_id"),
        orders=read("shop_orders"),
        lines=collapse_copies(raw_lines, "order_detail_id", lines_cluster),
        ledger=collapse_copies(read("stock_ledger"), "log_id"),
        rules=read("business_rules"),
        raw_lines=raw_lines,
    )


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_export(spark, base, name)


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """What was read and kept for each export.

    One row per table: file rows, rows left after collapsing exact copies,
    the difference, and distinct values of the table's key among kept rows.
    One aggregation pass per table; the distinct count runs on the key only.
    """
    parts = []
    for name, schema in EXPORTS.items():
        raw = normalise_codes(name, read_export(spark, base, name))
        key = key_of(schema)
        kept = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = kept.agg(
            F.sum("_n").alias("rows_read"),
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )
        parts.append(
            stats.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
                F.col("rows_kept").cast("bigint").alias("rows_kept"),
                (F.coalesce(F.col("rows_read"), F.lit(0)) - F.col("rows_kept")).cast("bigint").alias("duplicates_dropped"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def spread(df: DataFrame) -> DataFrame:
    """Spread a feed that arrives as fewer splits than the session's parallelism.

    CPU-heavy steps (JSON parsing) then use every core.  A large feed already
    arrives in many splits and is returned unchanged, without a shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
