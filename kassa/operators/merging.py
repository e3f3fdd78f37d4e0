"""Merging customer accounts that share an email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.text import fold_case_accents
from kassa.operators.quality import EMAIL_SHAPE
from kassa.sources.tables import ShopTables


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``survivor_id`` of every account in a group of two or more.

    Emails match when equal up to case and accents; malformed ones match nobody.
    The survivor is the account with the smallest id.
    """
    keyed = customers.filter(F.col("email").like(EMAIL_SHAPE)).select("customer_id", fold_case_accents("email").alias("_email"))
    groups = keyed.groupBy("_email").agg(F.min("customer_id").alias("survivor_id"), F.count(F.lit(1)).alias("_accounts"))
    return keyed.join(groups.filter("_accounts > 1"), "_email").select("customer_id", "survivor_id")


def merge_accounts(t: ShopTables, accounts: DataFrame) -> ShopTables:
    """The shop with the surviving customers only and every order under its surviving customer."""
    gone = accounts.filter("customer_id != survivor_id")
    orders = t.orders.join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("survivor_id", "customer_id"))
    return t.with_(customers=t.customers.join(gone, "customer_id", "left_anti"), orders=orders.select(*t.orders.columns))
