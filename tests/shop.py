"""Small hand-made shop tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from kassa.sources import schemas
from kassa.sources.tables import ShopTables, collapse_copies

AS_OF = dt.datetime(2024, 6, 30, 12, 0, 0)

DEFAULT_RULES = [
    ("tier_window_months", "3"),
    ("tier_gold_min", "100"),
    ("tier_silver_min", "50"),
    ("bulk_t1_min_units", "5"),
    ("bulk_t1_rate", "0.05"),
    ("bulk_t2_min_units", "10"),
    ("bulk_t2_rate", "0.10"),
    ("bulk_t3_min_units", "25"),
    ("bulk_t3_rate", "0.15"),
    ("spend_t1_min", "50"),
    ("spend_t1_rate", "0.05"),
    ("spend_t2_min", "100"),
    ("spend_t2_rate", "0.10"),
    ("replenishment_buffer_multiplier", "2"),
]


def rules_rows(overrides: dict[str, str] | None = None):
    values = dict(DEFAULT_RULES)
    values.update(overrides or {})
    return [(k, D(v).quantize(D("0.0001")), f"rule {k}", AS_OF) for k, v in values.items()]


def customer(cid: int, active: bool = True, email: str | None = None):
    return (cid, f"Customer {cid}", email or f"customer{cid}@example.com", None, active, AS_OF, AS_OF)


def product(pid: int, price: str, stock: int, level: int, category: str = "Electronics"):
    return (pid, f"Product {pid}", category, D(price), stock, level, AS_OF, AS_OF)


def order(oid: int, cid: int, days_ago: int, status: str):
    return (oid, cid, AS_OF - dt.timedelta(days=days_ago), status, AS_OF, AS_OF)


def line(lid: int, oid: int, pid: int, qty: int, price: str, rate: str = "0", returned: int = 0, return_date=None):
    return (lid, oid, pid, qty, D(price), D(rate).quantize(D("0.0001")), returned, return_date, AS_OF, AS_OF)


def ledger_row(log_id: int, pid: int, change: int, balance: int, reason: str, oid=None, note=None, when=None):
    return (log_id, pid, oid, change, balance, reason, note, when or AS_OF)


def tables(spark, customers, products, orders, lines, ledger=(), rules=None) -> ShopTables:
    return ShopTables(
        customers=collapse_copies(spark.createDataFrame(list(customers), schemas.CUSTOMERS), "customer_id"),
        products=collapse_copies(spark.createDataFrame(list(products), schemas.PRODUCTS), "product_id"),
        orders=spark.createDataFrame(list(orders), schemas.ORDERS),
        lines=collapse_copies(spark.createDataFrame(list(lines), schemas.ORDER_LINES), "order_detail_id"),
        ledger=spark.createDataFrame(list(ledger), schemas.LEDGER),
        rules=spark.createDataFrame(rules or rules_rows(), schemas.RULES),
    )


SEED_PRODUCTS = [
    product(1, "15.99", 47, 10),
    product(2, "45.50", 27, 8),
    product(3, "7.99", 3, 15),
    product(4, "25.00", 29, 5, "Accessories"),
    product(5, "18.75", 0, 5, "Home Office"),
    product(6, "6.50", 93, 20, "Stationery"),
]

SEED_CUSTOMERS = [customer(1), customer(2), customer(3), customer(4), customer(5, active=False)]

SEED_ORDERS = [
    order(1, 1, 20, "delivered"),
    order(2, 2, 15, "shipped"),
    order(3, 3, 10, "delivered"),
    order(4, 1, 8, "cancelled"),
    order(5, 4, 3, "pending"),
    order(6, 1, 5, "delivered"),
]

SEED_LINES = [
    line(1, 1, 1, 1, "15.99"),
    line(2, 1, 2, 1, "45.50"),
    line(3, 2, 4, 1, "25.00"),
    line(4, 3, 1, 2, "15.99", returned=1, return_date=(AS_OF - dt.timedelta(days=7)).date()),
    line(5, 4, 2, 1, "45.50"),
    line(6, 5, 6, 5, "6.50"),
    line(7, 6, 2, 2, "45.50"),
    line(8, 6, 1, 1, "15.99"),
]


def seed(spark, rules=None) -> ShopTables:
    return tables(spark, SEED_CUSTOMERS, SEED_PRODUCTS, SEED_ORDERS, SEED_LINES, rules=rules)
