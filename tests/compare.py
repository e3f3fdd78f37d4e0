"""Row-set comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

SHOP_TABLES = [
    "shop_customers", "shop_products", "shop_orders", "order_lines", "stock_ledger", "business_rules",
    "order_requests", "status_changes", "stock_requests", "return_requests", "cancel_requests", "line_changes",
    "stock_ledger_after",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SHOP_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm_value(v):
    if isinstance(v, float):
        return Decimal(repr(round(v, 9))).normalize()
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = norm_rows(spark_rows), norm_rows(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, expected {sum(b.values())} rows\n"
        f"only in spark: {only_a}\nonly in expected: {only_b}"
    )
