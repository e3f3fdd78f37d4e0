"""Explicit schemas of the shop exports and request feeds.

Nothing is inferred: each export is read with the types declared here, so a
file with a drifted column type fails at read time instead of producing
silently different arithmetic.  Money is ``decimal(10,2)``, rates
``decimal(5,4)``, rule values ``decimal(12,4)``; ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 4)
RULE_VALUE = DecimalType(12, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


AUDIT = (("created_at", TimestampType()), ("updated_at", TimestampType()))

CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("is_active", BooleanType()),
    *AUDIT,
)

PRODUCTS = _schema(
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("stock_quantity", IntegerType()),
    ("reorder_level", IntegerType()),
    *AUDIT,
)

ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("placed_at", TimestampNTZType()),
    ("status", StringType()),
    *AUDIT,
)

ORDER_LINES = _schema(
    ("order_detail_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_rate", RATE),
    ("returned_quantity", IntegerType()),
    ("return_date", DateType()),
    *AUDIT,
)

LEDGER = _schema(
    ("log_id", LongType()),
    ("product_id", LongType()),
    ("order_id", LongType()),
    ("change_amount", IntegerType()),
    ("balance_after", IntegerType()),
    ("reason", StringType()),
    ("note", StringType()),
    ("changed_at", TimestampType()),
)

RULES = _schema(
    ("rule_key", StringType()),
    ("rule_value", RULE_VALUE),
    ("description", StringType()),
    ("updated_at", TimestampType()),
)

ORDER_REQUESTS = _schema(
    ("seq", LongType()),
    ("customer_id", LongType()),
    ("items", StringType()),
    ("received_at", TimestampType()),
)

STATUS_CHANGES = _schema(
    ("seq", LongType()),
    ("order_id", LongType()),
    ("status", StringType()),
    ("requested_at", TimestampType()),
)

STOCK_REQUESTS = _schema(
    ("seq", LongType()),
    ("product_id", LongType()),
    ("reason", StringType()),
    ("change_amount", IntegerType()),
    ("order_id", LongType()),
    ("note", StringType()),
    ("requested_at", TimestampType()),
)

RETURN_REQUESTS = _schema(
    ("seq", LongType()),
    ("order_detail_id", LongType()),
    ("quantity", IntegerType()),
    ("return_date", DateType()),
    ("note", StringType()),
    ("requested_at", TimestampType()),
)

CANCEL_REQUESTS = _schema(
    ("seq", LongType()),
    ("order_id", LongType()),
    ("note", StringType()),
    ("requested_at", TimestampType()),
)

LINE_CHANGES = _schema(
    ("seq", LongType()),
    ("op", StringType()),
    ("order_detail_id", LongType()),
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("discount_rate", RATE),
    ("returned_quantity", IntegerType()),
    ("return_date", DateType()),
    ("changed_at", TimestampType()),
)

CUSTOMER_CHANGES = _schema(
    ("seq", LongType()),
    ("customer_id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("phone_number", StringType()),
    ("is_active", BooleanType()),
    ("changed_at", TimestampType()),
)

PRODUCT_CHANGES = _schema(
    ("seq", LongType()),
    ("product_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("price", MONEY),
    ("reorder_level", IntegerType()),
    ("changed_at", TimestampType()),
)

# Export name -> (schema, key column).  The key is the first column.
EXPORTS: dict[str, StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "shop_orders": ORDERS,
    "order_lines": ORDER_LINES,
    "stock_ledger": LEDGER,
    "business_rules": RULES,
}

FEEDS: dict[str, StructType] = {
    "order_requests": ORDER_REQUESTS,
    "status_changes": STATUS_CHANGES,
    "stock_requests": STOCK_REQUESTS,
    "return_requests": RETURN_REQUESTS,
    "cancel_requests": CANCEL_REQUESTS,
    "line_changes": LINE_CHANGES,
    "customer_changes": CUSTOMER_CHANGES,
    "product_changes": PRODUCT_CHANGES,
}

# Declared text lengths (characters) checked by the data-quality jobs.
TEXT_LIMITS = {
    "shop_customers": {"name": 100, "email": 255, "phone_number": 20},
    "shop_products": {"name": 150, "category": 50},
    "shop_orders": {"status": 20},
    "stock_ledger": {"reason": 20, "note": 255},
    "business_rules": {"rule_key": 50, "description": 255},
}


def key_of(schema: StructType) -> str:
    return schema.fields[0].name
