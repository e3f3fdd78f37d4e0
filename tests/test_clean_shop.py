"""Cleaning, merging, stockouts and restocking on small shops made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from kassa.functions.rules import load_ruleset
from kassa.operators import cleaning, merging, restock, stockouts
from kassa.sources import schemas
from kassa.sources.tables import load_tables
from tests import shop


def test_a_quarantine_spreads_along_references(spark):
    t = shop.tables(
        spark,
        [shop.customer(1), shop.customer(2, email="Customer1@example.com"), shop.customer(3, email="no address")],
        [shop.product(1, "2.00", 5, 1), shop.product(2, "-1.00", 5, 1)],
        [shop.order(1, 1, 3, "pending"), shop.order(2, 2, 3, "pending"), shop.order(3, 1, -3, "lost")],
        [shop.line(1, 1, 1, 1, "2.00"), shop.line(2, 1, 1, 2, "2.00"), shop.line(3, 2, 2, 1, "2.00"), shop.line(4, 3, 1, 0, "2.00")],
        [shop.ledger_row(1, 1, 5, 5, "INITIAL"), shop.ledger_row(2, 1, -1, 4, "ORDER", oid=3)],
    )
    got = {(r["table_name"], r["row_key"]): (r["stage"], r["rules"]) for r in cleaning.quarantine_report(cleaning.judge_shop(t, shop.AS_OF)).collect()}
    assert got == {
        ("shop_customers", 2): (2, ["uq_customers_email"]),
        ("shop_customers", 3): (1, ["chk_customers_email_shape"]),
        ("shop_products", 2): (1, ["chk_products_price_non_negative"]),
        ("shop_orders", 2): (3, ["fk_orders_customer"]),
        ("shop_orders", 3): (1, ["FUTURE_ORDER", "chk_orders_status"]),
        ("order_lines", 2): (2, ["uq_order_details_order_product"]),
        ("order_lines", 3): (3, ["fk_od_order", "fk_od_product"]),
        ("order_lines", 4): (1, ["chk_od_quantity_positive"]),
        ("stock_ledger", 2): (3, ["fk_logs_order"]),
    }


def test_a_merge_keeps_all_orders_and_leaves_nothing_to_merge(spark, sf001):
    t = load_tables(spark, sf001)
    accounts = merging.duplicate_accounts(t.customers)
    merged = merging.merge_accounts(t, accounts)
    assert not accounts.isEmpty() and merging.duplicate_accounts(merged.customers).isEmpty()
    ids = lambda orders: sorted(r[0] for r in orders.select("order_id").collect())
    assert ids(merged.orders) == ids(t.orders)
    gone = accounts.filter("customer_id != survivor_id")
    assert merged.orders.join(gone, "customer_id", "left_semi").isEmpty()
    assert merged.customers.count() == t.customers.count() - gone.count()


def test_stockout_periods_with_ties_and_open_ends(spark):
    at = lambda day: shop.AS_OF + dt.timedelta(days=day)
    moves = [(1, 5, 0), (1, -5, 2), (1, -1, 3), (1, 1, 4), (1, 3, 6), (1, 1, 7), (1, -9, 7), (1, 9, 7), (1, -5, 9), (2, 0, 1), (3, 4, 1)]
    ledger = [shop.ledger_row(i, p, change, 0, "ADJUSTMENT", when=at(day)) for i, (p, change, day) in enumerate(moves)]
    asked = [(1, 1, 2, 2), (2, 1, 3, 5), (3, 1, 7, 6), (4, 1, 1, 1), (5, 1, 8, 30), (6, 2, 5, 0), (7, 3, 5, 9), (8, 1, -4, 3), (9, 1, None, 3)]
    items = spark.createDataFrame([(s, p, q, at(day)) for s, p, q, day in asked], "seq bigint, product_id bigint, quantity bigint, received_at timestamp")
    got = sorted(tuple(r) for r in stockouts.stockout_periods(spark.createDataFrame(ledger, schemas.LEDGER), items).collect())
    assert got == [(1, at(2), at(6), -1, 2, 5), (1, at(9), None, -1, 1, 8), (2, at(1), None, 0, 0, 0)]


def serial_restock(stock, level, price, requests, multiplier=2):
    """The same rules, one request at a time."""
    out, refused = {}, []

    def served(basket):
        short = [p for p in sorted(basket) if basket[p] > stock[p]]
        for p in basket if not short else ():
            stock[p] -= basket[p]
        return short

    for seq, basket in sorted(requests.items()):
        if sum(q * price[p] for p, q in basket.items()) > 99_999_999.99:
            out[seq] = ("AMOUNT_OVERFLOW", None, None, None)
        elif served(basket):
            refused.append(seq)
        else:
            out[seq] = ("PLACED", None, None, None)
    for p in stock:
        if stock[p] <= level[p]:
            stock[p] += max(level[p] * multiplier - stock[p], 1)
    for seq in refused:
        short = served(requests[seq])
        asked = (short[0], requests[seq][short[0]], stock[short[0]]) if short else (None, None, None)
        out[seq] = ("INSUFFICIENT_STOCK" if short else "PLACED_AFTER_RESTOCK", *asked)
    return out


def test_restock_and_retry_equals_a_serial_model(spark):
    draw = random.Random(6)
    stock, level = {p: draw.randrange(40) for p in range(1, 7)}, {p: draw.randrange(60) for p in range(1, 7)}
    price = {p: 1000 * p for p in stock}
    requests = {s: {p: draw.choice([1, 3, 9, 20]) for p in draw.sample(range(1, 7), draw.randrange(1, 4))} for s in range(80)}
    requests[7], requests[8] = {1: 100_000}, {1: 99_999}
    t = shop.tables(spark, [shop.customer(1)], [shop.product(p, str(price[p]), n, level[p]) for p, n in stock.items()], shop.SEED_ORDERS, shop.SEED_LINES)
    feed = [(s, 1, json.dumps([{"product_id": p, "quantity": q} for p, q in b.items()]), shop.AS_OF) for s, b in requests.items()]
    done = restock.restock_and_retry(spark.createDataFrame(feed, schemas.ORDER_REQUESTS), t, load_ruleset(t.rules), "restock", shop.AS_OF)
    opening = dict(stock)
    expected = serial_restock(stock, level, price, requests)
    got = {r["seq"]: (r["outcome"], r["product_id"], r["asked"], r["available"]) for r in done.outcome.collect()}
    assert got == expected and len({outcome for outcome, *_ in got.values()}) == 4
    assert {r["product_id"]: r["stock_quantity"] for r in done.products.collect()} == stock
    moved = {r["product_id"]: r["n"] for r in done.movements.groupBy("product_id").agg(F.sum("change_amount").alias("n")).collect()}
    assert {p: opening[p] + moved.get(p, 0) for p in opening} == stock
    assert done.movements.filter("balance_after < 0").isEmpty()
    assert done.orders.count() == sum(outcome.startswith("PLACED") for outcome, *_ in expected.values())
