"""Change feeds of customers and products against a model that applies one change at a time."""

import datetime as dt
import random
import unicodedata

from kassa.operators.upserts import upsert_customers, upsert_products
from kassa.sources import schemas
from tests import shop

LATER = shop.AS_OF + dt.timedelta(days=1)


def folded(email: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", email.lower()) if not unicodedata.combining(c))


def serial_customers(rows, changes):
    table = {r[0]: list(r) for r in rows}
    out = {}
    for seq, cid, name, email, phone, active, at in sorted(changes):
        code = None
        if name is None or email is None or active is None:
            code = "NULL_VALUE"
        elif len(name) > 100:
            code = "TOO_LONG"
        elif "@" not in email:
            code = "BAD_EMAIL"
        elif any(k != cid and folded(r[2]) == folded(email) for k, r in table.items()):
            code = "EMAIL_TAKEN"
        if code:
            out[seq] = ("REJECTED", code, None, None)
            continue
        old, new = table.get(cid), [name, email, phone, active]
        outcome = "INSERTED" if old is None else "UNCHANGED" if old[1:5] == new else "UPDATED"
        created = at if old is None else old[5]
        updated = old[6] if outcome == "UNCHANGED" else at
        table[cid] = [cid, *new, created, updated]
        out[seq] = (outcome, None, created, updated)
    return out, {tuple(r) for r in table.values()}


def test_customer_changes_match_serial(spark):
    rnd = random.Random(4)
    # Made-up addresses; the variants differ in case, accents or a space.
    emails = [v for n in "abcdef" for v in (f"{n}e@x.org", f"{n.upper()}E@x.org", f"{n}é@x.org", f"{n}e@x.org ")]
    rows = [shop.customer(i, email=rnd.choice(emails)) for i in range(1, 9)]
    changes = [
        (
            seq,
            rnd.randint(1, 14),
            rnd.choice(["Ann", "Ann", "Bo", None, "n" * 101]),
            rnd.choice([*emails, None, "none"]),
            rnd.choice([None, "1"]),
            rnd.choice([True, True, True, None]),
            shop.AS_OF + dt.timedelta(minutes=seq),
        )
        for seq in rnd.sample(range(1, 5000), 300)
    ]
    changes += [(c[0] + 5000, *c[1:6], LATER) for c in changes[:40]]
    feed = spark.createDataFrame(changes, schemas.CUSTOMER_CHANGES).repartition(5)
    result = upsert_customers(spark.createDataFrame(rows, schemas.CUSTOMERS), feed)
    outcomes, table = serial_customers(rows, changes)
    got = {r.seq: (r.outcome, r.error_code, r.created_at, r.updated_at) for r in result.outcome.collect()}
    assert got == outcomes
    assert {o[:2] for o in got.values()} >= {("INSERTED", None), ("UPDATED", None), ("REJECTED", "EMAIL_TAKEN")}
    assert {tuple(r) for r in result.table.collect()} == table
    assert {r.seq for r in result.rejected.collect()} == {s for s, o in got.items() if o[1]}


def test_product_changes_never_set_stock(spark):
    products = spark.createDataFrame([shop.product(1, "2.00", 7, 5)], schemas.PRODUCTS)
    changes = [
        (1, 1, "Product 1", "Electronics", shop.D("2.00"), 5, LATER),
        (2, 1, "Product 1", None, shop.D("2.00"), 7, LATER),
        (3, 1, "Product 1", None, shop.D("-1.00"), 7, LATER),
        (4, 2, "New", None, shop.D("1.00"), None, LATER),
        (5, 2, "New", None, shop.D("1.00"), 0, LATER),
        (6, 2, "New", "c" * 51, shop.D("1.00"), 0, LATER),
    ]
    result = upsert_products(products, spark.createDataFrame(changes, schemas.PRODUCT_CHANGES))
    got = {
        r.seq: (r.outcome, r.error_code, r.stock_quantity, r.is_low_stock, r.created_at, r.updated_at)
        for r in result.outcome.collect()
    }
    assert got == {
        1: ("UNCHANGED", None, 7, False, shop.AS_OF, shop.AS_OF),
        2: ("UPDATED", None, 7, True, shop.AS_OF, LATER),
        3: ("REJECTED", "NEGATIVE_VALUE", None, None, None, None),
        4: ("REJECTED", "NULL_VALUE", None, None, None, None),
        5: ("INSERTED", None, 0, True, LATER, LATER),
        6: ("REJECTED", "TOO_LONG", None, None, None, None),
    }
    assert {(r.product_id, r.stock_quantity, r.category) for r in result.table.collect()} == {(1, 7, None), (2, 0, None)}


def test_empty_feeds_change_nothing(spark):
    customers = spark.createDataFrame([shop.customer(1)], schemas.CUSTOMERS)
    result = upsert_customers(customers, spark.createDataFrame([], schemas.CUSTOMER_CHANGES))
    assert result.outcome.count() == 0
    assert result.table.collect() == customers.collect()
