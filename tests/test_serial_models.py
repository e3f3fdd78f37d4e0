"""The distributed folds and the allocation equal a one-at-a-time serial model.

Inputs are random but seeded (made up for the tests) and include odd rows:
NULL changes, zero changes, unknown products, huge refusals and requests
spread over many partitions.
"""

import random

import pytest
from pyspark.sql import functions as F

from kassa.functions.text import STATUS_MOVES
from kassa.operators import stock as stock_ops
from kassa.sources import schemas
from tests import shop


def serial_stock(start, rows):
    bal = dict(start)
    out = {}
    for seq, pid, change in sorted(rows):
        if change == 0:
            out[seq] = ("ZERO_CHANGE", None)
        elif pid not in bal:
            out[seq] = ("UNKNOWN_PRODUCT", None)
        elif change is None:
            out[seq] = ("NULL_CHANGE", None)
        elif bal[pid] + change < 0:
            out[seq] = ("NEGATIVE_STOCK", None)
        else:
            bal[pid] += change
            out[seq] = (None, bal[pid])
    return out, bal


@pytest.mark.parametrize("seed,partitions", [(1, None), (2, 1), (3, 7), (4, 40)])
def test_stock_fold_matches_serial(spark, seed, partitions):
    rnd = random.Random(seed)
    start = {pid: rnd.randint(0, 30) for pid in range(1, 8)}
    rows = []
    for seq in rnd.sample(range(1, 5000), 600):
        pid = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 99])
        change = rnd.choice([None, 0, rnd.randint(-15, 15), rnd.randint(-15, 15), -10**6])
        rows.append((seq, pid, change))
    t = shop.tables(spark, [], [shop.product(p, "1.00", s, 5) for p, s in start.items()], [], [])
    req = spark.createDataFrame(
        [(s, p, "ORDER", c, None, None, shop.AS_OF) for s, p, c in rows], schemas.STOCK_REQUESTS
    ).repartition(7)
    res = stock_ops.record_stock_changes(t.products, req, t.orders, partitions=partitions)
    got = {r.seq: (r.error_code, r.balance_after) for r in res.outcome.collect()}
    want, final = serial_stock(start, rows)
    assert got == want
    assert {r.product_id: r.stock_quantity for r in res.products.collect()} == final


def serial_status(start, rows):
    cur = dict(start)
    out = {}
    for seq, oid, to in sorted(rows, key=lambda r: r[0]):
        if oid not in cur:
            out[seq] = "UNKNOWN_ORDER"
            continue
        to = to.strip(" ").lower() if to is not None else None
        if to is not None and (to == cur[oid] or to in STATUS_MOVES.get(cur[oid], ())):
            cur[oid] = to
            out[seq] = None
        else:
            out[seq] = "ILLEGAL_TRANSITION"
    return out, cur


def serial_allocation(stock, requests):
    left = dict(stock)
    out = {}
    for seq in sorted(requests):
        items = requests[seq]
        if all(q <= left[p] for p, q in items.items()):
            for p, q in items.items():
                left[p] -= q
            out[seq] = (True, None)
        else:
            p = min(p for p, q in items.items() if q > left[p])
            out[seq] = (False, (p, items[p], left[p]))
    return out


def test_dense_ids_ignore_partitioning(spark):
    from kassa.operators.ids import dense_rank_ids

    rows = [(s, p) for s in random.Random(3).sample(range(10**9), 300) for p in (1, 2)]
    base = spark.createDataFrame(rows, "seq bigint, product_id bigint")
    a = {(r.seq, r.product_id): r.log_id for r in dense_rank_ids(base.repartition(9), ["seq", "product_id"], "log_id", 1000).collect()}
    b = {(r.seq, r.product_id): r.log_id for r in dense_rank_ids(base.coalesce(1), ["seq", "product_id"], "log_id", 1000).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1001, 1001 + len(rows)))
    assert [a[k] for k in sorted(a)] == sorted(a.values())


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sums_split_busy_keys(spark, inclusive):
    from kassa.operators.running import running_sums

    rnd = random.Random(5)
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3]), seq, rnd.choice([None, rnd.randint(-9, 9)])) for seq in rnd.sample(range(10**6), 500)]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v bigint")
    got = {
        (r.k, r.seq): r.total
        for r in running_sums(df, "k", ["seq"], {"total": F.col("v")}, inclusive=inclusive, partitions=6).collect()
    }
    want = {}
    acc: dict = {}
    for k, seq, v in sorted(rows, key=lambda r: (r[0], r[1])):
        before = acc.get(k, 0)
        acc[k] = before + (v or 0)
        want[(k, seq)] = acc[k] if inclusive else before
    assert got == want


def serial_returns(orders, lines, requests, today):
    status = {o: s for o, (s, _d) in orders.items()}
    back = {lid: r for lid, (_o, _q, r) in lines.items()}
    out = {}
    for seq, lid, qty, rdate in sorted(requests):
        when = rdate or today
        if qty is None or qty <= 0:
            out[seq] = ("BAD_QUANTITY", None, False)
            continue
        if lid not in lines:
            out[seq] = ("UNKNOWN_LINE", None, False)
            continue
        oid, q, _r = lines[lid]
        if status.get(oid) != "delivered":
            out[seq] = ("NOT_DELIVERED", None, False)
        elif qty > q - back[lid]:
            out[seq] = ("EXCEEDS_OUTSTANDING", None, False)
        elif when < orders[oid][1]:
            out[seq] = ("RETURN_BEFORE_ORDER", None, False)
        else:
            back[lid] += qty
            closed = all(back[k] >= lq for k, (lo, lq, _x) in lines.items() if lo == oid)
            if closed:
                status[oid] = "returned"
            out[seq] = (None, back[lid], closed)
    return out


def _band(q):
    from decimal import Decimal as D

    return D("0.15") if q >= 25 else D("0.10") if q >= 10 else D("0.05") if q >= 5 else D("0")


def _r2(x):
    from decimal import ROUND_HALF_UP, Decimal as D

    return x.quantize(D("0.01"), rounding=ROUND_HALF_UP)


def _spend(after):
    from decimal import Decimal as D

    return D("0.10") if after >= 100 else D("0.05") if after >= 50 else D("0")


def test_running_sums_keep_rows_without_a_key(spark):
    from kassa.operators.running import running_sums

    rows = [(None, 1, 1), ("a", 1, 1), ("a", 2, 1), ("a", 3, 1), (None, 2, 5)]
    df = spark.createDataFrame(rows, "k string, seq int, v int")
    for partitions in (None, 1, 3):
        got = running_sums(df, "k", ["seq"], {"total": F.col("v")}, partitions=partitions).collect()
        assert {(r.k, r.seq): r.total for r in got} == {(None, 1): 1, (None, 2): 6, ("a", 1): 1, ("a", 2): 2, ("a", 3): 3}
