"""Worked values of the shop's seed scenario and edge cases (all inputs made up)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kassa.functions.rules import RuleError, load_ruleset, resolve_rules
from kassa.operators import  pricing
from kassa.operators import stock as stock_ops
from kassa.plans import reports
from kassa.sources import schemas
from tests import shop


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def seed(spark):
    t = shop.seed(spark)
    return t, load_ruleset(t.rules)


def test_order_amounts(seed):
    t, rules = seed
    got = by_key(pricing.import_order_history(t.orders, t.lines, rules), "order_id")
    expect = {
        1: ("61.49", "0.00", "0.0500", "3.07", "58.42"),
        2: ("25.00", "0.00", "0.0000", "0.00", "25.00"),
        3: ("31.98", "0.00", "0.0000", "0.00", "31.98"),
        4: ("45.50", "0.00", "0.0000", "0.00", "45.50"),
        5: ("32.50", "1.62", "0.0000", "0.00", "30.88"),
        6: ("106.99", "0.00", "0.1000", "10.70", "96.29"),
    }
    for oid, (sub, bulk, rate, disc, total) in expect.items():
        r = got[oid]
        assert (r.subtotal_amount, r.bulk_discount_amount, r.order_discount_rate, r.order_discount_amount, r.total_amount) == (
            D(sub), D(bulk), D(rate), D(disc), D(total)
        ), oid


def test_line_rates(seed):
    t, rules = seed
    got = by_key(pricing.apply_bulk_discount(t.lines, rules), "order_detail_id")
    assert got[6].discount_rate == D("0.0500") and got[6].rate_source == "BAND"
    assert got[4].discount_rate == D("0.0000") and got[4].rate_source == "NONE"


def test_summary_refund_and_net(seed):
    t, rules = seed
    got = by_key(reports.order_summary(t, rules), "order_id")
    assert 4 not in got
    assert (got[3].refunded_amount, got[3].net_amount) == (D("15.99"), D("15.99"))
    assert got[1].net_amount == D("58.42")


def test_line_detail_rounds_discount_on_its_own(seed):
    t, rules = seed
    row = by_key(reports.order_line_detail(t, rules), "order_detail_id")[6]
    # The header shows 1.62 (a difference), the line report 1.63 (rounded itself).
    assert (row.line_list_price, row.bulk_discount_amount, row.line_after_bulk) == (D("32.50"), D("1.63"), D("30.88"))


def test_effective_rate(seed):
    t, rules = seed
    got = by_key(reports.order_discounts(t, rules), "order_id")
    assert got[1].effective_discount_rate == D("0.0499")
    assert got[5].effective_discount_rate == D("0.0498")
    assert got[6].effective_discount_rate == D("0.1000")
    assert got[6].total_discount == D("10.70")


def test_tiers(seed):
    t, rules = seed
    got = by_key(reports.customer_tiers(t, rules, shop.AS_OF), "customer_id")
    assert len(got) == 5
    assert (got[1].net_spend_in_window, got[1].orders_in_window, got[1].customer_tier) == (D("154.71"), 2, "Gold")
    assert got[3].customer_tier == "Bronze" and got[3].net_spend_in_window == D("15.99")
    assert (got[5].net_spend_in_window, got[5].orders_in_window, got[5].customer_tier) == (D("0.00"), 0, "Bronze")


def test_tiers_after_raising_gold(seed):
    t, rules = seed
    changed = rules.with_changes([("Tier_Gold_Min ", 200)])
    got = by_key(reports.customer_tiers_after_rule_change(t, rules, changed, shop.AS_OF), "customer_id")
    assert (got[1].old_tier, got[1].new_tier, got[1].moved) == ("Gold", "Silver", True)
    assert sum(1 for r in got.values() if r.moved) == 1


def test_stock_reports(spark):
    t = shop.seed(spark)
    rules = load_ruleset(t.rules)
    low = by_key(reports.low_stock_report(t.products), "product_id")
    assert set(low) == {3, 5}
    assert (low[3].severity, low[3].units_below_reorder_point) == ("LOW", 12)
    assert (low[5].severity, low[5].units_below_reorder_point) == ("OUT_OF_STOCK", 5)
    plan = by_key(reports.replenishment_plan(t.products, rules), "product_id")
    assert (plan[3].restock_by, plan[5].restock_by) == (27, 10)


def test_zero_level_restocks_one(spark):
    t = shop.tables(spark, shop.SEED_CUSTOMERS, [shop.product(9, "1.00", 0, 0)], [], [])
    plan = reports.replenishment_plan(t.products, load_ruleset(t.rules)).collect()
    assert [(r.product_id, r.restock_by, r.severity) for r in plan] == [(9, 1, "OUT_OF_STOCK")]


def test_unknown_rule_fails(spark):
    rules = spark.createDataFrame(shop.rules_rows(), schemas.RULES)
    with pytest.raises(RuleError) as err:
        resolve_rules(rules, ["tier_gold_min", "no_such_rule"])
    assert err.value.code == "UNKNOWN_RULE"
    assert {r.rule_key for r in resolve_rules(rules, [" Tier_Gold_Min"]).collect()} == {"tier_gold_min"}


def test_duplicate_rule_fails(spark):
    rows = shop.rules_rows() + [("TIER_GOLD_MIN ", D("5"), "again", shop.AS_OF)]
    with pytest.raises(RuleError) as err:
        resolve_rules(spark.createDataFrame(rows, schemas.RULES))
    assert err.value.code == "DUPLICATE_RULE"


def requests(spark, rows):
    return spark.createDataFrame(
        [(seq, cid, items, shop.AS_OF) for seq, cid, items in rows], schemas.ORDER_REQUESTS
    )


def stock_requests(spark, rows):
    return spark.createDataFrame(
        [(seq, pid, reason, change, oid, note, shop.AS_OF) for seq, pid, reason, change, oid, note in rows],
        schemas.STOCK_REQUESTS,
    )


def test_stock_changes_refuse_below_zero(spark):
    t = shop.tables(spark, [], [shop.product(1, "1.00", 10, 2)], [], [])
    res = stock_ops.record_stock_changes(
        t.products,
        stock_requests(spark, [(1, 1, "ORDER", -7, None, None), (2, 1, "ORDER", -5, None, None), (3, 1, " order", -3, None, None)]),
        t.orders,
    )
    out = by_key(res.outcome, "seq")
    assert [(out[s].error_code, out[s].balance_after) for s in (1, 2, 3)] == [(None, 3), ("NEGATIVE_STOCK", None), (None, 0)]
    assert out[3].is_low_stock is True
    assert res.products.collect()[0].stock_quantity == 0


def test_stock_change_codes(spark):
    t = shop.tables(spark, [], [shop.product(1, "1.00", 10, 2)], [shop.order(1, 1, 1, "pending")], [])
    res = stock_ops.record_stock_changes(
        t.products,
        stock_requests(
            spark,
            [
                (1, 1, "ORDER", 0, None, None),
                (2, 99, "ORDER", -1, None, None),
                (3, 1, "ORDER", None, None, None),
                (4, 1, "STOCKTAKE", 1, None, None),
                (5, 1, "ADJUSTMENT", 1, None, "x" * 256),
                (6, 1, "ORDER", -1, 42, None),
                (7, 1, "ORDER", -1, 1, None),
                (8, 1, None, 1, None, None),
            ],
        ),
        t.orders,
    )
    codes = {r.seq: r.error_code for r in res.outcome.collect()}
    assert codes == {
        1: "ZERO_CHANGE", 2: "UNKNOWN_PRODUCT", 3: "NULL_CHANGE", 4: "BAD_REASON",
        5: "NOTE_TOO_LONG", 6: "UNKNOWN_ORDER", 7: None, 8: "BAD_REASON",
    }


def test_replenish_and_adjust(spark):
    t = shop.seed(spark)
    req = stock_requests(
        spark,
        [
            (1, 4, "REPLENISHMENT", 10, None, "delivery"),
            (2, 4, "REPLENISHMENT", -50, None, None),
            (3, 6, "ADJUSTMENT", -2, None, "damaged"),
            (4, 6, "ADJUSTMENT", -2, None, None),
            (5, 6, "ADJUSTMENT", -2, None, "\t"),
            (6, 6, "ADJUSTMENT", -2, None, "   "),
        ],
    )
    rep = by_key(stock_ops.replenish_stock(t.products, req).outcome, "seq")
    assert (rep[1].balance_after, rep[2].error_code) == (39, "BAD_QUANTITY")
    adj = by_key(stock_ops.adjust_stock(t.products, req).outcome, "seq")
    assert adj[3].balance_after == 91
    assert adj[4].error_code == "NOTE_REQUIRED" and adj[6].error_code == "NOTE_REQUIRED"
    assert adj[5].error_code is None and adj[5].balance_after == 89
