"""Discount scenarios equal the order summary under the changed rules; reports and SQL views agree."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kassa.functions.rules import load_ruleset
from kassa.operators import stock
from kassa.plans import catalog, jobs, reports, sales
from kassa.sources.tables import load_tables
from tests import shop


def test_scenarios_equal_the_summary_under_their_rules(spark, sf0001):
    t = load_tables(spark, sf0001)
    rules = load_ruleset(t.rules)
    scenarios = jobs.DEFAULT_SCENARIOS + [("tiers only", [("tier_gold_min", 1)]), ("spend_t1_min=1", [("spend_t1_min", 1)])]
    got = sales.discount_scenarios(t, rules, scenarios).collect()

    def by_month(changed):
        summary = reports.order_summary(t, changed).groupBy(F.trunc("order_date", "month").alias("month"))
        sums = summary.agg(
            F.count("*"), F.sum("bulk_discount_amount"), F.sum("order_discount_amount"), F.sum("charged_amount")
        )
        return {r[0]: tuple(r)[1:] for r in sums.collect()}

    current = by_month(rules)
    for name, changes in scenarios:
        want = by_month(rules.with_changes(changes))
        mine = {r.month: r for r in got if r.scenario == name}
        assert {m: tuple(r)[2:6] for m, r in mine.items()} == want
        assert all(r.difference == want[m][3] - current[m][3] for m, r in mine.items())
        changes_prices = name not in ("current", "tiers only")
        assert any(r.difference for r in mine.values()) == changes_prices


def test_partners_of_a_small_shop(spark):
    got = sales.bought_together(shop.seed(spark), 1).collect()
    # Order 1 and 6 hold products 1 and 2; the cancelled order 4 does not count.
    assert sorted(map(tuple, got)) == [(1, 2, 1, 3, 2, 2 / 3), (2, 1, 1, 2, 2, 1.0)]


def test_restock_of_everything_low(spark):
    t = shop.seed(spark)
    outcome, movements, products = stock.replenish_all(t.products, load_ruleset(t.rules), "weekly", dt.datetime(2024, 7, 1))
    # Twice the reorder level less the stock, for the two products at or below their level.
    assert {r.product_id: (r.previous_stock, r.restocked_by, r.new_stock, r.status) for r in outcome.collect()} == {
        3: (3, 27, 30, "OK"),
        5: (0, 10, 10, "OK"),
    }
    assert {(r.product_id, r.change_amount, r.balance_after) for r in movements.collect()} == {(3, 27, 30), (5, 10, 10)}
    assert {r.product_id: r.stock_quantity for r in products.collect()} == {1: 47, 2: 27, 3: 30, 4: 29, 5: 10, 6: 93}


def test_headers_that_no_longer_match_their_lines(spark):
    t = shop.seed(spark)
    headers = spark.createDataFrame(
        [(1, D("61.49")), (2, D("20.00")), (3, None), (99, D("5.00"))], "order_id bigint, subtotal_amount decimal(10,2)"
    )
    got = reports.order_subtotal_reconciliation(headers, t.lines).collect()
    # Orders without a stored subtotal or without lines are not compared.
    assert list(map(tuple, got)) == [(2, D("20.00"), D("25.00"), D("-5.00"), 1)]


def test_reports_and_rules_from_sql(spark):
    t = shop.seed(spark)
    rules = load_ruleset(t.rules)
    names = catalog.register_sql(spark, t, rules, shop.AS_OF, prefix="sales_test_")
    assert len(names) == 13
    value = spark.sql("SELECT sales_test_get_rule(' Tier_Gold_Min ')").first()[0]
    assert value == D("100.0000")
    tiers = spark.sql("SELECT customer_id, customer_tier FROM sales_test_v_customer_tiers").collect()
    want = {r.customer_id: r.customer_tier for r in reports.customer_tiers(t, rules, shop.AS_OF).collect()}
    assert dict(map(tuple, tiers)) == want and want[1] == "Gold"
    low = spark.sql("SELECT product_id FROM sales_test_v_low_stock ORDER BY product_id").collect()
    assert [r[0] for r in low] == [3, 5]
