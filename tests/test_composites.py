"""Laws of the composite jobs on the smallest export folder."""

import os
import tempfile
import time
from collections import defaultdict

from pyspark.sql import functions as F

from kassa.plans import jobs
from kassa.plans.daily import store_tables
from kassa.sources.tables import load_tables, read_feed
from tests.test_serial_models import serial_allocation


def test_rejection_summary_covers_every_request(spark, sf0001):
    rows = jobs.request_rejection_summary(spark, sf0001).collect()
    per_feed = defaultdict(int)
    shares = defaultdict(float)
    for r in rows:
        per_feed[r.feed] += r.requests
        shares[r.feed] += r.share
    for feed in ("order_requests", "status_changes", "stock_requests", "return_requests", "cancel_requests", "line_changes"):
        assert per_feed[feed] == read_feed(spark, sf0001, feed).count(), feed
        assert abs(shares[feed] - 1.0) < 1e-9


def test_stockout_demand_matches_serial_allocation(spark, sf0001):
    t = load_tables(spark, sf0001)
    items = jobs._valid_items(spark, sf0001, t).collect()
    stock = {r.product_id: r.stock_quantity for r in t.products.collect()}
    reqs = defaultdict(dict)
    for r in items:
        reqs[r.seq][r.product_id] = r.quantity
    verdicts = serial_allocation(stock, reqs)
    blocked = defaultdict(lambda: [0, 0])
    taken = defaultdict(int)
    for seq, (ok, short) in verdicts.items():
        if ok:
            for p, q in reqs[seq].items():
                taken[p] += q
        else:
            blocked[short[0]][0] += 1
            blocked[short[0]][1] += short[1]
    got = {r.product_id: r for r in jobs.stockout_demand_report(spark, sf0001).collect()}
    assert set(got) == set(blocked)
    for p, (n, units) in blocked.items():
        assert (got[p].blocked_requests, got[p].units_asked, got[p].stock_left) == (n, units, stock[p] - taken[p])


def test_daily_run_moves_stock_only_through_the_ledger(spark, sf0001):
    out = tempfile.mkdtemp(prefix="kassa-daily-")
    published = jobs.daily_order_lifecycle(spark, sf0001, out_dir=out).collect()
    assert {r.step for r in published} >= {"1_line_edits", "6_stock_changes", "reports"}
    before = load_tables(spark, sf0001)
    after_products = spark.read.parquet(f"{out}/6_stock_changes/products")
    after_ledger = spark.read.parquet(f"{out}/6_stock_changes/ledger")
    assert after_ledger.select("log_id").distinct().count() == after_ledger.count()
    # Edited orders keep the amounts that the edits gave them.
    edited = {r.order_id: r.total_amount for r in jobs.apply_line_changes_batch(spark, sf0001).collect()}
    charged = {r.order_id: r.charged_amount for r in spark.read.parquet(f"{out}/reports/order_summary").collect()}
    both = edited.keys() & charged.keys()
    assert both and {i: edited[i] for i in both} == {i: charged[i] for i in both}
    old_ids = before.ledger.select("log_id")
    new_rows = after_ledger.join(old_ids, "log_id", "left_anti")
    moved = new_rows.groupBy("product_id").agg(F.sum("change_amount").alias("moved"))
    delta = (
        after_products.select("product_id", F.col("stock_quantity").alias("new"))
        .join(before.products.select("product_id", F.col("stock_quantity").alias("old")), "product_id")
        .join(moved, "product_id", "left")
        .filter(F.col("new") - F.col("old") != F.coalesce("moved", F.lit(0)))
    )
    assert delta.count() == 0
    assert new_rows.filter(F.col("balance_after") < 0).count() == 0 or before.products.filter(
        F.col("stock_quantity") < 0
    ).count() > 0


def test_tables_of_a_step_are_stored_at_the_same_time(spark):
    meeting = tempfile.mkdtemp(prefix="kassa-meeting-")

    def table(own, other):
        def wait(batches):
            open(os.path.join(meeting, own), "w").close()
            until = time.time() + 60
            while not os.path.exists(os.path.join(meeting, other)):
                assert time.time() < until, f"{other} was not written beside {own}"
                time.sleep(0.05)
            yield from batches

        return spark.range(0, 3, 1, 1).mapInPandas(wait, "id long")

    paths = store_tables({"a": table("a", "b"), "b": table("b", "a")}, tempfile.mkdtemp(prefix="kassa-stored-"))
    assert {name: spark.read.parquet(path).count() for name, path in paths.items()} == {"a": 3, "b": 3}


def test_restated_revenue_follows_the_edits(spark, sf0001):
    months = jobs.restate_revenue_after_edits(spark, sf0001).collect()
    before = {r.order_id: r for r in jobs.order_summary(spark, sf0001).collect()}
    edited = {r.order_id for r in jobs.apply_line_changes_batch(spark, sf0001).collect()} & before.keys()
    assert sum(r.orders for r in months) == len(before)
    assert sum(r.edited_orders for r in months) == len(edited) > 0
    assert sum(r.net_before for r in months) == sum(r.net_amount for r in before.values() if r.net_amount is not None)
    assert all(r.difference == r.net_after - r.net_before for r in months)
    assert any(r.difference for r in months) and all(r.edited_orders for r in months if r.difference)
