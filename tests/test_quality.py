"""Injected faults are reported under the right rule (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F
from kassa.operators import deletes
from kassa.sources import schemas
from tests import shop


def findings(df):
    return {(r.table_name, r.row_key, r.rule) for r in df.collect()}


def test_guarded_deletes(spark):
    t = shop.seed(spark)
    t = t.with_(ledger=spark.createDataFrame([shop.ledger_row(1, 1, 50, 50, "INITIAL"), shop.ledger_row(2, 1, -1, 49, "ORDER", oid=1)], schemas.LEDGER))
    keys = spark.createDataFrame([(1,), (5,), (77,)], "k bigint")
    out = {r.row_key: (r.outcome, r.rule) for r in deletes.delete_rows(t, "shop_customers", keys).outcome.collect()}
    assert out == {1: ("REFUSED", "fk_orders_customer"), 5: ("DELETED", None), 77: ("UNKNOWN", None)}
    res = deletes.delete_rows(t, "shop_orders", spark.createDataFrame([(1,), (3,)], "k bigint"))
    out = {r.row_key: (r.outcome, r.rule, r.lines_removed) for r in res.outcome.collect()}
    assert out == {1: ("REFUSED", "fk_logs_order", 0), 3: ("DELETED", None, 1)}
    assert res.tables["order_lines"].filter("order_id = 3").count() == 0
    out = {r.row_key: (r.outcome, r.rule) for r in deletes.delete_rows(t, "shop_products", spark.createDataFrame([(1,), (3,), (4,)], "k bigint")).outcome.collect()}
    assert out == {1: ("REFUSED", "fk_od_product"), 3: ("DELETED", None), 4: ("REFUSED", "fk_od_product")}
    out = {r.row_key: r.rule for r in deletes.delete_rows(t, "stock_ledger", spark.createDataFrame([(1,)], "k bigint")).outcome.collect()}
    assert out == {1: "LEDGER_DELETED"}


def test_edits_and_removals_between_ledger_snapshots(spark, sf0001):
    import pandas as pd

    from kassa.plans import jobs

    def rows(table):
        frame = pd.read_parquet(f"{sf0001}/{table}.parquet").drop_duplicates("log_id").astype(object)
        return {r["log_id"]: r for r in frame.where(frame.notna(), None).to_dict("records")}

    before, after = rows("stock_ledger"), rows("stock_ledger_after")
    expected = {}
    for log_id, old in before.items():
        new = after.get(log_id)
        if new != old:
            changed = [c for c in old if old[c] != new[c]] if new else []
            code = "LEDGER_EDITED" if new else "LEDGER_DELETED"
            units = new["change_amount"] if new else None
            expected[log_id] = (code, changed, old["product_id"], old["change_amount"], units)
    got = jobs.ledger_snapshot_after(spark, sf0001)
    assert got.columns == ["log_id", "error_code", "changed_columns", "product_id", "units_before", "units_after"]
    assert {r.log_id: tuple(r)[1:] for r in got.collect()} == expected
    assert len(expected) > 3
