"""Jobs write their tables, and reruns add nothing twice."""

import tempfile

import pytest
from pyspark.sql import functions as F

from kassa.plans import jobs
from kassa.plans.publish import OUTPUT_CONF, output_root
from kassa.sources import ledger_sink


@pytest.fixture()
def out_dir(spark):
    path = tempfile.mkdtemp(prefix="kassa-publish-")
    spark.conf.set(OUTPUT_CONF, path)
    yield path
    spark.conf.unset(OUTPUT_CONF)


def test_stock_job_writes_and_replays(spark, sf0001, out_dir):
    first = jobs.record_stock_changes_batch(spark, sf0001).collect()
    jobs.record_stock_changes_batch(spark, sf0001).collect()
    accepted = sum(1 for r in first if r.error_code is None)
    exported = spark.read.parquet(f"{sf0001}/stock_ledger.parquet")
    ledger = ledger_sink.read_ledger(exported, f"{out_dir}/record_stock_changes/ledger")
    assert ledger.filter(F.col("batch_id") == "record_stock_changes").count() == accepted
    assert ledger.filter("batch_id IS NULL").count() == exported.select("log_id").distinct().count()
    assert ledger.select("log_id").distinct().count() == ledger.count()
    products = spark.read.parquet(f"{out_dir}/record_stock_changes/products")
    assert products.filter(F.col("stock_quantity") < 0).count() <= spark.read.parquet(
        f"{sf0001}/shop_products.parquet"
    ).filter(F.col("stock_quantity") < 0).count()


def test_history_import_ends_at_stored_balance(spark, sf0001, out_dir):
    jobs.import_order_history(spark, sf0001).collect()
    sink = spark.read.parquet(f"{out_dir}/import_order_history/ledger").filter(F.col("batch_id") == "import_order_history")
    last = sink.groupBy("product_id").agg(F.max_by("balance_after", "log_id").alias("b"))
    stored = spark.read.parquet(f"{sf0001}/shop_products.parquet").dropDuplicates(["product_id"])
    joined = last.join(stored, "product_id")
    assert joined.filter(F.col("b") != F.col("stock_quantity")).count() == 0
    assert spark.read.parquet(f"{out_dir}/import_order_history/order_lines").count() > 0


def test_lifecycle_jobs_write(spark, sf0001, out_dir):
    jobs.cancel_orders_batch(spark, sf0001).collect()
    jobs.return_order_lines_batch(spark, sf0001).collect()
    jobs.place_orders_batch(spark, sf0001).collect()
    exported = spark.read.parquet(f"{sf0001}/stock_ledger.parquet")
    for job in ("cancel_orders", "return_order_lines", "place_orders"):
        ledger = ledger_sink.read_ledger(exported, f"{out_dir}/{job}/ledger")
        assert {r.batch_id for r in ledger.select("batch_id").distinct().collect()} == {None, job}
        assert ledger.select("log_id").distinct().count() == ledger.count()
        # Only the job's own rows are stored: the history is not copied.
        assert {r.batch_id for r in spark.read.parquet(f"{out_dir}/{job}/ledger").collect()} == {job}
    rejected = spark.read.parquet(f"{out_dir}/place_orders/rejected").filter("error_code = 'INSUFFICIENT_STOCK'")
    assert rejected.filter("error_detail IS NULL OR error_detail NOT LIKE 'product %: asked %, available %'").isEmpty()
    assert spark.read.parquet(f"{out_dir}/place_orders/orders").count() > 0


def test_jobs_write_without_a_setting(spark, sf0001):
    jobs.apply_line_changes_batch(spark, sf0001).collect()
    lines = spark.read.parquet(f"{output_root(spark)}/apply_line_changes/lines")
    assert lines.filter("created_at IS NULL OR updated_at IS NULL").isEmpty()


def test_batches_in_one_sink_never_share_ids(spark, sf0001, tmp_path):
    sink = str(tmp_path / "ledger")

    def append(batch):
        return {(r.log_id, r.batch_id) for r in jobs.append_ledger_batch(spark, sf0001, batch, sink).collect()}

    first, both = append("a"), append("b")
    assert first < both
    assert len({log_id for log_id, _ in both}) == len(both)
    assert append("b") == both
