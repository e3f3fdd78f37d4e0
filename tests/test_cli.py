"""The command-line entry point runs a job and writes its result."""

import os
import tempfile

from kassa.__main__ import job_names, main
from kassa.plans.publish import OUTPUT_CONF


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"customer_tiers", "place_orders_batch", "nightly_quality_audit", "order_intake_stream"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_cli_writes_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="kassa-cli-")
    try:
        assert main(["low_stock_report", sf0001, "--output", out]) == 0
    finally:
        spark.conf.unset(OUTPUT_CONF)
    result = spark.read.parquet(os.path.join(out, "low_stock_report", "result"))
    assert result.columns[:2] == ["product_id", "name"]
    assert result.count() == spark.read.parquet(os.path.join(sf0001, "shop_products.parquet")).dropDuplicates(
        ["product_id"]
    ).filter("stock_quantity <= reorder_level").count()
