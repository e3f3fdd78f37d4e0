"""Stream jobs equal their batch jobs and survive a restart from their checkpoint."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from kassa.operators import stock as stock_ops
from kassa.sources.tables import load_tables, read_feed


@pytest.fixture(scope="module")
def shop_tables(spark, sf0001):
    return load_tables(spark, sf0001)


def fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def split_feed(spark, base, name, parts):
    """Write a feed as several files in seq ranges: one micro-batch per file."""
    feed = read_feed(spark, base, name)
    target = fresh("feed-")
    seqs = sorted(r.seq for r in feed.select("seq").collect())
    cuts = [seqs[len(seqs) * i // parts] for i in range(1, parts)]
    edges = [None, *cuts, None]
    for i in range(parts):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("seq") >= edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("seq") < edges[i + 1])
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, f"part{i}"))
    return target


def test_stock_changes_without_an_order_are_spread_over_tasks(spark):
    requests = spark.range(1, 1001).select(F.col("id").alias("seq"), F.when(F.col("id") <= 3, F.col("id")).alias("order_id"))
    orders = spark.createDataFrame([(0,), (1,), (2,)], "order_id long")
    # As in a stream: no adaptive plans, and too many orders for a broadcast.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = stock_ops.with_known_orders(requests, orders).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(rows) == 1000 and {r.seq for r in rows if r._known_order} == {1, 2}
    per_task = [sum(r.task == task for r in rows if r.order_id is None) for task in {r.task for r in rows}]
    assert len(per_task) > 1 and max(per_task) < 500


class KeptState:
    """The stored state of one group between two micro-batches."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value
