"""Connected components of links between documents, as joins over tables of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node but the roots.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't matter.
    Each round points every node and its neighbours to the smallest of them,
    until only links to roots are left; the rounds grow with the logarithm of
    the longest chain.  Links never leave the executors.
    """
    links, before = stored(_down(links, F.greatest("a", "b"), F.least("a", "b"))), None
    while (now := _fingerprint(links)) != before:
        links, before = stored(_point_down(_point_across(links))), now
    return links


def _down(links: DataFrame, node: Column, root: Column) -> DataFrame:
    return links.select(node.alias("node"), root.alias("root")).filter("node > root").distinct()


def _point_across(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.union(links.select("root", "node"))
    smallest = both.groupBy("node").agg(F.min("root").alias("low"))
    larger = both.join(smallest, "node").filter("root > node")
    return _down(larger, F.col("root"), F.least("low", "node"))


def _point_down(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("node").agg(F.min("root").alias("low"))
    near = links.join(smallest, "node")
    return _down(near.select("node", "low").union(near.select("root", "low")), F.col("node"), F.col("low"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
