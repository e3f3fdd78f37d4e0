"""A manifest that proves every row of a dataset: one Merkle tree per source, and one over the sources.

Each document is a leaf.  Its place in its source's tree is the number of ids
below its own, which a compressed bitmap answers without sorting the documents:
only the 64-bit words that hold an id are kept, each with the number of leaves
before it.  The documents then fill the slots of fixed blocks of leaves, and
every block is reduced over several levels in one task.  Going back down, each
block hands its leaves the siblings on their way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kassa.llm.rows import batches_of, rows_of
from kassa.llm.scratch import stored
from kassa.operators.ids import dense_rank_ids
from kassa.operators.running import running_sums
from kassa.session import ship_package

#: Nodes that are hashed into one, and the levels that one task reduces at once.
ARITY = 3
LEVELS = 8

PROOF = "array<struct<before:string,after:string>>"
NODE = "tree bigint, at bigint, total bigint, digest string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: each its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def document_digest(text: Column | str = "text") -> Column:
    """The leaf of a document, or what it would be with another ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when it is hashed with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest for all siblings of ``proof``, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Number each source (``tree``), its leaves (``at``, from 0) and say how many it has (``total``).

    ``leaves`` has the columns ``branch`` (the source as a string that is never
    null), ``id``, ``leaf`` and ``row``, which is unique.
    """
    word, place = F.shiftright("id", 6), "CAST(id & 63 AS INT)"
    leaves = leaves.withColumn("word", word)
    bitmaps = stored(
        leaves.groupBy("branch", "word").agg(
            F.bit_or(F.expr(f"shiftleft(1L, {place})")).alias("bits"), F.count(F.lit(1)).alias("leaves")
        )
    )
    trees = dense_rank_ids(bitmaps.groupBy("branch").agg(F.sum("leaves").alias("total")), ["branch"], "tree", start=-1)
    directory = running_sums(bitmaps, "branch", ["word"], {"earlier": F.col("leaves")}, inclusive=False)
    found = leaves.join(directory.join(trees, "branch"), ["branch", "word"])
    below = F.expr(f"bit_count(bits & ~shiftleft(-1L, {place}))")
    placed = found.withColumn("at", F.col("earlier") + below)
    repeated = F.col("leaves") > F.expr("bit_count(bits)")
    if not bitmaps.filter(repeated).isEmpty():
        placed = placed.filter(~repeated).unionByName(_repeated_places(stored(found.filter(repeated))))
    return placed.drop("branch", "id", "row", "word", "bits", "leaves", "earlier")


def _repeated_places(found: DataFrame) -> DataFrame:
    """The same for words of a bitmap in which an id occurs more than once: a bit can't count those."""
    numbered = dense_rank_ids(found, ["branch", "word", "id", "leaf", "row"], "number")
    first = numbered.groupBy("branch", "word").agg(F.min("number").alias("first"))
    counted = numbered.join(first, ["branch", "word"])
    return counted.withColumn("at", F.col("earlier") + F.col("number") - F.col("first")).drop("number", "first")


def _levels(nodes: list[str], total: int, most: int) -> list[list[str]]:
    """A block's nodes level by level, ``most`` levels up or to the root of a tree of ``total`` nodes."""
    levels = [nodes]
    while total > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
        total = -(-total // ARITY)
    return levels


def _by_block(rows: DataFrame, schema: str, result: Callable[[list[dict]], Iterator[dict]], *first: Column) -> DataFrame:
    """Apply ``result`` to the rows of each block of each tree, sorted by ``first`` and their place."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(rows_of(batches), key=lambda r: (r["tree"], r["block"]))
        return batches_of((row for _, group in grouped for row in result(list(group))), arrow_schema)

    ordered = rows.repartition("tree", "block").sortWithinPartitions("tree", "block", *first, "at")
    return ordered.mapInArrow(blocks, schema)


def _block(levels: int) -> Column:
    return F.expr(f"at DIV {ARITY**levels}").alias("block")


def _reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each block of ``nodes``."""

    def top(block: list[dict]) -> Iterator[dict]:
        one = block[0]
        node = _levels([r["digest"] for r in block], one["total"], levels)[-1][0]
        yield {"tree": one["tree"], "at": one["block"], "total": -(-one["total"] // ARITY**levels), "digest": node}

    return _by_block(nodes.select("tree", "at", "total", "digest", _block(levels)), NODE, top)


def _up(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tables above them, until each tree has one node."""
    tables = [nodes]
    while len(tables) == 1 or (tables[-1].agg(F.max("total")).first()[0] or 0) > 1:
        tables.append(stored(_reduced(tables[-1], levels)))
    return tables


def _down(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the proof of each; ``above`` has ``proof`` and ``subroot`` of each of their blocks."""
    columns = [f for f in nodes.schema if f.name not in ("proof", "subroot")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + f", proof {PROOF}, subroot string"

    def proved(block: list[dict]) -> Iterator[dict]:
        head, rows = block[0], block[1:]
        tree = _levels([r["digest"] for r in rows], rows[0]["total"], levels)
        proofs = [head["proof"]]
        for level in reversed(tree[:-1]):
            below = []
            for i in range(len(level)):
                run = i - i % ARITY
                side = {"before": "".join(level[run:i]), "after": "".join(level[i + 1 : run + ARITY])}
                below.append([side, *proofs[i // ARITY]])
            proofs = below
        for row, proof in zip(rows, proofs, strict=True):
            yield row | {"proof": proof, "subroot": head["subroot"]}

    heads = above.select("tree", F.col("at").alias("block"), "proof", "subroot")
    together = nodes.select("*", _block(levels)).unionByName(heads, allowMissingColumns=True)
    return _by_block(together, schema, proved, F.col("proof").isNull())


def manifest(docs: DataFrame, carried: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """The Merkle tree of ``docs`` (doc_id, source, lang, n_chars, text): one row per row.

    Within a source, leaves ascend by ``doc_id``; every three nodes in a row
    become one (the last ones may be fewer) until a single node is left, the
    ``subroot``.  The subroots, ordered by source, lead to ``root`` in the same way.
    ``proof`` lists, from the leaf up, what stands ``before`` and ``after`` it
    among the nodes hashed together; :func:`folded` gives the root from it.

    Rows without a source form a source of their own, which comes first.  Rows
    without a ``doc_id`` come first in their source.  Rows that repeat a
    ``doc_id`` are leaves of their own, ordered by their digest.  An empty table has
    no rows.  Of other columns, only the ``carried`` ones are read; their names
    must differ from the result's.
    """
    leaves = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")).alias("branch"),
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"),
            document_digest().alias("leaf"),
            F.monotonically_increasing_id().alias("row"),
            *carried,
        )
    )
    placed = stored(leaf_places(leaves).withColumnRenamed("leaf", "digest"))
    subtrees = _up(placed, levels)
    subroots = subtrees[-1]
    one, number = F.lit(0).cast("bigint"), F.lit(subroots.count()).cast("bigint")
    top = _up(subroots.select(one.alias("tree"), F.col("tree").alias("at"), number.alias("total"), "digest"), levels)
    root = top[-1].first()
    above = top[-1].select("*", F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"))
    for nodes in reversed(top[:-1]):
        above = _down(nodes, above, levels)
    above = stored(above.select(F.col("at").alias("tree"), one.alias("at"), "proof", F.col("digest").alias("subroot")))
    for nodes in reversed(subtrees[:-1]):
        above = _down(nodes, above, levels)
    root = F.lit(root and root["digest"]).cast("string")
    return above.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "proof", *carried)
