"""Linking documents whose sets of word n-grams are nearly equal.

Every global order of all n-grams gives each set a first n-gram, and two sets
with similarity s share it with probability s.  Documents become candidates
only where they share their first n-grams under several orders at once, and
there are enough such groups of orders that a pair at the threshold is missed
less than once in a billion.  Candidates are then compared exactly, set against
set, inside groups that cannot have links to the outside.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kassa.llm.components import connected_components
from kassa.llm.rows import batches_of, rows_of
from kassa.llm.scratch import stored
from kassa.session import ship_package

NGRAM_WORDS = 5
PERCENT = 80
ORDERS_SHARED = 6
MISSED = 1e-9
BLOCK_BYTES = 64 << 20
#: Size of the bitmap of candidates that is sent to all tasks: at most a million 64-bit words.
BITMAP_BITS = 1 << 26

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

SIGNATURE = "struct<n_shingles:bigint,same:binary,groups:array<bigint>>"
_SIGNATURE = pa.struct([("n_shingles", pa.int64()), ("same", pa.binary()), ("groups", pa.list_(pa.int64()))])


class Shingler:
    """Hashes all word n-grams of a text at once, as stretches of its bytes."""

    def __init__(self, words: int):
        self.words = words
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size, _INVERSE, np.uint64))

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes; A-Z and a-z are the same, as is all white space."""
        raw = np.frombuffer((text or b"").translate(_PLAIN).rstrip(), np.uint8)
        word = np.concatenate(([False], raw != 32, [False]))
        starts = np.flatnonzero(word[1:-1] & ~word[:-2])
        if not len(starts):
            return np.zeros(0, np.uint64)
        raw = raw[word[1:-1] | word[:-2]]  # one blank between words
        ends = np.flatnonzero(np.append(raw, np.uint8(32)) == 32)
        starts = np.concatenate(([0], ends[:-1] + 1))
        if len(raw) >= len(self.powers):
            self._grow(2 * len(raw))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(raw * self.powers[: len(raw)])))
        span = min(self.words, len(ends))
        first, last = starts[: len(ends) - span + 1], ends[span - 1 :]
        hashes = (sums[last] - sums[first]) * self.inverses[first]
        return np.unique(hashes ^ (hashes >> np.uint64(29)))


class Orders:
    """Global orders of n-grams, in groups that a candidate pair must share as a whole."""

    def __init__(self, percent: int, shared: int, missed: float = MISSED):
        together = (percent / 100) ** shared
        groups = 1 if together >= 1 else math.ceil(math.log(missed) / math.log(1 - together))
        random = np.random.default_rng(1)
        self.shape = (groups, shared)
        self.flips, self.factors = random.integers(0, 1 << 32, (2, groups * shared), np.uint32)
        self.factors |= np.uint32(1)
        self.mixers = random.integers(0, 1 << 63, shared, np.uint64) | np.uint64(1)

    def groups(self, hashes: np.ndarray) -> np.ndarray:
        """For each group of orders, one number for the first n-grams under all of them."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        first = np.full(len(self.flips), np.uint32(0xFFFFFFFF))
        for at in range(0, len(short), 2048):
            ranks = (short[at : at + 2048] ^ self.flips) * self.factors
            first = np.minimum(first, ranks.min(axis=0))
        mixed = (first.reshape(self.shape).astype(np.uint64) * self.mixers).sum(axis=1, dtype=np.uint64)
        return (mixed ^ np.arange(self.shape[0], dtype=np.uint64) * _BASE).view(np.int64)


def signature_of(docs: DataFrame, text: Column, words: int, orders: Orders) -> Column:
    """Size of ``text``'s set, a digest that equal sets share, and its candidate groups."""
    ship_package(docs.sparkSession)

    def signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for texts in batches:
            found = []
            for value in texts:
                hashes = shingler.shingles(value.as_py())
                same = hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None
                found.append((len(hashes), same, orders.groups(hashes) if len(hashes) else []))
            columns = zip(*found, strict=True) if found else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _SIGNATURE, strict=True)], fields=list(_SIGNATURE)
            )

    return F.arrow_udf(signatures, SIGNATURE)(text.cast("binary"))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set, equal for sets that links connect.

    A set is compared with all others at once, by counting shared n-grams in an
    inverted index.  Sets inside the largest group so far are skipped: a link
    between two groups has an end outside the largest one and is found there.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(np.bincount(token))
    counts = np.diff(ends, prepend=0)
    tokens = np.split(token, np.cumsum(sizes)[:-1])
    label, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        outside = np.flatnonzero(waiting & (label != np.bincount(label).argmax()))
        if not len(outside):
            return label
        one = outside[0]
        waiting[one] = False
        own = tokens[one]
        lengths = counts[own]
        places = np.repeat(ends[own] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[one] - shared)
        joined = np.unique(label[linked])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (node, root) with their texts.

    Documents first have to hit a bitmap of the members' hashed ids, so that few
    other texts are shuffled.  The bitmap has a fixed size: with very many members it
    only lets more texts through.
    """

    def place(node: Column) -> tuple[Column, Column]:
        bit = F.xxhash64(node).bitwiseAND(F.lit(BITMAP_BITS - 1))
        return F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int"))

    word, bit = place(F.col("node"))
    bitmap = members.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    word, bit = place(F.col("doc_id"))
    likely = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"), word.alias("word"), bit.alias("bit"))
        .join(F.broadcast(bitmap), "word")
        .filter(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    )
    return likely.join(members, F.col("doc_id") == F.col("node")).select("root", "node", "text")


def exact_links(docs: DataFrame, candidates: DataFrame, words: int, percent: int, block_bytes: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the documents of each candidate group as all their links would.

    A group whose texts exceed ``block_bytes`` is dealt into blocks, and every
    two blocks meet in one task, so the texts in a task stay bounded.
    """
    members = stored(candidates.select("node", "root").union(candidates.select("root", "root").distinct()))
    texts = stored(texts_of(docs, members))
    blocks = texts.groupBy("root").agg(F.ceil(F.sum(F.octet_length("text")) / block_bytes).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int")
    dealt = (
        texts.join(blocks, "root")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
        .select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "text")
    )
    node = texts.schema["node"].dataType.simpleString()
    schema = f"a {node}, b {node}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def rows(found: Iterator[dict]) -> Iterator[dict]:
        shingler = Shingler(words)
        for _, group in groupby(found, key=lambda r: (r["root"], r["low"], r["high"])):
            nodes, sets = [], []
            for row in group:
                nodes.append(row["node"])
                sets.append(shingler.shingles(row["text"]))
            labels = link_sets(sets, percent)
            for place, label in enumerate(labels):
                if nodes[place] != nodes[label]:
                    yield {"a": nodes[place], "b": nodes[label]}

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(rows(rows_of(batches)), arrow_schema)

    ordered = dealt.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "node")
    return ordered.mapInArrow(linked, schema)


def near_duplicate_components(
    docs: DataFrame,
    words: int = NGRAM_WORDS,
    percent: int = PERCENT,
    orders_shared: int = ORDERS_SHARED,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Near duplicates among ``docs`` (doc_id, text): one row per input row.

    Two documents are linked when their sets of ``words``-word n-grams have a
    Jaccard similarity of at least ``percent`` per cent.  ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included;
    ``n_shingles`` is the size of its set.

    A text of fewer words is one n-gram.  Null texts and texts without words have
    an empty set and are linked with nothing.  Rows that repeat a ``doc_id`` are
    one document.  Other columns are not read.

    Equal sets are represented by one document throughout, so a text with many
    copies costs no more than one.
    """
    orders = Orders(percent, orders_shared)
    signed = stored(
        docs.select("doc_id", signature_of(docs, F.col("text"), words, orders).alias("s")).select("doc_id", "s.*")
    )
    classes = stored(
        signed.filter("same IS NOT NULL")
        .groupBy("same")
        .agg(F.min("doc_id").alias("node"), F.first("groups").alias("groups"))
    )
    keyed = classes.select("node", F.explode("groups").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    candidates = connected_components(keyed.join(shared, "key").select(F.col("node").alias("a"), "b"))
    links = exact_links(docs, candidates, words, percent, block_bytes)
    roots = connected_components(links)
    classes = stored(
        classes.select("same", "node")
        .join(roots, "node", "left")
        .select("same", F.coalesce("root", "node").alias("component_id"))
    )
    return signed.join(classes, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
