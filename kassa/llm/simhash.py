"""Near duplicates by SimHash: fingerprints that differ in a few bits only.

All fingerprints form a binary trie.  Joining it with itself walks pairs of its
nodes together: a step down adds one to a pair's errors where the two take
different branches, and a pair is given up once its errors exceed the budget.

Spark deals the walk out in cells.  Of four parts of the bits, two fingerprints
with at most three differing bits agree on one, so each fingerprint goes to four
cells, one for each part's bits, and every link is found in one of them.  A cell
with too many members is dealt out again by the bits that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.scratch import stored
from kassa.llm.words import plain_words, stretches
from kassa.session import ship_package

SHINGLE_WORDS = 3
DIFFERING_BITS = 3
SEED = 42
BITS = 64

#: Fingerprints in a cell beyond which it is dealt out again (8 or more), and those that a task joins at once.
CELL = 1 << 18
TOGETHER = 1 << 16
#: Node pairs held at once on one level of the walk.
FRONTIER = 1 << 20

_SIGN = np.uint64(1 << 63)


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of all shingles of ``words`` words, repeats included, in arrays of a bounded size.

    A text of fewer words is one shingle, one without words has none.
    """
    last: list[bytes] = []
    found = False
    for piece in stretches(text):
        own = last + plain_words(piece)
        shingles = map(b" ".join, zip(*(own[i:] for i in range(words)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        if len(hashes):
            found = True
            yield hashes
        last = own[max(0, len(own) - words + 1) :]
    if last and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(last), SEED)], np.uint64)


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes; 0 without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text or b"", words):
        for at in range(0, len(hashes), 1 << 14):
            part = hashes[at : at + (1 << 14)].astype(">u8")
            ones += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
            total += len(part)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint_of(docs: DataFrame, text: Column, words: int) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return F.arrow_udf(fingerprints, "bigint")(text.cast("binary"))


def parts_of_open_bits(fixed: int, parts: int) -> list[int]:
    """``fixed`` bits (a signed mask) with each of ``parts`` shares of the other bits added."""
    open_bits = [b for b in range(BITS) if not fixed >> b & 1]
    masks = [fixed | sum(1 << int(b) for b in share) for share in np.array_split(open_bits, parts)]
    return [((m + (1 << 63)) & ((1 << 64) - 1)) - (1 << 63) for m in masks]


def cells(prints: DataFrame, differing: int, cell: int = CELL) -> DataFrame:
    """Deal distinct fingerprints (``print``) to cells (``fixed``, ``same``) in which all close pairs meet.

    The members of a cell agree on the bits ``fixed``; these are ``same``.
    """
    fixed, waiting, ready = [0], prints.select("print", F.lit(0).cast("bigint").alias("fixed")), None
    while True:
        finer = {m: parts_of_open_bits(m, differing + 1) for m in fixed}
        masks = F.create_map(*[F.lit(v).cast("bigint") if isinstance(v, int) else F.array(*[F.lit(m).cast("bigint") for m in v]) for pair in finer.items() for v in pair])
        dealt = waiting.select("print", F.explode(masks[F.col("fixed")]).alias("fixed")).withColumn(
            "same", F.col("print").bitwiseAND(F.col("fixed"))
        )
        crowded = stored(dealt.groupBy("fixed", "same").count().filter(F.col("count") > cell).select("fixed", "same"))
        if crowded.isEmpty():
            return dealt if ready is None else ready.unionByName(dealt)
        settled = dealt.join(crowded, ["fixed", "same"], "left_anti").select("print", "fixed", "same")
        ready = settled if ready is None else ready.unionByName(settled)
        waiting = stored(dealt.join(crowded, ["fixed", "same"], "left_semi").select("print", "fixed"))
        fixed = sorted({m for masks in finer.values() for m in masks})


class Trie:
    """The binary trie of sorted fingerprints, and the links that a walk over its node pairs finds.

    ``starts`` are the places in ``prints`` where a new trie begins; each is joined with itself.
    """

    def __init__(self, prints: np.ndarray, starts: np.ndarray, differing: int):
        self.prints, self.differing = prints, differing
        self.label = np.arange(len(prints))
        self.ones: dict[int, np.ndarray] = {}
        ends = np.append(starts[1:], len(prints))
        errors = np.zeros(len(starts), np.int64)
        self.walk(np.stack([starts, ends, starts, ends, errors]))

    def split(self, depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the nodes ``low`` to ``high`` at ``depth`` go over from 0 to 1."""
        if depth not in self.ones:
            bit = self.prints >> np.uint64(BITS - 1 - depth) & np.uint64(1)
            self.ones[depth] = np.concatenate(([0], np.cumsum(bit, dtype=np.int64)))
        return high - (self.ones[depth][high] - self.ones[depth][low])

    def walk(self, pairs: np.ndarray) -> None:
        """Depth first, a bounded number of node pairs at a time."""
        waiting = [(0, pairs)]
        while waiting:
            depth, pairs = waiting.pop()
            if pairs.shape[1] > FRONTIER:
                half = pairs.shape[1] // 2
                waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            pairs = self.leaves(pairs)
            if pairs.shape[1]:
                waiting.append((depth + 1, self.children(depth, pairs)))

    def leaves(self, pairs: np.ndarray) -> np.ndarray:
        """Compare pairs of single fingerprints; return the other pairs."""
        a, a_end, b, b_end, _ = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        left, right = a[single], b[single]
        near = np.bitwise_count(self.prints[left] ^ self.prints[right]) <= self.differing
        self.link(left[near], right[near])
        return pairs[:, ~single]

    def children(self, depth: int, pairs: np.ndarray) -> np.ndarray:
        a, a_end, b, b_end, errors = pairs
        a_mid, b_mid = self.split(depth, a, a_end), self.split(depth, b, b_end)
        apart = errors + 1
        other = a != b  # a node with itself needs only one of the two crossings
        found = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, errors]),
                np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, apart]),
                np.stack([a_mid, a_end, b, b_mid, apart])[:, other],
            ],
            axis=1,
        )
        a, a_end, b, b_end, errors = found
        alone = (a == b) & (a_end - a == 1)
        return found[:, (a < a_end) & (b < b_end) & (errors <= self.differing) & ~alone]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Give linked fingerprints one label, the smallest place among them."""
        label = self.label
        while True:
            a, b = label[left], label[right]
            apart = a != b
            if not apart.any():
                return
            np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (label[label] != label).any():
                label[:] = label[label]


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The rows of a sorted partition (fixed, same, print), some whole cells at a time."""
    held, rows = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
        rows += batch.num_rows
        if rows >= TOGETHER:
            table = np.concatenate(held, axis=1)
            last = np.flatnonzero((table[:2] != table[:2, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield table[:, :cut]
            held, rows = [table[:, cut:]], table.shape[1] - cut
    if rows:
        yield np.concatenate(held, axis=1)


def close_links(prints: DataFrame, differing: int = DIFFERING_BITS, cell: int = CELL) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (``print``) as all pairs within ``differing`` bits would."""
    ship_package(prints.sparkSession)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fixed, same, own in _whole_cells(batches):
            new = np.append(True, (fixed[1:] != fixed[:-1]) | (same[1:] != same[:-1]))
            label = Trie(own.view(np.uint64) ^ _SIGN, np.flatnonzero(new), differing).label
            moved = label != np.arange(len(label))
            yield pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[label[moved]])], ["a", "b"])

    dealt = cells(prints, differing, cell).select("fixed", "same", "print")
    ordered = dealt.repartition("fixed", "same").sortWithinPartitions("fixed", "same", "print")
    return ordered.mapInArrow(linked, "a bigint, b bigint")


def similar_fingerprints(
    docs: DataFrame, words: int = SHINGLE_WORDS, differing: int = DIFFERING_BITS, cell: int = CELL
) -> DataFrame:
    """SimHash groups of ``docs`` (doc_id, text): one row per input row.

    ``fingerprint`` is made of all shingles of ``words`` words, as 16 hexadecimal
    digits.  Documents whose fingerprints differ in at most ``differing`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.

    A text of fewer words is one shingle.  Null texts and texts without words have
    the fingerprint 0 and are linked like any other.  Rows that repeat a
    ``doc_id`` are compared by their own texts.  Rows without a ``doc_id`` are linked
    with nothing and have no ``component_id``.  Other columns are not read.
    """
    signed = stored(docs.select("doc_id", fingerprint_of(docs, F.col("text"), words).alias("print")))
    prints = stored(signed.filter("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_links(prints, differing, cell))
    grouped = stored(
        prints.join(roots, F.col("print") == F.col("node"), "left").select(
            "print", "first", F.coalesce("root", "print").alias("root")
        )
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    found = stored(grouped.join(smallest, "root").select("print", "component_id"))
    return signed.join(found, "print", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
