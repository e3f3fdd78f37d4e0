"""Packing tokenized documents into as few training sequences as possible.

Packing needs to know only how many pieces there are of each length, and there
are no more lengths than tokens in a sequence.  So the plan is made on that
histogram: single, pair and triple sums are indexed, and combinations that fill
a gap exactly are taken as often as their lengths are available; what is left
goes where it fits best.  The plan's size does not depend on the corpus.  The
pieces are then numbered within their length, in parallel, and look up their
place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.scratch import stored
from kassa.llm.tokens import encoder, read_vocabulary
from kassa.session import ship_package

CAPACITY = 1024
END_ID = 2

#: Pieces of ``length`` numbered ``rank`` up to ``rank + copies`` go to as many sequences from ``sequence`` on.
Slot = tuple[int, int, int, int, int]


class Plan:
    """Where the pieces of each length go."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.taken = np.zeros(capacity + 1, np.int64)
        self.slots: list[Slot] = []
        self.sequences = 0
        #: The larger length of every pair of lengths that are there, by the pair's sum; the largest last.
        self.pairs: list[list[int]] = [[] for _ in range(capacity + 1)]
        there = [int(n) for n in np.flatnonzero(self.left)]
        for a in there:
            for b in there:
                if b > a or a + b > capacity:
                    break
                self.pairs[a + b].append(a)
        self._fill_exactly()
        self._fit_rest()

    def _place(self, lengths: list[int], copies: int) -> None:
        offset = 0
        for length in lengths:
            self.slots.append((length, int(self.taken[length]), copies, self.sequences, offset))
            self.taken[length] += copies
            offset += length
        self.sequences += copies

    def _copies(self, lengths: list[int]) -> int:
        return min(int(self.left[n]) // times for n, times in Counter(lengths).items())

    def _pair(self, total: int, beside: list[int]) -> list[int] | None:
        """The most uneven pair with sum ``total`` that is available ``beside`` other lengths."""
        found = self.pairs[total] if total > 0 else []
        while found and not (self.left[found[-1]] and self.left[total - found[-1]]):
            found.pop()
        for a in reversed(found):
            if self._copies([*beside, a, total - a]):
                return [a, total - a]
        return None

    def _complement(self, length: int) -> list[int] | None:
        gap = self.capacity - length
        if gap == 0:
            return []
        if self._copies([length, gap]):
            return [gap]
        if pair := self._pair(gap, [length]):
            return pair
        for c in range(gap - 2, 0, -1):
            if self.left[c] and (pair := self._pair(gap - c, [length, c])):
                return [c, *pair]
        return None

    def _fill_exactly(self) -> None:
        for length in range(self.capacity, 0, -1):
            while self.left[length] and (rest := self._complement(length)) is not None:
                lengths = [length, *rest]
                copies = self._copies(lengths)
                for n in lengths:
                    self.left[n] -= copies
                self._place(lengths, copies)

    def _fit_rest(self) -> None:
        """Best fit, longest first: each piece goes to the open sequence with the smallest gap it fits."""
        gaps: dict[int, list[tuple[list[int], int]]] = {}
        for length in range(self.capacity, 0, -1):
            count = int(self.left[length])
            while count:
                gap = min((g for g, groups in gaps.items() if g >= length and groups), default=None)
                if gap is None:
                    each = min(count, self.capacity // length)
                    lengths, copies = [length] * each, count // each
                    used = copies * each
                    gap = self.capacity
                else:
                    before, open_copies = gaps[gap].pop()
                    each = min(gap // length, max(1, count // open_copies))
                    copies = min(open_copies, count // each)
                    if open_copies > copies:
                        gaps[gap].append((before, open_copies - copies))
                    lengths, used = before + [length] * each, copies * each
                gaps.setdefault(gap - each * length, []).append((lengths, copies))
                count -= used
            self.left[length] = 0
        for groups in gaps.values():
            for lengths, copies in groups:
                self._place(lengths, copies)


def token_pieces(docs: DataFrame, vocabulary: tuple[str, str], capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """Tokenize ``docs`` once and cut them: one row per piece, numbered per task and length."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_field = docs.schema["doc_id"].simpleString().replace(":", " ", 1)
    schema = f"{id_field}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, task int, nth bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: list[list] = [[] for _ in range(7)]
            for number, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    raw = ids[start:end].tobytes()
                    length = end - start
                    values = (number, piece, start, length, zlib.crc32(raw), raw if keep_ids else None, seen[length])
                    for column, value in zip(rows, values, strict=True):
                        column.append(value)
                    seen[length] += 1
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            pieces = [pa.array(v, t) for v, t in zip(rows[1:6], kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows[0], pa.int64())),
                    *pieces,
                    pa.array([task] * len(rows[0]), pa.int32()),
                    pa.array(rows[6], pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "nth"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _places(plan: Plan):
    """A column function from length and rank within that length to sequence and offset."""
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 5)
    base = int(slots[:, 1:3].sum(axis=1).max(initial=0)) + 1
    keys = slots[:, 0] * base + slots[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        found = slots[np.searchsorted(keys, length * base + rank, side="right") - 1]
        sequence = found[:, 3] + rank - found[:, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(found[:, 4])], ["sequence_id", "offset"])

    return F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its tokens followed by ``end_id``; null and empty texts are
    that one token.  Longer documents are cut into pieces of ``capacity``
    tokens, of which the first may be shorter.  One row per piece: its number,
    ``start`` within the document, ``length``, checksum of its ids, the
    sequence it goes to and its ``offset`` there.  With ``keep_ids`` its ids
    follow as little-endian 32-bit numbers.

    Every row of ``docs`` is packed, repeated ones too; other columns are not
    read.  Text is tokenized once; the pieces are kept in the shared folder.
    """
    pieces = stored(token_pieces(docs, read_vocabulary(vocabulary_path), capacity, end_id, keep_ids))
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = _places(Plan(counts, capacity))
    return (
        pieces.join(before, ["length", "task"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*", *(["ids"] if keep_ids else []))
    )
