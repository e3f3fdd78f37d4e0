"""Finding benchmark questions and answers inside training documents.

Every item is cut into windows of consecutive words.  The windows of all items
form one Aho-Corasick automaton whose alphabet is the items' vocabulary, so one
scan over a document's words finds every window, overlapping ones included,
and each hit is traced back to characters of the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.scratch import stored
from kassa.llm.words import letter_word_bounds, letter_words
from kassa.session import ship_package

WINDOW_WORDS = 10
BLOCK_WORDS = 500_000

HITS = "struct<n_words:bigint,item_ids:array<bigint>,runs:array<struct<first:int,last:int,start:int,end:int>>>"
_HITS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("item_ids", pa.list_(pa.int64())),
        ("runs", pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")]))),
    ]
)

Windows = list[tuple[tuple[bytes, ...], int | None]]


def item_windows(text: str | None, size: int) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words of an item; a shorter item is one window, an empty one none."""
    words = letter_words((text or "").encode())
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def window_blocks(benchmark: DataFrame, size: int, block_words: int) -> Iterator[Windows]:
    """The items' windows, a bounded number at a time; always at least one block."""
    block: Windows = []
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        for window in item_windows(text, size):
            block.append((window, item_id))
            if len(block) >= block_words:
                yield block
                block = []
    yield block


class _Scanner:
    """One automaton over the word numbers of a block of windows."""

    def __init__(self, windows: Windows):
        self.numbers: dict[bytes, int] = {}
        items: dict[tuple[int, ...], set[int | None]] = {}
        for window, item in windows:
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in window)
            items.setdefault(key, set()).add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in items.items():
            self.automaton.add_word(key, (len(key), found))
        self.automaton.make_automaton()
        self.empty = not items

    def scan(self, text: bytes | None, before: dict | None) -> dict:
        """Hits of this block in ``text``, joined with those of the blocks ``before``."""
        words = letter_words(text or b"")
        items = set(before["item_ids"]) if before else set()
        spans = [(r["first"], r["last"]) for r in before["runs"]] if before else []
        if words and not self.empty:
            number = self.numbers.get
            for last, (length, found) in self.automaton.iter(tuple([number(w, 0) for w in words])):
                spans.append((last - length + 1, last))
                items |= found
        runs = []
        if spans:
            hit = np.zeros(len(words) + 2, np.int8)
            for first, last in spans:
                hit[first + 1 : last + 2] = 1
            edges = np.flatnonzero(np.diff(hit))
            starts, ends = letter_word_bounds(text)
            runs = [
                {"first": a, "last": b - 1, "start": starts[a], "end": ends[b - 1]}
                for a, b in zip(edges[::2], edges[1::2], strict=True)
            ]
        return {"n_words": len(words), "item_ids": sorted(i for i in items if i is not None), "runs": runs}


def _block_hits(docs: DataFrame, windows: Windows, text: Column, before: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def hits(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _Scanner(shared.value)
        for texts, earlier in batches:
            pairs = zip(texts.to_pylist(), earlier.to_pylist(), strict=True)
            yield pa.array([scanner.scan(t, b) for t, b in pairs], _HITS)

    return F.arrow_udf(hits, HITS)(text.cast("binary"), before)


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    name: str = "hits",
    window_words: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add the struct ``name``: what of ``benchmark`` (item_id, text) each ``text`` holds.

    ``n_words`` counts the text's words; ``runs`` are the maximal stretches of
    words inside any window found, by word number (``first`` to ``last``) and by
    character of the original text (``start`` up to ``end``); ``item_ids`` are
    the distinct items with a window in the text.

    Every input row gives one row, repeated rows too, and keeps its columns; a
    column called ``name`` is replaced.  Null and empty texts have no words and
    no hits.  Items without words never hit; an item without an id hits but is
    not listed.  Repeated items count once.

    A block of ``block_words`` windows is scanned at a time, which bounds what
    is broadcast and the automaton's memory.  A larger benchmark takes several
    scans, with the hits so far written to the shared folder in between.
    """
    ship_package(docs.sparkSession)
    blocks = window_blocks(benchmark, window_words, block_words)
    docs = docs.withColumn(name, _block_hits(docs, next(blocks), F.col("text"), F.lit(None).cast(HITS)))
    for windows in blocks:
        docs = stored(docs)
        docs = docs.withColumn(name, _block_hits(docs, windows, F.col("text"), F.col(name)))
    return docs


def hit_words(hits: str) -> Column:
    """Number of words inside the runs of the struct column ``hits``."""
    return F.aggregate(f"{hits}.runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)


def contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Contamination report: one row per document with its hits in words and items.

    ``items_sha256`` digests the ids of the items found (sorted as text, joined
    by commas), so two runs can be compared without listing them.  See
    :func:`with_hits` for odd rows.
    """
    found = with_hits(docs.select("doc_id", "text"), benchmark, "hits", **options)
    ids = F.array_join(F.array_sort(F.transform("hits.item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "hits.n_words",
        hit_words("hits").alias("n_hit"),
        F.size("hits.item_ids").cast("bigint").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
        (F.size("hits.runs") > 0).alias("contaminated"),
        F.transform("hits.runs", lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))).alias("spans"),
    )
