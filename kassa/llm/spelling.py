"""Grouping the spelling variants of words: those that one letter more, fewer or other sets apart.

Words are arranged in a trie by how often they hold the letters of one group
after the other.  One edit changes these counts by a surplus of one, a deficit of
one, or both, so a search down the trie may leave its own path once for each.
Words that it reaches are compared letter by letter.

The first levels of the trie, eight groups of letters, are dealt out by Spark:
every word stays at its own node and visits all nodes within the two budgets.
Below that, a task walks the visitors and the words of its node together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.scratch import stored
from kassa.llm.words import stretches
from kassa.session import ship_package

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent a word's proper form is.
DOMINANCE = 2

#: Letters are A-Z, a-z and U+00C0 to U+00FF: one byte each in Latin-1.
LETTERS = [chr(c) for c in (*range(97, 123), *range(0xC0, 0x100))]
_RUNS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))

GROUPS = 8
#: Distinct words that a task counts before it hands them on, and words of one node in one task.
COUNTED = 1 << 19
NODE_WORDS = 1 << 16
#: Pairs so few that they are compared at once.
FEW_PAIRS = 16


def letter_runs(text: str) -> Iterator[list[bytes]]:
    """The lower-cased letter runs of ``text`` in Latin-1, in lists of a bounded size."""
    for piece in stretches(text.encode("latin-1", "replace").translate(_RUNS)):
        yield piece.split()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all of ``docs`` (text)."""
    ship_package(docs.sparkSession)

    def handed_on(counts: Counter) -> pa.RecordBatch:
        found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_letters]
        columns = [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                for runs in letter_runs(text.as_py() or ""):
                    counts.update(runs)
                if len(counts) >= COUNTED:
                    yield handed_on(counts)
                    counts = Counter()
        yield handed_on(counts)

    found = docs.select("text").mapInArrow(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def node_of(word: Column) -> Column:
    """A word's node in the trie: its number of letters of each group, as digits of one number.

    Digits may run over; words that then share a number are told apart by the comparison.
    """
    node = F.lit(0).cast("bigint")
    for group in range(GROUPS):
        others = "".join(c for c in LETTERS if ord(c) % GROUPS != group)
        node += F.length(F.translate(word, others, "")) * F.lit(16**group).cast("bigint")
    return node


def visited_nodes() -> list[int]:
    """Distances to the nodes that a word visits: with one letter more, or one of a lower group made one of a higher.

    Pairs that differ the other way round meet when the other word visits.
    """
    more = [16**i for i in range(GROUPS)]
    return [0, *more, *(more[i] - more[j] for i in range(GROUPS) for j in range(i))]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    longer, half = len(b) - len(a), len(a) // 2
    if longer > 1 or a == b or (a[:half] != b[:half] and a[half:] != b[half + longer :]):
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + 1 - longer :] == b[at + 1 :]


def near_pairs(
    visitors: list[tuple], words: list[tuple], letters: list[str], surplus: int = 1, deficit: int = 1
) -> Iterator[tuple[tuple, tuple]]:
    """Pairs of a visitor and a word one edit apart; both are tuples that begin with the word itself.

    Each level splits both sides by their number of one letter.  Where these differ
    by one, the surplus or the deficit is spent.
    """
    if len(visitors) * len(words) <= FEW_PAIRS or not letters:
        for visitor in visitors:
            for word in words:
                if one_edit_apart(visitor[0], word[0]):
                    yield visitor, word
        return
    below, there = by_count(visitors, letters[0]), by_count(words, letters[0])
    for count, own in below.items():
        for change, more, less in ((0, surplus, deficit), (1, surplus - 1, deficit), (-1, surplus, deficit - 1)):
            if more >= 0 and less >= 0 and count + change in there:
                yield from near_pairs(own, there[count + change], letters[1:], more, less)


def by_count(words: list[tuple], letter: str) -> dict[int, list[tuple]]:
    """The words with each number of ``letter``."""
    counts = defaultdict(list)
    for entry in words:
        counts[entry[0].count(letter)].append(entry)
    return counts


def at_occupied_nodes(batch: pa.RecordBatch, key: tuple[int, int] | None) -> pa.RecordBatch:
    """The rows of ``batch`` (node, part, distance, ...) where there are words to meet.

    A node's own words (distance -1) come first.  ``key`` is the last occupied node and part of earlier batches.
    """
    places = np.stack([batch.column(0), batch.column(1)])
    starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
    occupied = np.asarray(batch.column(2))[starts] < 0
    occupied[0] |= key == tuple(places[:, 0].tolist())
    return batch.filter(pa.array(np.repeat(occupied, np.diff(np.append(starts, len(batch))))))


def splitting_letters(words: list[tuple]) -> list[str]:
    """The letters of ``words``, those first that about half of the words have: they split them best."""
    having = Counter(letter for word, _ in words for letter in set(word))
    return sorted(having, key=lambda letter: (abs(2 * having[letter] - len(words)), letter))


def near_words(words: DataFrame, node_words: int = NODE_WORDS) -> DataFrame:
    """Every word of ``words`` (word, n) with each word one edit away (``near``, ``near_n``)."""
    ship_package(words.sparkSession)
    placed = words.select("word", "n", node_of(F.col("word")).alias("node"))
    # A node with very many words is dealt out to several tasks, and its visitors go to all of them.
    crowded = stored(
        placed.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / node_words).cast("int").alias("parts")).filter("parts > 1")
    )
    distances = F.array(*[F.lit(d).cast("bigint") for d in visited_nodes()])
    visits = placed.select("word", "n", F.explode(distances).alias("distance"), "node").withColumn(
        "node", F.col("node") + F.col("distance")
    )
    parts = F.coalesce("parts", F.lit(1))
    at_home = placed.join(crowded, "node", "left").select(
        "node", F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"), F.lit(-1).cast("bigint").alias("distance"), "word", "n"
    )
    calls = visits.join(crowded, "node", "left").select(
        "node", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "distance", "word", "n"
    )

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, own, letters = None, [], []
        for everyone in filter(len, batches):
            batch = at_occupied_nodes(everyone, key)
            if not len(batch):
                continue
            # Rows of one node and part: first its own words (-1), then visitors from it (0) and from elsewhere (1).
            places = np.stack([batch.column(0), batch.column(1), np.sign(batch.column(2))])
            starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(axis=0)))
            entries = list(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True))
            ends = [*starts[1:].tolist(), len(entries)]
            for (node, part, role), start, end in zip(places[:, starts].T.tolist(), starts.tolist(), ends, strict=True):
                if key != (node, part):
                    key, own, letters = (node, part), [], []
                if role < 0:
                    own += entries[start:end]
                    continue
                letters = letters or splitting_letters(own)
                for visitor, word in near_pairs(entries[start:end], own, letters):
                    yield *visitor, *word
                    if role:
                        yield *word, *visitor

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = met(batches)
        while some := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], ["word", "n", "near", "near_n"])

    ordered = at_home.unionByName(calls).repartition("node", "part").sortWithinPartitions("node", "part", "distance")
    return ordered.mapInArrow(paired, "word string, n bigint, near string, near_n bigint")


def roots_of(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``forms`` (word, form).

    Each round doubles the steps taken.  Counts at least double along a chain, so few rounds are needed.
    """
    chains, moved = forms.select("word", F.col("form").alias("root")), True
    while moved:
        further = chains.select(F.col("word").alias("via"), F.col("root").alias("next"))
        chains = stored(
            chains.join(further, F.col("root") == F.col("via"), "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            )
        )
        moved = not chains.filter("moved").isEmpty()
        chains = chains.drop("moved")
    return chains


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """The words of ``docs`` (text) and the proper form of each misspelt one: one row per word.

    Words are runs of letters with A-Z in lower case, of at least ``min_letters``
    letters and ``min_count`` occurrences (``n``).  ``n_near`` counts the words one
    edit away.  The most frequent of these (ties: the first in code-point order) is
    the word's ``form`` if it occurs at least ``dominance`` times as often, ``form_n``
    times.  ``root`` is where the chain of forms ends, the word itself if it has none.

    Null texts and texts without letters have no words.  Repeated rows count each
    time.  An empty table gives no words.  Other columns are not read.
    """
    words = stored(word_counts(docs, min_letters, min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = stored(near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best")))
    judged = stored(
        words.join(near, "word", "left")
        .withColumn("form", F.when(-F.col("best.n") >= dominance * F.col("n"), F.col("best")))
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("form.word").alias("form"), (-F.col("form.n")).alias("form_n"))
    )
    roots = roots_of(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
