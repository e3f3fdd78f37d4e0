"""Scans of single texts against plain models of the same rules."""

import hashlib
import re
from collections import Counter

import pytest

from kassa.llm import decontamination, jobs, licences, quality_rules
from tests.llm.odd_rows import PROSE, no_documents, odd_documents

LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PLAIN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return LETTERS.findall((text or "").translate(LOWER))


def contamination_model(text, items, size=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        for window in {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else ():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id)
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()


@pytest.mark.parametrize("block_words", [3, 500_000])
def test_contamination_matches_a_plain_search(spark, block_words):
    items = [(1, PROSE), (2, "Lazy  dog"), (3, None), (4, "..."), (5, PROSE[10:]), (None, "tired cats"), (12, "word")]
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.contamination(docs, benchmark, block_words=block_words).collect()
    assert len(got) == docs.count()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in got:
        n_words, n_hit, _, _ = contamination_model(texts[row["doc_id"]], items)
        _, _, n_items, digest = contamination_model(texts[row["doc_id"]], [i for i in items if i[0] is not None])
        assert tuple(row)[1:6] == (n_words, n_hit, n_items, digest, n_hit > 0)
    short = next(r for r in got if r["doc_id"] == 10)
    assert [tuple(s) for s in short["spans"]] == [(0, 4)]


def test_contamination_of_the_tables(spark, sf0001):
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    windows = {}
    for item_id, item in items:
        w = words(item)
        for i in range(max(1, len(w) - 9)):
            windows.setdefault(" ".join(w[i : i + 10]), set()).add(item_id)
    for row in jobs.benchmark_contamination(spark, sf0001).collect():
        padded = f" {' '.join(words(texts[row['doc_id']]))} "
        found = {i for window, ids in windows.items() if f" {window} " in padded for i in ids}
        assert row["n_items"] == len(found)
        assert row["contaminated"] == bool(found)


def test_no_benchmark_and_no_documents(spark):
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert not any(r["contaminated"] for r in decontamination.contamination(odd_documents(spark), empty).collect())
    assert decontamination.contamination(no_documents(spark), empty).count() == 0


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "Licensed under CC BY-NC 4.0. cc by CC-BY",
        2: "x All Rights\nReserved",
        3: f"{PROSE} Released under the MIT License. {PROSE}",
        4: "the licence of the software under which",
        5: None,
        6: "GNU General Public License",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in licences.licence_labels(docs).collect()}
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"]) == (3, 2, 9)
    assert (got[1]["base_labels"], got[1]["labels"]) == ("cc-by", "cc-by,cc-by-nc")
    assert (got[2]["first_word"], got[2]["labels"], got[2]["score"]) == (1, "reserved", 1.0)
    assert (got[3]["n_base"], got[3]["labels"]) == (0, "mit")
    assert (got[4]["labels"], got[4]["score"], got[4]["first_word"]) == ("", 0.0, None)
    assert (got[5]["n_words"], got[5]["labels"]) == (0, "")
    assert got[6]["base_labels"] == "gpl"
    assert licences.licence_labels(odd_documents(spark)).count() == 11
    assert licences.licence_labels(no_documents(spark)).count() == 0


def test_reworded_licence_notices(spark):
    wanted = {
        "This project is licensed under the MIT License": "mit",
        "CC BY-NC 3.0": "cc-by,cc-by-nc",
        "CC BY-SA 3.0": "cc-by,cc-by-sa",
        "Apache License (Version 2)": "apache-2.0",
        "see the Mozilla Public License": "mpl-2.0",
        "we permit licensed summit license": "",
    }
    # The many other texts make the words around the key phrases rare or common.
    texts = [*wanted, *["under the license of 3 and 0"] * 20, "released 4"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"] for r in licences.licence_labels(docs).collect()}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted


def test_licence_labels_match_a_plain_search(spark, sf0001):
    """Every licence whose key phrase stands in the text, and no other; the notices are put together for the test."""
    notices = [(1_000_000 + n, f"{PROSE} {notice.upper()}. {PROSE}") for n, (_, notice, _) in enumerate(licences.TEMPLATES)]
    # Phrases that repeat a word, stand at the very start or are cut off at the end.
    notices += [(2_000_000, "cc by cc by nc by nc sa cc by"), (2_000_001, "mit mit license license"), (2_000_002, "license mit")]
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = documents.unionByName(spark.createDataFrame(notices, "doc_id bigint, text string"))
    keys = [(label, f" {' '.join(words(key))} ") for label, _, key in licences.TEMPLATES]
    keys += [(label, f" {phrase} ") for phrase, label in licences.PHRASES.items()]
    texts = {r["doc_id"]: f" {' '.join(words(r['text']))} " for r in docs.collect()}
    got = {r["doc_id"]: r["labels"] for r in licences.licence_labels(docs).collect()}
    assert got == {i: ",".join(sorted({label for label, key in keys if key in text})) for i, text in texts.items()}
    for number, (label, _, _) in enumerate(licences.TEMPLATES):
        assert label in got[1_000_000 + number].split(",")


def quality_model(text):
    text = text or ""
    own = PLAIN.findall(text)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if PLAIN.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_a_plain_count(spark, sf0001):
    for docs in (odd_documents(spark), spark.read.parquet(f"{sf0001}/documents.parquet")):
        texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
        got = quality_rules.quality_verdicts(docs).collect()
        assert len(got) == docs.count()
        for r in got:
            counts = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            assert counts == quality_model(texts[r["doc_id"]])
            assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
            assert not (r["base_failed"] and r["kept"])
    assert quality_rules.quality_verdicts(no_documents(spark)).count() == 0


def test_limits_follow_the_corpus(spark, sf001):
    verdicts = jobs.quality_filter(spark, sf001)
    judged = verdicts.filter("NOT base_failed").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    wrong = judged.filter("kept != (quality = 1)").count()
    assert wrong <= 0.02 * judged.count()


def test_limits_move_from_language_to_source(spark):
    """Made-up measurements: a source of long words in a language of short ones."""
    short, long = (5, "web"), (9, "law")
    columns = "doc_id bigint, word_chars bigint, n_words bigint, n_symbols bigint, n_repeat_words bigint, lang string, source string"
    highs = []
    for size in (1, 199, 200, 201, 5000):
        rows = [(i, 100 * n, 100, 0, 0, "en", source) for n, source in [short] * 20_000 + [long] * size for i in [0]]
        limits = quality_rules.group_limits(spark.createDataFrame(rows, columns), spreads=6, even_group=200)
        highs.append(limits.filter("of_source = 'law'").first()["high_word_length"])
    # Usual length, 5 for the language and 9 for the source, plus six times the least spread of 0.5.
    assert highs == pytest.approx([5 + 4 * n / (n + 200) + 3 for n in (1, 199, 200, 201, 5000)])
