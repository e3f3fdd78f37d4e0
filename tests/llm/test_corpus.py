"""Operators over whole corpora - manifest, fingerprints, vocabulary - against plain models."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from kassa.llm import merkle, simhash, spelling
from kassa.llm.words import stretches
from tests.llm.odd_rows import PROSE, no_documents, odd_documents
from tests.llm.test_joins import components_model, shingles

LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def check_manifest(docs, **options):
    """Compare all digests with plain trees, and each proof with the root it has to give."""
    by_source = {}
    for row in docs.collect():
        by_source.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row, row["text"])))
    subroots = {s: root_of([node for *_, node in sorted(rows)]) for s, rows in by_source.items()}
    root = root_of([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    got = merkle.manifest(docs, **options).withColumn("found", merkle.folded(merkle.F.col("leaf"), merkle.F.col("proof"))).collect()
    expected = sorted((row[2], subroots[s]) for s, rows in by_source.items() for row in rows)
    assert sorted((r["leaf"], r["subroot"]) for r in got) == expected
    assert {(r["root"], r["found"]) for r in got} == {(root, root)}


def test_manifest_of_odd_rows(spark):
    check_manifest(odd_documents(spark))
    assert merkle.manifest(no_documents(spark)).count() == 0


def test_manifest_over_several_levels(spark):
    draw = random.Random(1)
    rows = [(i, "x" * (i % 7), None, draw.choice(["a", "b", "ä", None]), i) for i in draw.sample(range(-900, 900), 400)]
    rows += [(None, "without an id", "en", "a", 1), (rows[0][0], "a second text", "en", rows[0][3], 2), rows[1], (5000, None, None, "one row", None)]
    check_manifest(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"), levels=2)


def test_an_altered_row_leads_to_another_root(spark):
    docs = odd_documents(spark).withColumn("other", merkle.document_digest(merkle.F.upper("text")))
    proof = merkle.F.col("proof")
    for row in merkle.manifest(docs, ["other"]).withColumn("found", merkle.folded(merkle.F.col("other"), proof)).collect():
        assert (row["found"] == row["root"]) == (row["other"] == row["leaf"])


def fingerprint_model(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    runs = [" ".join(own[i : i + 3]).encode() for i in range(max(1, len(own) - 2))] if own else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def check_fingerprints(docs):
    prints = {r["doc_id"]: fingerprint_model(r["text"]) for r in docs.select("doc_id", "text").collect()}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    roots = components_model(links)
    got = simhash.similar_fingerprints(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", roots.get(r["doc_id"], r["doc_id"]))
    return len(links)


def test_fingerprints_match_all_pairs(spark, sf0001):
    assert check_fingerprints(spark.read.parquet(f"{sf0001}/documents.parquet")) > 0
    check_fingerprints(odd_documents(spark))
    assert simhash.similar_fingerprints(no_documents(spark)).count() == 0


def test_rows_without_an_id_are_linked_with_nothing(spark):
    docs = spark.createDataFrame([(None, PROSE), (7, PROSE), (3, PROSE), (None, "other")], "doc_id bigint, text string")
    got = {(r["doc_id"], r["component_id"]) for r in simhash.similar_fingerprints(docs).collect()}
    assert got == {(None, None), (7, 3), (3, 3)}


def test_a_long_text_is_hashed_in_stretches(monkeypatch):
    text = " ".join(f"word{i % 90}" for i in range(3000)).encode()
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "stretches", lambda t: stretches(t, 100))
    assert simhash.fingerprint(text) == whole


def test_crowded_cells_keep_all_links(spark, monkeypatch):
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(6))) for c in centres for _ in range(60)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3]
    expected = components_model(links)
    for cell in (30, simhash.CELL):
        assert components_model([tuple(r) for r in simhash.close_links(table, cell=cell).collect()]) == expected
    # A walk that holds few node pairs at a time finds the same.
    monkeypatch.setattr(simhash, "FRONTIER", 50)
    ordered = sorted(prints)
    label = simhash.Trie(np.array(ordered).view(np.uint64) ^ simhash._SIGN, np.array([0]), 3).label
    assert components_model([(ordered[i], ordered[k]) for i, k in enumerate(label) if i != k]) == expected


def variants_model(texts, min_letters, min_count):
    runs = [run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    n = {w: runs.count(w) for w in set(runs) if len(w) >= min_letters}
    n = {w: c for w, c in n.items() if c >= min_count}
    letters = sorted({c for w in n for c in w})

    def edits(w):
        for i in range(len(w) + 1):
            yield from (w[:i] + c + w[i:] for c in letters)
            if i < len(w):
                yield from (w[:i] + c + w[i + 1 :] for c in ["", *letters])

    near = {w: {v for v in edits(w) if v in n and v != w} for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    result = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return result


def test_spelling_variants_match_all_edits(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abiqéÉa") for _ in range(draw.randrange(1, 7))) for _ in range(900)]
    words += ["garden"] * 40 + ["gardan"] * 9 + ["gbrdan"] * 3 + ["z" * 40] * 3 + ["z" * 41] * 8 + ["Été", "×÷×÷×", "naïve"] * 4
    draw.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 -- 34", "日本 garden's"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    expected = variants_model(texts, 3, 2)
    assert sum(row[1] is not None for row in expected) > 20
    assert {tuple(r) for r in spelling.spelling_variants(docs, min_letters=3, min_count=2).collect()} == expected
    assert spelling.spelling_variants(no_documents(spark)).count() == 0


def test_crowded_nodes_are_dealt_out(spark):
    words = ["".join(p) for p in itertools.permutations("garden")] + ["gardens", "gardan", "grden"]
    table = spark.createDataFrame([(w, 3) for w in words], "word string, n bigint")
    one, several = (sorted(map(tuple, spelling.near_words(table, k).collect())) for k in (1 << 16, 50))
    assert one == several
    assert len(set(one)) == len(one) > 0
    assert {(r[0], r[2]) for r in one} == {(a, b) for a in words for b in words if spelling.one_edit_apart(a, b)}


def test_shingles_of_both_near_duplicate_methods_agree():
    assert len(shingles(PROSE, 3)) == sum(map(len, simhash.shingle_hashes(PROSE.encode(), 3)))


def test_visitors_of_empty_nodes_are_left_out():
    def left(rows, key=None):
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["node", "part", "distance"])
        return [tuple(r.values()) for r in spelling.at_occupied_nodes(batch, key).to_pylist()]

    rows = [(1, 0, 0), (1, 0, 16), (2, 0, -1), (2, 0, 0), (2, 1, 0), (3, 0, -1)]
    assert left(rows) == [(2, 0, -1), (2, 0, 0), (3, 0, -1)]
    # A node that the batch before began with its own words goes on.
    assert left(rows, (1, 0)) == [*rows[:4], rows[5]]
    assert left(rows[:2], (1, 1)) == []
