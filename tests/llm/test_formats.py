"""Round trips through archives, templates and sequences, and held-out accuracy."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kassa.llm import chat, jobs, language_id, packing, tokens, warc
from kassa.llm.language_crf import posteriors
from kassa.llm.templates import TemplateError, compile_template, fold, parse
from tests.llm.odd_rows import no_documents, odd_documents

MARKS = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[TEXT]", "\\", "<", "[", " ", "a", "\n"]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "[TEXT]", ""]), st.lists(st.sampled_from(MARKS)))))
def test_formatted_turns_read_back(turns):
    said = [(role, "".join(parts)) for role, parts in turns]
    render = compile_template(chat.TEMPLATE, {"escape": chat.escape})
    pieces = [p for p in render({"messages": [{"role": r, "text": t} for r, t in said]}) if p]
    assert list(chat.read_turns("".join(text for text, _ in pieces))) == said
    assert [chat.unescape(text) for text, learn in pieces if learn] == [t for r, t in said if r == "assistant"]


def test_templates_fold_constants_and_refuse_the_rest():
    tree = fold(parse("a{% if 'x' == 'x' %}b{{ 'c' ~ 'd' | up }}{% else %}{{ z }}{% endif %}"), {"up": str.upper})
    assert [(n.kind, n.value) for n in tree.parts] == [("text", "abcD")]
    for bad in ("{% if x %}", "{{ x | none }}", "{% import os %}", "{{ x.__class__.y }}", "{{ f() }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_long_and_odd_conversations(spark):
    # Made-up turns: ties, nulls and a conversation longer than a chunk.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (2, 0, "assistant", "b" * 50)]
    rows += [(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    formatted = chat.format_conversations(turns, chunk_chars=100)
    assert formatted.filter("conv_id = 3").count() > 3
    got = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert {i: r["n_turns"] for i, r in got.items()} == {1: 3, 2: 1, 3: 40}
    assert (got[2]["loss_chars"], got[1]["loss_chars"]) == (50, 0)
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_archives_read_back(spark, tmp_path):
    # Made-up payloads with line ends like those between records.
    html = ["x\r\n\r\ny\r\n", "\r\n\r\n", "\r\n", "é\r\r\n\r\n\r\r\n\n" * 40, None, "", "abc", "abc", "WARC/1.1\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://h/{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_warc(pages, path, segment_bytes=7)
    chunks = warc.read_warc(spark, path)
    parts = {}
    for r in chunks.orderBy("record_id", "chunk").collect():
        parts[r["record_id"]] = parts.get(r["record_id"], b"") + r["payload"]
    records = {r["page_id"]: r for r in warc.archived_pages(chunks).collect()}
    refers = {i: r["refers_to"] for i, r in records.items() if r["record_type"] == "revisit"}
    assert refers == {4: 5, 6: 7}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert records[i]["payload_bytes"] == len(payload)
        assert records[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert i in refers or parts[i] == (h or "").encode()
    warc.write_warc(pages.limit(0), f"{path}-empty")
    assert warc.read_warc(spark, f"{path}-empty").count() == 0


def test_archives_of_odd_pages(spark, tmp_path):
    # Made-up pages: addresses that would break a header, nulls, repeated rows and an extra column.
    rows = [(1, "http://h/a\r\nPage-ID: 7\u2028\x00é", "x", 0), (None, None, "y", 0), (3, "u", "z", 0), (3, "u", "z", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload int")
    path = str(tmp_path / "odd")
    warc.write_warc(pages, path)
    got = sorted(((r["record_id"] or 0, r["uri"], r["payload"]) for r in warc.read_warc(spark, path).collect()), key=str)
    address = "http://h/a%0D%0APage-ID: 7%E2%80%A8%00é"
    assert got == [(0, None, b"y"), (1, address, b"x"), (3, "u", b"z"), (3, "u", b"z")]


@pytest.mark.parametrize("segment_bytes", [4, warc.SEGMENT_BYTES])
def test_archives_that_end_in_a_line_end(spark, tmp_path, segment_bytes):
    # Made-up pages, each alone in its archive file.
    for i, html in enumerate(["<p>x</p>\r\n", "\r\n", "x\r\n\r\n\r\n", "x\r\n\r\n"]):
        path = str(tmp_path / f"archive-{i}")
        warc.write_warc(spark.createDataFrame([(i, "http://h/", html)], "page_id bigint, url string, html string"), path, segment_bytes=segment_bytes)
        chunks = warc.read_warc(spark, path).orderBy("chunk").collect()
        assert b"".join(r["payload"] for r in chunks) == html.encode()


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_both_vocabulary_files_give_the_same_ids(spark, sf0001):
    fast, slow = (tokens.encoder(tokens.read_vocabulary(vocabulary(f"byte_bpe_50k.{x}"))) for x in ("tiktoken", "json"))
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for text in [*texts, "", "  a  \n\n b's ", "a <|endoftext|>\nb<|endoftext", "\x00\u3000x\r\n", "don't 123 ١٢ é́ 漢字"]:
        assert fast(text).tolist() == slow(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_token_once(spark, sf0001):
    encode = tokens.encoder(tokens.read_vocabulary(vocabulary("byte_bpe_50k.tiktoken")))
    for docs in (odd_documents(spark), spark.read.parquet(f"{sf0001}/documents.parquet")):
        rows = packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), keep_ids=True).collect()
        texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
        for r in rows:
            ids = np.append(encode(texts[r["doc_id"]]), 2).astype("<u4")
            own = ids[r["start"] : r["start"] + r["length"]].tobytes()
            assert own == r["ids"]
            assert zlib.crc32(own) == r["ids_crc32"]
        filled = {}
        for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
            assert r["offset"] == filled.get(r["sequence_id"], 0)
            filled[r["sequence_id"]] = r["offset"] + r["length"]
        assert max(filled.values()) <= packing.CAPACITY
        assert sum(r["length"] for r in rows) >= sum(len(encode(t)) + 1 for t in texts.values())
    assert packing.pack_documents(no_documents(spark), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


@given(st.dictionaries(st.integers(1, 20), st.integers(1, 50)))
def test_plans_place_every_piece(counts):
    plan = packing.Plan(counts, 20)
    placed, filled = {}, {}
    for length, rank, copies, sequence, offset in plan.slots:
        for i in range(copies):
            assert placed.setdefault((length, rank + i), sequence + i) == sequence + i
            filled.setdefault(sequence + i, []).append((offset, length))
    assert len(placed) == sum(counts.values())
    assert len(filled) == plan.sequences <= 2 * sum(n * c for n, c in counts.items()) / 20 + 1
    for pieces in filled.values():
        assert sum(n for _, n in pieces) <= 20


def test_word_labels_match_all_label_sequences():
    draw = np.random.default_rng(2)
    emissions, moves = draw.normal(size=(4, 2, 3)), draw.normal(size=(3, 3))
    got = posteriors(emissions, moves, np.array([4, 2]))
    for chain, length in ((0, 4), (1, 2)):
        total = np.zeros((length, 3))
        for labels in np.ndindex(*[3] * length):
            score = sum(emissions[t, chain, k] for t, k in enumerate(labels))
            score += sum(moves[a, b] for a, b in zip(labels, labels[1:], strict=False))
            for t, k in enumerate(labels):
                total[t, k] += np.exp(score)
        assert np.allclose(got[:length, chain], total / total.sum(axis=1, keepdims=True))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = jobs.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200
    assert right > 0.98
    odd = {r["doc_id"]: r for r in language_id.identify_languages(odd_documents(spark)).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} >= {1, 2, 3, 4}
    assert language_id.identify_languages(no_documents(spark)).count() == 0


def test_only_letters_make_words():
    assert language_id.text_words("½ ② ² 10 _") == []
    assert language_id.text_words("Fünf m² und ½Liter 漢字") == ["fünf", "m", "und", "liter", "漢字"]
    assert language_id.text_words(None) == []


def test_repeated_ids_teach_once(spark):
    rows = [(1, "one two three", "en")] * 50 + [(2, "un deux trois", "fr"), (2, "vier", "fr"), (None, "nothing", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    sample = language_id.labelled_sample(docs, 5, 10)
    assert sample == [("en", [b"one", b"two", b"three"]), ("fr", [b"un", b"deux", b"trois"])]
