"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import random

import corpus_pipeline
from tests.llm.odd_rows import PROSE


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    other = "a text of its own that has nothing in common with any of the others here"
    rows = [(1, PROSE), (2, PROSE), (None, PROSE), (None, other), (3, other), (3, other), (4, "b c d e"), (4, "a new text")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, PROSE), (None, PROSE), (None, other), (3, other), (4, "a new text")], key=str)


def test_one_of_several_near_copies_is_packed(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    words = " ".join(r["text"] for r in docs.filter("lang = 'en'").orderBy("doc_id").limit(40).collect()).split()
    draw = random.Random(8)
    lines = [" ".join(draw.choices(words, k=9)) for _ in range(40)]
    copies = []
    for i in range(4):  # made up for the test: each copy has one line of its own
        own = list(lines)
        own[5 * i] = " ".join(draw.choices(words, k=9))
        copies.append((10**6 + i, "\n".join(own), "en", "copies", None))
    made = spark.createDataFrame(copies, docs.select("doc_id", "text", "lang", "source", "n_chars").schema)
    docs.select(*made.columns).unionByName(made).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert len(packed & {i for i, *_ in copies}) == 1
    assert len(packed) > docs.count() // 2
