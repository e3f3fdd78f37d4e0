"""The text operators applied to a folder of tables.

Every job takes a session and the folder holding ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``conversations.parquet``, reads
its table whole and returns one DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from kassa.llm import decontamination, jaccard_join, language_id, licences, line_templates, packing, quality_rules, simhash, url_rules, warc
from kassa.session import scratch_path

#: Host, path and verdict of the crawl's URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of the benchmark's questions and answers."""
    return decontamination.contamination(read(spark, base, "documents"), read(spark, base, "benchmark"))


def licence_statements(spark: SparkSession, base: str) -> DataFrame:
    """Which licences each document names, and where."""
    return licences.licence_labels(read(spark, base, "documents"))


def quality_filter(spark: SparkSession, base: str) -> DataFrame:
    """Which documents to keep, by rules that follow each language and source."""
    return quality_rules.quality_verdicts(read(spark, base, "documents"))


def url_filter(spark: SparkSession, base: str) -> DataFrame:
    """The crawl's URL rules applied to every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, base, "pages"), rules)


def page_archive(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive every page as WARC in ``path`` (else a new folder below the checkpoint folder) and read it back."""
    path = path or scratch_path(spark, f"warc-{uuid.uuid4().hex}")
    warc.write_warc(read(spark, base, "pages"), path)
    return warc.archived_pages(warc.read_warc(spark, path, payloads=False))


def packed_sequences(spark: SparkSession, base: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens.

    The vocabulary file defaults to the 50k byte-level one in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(read(spark, base, "documents"), path)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language_id.identify_languages(read(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    documents = read(spark, base, "documents")
    return jaccard_join.near_duplicate_components(documents, words=3, percent=90, orders_shared=8)


def documents_without_recurring_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines that earlier documents have."""
    documents = read(spark, base, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(documents)


def similar_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.similar_fingerprints(read(spark, base, "documents"))
