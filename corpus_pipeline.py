"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that the stage before it kept and the
folder of tables, and returns a DataFrame.  :func:`run` writes each result as
Parquet and reads it back for the next, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, jaccard_join, language_id, line_templates, packing
from kassa.llm.scratch import stored

#: A document belongs to a language that makes up at least this share of its words.
MIN_LANGUAGE_SHARE = 1 / 3

#: A text that would lose more than this to line deduplication is left to the search for near duplicates.
MOST_RECURRING = 0.8


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents in no known language, and name the language where it is missing."""
    model = language_id.fit_languages(docs)
    found = docs.withColumn("_language", language_id.language_of(docs, model, F.col("text")))
    known = found.filter(
        (F.col("_language.lang_pred") != language_id.UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SHARE)
    )
    return known.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).select(*docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out lines that earlier documents have, and documents of which nothing else is left.

    Near copies of other documents stay whole: the next stage finds them by their full
    text, where only scraps would be left of them.
    """
    left = line_templates.without_recurring_lines(docs, most=MOST_RECURRING).filter(~F.coalesce("emptied", F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Of rows that repeat a ``doc_id``, the one with the smallest text is kept
    and compared.  Rows without a ``doc_id`` are compared with nothing and all stay.
    """
    repeated = stored(docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id"))
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    one_each = stored(
        docs.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(F.struct("text", *others)).alias("row"))
        .select("doc_id", "row.*")
        .select(*docs.columns)
    )
    single = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(one_each)
    groups = jaccard_join.near_duplicate_components(single.filter("doc_id IS NOT NULL"))
    return single.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    found = decontamination.with_hits(docs, benchmark, "_hits")
    return found.filter(F.size("_hits.runs") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences; needs TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in folder ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
