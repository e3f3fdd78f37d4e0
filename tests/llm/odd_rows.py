"""Small documents that the tests make up: nulls, empty and long texts, ties and repeated rows."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, hits string, copy int"

PROSE = "the quick brown fox jumps over the lazy dog while seven tired cats watch from the old garden wall"


def odd_documents(spark: SparkSession) -> DataFrame:
    """Documents with odd texts, and extra columns named like results of the operators."""
    texts = {
        1: None,
        2: "",
        3: " \n\t \n",
        4: "!!! 123 ???",
        5: PROSE,
        6: PROSE,
        7: PROSE.upper(),
        8: "\n".join([PROSE] * 400),
        9: "Ünï çödé " * 30,
        10: "word",
    }
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 2 else "web", None, "x", "y", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
