"""Quality rules whose limits follow the corpus instead of being fixed.

A handful of signals is measured on every document.  One mergeable quantile
sketch per language, source and signal summarises them in a single pass, and
the sketches of a language's sources merge into one for the language.  A
document fails when a signal lies far outside the usual range of its group.
Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.scratch import stored
from kassa.llm.words import NOT_WHITE, let, split_plain

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
SPREADS = 6.0
#: A source of this many documents is judged half by its own range and half by that of its language.
EVEN_GROUP = 200

#: Signals compared with their group: expression over the counts, and the least spread that counts as usual.
SIGNALS = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / n_words", 0.02),
    "repeats": ("n_repeat_words / n_words", 0.05),
}


def repeated_words(words: Column, window: int = REPEAT_WORDS) -> Column:
    """Words of ``words`` inside windows of ``window`` words that occur twice or more.

    Windows are hashed and sorted with their positions, which brings equal ones
    together; the positions of repeated windows then cover the words counted.
    """

    def hashed(w: Column) -> Column:
        last = F.size(w) - window
        keys = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(F.slice(w, i + 1, window)).alias("h"), i.alias("i"))
        )
        return F.when(last > 0, F.array_sort(keys)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>"))

    def repeated(keys: Column) -> Column:
        same = F.filter(
            keys,
            lambda k, n: (F.get(keys, n - 1)["h"] == k["h"]) | (F.get(keys, n + 1)["h"] == k["h"]),
        )
        return F.array_sort(F.transform(same, lambda k: k["i"]))

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, n: F.least(F.lit(window), F.coalesce(F.get(places, n + 1) - p, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    return let(let(let(words, hashed), repeated), covered)


def signals(docs: DataFrame) -> DataFrame:
    """The counts of each document (doc_id, text, lang, source); null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE))
    measured = let(
        split_plain(text),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        "doc_id",
        "lang",
        "source",
        measured.alias("m"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "m.*", "n_symbols", "n_dup_lines")


def group_limits(measured: DataFrame, spreads: float, even_group: int) -> DataFrame:
    """Usual range of each signal per language and source: one row per group.

    The range reaches ``spreads`` times the distance between the quartiles
    beyond them.  The quartiles are those of the group and of its whole language,
    weighted ``n`` to ``even_group`` for a group of ``n`` documents, so a growing
    source moves from its language's range to its own without a jump.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.expr(value).cast("double")).alias(name) for name, (value, _) in SIGNALS.items()],
    )
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name in SIGNALS])
    merged = merged.withColumnRenamed("lang", "of")
    chosen = sketches.join(merged, F.col("lang").eqNullSafe(F.col("of")))
    own, bounds = F.col("n") / (F.col("n") + even_group), []
    for name, (_, least) in SIGNALS.items():
        low, high = (
            own * F.kll_sketch_get_quantile_double(name, F.lit(q))
            + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(q))
            for q in (0.25, 0.75)
        )
        reach = F.greatest(high - low, F.lit(least)) * spreads
        bounds += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return chosen.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *bounds)


def quality_verdicts(docs: DataFrame, spreads: float = SPREADS, even_group: int = EVEN_GROUP) -> DataFrame:
    """Counts and verdict of each document (doc_id, text, lang, source): one row per input row.

    ``base_failed`` marks documents of fewer than 50 words and those with more
    than half of their words in repeated windows.  ``kept`` is false for these
    and for documents with a signal outside their group's usual range; the
    signals at fault are listed in ``outside``.

    Null and empty texts have no words and fail.  A null language or source is
    a group like any other.  Other columns are not read.  The text is measured
    once; the counts are written to the shared folder for the second pass.
    """
    measured = stored(
        signals(docs).withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )
    limits = group_limits(measured.filter(~F.col("base_failed")), spreads, even_group)
    judged = measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    )
    outside = F.array_compact(
        F.array(
            *[
                F.when(~F.expr(value).between(F.col(f"low_{name}"), F.col(f"high_{name}")), F.lit(name))
                for name, (value, _) in SIGNALS.items()
            ]
        )
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(outside).alias("outside"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))
