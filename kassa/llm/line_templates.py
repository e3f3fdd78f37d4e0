"""Dropping lines that recur across documents, recognised by log template.

As in a log parser's tree of fixed depth, a line's place is given by its number
of words and its leading words, with numbers taken as variable.  Lines in one
leaf that agree with the leaf's most frequent line in most positions are that
line with some fields filled in differently; the lines left over are compared
with the most frequent one among them, and so on.  A template that occurs in several
documents is kept in the first of them and dropped from the others.  Lines of a
few words recur by chance and say little about their fields, so they are compared
as they stand and have to occur in more documents.
Everything here is Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.scratch import stored
from kassa.llm.words import NOT_WHITE, WHITE, let, split_plain

LEADING_WORDS = 4
MIN_WORDS = 5
SIMILARITY = 0.7
#: A line of fewer than MIN_WORDS words is boilerplate when at least this many documents have it.
SHORT_LINE_DOCUMENTS = 20
FIELD = "<*>"
#: General templates looked for in a leaf at a time.
MODELS = 32


def template_words(line: Column) -> Column:
    """The words of a line with every number replaced by a field."""
    return split_plain(F.regexp_replace(line, r"[0-9]+", FIELD))


def parsed_lines(docs: DataFrame, leading: int, min_words: int) -> DataFrame:
    """Leaf and template of every line with a word.

    Lines of fewer than ``min_words`` words have no leaf; their template is the line itself.
    """

    def parsed(line: Column, words: Column) -> Column:
        long = F.size(words) >= min_words
        return F.struct(
            F.size(words).alias("words"),
            F.when(long, F.xxhash64(F.size(words), F.slice(words, 1, leading))).alias("leaf"),
            F.when(long, F.xxhash64(words)).otherwise(F.xxhash64(F.btrim(line, F.lit(WHITE)))).alias("template"),
        )

    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("n", "line"))
    return (
        lines.select(
            "doc_id", "text_id", "n", let(template_words(F.col("line")), lambda words: parsed(F.col("line"), words)).alias("p")
        )
        .select("doc_id", "text_id", "n", "p.*")
        .filter("words > 0")
        .drop("words")
    )


def filled_templates(docs: DataFrame, templates: DataFrame, similarity: float, models: int = MODELS) -> DataFrame:
    """Templates that are a more frequent one of their leaf with other fields: ``template`` and ``general``.

    Only leaves with several templates are looked at; the words of each template
    are read again from one document that has it.  Each pass finds up to
    ``models`` general templates a leaf, and passes go on until every template is
    general or belongs to one that is.
    """
    mixed = templates.groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("leaf")
    rest = stored(
        templates.join(mixed, "leaf")
        .select("leaf", "template", "lines", "first.*")
        .join(docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text"), ["doc_id", "text_id"])
        .select("leaf", "template", "lines", template_words(F.get(F.split("text", "\n"), F.col("n"))).alias("words"))
        .dropDuplicates(["leaf", "template"])
    )
    found = rest.select("template", F.col("template").alias("general")).limit(0)
    while not rest.isEmpty():
        matched = stored(
            rest.join(general_templates(rest, similarity, models), "leaf").withColumn(
                "general",
                F.get(F.filter("models", lambda m: alike(F.col("words"), m["words"], similarity)), F.lit(0))["template"],
            )
        )
        found = found.unionByName(matched.filter("general != template").select("template", "general"))
        rest = matched.filter("general IS NULL").select(*rest.columns)
    return found


def alike(words: Column, model: Column, similarity: float) -> Column:
    """Whether two lines of equally many words agree in most positions."""
    same = F.filter(F.zip_with(words, model, lambda a, b: a == b), lambda equal: equal)
    return F.size(same) >= similarity * F.size(words)


def general_templates(templates: DataFrame, similarity: float, models: int) -> DataFrame:
    """The most frequent templates of each leaf, of which no two are alike: ``leaf`` and ``models``.

    A leaf's templates are dealt into ``models`` parts by hash and the most
    frequent of each part stand for it, so a full leaf needs no sorting.
    """
    most = (
        templates.groupBy("leaf", F.pmod("template", F.lit(models)).alias("part"))
        .agg(F.max(F.struct("lines", "template", "words")).alias("most"))
        .groupBy("leaf")
        .agg(F.sort_array(F.collect_list("most"), asc=False).alias("most"))
    )

    def added(chosen: Column, one: Column) -> Column:
        known = F.exists(chosen, lambda m: alike(one["words"], m["words"], similarity))
        return F.when(known, chosen).otherwise(F.concat(chosen, F.array(one)))

    return most.select("leaf", F.aggregate("most", F.filter("most", lambda m: F.lit(False)), added).alias("models"))


def recurring_short_lines(lines: DataFrame, documents: int) -> DataFrame:
    """Short lines that at least ``documents`` documents have: ``template`` and ``keeper``, the first of these."""
    return (
        lines.filter("leaf IS NULL")
        .select("template", "doc_id")
        .distinct()
        .groupBy("template")
        .agg(F.min("doc_id").alias("keeper"), F.count(F.lit(1)).alias("documents"))
        .filter(F.col("documents") >= documents)
        .select(F.lit(True).alias("short"), "template", "keeper")
    )


def recurring_lines(
    docs: DataFrame,
    leading: int = LEADING_WORDS,
    min_words: int = MIN_WORDS,
    similarity: float = SIMILARITY,
    short_line_documents: int = SHORT_LINE_DOCUMENTS,
    models: int = MODELS,
) -> DataFrame:
    """Numbers (from 0) of the lines to drop: ``doc_id``, ``text_id`` (a hash of the text) and ``lines``."""
    lines = stored(parsed_lines(docs, leading, min_words))
    templates = stored(
        lines.filter("leaf IS NOT NULL")
        .groupBy("leaf", "template")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min(F.struct("doc_id", "text_id", "n")).alias("first"),
            F.min("doc_id").alias("low"),
            F.max("doc_id").alias("high"),
        )
    )
    filled = filled_templates(docs, templates, similarity, models)
    general = templates.join(filled, "template", "left").withColumn("general", F.coalesce("general", "template"))
    recurring = general.groupBy("general").agg(F.min("low").alias("keeper"), F.max("high").alias("high")).filter("keeper < high")
    long = general.join(recurring, "general").select(F.lit(False).alias("short"), "template", "keeper")
    dropped = stored(long.unionByName(recurring_short_lines(lines, max(2, short_line_documents))))
    return (
        lines.withColumn("short", F.col("leaf").isNull())
        .join(dropped, ["short", "template"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_id")
        .agg(F.collect_set("n").alias("lines"))
    )


def without_recurring_lines(docs: DataFrame, min_words: int = MIN_WORDS, most: float = 1, **options) -> DataFrame:
    """``docs`` with lines that earlier documents have taken out of ``text``.

    All columns stay; ``n_lines`` (lines with a word), ``n_dropped`` and
    ``emptied`` are added and replace columns of these names.  ``emptied`` says
    that lines were dropped and no word is left, as in a copy of another document.

    The document with the smallest ``doc_id`` keeps a recurring line, and repeats
    within one document are not touched.  A line of fewer than ``min_words``
    words is dropped only where the same line stands in ``short_line_documents``
    documents or more.  A text that would lose more than the share ``most`` of its
    characters, but not all words, is left whole: it is rather a near copy of
    another one than a text with boilerplate.  Null and empty texts stay as they are.  Rows that repeat
    a ``doc_id`` count as one document.
    """
    found = recurring_lines(docs, min_words=min_words, **options).select(
        F.col("doc_id").alias("_of"), F.col("text_id").alias("_text"), F.col("lines").alias("_lines")
    )
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_of")) & (F.xxhash64("text") == F.col("_text")), "left")
    every = F.split("text", "\n")

    def kept(lines: Column) -> Column:
        gone = F.map_from_arrays(F.col("_lines"), F.col("_lines"))
        return F.when(F.col("_lines").isNull(), lines).otherwise(
            F.filter(lines, lambda line, n: ~F.map_contains_key(gone, n))
        )

    left = let(every, kept)
    worded = F.size(F.filter(every, lambda line: line.rlike(NOT_WHITE)))
    return (
        joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(worded).cast("bigint"))
        .withColumn("_left", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .withColumn("_whole", (F.length("_left") < (1 - most) * F.length("text")) & F.col("_left").rlike(NOT_WHITE))
        .withColumn("n_dropped", F.when(F.col("_lines").isNull() | F.col("_whole"), 0).otherwise(F.size("_lines")).cast("bigint"))
        .withColumn("text", F.when(F.col("_whole"), F.col("text")).otherwise(F.col("_left")))
        .withColumn("emptied", (F.col("n_dropped") > 0) & ~F.col("text").rlike(NOT_WHITE))
        .drop("_of", "_text", "_lines", "_left", "_whole")
    )
