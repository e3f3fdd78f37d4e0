"""Language of each document, from a language for each of its words."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.language_crf import LanguageModel, posteriors, train
from kassa.llm.scratch import stored
from kassa.llm.words import let, split_plain
from kassa.session import ship_package

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 500
SAMPLE_WORDS = 200
CHAIN_WORDS = 128
BATCH_WORDS = 200_000
KNOWN_WORDS = 500_000

#: Runs of letters, apart from a few signs like fractions and raised digits.
_LETTERS = re.compile(r"[^\W\d_]+")

LANGUAGE = "struct<lang_pred:string,score:double,shares:map<string,double>>"
_LANGUAGE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))]
)


def text_words(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    words = _LETTERS.findall(text.lower()) if text else []
    if not words or "".join(words).isalpha():
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def labelled_sample(labelled: DataFrame, per_language: int, words: int) -> list[tuple[str, list[bytes]]]:
    """Up to ``per_language`` passages of ``words`` words for each language.

    Documents and the place in each are picked by hash.  Ids are ranked first and
    the few picked go to all tasks, so no text moves but the passages.  Rows that
    repeat an id give one passage; rows without an id give none.
    """
    picked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(
        labelled.select("doc_id", "lang")
        .filter("doc_id IS NOT NULL")
        .distinct()
        .withColumn("n", F.row_number().over(picked))
        .filter(F.col("n") <= per_language)
        .select("doc_id", "lang")
    )

    def passage(all_words: Column) -> Column:
        places = F.greatest(F.size(all_words) - words, F.lit(0)) + 1
        return F.slice(all_words, F.pmod(F.xxhash64("doc_id"), places).cast("int") + 1, words)

    rows = (
        labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("doc_id", "lang", F.array_join(let(split_plain(F.col("text")), passage), " ").alias("passage"))
        .groupBy("doc_id", "lang")
        .agg(F.min("passage").alias("passage"))
    )
    found = sorted(tuple(r) for r in rows.collect())
    return [(language, [w.encode() for w in text_words(text)]) for _, language, text in found]


class _Reader:
    """Applies a model to texts, remembering the scores of words already met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        new = list(set(words).difference(self.number))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.scores = np.concatenate([self.scores, self.model.scores([w.encode() for w in new])])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def languages(self, texts: list[list[str]]) -> list[dict]:
        """Language, score and shares of each text, given as words."""
        lengths = [len(words) for words in texts]
        chains = [min(CHAIN_WORDS, n - at) for n in lengths for at in range(0, n, CHAIN_WORDS)]
        shares = np.zeros((len(texts), len(self.model.languages)))
        if chains and self.model.languages:
            numbers = self._numbers([w for words in texts for w in words])
            sizes = np.array(chains)
            inside = np.arange(CHAIN_WORDS)[:, None] < sizes
            padded = np.zeros(inside.T.shape, np.int64)
            padded[inside.T] = numbers
            found = posteriors(self.scores[padded.T], self.model.transitions, sizes)
            owner = np.repeat(np.arange(len(texts)), lengths)
            words = found.transpose(1, 0, 2)[inside.T]
            for k in range(shares.shape[1]):
                shares[:, k] = np.bincount(owner, words[:, k], len(texts))
        return [self._verdict(s / n if n else s) for s, n in zip(shares, lengths, strict=True)]

    def _verdict(self, shares: np.ndarray) -> dict:
        if not shares.any():
            return {"lang_pred": UNDETERMINED, "score": 0.0, "shares": []}
        best = int(shares.argmax())
        named = [(name, float(s)) for name, s in zip(self.model.languages, shares, strict=True)]
        return {"lang_pred": self.model.languages[best], "score": min(1.0, float(shares[best])), "shares": named}


def language_of(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A struct of ``text``'s language, its score, and the share of each language in its words.

    ``text`` is read whole.  Null texts and texts without a letter are ``und``
    with score 0.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader(shared.value)
        for texts in batches:
            found, waiting, held = [], [], 0
            for text in texts:
                waiting.append(text_words(text.as_py()))
                held += len(waiting[-1])
                if held >= BATCH_WORDS:
                    found += reader.languages(waiting)
                    waiting, held = [], 0
            yield pa.array(found + reader.languages(waiting), _LANGUAGE)

    # Not deterministic to Spark, so a filter on the result does not compute it a second time.
    return F.arrow_udf(languages, LANGUAGE).asNondeterministic()(text)


def fit_languages(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, words: int = SAMPLE_WORDS
) -> LanguageModel:
    """Train a model on ``labelled`` (doc_id, text, lang), where lang is not null.

    The sample is bounded: ``per_language`` passages of ``words`` words each.
    """
    return train(labelled_sample(labelled.filter("lang IS NOT NULL"), per_language, words))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure accuracy on: a fourth of them, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, **sample) -> DataFrame:
    """Language of every document (doc_id, text, lang): one row per input row.

    Only the text counts for a prediction; ``lang`` teaches the model, and only
    on documents that are not ``held_out``.  Repeated rows give a row each;
    other columns are not read.
    """
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))), **sample)
    found = docs.select("doc_id", language_of(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")
