"""Finding licence statements in text with a positional index of rare words.

The key phrases of known licence notices are indexed word by word, each posting
with the word's place in its phrase.  A file looks up the licence words it holds,
those first that are rarest in the whole corpus.  Every place where one stands
proposes a start of the phrase, and only starts that the phrase's rarest words agree on
are left; there the phrase must stand word for word.  Common words are never
looked up.  The other words of the notice may be missing or differ: the share of the
notice's words found around the key phrase is the score.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.words import letter_words
from kassa.session import ship_package

#: Phrases that name a licence on their own, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Wordings of public licence notices: label, notice, and the key phrase of it that names the licence.
TEMPLATES = [
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "affero general public license"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License", "apache license version 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("bsl-1.0", "Distributed under the Boost Software License, Version 1.0", "boost software license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "creative commons attribution noncommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "creative commons attribution sharealike"),
    ("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", "cc0 1 0"),
    ("epl", "made available under the terms of the Eclipse Public License 2.0", "eclipse public license"),
    ("gfdl", "under the terms of the GNU Free Documentation License", "gnu free documentation license"),
    ("gpl", "licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    ("mit", "Released under the MIT License", "mit license"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software", "altered source versions must be plainly marked"),
]

#: Rarest words of a key phrase that have to agree on where it starts.
AGREEING = 2

SLACK = 2

_LABELLED = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_base", pa.int64()),
        ("first_word", pa.int64()),
        ("last_word", pa.int64()),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
    ]
)
LABELLED = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double>"
)


def _words(text: str) -> list[bytes]:
    return letter_words(text.encode())


def word_rarity(docs: DataFrame, templates: list[tuple[str, str, str]]) -> dict[bytes, float]:
    """Inverse document frequency, over all ``docs``, of every word in the templates' key phrases.

    The result has one entry per such word, whatever the corpus' size.
    """
    vocabulary = {w for _, _, key in templates for w in _words(key)}

    def known(texts: pa.Array) -> pa.Array:
        found = [[w.decode() for w in vocabulary.intersection(letter_words(t or b""))] for t in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.string()))

    words = docs.select(F.explode(F.arrow_udf(known, "array<string>")(F.col("text").cast("binary"))).alias("word"))
    counts = {r["word"].encode(): r["count"] for r in words.groupBy("word").count().collect()}
    most = max(counts.values(), default=0)
    return {w: math.log((1 + most) / (1 + counts.get(w, 0))) for w in vocabulary}


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which ``phrase`` stands in ``joined`` (words with a blank around each)."""
    places, at, seen, word = [], joined.find(phrase), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        places.append(word)
        at = joined.find(phrase, at + 1)
    return places


def word_places(words: list[bytes], word: bytes) -> list[int]:
    """Every place of ``word`` in ``words``."""
    places, at = [], -1
    for _ in range(words.count(word)):
        at = words.index(word, at + 1)
        places.append(at)
    return places


class LicenceIndex:
    """The words of the templates' key phrases with their places, rarest word first."""

    def __init__(self, templates: list[tuple[str, str, str]], phrases: dict[str, str], rarity: dict[bytes, float]):
        self.phrases = [(b" %b " % b" ".join(_words(p)), label) for p, label in phrases.items()]
        self.templates = [(label, _words(notice), _words(key)) for label, notice, key in templates]
        postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, _, key) in enumerate(self.templates):
            for place, word in enumerate(key):
                postings[word].append((number, place))
        self.postings = {word: postings[word] for word in sorted(postings, key=lambda w: (-rarity[w], w))}

    def starts(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Template numbers with the word numbers where their key phrases stand in ``words``."""
        held = self.postings.keys() & set(words)
        # Starts that a template's words agree on, and how many of these words were looked up.
        agreed: dict[int, tuple[set[int] | None, int]] = {
            number: (None, 0) for number, (_, _, key) in enumerate(self.templates) if held.issuperset(key)
        }
        for word in self.postings if agreed else ():
            asked = [(number, place) for number, place in self.postings[word] if agreed.get(number, (None, AGREEING))[1] < AGREEING]
            places = word_places(words, word) if asked else []
            for number, place in asked:
                starts, looked_up = agreed[number]
                proposed = {at - place for at in places}
                agreed[number] = (proposed if starts is None else starts & proposed, looked_up + 1)
        for number, (starts, _) in agreed.items():
            key = self.templates[number][2]
            for start in sorted(starts or ()):
                if start >= 0 and words[start : start + len(key)] == key:
                    yield number, start

    def label(self, text: bytes | None) -> dict:
        words = letter_words(text or b"")
        joined = b" %b " % b" ".join(words)
        places = {label: phrase_places(joined, phrase) for phrase, label in self.phrases}
        base = {label for label, found in places.items() if found}
        every = [p for found in places.values() for p in found]
        labels, score = set(base), 1.0 if base else 0.0
        for number, place in self.starts(words):
            label, notice, key = self.templates[number]
            start = place - next((i for i in range(len(notice)) if notice[i : i + len(key)] == key), 0)
            inside = set(words[max(0, start - SLACK) : max(0, start + len(notice) + SLACK)])
            labels.add(label)
            score = max(score, sum(w in inside for w in notice) / len(notice))
        return {
            "n_words": len(words),
            "n_base": len(every),
            "first_word": min(every, default=None),
            "last_word": max(every, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(labels)),
            "score": score,
        }


def licence_labels(
    docs: DataFrame,
    templates: list[tuple[str, str, str]] | None = None,
    phrases: dict[str, str] | None = None,
) -> DataFrame:
    """Licences that each document (doc_id, text) names: one row per input row.

    ``n_base`` counts the places of the fixed ``phrases``, ``first_word`` and
    ``last_word`` are the smallest and largest word number of such a place
    (null without any) and ``base_labels`` their labels.  ``labels`` adds those
    of the ``templates`` whose key phrase stands in the text; both are distinct, sorted and joined by commas.
    ``score`` is the best share of a notice found in place, 1 for a fixed phrase.

    Null and empty texts have no words and no labels; repeated rows give a row
    each; columns other than ``doc_id`` and ``text`` are not read.  Two passes
    over the text: one counts how rare the templates' words are, one labels.
    """
    ship_package(docs.sparkSession)
    templates = TEMPLATES if templates is None else templates
    index = LicenceIndex(templates, PHRASES if phrases is None else phrases, word_rarity(docs, templates))

    def labelled(texts: pa.Array) -> pa.Array:
        return pa.array([index.label(t) for t in texts.to_pylist()], _LABELLED)

    found = F.arrow_udf(labelled, LABELLED)(F.col("text").cast("binary"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
