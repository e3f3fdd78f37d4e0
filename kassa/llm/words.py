"""Splitting UTF-8 text into words, in Python workers and in Spark expressions.

Two kinds of words are used.  *Plain* words are runs of anything but white
space.  *Letter* words are runs of ASCII letters and digits and of any
character outside ASCII; punctuation separates them.  Only A-Z is lower-cased,
so a word never changes its length in bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
NOT_WHITE = r"[^\x20\x09-\x0D]"

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LETTERS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in _LOWER)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but white space."""
    return text.translate(_LOWER).split()


def letter_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters outside ASCII."""
    return text.translate(_LETTERS).split()


def letter_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each of :func:`letter_words` in ``text``, in characters."""
    raw = np.frombuffer(text, np.uint8)
    inside = np.concatenate(([0], np.frombuffer(text.translate(_LETTERS), np.uint8) != 32, [0])).astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return characters[edges[::2]], characters[edges[1::2]]


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_plain(text: Column) -> Column:
    """The plain words of ``text`` as an array, in their own case (null text: none)."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def stretches(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``text`` in stretches of about ``size`` bytes, cut at blanks, so that long texts need little memory."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end
