"""A linear-chain conditional random field that gives every word a language.

Words are described by their character n-grams (those at an edge are the
word's affixes) and by the word itself as a lexicon entry.  Transitions between
the languages of neighbouring words are learned with the weights, and the
forward-backward algorithm gives each word's probability of each language.
All chains advance together, one word at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BUCKETS = 1 << 17
ORDERS = (1, 2, 3, 4)


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all ``words``, and the number of the word each belongs to."""
    joined = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(joined))  # bytes up to the word's end
    lexicon = np.fromiter((zlib.crc32(w) for w in words), np.uint64, len(words))
    found, owners = [lexicon % np.uint64(BUCKETS)], [np.arange(len(words))]
    rolled = np.zeros(len(joined), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        rolled[: len(joined) - n + 1] = rolled[: len(joined) - n + 1] * np.uint64(257) + joined[n - 1 :]
        if n in ORDERS:
            whole = left >= n
            mixed = (rolled[whole] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            found.append(mixed >> np.uint64(64 - BUCKETS.bit_length() + 1))
            owners.append(owner[whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the words before (each word included) and after each word say about its label.

    ``emissions`` (word, chain, label) and ``transitions`` (from, to) are
    scores; only the first ``lengths`` words of each chain count.  Both results
    are scaled to sum to 1 per word; their product is the label's probability.
    """
    weights = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    moves = np.exp(transitions - transitions.max()).astype(weights.dtype)
    before, after = np.empty_like(weights), np.ones_like(weights)
    now = weights[0]
    for t in range(len(weights)):
        now = (now @ moves) * weights[t] if t else now
        now = now / now.sum(axis=1, keepdims=True)
        before[t] = now
    for t in range(len(weights) - 2, -1, -1):
        back = (after[t + 1] * weights[t + 1]) @ moves.T
        after[t] = np.where((lengths > t + 1)[:, None], back / back.sum(axis=1, keepdims=True), 1.0)
    return before, after


def posteriors(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Probability of each label for each word; see :func:`forward_backward`."""
    before, after = forward_backward(emissions, transitions, lengths)
    joint = before * after
    return joint / joint.sum(axis=2, keepdims=True)


def expected_moves(emissions: np.ndarray, transitions: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Expected number of moves from each label to each other, over chains of full length."""
    arriving = after[1:] * np.exp(emissions[1:] - emissions[1:].max(axis=2, keepdims=True))
    pairs = before[:-1, :, :, None] * np.exp(transitions) * arriving[:, :, None, :]
    return (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


@dataclass
class LanguageModel:
    """Languages with the weights learned for them."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: list[bytes]) -> np.ndarray:
        """Emission scores (word, language) of distinct words."""
        found, owner = features(words)
        columns = [np.bincount(owner, self.weights[k][found], len(words)) for k in range(len(self.languages))]
        return np.stack(columns, axis=1).astype(np.float32)


def switched_chains(
    texts: list[tuple[int, list[bytes]]], chains: int, length: int, random: np.random.Generator
) -> tuple[list[list[bytes]], np.ndarray]:
    """Training chains that switch language: runs of words taken from labelled texts, end to end."""
    words, labels = [], np.zeros((chains, length), np.int64)
    for chain in range(chains):
        own: list[bytes] = []
        while len(own) < length:
            label, source = texts[random.integers(len(texts))]
            run = int(random.integers(5, length + 1))
            at = int(random.integers(max(1, len(source) - run + 1)))
            taken = source[at : at + run][: length - len(own)]
            labels[chain, len(own) : len(own) + len(taken)] = label
            own += taken
        words.append(own)
    return words, labels


def train(
    samples: list[tuple[str, list[bytes]]],
    chains: int = 3000,
    length: int = 48,
    rounds: int = 60,
    rate: float = 0.1,
    decay: float = 1e-4,
    seed: int = 7,
) -> LanguageModel:
    """Fit weights and transitions to labelled texts (language, words) by gradient ascent (Adam).

    Texts without words are left out.  The same samples give the same model.
    """
    samples = [(language, words) for language, words in samples if words]
    languages = sorted({language for language, _ in samples})
    size = len(languages)
    model = LanguageModel(languages, np.zeros((size, BUCKETS)), np.zeros((size, size)))
    if size < 2:
        return model
    texts = [(languages.index(language), words) for language, words in samples]
    chained, labels = switched_chains(texts, chains, length, np.random.default_rng(seed))
    number: dict[bytes, int] = {}
    ids = np.array([[number.setdefault(w, len(number)) for w in chain] for chain in chained]).T
    found, owner = features(list(number))
    truth = np.eye(size)[labels.T]
    lengths = np.full(chains, length)
    moves = truth[:-1].reshape(-1, size).T @ truth[1:].reshape(-1, size)
    moments = [np.zeros_like(p) for p in (model.weights, model.weights, model.transitions, model.transitions)]
    for step in range(1, rounds + 1):
        scores = np.stack([np.bincount(owner, w[found], len(number)) for w in model.weights], axis=1)
        emissions = scores[ids]
        before, after = forward_backward(emissions, model.transitions, lengths)
        expected = before * after
        error = (truth - expected / expected.sum(axis=2, keepdims=True)).reshape(-1, size)
        by_word = [np.bincount(ids.ravel(), error[:, k], len(number)) for k in range(size)]
        up = np.stack([np.bincount(found, e[owner], BUCKETS) for e in by_word]) / ids.size
        across = (moves - expected_moves(emissions, model.transitions, before, after)) / ids.size
        gradients = (up - decay * model.weights, across - decay * model.transitions)
        for i, (value, gradient) in enumerate(zip((model.weights, model.transitions), gradients, strict=True)):
            first, second = moments[2 * i], moments[2 * i + 1]
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            value += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model
