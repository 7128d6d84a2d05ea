"""Toxicity by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero, so the
model that tasks receive is a short list of hashed features and their weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HASH_BITS = 22
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), 39, *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POWERS = np.cumprod(np.full(64, _BASE, np.uint64))


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``(text, feature)`` pairs: hashes of single words, pairs of neighbours, and pairs with one word between.

    Words are runs of letters, digits and apostrophes, A-Z in lower case. Word hashes are sums of byte values
    times powers of a base, taken for all words of the batch at once; bytes from the 64th on share a power.
    """
    data = "\x00".join(t.replace("\x00", " ") if t else "" for t in texts).encode() + b"\x00"
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], _LETTER[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = _LOWER[raw[_LETTER[raw]]] * _POWERS[np.minimum(place, 63)]
    words = np.add.reduceat(values, first)
    text = np.searchsorted(np.flatnonzero(raw == 0), starts)
    owner, hashes = [text], [words]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[gap:] == text[:-gap]
        owner.append(text[gap:][same])
        hashes.append((words[:-gap] * np.uint64(_MIX) + words[gap:] * np.uint64(salt))[same])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_MIX)
    return np.concatenate(owner), (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The features with a weight, in ascending order, their weights, and the weight that every text has."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic. A feature counts once a text, however often it occurs."""
        total = np.full(len(texts), self.bias)
        if len(self.features):
            known = np.zeros(1 << HASH_BITS, bool)
            known[self.features] = True
            text, feature = _features(texts)
            hit = known[feature]
            pairs = np.unique((text[hit] << HASH_BITS) | feature[hit])
            weight = self.weights[np.searchsorted(self.features, pairs & ((1 << HASH_BITS) - 1))]
            np.add.at(total, pairs >> HASH_BITS, weight)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(
    texts: list[str], labels: list[int], alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.01, passes: int = 4
) -> ToxicityModel:
    """FTRL-proximal over the labelled texts (1: toxic), one text a step, in a fixed shuffled order."""
    size = (1 << HASH_BITS) + 1  # the last coordinate is the bias, which L1 spares
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size - 1, 0.0, l1)
        shrunk = np.sign(z[at]) * penalty - z[at]
        return np.where(np.abs(z[at]) <= penalty, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = [np.append(np.unique(_features([t])[1]), size - 1) for t in texts]
    for order in (np.random.default_rng(turn).permutation(len(rows)) for turn in range(passes)):
        for i in order:
            at = rows[i]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - rate * w
            n[at] += gradient**2
    learned = weights(np.arange(size))
    kept = np.flatnonzero(learned[:-1])
    return ToxicityModel(kept, learned[kept], float(learned[-1]))
