"""Text quality by compression.

Two zstandard dictionaries are built from texts labelled good and bad. A text resembles the class whose
dictionary compresses it better: the difference of the two compressed sizes, relative to their sum, is
turned into a probability by a logistic curve fitted on labelled texts that went into neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import zstandard

_BLOCK_BYTES = 1024
_LEVEL = 6
_DICTIONARY_BYTES = 384 * 1024
_PIECE_CHARS = 256


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0
    _coders: tuple = field(default=(), repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_coders": ()}

    def difference(self, text: str | None) -> float:
        """-1 to 1: how much smaller the text gets with the good dictionary. Long texts are compressed in blocks."""
        if not self._coders:
            as_dictionary = lambda data: zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            coders = []
            for data in (self.good, self.bad):
                dictionary = as_dictionary(data)
                dictionary.precompute_compress(level=_LEVEL)
                coders.append(zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=False, write_content_size=False))
            self._coders = tuple(coders)
        data = (text or "").encode()
        blocks = [data[i : i + _BLOCK_BYTES] for i in range(0, len(data), _BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(b)) for b in blocks) for c in self._coders)
        return (bad - good) / max(bad + good, 1)

    def score(self, text: str | None) -> float:
        """The probability that a text is good; an empty one has a difference of 0."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def _material(texts: list[str]) -> bytes:
    """A dictionary filled with pieces of all texts: one of each in turn, from places spread over its whole length."""
    left = [(i, [t[at : at + _PIECE_CHARS] for at in range(0, len(t), _PIECE_CHARS)]) for i, t in enumerate(texts) if t]
    taken, size = [], 0
    while left and size < _DICTIONARY_BYTES:
        for i, pieces in left:
            # Steps of the golden ratio spread the places of successive texts and turns evenly.
            taken.append(pieces.pop(int((i + len(pieces)) * 0.6180339887498949 % 1 * len(pieces))))
            size += len(taken[-1].encode()) + 1
            if size >= _DICTIONARY_BYTES:
                break
        left = [(i, pieces) for i, pieces in left if pieces]
    return "\n".join(taken).encode()[:_DICTIONARY_BYTES] or b"\n" * 8


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel:
    """Half the labelled texts build the dictionaries, the other half fits the curve. 1 marks good texts."""
    y = np.array(labels)
    build = np.arange(len(texts)) % 2 == 0
    pick = lambda label: [texts[i] for i in np.flatnonzero(build & (y == label))]
    model = QualityModel(_material(pick(1)), _material(pick(0)))
    x, target = np.array([model.difference(texts[i]) for i in np.flatnonzero(~build)]), y[~build]
    model.slope, model.offset = _logistic(x, target)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset by Newton's method, slightly regularised so that separable data have a solution."""
    if not len(x):
        return 1.0, 0.0
    scale = float(np.std(x)) or 1.0
    features = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        w += np.linalg.solve(curvature, features.T @ (y - p) - 1e-2 * w)
    return float(w[0] / scale), float(w[1])
