"""SuperMinHash signatures of word-shingle sets.

Every element of a set visits all registers of the signature in a pseudo-random order of its own and leaves at the
i-th stop the value i plus a fraction; a register keeps the least value left there. As an element's values lie in
different unit steps they are correlated, which gives estimates of a lower variance than independent hash functions.
A visit can stop as soon as no register holds a value from a later step, so large sets take a step or two.
"""

from __future__ import annotations

import numpy as np
import xxhash

REGISTERS = 128
_SEED = 42
_STEP_SHIFT = np.uint64(32)
_GOLDEN = 0x9E3779B97F4A7C15
_WORDS_CACHED = 1 << 20
# Elements whose visiting orders a task holds at a time.
_ELEMENTS_AT_ONCE = 1 << 15


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """XXH64 of words, remembered while there is room."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_CACHED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word, _SEED)
        return value


class Shingler:
    """Turns texts into sets of hashed word shingles."""

    def __init__(self, words: int):
        self.words = words
        self._hashes = _WordHashes()
        self._factors = _mix(np.arange(1, words + 2, dtype=np.uint64) * np.uint64(_GOLDEN)) | np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        """The sorted distinct 64-bit hashes of a text's shingles.

        A-Z are lower-cased and ASCII white space separates words. Fewer words than a shingle has count as one
        shingle; null, empty and blank texts have none.
        """
        parts = (text or "").encode().lower().split()
        codes = np.fromiter(map(self._hashes.__getitem__, parts), np.uint64, len(parts))
        size = min(self.words, len(codes))
        if not size:
            return codes
        total = np.full(len(codes) - size + 1, size, np.uint64) * self._factors[-1]
        for place in range(size):
            total += codes[place : place + len(total)] * self._factors[place]
        total = np.sort(_mix(total))
        return total[np.concatenate(([True], total[1:] != total[:-1]))]


def signatures(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """One row of ``registers`` values for each set of distinct 64-bit hashes; an empty set keeps the greatest value everywhere.

    The share of registers on which two rows agree estimates the sets' Jaccard similarity.
    """
    out = np.full((len(sets), registers), ~np.uint64(0))
    flat = out.ravel()
    sizes = np.array([len(s) for s in sets], np.int64)
    first = 0
    while first < len(sets):
        last = first + max(1, int(np.searchsorted(np.cumsum(sizes[first:]), _ELEMENTS_AT_ONCE, "right")))
        codes = np.concatenate(sets[first:last])
        _visit(codes, np.repeat(np.arange(first, last), sizes[first:last]), out, flat)
        first = last
    return out


def _visit(codes: np.ndarray, owner: np.ndarray, out: np.ndarray, flat: np.ndarray) -> None:
    registers = out.shape[1]
    order = None
    for step in range(registers):
        if not len(codes):
            return
        draw = _mix(codes + np.uint64((step + 1) * _GOLDEN % (1 << 64)))
        stop = step + ((draw >> _STEP_SHIFT) * np.uint64(registers - step) >> _STEP_SHIFT).astype(np.int64)
        value = (np.uint64(step) << _STEP_SHIFT) | (draw & np.uint64(0xFFFFFFFF))
        if order is None:
            register = stop
        else:
            rows = np.arange(len(codes))
            register = order[rows, stop].astype(np.int64)
            order[rows, stop] = order[:, step]
        np.minimum.at(flat, owner * registers + register, value)
        # Later values are greater than any of this step, so a signature that is full by now is final.
        last = np.uint64(step + 1) << _STEP_SHIFT
        sets = np.unique(owner)
        open_ = np.zeros(len(out), bool)
        open_[sets] = out[sets].max(axis=1) >= last
        left = open_[owner]
        if order is None:
            codes, owner, stop = codes[left], owner[left], stop[left]
            order = np.tile(np.arange(registers, dtype=np.uint16), (len(codes), 1))
            order[np.arange(len(codes)), stop] = 0
        elif not left.all():
            codes, owner, order = codes[left], owner[left], order[left]
