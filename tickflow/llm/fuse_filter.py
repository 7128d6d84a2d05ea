"""Binary fuse filters: static approximate sets of 64-bit keys at about 9 bits a key, without false negatives."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = struct.Struct("<QII")


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its 8-bit mark."""
    h = keys ^ np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(33)
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (h & inside)
    return np.stack([first, second, third]).astype(np.int64), ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """A filter that holds every one of ``keys`` (unsigned 64-bit, repeats allowed)."""
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << min(18, int(np.log(n) / np.log(3.33) + 2.25))
    slots_wanted = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    segments = max(1, int(np.ceil(slots_wanted / segment)) - 2)
    for seed in range(1, 1000):
        at, marks = _slots(keys, seed, segment, segments)
        if (order := _peel(at, (segments + 2) * segment)) is not None:
            table = np.zeros((segments + 2) * segment, np.uint8)
            for peeled, slots in reversed(order):
                # The key's own slot is still 0, so this sets it to what makes the three add up to the mark.
                table[slots] = marks[peeled] ^ table[at[0, peeled]] ^ table[at[1, peeled]] ^ table[at[2, peeled]]
            return _HEADER.pack(seed, segment, segments) + table.tobytes()
    raise ValueError("no seed gives a filter for these keys")


def _peel(at: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slot that only this key still uses), or None if some keys cannot be told apart."""
    count = np.bincount(at.ravel(), minlength=size)
    users = np.zeros(size, np.int64)  # the exclusive or of the keys that use a slot
    index = np.arange(at.shape[1])
    for slots in at:
        np.bitwise_xor.at(users, slots, index)
    rounds, left = [], at.shape[1]
    free = np.flatnonzero(count == 1)
    while len(free):
        keys, first = np.unique(users[free], return_index=True)
        rounds.append((keys, free[first]))
        left -= len(keys)
        for slots in at[:, keys]:
            np.subtract.at(count, slots, 1)
            np.bitwise_xor.at(users, slots, keys)
        touched = np.unique(at[:, keys])
        free = touched[count[touched] == 1]
    return None if left else rounds


def may_contain(packed: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; true for all it holds, and for about 1 in 256 others."""
    seed, segment, segments = _HEADER.unpack_from(packed)
    table = np.frombuffer(packed, np.uint8, offset=_HEADER.size)
    at, marks = _slots(keys, seed, segment, segments)
    return (table[at[0]] ^ table[at[1]] ^ table[at[2]]) == marks
