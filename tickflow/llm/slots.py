"""Minimal perfect hashing of 16-byte digests: each of n distinct digests gets a slot of its own from 0 to n - 1."""

from __future__ import annotations

import numpy as np

DIGEST = np.dtype([("high", "<u8"), ("low", "<u8")])
_ROOM = 1.5


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (digests["high"] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD6E8FEB86659FD93) + digests["low"]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class SlotTable:
    """Slots for distinct ``digests``.

    Digests that have a place of a level to themselves stay there, the others move on to the next level. A
    slot is the number of occupied places before a digest's own.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = digests, 0
        while len(left):
            size = int(_ROOM * len(left)) + 1
            at = _place(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.where(alone, np.cumsum(alone) - 1 + taken, -1))
            taken += int(alone.sum())
            left = left[~alone[at]]
        self.digests = np.empty(taken, DIGEST)
        self.digests[self._slots(digests)] = digests

    def _slots(self, digests: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(digests), -1, np.int64), np.arange(len(digests))
        for level, table in enumerate(self.levels):
            found = table[_place(digests[left], level, len(table))]
            slots[left] = found
            left = left[found < 0]
        return slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        slots = self._slots(digests)
        if len(self.digests):
            slots[self.digests[slots] != digests] = -1
        return slots
