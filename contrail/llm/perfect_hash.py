"""Minimal perfect hash of a set of integers: each of n keys gets its own number from 0 to n - 1."""

from __future__ import annotations

import numpy as np

from contrail.llm.words import mixed

#: Bits per key of a level's table.
SPARE = 2


class PerfectHash:
    """Numbers of distinct 64-bit keys, in about four bits a key beside the keys themselves.

    Each level has a table of bits.  A key that is alone at its place there is settled; the others
    go on to the next, smaller level.  A key's number is the count of set bits before its own.  The
    keys are kept in this order, so that a lookup tells strangers from members.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(np.asarray(keys, dtype=np.int64))
        tables = []
        while len(left):
            place = self._place(left, len(tables), SPARE * len(left))
            alone = np.bincount(place, minlength=SPARE * len(left)) == 1
            tables.append(alone)
            left = left[~alone[place]]
        self.sizes = [len(t) for t in tables]
        bits = np.packbits(np.concatenate(tables) if tables else np.zeros(0, bool), bitorder="little")
        self.words = np.frombuffer(np.append(bits, np.zeros(8 - len(bits) % 8, np.uint8)).tobytes(), dtype="<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        self.keys = np.zeros(int(counts.sum()), dtype=np.int64)
        known = np.unique(np.asarray(keys, dtype=np.int64))
        self.keys[self._number(known)] = known

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out, left, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + self._place(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            held = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[held]] = (self.before[at >> 6] + below)[held]
            left, start = left[~held], start + size
        return out

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for one that isn't in the set."""
        keys = np.asarray(keys, dtype=np.int64)
        if not len(self.keys):
            return np.full(len(keys), -1, dtype=np.int64)
        found = self._number(keys)
        return np.where(self.keys[found] == keys, found, -1)
