"""Minimal perfect hashing: n distinct keys to the numbers 0 to n - 1, in about three bits a key beside the keys.

Keys are dealt to the slots of a bitmap. Those alone in their slot keep it, the others go on to the next, smaller
bitmap. The number of a key is the count of bits set before its own.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.words import mix

_SPREAD = 1.5


class PerfectHash:
    """Numbers for a set of non-negative 64-bit keys; the keys are kept by number, to tell others apart."""

    def __init__(self, keys: np.ndarray):
        self.levels, left, before = [], keys.astype(np.uint64), 0
        while len(left):
            slots = int(len(left) * _SPREAD) + 64
            place = self._place(left, len(self.levels), slots)
            alone = np.bincount(place, minlength=slots) == 1
            words = np.packbits(np.pad(alone, (0, -slots % 64)), bitorder="little").view(np.uint64)
            filled = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((slots, words, np.r_[0, filled[:-1]] + before))
            before += int(filled[-1])
            left = left[~alone[place]]
        self.keys = np.full(len(keys), -1, np.int64)
        self.keys[self._number(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(slots)).astype(np.int64)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out, open_, keys = np.full(len(keys), -1, np.int64), np.arange(len(keys)), keys.astype(np.uint64)
        for level, (slots, words, before) in enumerate(self.levels):
            place = self._place(keys[open_], level, slots)
            word, bit = words[place >> 6], (place & 63).astype(np.uint64)
            found = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[open_[found]] = (before[place >> 6] + below)[found]
            open_ = open_[~found]
        return out

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for a key that is not in the set."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        found = self._number(keys)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1)
