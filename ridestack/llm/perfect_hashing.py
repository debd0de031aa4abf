"""Minimal perfect hashing of integer keys, for whole numpy arrays at a time."""

from __future__ import annotations

import numpy as np

from ridestack.llm.texts import mix

#: Bits for each key left on a level; more bits make fewer levels.
_LOAD = 2


class PerfectHash:
    """Numbers ``0`` to ``n - 1`` for ``n`` distinct keys, in about four bits a key.

    On each level every key left marks one bit. A key that is alone on its bit
    stays there, and its number is the count of such bits before it; all others
    go on to the next level. A key that was not built in gets -1 or the number
    of another key, so callers compare with the key that they stored there.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(keys)
        placed = 0
        while len(keys):
            words = -(-_LOAD * len(keys) // 64)
            at = self._places(keys, len(self.levels), words)
            alone = np.bincount(at, minlength=64 * words) == 1
            bits = np.packbits(alone, bitorder="little").view("<u8")
            ones = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((bits, placed + np.cumsum(ones) - ones))
            placed += int(ones.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64(level + 1 << 40)) % np.uint64(64 * words)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (bits, before) in enumerate(self.levels):
            at = self._places(keys[left], level, len(bits))
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            here = ((word >> bit) & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[here]] = (before[at >> 6] + lower)[here]
            left = left[~here]
        return found
