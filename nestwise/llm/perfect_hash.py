"""A minimal perfect hash over distinct 64-bit keys, worked on whole arrays.

Level by level, keys that hash to a bit of their own keep it; the others move
to the next level.  A key's number is the rank of its bit, so n keys map to
0..n-1 with a few bits per key and one or two probes on average.
"""

from __future__ import annotations

import numpy as np

from nestwise.llm.words import mix

_LOAD = 1.5


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        """``sizes`` bits per level; ``bits`` all levels packed, each padded
        to whole 64-bit words."""
        self.sizes, self.bits = sizes, bits
        words = np.bitwise_count(bits).astype(np.int64)
        self.rank = np.concatenate(([0], np.cumsum(words)))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys = np.unique(keys)
        sizes, levels = [], []
        while len(keys):
            size = max(64, int(len(keys) * _LOAD))
            at = (_spread(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=-(-size // 64) * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels or [np.zeros(0, np.uint64)]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1, or any number, for keys not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        first = 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (_spread(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = first + (at >> 6), (at & 63).astype(np.uint64)
            value = self.bits[word] >> bit
            hit = (value & np.uint64(1)) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (self.rank[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
            first += -(-size // 64)
        return out
