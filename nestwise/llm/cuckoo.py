"""A cuckoo filter over 64-bit hashes, worked on whole arrays.

Each key has two buckets of four 16-bit fingerprints.  Unlike a Bloom filter
it supports deletion.  It never misses a key that was added; about one other
key in eight thousand looks present.
"""

from __future__ import annotations

import numpy as np

from nestwise.llm.words import mix

_SLOTS = 4
_ROUNDS = 500


class CuckooFilter:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, n: int) -> "CuckooFilter":
        """An empty filter that holds ``n`` keys at a load of 80 % or less."""
        buckets = 1 << max(2, int(np.ceil(np.log2(max(n, 1) / (0.8 * _SLOTS)))))
        return cls(np.zeros((buckets, _SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(data, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(print_.astype(np.uint64)) & np.uint64(len(self.table) - 1)) \
            .astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = mix(keys.astype(np.uint64))
        prints = np.maximum(spread >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return (spread & np.uint64(len(self.table) - 1)).astype(np.int64), prints

    def contains(self, keys: np.ndarray) -> np.ndarray:
        first, prints = self._places(keys)
        second = self._other(first, prints)
        wanted = prints[:, None]
        return ((self.table[first] == wanted) | (self.table[second] == wanted)).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys (each once); False if the filter is too full, in which
        case it must be built anew, larger."""
        bucket, prints = self._places(keys)
        rng = np.random.default_rng(len(keys))
        for round_ in range(_ROUNDS):
            if not len(bucket):
                return True
            order = np.argsort(bucket, kind="stable")
            bucket, prints = bucket[order], prints[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            taken = self.table[bucket] != 0
            free = _SLOTS - taken.sum(axis=1)
            fits = rank < free
            slots = np.argsort(taken, axis=1, kind="stable")
            self.table[bucket[fits], slots[fits, rank[fits]]] = prints[fits]
            left = ~fits
            if round_:
                # One key per full bucket takes a slot; the evicted one moves on.
                kick = np.flatnonzero(left & (rank == free))
                slot = rng.integers(0, _SLOTS, len(kick))
                evicted = self.table[bucket[kick], slot]
                self.table[bucket[kick], slot] = prints[kick]
                prints[kick] = evicted
            bucket, prints = bucket[left], prints[left]
            bucket = self._other(bucket, prints)
        return not len(bucket)

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        first, prints = self._places(keys)
        second = self._other(first, prints)
        while len(first):
            lower = np.minimum(first, second)
            _, now = np.unique(lower * 65536 + prints, return_index=True)
            for buckets in (first, second):
                hit = self.table[buckets[now]] == prints[now][:, None]
                found = hit.any(axis=1)
                self.table[buckets[now[found]], hit[found].argmax(axis=1)] = 0
                now = now[~found]
            keep = np.ones(len(first), bool)
            keep[np.unique(lower * 65536 + prints, return_index=True)[1]] = False
            first, second, prints = first[keep], second[keep], prints[keep]
