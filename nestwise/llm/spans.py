"""Encode the spans of a text column once per distinct span."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

from nestwise.llm.words import span_hashes


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [start, start + length), one after another."""
    shift = starts - np.concatenate(([0], np.cumsum(lengths)[:-1]))
    return np.repeat(shift, lengths) + np.arange(lengths.sum())


class SpanEncoder:
    """Token ids of byte spans.  ``encode`` maps a list of distinct spans to
    their ids.  What it returns is remembered in flat arrays, which start anew
    once they hold ``limit`` bytes."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]],
                 limit: int = 24 << 20):
        self.encode = encode
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        """Known spans by ascending hash, each with the place and number of its
        ids in ``flat``."""
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.sizes = np.zeros((2, 0), np.int32)
        self.flat = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, spans: list[bytes]) -> None:
        found = self.encode(spans)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
        begins = len(self.flat) + np.cumsum(sizes, dtype=np.int32) - sizes
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.begins = np.insert(self.begins, at, begins)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.flat = np.concatenate((self.flat, flat))

    def ids(self, data: np.ndarray, starts: np.ndarray,
            ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in order, and how many each span has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        hashes, first, span = np.unique(span_hashes(data, starts, ends, fold_case=False),
                                        return_index=True, return_inverse=True)
        if 16 * len(self.hashes) + 4 * len(self.flat) > self.limit:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            raw = memoryview(data)
            at = first[new]
            self._learn(hashes[new], [bytes(raw[a:b]) for a, b in
                                      zip(starts[at].tolist(), ends[at].tolist())])
        known = np.searchsorted(self.hashes, hashes)[span]
        lengths = self.sizes[known].astype(np.int64)
        return self.flat[ranges(self.begins[known], lengths)], lengths
