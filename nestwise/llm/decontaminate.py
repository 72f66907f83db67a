"""Benchmark passages inside training documents.

Every window of a document that has the size of a benchmark item gets a
64-bit SimHash over its five-word shingles, weighted by their length.  Four
16-bit blocks index the items' hashes: two hashes within ``RADIUS`` bits
differ by at most ``RADIUS // 4`` bits in some block, so looking up each block
finds every item within the radius.  The weighted shingles themselves then
decide.  Windows that share no shingle with any item of their size have
similarity zero and are skipped.

The documents are never shuffled: items travel to them, in passes of bounded
size, so memory does not grow with the benchmark.

Defined results: words are runs of letters and digits, A-Z count as a-z.  A
document shorter than an item is one window.  Texts of fewer than five words
have one shingle, all their words.  Empty or NULL texts and items match
nothing; repeated items and documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.storage import written
from nestwise.llm.words import (ALPHANUMERIC, find_words, pieces, shingle_hashes, span_hashes,
                                text_bytes)

SHINGLE = 5
RADIUS = 19
ITEMS_PER_PASS = 500
_BLOCKS = 4
_RESULT = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def _near_masks(bits: int) -> np.ndarray:
    """All 16-bit masks with at most ``bits`` bits set."""
    return np.array([sum(1 << b for b in chosen) for n in range(bits + 1)
                     for chosen in combinations(range(16), n)], np.uint32)


def _weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes, their weights (length in bytes), where each row's
    begin, and the number of words per row."""
    data, rows = text_bytes(texts)
    starts, ends, bounds = find_words(data, rows, ALPHANUMERIC)
    shingles, first = shingle_hashes(span_hashes(data, starts, ends), bounds, SHINGLE)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    word = np.arange(len(shingles)) - first[row] + bounds[row]
    last = np.minimum(word + SHINGLE, bounds[row + 1])
    length = np.concatenate(([0], np.cumsum(ends - starts)))
    return shingles, length[last] - length[word], first, np.diff(bounds)


def _simhashes(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray,
               sizes: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingles; runs are given by start and size."""
    signs = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    total = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(signs * weights[:, None].astype(np.int32), axis=0, out=total[1:])
    votes = total[starts + sizes] - total[starts]
    return np.packbits(votes > 0, axis=1).view(np.uint64).reshape(-1)


def _merged(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges [low, high) that cover the given ones."""
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.ones(len(low), bool)
    new[1:] = low[1:] > high[:-1]
    return low[new], high[np.append(new[1:], True)]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    n = high - low
    return np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())


class _Items:
    """The benchmark items of one pass, indexed by shingle and by SimHash."""

    def __init__(self, ids: list[int], texts: list[str]):
        shingles, weights, first, words = _weighted_shingles(pa.array(texts, pa.string()))
        self.ids, self.words = np.array(ids, np.int64), words
        self.sizes = np.diff(first)
        self.weight = np.array([weights[a:b].sum() for a, b in zip(first, first[1:])])
        owner = np.repeat(np.arange(len(ids)), self.sizes)
        order = np.lexsort((owner, shingles))
        self.shingles, self.owner = shingles[order], owner[order]
        self.contents = [np.unique(shingles[a:b], return_counts=True)
                         for a, b in zip(first, first[1:])]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[shingles >> np.uint64(44)] = True
        self.hashes = _simhashes(shingles, weights, first[:-1], self.sizes) \
            if len(shingles) else np.zeros(len(ids), np.uint64)
        masks = _near_masks(RADIUS // _BLOCKS)
        real = np.flatnonzero(self.sizes)
        self.blocks = []
        for block in range(_BLOCKS):
            value = (self.hashes[real] >> np.uint64(16 * block)).astype(np.uint32) & 0xFFFF
            near = (value[:, None] ^ masks).reshape(-1)
            order = np.argsort(near, kind="stable")
            items = np.repeat(real, len(masks))[order].astype(np.int32)
            self.blocks.append((np.searchsorted(near[order], np.arange(65537)), items))

    def near(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) pairs whose SimHashes lie within the radius."""
        found = []
        for block, (begins, items) in enumerate(self.blocks):
            value = ((hashes >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            low, high = begins[value], begins[value + 1]
            window = np.repeat(np.arange(len(hashes)), high - low)
            item = items[_ranges(low, high)]
            close = np.bitwise_count(hashes[window] ^ self.hashes[item]) <= RADIUS
            found.append(window[close] * len(self.ids) + item[close])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.ids), pairs % len(self.ids)


def _candidates(items: _Items, shingles: np.ndarray, weights: np.ndarray,
                first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, size, item) of the windows whose SimHash is near an item's."""
    hits = np.flatnonzero(items.maybe[shingles >> np.uint64(44)])
    low = np.searchsorted(items.shingles, shingles[hits])
    high = np.searchsorted(items.shingles, shingles[hits], side="right")
    at = np.repeat(hits, high - low)
    wanted = items.sizes[items.owner[_ranges(low, high)]]
    row = np.searchsorted(first, at, side="right") - 1
    out = []
    for size in np.unique(wanted):
        same = wanted == size
        begin, end = first[row[same]], first[row[same] + 1]
        left = np.maximum(at[same] - size + 1, begin)
        right = np.maximum(np.minimum(at[same], end - size), begin) + 1
        left = np.minimum(left, right - 1)
        low, high = _merged(left, right)
        starts = _ranges(low, high)
        ends = np.minimum(starts + size, first[np.searchsorted(first, starts, side="right")])
        # Sum only the stretches of text that these windows cover.
        a, b = _merged(starts, ends)
        stretch = np.searchsorted(a, starts, side="right") - 1
        local = starts - a[stretch] + np.concatenate(([0], np.cumsum(b - a)[:-1]))[stretch]
        region = _ranges(a, b)
        hashes = _simhashes(shingles[region], weights[region], local, ends - starts)
        window, item = items.near(hashes)
        fits = items.sizes[item] == size
        out.append((starts[window[fits]], (ends - starts)[window[fits]], item[fits]))
    if not out:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*out))


def _similarity(shingles: np.ndarray, weights: np.ndarray, content: tuple, total: int) -> float:
    """Weighted Jaccard similarity of a window's shingles and an item's."""
    values, index, counts = np.unique(shingles, return_index=True, return_counts=True)
    at = np.minimum(np.searchsorted(content[0], values), len(content[0]) - 1)
    both = np.where(content[0][at] == values, np.minimum(counts, content[1][at]), 0)
    common = int((both * weights[index]).sum())
    return common / max(int(weights.sum()) + total - common, 1)


def _matches(texts: pa.Array, items: _Items, least: float) -> Iterator[tuple]:
    shingles, weights, first, words = _weighted_shingles(texts)
    start, size, item = _candidates(items, shingles, weights, first)
    row = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort((start, item, row))
    start, size, item, row = start[order], size[order], item[order], row[order]
    edges = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(item, prepend=-1))
    for begin, end in zip(edges, np.append(edges[1:], len(row))):
        i, r = item[begin], row[begin]
        low, high = start[begin], start[end - 1] + size[end - 1]
        known = np.isin(shingles[low:high], items.contents[i][0])
        heavy = np.concatenate(([0], np.cumsum(known * weights[low:high])))
        mass = np.concatenate(([0], np.cumsum(weights[low:high])))
        a, b = start[begin:end] - low, start[begin:end] + size[begin:end] - low
        common = np.minimum(heavy[b] - heavy[a], items.weight[i])
        most = common / np.maximum(mass[b] - mass[a] + items.weight[i] - common, 1)
        best = (0.0, 0, 0)
        for k in np.argsort(-most, kind="stable"):
            if most[k] < least or most[k] <= best[0]:
                break
            s = slice(low + a[k], low + b[k])
            got = _similarity(shingles[s], weights[s], items.contents[i], int(items.weight[i]))
            best = max(best, (got, -int(s.start), int(b[k] - a[k])))
        if best[0] >= least:
            yield r, int(items.ids[i]), best[0], -best[1] - int(first[r]), \
                min(best[2] + SHINGLE - 1, int(words[r]))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame,
                            min_similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item (item_id, text) that it holds:
    doc_id, item_id, the similarity of the best window, and where that window
    begins and how many words it has."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    passages = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")) \
        .where("item_id IS NOT NULL AND text IS NOT NULL")
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], _RESULT)
    block: list = []

    def search() -> DataFrame:
        sent = context.broadcast(_Items([r["item_id"] for r in block], [r["text"] for r in block]))

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in pieces(batches):
                rows = list(_matches(batch.column("text"), sent.value, min_similarity))
                row, *rest = zip(*rows) if rows else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())),
                     *(pa.array(c, t) for c, t in zip(rest, (pa.int64(), pa.float64(), pa.int64(),
                                                             pa.int64())))],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return docs.mapInArrow(scan, _RESULT)

    for item in passages.toLocalIterator():
        block.append(item)
        if len(block) == ITEMS_PER_PASS:
            found = written(found.unionByName(search()), "benchmark-passages")
            block = []
    return found.unionByName(search()) if block else found
