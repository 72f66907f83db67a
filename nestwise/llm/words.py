"""Word and shingle hashes of Arrow text columns, computed on whole arrays.

The operators that compare texts need the hash of every word of every
document.  Splitting each text into Python strings costs far more than the
comparison itself, so these helpers work on the UTF-8 bytes of a batch: a
prefix sum of a polynomial hash gives the hash of any span by one
subtraction.  Delimiters are ASCII, so bytes and code points agree on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEED = 20240229


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[0] = 1
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        out[filled:filled + step] = out[:step] * np.uint64(pow(base, filled, 1 << 64))
        filled += step
    return out


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(_INVERSE, _BLOCK)
_BYTE = np.random.default_rng(_SEED).integers(1, _MASK, 256, np.uint64, endpoint=True)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]

#: Bytes of words parted by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[:0x80] = [chr(b).isalnum() for b in range(0x80)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes.

    ``starts`` and ``ends`` must each be in ascending order.  A-Z count as
    a-z with ``fold_case``.
    """
    table = _BYTE_FOLDED if fold_case else _BYTE
    sums = [np.empty(len(starts), np.uint64), np.empty(len(ends), np.uint64)]
    inverse = np.empty(len(starts), np.uint64)
    carry = total = 0
    up = down = 1
    for low in range(0, len(data) + 1, _BLOCK):
        block = data[low:low + _BLOCK]
        prefix = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * _UP[:len(block)], out=prefix[1:])
        for at, out in zip((starts, ends), sums):
            i, j = np.searchsorted(at, (low, low + _BLOCK))
            out[i:j] = prefix[at[i:j] - low] * np.uint64(up) + np.uint64(carry)
            if at is starts:
                inverse[i:j] = _DOWN[at[i:j] - low] * np.uint64(down)
        total = int(prefix[-1]) * up
        carry = (carry + total) & _MASK
        up = up * pow(_BASE, _BLOCK, 1 << 64) & _MASK
        down = down * pow(_INVERSE, _BLOCK, 1 << 64) & _MASK
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[1] - sums[0]) * inverse + lengths * np.uint64(0xD6E8FEB86659FD93))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each row begins (one more
    entry than rows).  NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size \
        else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, rows: np.ndarray,
               word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per row the index of its first word
    (one more entry than rows)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    starts = np.flatnonzero(inside & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~inside))
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE,
                fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and per row the index of its
    first word (one more entry than rows)."""
    data, rows = text_bytes(texts)
    starts, ends, bounds = find_words(data, rows, word_bytes)
    return span_hashes(data, starts, ends, fold_case), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray,
                   size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a row, in text order, and
    per row the index of its first run.  A row with fewer words, but at least
    one, has its whole word sequence as its only shingle."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    if not out_bounds[-1]:
        return np.zeros(0, np.uint64), out_bounds
    first = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    left = np.repeat(bounds[1:], runs) - first
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = padded[first + k] if k else words[first]
        if k and counts.min() < size:
            word = np.where(left > k, word, np.uint64(0))
        out = out * np.uint64(_BASE) + word
    return mix(out), out_bounds


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows of at most ``max_bytes`` of text
    (or one longer row), so that the arrays made from them stay small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        total = np.concatenate(([0], np.cumsum(sizes)))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(total, total[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end
