"""CRC-32 of every run of one to three words of a text column, on whole arrays.

CRC-32 is linear: the checksum of a span is the XOR of one contribution per
byte, which depends only on the byte and its distance from the span's end, and
a constant for the span's length.  With the contributions in a table, one
``bitwise_xor.reduceat`` gives the checksums of all spans.  Spans longer than
the table are folded block by block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nestwise.llm.spans import ranges
from nestwise.llm.words import ALPHANUMERIC, find_words, text_bytes

_REACH = 128
_SLICE = 1 << 17
_ONES = np.uint32(0xFFFFFFFF)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _contributions(reach: int) -> np.ndarray:
    """Row d + 1 holds what each byte adds at distance d from the end of a
    span; row 0 is zero, for bytes that lie behind it."""
    step = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32)
    step ^= np.uint32(zlib.crc32(b"\0"))
    out = np.zeros((reach + 1, 256), np.uint32)
    out[1] = step
    for d in range(2, reach + 1):
        out[d] = (out[d - 1] >> np.uint32(8)) ^ step[out[d - 1] & np.uint32(0xFF)]
    return out


_TABLE = _contributions(_REACH)
_FLAT = _TABLE.ravel()
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(_REACH + 1)], np.uint32)


def _advance(register: np.ndarray) -> np.ndarray:
    """The register after a whole block of zero bytes: it acts like four
    message bytes at the block's start."""
    out = np.zeros(len(register), np.uint32)
    for k in range(4):
        byte = (register >> np.uint32(8 * k)) & np.uint32(0xFF)
        out ^= _TABLE[_REACH - k][byte]
    return out


def long_span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of byte spans of any length, folded in blocks from the left.
    A span's first block takes what is left over."""
    out = np.empty(len(starts), np.uint32)
    blocks = -(-(ends - starts) // _REACH)
    order = np.argsort(-blocks, kind="stable")
    for low in range(0, len(order), 4096):
        part = order[low:low + 4096]
        count, end = blocks[part], ends[part]
        head = end - starts[part] - (count - 1) * _REACH
        register = _LENGTH[head] ^ _ONES
        for k in range(int(count[0]) if len(part) else 0):
            open_ = int(np.searchsorted(-count, -k, side="left"))
            size = head[:open_] if k == 0 else np.full(open_, _REACH)
            until = end[:open_] - (count[:open_] - 1 - k) * _REACH
            at = ranges(until - size, size)
            key = (np.repeat(until, size) - at) * 256 + data[at]
            edges = np.cumsum(size) - size
            block = np.bitwise_xor.reduceat(_FLAT[key], edges)
            if k:
                register[:open_] = _advance(register[:open_])
            register[:open_] ^= block
        out[part] = register ^ _ONES
    return out


def word_run_crcs(texts: pa.Array, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words of each text,
    lower-cased (A-Z) and joined by one space, and the row of each run.

    Words are runs of ASCII letters and digits and of everything beyond ASCII.
    The runs come in slices of bounded size, so a very long text
    needs no more memory than a short one.
    """
    data, rows = text_bytes(texts)
    starts, ends, words = find_words(data, rows, ALPHANUMERIC)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(words))
    total = np.cumsum(ends - starts + 1)
    at = 0
    while at < len(starts):
        until = int(np.searchsorted(total, (total[at - 1] if at else 0) + _SLICE, side="right"))
        until = max(until, at + 1)
        first = max(at - longest + 1, 0)
        yield from _slice_crcs(data, starts[first:until], ends[first:until], row[first:until],
                               at - first, longest)
        at = until


def _slice_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, row: np.ndarray,
                skip: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs that end behind the first ``skip`` words."""
    size = ends - starts + 1
    at = ranges(starts, size)
    np.minimum(at, len(data) - 1, out=at)
    joined = _LOWER[data[at]]
    begin = np.cumsum(size) - size
    end = begin + size - 1
    joined[end] = 0x20
    place = np.arange(len(joined))
    last = np.arange(len(starts))
    sums = np.zeros(len(starts), np.uint32)
    for k in range(longest):
        # What each word adds to the run that ends k words behind it.
        behind = np.repeat(end[np.minimum(last + k, len(end) - 1)], size) - place
        np.clip(behind, 0, _REACH, out=behind)
        part = np.bitwise_xor.reduceat(_FLAT[behind * 256 + joined], begin)
        sums[k:] ^= part[:len(part) - k]
        ending = np.arange(max(k, skip), len(starts))
        ending = ending[row[ending - k] == row[ending]]
        length = end[ending] - begin[ending - k]
        crc = sums[ending] ^ _LENGTH[np.minimum(length, _REACH)]
        over = np.flatnonzero(length > _REACH)
        if len(over):
            crc[over] = long_span_crcs(joined, begin[ending[over] - k], end[ending[over]])
        yield crc, row[ending]
