"""Byte-level BPE ids of whole text columns with the ``tokenizers`` library.

The library spends most of its time on words it has met before.  Here a text
column is cut into the pieces that the tokenizer's own split rule gives, and
the library encodes each distinct piece once.  A text that spells out a
special token goes to the library whole.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nestwise.llm.spans import SpanEncoder
from nestwise.llm.words import text_bytes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_WHITE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
          0x202F, 0x205F, 0x3000)


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    of = {"L": _LETTER, "N": _NUMBER}
    kinds = np.array([of.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)],
                     np.uint8)
    kinds[list(_WHITE)] = _SPACE
    return kinds


@cache
def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 characters stand for themselves, the rest follow from
    U+0100."""
    same = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in same]
    return {b: chr(b) for b in same} | {b: chr(0x100 + k) for k, b in enumerate(rest)}


def split_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin in an array of code points whose rows begin at
    ``rows``: runs of letters, of numbers and of other signs, each with one
    space before it, English contractions, and the white space between."""
    n = len(points)
    kind = _kinds()[points]
    edge = np.zeros(n + 4, bool)
    edge[rows] = True
    before = np.full(n, 255, np.uint8)
    before[1:] = kind[:-1]
    before[edge[:n]] = 255
    space = kind == _SPACE
    blank_before = np.zeros(n, bool)
    blank_before[1:] = points[:-1] == 0x20
    blank_before &= ~edge[:n]
    last_space = np.zeros(n, bool)
    last_space[:-1] = space[:-1] & ~space[1:] & ~edge[1:n]
    start = np.where(space, (before != _SPACE) | last_space, (before != kind) & ~blank_before)

    quotes = np.flatnonzero((points == 0x27) & start)
    if len(quotes):
        padded = np.concatenate((points, np.zeros(3, points.dtype)))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~edge[quotes + 1]
        long = np.zeros(len(quotes), bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1]))
        long &= ~edge[quotes + 1] & ~edge[quotes + 2]
        start[quotes[short | long] + 1] = False
        after = np.concatenate((quotes[short] + 2, quotes[long] + 3))
        start[after[after < n]] = True
    return np.flatnonzero(start)


class ByteBpe:
    """Encodes text columns with the tokenizer in ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder()
                        .values()]
        letters = _byte_letters()
        model = self.tokenizer.model

        def encode(pieces: list[bytes]) -> list[list[int]]:
            return [[t.id for t in model.tokenize(p.decode("latin-1").translate(letters))]
                    for p in pieces]

        self.spans = SpanEncoder(encode)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has; NULL
        counts as empty."""
        data, rows = text_bytes(texts)
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts = at[split_starts(points, np.searchsorted(at, rows))]
        ids, lengths = self.spans.ids(data, starts, np.append(starts[1:], len(data))[:len(starts)])
        total = np.concatenate(([0], np.cumsum(lengths)))
        bounds = total[np.searchsorted(starts, rows)]
        counts = np.diff(bounds)
        whole = {int(np.searchsorted(rows, at, side="right")) - 1
                 for token in self.special for at in _find_all(raw, token)}
        if not whole:
            return ids, counts
        parts = []
        for k in range(len(rows) - 1):
            if k in whole:
                text = raw[rows[k]:rows[k + 1]].decode("utf-8")
                part = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                counts[k] = len(part)
            else:
                part = ids[bounds[k]:bounds[k + 1]]
            parts.append(part)
        return np.concatenate(parts), counts


def _find_all(raw: bytes, token: bytes):
    at = raw.find(token)
    while at >= 0:
        yield at
        at = raw.find(token, at + 1)
