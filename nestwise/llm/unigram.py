"""SentencePiece-style encoding by the best-scoring segmentation.

The vocabulary lies in a double-array trie over UTF-8 bytes.  Viterbi search
finds the pieces with the highest sum of log scores.  White space is written
as a marker (U+2581), and characters without a piece fall back to one piece
per byte, so decoding gives back every text exactly.

No piece continues past white space, so the best segmentation of a text is
that of its words: each distinct word is searched once, and many words are
searched together, one array operation per byte position.

Defined results: NULL counts as empty and has no pieces.  A marker character
that a text itself holds is spelled in bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from nestwise.llm.spans import SpanEncoder, ranges
from nestwise.llm.words import pieces, text_bytes

MARKER = "▁"
_MISSING = -1e30
#: Longer words are searched one at a time.
_LONG = 64
#: So many words are searched together.
_TOGETHER = 5_000
#: Bytes of text that a task works on at a time.
_PIECE = 2 << 20


class DoubleArrayTrie:
    """Byte strings in two arrays: the child of node n by byte b is
    ``base[n] + b``, if ``check`` there names n."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for word, value in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        # No child lies in the first 256 cells, so that any later one can hold any byte.
        places, used = [0] * len(children), bytearray(b"\x01" * 256)
        base_at = [0] * len(children)
        tried = dict.fromkeys(range(257), 256)
        # Nodes with many children need room; the others fit into the gaps.
        for node in sorted(range(len(children)), key=lambda n: -len(children[n])):
            kids = children[node]
            if not kids:
                break
            # Cells that failed nodes with as many children rarely fit this one.
            low, cell = min(kids), tried[len(kids)]
            while True:
                if cell + 512 > len(used):
                    used.extend(bytes(4096))
                cell = used.find(0, cell)
                base = cell - low
                if not any(used[base + byte] for byte in kids):
                    break
                cell += 1
            base_at[node] = base
            for byte, kid in kids.items():
                used[base + byte] = 1
                places[kid] = base + byte
            tried[len(kids)] = cell
        size = len(used) + 256
        self.base = np.zeros(size, np.int32)
        self.check = np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        self.base[places] = base_at
        for node, kids in enumerate(children):
            self.check[[places[kid] for kid in kids.values()]] = places[node]
        self.value[[places[node] for node in ends]] = list(ends.values())


_CHAR_BYTES = np.ones(256, np.int64)
_CHAR_BYTES[0xC0:0xE0], _CHAR_BYTES[0xE0:0xF0], _CHAR_BYTES[0xF0:] = 2, 3, 4


class Spelling:
    """The bytes of every piece, end to end."""

    def __init__(self, spelled: list[bytes]):
        self.letters = np.frombuffer(b"".join(spelled), np.uint8)
        self.sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        self.begins = np.cumsum(self.sizes) - self.sizes

    def texts(self, ids: pa.Array) -> pa.Array:
        """The text of each row of an Arrow list column of piece ids.  The
        space that encoding puts before a text is taken off."""
        flat = ids.flatten().to_numpy()
        rows = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))))
        sizes = self.sizes[flat]
        letters = self.letters[ranges(self.begins[flat], sizes)]
        bounds = np.concatenate(([0], np.cumsum(sizes)))[rows]
        spoken = np.diff(bounds) > 0
        letters = np.delete(letters, bounds[:-1][spoken])
        bounds[1:] -= np.cumsum(spoken)
        out = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(bounds.astype(np.int64)),
                                               pa.py_buffer(letters))
        out.validate(full=True)
        return out.cast(pa.string())


class UnigramPieces:
    """Pieces with log scores from a SentencePiece model file.

    A model of merges stores ranks and no probabilities.  Its pieces then get
    the log of one over their rank, as word frequencies roughly follow."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        names = [model.id_to_piece(k) for k in range(size)]
        self.bytes_ids = np.zeros(256, np.int64)
        spelled = []
        words = {}
        for k, name in enumerate(names):
            plain = name.replace(MARKER, " ").encode()
            if model.is_byte(k):
                plain = bytes([int(name[1:-1], 16)])
                self.bytes_ids[plain[0]] = k
            elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
                plain = b""
            elif plain:
                words[plain] = k
            spelled.append(plain)
        self.spelling = Spelling(spelled)
        scores = np.array([model.get_score(k) for k in range(size)])
        real = scores[list(words.values())]
        if (real == np.round(real)).all():
            scores = -np.log1p(np.abs(scores))
        self.scores = scores
        self.fallback = float(scores[list(words.values())].min()) - 10
        self.trie = DoubleArrayTrie(words)

    def search(self, words: list[bytes]) -> list[list[int]]:
        """The ids of the best segmentation of each word."""
        out: list[list[int]] = [[]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        short = order[:np.searchsorted(sizes[order], _LONG, side="right")]
        for low in range(0, len(short), _TOGETHER):
            part = short[low:low + _TOGETHER].tolist()
            for k, ids in zip(part, self._search_many([words[k] for k in part])):
                out[k] = ids
        for k in order[len(short):].tolist():
            out[k] = self._search_one(words[k])
        return out

    def _search_many(self, words: list[bytes]) -> Iterator[list[int]]:
        n, trie = len(words), self.trie
        sizes = np.fromiter(map(len, words), np.int64, n)
        longest = int(sizes.max())
        text = np.zeros((longest, n), np.int64)
        row = np.repeat(np.arange(n), sizes)
        text[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = \
            np.frombuffer(b"".join(words), np.uint8)
        best = np.full((longest + 1, n), _MISSING)
        best[0] = 0
        piece, width = np.full((2, longest + 1, n), -1, np.int64)
        for begin in range(longest):
            here = np.flatnonzero((sizes > begin) & (best[begin] > _MISSING))
            char = np.zeros(n, np.int64)
            char[here] = _CHAR_BYTES[text[begin, here]]
            spelled = np.zeros(n, bool)
            rows, node, end = here, np.zeros(len(here), np.int64), begin
            while len(rows):
                step = trie.base[node] + text[end, rows]
                known = trie.check[step] == node
                rows, node, end = rows[known], step[known], end + 1
                value = trie.value[node]
                whole = value >= 0
                at, ids = rows[whole], value[whole]
                spelled[at[char[at] == end - begin]] = True
                score = best[begin, at] + self.scores[ids]
                better = score > best[end, at]
                at = at[better]
                best[end, at], piece[end, at], width[end, at] = score[better], ids[better], end - begin
                more = sizes[rows] > end
                rows, node = rows[more], node[more]
            bare = here[~spelled[here]]
            end_at = begin + char[bare]
            score = best[begin, bare] + self.fallback
            better = score > best[end_at, bare]
            bare, end_at = bare[better], end_at[better]
            best[end_at, bare], piece[end_at, bare] = score[better], -1
            width[end_at, bare] = char[bare]
        for word, pieces_, widths in zip(words, piece.T.tolist(), width.T.tolist()):
            yield self._back(word, pieces_, widths)

    def _search_one(self, word: bytes) -> list[int]:
        trie, scores = self.trie, self.scores
        base, check, value = trie.base, trie.check, trie.value
        best = [0.0] + [_MISSING] * len(word)
        piece, width = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        for begin in range(len(word)):
            if best[begin] == _MISSING:
                continue
            char, spelled, node = int(_CHAR_BYTES[word[begin]]), False, 0
            for end in range(begin + 1, len(word) + 1):
                step = int(base[node]) + word[end - 1]
                if check[step] != node:
                    break
                node = step
                if (k := int(value[node])) >= 0:
                    spelled |= end - begin == char
                    if (score := best[begin] + float(scores[k])) > best[end]:
                        best[end], piece[end], width[end] = score, k, end - begin
            if not spelled and best[begin] + self.fallback > best[begin + char]:
                best[begin + char] = best[begin] + self.fallback
                piece[begin + char], width[begin + char] = -1, char
        return self._back(word, piece, width)

    def _back(self, word: bytes, piece: list[int], width: list[int]) -> list[int]:
        end, ids = len(word), []
        while end:
            begin = end - width[end]
            if piece[end] >= 0:
                ids.append(piece[end])
            else:
                ids.extend(int(self.bytes_ids[b]) for b in reversed(word[begin:end]))
            end = begin
        return ids[::-1]


def encode_pieces(docs: DataFrame, model: str, with_text: bool = False) -> DataFrame:
    """doc_id and ``ids``, the piece ids of each document's text.  With
    ``with_text``, also ``text``, what the ids spell, decoded in the same pass."""
    sent = docs.sparkSession.sparkContext.broadcast(UnigramPieces(model))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = SpanEncoder(sent.value.search)
        for batch in pieces(batches, max_bytes=_PIECE):
            data, rows = text_bytes(batch.column("text"))
            begins = np.zeros(len(data) + 1, bool)
            begins[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
            begins[rows] = True
            starts = np.flatnonzero(begins[:-1])
            ids, counts = words.ids(data, starts, np.append(starts[1:], len(data))[:len(starts)])
            total = np.concatenate(([0], np.cumsum(counts)))
            bounds = total[np.searchsorted(starts, rows)].astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids.view(np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": found}
            if with_text:
                columns["text"] = sent.value.spelling.texts(found)
            yield pa.RecordBatch.from_pydict(columns)

    text = F.col("text").cast("string")
    marked = F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), text)).otherwise("")
    return docs.select(F.col("doc_id").cast("long"), marked.alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>" + ", text string" * with_text)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, the text that the ids spell."""
    sent = encoded.sparkSession.sparkContext.broadcast(UnigramPieces(model).spelling)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, sent.value.texts(batch.column("ids"))],
                                             [*batch.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
