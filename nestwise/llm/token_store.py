"""Token ids of documents in binary shards with keyed access.

A shard holds the ids of a run of documents in ascending doc_id order as raw
little-endian integers, so a training loader can map it into memory.  Behind
them follow a minimal perfect hash of the doc_ids and, per key, a fingerprint
and the document's place.  A lookup costs one hash and one read, whatever the
shard's size.

Tasks write under names of their own, and only shards whose task succeeded
are listed; a retried or lost task leaves a file that nothing refers to.

Layout: ids | int64 documents' first ids | int64 keys | int64 level sizes |
uint64 level bits | uint32 fingerprints | int64 places | int64 x 8 counts.

Defined results: NULL texts are empty, and every document ends with the end
id.  Rows that repeat a doc_id follow each other in the order of their texts;
a lookup returns them all.  Rows without a doc_id come first and have no key.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.llm.byte_bpe import ByteBpe
from nestwise.llm.perfect_hash import PerfectHash
from nestwise.llm.spans import ranges
from nestwise.llm.words import mix, pieces

_FOOTER = 8 * 8


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)) \
        .astype(np.uint32)


def _write_shard(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpe(tokenizer)
        wide = encoder.tokenizer.get_vocab_size() > 1 << 16 or end_id >= 1 << 16
        files, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.ids"
        keys, counts, out = [], [], None
        for batch in pieces(batches):
            if out is None:
                files.create_dir(root)
                out = files.open_output_stream(f"{root}/{name}")
            ids, lengths = encoder.ids(batch.column("text"))
            ended = np.insert(ids, np.cumsum(lengths), end_id)
            out.write(ended.astype("<u4" if wide else "<u2").tobytes())
            keys.append(batch.column("doc_id"))
            counts.append(lengths + 1)
        if out is None:
            return
        doc_ids = pa.chunked_array(keys).combine_chunks()
        nulls = doc_ids.null_count
        known = doc_ids.drop_null().to_numpy()
        starts = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        distinct, first = np.unique(known, return_index=True)
        index = PerfectHash.build(distinct)
        number = index.numbers(distinct)
        prints, places = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64)
        prints[number], places[number] = _fingerprints(distinct), first + nulls
        for part, kind in ((starts, "<i8"), (known, "<i8"), (index.sizes, "<i8"),
                           (index.bits, "<u8"), (prints, "<u4"), (places, "<i8")):
            out.write(part.astype(kind).tobytes())
        out.write(np.array([wide, len(starts) - 1, nulls, len(index.sizes), len(index.bits),
                            len(distinct), starts[-1], 0], "<i8").tobytes())
        out.close()
        low = int(known[0]) if len(known) else None
        high = int(known[-1]) if len(known) else None
        yield pa.RecordBatch.from_pylist(
            [{"shard": name, "low": low, "high": high, "n_ids": int(starts[-1])}],
            pa.schema([("shard", pa.string()), ("low", pa.int64()), ("high", pa.int64()),
                       ("n_ids", pa.int64())]))
    return write


class Shard:
    """One open shard file."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        wide, docs, nulls, levels, words, keys, n_ids, _ = \
            np.frombuffer(self.file.read_at(_FOOTER, size - _FOOTER), "<i8").tolist()
        self.kind = np.dtype("<u4" if wide else "<u2")
        at = n_ids * self.kind.itemsize

        def part(n: int, kind: str) -> np.ndarray:
            nonlocal at
            width = np.dtype(kind).itemsize
            data = np.frombuffer(self.file.read_at(n * width, at), kind)
            at += n * width
            return data

        self.starts = part(docs + 1, "<i8")
        self.keys = part(docs - nulls, "<i8")
        self.nulls = nulls
        self.index = PerfectHash(part(levels, "<i8"), part(words, "<u8"))
        self.prints, self.places = part(keys, "<u4"), part(keys, "<i8")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document numbers in the shard for each key, and how many each key
        has (0 if it is not here)."""
        number = self.index.numbers(keys)
        if not len(self.places):
            return np.zeros(0, np.int64), np.zeros(len(keys), np.int64)
        hit = (number >= 0) & (self.prints[number] == _fingerprints(keys))
        first = self.places[number]
        at = np.minimum(first - self.nulls, len(self.keys) - 1)
        hit &= self.keys[at] == keys
        count = np.where(hit, np.searchsorted(self.keys, keys, side="right") - at, 0)
        return ranges(first[hit], count[hit]), count

    def ids(self, document: int, until: int | None = None) -> np.ndarray:
        """The ids of one document, or of all from it up to ``until``."""
        low, high = self.starts[document], self.starts[until or document + 1]
        width = self.kind.itemsize
        return np.frombuffer(self.file.read_at(int(high - low) * width, int(low) * width), self.kind)


@dataclass
class TokenStore:
    """The shards of one written corpus, in doc_id order: for each its name,
    smallest and largest key, number of ids, and ids in all earlier shards."""
    spark: SparkSession
    folder: str
    shards: list[tuple[str, int | None, int | None, int, int]]

    def documents(self) -> DataFrame:
        """Per document, read back from the files: doc_id, ``start`` (ids of
        all earlier documents), ``n_tokens`` and a CRC-32 of its ids as
        32-bit integers."""
        folder = self.folder

        def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _digests(Shard(f"{folder}/{row['shard']}"), row["start"])

        names = [(name, before) for name, _, _, _, before in self.shards]
        return self.spark.createDataFrame(names, "shard string, start long") \
            .repartition(max(len(names), 1)) \
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The token ids of the documents named by ``keys`` (doc_id): each
        key goes to the one or few shards whose range holds it."""
        ranges_ = [(name, low, high) for name, low, high, *_ in self.shards if low is not None]
        places = self.spark.createDataFrame(ranges_, "shard string, low long, high long")
        wanted = keys.select(F.col("doc_id").cast("long")).dropna().distinct() \
            .join(F.broadcast(places), F.col("doc_id").between(F.col("low"), F.col("high"))) \
            .select("shard", "doc_id").repartition("shard").sortWithinPartitions("shard")
        folder = self.folder

        def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            name, shard = None, None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["shard"] != name:
                        name, shard = row["shard"], Shard(f"{folder}/{row['shard']}")
                    found, _ = shard.find(np.array([row["doc_id"]], np.int64))
                    for k in found.tolist():
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["doc_id"]], pa.int64()),
                             pa.array([shard.ids(k).astype(np.int32)], pa.list_(pa.int32()))],
                            ["doc_id", "ids"])

        return wanted.mapInArrow(fetch, "doc_id long, ids array<int>")


def _digests(shard: Shard, before: int, step: int = 4096) -> Iterator[pa.RecordBatch]:
    keys = np.unique(shard.keys)
    places, counts = shard.find(keys)
    doc_ids = pa.concat_arrays([pa.nulls(shard.nulls, pa.int64()),
                                pa.array(np.repeat(keys, counts))])
    places = np.concatenate((np.arange(shard.nulls), places))
    for low in range(0, len(places), step):
        part = places[low:low + step]
        bounds = shard.starts[part[0]:part[-1] + 2]
        ids = memoryview(shard.ids(part[0], part[-1] + 1).astype("<u4")).cast("B")
        edges = ((bounds - bounds[0]) * 4).tolist()
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(edges, edges[1:])]
        yield pa.RecordBatch.from_arrays(
            [doc_ids.slice(low, step), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds)),
             pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> TokenStore:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write the
    shards under ``folder``, a path on a file system that all tasks reach."""
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    written = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(_write_shard(folder, tokenizer, end_id),
                    "shard string, low long, high long, n_ids long").collect()
    shards, before = [], 0
    for row in sorted(written, key=lambda r: (r["low"] is not None, r["low"] or 0, r["high"] or 0)):
        shards.append((row["shard"], row["low"], row["high"], row["n_ids"], before))
        before += row["n_ids"]
    return TokenStore(docs.sparkSession, folder, shards)
