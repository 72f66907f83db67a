"""Reversible removal of lines that many documents share.

``LineIndex`` keeps, for every long enough line, the exact number of documents
that hold it, and per shard a cuckoo filter of the lines held by ``min_docs``
or more.  Adding and removing documents adjusts both, so an incremental corpus
never needs recounting.  To clean documents, the filters first rule out the
lines that are not shared (almost all of them); the exact counts then decide.

Defined results: a document is a ``doc_id``, and rows that repeat one count
once; rows without an id count together as one document with the smallest id.
A NULL or empty text is one empty line.  Columns other than doc_id and text
pass through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.llm.cuckoo import CuckooFilter
from nestwise.llm.storage import written

#: Filters are sent to every task up to this many bytes in all; beyond it
#: the exact counts are joined without them.
MAX_FILTER_BYTES = 64 << 20

_SPACE = " \t\n\u000b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["key_a", "key_b"]
_FILTERS = "shard int, overflow boolean, cells binary"


def _doc_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(-(1 << 63)).cast("long"))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def line_table(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its document,
    position and 128-bit key.  White space at both ends and the case of A-Z
    do not matter."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = docs.select(_doc_key(F.col("doc_id")).alias("doc"), F.xxhash64(text).alias("version"),
                        F.posexplode(_lines(F.col("text"))).alias("pos", "line")) \
        .withColumn("line", F.btrim("line", F.lit(_SPACE))) \
        .where(F.char_length("line") >= min_chars) \
        .withColumn("line", F.translate("line", _UPPER, _LOWER))
    return lines.select("doc", "version", "pos", F.xxhash64("line").alias("key_a"),
                        F.xxhash64(F.lit(1), "line").alias("key_b"))


class LineIndex:
    """Document counts per line, with cuckoo filters of the shared ones."""

    def __init__(self, spark: SparkSession, min_docs: int = 3, shards: int = 64):
        self.spark = spark
        self.min_docs = min_docs
        self.shards = shards
        self.counts: DataFrame | None = None
        self.filters: DataFrame | None = None

    def add(self, lines: DataFrame) -> None:
        """Count the documents of a ``line_table`` in."""
        self._apply(lines, 1)

    def remove(self, lines: DataFrame) -> None:
        """Count documents that were added before out again."""
        self._apply(lines, -1)

    def _apply(self, lines: DataFrame, sign: int) -> None:
        delta = lines.select("doc", *_KEY).distinct().groupBy(*_KEY) \
            .agg((F.count("*") * sign).alias("delta"))
        zero = F.lit(0).cast("long")
        rows = delta.select(*_KEY, zero.alias("before"), "delta")
        if self.counts is not None:
            rows = rows.unionByName(self.counts.select(*_KEY, F.col("n_docs").alias("before"),
                                                       zero.alias("delta")))
        merged = rows.groupBy(*_KEY).agg(F.sum("before").alias("before"),
                                         F.sum(F.col("before") + F.col("delta")).alias("n_docs"))
        merged = written(merged.where("n_docs > 0 OR before > 0"), "line-counts")
        self.counts = merged.where("n_docs > 0")
        if self.filters is not None:
            shared = F.col("n_docs") >= self.min_docs
            changed = merged.where(shared != (F.col("before") >= self.min_docs))
            updated = written(self._keys(changed, F.when(shared, 1).otherwise(-1))
                              .groupBy("shard").cogroup(self.filters.groupBy("shard"))
                              .applyInPandas(_update_filter, _FILTERS), "line-filters")
            if updated.where("overflow").isEmpty():
                self.filters = updated
                return
        self.filters = written(self._keys(self.counts.where(F.col("n_docs") >= self.min_docs),
                                          F.lit(1)).groupBy("shard")
                               .applyInPandas(_build_filter, _FILTERS), "line-filters")

    def _keys(self, counts: DataFrame, sign: Column) -> DataFrame:
        return counts.select(F.pmod("key_b", F.lit(self.shards)).cast("int").alias("shard"),
                             "key_a", sign.cast("int").alias("sign"))

    def shared_lines(self, lines: DataFrame) -> DataFrame:
        """The rows of a ``line_table`` whose line ``min_docs`` or more of the
        counted documents hold."""
        size = self.filters.agg(F.sum(F.octet_length("cells"))).first()[0] or 0
        if size <= MAX_FILTER_BYTES:
            cells = {r["shard"]: bytes(r["cells"]) for r in self.filters.collect()}
            sent = self.spark.sparkContext.broadcast(cells)
            shards = self.shards

            def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                filters = {k: CuckooFilter.from_bytes(v) for k, v in sent.value.items()}
                for batch in batches:
                    key_a = batch.column("key_a").to_numpy()
                    shard = np.mod(batch.column("key_b").to_numpy(), shards)
                    seen = np.zeros(batch.num_rows, bool)
                    for k in np.unique(shard):
                        if k in filters:
                            rows = np.flatnonzero(shard == k)
                            seen[rows] = filters[k].contains(key_a[rows])
                    yield batch.filter(pa.array(seen))

            lines = lines.mapInArrow(probe, lines.schema)
        exact = self.counts.where(F.col("n_docs") >= self.min_docs).select(*_KEY)
        return lines.join(exact, _KEY, "left_semi")


def _build_filter(keys: pd.DataFrame) -> pd.DataFrame:
    hashes = keys["key_a"].to_numpy()
    room = len(hashes)
    while not (made := CuckooFilter.for_keys(room)).add(hashes):
        room *= 2
    return pd.DataFrame({"shard": keys["shard"].iloc[:1], "overflow": False,
                         "cells": [made.to_bytes()]})


def _update_filter(changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    if changes.empty:
        return stored
    hashes, sign = changes["key_a"].to_numpy(), changes["sign"].to_numpy()
    if stored.empty:
        return _build_filter(changes[sign > 0])
    filter_ = CuckooFilter.from_bytes(stored["cells"].iloc[0])
    filter_.remove(hashes[sign < 0])
    fits = filter_.add(hashes[sign > 0])
    return pd.DataFrame({"shard": stored["shard"], "overflow": not fits,
                         "cells": [filter_.to_bytes()]})


def drop_shared_lines(docs: DataFrame, lines: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` with three more columns: ``kept_text``, ``n_lines`` (before
    dropping) and ``n_dropped``.  Of the documents in ``lines`` that hold a
    shared line, only the one with the largest id keeps it."""
    shared = written(index.shared_lines(lines), "shared-lines")
    keepers = shared.groupBy(*_KEY).agg(F.max("doc").alias("keeper"))
    drops = shared.join(keepers, _KEY).where("doc < keeper").groupBy("doc", "version") \
        .agg(F.collect_set("pos").alias("dropped"))
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    at = drops.alias("drops")
    parts = _lines(docs["text"])
    dropped = F.col("drops.dropped")
    rest = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), dropped)
    kept = F.when(dropped.isNull(), text).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(parts, i)), "\n"))
    return docs.join(at, (_doc_key(docs["doc_id"]) == F.col("drops.doc"))
                     & (F.xxhash64(text) == F.col("drops.version")), "left") \
        .select(*(docs[c] for c in docs.columns), kept.alias("kept_text"),
                F.size(parts).cast("long").alias("n_lines"),
                F.when(dropped.isNull(), 0).otherwise(F.size(dropped)).cast("long")
                .alias("n_dropped"))


def dedup_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Count all of ``docs`` into a new index and drop their shared lines; see
    ``drop_shared_lines``."""
    lines = written(line_table(docs, min_chars), "lines")
    index = LineIndex(docs.sparkSession, min_docs)
    index.add(lines)
    return drop_shared_lines(docs, lines, index)
