"""Documents linked by the Jaccard similarity of their word n-grams.

Two sets can only be similar enough if their prefixes, the few n-grams that
come first in one global order, share an n-gram.  The order puts rare n-grams
first.  Documents with equal sets are one text; texts with equal size and
prefix are one group, so that the index holds each prefix once.

Links are only needed as far as they join documents into classes.  A first
round therefore verifies each text against one other per shared n-gram.  A
second round verifies every remaining pair whose texts are still in different
classes, so no link is lost, while a large group of copies costs one check per
member and not one per pair.

Defined results: documents without words have an empty set and stay alone.
Rows that repeat a doc_id are one document, linked by whatever either row
links to.  Rows without a doc_id link to nothing and have no class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.components import connected_components
from nestwise.llm.storage import written
from nestwise.llm.words import mix, pieces, shingle_hashes, word_hashes

#: Counters of the n-gram frequency sketch.  It only orders n-grams, so its
#: size changes the speed and never the result.
SKETCH_BITS = 22
_SLICE_BITS = 16
_LEVEL_SHIFT = np.uint64(59)


def _count_ngrams(size: int, bits: int):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.uint32)
        for batch in pieces(batches):
            grams, _ = shingle_hashes(*word_hashes(batch.column("text")), size)
            slots, counts = np.unique(grams >> np.uint64(64 - bits), return_counts=True)
            total[slots] += counts.astype(np.uint32)
        yield from _slices(np.minimum(total, 255).astype(np.uint8).reshape(-1, 1 << _SLICE_BITS))
    return count


def _slices(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    used = np.flatnonzero(table.any(axis=1))
    if len(used):
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array([table[k].tobytes() for k in used], pa.binary())],
            ["slice", "counts"])


def _frequency_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the slices that meet in a task, and keep the logarithms."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            part = np.frombuffer(counts.as_buffer(), np.uint8)
            total[k] = total.get(k, np.uint64(0)) + part.astype(np.uint64)
    if total:
        levels = [np.log2(v + 1).clip(0, 31).astype(np.uint8).tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                          pa.array(levels, pa.binary())], ["slice", "counts"])


def ngram_levels(docs: DataFrame, size: int, bits: int = SKETCH_BITS) -> np.ndarray:
    """How common n-grams are in all of ``docs``: one small level per sketch
    counter, a fixed number of bytes at any input size."""
    parts = docs.select(F.col("text").cast("string")) \
        .mapInArrow(_count_ngrams(size, bits), "slice int, counts binary")
    levels = np.zeros((1 << (bits - _SLICE_BITS), 1 << _SLICE_BITS), np.uint8)
    for row in parts.repartition("slice").mapInArrow(_frequency_levels, parts.schema).collect():
        levels[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.reshape(-1)


def _ngram_sets(texts: pa.Array, size: int, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct n-grams, ascending in the global order, and where
    each row's begin.  The order is part of the value: its top bits hold the
    n-gram's frequency level."""
    grams, bounds = shingle_hashes(*word_hashes(texts), size)
    bits = np.uint64(64 - (len(levels).bit_length() - 1))
    tokens = levels[grams >> bits].astype(np.uint64) << _LEVEL_SHIFT | grams >> np.uint64(5)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(tokens)
    order = order[np.argsort(rows[order], kind="stable")]
    tokens = tokens[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[new], np.searchsorted(rows[new], np.arange(len(bounds)))


def _sum_rows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return (total[ends] - total[starts]).view(np.int64)


#: Parity bits per set, in 64-bit columns.  Two sets differ in at least as many
#: n-grams as their parities differ in bits.  Near copies that are not similar
#: enough meet at many n-grams; fewer bits would let too many of them through.
_PARITY = [f"parity_{k}" for k in range(8)]


def _parities(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    bit = np.uint64(1) << (hashes & np.uint64(63))
    column = (hashes >> np.uint64(32)) % np.uint64(len(_PARITY))
    out = []
    for k in range(len(_PARITY)):
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.where(column == k, bit, np.uint64(0)), out=total[1:])
        out.append((total[ends] ^ total[starts]).view(np.int64))
    return out


def _sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Parity bits of each set, at least one bit per n-gram.  Every size is a
    power of two, so that a larger sketch folds onto a smaller one."""
    n = np.diff(bounds)
    bits = np.left_shift(1, np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64))
    offsets = np.concatenate(([0], np.cumsum(bits)))
    at = np.repeat(offsets[:-1], n) \
        + (hashes & np.repeat(bits - 1, n).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(at, minlength=offsets[-1]).astype(np.uint8) & 1)
    return pa.Array.from_buffers(pa.binary(), len(n), [
        None, pa.py_buffer((offsets // 8).astype(np.int32)), pa.py_buffer(odd)])


def _differing(left: bytes, right: bytes) -> int:
    """At least how many n-grams are in only one of two sets."""
    x, y = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        half = len(x) // 2
        x = x[:half] ^ x[half:]
    return int(np.bitwise_count(x ^ y).sum(dtype=np.int64))


def _close_pairs(percent: int):
    def close(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = np.array([_differing(x.as_py(), y.as_py()) for x, y in
                              zip(batch.column("left"), batch.column("right"))], np.int64)
            total = batch.column("total").to_numpy()
            near = least * (100 + percent) <= total * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return close


_SALT_A, _SALT_B = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def _signatures(size: int, percent: int, sent):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = sent.value
        for batch in pieces(batches):
            tokens, bounds = _ngram_sets(batch.column("text"), size, levels)
            starts, ends = bounds[:-1], bounds[1:]
            n = ends - starts
            length = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
            a, b = mix(tokens ^ _SALT_A), mix(tokens ^ _SALT_B)
            prefixes = np.repeat(starts - np.concatenate(([0], np.cumsum(length)[:-1])), length) \
                + np.arange(length.sum())
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()),
                 *(pa.array(_sum_rows(h, starts, e))
                   for e in (ends, starts + length) for h in (a, b)),
                 *map(pa.array, _parities(a, starts, ends)), _sketches(a, bounds),
                 pa.ListArray.from_arrays(pa.array(offsets),
                                          pa.array(tokens[prefixes].view(np.int64)))],
                ["doc_id", "n", "set_a", "set_b", "prefix_a", "prefix_b", *_PARITY, "sketch",
                 "prefix"])
    return sign


def _sets(size: int, sent):
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            tokens, bounds = _ngram_sets(batch.column("text"), size, sent.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                          pa.array(tokens.view(np.int64)))], ["id", "grams"])
    return collect


class _Verifier:
    """Checks candidate pairs on their whole n-gram sets.  Sketches of those
    sets first rule out the pairs that differ too much, so that few sets have
    to travel."""

    def __init__(self, docs: DataFrame, signed: DataFrame, size: int, percent: int, sent):
        self.docs, self.size, self.percent, self.sent = docs, size, percent, sent
        self.sketches = signed.where("n > 0 AND doc_id IS NOT NULL").select("doc_id", "n", "sketch")

    def _close(self, pairs: DataFrame) -> DataFrame:
        sizes = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * self.percent
        return pairs.join(self.sketches.toDF("b", "size_b", "right"), "b") \
            .join(self.sketches.toDF("a", "size_a", "left"), "a").where(sizes) \
            .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("total"), "left", "right") \
            .mapInArrow(_close_pairs(self.percent), "a long, b long")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        pairs = written(self._close(pairs), "similarity-close")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        needed = written(needed, "similarity-needed")
        sets = written(self.docs.join(needed, "doc_id", "left_semi")
                       .mapInArrow(_sets(self.size, self.sent), "id long, grams array<long>"),
                       "similarity-sets")
        # The larger id of a pair is rarely shared by many pairs, so its set
        # travels first; adaptive execution splits the hot smaller ids.
        found = pairs.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b") \
            .join(sets.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a") \
            .withColumn("common", F.size(F.array_intersect("left", "right")))
        union = F.size("left") + F.size("right") - F.col("common")
        return written(found.where(F.col("common") * 100 >= union * self.percent)
                       .select("a", "b"), "similarity-links")


def similar_classes(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``n_shingles``, the number
    of its distinct ``size``-word n-grams, and ``component_id``, the smallest
    doc_id that links reach.  Two documents link when their sets' Jaccard
    similarity is ``percent`` or more.  A document with fewer words has its
    whole word sequence as its only n-gram; A-Z count as a-z."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sent = docs.sparkSession.sparkContext.broadcast(ngram_levels(docs, size))
    signed = written(docs.mapInArrow(
        _signatures(size, percent, sent),
        "doc_id long, n long, set_a long, set_b long, prefix_a long, prefix_b long, "
        + "".join(f"{p} long, " for p in _PARITY) + "sketch binary, prefix array<long>"),
        "similarity-signatures")

    # One text per distinct set, one group per distinct prefix and size.
    known = signed.where("n > 0 AND doc_id IS NOT NULL")
    texts = written(known.groupBy("n", "set_a", "set_b", "prefix_a", "prefix_b")
                    .agg(F.min("doc_id").alias("text")), "similarity-texts")
    keys = ["n", "prefix_a", "prefix_b"]
    groups = texts.groupBy(*keys).agg(F.min("text").alias("group"), F.count("*").alias("members"))
    members = written(texts.select(*keys, "text").join(groups, keys)
                      .select("text", "group", "members", *keys), "similarity-members")
    # A repeated doc_id can lead several groups, even of equal size.
    lead = ["group", *keys]
    leaders = members.where("text = group").select(*lead, "members")
    led = known.withColumnRenamed("doc_id", "group").join(leaders, lead)
    posts = written(led.select(*lead, "prefix").dropDuplicates(lead)
                    .select(*lead, F.posexplode("prefix").alias("pos", "gram")),
                    "similarity-posts")

    # First round: one partner per shared n-gram and per group.
    heads = posts.groupBy("gram").agg(F.min("group").alias("head"), F.max("group").alias("last")) \
        .where("head < last")
    shared = written(posts.join(heads.select("gram", "head"), "gram"), "similarity-shared")
    verifier = _Verifier(docs, signed, size, percent, sent)
    tried = written(
        shared.where("head < group").select(F.col("head").alias("a"), F.col("group").alias("b"))
        .unionByName(members.where("group < text").select(F.col("group").alias("a"),
                                                          F.col("text").alias("b")))
        .distinct(), "similarity-tried")
    rows = written(signed.drop("prefix", "sketch", *_PARITY)
                   .join(texts, ["n", "set_a", "set_b", "prefix_a", "prefix_b"], "left")
                   .select("doc_id", "n", "text"), "similarity-rows")
    first = rows.where("doc_id IS NOT NULL").groupBy("doc_id") \
        .agg(F.min("text").alias("a"), F.max("text").alias("last")).where("a < last")
    repeated = rows.join(first, "doc_id").where("a < text").select("a", F.col("text").alias("b"))
    links = verifier.links(tried).unionByName(repeated)
    classes = written(connected_components(links), "similarity-classes")

    # Second round: all other pairs that could still join two classes.
    placed = members.join(classes.withColumnRenamed("id", "text"), "text", "left") \
        .withColumn("component", F.coalesce("component", "text"))
    placed = written(placed, "similarity-placed")
    spread = placed.groupBy("group").agg(F.min("component").alias("low"),
                                         F.max("component").alias("high"))
    traits = led.select(*lead, "members", *_PARITY).dropDuplicates(lead) \
        .join(spread, "group")
    pairs = _open_groups(shared.drop("head").join(traits, lead), percent)
    inner = spread.where("low < high").select(F.col("group").alias("left"),
                                              F.col("group").alias("right"))
    parts = placed.select("group", "component").distinct()
    side = placed.select("group", "component", "text")
    rest = pairs.unionByName(inner).distinct() \
        .join(parts.toDF("left", "class_a"), "left").join(parts.toDF("right", "class_b"), "right") \
        .where("class_a <> class_b") \
        .join(side.toDF("left", "class_a", "a"), ["left", "class_a"]) \
        .join(side.toDF("right", "class_b", "b"), ["right", "class_b"]) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct() \
        .join(tried, ["a", "b"], "left_anti")
    more = verifier.links(written(rest, "similarity-rest"))
    joined = classes.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
    final = written(connected_components(joined), "similarity-classes")

    return rows.join(final.withColumnRenamed("id", "text"), "text", "left") \
        .select("doc_id", F.col("n").alias("n_shingles"),
                F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "text", "doc_id"))
                .alias("component_id"))


def _open_groups(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups that share a prefix n-gram, are close enough in size and
    position, and are not already within one class.

    Most groups of a common n-gram belong to one class; only the others are
    paired with everything, so one class never meets itself."""
    mixed = posts.groupBy("gram").agg(F.min("low").alias("lowest"), F.max("high").alias("highest")) \
        .where("lowest < highest").select("gram")
    posts = written(posts.join(mixed, "gram", "left_semi"), "similarity-mixed")
    main = posts.groupBy("gram", "low").count().groupBy("gram") \
        .agg(F.max_by("low", F.struct("count", "low")).alias("main"))
    posts = posts.join(main, "gram") \
        .withColumn("in_main", (F.col("low") == F.col("main")) & (F.col("high") == F.col("main")))
    x, y = posts.where("NOT in_main").alias("x"), posts.alias("y")
    smaller, larger = F.least("x.n", "y.n"), F.greatest("x.n", "y.n")
    # N-grams before the shared one, itself, and those after it bound the overlap.
    most = F.least("x.pos", "y.pos") + F.least(F.col("x.n") - F.col("x.pos"),
                                               F.col("y.n") - F.col("y.pos"))
    differing = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _PARITY)
    # The parities are one text's, so they speak for groups of one text only.
    near = (F.col("x.members") > 1) | (F.col("y.members") > 1) \
        | (differing * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))
    return x.join(y, "gram").where(
        near & (F.col("y.in_main") | (F.col("x.group") < F.col("y.group")))
        & ~((F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high"))
            & (F.col("x.low") == F.col("y.low")))
        & (smaller * 100 >= larger * percent)
        & (most * (100 + percent) >= (F.col("x.n") + F.col("y.n")) * percent)) \
        .select(F.col("x.group").alias("left"), F.col("y.group").alias("right")).distinct()
