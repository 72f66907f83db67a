"""How far the sources of a corpus differ in their words.

Every source of a language gives each common term a smoothed share, in
billionths.  Two sources are compared by the sum, over all common terms, of
the squared difference of the shares over their sum, each rounded down; a term
stands out in a source if its share is above the language's.

Most terms are rare, so most counts of a source are 0, 1 or 2.  The terms are
therefore ordered so that equal counts stand together, and each source's
counts become a column of runs.  A pair of sources is compared run by run: the
runs of both are cut at each other's boundaries, and each common stretch adds
its value times its length.  Tasks hold a stretch of the vocabulary each.
All arithmetic is in whole numbers, so results do not depend on the order of
additions.

Defined results: a NULL text, language or source counts as ''.  A source
without terms still has its row with every other source; a language without
common terms compares all its sources as 0.  Repeated rows count as often as
they occur.  An empty table gives an empty result.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestwise.llm.spans import ranges
from nestwise.llm.storage import written
from nestwise.llm.words import find_words, pieces, text_bytes

UNIT = 1_000_000_000

_LETTERS = np.ones(256, bool)
_LETTERS[:0x80] = [chr(b).isalpha() for b in range(0x80)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) \
        else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a stretch of documents: how often the
    term occurs, and in how many of the documents."""
    for batch in pieces(batches):
        data, rows = text_bytes(batch.column("text"))
        starts, ends, words = find_words(data, rows, _LETTERS)
        if not len(starts):
            continue
        size = ends - starts
        letters = _LOWER[data[ranges(starts, size)]]
        offsets = np.concatenate(([0], np.cumsum(size)))
        terms = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets),
                                                 pa.py_buffer(letters)).dictionary_encode()
        known = len(terms.dictionary)
        code = terms.indices.to_numpy().astype(np.int64)
        pair, n = _tally(np.repeat(np.arange(batch.num_rows), np.diff(words)) * known + code)
        groups = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")],
                                            ["lang", "source"])
        number = {}
        group = np.array([number.setdefault((g["lang"], g["source"]), len(number))
                          for g in groups.to_pylist()])
        owner = group[pair // known] * known + pair % known
        order = np.argsort(owner, kind="stable")
        key, docs = _tally(owner)
        total = np.add.reduceat(n[order], np.cumsum(docs) - docs)
        names = list(number)
        at = pa.array(key // known)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang for lang, _ in names], pa.string()).take(at),
             pa.array([source for _, source in names], pa.string()).take(at),
             terms.dictionary.take(pa.array(key % known)).cast(pa.string()),
             pa.array(total), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


@dataclass
class Language:
    """What all tasks know of one language: its sources, how many occurrences
    of common terms each has, and how many common terms there are."""
    terms: int = 0
    sources: list[str] = field(default_factory=list)
    totals: list[int] = field(default_factory=list)

    def shares(self, counts: np.ndarray, total: int) -> np.ndarray:
        """The smoothed share of each count.  Python's whole numbers keep large
        counts exact; only the distinct ones are computed."""
        distinct, at = np.unique(counts, return_inverse=True)
        below = total + 2 * self.terms
        return np.array([1 + UNIT * (c + 2) // below for c in distinct.tolist()], np.int64)[at]


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_columns(columns: list[tuple[np.ndarray, np.ndarray]],
                    size: int) -> Iterator[tuple[int, int, int]]:
    """For each pair of run-length columns (starts of runs, share in each
    run) over ``size`` terms: both numbers and their summed distance."""
    for a, (starts_a, share_a) in enumerate(columns):
        for b in range(a + 1, len(columns)):
            starts_b, share_b = columns[b]
            cuts = np.union1d(starts_a, starts_b)
            p = share_a[np.searchsorted(starts_a, cuts, side="right") - 1]
            q = share_b[np.searchsorted(starts_b, cuts, side="right") - 1]
            yield a, b, int((_distance(p, q) * np.diff(np.append(cuts, size))).sum())


def _stretch(language: Language, batch: pa.RecordBatch, top: int) -> Iterator[tuple]:
    """Rows (source, part, item, value) of one stretch of a vocabulary."""
    counts = batch.column("counts")
    entries = counts.flatten()
    source = pc.index_in(entries.field("source"), pa.array(language.sources)).to_numpy()
    n = entries.field("n").to_numpy()
    term = np.repeat(np.arange(batch.num_rows), np.diff(counts.offsets.to_numpy()))

    order = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[order], np.arange(len(language.sources) + 1))
    columns, share = [], np.zeros(len(n), np.int64)
    for k, total in enumerate(language.totals):
        mine = order[bounds[k]:bounds[k + 1]]
        column = np.zeros(batch.num_rows, np.int64)
        column[term[mine]] = n[mine]
        starts = np.concatenate(([0], np.flatnonzero(np.diff(column)) + 1))
        run_shares = language.shares(column[starts], total)
        columns.append((starts, run_shares))
        share[mine] = run_shares[np.searchsorted(starts, term[mine], side="right") - 1]
    for a, b, value in compare_columns(columns, batch.num_rows):
        yield language.sources[a], "pair", language.sources[b], value
        yield language.sources[b], "pair", language.sources[a], value

    overall = language.shares(batch.column("total").to_numpy(), sum(language.totals))[term]
    above = np.flatnonzero(share > overall)
    value = _distance(share[above], overall[above])
    alphabetic = np.empty(batch.num_rows, np.int64)
    alphabetic[pc.sort_indices(batch.column("term")).to_numpy()] = np.arange(batch.num_rows)
    best = np.lexsort((alphabetic[term[above]], -value, source[above]))
    owner = source[above][best]
    best = best[np.arange(len(best)) - np.searchsorted(owner, owner) < top]
    names = batch.column("term").take(pa.array(term[above][best])).to_pylist()
    for s, name, v in zip(source[above][best].tolist(), names, value[best].tolist()):
        yield language.sources[s], "term", name, v


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Per language and source: its distance to every other source of the
    language (part ``pair``) and the ``top`` terms that stand out in it (part
    ``term``), each ranked by value.  Only terms in ``min_docs`` or more
    documents of the language count."""
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                         for c in ("lang", "source", "text")])
    groups = docs.select("lang", "source").distinct()
    counts = docs.mapInArrow(_count_terms,
                             "lang string, source string, term string, n long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    common = written(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"),
        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("docs") >= min_docs), "source-audit")

    # One row per source: the result holds the square of their number.
    languages: dict[str, Language] = {}
    for lang, n in common.groupBy("lang").count().collect():
        languages[lang] = Language(n)
    totals = common.select("lang", F.explode("counts").alias("c")) \
        .groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    for lang, source, n in groups.join(totals, ["lang", "source"], "left").collect():
        if lang in languages:
            languages[lang].sources.append(source)
            languages[lang].totals.append(n or 0)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch.column("lang"))
            at = 0
            for lang, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                rows = list(_stretch(languages[lang], batch.slice(at, end - at), top))
                at = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(rows), pa.string()),
                     *(pa.array([r[k] for r in rows], pa.string()) for k in range(3)),
                     pa.array([r[3] for r in rows], pa.int64())],
                    ["lang", "source", "part", "item", "value"])

    # Short keys part the vocabulary: Spark sends a sample of them to the driver.
    found = written(common.repartitionByRange("lang", F.col("counts")[0], "term")
                    .sortWithinPartitions("lang", "counts", "term")
                    .mapInArrow(compare, "lang string, source string, part string, item string, "
                                         "value long"), "source-audit")
    summed = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang") \
        .where("source != item").withColumn("part", F.lit("pair"))
    pairs = others.join(summed, ["lang", "source", "part", "item"], "left") \
        .withColumn("value", F.coalesce("value", F.lit(0).cast("long")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    terms = found.where("part = 'term'")
    return pairs.unionByName(terms).withColumn("rank", F.row_number().over(order)) \
        .where((F.col("part") == "pair") | (F.col("rank") <= top)) \
        .select("lang", "source", "part", "item", "value", "rank")
