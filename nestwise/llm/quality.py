"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a set of rules, so a new policy, or
the effect of leaving one rule out, is a bitwise question to the ledger and
never touches the texts again.

Defined results: a NULL text counts as empty and fails ``few_words``; repeated
rows each get their own ledger row; an empty table gives an empty ledger.
Extra columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nestwise.llm.words import (NOT_SPACE, find_words, mix, pieces, shingle_hashes, span_hashes,
                                text_bytes)

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letters", "n_capitals")

#: Rule name -> condition under which a document fails it.  A rule's bit is
#: its position here: add new rules at the end, never reorder.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
}

#: Policy version -> the rules that reject a document.
POLICIES = {
    "basic": ("few_words", "repeated_words"),
    "standard": tuple(RULES),
}


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def _seen_twice(keys: np.ndarray) -> np.ndarray:
    """Flags keys that occur at least twice."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def _owned(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes made distinct between rows."""
    rows = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    return mix(hashes + rows * np.uint64(0x9E3779B97F4A7C15))


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text of one Arrow column."""
    data, rows = text_bytes(texts)
    starts, ends, words = find_words(data, rows)
    in_word = NOT_SPACE[data]

    shingles, bounds = shingle_hashes(span_hashes(data, starts, ends, fold_case=False), words, 3)
    repeated = np.flatnonzero(_seen_twice(_owned(shingles, bounds)))
    row = np.searchsorted(bounds, repeated, side="right") - 1
    first = repeated - bounds[row] + words[row]
    covered = np.zeros(len(starts) + 4, np.int64)
    np.add.at(covered, first, 1)
    np.add.at(covered, first + 3, -1)

    not_newline = np.ones(256, bool)
    not_newline[0x0A] = False
    line_starts, line_ends, lines = find_words(data, rows, not_newline)
    has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    keys = _owned(span_hashes(data, line_starts, line_ends, fold_case=False), lines)
    order = np.argsort(keys[has_word], kind="stable")
    again = np.zeros(int(has_word.sum()), bool)
    ordered = keys[has_word][order]
    again[order[1:]] = ordered[1:] == ordered[:-1]
    earlier = np.zeros(len(line_starts), bool)
    earlier[has_word] = again

    letters = np.zeros(256, bool)
    letters[0xC0:] = True
    capitals = np.zeros(256, bool)
    capitals[ord("A"):ord("Z") + 1] = True
    letters[ord("a"):ord("z") + 1] = True
    letters |= capitals
    symbols = np.zeros(256, bool)
    symbols[[ord(c) for c in SYMBOLS]] = True
    return {
        "n_words": np.diff(words),
        "word_chars": _per_row(in_word & ((data & 0xC0) != 0x80), rows),
        "n_symbols": _per_row(symbols[data], rows),
        "n_dup_lines": _per_row(earlier, lines),
        "n_repeat_words": _per_row(np.cumsum(covered)[:len(starts)] > 0, words),
        "n_lines": _per_row(has_word, lines),
        "n_letters": _per_row(letters[data], rows),
        "n_capitals": _per_row(capitals[data], rows),
    }


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        found = measure_texts(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("carried"), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
            ["carried", *MEASURES])


def mask(rules: Iterable[str]) -> int:
    """The bits of a set of rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def _judged(docs: DataFrame, carried: Column) -> DataFrame:
    """``carried`` with the measurements and failure bits of each text."""
    source = docs.select(carried.alias("carried"), F.col("text").cast("string").alias("text"))
    schema = StructType([source.schema["carried"], *(StructField(m, LongType()) for m in MEASURES)])
    bits = [F.when(F.expr(test), F.lit(1 << k)).otherwise(0).cast("long")
            for k, test in enumerate(RULES.values())]
    return source.mapInArrow(_measure, schema).withColumn("failed_bits", reduce(Column.bitwiseOR, bits))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measurements and ``failed_bits``,
    the rules it fails (bit k for the k-th rule of ``RULES``)."""
    return _judged(docs, F.col("doc_id").cast("long")).withColumnRenamed("carried", "doc_id")


def passing(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs`` that a policy keeps, in one pass over the texts."""
    return apply_policy(_judged(docs, F.struct("*")), policy).where("kept").select("carried.*")


def apply_policy(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under a policy version."""
    def fails(rules):
        return F.col("failed_bits").bitwiseAND(F.lit(mask(rules))) != 0
    return ledger.withColumn("base_failed", fails(POLICIES["basic"])) \
        .withColumn("kept", ~fails((*POLICIES["basic"], *POLICIES[policy])))


def ablation(ledger: DataFrame, policy: str = "standard") -> DataFrame:
    """Per rule of a policy: documents that fail it (``n_failed``) and
    documents that only this rule rejects (``n_only``), which leaving the rule
    out would bring back."""
    active = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(active)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit"))
                      for r in POLICIES[policy]))
    return patterns.select("bits", "count", F.explode(rules).alias("r")) \
        .groupBy(F.col("r.rule").alias("rule")).agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                  .otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
            .alias("n_only"))
