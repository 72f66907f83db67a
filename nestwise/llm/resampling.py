"""Draw documents that resemble a target collection.

Every document gets an importance weight: the sum, over its runs of one to
three words, of how much likelier the run's bucket is in the target than in
the corpus.  Adding Gumbel noise that depends only on the document's id and
taking the highest scores draws documents without replacement, each with a
chance that grows with its weight.  The same ids are drawn on every run.

A run's bucket is its CRC-32 modulo the number of buckets, computed for all
runs of a batch at once (``span_crc``).  The corpus is read twice: once to
count the buckets, once to weigh the documents.  Only the bucket counts, whose
number is a parameter, pass through the driver.

Defined results: a NULL or empty text has no runs and weight 0.  Repeated rows
count as often as they occur and are drawn independently, but share their
noise.  A row without a doc_id takes the noise of an empty id and loses ties.
Empty tables give empty results; an empty target weighs all buckets by the
corpus alone.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.ranking import ranked
from nestwise.llm.span_crc import word_run_crcs
from nestwise.llm.storage import written
from nestwise.llm.words import pieces

LONGEST_RUN = 3


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            for crc, _ in word_run_crcs(batch.column("text"), LONGEST_RUN):
                total += np.bincount(crc % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the
    target than in the corpus, each bucket counted once more than seen."""
    size = len(corpus)
    n_corpus, n_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([math.floor(1000 * math.log((t + 1) * n_corpus / ((s + 1) * n_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000,
                      seed: str = "42") -> DataFrame:
    """Per document: doc_id, n_words, n_features (word runs, repeats counted),
    weight, and score (the weight plus the document's own noise)."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            size = batch.num_rows
            features, weight = np.zeros(size, np.int64), np.zeros(size, np.int64)
            for crc, row in word_run_crcs(batch.column("text"), LONGEST_RUN):
                features += np.bincount(row, minlength=size)
                # Sums of whole numbers far below 2^53 are exact in doubles.
                weight += np.bincount(row, gains[crc % np.uint32(buckets)], size).astype(np.int64)
            # n words give 3n - 3 runs from three words on, else 0, 1 or 3.
            words = np.where(features > 3, features // 3 + 1, (features + 1) // 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(F.encode(key, "UTF-8"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / F.lit(4294967296.0))))
    return weighed.withColumn("score", F.col("weight") + noise.cast("long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             buckets: int = 10_000, seed: str = "42") -> DataFrame:
    """The scores of all documents, with ``rank`` for the drawn ones: the
    highest-scoring ``percent`` of the documents with at least ``min_words``
    words, ties to the smaller doc_id."""
    scores = written(importance_scores(docs, target, buckets, seed), "importance")
    eligible = F.col("n_words") >= min_words
    places = percent * scores.where(eligible).count() // 100
    out = ranked(scores, F.desc(eligible), F.desc("score"), F.asc_nulls_last("doc_id"))
    return out.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank")))
