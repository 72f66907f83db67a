"""Each operator over the whole tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.llm.decontaminate import find_benchmark_passages
from nestwise.llm.inner_products import top_products
from nestwise.llm.licenses import license_scan
from nestwise.llm.line_dedup import dedup_lines
from nestwise.llm.main_text import extract_main_text
from nestwise.llm.quality import apply_policy, quality_ledger
from nestwise.llm.resampling import resample
from nestwise.llm.similarity import similar_classes
from nestwise.llm.source_audit import audit_sources
from nestwise.llm.storage import written
from nestwise.llm.surrogates import replace_private
from nestwise.llm.token_store import write_tokens
from nestwise.llm.toxicity import toxicity_scores
from nestwise.llm.unigram import encode_pieces
from nestwise.session import scratch_dir


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def shared_line_removal(spark: SparkSession, path: str) -> DataFrame:
    """Per document, how many lines it has, how many of them go because three
    or more documents share them, and a digest of the text that stays."""
    cleaned = dedup_lines(_table(spark, path, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Per document, how likely it is toxic.  A third of the documents, by the
    checksum of their ids, is held out: their labels are never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scores = toxicity_scores(_table(spark, path, "documents"),
                             _table(spark, path, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Per document, the licenses that it names or quotes."""
    return license_scan(_table(spark, path, "documents"))


def quality_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Per document, its quality measurements, the rules it fails and the
    verdict of the standard policy."""
    ledger = written(quality_ledger(_table(spark, path, "documents")), "quality-ledger")
    return apply_policy(ledger)


def near_duplicate_classes(spark: SparkSession, path: str) -> DataFrame:
    """Per document, the number of its distinct four-word shingles and the
    class of documents that links of 85 % Jaccard similarity join it to."""
    return similar_classes(_table(spark, path, "documents"))


def benchmark_passages(spark: SparkSession, path: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there."""
    return find_benchmark_passages(_table(spark, path, "documents"),
                                   _table(spark, path, "benchmark"))


def private_data_surrogates(spark: SparkSession, path: str,
                            secret: str = "change me") -> DataFrame:
    """Every document's text with its personal data replaced by surrogates.
    Pass a ``secret`` of your own: whoever knows it can test guesses."""
    return replace_private(_table(spark, path, "documents").select("doc_id", "text"), secret)


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, path, "pages"))


def token_files(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token ids and report, from the files, where each
    document lies and a checksum of its ids.  ``tokenizers`` is the folder of
    tokenizer files, by default that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    store = write_tokens(_table(spark, path, "documents"), scratch_dir(spark, "llm/token-files"),
                         f"{folder}/byte_bpe_50k.json")
    return store.documents()


def piece_round_trip(spark: SparkSession, path: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids, and the text that the ids spell."""
    model = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_pieces(_table(spark, path, "documents"), model, with_text=True)


def target_resample(spark: SparkSession, path: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the
    five percent that are drawn by it."""
    drawn = resample(_table(spark, path, "documents"), _table(spark, path, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def largest_products(spark: SparkSession, path: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner
    product, exact on components in steps of 1/256."""
    return top_products(_table(spark, path, "embeddings"), F.col("vec_id") % 50 == 0)


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How far every two sources of a language differ in their words, and the
    ten terms that stand out most in each source."""
    return audit_sources(_table(spark, path, "documents"))
