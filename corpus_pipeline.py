"""From raw documents to piece ids for language-model training.

Low-quality documents go, lines that many documents share are kept once, one
document of each near-duplicate group stays, documents that hold a benchmark
passage go, and the rest is encoded.  Each stage is written as Parquet before
the next one reads it, so a failed run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestwise.llm.decontaminate import find_benchmark_passages
from nestwise.llm.line_dedup import dedup_lines
from nestwise.llm.quality import passing
from nestwise.llm.rows import row_key
from nestwise.llm.similarity import similar_classes
from nestwise.llm.storage import written
from nestwise.llm.unigram import encode_pieces


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a rule of the standard quality policy."""
    return passing(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line that three or more documents share in one of them."""
    cleaned = dedup_lines(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text")}
    return cleaned.select(*(changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed
                            else F.col(f.name) for f in docs.schema))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that a similarity
    of 80 % in five-word shingles links.  Of rows with equal id and text one
    stays; rows without an id all do."""
    classes = written(similar_classes(docs, size=5, percent=80), "pipeline/classes")
    others = classes.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = classes.where("doc_id = component_id").groupBy("doc_id").count() \
        .where("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(others.unionByName(repeated), "doc_id", "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark, whether they
    have an id or not.  Of rows that share an id, only those go that hold one."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    row = F.xxhash64(*row_key(docs))
    leaks = find_benchmark_passages(docs.select(row.alias("doc_id"), "text"), benchmark) \
        .select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, row == leaks["leak"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with the text that they spell."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_pieces(docs, model, with_text=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
