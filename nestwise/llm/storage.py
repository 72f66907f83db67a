"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestwise.session import scratch_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and
    read back.  The plan is cut there, and a lost executor costs only its
    running tasks."""
    path = scratch_dir(df.sparkSession, f"llm/{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
