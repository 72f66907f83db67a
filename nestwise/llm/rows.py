"""Naming the rows of a document table, so that results can be joined back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_text(docs: DataFrame) -> Column:
    """The text of each row; NULL counts as empty."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def row_key(docs: DataFrame) -> tuple[Column, Column]:
    """A key that only rows with equal doc_id and text share.  It is never
    NULL, so it joins rows without a doc_id too."""
    return (F.coalesce(docs["doc_id"].cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"),
            F.xxhash64(whole_text(docs)).alias("version"))
