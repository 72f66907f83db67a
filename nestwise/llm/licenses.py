"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words in a text is joined to the places where the
license templates hold that pair.  A copied template shows as many hits with
one offset between text and template, a diagonal.  Words put in or left out
shift the rest of a copy to a neighbouring diagonal, so near diagonals are
merged; a span counts when its pairs cover most of the template within about
the template's length.

Defined results: words are runs of ASCII letters, digits and characters beyond
ASCII, and A-Z count as a-z.  A NULL or empty text has no words and no
license.  Each input row gets its own result row, repeated rows included;
other columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestwise.llm.rows import row_key, whole_text

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Names of licenses, each counted at every place where it stands whole.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

#: Notices that name a license by its wording.  At most 63 words each.
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-nd", "licensed under cc by nd"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software "
            "without restriction"),
    ("mpl", "subject to the terms of the mozilla public license"),
)

#: Diagonals with fewer hits are chance.
MIN_HITS = 3
#: Diagonals up to this many words apart belong to one copy.
MAX_SHIFT = 3


def _word_pairs(words: Column) -> Column:
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(words, rest, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def _template_pairs(spark: SparkSession, phrases: tuple, notices: tuple) -> DataFrame:
    rows = [(k, label, text.split(), k < len(phrases))
            for k, (label, text) in enumerate((*phrases, *notices))]
    return spark.createDataFrame(rows, "template int, label string, words array<string>, "
                                       "is_phrase boolean") \
        .select("template", "label", "is_phrase", (F.size("words") - 1).alias("n_pairs"),
                F.posexplode(_word_pairs(F.col("words"))).alias("at", "pair")).dropna()


def license_scan(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES,
                 min_coverage: float = 0.7) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its number of words, how often a
    phrase stands in it and where first and last (in words from 0), the labels
    of those phrases, the labels of all verified licenses, and as ``score`` the
    covered part of the best template."""
    text = F.translate(whole_text(docs), _UPPER, _LOWER)
    pairs = docs.select(*row_key(docs), F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
                        .alias("words")) \
        .select("doc", "version", F.posexplode(_word_pairs(F.col("words"))).alias("pos", "pair"))
    # The templates are the two short lists above, so they fit in every task.
    hits = pairs.join(F.broadcast(_template_pairs(docs.sparkSession, phrases, notices)), "pair")

    # One bit per template position: repeated rows and hits set it only once.
    copy = ["doc", "version", "template", "label", "is_phrase", "n_pairs"]
    diagonals = hits.groupBy(*copy, (F.col("pos") - F.col("at")).alias("start")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("covered"), F.min("pos").alias("low"),
             F.max("pos").alias("high")) \
        .where(F.bit_count("covered") >= F.least("n_pairs", F.lit(MIN_HITS)))
    along = Window.partitionBy("doc", "version", "template").orderBy("start")
    apart = F.col("start") - F.lag("start").over(along) > MAX_SHIFT
    whole = F.col("is_phrase") & (F.bit_count("covered") == F.col("n_pairs"))
    spans = diagonals.withColumn("new", F.when(apart, 1).otherwise(0)) \
        .withColumn("span", F.sum("new").over(along)).withColumn("place", F.when(whole, F.col("start"))) \
        .groupBy(*copy, "span") \
        .agg(F.bit_count(F.bit_or("covered")).alias("covered"), F.count("place").alias("n"),
             F.min("place").alias("first"), F.max("place").alias("last"),
             (F.max("high") - F.min("low") + 1).alias("length")) \
        .withColumn("share", F.col("covered") / F.col("n_pairs"))
    # A short notice must match whole: one other word can name another license.
    least = F.when(F.col("n_pairs") < 9, 1.0).otherwise(min_coverage)
    verified = (F.col("n") > 0) | ((F.col("share") >= least)
                                   & (F.col("length") <= 2 * F.col("n_pairs")))
    found = spans.where(verified).groupBy("doc", "version").agg(
        F.sum("n").alias("n_base"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.collect_set(F.when(F.col("n") > 0, F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"), F.max("share").alias("share"))

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit(""))

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), *row_key(docs),
                       F.regexp_count(whole_text(docs), F.lit(_WORD)).cast("long").alias("n_words")) \
        .join(found, ["doc", "version"], "left") \
        .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                F.col("first").cast("long").alias("first_word"),
                F.col("last").cast("long").alias("last_word"), listed("base").alias("base_labels"),
                listed("all").alias("labels"), F.coalesce("share", F.lit(0.0)).alias("score"))
