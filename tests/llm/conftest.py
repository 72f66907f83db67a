from __future__ import annotations

import os
import random

import pytest

COLUMNS = ("doc_id long, text string, lang string, n_words int, doc int, version int, score int, "
           "kept int, shard int")


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) rows.  The other columns are named
    like columns that the operators use themselves."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", 1, 2, 3, 4, 5, 6) for i, t in rows], COLUMNS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Invented rows: missing ids and texts, repeated rows and ids, ties, a
    long text, a long word and characters from several scripts."""
    rng = random.Random(5)
    words = ["oak", "Elm", "fir", "ash", "Øre", "дуб", "松", "bay", "yew", "İvy"]
    long = " ".join(rng.choice(words) for _ in range(30_000))
    shared = "a line that stands in several of these texts"
    return [(None, None), (None, "words without an id"), (1, None), (2, ""), (3, " \n\t\n"),
            (4, "one"), (5, shared + "\nother words"), (5, shared + "\nother words"),
            (5, "the same id again\n" + shared), (6, shared.upper() + "  \nlast"), (7, long),
            (8, long + " end"), (9, "x" * 20_000), (-3, shared), (10, "a\x00b ▁ \x85 tail ☃")]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
