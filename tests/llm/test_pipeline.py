"""All stages of the text pipeline over a small invented corpus."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tokenizers):
    rng = random.Random(6)
    words = [f"term{k}" for k in range(4000)]

    def prose(n=90):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, notice = prose(70), "this notice stands in several of the texts"
    texts = {k: prose() for k in range(30)}
    texts[7] = texts[5]
    texts[8] = texts[5].replace("term1", "term2", 1)
    texts[9] = "too short"
    texts[10] = None
    texts[11] = f"{prose(60)}\n{passage}\n{prose(60)}"
    for k in (12, 13, 14):
        texts[k] += f"\n{notice}"
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(got) == set(range(30)) - {7, 8, 9, 10, 11}
    assert got[5] == texts[5] and got[14] == texts[14]
    assert notice not in got[12] and notice not in got[13]
