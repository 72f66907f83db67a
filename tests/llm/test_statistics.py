"""Operators that weigh, rank and compare whole tables, each against a plain
version that looks at every pair or every word."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from nestwise.llm import inner_products
from nestwise.llm.inner_products import top_products
from nestwise.llm.ranking import ranked
from nestwise.llm.resampling import resample
from nestwise.llm.source_audit import audit_sources
from nestwise.llm.span_crc import long_span_crcs, word_run_crcs

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def runs(text):
    found = words(text)
    return [zlib.crc32(" ".join(found[i:i + k]).encode())
            for k in (1, 2, 3) for i in range(len(found) - k + 1)]


def test_run_checksums_equal_zlib(odd_rows, monkeypatch):
    texts = [t for _, t in odd_rows] + ["a" * 127 + " b", "x" * 128, "日本語" * 90 + " é"]
    for size in (1 << 17, 50):
        monkeypatch.setattr("nestwise.llm.span_crc._SLICE", size)
        got = defaultdict(list)
        for crc, row in word_run_crcs(pa.array(texts if size > 50 else texts[:10], pa.string())):
            for r, c in zip(row.tolist(), crc.tolist()):
                got[r].append(c)
        for k, text in enumerate(texts if size > 50 else texts[:10]):
            assert Counter(got[k]) == Counter(runs(text))


def test_long_spans_fold_to_the_same_checksum():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    starts, ends = np.array([0, 3, 7, 100]), np.array([5000, 131, 136, 101])
    assert long_span_crcs(data, starts, ends).tolist() == \
        [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def plain_resample(docs, target, percent, min_words):
    corpus = Counter(c % 10_000 for _, t in docs for c in runs(t))
    wanted = Counter(c % 10_000 for t in target for c in runs(t))
    n, m = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    rows = []
    for doc_id, text in docs:
        buckets = [c % 10_000 for c in runs(text)]
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m)))
                     for b in buckets)
        key = f"42:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append((doc_id, len(words(text)), len(buckets), weight, weight + noise))
    able = sorted((r for r in rows if r[1] >= min_words),
                  key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = able[:percent * len(able) // 100]
    return Counter(rows), [(r[0], r[4]) for r in drawn]


def test_resampling_equals_the_plain_formula(spark, documents, odd_rows):
    rng = random.Random(3)
    rows = odd_rows + [(100 + k, " ".join(rng.choice("oak elm fir ash bay".split())
                                          for _ in range(rng.randrange(60)))) for k in range(80)]
    target = ["Oak elm oak, elm oak", None, ""]
    found = resample(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"),
                     percent=30).collect()
    expected, drawn = plain_resample(rows, target, 30, 20)
    assert Counter((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in found) == expected
    ranks = sorted((r["rank"], r.doc_id, r.score) for r in found if r["rank"] is not None)
    assert [(d, s) for _, d, s in ranks] == drawn
    assert [k for k, _, _ in ranks] == list(range(1, len(drawn) + 1))


def test_resampling_of_nothing(spark, documents):
    none = spark.createDataFrame([], "text string")
    assert resample(documents([]), none).count() == 0
    assert resample(documents([(1, "a b")]), none).first()["rank"] is None


def test_ranks_run_through_all_parts(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("x"), "id").repartition(13)
    got = sorted((r["rank"], -r.x, r.id) for r in ranked(rows, F.desc("x"), F.asc("id")).collect())
    assert [k for k, _, _ in got] == list(range(1, 5001))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)


def plain_products(rows, k):
    usable = [(i, [math.floor(x * 256) for x in v]) for i, v in rows
              if i is not None and v is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for i, v in {(i, tuple(v)) for i, v in usable if i % 50 == 0}:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in usable if j != i)
        out.update((i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k]))
    return out


@pytest.mark.parametrize("lane", [1 << 14, 40])
def test_largest_products_equal_all_pairs(spark, lane, monkeypatch):
    monkeypatch.setattr(inner_products, "_BLOCK", 16)
    rng = random.Random(9)
    rows = [(k, [rng.gauss(0, 1 + k % 3) for _ in range(6)]) for k in range(300)]
    same = [0.5, -0.25, 1.0, 0.0, 2.0, 0.125]
    rows += [(1000 + k, same) for k in range(120)]
    rows += [(None, same), (400, None), (450, [None, 1.0]), (500, [float("nan")] * 6),
             (550, [float("inf")] + same[1:]), (600, []), (650, [1.0, 2.0]), (650, [3.0, 2.0]),
             (650, [3.0, 2.0]), (700, [0.0] * 6), (750, [3e9, -2e9, 1e9, 5e8, 7.0, 1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows],
                                  "vec_id long, embedding array<double>, lane int, score int")
    found = top_products(table, F.col("vec_id") % 50 == 0, lane_size=lane).collect()
    assert Counter((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == \
        plain_products(rows, 5)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    query = F.col("vec_id") % 50 == 0
    assert top_products(spark.createDataFrame([], schema), query).count() == 0
    pair = spark.createDataFrame([(0, [1.0]), (3, [-1.0])], schema)
    assert [tuple(r) for r in top_products(pair, query).collect()] == [(0, 1, 3, -65536)]


def plain_audit(rows, min_docs, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = words(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        sources[lang].add(source)
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, names in sources.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return [1 + 10 ** 9 * (count[w] + 2) // total for w in kept]

        share = {s: shares(counts[lang, s]) for s in names}
        overall = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum((p - q) ** 2 // (p + q) for p, q in zip(share[s], share[o])), o)
                     for o in names - {s}]
            terms = [((p - q) ** 2 // (p + q), w) for p, q, w in zip(share[s], overall, kept)
                     if counts[lang, s][w] and p > q]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, v, k + 1) for k, (v, item) in enumerate(found[:limit])}
    return out


def test_source_audit_equals_counting_every_word(spark):
    rng = random.Random(4)
    vocabulary = ["oak", "Elm", "fir", "ash", "Øre", "дуб", "松", "bay2yew", "İvy"]
    rows = [(" ".join(rng.choice(vocabulary[k % 3:]) for _ in range(rng.randrange(40))),
             rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])) for k in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "p"), ("rare", "xx", "q"), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                  "text string, lang string, source string, n int, value int")
    assert {tuple(r) for r in audit_sources(table, 4, 3).collect()} == plain_audit(rows, 4, 3)
    assert audit_sources(table.limit(0)).count() == 0
