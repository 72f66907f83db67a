"""Each operator against a plain version of itself, on odd rows too."""

from __future__ import annotations

import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from nestwise.llm.decontaminate import find_benchmark_passages
from nestwise.llm.licenses import PHRASES, license_scan
from nestwise.llm.line_dedup import LineIndex, dedup_lines, line_table
from nestwise.llm.main_text import extract_main_text
from nestwise.llm.quality import ablation, apply_policy, passing, quality_ledger
from nestwise.llm.similarity import similar_classes
from nestwise.llm.surrogates import replace_private
from nestwise.llm.token_store import write_tokens
from nestwise.llm.toxicity import toxicity_scores
from nestwise.llm.unigram import UnigramPieces, decode_pieces, encode_pieces

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE = " \t\n\v\f\r"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))


def plain_lines(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(SPACE).translate(FOLD)].add(-(1 << 63) if doc is None else doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(SPACE).translate(FOLD)) < 20
                or len(holders[k]) < 3 or max(holders[k]) == doc]
        yield doc, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_shared_lines_stay_in_one_document(documents, odd_rows):
    got = dedup_lines(documents(odd_rows)).select("doc_id", "kept_text", "n_lines", "n_dropped")
    assert Counter(map(tuple, got.collect())) == Counter(plain_lines(odd_rows))


def test_removing_documents_undoes_their_counts(spark, documents):
    line = "one line that stands in every document"
    lines = line_table(documents([(k, f"{line}\nand another line only in {k:05}") for k in range(4)]))
    index = LineIndex(spark)
    index.add(lines)
    assert index.shared_lines(lines).count() == 4
    index.remove(lines.where("doc > 1"))
    assert index.shared_lines(lines).isEmpty()
    index.add(lines.where("doc = 3"))
    assert index.shared_lines(lines).count() == 4


def plain_classes(rows, size, percent):
    sets, parent = defaultdict(list), {}
    for doc, text in rows:
        w = words_of(text)
        runs = {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()
        sets[doc].append(runs)
        parent.setdefault(doc, doc)

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d
    known = [(d, s) for d, found in sets.items() for s in found if d is not None and s]
    for k, (a, x) in enumerate(known):
        for b, y in known[:k]:
            if 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: root(d) for d in parent}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 60)])
def test_classes_lose_no_link(documents, odd_rows, size, percent):
    rng = random.Random(size)
    rows = list(odd_rows)
    for group in range(6):
        text = [f"w{rng.randrange(40)}" for _ in range(60)]
        for _ in range(12):
            rows.append((100 + len(rows), " ".join(text)))
            text[rng.randrange(60)] = f"w{rng.randrange(40)}"
    got = similar_classes(documents(rows), size, percent).collect()
    want = plain_classes(rows, size, percent)
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == want


def test_near_copies_of_each_text_of_a_repeated_id_are_linked(documents):
    texts = [[f"{side}{k}" for k in range(60)] for side in "ab"]
    rows = [(1, " ".join(t)) for t in texts] + [(2 + k, " ".join([*t, "end"])) for k, t in enumerate(texts)]
    got = similar_classes(documents(rows)).collect()
    assert [r["component_id"] for r in got] == [1] * 4


def test_license_phrases_are_counted_at_every_place(documents, odd_rows):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining one copy of this "
             "software and associated documentation files, to deal in the Software without restriction")
    rows = odd_rows + [(20, "MIT License, mit-license MIT"), (21, "GNU General Public License v3"),
                       (22, grant), (23, "the general public"), (24, "Apache License\n" * 50)]
    got = license_scan(documents(rows)).collect()
    want = []
    for doc, text in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        at = [(k, label) for label, p in PHRASES for k in range(len(w))
              if w[k:k + len(p.split())] == p.split()]
        places = [k for k, _ in at]
        want.append((doc, len(w), len(at), min(places, default=None), max(places, default=None),
                     ",".join(sorted({label for _, label in at}))))
    assert Counter(tuple(r)[:6] for r in got) == Counter(want)
    assert {r["doc_id"]: r["labels"] for r in got if r["doc_id"] and r["doc_id"] >= 20} == \
        {20: "mit", 21: "gpl", 22: "mit", 23: "", 24: "apache"}


def test_quality_ledger_and_policies(documents, odd_rows):
    good = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(120))
    rows = odd_rows + [(30, good), (31, good + "\n" + good), (32, "same again " * 60), (33, "$$ %% " * 40)]
    docs = documents(rows)
    ledger = quality_ledger(docs)
    got = {r["doc_id"]: r for r in apply_policy(ledger).collect()}
    assert ledger.count() == len(rows)
    for doc, text in rows:
        if doc is None or doc == 5:
            continue
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        seen = Counter(runs)
        repeated = {k + i for k, run in enumerate(runs) if seen[run] > 1 for i in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        assert (got[doc]["n_words"], got[doc]["word_chars"], got[doc]["n_symbols"],
                got[doc]["n_dup_lines"], got[doc]["n_repeat_words"]) == \
            (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""),
             len(lines) - len(set(lines)), len(repeated)), doc
    assert got[30]["kept"] and not got[32]["kept"] and got[32]["base_failed"] and not got[33]["kept"]
    kept = passing(docs)
    assert kept.columns == docs.columns
    assert kept.count() == apply_policy(ledger).where("kept").count()
    assert {r["rule"]: r["n_failed"] for r in ablation(ledger, "basic").collect()}["few_words"] == \
        ledger.where("n_words < 50").count()


def test_benchmark_passages_are_found_with_small_edits(spark, documents, odd_rows):
    rng = random.Random(9)
    items = [(k, " ".join(f"q{rng.randrange(10**6)}" for _ in range(40))) for k in range(30)]
    near = items[3][1].split()
    near[38] = "changed"
    rows = odd_rows + [(50, f"before it {items[0][1].upper()}, after it"), (51, " ".join(near)),
                       (52, " ".join(items[5][1].split()[:15]))]
    bench = spark.createDataFrame(items + [(None, "x"), (90, None), (91, ""), (0, items[0][1])],
                                  "item_id long, text string")
    got = find_benchmark_passages(documents(rows), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(50, 0), (50, 0), (51, 3)]
    assert {r["first_word"] for r in got if r["doc_id"] == 50} == {2}


def test_leaked_passages_go_without_an_id_too(spark, documents, tmp_path):
    passage = " ".join(f"q{k * k}" for k in range(40))
    spark.createDataFrame([(1, passage)], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(None, f"see {passage}"), (None, "other words"), (3, passage), (3, "more"), (4, None)])
    kept = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == \
        Counter([(None, "other words"), (3, "more"), (4, None)])


def test_personal_data_gets_distinct_lasting_surrogates(documents, odd_rows):
    # All people, numbers and secrets here are made up for the test.
    private = ["Ask Mrs. Anna Holm or a.holm@mail.example, +1 (310) 555-4510.",
               "A.HOLM@MAIL.EXAMPLE wrote from 154.127.37.204 with 4111 1111 1111 1111!",
               'Mr. Holm has token = "0cf1bbc67ab39b2ddebadc809bed189ed8c6ac4d", not 154.127.37.205']
    rows = odd_rows + [(60 + k, t) for k, t in enumerate(private)] + [(62, private[2])]
    docs = documents(rows)
    out = replace_private(docs, "key")
    assert out.columns == docs.columns and out.count() == len(rows)
    got = {r["doc_id"]: r["text"] for r in out.where("doc_id >= 60").collect()}
    assert Counter(map(tuple, out.where("doc_id < 60 OR doc_id IS NULL").select("doc_id", "text")
                       .collect())) == Counter(odd_rows)
    first = re.fullmatch(r"Ask Mrs\. (\w+) (\w+) or (\w\.\w{4}@\w+\.example\.org), "
                         r"\+1 (\(\d{3}\) \d{3}-\d{4})\.", got[60])
    second = re.fullmatch(r"(\w\.\w{4}@\w+\.EXAMPLE\.ORG) wrote from ([\d.]+) with "
                          r"(\d{4} \d{4} \d{4} \d{4})!", got[61])
    third = re.fullmatch(r'Mr\. (\w+) has token = "([0-9a-f]{40})", not ([\d.]+)', got[62])
    assert first[3].upper() == second[1] and first[2] == third[1] and second[2] != third[3]
    digits = [int(d) for d in second[3].replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    for value in ("Holm", "Anna", "holm@", "555-4510", "154.127.37.20", "4111", "0cf1bb"):
        assert value not in "".join(got.values())


def test_titled_names_are_replaced_wherever_the_text_has_them(documents):
    # All people are made up for the test.
    texts = ["Holm? Mr. John Holm wrote. Holm added, as John Holm's friend Holmes and Mrs. Roe-Lund saw. "
             "Roe-Lund left, Holm-like.", "Holm is a place.", "Mr. Holm's car. Holm drove."]
    got = dict(replace_private(documents(list(enumerate(texts))), "key").select("doc_id", "text").collect())
    found = re.fullmatch(r"(\w+)\? Mr\. (\w+) (\w+) wrote\. (\w+) added, as (\w+) (\w+)'s friend Holmes and "
                         r"Mrs\. (\w+) saw\. (\w+) left, (\w+)-like\.", got[0])
    assert found[1] == found[3] == found[4] == found[6] == found[9] != "Holm"
    assert found[2] == found[5] != "John" and found[7] == found[8]
    assert got[1] == texts[1] and got[2] == f"Mr. {found[1]}'s car. {found[1]} drove."


def test_secrets_and_phone_numbers_in_their_common_forms(documents):
    # All secrets and numbers here are made up for the test.
    long = "k3" * 700
    private = {
        'access_token = "Zq81xxpw"': "Zq81xxpw", "client_secret='Vw72kkqa'": "Vw72kkqa",
        "DB_PASSWORD=hunter2": "hunter2", "password: correcthorse.": "correcthorse",
        '{"apiKey": "Jt5"}': "Jt5", f'token = "{long}"': long, f"token={long}": long,
        "AWS_SECRET_ACCESS_KEY=Ab/9+xYz": "Ab/9+xYz", "password = 'pass'": "'pass'",
        "call 310-555-4510 now": "310-555-4510", "310.555.4511": "310.555.4511",
        "(310 555 4512)": "310 555 4512", "Tel. 030 1234567": "030 1234567",
        "01 23 45 67 89": "01 23 45 67 89", "020 7946 0958": "020 7946 0958"}
    plain = ["The secretary: nobody", "token = next(tokens)", "password = None", "on 2021-03-04 at 10",
             "tokens: many thousands", "100 200 3000"]
    rows = list(enumerate([*private, *plain]))
    got = dict(replace_private(documents(rows), "key").select("doc_id", "text").collect())
    for doc, (text, value) in enumerate(private.items()):
        before, after = text.rsplit(value, 1)
        assert value not in got[doc] and len(got[doc]) == len(text), text
        assert got[doc].startswith(before) and got[doc].endswith(after), text
    assert [got[k] for k in range(len(private), len(rows))] == plain


def test_toxicity_on_held_out_documents(documents, odd_rows):
    # Invented sentences; the insults stand for toxic text in the test.
    rng = random.Random(2)
    plain = [f"term{k}" for k in range(300)]
    bad = ["idiot", "moron", "pathetic", "scum", "worthless", "clown"]
    rows, truth = list(odd_rows), {}
    for doc in range(100, 900):
        text = [rng.choice(plain) for _ in range(60)]
        truth[doc] = int(rng.random() < 0.2)
        for _ in range(truth[doc] * rng.randrange(1, 5)):
            text.insert(rng.randrange(60), rng.choice(bad))
        rows.append((doc, " ".join(text)))
    docs = documents(rows)
    labels = docs.sparkSession.createDataFrame(
        [(d, t) for d, t in truth.items() if d % 3] + [(None, 1), (1, None)], "doc_id long, toxic int")
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held_out = [(r["score"] >= 0.7) == truth[r["doc_id"]] for r in got
                if (r["doc_id"] or 0) >= 100 and r["doc_id"] % 3 == 0]
    assert np.mean(held_out) > 0.97
    assert all(r["score"] < 0.5 for r in got if r["doc_id"] in (1, 2))


def test_words_of_any_language_are_learned_from_labels(documents):
    # Invented words; "grumpf" and "blarg" stand for insults in the test.
    rng = random.Random(3)
    rows, labels = [], []
    for doc in range(900):
        toxic = doc % 8 == 0
        text = [f"mot{rng.randrange(200)}" for _ in range(40)] + toxic * [rng.choice(["grumpf", "Blarg"])]
        rows.append((doc, " ".join(text)))
        labels.append((doc, int(toxic)))
    docs = documents(rows)
    known = docs.sparkSession.createDataFrame([r for r in labels if r[0] % 3], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, known).collect()}
    assert all((scores[doc] >= 0.7) == bool(toxic) for doc, toxic in labels)


def test_pieces_spell_the_text_again(documents, odd_rows, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    got = decode_pieces(encode_pieces(documents(odd_rows), model), model).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((d, t or "") for d, t in odd_rows)


def test_decoding_in_the_same_pass(documents, odd_rows, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    docs = documents(odd_rows)
    both = Counter((r["doc_id"], tuple(r["ids"]), r["text"])
                   for r in encode_pieces(docs, model, with_text=True).collect())
    assert both == Counter((r["doc_id"], tuple(r["ids"]), r["text"])
                           for r in decode_pieces(encode_pieces(docs, model), model).collect())


def test_segmentation_has_the_best_score(tokenizers):
    encoder = UnigramPieces(f"{tokenizers}/piece_bpe_32k.model")
    size, letters = encoder.spelling.sizes, encoder.spelling.letters.tobytes()
    score = {letters[b:b + n]: encoder.scores[k]
             for k, (b, n) in enumerate(zip(encoder.spelling.begins, size))
             if n and k not in set(encoder.bytes_ids.tolist())}
    spelled = set(encoder.bytes_ids.tolist())

    def best(word):
        """The highest score of any way to cut the word, character by character."""
        total = {0: 0.0}
        for end in range(1, len(word) + 1):
            ways = [total[b] + score[word[b:end].encode()] for b in range(end)
                    if word[b:end].encode() in score]
            if word[end - 1].encode() not in score:
                ways.append(total[end - 1] + encoder.fallback)
            total[end] = max(ways, default=-1e30)
        return total[len(word)]

    rng = random.Random(2)
    words = [" " + "".join(rng.choice("aeinrstloh-éß松☃") for _ in range(rng.randrange(1, 80)))
             for _ in range(300)]
    for word, ids in zip(words, encoder.search([w.encode() for w in words])):
        bare = [k in spelled for k in ids]
        got = sum(encoder.scores[k] for k, b in zip(ids, bare) if not b) + encoder.fallback * sum(
            1 for c in word if c.encode() not in score)
        assert got == pytest.approx(best(word))


def test_token_files_give_back_every_document(spark, documents, odd_rows, tokenizers):
    from tokenizers import Tokenizer
    path = f"{tokenizers}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    store = write_tokens(documents(odd_rows), tempfile.mkdtemp(prefix="tokens-"), path)
    at, want = 0, []
    for doc, text in sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None,
                                                     (r[1] or "").encode())):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((doc, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, store.documents().collect()), key=lambda r: r[1]) == want
    keys = spark.createDataFrame([(4,), (5,), (77,), (None,)], "doc_id long")
    assert Counter(r["doc_id"] for r in store.lookup(keys).collect()) == {4: 1, 5: 3}


def test_page_table_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", "<p>Some text</p>", 0), (1, "u", "<p>Some text</p>", 0),
                                   (None, None, None, 0), (2, "v", "&#xD800;<p>", 0)],
                                  "page_id long, url string, html string, n_chars int")
    assert extract_main_text(pages).count() == 4


def test_empty_tables(spark, documents, tokenizers):
    empty = documents([(1, "x")]).where("doc_id > 1")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = f"{tokenizers}/piece_bpe_32k.model"
    store = write_tokens(empty, tempfile.mkdtemp(prefix="tokens-"), f"{tokenizers}/byte_bpe_50k.json")
    for result in (dedup_lines(empty), toxicity_scores(empty, labels), license_scan(empty),
                   apply_policy(quality_ledger(empty)), find_benchmark_passages(empty, bench),
                   similar_classes(empty), replace_private(empty, "key"), store.documents(),
                   decode_pieces(encode_pieces(empty, model), model),
                   extract_main_text(empty.select(F.col("doc_id").alias("page_id"),
                                                  F.col("lang").alias("url"),
                                                  F.col("text").alias("html")))):
        assert result.isEmpty()
