"""Data structures and small algorithms against their plain definitions."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestwise.llm.cuckoo import CuckooFilter
from nestwise.llm.main_text import main_text
from nestwise.llm.min_cut import source_side
from nestwise.llm.perfect_hash import PerfectHash
from nestwise.llm.similarity import _differing, _sketches
from nestwise.llm.toxicity import LEXICONS, NOTHING_LEARNED, cast_votes, fit_label_model
from nestwise.llm.unigram import DoubleArrayTrie
from nestwise.llm.words import ALPHANUMERIC, word_hashes


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 6000)
    made = CuckooFilter.for_keys(5000)
    assert made.add(keys[:5000]) and made.contains(keys[:5000]).all()
    assert made.contains(keys[5000:]).mean() < 0.01
    made.remove(keys[:2500])
    assert made.contains(keys[2500:5000]).all() and made.contains(keys[:2500]).mean() < 0.01


@given(st.sets(st.integers(-1 << 63, (1 << 63) - 1), max_size=300))
@settings(max_examples=40, deadline=None)
def test_perfect_hash_numbers_keys_without_gaps(keys):
    keys = np.array(sorted(keys), np.int64)
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


@given(st.lists(st.integers(-9, 9), min_size=1, max_size=7), st.data())
@settings(max_examples=80, deadline=None)
def test_minimum_cut_is_the_cheapest(balance, data):
    n = len(balance)
    edges = data.draw(st.lists(st.tuples(st.integers(0, n - 1), st.integers(0, n - 1),
                                         st.integers(1, 6)), max_size=10))
    capacity = [{} for _ in balance]
    for a, b, cost in edges:
        if a != b:
            capacity[a][b] = capacity[b][a] = cost
    kept = [dict(c) for c in capacity]

    def price(side):
        cut = sum(c for a in range(n) for b, c in kept[a].items() if side[a] and not side[b])
        return cut + sum(abs(x) for x, s in zip(balance, side) if s != (x > 0))

    side = source_side(list(balance), capacity)
    assert price(side) == min(price(s) for s in product([False, True], repeat=n))


def test_trie_holds_exactly_its_words():
    words = {bytes(w): k for k, w in enumerate(product(b"ab\xff\x00", repeat=3))} | {b"ab": 99}
    trie = DoubleArrayTrie(words)

    def find(word):
        node = 0
        for byte in word:
            step = trie.base[node] + byte
            if trie.check[step] != node:
                return -1
            node = step
        return trie.value[node]
    assert {w: find(w) for w in words} == words
    assert find(b"b") == find(b"c") == find(b"abx") == find(b"aaaa") == -1


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Top</header>
      <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>First <b>bold</b>
        words.<p>Yes.<aside>See also</aside><script>var a = "</p>"</script><p>Last one.</article>
      <section id="comments"><p>I, a reader, say this at some length.</p></section>
      <form>Name <input></form><footer>&copy; Us</footer></body></html>"""
    assert main_text(page) == "A & B\nFirst bold words.\nYes.\nLast one."
    assert main_text(None) == main_text("") == main_text("<p>") == ""
    plain = "<div>" + "<p>A paragraph of some length on a page without any article.</p>" * 3 + "</div>"
    assert main_text(f"<ul><li><a href='x'>More</a></li></ul>{plain}").count("\n") == 2
    assert main_text("<p><b>" * 20_000 + "deep").endswith("deep")


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', '<article class="post comments-open">{}</article>',
    '<div class="sidebar-layout">{}</div>', '<div id="sidebar-wrap"><article>{}</article></div>',
    '<div class="sidebar"><main>{}</main></div>', '<div class="with-comments"><div>{}</div></div>'])
def test_wrappers_that_mention_other_parts_keep_their_article(wrapper):
    article = ["A heading", *["A paragraph of the article, which is long enough to tell. " * 3] * 4, "Yes."]
    inside = "".join(f"<p>{p}</p>" for p in article)
    around = """<nav><a href="/">Home</a></nav>{}<div class="sidebar"><p>Other things that we wrote this
      year, and some more about us.</p></div><div id="comments"><ol><li class="comment">""" \
        + "<p>I, a reader, say this at great length, as readers do on such pages.</p>" * 30 + "</ol></div>"
    want = "\n".join(p.strip() for p in article)
    assert main_text(wrapper.format(inside)) == want
    assert main_text(around.format(wrapper.format(inside))) == want
    inner = '<div class="share">Tell your friends</div><section id="comments"><p>' + "I agree. " * 90
    assert main_text(wrapper.format(inside + inner + "</section>")) == want


_LONG = "A sentence of some length, as articles and adverts have them. " * 6


@pytest.mark.parametrize("page, want", [
    (f"<form id='page'><nav>Home</nav><article><p>{_LONG}</p><p>Yes.</p></article></form>", f"{_LONG}\nYes."),
    (f"<form><nav>Home</nav><div><p>{_LONG}</p><p>Yes.</p></div><footer>Us</footer></form>", f"{_LONG}\nYes."),
    ("<nav><a href='/'>Home</a></nav><p>We are closed.</p><footer>Imprint</footer>", "We are closed."),
    ("<div class='menu'>Home</div><p>Closed.</p><form>Your name <input></form>", "Closed."),
    (f"<article><p>Short news.</p><div class='ad'>{_LONG}</div></article>", "Short news."),
    (f"<p>Short news.</p><div class='ad-slot top'>{_LONG}</div>", "Short news."),
    (f"<p>{_LONG}</p><div class='share-price-table'><p>12.40</p></div>", f"{_LONG}\n12.40"),
    (f"<p>{_LONG}</p><div class='share-buttons'><p>Tell all</p></div>", _LONG)])
def test_forms_menus_adverts_and_class_names_cost_no_article(page, want):
    assert main_text(page) == want.replace(" \n", "\n").strip()


def test_formulas_stay_in_their_sentence():
    formula = """<math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup></mrow>
      <annotation encoding="application/x-tex">a = b^2</annotation></semantics></math>"""
    assert main_text(f"<article><p>Here {formula} holds.</p></article>") == "Here a=b2 holds."


def test_label_model_joins_correlated_voters():
    rng = np.random.default_rng(3)
    toxic = rng.random(20_000) < 0.2
    votes = np.zeros(len(toxic), np.int64)
    for voter in range(4):
        votes |= (rng.random(len(toxic)) < np.where(toxic, 0.6, 0.01)).astype(np.int64) << voter
    votes |= ((votes >> 3) & 1) << 4  # The fifth voter repeats the fourth.
    patterns, counts = np.unique(votes, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float), np.full(len(patterns), -1))
    assert any({3, 4} <= set(group) for group in model.groups)
    assert abs(model.prior - 0.2) < 0.02
    assert ((model.posterior(votes) > 0.5) == toxic).mean() > 0.95


def test_votes_need_whole_words():
    first = next(iter(LEXICONS.values()))[0]
    texts = pa.array([first.upper() + "!", first + "ic", None, "shut up now", "shut"])
    assert [bool(v) for v in cast_votes(texts, NOTHING_LEARNED)] == [True, False, False, True, False]
    learned = word_hashes(pa.array(["shut"]), ALPHANUMERIC)[0], np.zeros(1, np.int64)
    assert [bool(v) for v in cast_votes(texts, learned)] == [True, False, False, True, True]


def test_sketches_never_overstate_how_much_sets_differ():
    rng = np.random.default_rng(4)
    for left, right in ((10, 10), (300, 260), (65, 2000), (5000, 4990), (0, 70)):
        common = rng.integers(0, 1 << 63, min(left, right) // 2, np.uint64)
        sets = [np.concatenate((common, rng.integers(0, 1 << 63, n - len(common), np.uint64)))
                for n in (left, right)]
        x, y = _sketches(np.concatenate(sets), np.array([0, left, left + right])).to_pylist()
        assert _differing(x, x) == 0
        assert _differing(x, y) == _differing(y, x) <= left + right - 2 * len(common)
