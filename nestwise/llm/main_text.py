"""The main text of web pages, by a minimum cut between content and the rest.

A page is a row of text blocks.  Each block's elements, links and length speak
for content or for boilerplate with a certain weight.  Parting two blocks that
follow each other, or that share a parent, costs something too.  The cheapest
labelling of all blocks is a minimum cut.

Defined results: NULL and empty pages, and pages without text, have an empty
text.  Each input row gives one row, repeated ones included.  White space
within a block becomes one space, and blocks are joined by one newline.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestwise.llm.min_cut import source_side

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Formulas are part of their sentence.
_FORMULA = frozenset(
    "annotation annotation-xml maction math menclose merror mfrac mfenced mi mmultiscripts mn mo mover "
    "mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext "
    "mtr munder munderover none semantics".split())
_INLINE = _FORMULA | frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var".split())
_UNSEEN = frozenset("annotation annotation-xml audio button canvas datalist head iframe mphantom noscript "
                    "object script select style svg template textarea title video".split())
_BESIDES = frozenset("aside dialog footer nav".split())
_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
#: Words in class and id that name a part beside the article.
_EXTRAS = frozenset("ad ads advert advertisement advertisements comment comments disqus replies "
                    "sponsored".split())
#: These also have other meanings: a "share-price-table" shares nothing.  They
#: name a part only alone, or with words for parts and for what holds them.
_AMBIGUOUS = frozenset("banner consent cookie cookies login menu newsletter notice promo related share "
                       "signup social sponsor subscribe".split())
_PARTS = _EXTRAS | _AMBIGUOUS | frozenset(
    "breadcrumb breadcrumbs footer masthead modal nav navbar navigation popup sidebar".split())
_HOLDERS = frozenset(
    "area articles bar block bottom box btn button buttons column container content desktop form group "
    "header icon icons inner item items left link links list main media message mobile module news panel "
    "policy posts primary right row secondary section site slot stories this tools top unit widget wrap "
    "wrapper".split())
#: Next to these a name only mentions such a part: "has-sidebar", "comments-open".
_STATES = frozenset("closed disabled enabled has layout no open with without".split())
#: A class or id with one of these, and no part, names the article itself.
_CONTENTS = frozenset("article content entry main page post story".split())
#: An opening tag closes an open element of these kinds.
_CLOSES = {"p": "p", "li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dt",
           "option": "option"}
_ENDS_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 "
                    "h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

#: Costs of leaving out what looks like content, of keeping what does not, and
#: of parting neighbours and siblings.
_IN_ARTICLE, _BESIDE, _OUTSIDE, _LINKS = 24, 400, 12, 10
_NEIGHBOURS, _SIBLINGS = 4, 2
#: Costs of keeping what class and id call a part beside the article, if all
#: other text lies outside it.  The more text it holds, the less likely it is
#: such a part.  Comments and adverts are often longer than the article.
_MENTIONED, _NAMED, _NAMED_EXTRA = 16, 120, 4000
#: How much more text in an article counts for that.
_ARTICLE_TEXT = 4


class _Block:
    __slots__ = ("text", "links", "parent", "beside", "article", "mark")

    def __init__(self, text: str, links: int, parent: int, beside: bool, article: bool, mark: int):
        self.text, self.links, self.parent = text, links, parent
        self.beside, self.article, self.mark = beside, article, mark


def _name_cost(names: str) -> int:
    """What the words of a class and id say against an element."""
    tokens = [set(re.findall("[a-z]+", token)) for token in names.split()]
    parts = [words for words in tokens if words & (_PARTS - _AMBIGUOUS)
             or words & _AMBIGUOUS and words <= _PARTS | _HOLDERS | _STATES]
    if not parts:
        return 0
    named = [words for words in parts if not words & _STATES]
    if not named or any(words & _CONTENTS and not words & _PARTS for words in tokens):
        return _MENTIONED
    return _NAMED_EXTRA if any(words & _EXTRAS for words in named) else _NAMED


class _BlockReader(HTMLParser):
    """Cuts a page into text blocks at its block elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.open: list[tuple[str, str, int, int]] = []
        #: Elements whose class or id speaks against them: the cost, and the
        #: next such element around it.  The first stands for the page.
        self.marks: list[tuple[int, int]] = [(0, 0)]
        self.depth: Counter[str] = Counter()
        self.parts: list[str] = []
        self.links = 0
        self.numbers = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            parent = next((n for tag, _, n, _ in reversed(self.open) if tag not in _INLINE and tag != "p"), 0)
            self.blocks.append(_Block(text, self.links, parent, self.depth["#beside"] > 0,
                                      self.depth["#article"] > 0, self._mark()))
        self.parts, self.links = [], 0

    def _mark(self) -> int:
        return self.open[-1][3] if self.open else 0

    def _kind(self, tag: str, named: dict[str, str]) -> str:
        if tag in _UNSEEN:
            return "#unseen"
        if tag not in ("html", "body", "main") and (
                tag in _BESIDES or named.get("role") in _ROLES or "hidden" in named
                or (tag == "header" and not self.depth["#article"])):
            return "#beside"
        return "#article" if tag in ("article", "main") or named.get("role") == "main" else ""

    def _close(self, tag: str) -> None:
        if self.depth[tag]:
            while True:
                name, kind, _, _ = self.open.pop()
                self.depth[name] -= 1
                self.depth[kind] -= 1
                if name == tag:
                    break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("br", "mtd"):
            self.parts.append(" ")
        if tag not in _INLINE and tag != "br":
            self._flush()
            if tag in _ENDS_P:
                self._close("p")
            if tag in _CLOSES and tag != "p" and self.open and self.open[-1][0] == _CLOSES[tag]:
                self._close(_CLOSES[tag])
        if tag not in _VOID:
            named = {name: (value or "").lower() for name, value in attrs}
            kind, mark = self._kind(tag, named), self._mark()
            cost = _name_cost(f"{named.get('class', '')} {named.get('id', '')}")
            if tag == "form":
                # Some sites put the whole page into one form.
                cost = max(cost, _NAMED)
            if cost and tag not in ("html", "body", "main"):
                self.marks.append((cost, mark))
                mark = len(self.marks) - 1
            self.numbers += 1
            self.open.append((tag, kind, self.numbers, mark))
            self.depth[tag] += 1
            self.depth[kind] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.depth["#unseen"]:
            self.parts.append(data)
            if self.depth["a"]:
                self.links += len(data)

    def close(self) -> None:
        super().close()
        self._flush()


def _mark_costs(blocks: list[_Block], marks: list[tuple[int, int]]) -> list[int]:
    """The cost of keeping a block within each marked element: its own or that
    of an element around it, whichever is higher."""
    held = [0] * len(marks)
    for b in blocks:
        if not b.beside:
            held[b.mark] += max(len(b.text) - b.links, 0) * (_ARTICLE_TEXT if b.article else 1)
    part, extra = [False], [False]
    for cost, around in marks[1:]:
        part.append(part[around] or cost > _MENTIONED)
        extra.append(extra[around] or cost == _NAMED_EXTRA)
    free = sum(text for text, beside in zip(held, part) if not beside)
    for k in range(len(marks) - 1, 0, -1):
        around = marks[k][1]
        if extra[around] or not extra[k]:
            held[around] += held[k]
    # Of several parts, all but the largest have that one as a rival.  Comments
    # and adverts are nobody's rival.
    rivals = free + max((held[k] for k, (cost, _) in enumerate(marks)
                         if cost > _MENTIONED and not extra[k]), default=0)
    costs = [0]
    for k, (cost, around) in enumerate(marks[1:], 1):
        outside = rivals if extra[k] else max(rivals - held[k], 0)
        costs.append(max(costs[around], cost * outside // max(outside + held[k], 1)))
    return costs


def main_text(html: str | None) -> str:
    """The main text of one page."""
    reader = _BlockReader()
    reader.feed(html or "")
    reader.close()
    blocks = reader.blocks
    costs = _mark_costs(blocks, reader.marks)
    has_article = any(b.article and not b.beside and costs[b.mark] < _IN_ARTICLE for b in blocks)
    balance, beside = [], []
    for b in blocks:
        content = _IN_ARTICLE if b.article else min(len(b.text) // 10 + 1, _IN_ARTICLE)
        rest = _BESIDE if b.beside else costs[b.mark]
        if not b.article:
            rest += has_article * 2 * _OUTSIDE + _LINKS * min(b.links, len(b.text)) // len(b.text)
        balance.append(content - rest)
        beside.append(b.beside or costs[b.mark] > _MENTIONED)
    capacity: list[dict[int, int]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for k, b in enumerate(blocks):
        for other, cost in ((k - 1, _NEIGHBOURS), (last.get(b.parent, -1), _SIBLINGS)):
            # A menu says nothing about the text next to it.
            if other >= 0 and beside[k] == beside[other]:
                capacity[k][other] = capacity[other][k] = capacity[k].get(other, 0) + cost
        last[b.parent] = k
    return "\n".join(b.text for b, kept in zip(blocks, source_side(balance, capacity)) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, the main
    ``text`` and ``n_chars``, its length."""
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Lone surrogates, which no text file can hold, become question marks.
            texts = [main_text(html.as_py()).encode("utf-8", "replace").decode()
                     for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
