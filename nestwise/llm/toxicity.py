"""Toxicity scores learned by weak supervision.

Many voters, each a lexicon or a pattern of its hits, mark texts that look
toxic.  Some lexicons are given; others are learned, in any language, from the
words that known toxic texts hold more often than chance allows.  A generative
label model estimates from the votes on all texts, and from the known labels
where there are some, how often each voter fires on toxic and on clean texts,
and which voters go together beyond that.  Its posterior labels train a linear
classifier over words, which scores every text.

Defined results: a NULL or empty text gets the score of a text without any
telling word.  Rows that repeat are scored each; other columns are ignored.
Without texts to learn from, every score is the prior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestwise.llm.storage import written
from nestwise.llm.words import (ALPHANUMERIC, find_words, pieces, shingle_hashes, span_hashes,
                                text_bytes, word_hashes)

#: Lexicon voters: words and phrases of up to three words, in lower case.
LEXICONS = {
    "stupidity": ("idiot", "idiots", "imbecile", "moron", "morons", "retard", "stupid", "dumbass"),
    "contempt": ("loser", "losers", "pathetic", "useless", "worthless"),
    "disgust": ("disgusting", "filth", "scum", "trash", "vermin"),
    "mockery": ("clown", "clowns", "joke of a", "laughing stock"),
    "profanity": ("asshole", "bastard", "bitch", "bullshit", "fuck", "fucking", "shit"),
    "threat": ("drop dead", "go to hell", "hope you die", "kill you", "kill yourself", "shut up"),
    "german": ("abschaum", "arschloch", "dummkopf", "halt die fresse", "schwachkopf", "wichser"),
    "romance": ("connard", "crétin", "estúpido", "imbécil", "imbécile", "idiota", "pendejo", "salope"),
}
#: Pattern voters: "addressed" fires on a hit up to three words after one of
#: ``ADDRESS``, "exclaimed" on a hit before an exclamation mark.
PATTERNS = ("addressed", "exclaimed")
ADDRESS = ("you", "your", "du", "ihr", "tu", "vous", "eres")
#: Learned lexicons: words by how many standard errors their odds of standing
#: in a toxic text lie above those of all words.
LEVELS = (3.5, 4.0, 5.0)
_BITS = len(LEXICONS) + len(PATTERNS) + len(LEVELS)

#: Lexicons are learned from about this many labelled texts, and the classifier
#: is fitted on them and about as many others.
SAMPLE_ROWS = 10_000
#: How much a text counts in the fit whose label only follows from votes, and
#: one on which all voters are silent, which hardly tells anything.
WEAK_WEIGHT, SILENT_WEIGHT = 0.1, 0.01
#: Toxic texts are rare, so each known one counts more.
TOXIC_WEIGHT = 3.0
#: Words count from so many standard errors on, and get a weight once they
#: explain more than so many texts.
LEAST_ERRORS = 2.0
PENALTY = 0.3


def _phrases() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Number of words -> sorted hashes of the phrases and their voters."""
    out = {}
    for size in (1, 2, 3):
        rows = [(text, k) for k, texts in enumerate(LEXICONS.values()) for text in texts
                if len(text.split()) == size]
        hashes, _ = shingle_hashes(*word_hashes(pa.array([t for t, _ in rows]), ALPHANUMERIC), size)
        order = np.argsort(hashes)
        out[size] = hashes[order], np.array([k for _, k in rows])[order]
    return out


Lexicon = tuple[np.ndarray, np.ndarray]
NOTHING_LEARNED: Lexicon = np.zeros(0, np.uint64), np.zeros(0, np.int64)


def cast_votes(texts: pa.Array, learned: Lexicon) -> np.ndarray:
    """Per text, one bit for each voter that fires.  ``learned`` holds the
    sorted hashes of learned words and the level of each."""
    data, rows = text_bytes(texts)
    starts, ends, bounds = find_words(data, rows, ALPHANUMERIC)
    words = span_hashes(data, starts, ends)
    address, _ = word_hashes(pa.array(ADDRESS), ALPHANUMERIC)
    votes = np.zeros(len(texts), np.int64)

    def fire(row: np.ndarray, voter: np.ndarray | int) -> None:
        np.bitwise_or.at(votes, row, 1 << voter)

    for size, (known, voter) in _phrases().items():
        runs, first = shingle_hashes(words, bounds, size)
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        found = np.flatnonzero(known[at] == runs)
        row = np.searchsorted(first, found, side="right") - 1
        fire(row, voter[at[found]])
        begin = found - first[row] + bounds[row]
        for back in (1, 2, 3):
            before = np.maximum(begin - back, bounds[row])
            fire(row[np.isin(words[before], address)], len(LEXICONS))
        after = ends[np.minimum(begin + size, bounds[row + 1]) - 1]
        fire(row[data[np.minimum(after, len(data) - 1)] == ord("!")], len(LEXICONS) + 1)
    known, level = learned
    if len(known):
        at = np.minimum(np.searchsorted(known, words), len(known) - 1)
        found = np.flatnonzero(known[at] == words)
        fire(np.searchsorted(bounds, found, side="right") - 1,
             len(LEXICONS) + len(PATTERNS) + level[at[found]])
    return votes


def _voters(learned: Lexicon):
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            votes = pa.array(cast_votes(batch.column("text"), learned))
            yield pa.RecordBatch.from_arrays([*batch.columns, votes], [*batch.schema.names, "votes"])
    return vote


def _word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of each text's different words, and its votes without any
    learned lexicon."""
    for batch in pieces(batches):
        words, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
        sets = [np.unique(words[a:b]) for a, b in zip(bounds, bounds[1:])]
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int32)
        flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("known"), pa.array(cast_votes(batch.column("text"), NOTHING_LEARNED)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
            ["known", "votes", "words"])


class Sample:
    """Texts to learn from, as binary word features: ``known`` is the label or
    -1, ``votes`` what the given voters say, ``vocabulary`` the sorted hashes
    of all words, and ``word`` the number of every word of every text."""

    def __init__(self, rows: pa.Table):
        self.known = rows["known"].fill_null(-1).to_numpy().astype(np.int64)
        self.votes = rows["votes"].to_numpy().copy()
        words = rows["words"].combine_chunks()
        words = words.chunk(0) if isinstance(words, pa.ChunkedArray) else words
        self.vocabulary, word = np.unique(words.flatten().to_numpy().view(np.uint64),
                                          return_inverse=True)
        self.word = word.astype(np.int32)
        self.text = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(words.offsets))

    def _telling(self, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """By how many standard errors the odds that a word's text is toxic lie
        above the odds of all texts."""
        size, yes, no = len(self.vocabulary), weight * toxic, weight * (1 - toxic)
        a, b = (np.bincount(self.word, x[self.text], size) + 0.5 for x in (yes, no))
        return (np.log(a / b) - np.log((yes.sum() + 1) / (no.sum() + 1))) / np.sqrt(1 / a + 1 / b)

    def learn_lexicon(self) -> Lexicon:
        """Words that mark the known toxic texts; the texts' votes then tell
        of them too."""
        labelled = (self.known >= 0).astype(float)
        errors = self._telling(np.maximum(self.known, 0), labelled)
        level = np.searchsorted(LEVELS, errors, side="right") - 1
        marks = level[self.word] >= 0
        np.bitwise_or.at(self.votes, self.text[marks],
                         1 << (len(LEXICONS) + len(PATTERNS) + level[self.word[marks]]))
        return self.vocabulary[level >= 0], level[level >= 0]

    def fit(self, toxic: np.ndarray, weight: np.ndarray, rounds: int = 500) -> "Classifier":
        """A sparse logistic regression on the probability ``toxic`` of each
        text, over the words that speak for toxic texts, by accelerated
        proximal gradient steps.  Each word has a step size of its own, from a
        bound on the curvature along it."""
        able = np.flatnonzero(self._telling(toxic, weight) >= LEAST_ERRORS)
        kept = np.isin(self.word, able)
        text, word = self.text[kept], np.searchsorted(able, self.word[kept])
        size, texts = len(able), len(toxic)
        spread = np.bincount(text, minlength=texts) + 1.0
        step = 4 / np.maximum(np.bincount(word, (weight * spread)[text], size), 1e-9)
        base_step = 4 / max(float(weight @ spread), 1e-9)
        share = float(np.clip(weight @ toxic / max(weight.sum(), 1e-9), 1e-3, 1 - 1e-3))
        base = ahead_base = float(np.log(share / (1 - share)))
        now = ahead = np.zeros(size)
        pace = 1.0
        for _ in range(rounds if texts else 0):
            total = ahead_base + np.bincount(text, ahead[word], texts)
            miss = weight * (1 / (1 + np.exp(-total)) - toxic)
            moved = np.maximum(ahead - step * (np.bincount(word, miss[text], size) + PENALTY), 0)
            moved_base = ahead_base - base_step * float(miss.sum())
            faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead = moved + (pace - 1) / faster * (moved - now)
            ahead_base = moved_base + (pace - 1) / faster * (moved_base - base)
            now, base, pace = moved, moved_base, faster
        used = now > 0
        return Classifier(self.vocabulary[able[used]], now[used], base)


class Classifier(NamedTuple):
    """Sorted word hashes, their weights, and the score of a text without any."""
    words: np.ndarray
    weights: np.ndarray
    base: float


class LabelModel:
    """Toxic or clean as the hidden cause of votes.  Voters are independent
    given the cause, but for groups that turn out to be correlated, whose
    votes are modelled jointly."""

    def __init__(self, groups: list[list[int]]):
        self.groups = groups
        self.prior = 0.5
        self.tables: list[np.ndarray] = []

    def _states(self, votes: np.ndarray) -> list[np.ndarray]:
        return [sum(((votes >> v) & 1) << k for k, v in enumerate(g)) for g in self.groups]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that a text with these votes is toxic."""
        odds = np.log(self.prior / (1 - self.prior))
        for table, state in zip(self.tables, self._states(votes)):
            odds = odds + np.log(table[1, state] / table[0, state])
        return 1 / (1 + np.exp(-odds))

    def fit(self, votes: np.ndarray, counts: np.ndarray, known: np.ndarray,
            rounds: int = 50) -> "LabelModel":
        """Fit to distinct vote patterns with their counts.  ``known`` is the
        label (0 or 1) where there is one, else -1."""
        toxic = np.where(known >= 0, known, np.where(votes > 0, 0.9, 0.05))
        states = self._states(votes)
        for _ in range(rounds):
            mass = counts * np.stack((1 - toxic, toxic))
            self.prior = float((mass[1].sum() + 1) / (counts.sum() + 2))
            self.tables = []
            for group, state in zip(self.groups, states):
                table = np.stack([np.bincount(state, m, 1 << len(group)) for m in mass]) + 0.1
                self.tables.append(table / table.sum(axis=1, keepdims=True))
            toxic = np.where(known >= 0, known, self.posterior(votes))
        return self

    def correlations(self, votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Correlation of each pair of voters that the cause leaves open."""
        fired = (votes[:, None] >> np.arange(_BITS)) & 1
        toxic = self.posterior(votes)
        total = np.zeros((_BITS, _BITS))
        for share in (toxic, 1 - toxic):
            weight = counts * share
            rest = fired - (weight @ fired) / max(weight.sum(), 1e-9)
            total += (rest * weight[:, None]).T @ rest
        spread = np.sqrt(np.maximum(np.diag(total), 1e-9))
        return total / np.outer(spread, spread)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray,
                    least: float = 0.3) -> LabelModel:
    """A label model whose groups hold up to four voters with a correlation of
    ``least`` or more."""
    model = LabelModel([[k] for k in range(_BITS)]).fit(votes, counts, known)
    found = np.triu(model.correlations(votes, counts), 1)
    group = {k: [k] for k in range(_BITS)}
    for a, b in sorted(np.argwhere(found >= least).tolist(), key=lambda p: -found[p[0], p[1]]):
        if group[a] is not group[b] and len(group[a]) + len(group[b]) <= 4:
            joined = group[a] + group[b]
            group |= dict.fromkeys(joined, joined)
    groups = {id(g): g for g in group.values()}
    return LabelModel(list(groups.values())).fit(votes, counts, known)


def _scorer(classifier: Classifier):
    hashes, weights, base = classifier

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, bounds = word_hashes(batch.column("text"), ALPHANUMERIC)
            total = np.full(batch.num_rows, base)
            if len(hashes):
                at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
                found = np.flatnonzero(hashes[at] == words)
                row = np.searchsorted(bounds, found, side="right") - 1
                # A word counts once, however often a text repeats it.
                pairs = np.unique(row * len(hashes) + at[found])
                np.add.at(total, pairs // len(hashes), weights[pairs % len(hashes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])
    return score


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) per row of ``docs`` (doc_id, text), the score from 0 to 1
    for toxic.  ``labels`` (doc_id, toxic) may cover any part of the texts."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    truth = written(labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
                    .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                    .agg(F.max("toxic").cast("int").alias("known")), "toxicity-truth")

    def drawn(rows: int, *key: str) -> Column:
        """Picks about ``sample_rows`` of so many rows by their hash."""
        return F.pmod(F.xxhash64(*key), F.lit(1 << 30)) < int(
            min(1.0, sample_rows / max(rows, 1)) * (1 << 30))

    # Only the drawn labels, whose number is bounded, go to every task.
    few = F.broadcast(truth.where(drawn(truth.count(), "doc_id")))
    sample = Sample(docs.join(few, "doc_id", "left")
                    .where(F.col("text").isNotNull() & (F.col("known").isNotNull() |
                                                        drawn(docs.count(), "doc_id", "text")))
                    .select("text", "known")
                    .mapInArrow(_word_sets, "known int, votes long, words array<long>").toArrow())
    learned = sample.learn_lexicon()

    votes = written(docs.mapInArrow(_voters(learned), "doc_id long, text string, votes long")
                    .drop("text"), "toxicity-votes")
    # At most three rows per combination of votes, whatever the corpus.
    seen = votes.join(truth, "doc_id", "left") \
        .groupBy("votes", F.coalesce("known", F.lit(-1)).alias("known")).count().toPandas()
    patterns, counts = seen["votes"].to_numpy(np.int64), seen["count"].to_numpy(float)
    model = fit_label_model(patterns, counts, seen["known"].to_numpy(np.int64))

    # A known label is certain; the others follow from the votes.
    labelled = sample.known >= 0
    toxic = np.where(labelled, sample.known, model.posterior(sample.votes))
    weight = np.select([sample.known == 1, labelled, sample.votes != 0],
                       [TOXIC_WEIGHT, 1.0, WEAK_WEIGHT], SILENT_WEIGHT)
    classifier = sample.fit(toxic, weight)
    return docs.mapInArrow(_scorer(classifier), "doc_id long, score double")
