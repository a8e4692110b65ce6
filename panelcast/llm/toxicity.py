"""Toxicity of a text, voted by the labelled examples most like it.

Texts are compared by the cosine of their TF-IDF vectors over telling words: those whose
share of documents differs most between toxic and other examples.  Other words would only
measure the topic, and most of them stand in one document alone.

The examples are few enough for every executor to hold their inverted index.  It is cut
into blocks of neighbouring examples, and keeps the greatest weight that each word has in
each block.  Blocks that cannot hold one of the nearest examples are skipped, and none of
those is ever missed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Examples, telling words, votes, and examples in one block of the index.
EXAMPLES, TERMS, NEAREST, BLOCK = 20_000, 64, 30, 64
#: Least likelihood ratio of a telling word; of 130,000 words that tell nothing, one gets there by chance.
TELLING = 20.0
#: Share of voting weight that always goes to the overall share of toxic examples.
DOUBT = 0.1


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class BlockIndex:
    """An inverted index over vectors of length one (`weights`: examples by terms)."""

    def __init__(self, weights: np.ndarray):
        # Examples whose heaviest words are the same become neighbours, so that fewer blocks hold a word.
        self.order = np.lexsort((-weights.max(1, initial=0), weights.argmax(1)))
        weights = weights[self.order]
        self.size = len(weights)
        starts = np.arange(0, self.size, BLOCK)
        #: Greatest weight by term and block.
        self.greatest = np.maximum.reduceat(weights, starts, axis=0).T
        #: Where the examples of a term and block begin among `example` and `weight`.
        term, self.example = np.nonzero(weights.T)
        self.weight = weights.T[term, self.example]
        self.begin = np.searchsorted(term * len(starts) + self.example // BLOCK,
                                     np.arange(weights.shape[1] * len(starts) + 1))

    def _likeness(self, terms: np.ndarray, values: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosine with every example of some blocks, block by block."""
        cell = (terms[:, None] * self.greatest.shape[1] + blocks).ravel()
        length = self.begin[cell + 1] - self.begin[cell]
        at = np.repeat(self.begin[cell] - np.cumsum(length) + length, length) + np.arange(length.sum())
        part = np.repeat(np.tile(np.arange(len(blocks)), len(terms)), length)
        return np.bincount(part * BLOCK + self.example[at] % BLOCK, minlength=len(blocks) * BLOCK,
                           weights=np.repeat(np.repeat(values, len(blocks)), length) * self.weight[at])

    def nearest(self, terms: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The `count` most similar examples and their cosines, only those that share a word.

        Of equally similar ones the first in the order of the index come first.
        """
        bounds = values @ self.greatest[terms]
        order = np.argsort(-bounds, kind="stable")
        order = order[bounds[order] > 0]
        blocks, first = order[:0], -(-2 * count // BLOCK)
        likeness, place = np.zeros(0), np.zeros(0, np.int64)
        while len(order):
            blocks, order = order[:first], order[first:]
            likeness = np.concatenate([likeness, self._likeness(terms, values, blocks)])
            place = np.concatenate([place, (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()])
            best = np.lexsort((place, -np.round(likeness, 12)))[:count]
            likeness, place = likeness[best], place[best]
            if len(best) == count:
                order = order[bounds[order] >= likeness[-1] - 1e-9]
            first *= 4
        found = likeness > 0
        return self.order[place[found]], likeness[found]


@dataclass(frozen=True)
class Examples:
    """Labelled examples, ready to vote on any text."""

    terms: dict[str, int]
    rarity: np.ndarray
    index: BlockIndex | None
    ids: np.ndarray
    toxic: np.ndarray
    #: Vote and chance of being toxic, both rising.
    scale: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights; the length of the weights is one."""
        terms = np.array(sorted(counts), np.int64)
        values = (1 + np.log([counts[t] for t in terms])) * self.rarity[terms]
        return terms, values / np.sqrt(values @ values)

    def count(self, text: str | None) -> dict[int, int]:
        return Counter(self.terms[w] for w in words(text) if w in self.terms)

    def vote(self, counts: dict[int, int], own: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """Share of toxic examples among the nearest, weighted by likeness, and who voted.

        The example number `own` has no vote.
        """
        usual = float(self.toxic.mean()) if len(self.toxic) else 0.0
        if not counts or self.index is None:
            return usual, np.zeros(0, np.int64), np.zeros(0)
        near, likeness = self.index.nearest(*self.vector(counts), NEAREST + (own >= 0))
        near, likeness = near[near != own][:NEAREST], likeness[near != own][:NEAREST]
        vote = (likeness @ self.toxic[near] + DOUBT * usual) / (likeness.sum() + DOUBT)
        return float(vote), near, likeness

    def chance(self, votes: np.ndarray) -> np.ndarray:
        return np.interp(votes, *self.scale)


def rising(values: np.ndarray, outcomes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of an outcome by value: the rising steps of least squared error, joined at their middles.

    Values from 0 to 1 that never occurred take the chance of the nearest step.
    """
    steps: list[list[float]] = []  # number, sum of outcomes, sum of values
    order = np.argsort(values, kind="stable")
    level, first = np.unique(values[order], return_index=True)
    for value, own in zip(level, np.split(outcomes[order], first[1:])):
        steps.append([len(own), float(own.sum()), float(value) * len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    number, good, total = np.array(steps).T
    # One example of each kind in every step keeps chances off 0 and 1.
    return total / number, np.maximum.accumulate((good + outcomes.mean()) / (number + 1))


def telling_words(texts: DataFrame, most: int = TERMS) -> pd.DataFrame:
    """The words (`word`) with the greatest likelihood ratio between toxic and other texts, and how many texts hold them."""
    @F.pandas_udf("array<string>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(words(t))) for t in texts])

    totals = texts.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("n_toxic")).first()
    n, n_toxic = totals["n"], totals["n_toxic"] or 0
    counts = (texts.select("toxic", F.explode(distinct("text")).alias("word")).groupBy("word")
              .agg(F.count("toxic").alias("held"), F.sum("toxic").alias("toxic")))

    def part(seen: Column, group: Column | int, held: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * n / (held * group))).otherwise(0.0)

    toxic, other, held = F.col("toxic"), F.col("held") - F.col("toxic"), F.col("held")
    ratio = (part(toxic, n_toxic, held) + part(other, n - n_toxic, held)
             + part(n_toxic - toxic, n_toxic, n - held) + part(n - n_toxic - other, n - n_toxic, n - held))
    ratio = F.round(2 * ratio, 6)
    return counts.filter(ratio > TELLING).orderBy(F.desc(ratio), "word").limit(most).select("word", "held").toPandas()


def fit_examples(documents: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> Examples:
    """Index labelled documents (`labels`: doc_id, and toxic 1 or 0), at most `most`, chosen by a hash of their id.

    Each example is then scored by all others, which shows how often a vote is right.  Labels that
    are null or have no document are left out; a document with several labels counts as toxic if one says so.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # At most `most` rows of two numbers, so every executor can hold them.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = telling_words(texts)
    empty = Examples({w: i for i, w in enumerate(found["word"])}, np.zeros(len(found)), None, np.zeros(0, np.int64), np.zeros(0))

    @F.pandas_udf("map<int, int>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([dict(empty.count(t)) for t in texts])

    rows = texts.select("doc_id", "toxic", counted("text").alias("counts")).toPandas().sort_values("doc_id", kind="stable")
    toxic = rows["toxic"].to_numpy(float)
    if not len(found) or not 0 < toxic.sum() < len(toxic):
        return Examples({}, np.zeros(0), None, rows["doc_id"].to_numpy(), toxic)
    rarity = np.log(1 + len(rows) / found["held"].to_numpy())
    known = Examples(empty.terms, rarity, None, rows["doc_id"].to_numpy(), toxic)
    weights = np.zeros((len(rows), len(found)))
    counts = [dict(c) for c in rows["counts"]]
    for row, own in enumerate(counts):
        if own:
            terms, values = known.vector(own)
            weights[row, terms] = values
    known = Examples(known.terms, rarity, BlockIndex(weights), known.ids, toxic)
    votes = np.array([known.vote(own, row)[0] for row, own in enumerate(counts)])
    return Examples(known.terms, rarity, known.index, known.ids, toxic, rising(votes, toxic))


def score_toxicity(documents: DataFrame, examples: Examples, shown: int = 3) -> DataFrame:
    """The chance that each text is toxic (`score`), and the examples nearest to it (`evidence`).

    Evidence lists up to `shown` examples with their doc_id, cosine and label, the nearest first.
    One row per input row with its doc_id, also for repeated rows and a null doc_id.  Texts without a
    telling word, among them null and empty ones, have no evidence and the usual score of such texts.  Without examples of both kinds
    all scores are the share of toxic examples, or 0.  Other columns are ignored.
    """
    # At most EXAMPLES times TERMS weights.
    shipped = documents.sparkSession.sparkContext.broadcast(examples)

    @F.pandas_udf("struct<score:double, ids:array<long>, likeness:array<double>, toxic:array<int>>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shipped.value
        for texts in batches:
            votes = [known.vote(known.count(t)) for t in texts]
            near = [v[1][:shown] for v in votes]
            yield pd.DataFrame({
                "score": known.chance(np.array([v[0] for v in votes])), "ids": [known.ids[n] for n in near],
                "likeness": [v[2][:shown] for v in votes], "toxic": [known.toxic[n].astype(np.int32) for n in near]})

    found = documents.select("doc_id", judged.asNondeterministic()("text").alias("found"))
    evidence = F.arrays_zip(F.col("found.ids").alias("doc_id"), F.col("found.likeness").alias("likeness"),
                            F.col("found.toxic").alias("toxic"))
    return found.select("doc_id", "found.score", evidence.alias("evidence"))
