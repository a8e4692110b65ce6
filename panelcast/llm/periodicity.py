"""Stretches of a text in which a group of words repeats again and again.

Runs are found in two steps.  A run of period q holds words that stand q apart and
are identical, so some multiple of q starts four such words; only those places are
looked at further.  How far the text after such a place equals the text q words on
is then read from an index of sampled suffixes: among any two places at most 12
words must be compared before both are in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that are indexed together; a longer text is indexed alone.
BLOCK_WORDS = 200_000
#: A run repeats its period at least this often, and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Every difference modulo SPAN lies between two of these remainders.
SPAN, COVER = 13, np.array([0, 1, 3, 9])


def _steps_to_sample() -> np.ndarray:
    """For two remainders, the fewest steps that bring both into COVER."""
    inside = np.isin(np.arange(2 * SPAN) % SPAN, COVER)
    return np.array([[next(d for d in range(SPAN) if inside[i + d] and inside[j + d])
                      for j in range(SPAN)] for i in range(SPAN)])


STEPS = _steps_to_sample()


class SharedWords:
    """How many words two places of `words` have in common from there on.

    `words` are numbers that end with one that stands nowhere else, as does each text in it.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = -(-len(words) // SPAN)
        places = (np.arange(blocks)[:, None] * SPAN + COVER).ravel()
        places = places[places < len(words)]
        self.slot = np.full(SPAN, -1)
        self.slot[COVER] = np.arange(len(COVER))
        levels = self._ranked(places)
        order = np.argsort(levels[-1])
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))
        self.least = [self._neighbours(places, order, levels)]
        width = 1
        while 2 * width <= len(self.least[0]):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _ranked(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first SPAN, 2 SPAN, 4 SPAN ... words, until all differ."""
        bits = max(int(self.words.max()).bit_length(), 1)
        padded = np.concatenate([self.words, np.zeros(SPAN, np.int64)])
        keys, together = [], max(62 // bits, 1)
        for first in range(0, SPAN, together):
            key = np.zeros(len(places), np.int64)
            for step in range(first, min(first + together, SPAN)):
                key = (key << bits) | padded[places + step]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        rank = np.empty(len(places), np.int64)
        rank[order] = np.cumsum(new)
        levels, ahead = [rank], len(COVER)
        while len(places) and levels[-1].max() + 1 < len(places):
            rank = levels[-1]
            follow = np.zeros(len(places), np.int64)
            follow[:-ahead] = rank[ahead:] + 1
            levels.append(np.unique(rank * (len(places) + 1) + follow, return_inverse=True)[1])
            ahead *= 2
        return levels

    def _neighbours(self, places: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sampled suffix shares with the next one in sorted order."""
        one, two = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][one] == levels[level][two]
            one[same] += len(COVER) << level
            two[same] += len(COVER) << level
            shared[same] += SPAN << level
        left, right, open_ = places[one], places[two], np.arange(len(one))
        for step in range(SPAN):
            open_ = open_[self.words[left[open_] + step] == self.words[right[open_] + step]]
            shared[open_] += 1
        return shared

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal words from there on."""
        steps = STEPS[one % SPAN, two % SPAN]
        shared, open_ = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(SPAN):
            reached = steps[open_] == step
            if reached.any():
                at = open_[reached]
                shared[at] = step + self._between(self._rank(one[at] + step), self._rank(two[at] + step))
                open_ = open_[~reached]
            open_ = open_[self.words[one[open_] + step] == self.words[two[open_] + step]]
            shared[open_] = step + 1
        return shared

    def _rank(self, places: np.ndarray) -> np.ndarray:
        return self.rank[places // SPAN * len(COVER) + self.slot[places % SPAN]]

    def _between(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The least of the shared lengths between two ranks."""
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(one), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return found


def runs_of(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    `words` holds texts as numbers, each closed by a number of its own; `longest` is the length of the longest text.
    """
    places, periods = [], []
    for period in range(1, longest // LEAST_REPEATS + 1):
        grid = words[::period]
        found = np.flatnonzero((grid[:-3] == grid[1:-2]) & (grid[:-3] == grid[2:-1]) & (grid[:-3] == grid[3:]))
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    if not places:
        return (np.zeros(0, np.int64),) * 3
    place, period, shared = np.concatenate(places), np.concatenate(periods), SharedWords(words)
    ahead = shared(place, place + period)
    # Of the multiples inside one run, the first is enough.
    later = np.zeros(len(place), bool)
    later[1:] = (period[1:] == period[:-1]) & (np.diff(place) == period[1:]) & (ahead[:-1] >= period[1:])
    place, period, ahead = place[~later], period[~later], ahead[~later]
    back, most = np.zeros(len(place), np.int64), np.minimum(period - 1, place)
    while (back < most).any():  # the run starts less than a period before
        middle = (back + most + 1) // 2
        holds = np.ones(len(place), bool)
        ask = np.flatnonzero(middle > 0)
        holds[ask] = shared(place[ask] - middle[ask], place[ask] - middle[ask] + period[ask]) >= middle[ask]
        back, most = np.where(holds, middle, back), np.where(holds, most, middle - 1)
    start, length = place - back, ahead + period + back
    keep = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, length, period = start[keep], length[keep], period[keep]
    # A multiple of a run's period gives the same run again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _examine(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
    """Runs of each text, and the text without their repetitions."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(s) for s in split])
    words = np.zeros(sizes.sum() + len(split), np.int64)
    first = np.cumsum(sizes + 1) - sizes - 1
    ends = first + sizes
    inside = np.ones(len(words), bool)
    inside[ends] = False
    numbers, known = pd.factorize(np.array([w for s in split for w in s], dtype=object))
    words[inside] = numbers
    words[ends] = len(known) + np.arange(len(split))
    start, length, period = runs_of(words, int(sizes.max(initial=0)))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(start, ends)
    for k, own in enumerate(split):
        a, b = (cuts[k - 1] if k else 0), cuts[k]
        if a < b:
            own = [own[i] for i in np.flatnonzero(kept[first[k]:ends[k]])]
        yield start[a:b] - first[k], length[a:b], period[a:b], b" ".join(own).decode()


def periodic_runs(text: Column) -> Column:
    """Struct of `start`, `length`, `period` (arrays, one entry for each run) and `collapsed` of a whole text."""
    @F.pandas_udf("struct<start:array<long>, length:array<long>, period:array<long>, collapsed:string>")
    def examined(texts: pd.Series) -> pd.DataFrame:
        rows, block, size = [], [], 0
        for text in texts:
            block.append(text)
            size += len(text or "") // 5
            if size > BLOCK_WORDS:
                rows.extend(_examine(block))
                block, size = [], 0
        rows.extend(_examine(block) if block else [])
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    return examined.asNondeterministic()(text)  # evaluated once, however often its fields are used


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Every run of each document as `runs` (array of start, length, period) and its `collapsed` text.

    Words are what stands between spaces, tabs and line ends, numbered from 0.  A run is a
    stretch of at least 6 words that repeats its smallest period at least four times and
    that no neighbouring word extends.  The collapsed text keeps the first period of each
    run, its words joined by single spaces.  One row per input row with its doc_id, also
    for repeated rows and a null doc_id.  Null and empty texts have no runs and an empty
    collapsed text.  Other columns are ignored.
    """
    found = documents.select("doc_id", periodic_runs(F.col("text")).alias("found"))
    return found.select("doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
                        "found.collapsed")
