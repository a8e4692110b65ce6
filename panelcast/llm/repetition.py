"""Quality rules for repetitive text, from a suffix array over the words of each document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Words of several documents that are sorted at once.
BLOCK_WORDS = 200_000

PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "repeated_words long, longest_repeat long")


def longest_repeats(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on stand elsewhere in the same document too.

    `words` holds the word numbers of documents of the given `lengths`, one
    after the other.  Ranks of all suffixes are refined by doubling: after step
    j, suffixes with equal ranks agree in their first 2**j words.  The ranks of
    every step then give the common prefix of neighbours in the suffix array,
    and the longer of a suffix's two common prefixes is its longest repeat.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(n)
    rank = np.zeros(n, np.int64)
    # The first step sorts by document and word; equal keys share the place of the first of them.
    key, open_ = owner * (int(words.max()) + 1) + words, places
    steps, width = [], 1
    while True:
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
        if steps:
            before = rank[open_]
            group = np.concatenate([[True], before[1:] != before[:-1]])
            base = np.maximum.accumulate(np.where(group, np.arange(len(key)), 0))
            rank = rank.copy()
            rank[open_] = before + first - base
        else:
            rank[open_] = first
        steps.append(rank)
        single = new & np.concatenate([new[1:], [True]])
        open_ = open_[~single]
        if not len(open_):
            break
        after = open_ + width
        inside = after < ends[open_]
        key = rank[open_] * (n + 1) + np.where(inside, rank[np.where(inside, after, 0)] + 1, 0)
        width *= 2
    array = np.empty(n, np.int64)
    array[rank] = places
    left, right = array[:-1], array[1:]
    near = np.flatnonzero(steps[0][left] == steps[0][right])
    left, right = left[near], right[near]
    common = np.zeros(len(near), np.int64)
    for j in range(len(steps) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (steps[j][np.where(inside, a, 0)] == steps[j][np.where(inside, b, 0)])
        common += same * 2**j
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of at least `least` words: the union of all their spans."""
    starts = np.flatnonzero(longest >= least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + longest[starts], -1)
    return np.cumsum(edges[:-1]) > 0


def _profiles(texts: list[str], least: int) -> np.ndarray:
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [t.encode().split() for t in texts]
    lengths = np.array([len(w) for w in split], np.int64)
    words = np.fromiter((numbers[w] for doc in split for w in doc), np.int64, int(lengths.sum()))
    longest = longest_repeats(words, lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    out = np.zeros((len(texts), 7), np.int64)
    out[:, 0] = lengths
    for i, text in enumerate(texts):
        lines = [x for x in text.split("\n") if x.strip(SPACES)]
        out[i, 1] = len(text) - sum(map(text.count, SPACES))
        out[i, 2] = sum(map(text.count, SYMBOLS))
        out[i, 3] = len(lines) - len(set(lines))
    out[:, 4] = np.bincount(owner, covered(np.where(longest >= 3, 3, 0), 3), len(texts))
    out[:, 5] = np.bincount(owner, covered(longest, least), len(texts))
    np.maximum.at(out[:, 6], owner, longest)
    return out


def repetition_profile(text: Column, least: int = 8) -> Column:
    """Word, symbol, line and repetition counts of a whole text, as a struct.

    `repeated_words` counts the words inside maximal repeated passages of at
    least `least` words; `longest_repeat` is the length of the longest repeated
    passage.  Null is treated as an empty text: every count is zero.
    """
    names = [part.split()[0] for part in PROFILE.split(", ")]

    @F.pandas_udf(f"struct<{', '.join(p.replace(' ', ':') for p in PROFILE.split(', '))}>")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts, found, block, size = texts.fillna(""), [], [], 0
            for value in texts:
                block.append(value)
                size += len(value) // 5
                if size > BLOCK_WORDS:
                    found.append(_profiles(block, least))
                    block, size = [], 0
            found.append(_profiles(block, least))
            yield pd.DataFrame(np.concatenate(found), columns=names)

    return profile.asNondeterministic()(text)  # evaluated once, however often its fields are used


def judge_quality(documents: DataFrame, max_fraction: float = 0.4, max_repeat: int = 100,
                  least: int = 8) -> DataFrame:
    """All input columns and `quality`, a struct of counts with the verdict `kept`.

    A document fails the base rules (`base_failed`) with fewer than 50 words, or
    with more than half of its words in three-word windows that occur again in
    it.  It fails the repetition rule if repeated passages cover more than
    `max_fraction` of its words or the longest has more than `max_repeat` words.
    Null and empty texts have no words and fail.  Rows are judged one by one, so
    repeated rows get equal verdicts; an input column named quality is replaced.
    """
    q = F.col("quality")
    failed = (q.n_words < 50) | (100 * q.n_repeat_words > 50 * q.n_words)
    held = (q.repeated_words <= max_fraction * q.n_words) & (q.longest_repeat <= max_repeat)
    return (documents.withColumn("quality", repetition_profile(F.col("text"), least))
            .withColumn("quality", q.withField("base_failed", failed).withField("kept", ~failed & held)))
