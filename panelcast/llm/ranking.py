"""A quality score learned from pairs of documents of which one is preferred."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

#: Characters whose shares of the text are features, one group each.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " ", "\n", ".,;:",
          "!?", "|", "#$%&*+=@^~", "<>{}[]\\/_", "\"'()-")


#: Buckets that character trigrams, and words and word pairs, are hashed into; powers of two.
CHARACTER_BUCKETS, WORD_BUCKETS = 64, 128
#: Bytes whose trigrams are counted at once.
BLOCK = 1 << 20
#: Pairs of documents whose differences are held in double precision at once.
BLOCK_ROWS = 1000
#: A task sums up at least so many times as many pairs as there are features, so that its sums are smaller than they.
PAIRS_PER_FEATURE = 20
#: Tasks that add up the sums of all other tasks.
MERGERS = 8
#: The threshold's place among all scores is off by one in so many at most.
QUANTILE_ACCURACY = 1_000_000


def _buckets(hashes: np.ndarray, size: int) -> np.ndarray:
    """How many 32-bit hashes fall in each of `size` buckets, after mixing their bits."""
    mixed = hashes * np.uint32(2654435761) >> np.uint32(32 - size.bit_length() + 1)
    return np.bincount(mixed, minlength=size)


def ngram_counts(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of a text's byte trigrams, and of its words and pairs of neighbouring words."""
    characters = np.zeros(CHARACTER_BUCKETS, np.int64)
    for at in range(0, len(data) - 2, BLOCK):
        code = np.frombuffer(data[at:at + BLOCK + 2], np.uint8).astype(np.uint32)
        characters += _buckets(code[:-2] << np.uint32(16) | code[1:-1] << np.uint32(8) | code[2:], CHARACTER_BUCKETS)
    one = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = one[:-1] * np.uint32(31) + one[1:]
    return characters, _buckets(np.concatenate([one, pairs]), WORD_BUCKETS)


def text_features(text: str | None) -> np.ndarray:
    """Shares of character groups and of hashed n-grams, length, word length and variety of a whole text."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = [counts[list(group.encode())].sum() / max(len(data), 1) for group in GROUPS]
    words = data.lower().split()
    ngrams = [found / max(found.sum(), 1) for found in ngram_counts(data, words)]
    return np.concatenate([np.log1p(100 * np.concatenate([shares, *ngrams])),
                           [np.log1p(len(data)), np.log1p(len(words)), len(set(words)) / max(len(words), 1),
                            np.log1p(len(data) / max(len(words), 1))]])


def features(text: Column) -> Column:
    """`text_features` as a column."""
    @F.pandas_udf("array<float>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t).astype(np.float32) for t in texts])

    return measure(text)


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score from which a document counts as good."""

    weights: list[float]
    threshold: float

    def score(self, text: Column) -> Column:
        """From 0 to 1; 0.5 at the threshold."""
        weights = np.array(self.weights)

        @F.pandas_udf("double")
        def value(texts: pd.Series) -> pd.Series:
            return pd.Series([float(text_features(t) @ weights) for t in texts], dtype="float64")

        return 1 / (1 + F.exp(F.lit(self.threshold) - value(text)))


def summed(rows: DataFrame, measure: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray | float:
    """The sum of what `measure` finds in each batch of rows; 0 without rows."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(batch) for batch in batches if len(batch))
        if np.ndim(total):
            yield pd.DataFrame({"total": [total]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(part for batch in batches for part in batch["total"])
        if np.ndim(total):
            yield pd.DataFrame({"total": [total]})

    parts = rows.mapInPandas(fold, "total array<double>").repartition(MERGERS)
    return sum(np.array(r["total"]) for r in parts.mapInPandas(add, "total array<double>").collect())


def numbered(rows: DataFrame) -> DataFrame:
    """Add `number`, from 0 without gaps; `rows` must come in the same partitions each time."""
    rows = rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    sizes = rows.groupBy("_part").count().toPandas().sort_values("_part")  # one row for each partition
    before = dict(zip(sizes["_part"].tolist(), (sizes["count"].cumsum() - sizes["count"]).tolist()))
    offsets = rows.sparkSession.createDataFrame(list(before.items()), "_part int, _before long")
    return (rows.join(F.broadcast(offsets), "_part")
            .withColumn("number", F.col("_before") + F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_part", "_row", "_before"))


def preferences(examples: DataFrame, good: int, bad: int) -> DataFrame:
    """`gap`: features of a good document minus those of a bad one.

    Each document of the larger class is paired once, going round the smaller one.
    """
    better, worse = (numbered(examples.filter(F.col("good") == side).select("x")) for side in (True, False))
    few, many = (better, worse) if good < bad else (worse, better)
    pairs = many.withColumn("number", F.col("number") % min(good, bad)).withColumnRenamed("x", "many").join(
        few.withColumnRenamed("x", "few"), "number")
    first, second = ("few", "many") if good < bad else ("many", "few")
    return pairs.select(F.zip_with(first, second, lambda a, b: a - b).alias("gap"))


def fit_preferences(gaps: DataFrame, scale: np.ndarray, pairs: int, ridge: float = 1e-3) -> np.ndarray:
    """Bradley-Terry weights: the chance to be preferred is logistic in the feature differences.

    Newton steps on the logistic loss over all pairs, halved where they overshoot.
    """
    size = len(scale)
    gaps = gaps.coalesce(math.ceil(pairs / (PAIRS_PER_FEATURE * size)))

    def state(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, slope and curvature."""
        def measure(batch: pd.DataFrame) -> np.ndarray:
            total = np.zeros(1 + size + size * size)
            for at in range(0, len(batch), BLOCK_ROWS):
                gap = np.stack(batch["gap"].iloc[at:at + BLOCK_ROWS]) * scale
                lead = gap @ weights
                wrong = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
                total += np.concatenate([[np.logaddexp(0, -lead).sum()], -wrong @ gap,
                                         ((gap * (wrong * (1 - wrong))[:, None]).T @ gap).ravel()])
            return total

        total = summed(gaps, measure) / pairs
        return (total[0] + ridge / 2 * weights @ weights, total[1:size + 1] + ridge * weights,
                total[size + 1:].reshape(size, size) + ridge * np.eye(size))

    weights = np.zeros(size)
    loss, slope, bend = state(weights)
    while True:
        step = np.linalg.solve(bend, slope)
        found = state(weights - step)
        while found[0] > loss and np.abs(step).max() > 1e-6:
            step = step / 2
            found = state(weights - step)
        weights, (loss, slope, bend) = weights - step, found
        if np.abs(step).max() < 1e-6:
            return weights


def fit_ranking(documents: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all `labels` (doc_id, and quality 1 for good or 0 for bad documents).

    The threshold is the score quantile at the share of bad documents among
    them.  With one class only there is nothing to prefer: all scores are 0.5.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = len(text_features(""))
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    # Features are smaller than texts, so they are what is shuffled to the labels.
    examples = documents.select("doc_id", features("text").alias("x")).join(known, "doc_id").select("good", "x").checkpoint()
    counts = {r["good"]: r["count"] for r in examples.groupBy("good").count().collect()}
    good, bad = counts.get(True, 0), counts.get(False, 0)
    if not good or not bad:
        return Ranking([0.0] * size, 0.0)
    n = good + bad
    centre = summed(examples.select("x"), lambda batch: np.stack(batch["x"]).sum(0, dtype=float)) / n
    spread = np.sqrt(summed(examples.select("x"), lambda batch: ((np.stack(batch["x"]) - centre) ** 2).sum(0)) / n)
    scale = np.divide(1, spread, out=np.zeros(size), where=spread > 1e-9)
    # The many n-grams together vary as much as one other feature, so that the ridge holds back rare ones.
    ngrams = slice(len(GROUPS), len(GROUPS) + CHARACTER_BUCKETS + WORD_BUCKETS)
    scale[ngrams] /= np.sqrt(CHARACTER_BUCKETS + WORD_BUCKETS)
    weights = fit_preferences(preferences(examples, good, bad).checkpoint(), scale, max(good, bad)) * scale

    @F.pandas_udf("double")
    def value(x: pd.Series) -> pd.Series:
        return pd.Series([float(row @ weights) for row in x], dtype="float64")

    # The scores next to the quantile on both sides.
    around = F.percentile_approx(value("x"), [(bad - 0.5) / n, (bad + 0.5) / n], QUANTILE_ACCURACY)
    below, above = examples.agg(around.alias("around")).first()["around"]
    return Ranking(weights.tolist(), float(below + (1 - bad / n) * (above - below)))
