"""Mixing sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch


def poisson_count(share: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The Poisson distribution with the given mean, inverted at a share between 0 and 1."""
    count = np.zeros(len(share), np.int32)
    chance = np.exp(-mean)
    below = chance.copy()
    open_ = np.flatnonzero(share >= below)
    while len(open_):
        count[open_] += 1
        chance[open_] *= mean[open_] / count[open_]
        below[open_] += chance[open_]
        # Past the mean, a chance too small to change the sum ends the search.
        ended = (count[open_] > mean[open_]) & (chance[open_] < 1e-17)
        open_ = open_[(share[open_] >= below[open_]) & ~ended]
    return count


def mix_sources(documents: DataFrame, weights: Mapping[str, float] | None = None,
                size: float = 1.0, flatten: float = 0.7, seed: int = 0) -> DataFrame:
    """Documents repeated so that each source's expected share of the text is its weight.

    The result has about `size` times as many characters as the input.  Without
    `weights`, a source's weight is its number of characters to the power
    `flatten`, which lifts small sources; with them, unnamed sources have weight
    0.  A null source is a source of its own, named None.  A source whose texts are
    all empty has no characters to share out: its documents are kept once.

    How often a document occurs depends on `seed` and its doc_id only, so a
    rerun gives the same mixture, and rows with equal ids are repeated alike,
    as are all rows without one.
    `copy` numbers the repeats from 1, replacing an input column of that name.
    Rows come in a random order over the whole result.
    """
    spark = documents.sparkSession
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.when(F.col("chars") > 0, F.pow("chars", F.lit(flatten))).otherwise(0.0)
        weighed = sizes.withColumn("weight", weight)
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = (sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left")
                   .select("source", "chars", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    weighed = Scratch(spark, "mixture").write(weighed, "sources")
    chars, total = weighed.agg(F.sum("chars"), F.sum(F.when(F.col("chars") > 0, F.col("weight")))).first()
    rate = F.lit(size * float(chars or 0) / (total or 1.0)) * F.col("weight") / F.col("chars")
    rates = weighed.select(F.col("source").alias("_source"), F.when(F.col("chars") > 0, rate).alias("_rate"))

    @F.pandas_udf("int")
    def count(share: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(poisson_count(share.to_numpy(), mean.to_numpy()))

    share = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(2**53)
    times = F.when(F.col("_rate").isNull(), 1).otherwise(
        count(share, F.coalesce("_rate", F.lit(0.0))))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    # All columns travel in one, so that they may have any name.
    rows = documents.drop("copy").select("doc_id", "source", F.struct("*").alias("row"))
    return (rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_times", times).filter("_times > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "_times"))).withColumn("_order", order)
            .repartition("_order").sortWithinPartitions("_order").select("row.*", "copy"))
