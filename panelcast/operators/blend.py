"""Row-wise blends of member predictions.

Blends are single projections over the wide row, so they run inside
whole-stage code generation; rank blends first replace each member by its
per-era percentile rank (one long-format rank for all members at once).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ranks import with_rank
from panelcast.operators.scoring import MODEL, PREDICTION, to_long


def mean_of_present(cols: Sequence[Column]) -> Column:
    """Mean of the non-null values; null when all are null."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    n = sum((F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for c in cols), F.lit(0))
    return F.try_divide(total, n)


def weighted_sum(cols: Mapping[str, float] | Sequence[tuple[Column, float]]) -> Column:
    """Sum of weight * value with nulls counting as 0; weights as given."""
    items = cols.items() if isinstance(cols, Mapping) else cols
    return sum((F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0)) * F.lit(float(w))
                for c, w in items), F.lit(0.0))


def blend_mean(df: DataFrame, members: Sequence[str], out: str = "blend") -> DataFrame:
    return df.withColumn(out, mean_of_present([F.col(m) for m in members]))


def blend_weighted(df: DataFrame, weights: Mapping[str, float], out: str = "blend") -> DataFrame:
    return df.withColumn(out, weighted_sum(weights))


def member_era_ranks(df: DataFrame, members: Sequence[str], keep: Sequence[str] = ("id", "era"),
                     group: str = "era") -> DataFrame:
    """Wide table of each member's per-era percentile rank (average ties)."""
    keep = list(keep)
    long = to_long(df, members, keep)
    r = with_rank(long, PREDICTION, [MODEL, group], "average")
    r = r.withColumn("_pct", F.col("_rank") / F.col("_n"))
    # Back to one row per id: a pivot over the known member names.
    return (r.groupBy(*keep).pivot(MODEL, list(members)).agg(F.first("_pct")))


def blend_rank_mean(df: DataFrame, members: Sequence[str], keep=("id", "era"),
                    out: str = "blend") -> DataFrame:
    return blend_mean(member_era_ranks(df, members, keep), members, out)


def blend_rank_weighted(df: DataFrame, weights: Mapping[str, float], keep=("id", "era"),
                        out: str = "blend") -> DataFrame:
    return blend_weighted(member_era_ranks(df, list(weights), keep), weights, out)


def prune_weights(weights: Mapping[str, float], min_weight: float = 0.01) -> dict[str, float]:
    """Keep weights strictly above ``min_weight`` and rescale them to sum 1."""
    kept = {k: float(v) for k, v in weights.items() if v is not None and v > min_weight}
    total = sum(kept.values())
    if not kept or total <= 0:
        raise ValueError(f"no weight above the minimum {min_weight}")
    return {k: v / total for k, v in kept.items()}
