"""Resolved round scores: flattening score lists and the model leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Score names published per round, as the scoring service spells them.
SCORE_NAMES = ["v2_corr20", "mmc", "bmc", "corr60", "tc"]
# Weights of the combined percentile: 0.5 x correlation + 2 x contribution.
COMBINED_WEIGHTS = {"v2_corr20_perc": 0.5, "mmc_perc": 2.0}
LEADERBOARD_STATS = ["v2_corr20", "v2_corr20_perc", "bmc", "bmc_perc", "mmc", "mmc_perc"]


def latest_scores(rounds: DataFrame) -> DataFrame:
    """One row per (model, roundNumber): the score list of the latest
    ``resolved_at`` (a later row is a re-score).  A partial aggregate, so a
    model owning many rounds is merged map-side."""
    return rounds.groupBy("model", "roundNumber").agg(
        F.max_by("submissionScores", "resolved_at").alias("submissionScores"))


def flatten_round_scores(rounds: DataFrame, names=SCORE_NAMES) -> DataFrame:
    """``<name>`` and ``<name>_perc`` columns per score name; empty lists give
    no row and absent names give nulls."""
    latest = latest_scores(rounds).where(F.size("submissionScores") > 0)
    cols = []
    for n in names:
        hit = F.try_element_at(F.filter("submissionScores", lambda x: x["displayName"] == F.lit(n)), F.lit(1))
        cols += [hit["value"].alias(n), hit["percentile"].alias(f"{n}_perc")]
    return latest.select("model", "roundNumber", *cols)


def leaderboard(flat: DataFrame, since: int = 470) -> DataFrame:
    """Per non-test model, the mean statistics over rounds from ``since`` and
    ``place`` by mean combined percentile (best first, ties by model)."""
    kept = flat.where((F.col("roundNumber") >= since) & ~F.col("model").endswith("_test"))
    combined = sum((F.col(c) * F.lit(w) for c, w in COMBINED_WEIGHTS.items()), F.lit(0.0))
    kept = kept.withColumn("combined_percentile", combined)
    per_model = kept.groupBy("model").agg(
        F.count(F.lit(1)).alias("rounds"),
        *[F.avg(c).alias(c) for c in LEADERBOARD_STATS],
        F.avg("combined_percentile").alias("combined_percentile"))
    # Model-level table: one row per model.
    w = Window.orderBy(F.col("combined_percentile").desc_nulls_last(), F.col("model"))
    return per_model.withColumn("place", F.row_number().over(w))
