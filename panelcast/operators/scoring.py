"""Per-era scores of prediction columns and their summaries over eras.

Scores are computed for all prediction columns in one pass by turning the
wide table long, ``(id, era, model, prediction, target)``: one rank, one
aggregate and one set of expressions serve every column, and the aggregates
are hash aggregates with map-side partial sums, so a huge era is summed by
many tasks.  Summaries over eras work on the small era-level table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.stats import clip, pcorr, pearson_of_sums, spow, with_ppf
from panelcast.operators.ranks import ranked_values, with_rank
from panelcast.session import ensure_checkpoint_dir, written

MODEL = "model"
PREDICTION = "prediction"
# Annual yield: scores are clipped to this bound and compounded to 49 eras.
APY_CLIP = 0.25
APY_ERAS = 49
# Running peak window of the drawdown, in eras.
DRAWDOWN_WINDOW = 9000


def to_long(df: DataFrame, preds: Sequence[str], keep: Sequence[str],
            model_col: str = MODEL, value_col: str = PREDICTION) -> DataFrame:
    """Unpivot the prediction columns into ``(keep..., model, prediction)``."""
    keep = list(keep)
    wide = df.select(*keep, *[F.col(p).cast("double").alias(p) for p in preds])
    return wide.unpivot(keep, list(preds), model_col, value_col)


def _era_cols(df: DataFrame) -> list[str]:
    return ["era", "era_no"] if "era_no" in df.columns else ["era"]


def era_score(df: DataFrame, preds: Sequence[str], target: str, center: float = 0.5,
              legacy: bool = False) -> DataFrame:
    """Main score per (model, era): Pearson of spow(normal scores of the
    average-tie rank) with spow(target - center), over rows where the
    prediction and the target are present.

    Returns ``(model, era[, era_no], score, n)`` with a row for every era
    present in ``df``; ``n`` is the number of complete rows.  With
    ``legacy=True`` an era holding any incomplete row scores null.
    """
    return score_long(to_long(df, preds, [*_era_cols(df), target]), target, center, legacy)


def score_long(long: DataFrame, target: str, center: float = 0.5, legacy: bool = False) -> DataFrame:
    """:func:`era_score` of a table ``(era[, era_no], model, prediction, target)``."""
    ensure_checkpoint_dir(long.sparkSession)
    keys = [MODEL, *_era_cols(long)]
    rows = long.select(*keys, spow(F.col(target) - F.lit(center)).alias("_t"),
                       F.when(F.col(target).isNotNull(), F.col(PREDICTION)).alias("_v"))
    stats = rows.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("_v").alias("_n"),
                                    F.count(F.lit(1)).alias("_rows")).checkpoint()
    values = ranked_values(rows, "_v", [MODEL, "era"], stats, [F.sum("_t").alias("_y"), F.sum(F.col("_t") * F.col("_t")).alias("_yy")])
    values = with_ppf(values, (F.col("_rank") - F.lit(0.5)) / F.col("_n"), "_g").withColumn("_x", spow(F.col("_g")))
    scores = values.groupBy(MODEL, "era").agg(pearson_of_sums("_x", "_cnt", "_y", "_yy").alias("score"))
    score = F.when(F.col("_n") == F.col("_rows"), F.col("score")) if legacy else F.col("score")
    # One row per model and era.
    return stats.join(F.broadcast(scores), [MODEL, "era"], "left").select(*keys, score.alias("score"), F.col("_n").alias("n"))


def era_pearson(df: DataFrame, preds: Sequence[str], target: str) -> DataFrame:
    """Plain Pearson of raw predictions with the target per (model, era)."""
    eras = _era_cols(df)
    long = to_long(df, preds, ["id", *eras, target])
    return long.groupBy(MODEL, *eras).agg(
        pcorr(F.col(PREDICTION), F.col(target)).alias("corr"),
        F.count(F.when(F.col(target).isNotNull(), F.col(PREDICTION))).alias("n"))


def score_summary(scores: DataFrame, score: str = "score", prefix: str = "") -> DataFrame:
    """Mean, population std and mean/std of each model's non-null era scores."""
    s = F.col(score)
    return scores.groupBy(MODEL).agg(
        F.avg(s).alias(f"{prefix}mean"),
        F.stddev_pop(s).alias(f"{prefix}std"),
        F.try_divide(F.avg(s), F.stddev_pop(s)).alias(f"{prefix}sharpe"),
        F.count(s).alias("eras"),
    )


def annual_yield(scores: DataFrame, score: str = "score") -> DataFrame:
    """apy = 100 * (prod(1 + clip(score)) ** (49 / E) - 1); E counts null eras."""
    s = clip(F.col(score), APY_CLIP)
    prod = F.product(F.when(s.isNotNull(), F.lit(1.0) + s))
    e = F.count(F.lit(1))
    return scores.groupBy(MODEL).agg(
        (F.lit(100.0) * (F.pow(prod, F.lit(float(APY_ERAS)) / e) - F.lit(1.0))).alias("apy"))


def compound_returns(scores: DataFrame, score: str = "score", clip_at: float | None = None,
                     order: str = "era_no") -> DataFrame:
    """Running product of (1 + score) per model in era order; null eras are
    skipped and get a null value.  Works on the era-level table, where a
    model's window holds one row per era."""
    s = F.col(score) if clip_at is None else clip(F.col(score), clip_at)
    w = (Window.partitionBy(MODEL).orderBy(order, "era")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.product(F.when(s.isNotNull(), F.lit(1.0) + s)).over(w)
    return scores.withColumn("value", F.when(s.isNotNull(), running))


def max_drawdown(scores: DataFrame, score: str = "score", order: str = "era_no") -> DataFrame:
    """-max((peak - V) / peak) per model, where V is the compounded value and
    the peak is the maximum V over the last 9,000 scored eras, starting at
    the first V.  Null for a model with no scored era."""
    v = compound_returns(scores, score, order=order)
    scored = v.where(F.col("value").isNotNull())
    w = (Window.partitionBy(MODEL).orderBy(order, "era")
         .rowsBetween(-(DRAWDOWN_WINDOW - 1), Window.currentRow))
    dd = scored.withColumn("_peak", F.max("value").over(w)).groupBy(MODEL).agg(
        (-F.max((F.col("_peak") - F.col("value")) / F.col("_peak"))).alias("max_drawdown"))
    models = scores.select(MODEL).distinct()
    return models.join(dd, MODEL, "left").withColumn(
        "max_drawdown", F.col("max_drawdown") + F.lit(0.0))


def summary_table(scores: DataFrame, score: str = "score") -> DataFrame:
    """mean, std, sharpe, max_drawdown and apy per model from era scores."""
    return (score_summary(scores, score).drop("eras")
            .join(max_drawdown(scores, score), MODEL)
            .join(annual_yield(scores, score), MODEL))


def rank_correlation(df: DataFrame, preds: Sequence[str], other: str,
                     ties: str = "average") -> DataFrame:
    """Per (model, era) Pearson of the ranks of each prediction and of
    ``other``, over rows where both are present."""
    eras = _era_cols(df)
    df, other = df.withColumn("_other", F.col(other)), "_other"
    long = to_long(df, preds, [*(["id"] if ties == "ordinal" else []), *eras, other])
    both = long.where(F.col(PREDICTION).isNotNull() & F.col(other).isNotNull())
    r1 = with_rank(both, PREDICTION, [MODEL, "era"], ties, rank_col="_r1", count_col="_n1")
    if ties == "ordinal":
        r1 = written(r1.select("id", MODEL, *eras, other, "_r1"))  # read several times
        r2 = with_rank(r1, other, [MODEL, "era"], ties, rank_col="_r2", count_col="_n2")
        return r2.groupBy(MODEL, *eras).agg(pcorr(F.col("_r1"), F.col("_r2")).alias("corr"))
    ensure_checkpoint_dir(df.sparkSession)
    stats = both.groupBy(MODEL, *eras).agg(F.min(other).alias("_lo"), F.max(other).alias("_hi"), F.count(other).alias("_n")).checkpoint()
    place = (F.col("_r1") - F.lit(0.5)) / F.col("_n1") - F.lit(0.5)
    values = ranked_values(r1.select(MODEL, "era", other, place.alias("_p")), other, [MODEL, "era"], stats,
                           [F.sum("_p").alias("_y"), F.sum(F.col("_p") * F.col("_p")).alias("_yy")])
    values = values.withColumn("_x", (F.col("_rank") - F.lit(0.5)) / F.col("_n") - F.lit(0.5))
    corr = values.groupBy(MODEL, "era").agg(pearson_of_sums("_x", "_cnt", "_y", "_yy").alias("corr"))
    # One row per model and era.
    return stats.join(F.broadcast(corr), [MODEL, "era"]).select(MODEL, *eras, "corr")
