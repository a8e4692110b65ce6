"""Per-prediction metric reports and the metrics they are built from.

Every metric is computed for all prediction columns at once in long format
and ends in a per-(model, era) aggregate, then a per-model summary.  The
reports join the per-model tables on ``model``; each metric reads the
scored rows again, so callers persist the input when it is expensive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.stats import pcorr, spow, with_ppf
from panelcast.operators import exposure, neutralize, scoring, selection
from panelcast.operators.ranks import gaussianize, ranked_values, uniform_rank, with_rank
from panelcast.operators.scoring import MODEL, PREDICTION, to_long
from panelcast.session import written

# Scale of the legacy contribution: the spread of a uniform rank is about 0.29.
UNIFORM_SPREAD = 0.29
TAIL_K = 200

REPORT_COLUMNS = ["model", "mean", "std", "sharpe", "max_drawdown", "apy",
                  "feature_neutral_mean", "mmc_mean", "corr_with_example_preds", "last_era"]
DIAGNOSTIC_COLUMNS = ["model", "mean", "std", "sharpe", "max_drawdown", "apy",
                      "corr_with_example_preds", "exposure_dissimilarity_mean",
                      "max_feature_exposure", "feature_neutral_mean", "tb200_mean", "tb200_std",
                      "tb200_sharpe", "tb200_feature_neutral_mean"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and continue from there.

    Used after a neutralization whose result is read by several branches,
    so the branches do not each recompute the ranks and solves before it.
    The files are reliable, so a lost executor does not force a recompute.
    """
    return written(df)


def _eras(df: DataFrame) -> list[str]:
    return ["era", "era_no"] if "era_no" in df.columns else ["era"]


def contribution_by_era(df: DataFrame, preds: Sequence[str], baseline: str, target: str,
                        center: float = 0.5) -> DataFrame:
    """Per (model, era): population covariance with ``target - center`` of
    the prediction's normal score after removing its projection (no
    constant) on the baseline's normal score, over complete rows.

    ``cov(p - k b, t) = cov(p, t) - k cov(b, t)`` with ``k = Σpb / Σbb``, so
    the whole metric is one aggregate after the two ranks.
    """
    keys = [MODEL, *_eras(df)]
    long = to_long(df.withColumn("_baseline", F.col(baseline)), preds, [*_eras(df), "_baseline", target])
    ok = F.col(PREDICTION).isNotNull() & F.col("_baseline").isNotNull() & F.col(target).isNotNull()
    rows = long.select(*keys, PREDICTION, F.when(ok, F.col("_baseline")).alias("_bv"), (F.col(target) - F.lit(center)).alias("_t"))
    neutralize.ensure_checkpoint_dir(df.sparkSession)
    stats = rows.groupBy(*keys).agg(F.min("_bv").alias("_lo"), F.max("_bv").alias("_hi"), F.count("_bv").alias("_n")).checkpoint()
    g = gaussianize(rows.where("_bv is not null").select(MODEL, "era", PREDICTION, "_bv", "_t"), PREDICTION, [MODEL, "era"], out="_p")
    sums = {"_sp": F.col("_p"), "_st": F.col("_t"), "_spt": F.col("_p") * F.col("_t")}
    values = ranked_values(g, "_bv", [MODEL, "era"], stats, [F.sum(v).alias(k) for k, v in sums.items()])
    values = with_ppf(values, (F.col("_rank") - F.lit(0.5)) / F.col("_n"), "_b")
    n, b, t = F.sum("_cnt"), F.col("_b"), F.sum("_st")
    k = F.try_divide(F.sum(b * F.col("_sp")), F.sum(b * b * F.col("_cnt")))
    with_p = (F.sum("_spt") - F.sum("_sp") * t / n) / n
    with_b = (F.sum(b * F.col("_st")) - F.sum(b * F.col("_cnt")) * t / n) / n
    mmc = values.groupBy(MODEL, "era").agg((with_p - F.coalesce(k, F.lit(0.0)) * with_b).alias("mmc"))
    # One row per model and era.
    return stats.select(*keys).join(F.broadcast(mmc), [MODEL, "era"], "left").select(*keys, "mmc")


def contribution(df: DataFrame, preds: Sequence[str], baseline: str, target: str) -> DataFrame:
    """``(model, mmc_mean)``: mean over eras of :func:`contribution_by_era`."""
    return contribution_by_era(df, preds, baseline, target).groupBy(MODEL).agg(
        F.avg("mmc").alias("mmc_mean"))


def contribution_uniform(df: DataFrame, preds: Sequence[str], baseline: str,
                         target: str) -> DataFrame:
    """Legacy contribution: per era, uniform ranks u of the prediction,
    m = u minus its fit on the baseline plus a constant, mmc =
    cov_samp(m, target) / 0.29²; reports mean mmc and the Sharpe of
    corr(u, target) + mmc.  ``cov(m, t) = cov(u, t) - slope * cov(b, t)``."""
    eras = _eras(df)
    df, baseline = df.withColumn("_baseline", F.col(baseline)), "_baseline"
    long = to_long(df, preds, ["id", *eras, baseline, target])
    ok = F.col(PREDICTION).isNotNull() & F.col(baseline).isNotNull() & F.col(target).isNotNull()
    rows = long.where(ok)
    u = uniform_rank(rows, PREDICTION, [MODEL, "era"], out="_u")
    slope = F.coalesce(F.regr_slope(F.col("_u"), F.col(baseline)), F.lit(0.0))
    cov_m = F.covar_samp(F.col("_u"), F.col(target)) - slope * F.covar_samp(
        F.col(baseline), F.col(target))
    per_era = u.groupBy(MODEL, *eras).agg(
        (cov_m / F.lit(UNIFORM_SPREAD ** 2)).alias("mmc"),
        pcorr(F.col("_u"), F.col(target)).alias("_c"))
    both = F.col("_c") + F.col("mmc")
    return per_era.groupBy(MODEL).agg(
        F.avg("mmc").alias("mmc_mean"),
        F.try_divide(F.avg(both), F.stddev_pop(both)).alias("corr_plus_mmc_sharpe"))


def with_places(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add for the i-th column its place ``_u<i>`` in the era, (average-tie rank - 0.5) / n, and its normal score ``_g<i>``.

    All metrics that compare ranks start from these rows, so they are written once."""
    names = [f"_u{i}" for i in range(len(cols))]
    narrow = df.select("id", "era", *[F.col(c).cast("double").alias(n) for c, n in zip(cols, names)])
    ranked = with_rank(to_long(narrow, names, ["id", "era"]), PREDICTION, [MODEL, "era"])
    ranked = ranked.select("id", "era", MODEL, ((F.col("_rank") - F.lit(0.5)) / F.col("_n")).alias("u"))
    wide = ranked.groupBy("id", "era").agg(*[F.max(F.when(F.col(MODEL) == n, F.col("u"))).alias(n) for n in names])
    for i, n in enumerate(names):
        wide = with_ppf(wide, F.col(n), f"_g{i}")
    return written(df.join(wide, ["id", "era"]))


def rank_metrics(rows: DataFrame, cols: Sequence[str], baseline: str, target: str, center: float = 0.5) -> DataFrame:
    """``(model, era[, era_no], score, mmc, corr)`` from rows :func:`with_places` that lack none of ``cols``.

    They are :func:`scoring.era_score`, :func:`contribution_by_era` and :func:`scoring.rank_correlation`.
    The first two rank only rows with a target, so eras where some rows lack it are ranked again for them.
    """
    eras, t, b = _eras(rows), F.col(target) - F.lit(center), list(cols).index(baseline)
    neutralize.ensure_checkpoint_dir(rows.sparkSession)

    def metrics(i: int, name: str) -> Column:
        g, gb = F.col(f"_g{i}"), F.col(f"_g{b}")
        k = F.coalesce(F.try_divide(F.sum(g * gb), F.sum(gb * gb)), F.lit(0.0))
        return F.struct(F.lit(name).alias(MODEL), pcorr(spow(g), spow(t)).alias("score"),
                        (F.covar_pop(g, t) - k * F.covar_pop(gb, t)).alias("mmc"), pcorr(F.col(f"_u{i}"), F.col(f"_u{b}")).alias("corr"))

    found = rows.groupBy(*eras).agg(F.array(*[metrics(i, c) for i, c in enumerate(cols)]).alias("_all"),
                                    F.count(target).between(1, F.count(F.lit(1)) - 1).alias("_some"))
    found = found.select(*eras, "_some", F.inline("_all")).checkpoint()
    some = [r["era"] for r in found.where("_some").select("era").distinct().collect()]
    if some:
        again = rows.where(F.col("era").isin(some))
        parts = scoring.era_score(again, cols, target, center).select(MODEL, "era", F.col("score").alias("_score")).join(
            contribution_by_era(again, cols, baseline, target, center).select(MODEL, "era", F.col("mmc").alias("_mmc")), [MODEL, "era"])
        # One row per model and era.
        found = found.join(F.broadcast(parts), [MODEL, "era"], "left").withColumns(
            {c: F.when(F.col("_some"), F.col(f"_{c}")).otherwise(F.col(c)) for c in ("score", "mmc")}).checkpoint()
    return found.select(MODEL, *eras, "score", "mmc", "corr")


def feature_neutral_scores(df: DataFrame, preds: Sequence[str], target: str, by: Sequence[str], center: float = 0.5,
                           names: Sequence[str] | None = None) -> DataFrame:
    """Per (model, era): the main score of the fully neutralized
    average-tie normal score of each prediction.  An era in which the features
    explain the whole prediction has no score.  ``names`` are the columns that
    hold the normal scores, if ``df`` has them."""
    eras, rows = _eras(df), df
    if names is None:
        rows, names = neutralize.with_normal_scores(df.select("id", *eras, target, *preds, *by), preds, "average")
    pairs = {n: f"_r{i}" for i, n in enumerate(names)}
    rows = neutralize.residualize_all(rows, pairs, by, ["era"])
    rows = cut_lineage(rows.select("id", *eras, target, *pairs, *pairs.values()))
    rows = neutralize.without_noise(rows, pairs, ["era"]).drop(*names).withColumnsRenamed(dict(zip(pairs.values(), preds)))
    return scoring.score_long(to_long(rows, preds, [*eras, target]), target, center).drop("n")


def feature_neutral_score(df: DataFrame, preds: Sequence[str], target: str,
                          by: Sequence[str]) -> DataFrame:
    """``(model, feature_neutral_mean)``: mean over eras of
    :func:`feature_neutral_scores`, skipping null eras."""
    return feature_neutral_scores(df, preds, target, by).groupBy(MODEL).agg(
        F.avg("score").alias("feature_neutral_mean"))


def legacy_neutral(df: DataFrame, preds: Sequence[str], target: str, by: Sequence[str]) -> DataFrame:
    """Legacy neutralized predictions with the target, for all metrics that read them."""
    return neutralize.neutralize_gaussian(df, preds, by, 1.0, True, keep=["id", *_eras(df), target])


def feature_neutral_mean(df: DataFrame, preds: Sequence[str], target: str, by: Sequence[str],
                         neutral: DataFrame | None = None) -> DataFrame:
    """Legacy feature-neutral score: gaussian neutralization (or its result,
    ``neutral``), then per era the Pearson of the uniform rank of the result
    with the target."""
    n = legacy_neutral(df, preds, target, by) if neutral is None else neutral
    u = uniform_rank(n, "neutral", [MODEL, "era"], out="_u")
    per_era = u.groupBy(MODEL, *_eras(df)).agg(pcorr(F.col("_u"), F.col(target)).alias("_c"))
    return per_era.groupBy(MODEL).agg(F.avg("_c").alias("feature_neutral_mean"))


def tail_feature_neutral_mean(df: DataFrame, preds: Sequence[str], target: str, by: Sequence[str],
                              k: int = TAIL_K, neutral: DataFrame | None = None) -> DataFrame:
    """Legacy feature-neutral score on each era's k lowest and k highest
    neutralized rows, with uniform ranks taken within those rows."""
    n = legacy_neutral(df, preds, target, by) if neutral is None else neutral
    tails = selection.top_bottom(n, "neutral", k, [MODEL, "era"])
    u = uniform_rank(tails, "neutral", [MODEL, "era"], out="_u")
    per_era = u.groupBy(MODEL, *_eras(df)).agg(pcorr(F.col("_u"), F.col(target)).alias("_c"))
    return per_era.groupBy(MODEL).agg(F.avg("_c").alias("tb200_feature_neutral_mean"))


def tail_summary(df: DataFrame, preds: Sequence[str], target: str, k: int = TAIL_K) -> DataFrame:
    """Mean, population std and Sharpe of the per-era tail correlation."""
    eras = _eras(df)
    long = to_long(df, preds, ["id", *eras, target])
    tails = selection.top_bottom(long, PREDICTION, k, [MODEL, "era"])
    per_era = tails.groupBy(MODEL, *eras).agg(
        pcorr(F.col(PREDICTION), F.col(target)).alias("score"))
    return scoring.score_summary(per_era, prefix="tb200_").drop("eras")


def validation_report(df: DataFrame, preds: Sequence[str], baseline: str, target: str,
                      by: Sequence[str] | None = None) -> DataFrame:
    """One row per prediction and the baseline: score mean, std, Sharpe,
    drawdown and yield, feature-neutral score (when ``by`` is given),
    contribution over the baseline, rank correlation with the baseline and
    the last era of the rows kept.  Rows missing any prediction or the
    baseline are dropped for all."""
    cols = [*dict.fromkeys([*preds, baseline])]
    kept = df.na.drop(how="any", subset=cols)
    rows = with_places(kept.select("id", *_eras(df), *dict.fromkeys([target, *cols, *(by or ())])), cols)
    scores = rank_metrics(rows, cols, baseline, target)
    means = scores.groupBy(MODEL).agg(F.avg("mmc").alias("mmc_mean"), F.avg("corr").alias("corr_with_example_preds"))
    report = scoring.summary_table(scores).join(means, MODEL, "left")
    if by:
        neutral = feature_neutral_scores(rows, cols, target, list(by), names=[f"_g{i}" for i in range(len(cols))])
        report = report.join(neutral.groupBy(MODEL).agg(F.avg("score").alias("feature_neutral_mean")), MODEL, "left")
    else:
        report = report.withColumn("feature_neutral_mean", F.lit(None).cast("double"))
    last = scores.agg(F.max_by("era", "era_no").alias("last_era"))
    # A single row.
    report = report.withColumn("_k", F.lit(0)).join(
        F.broadcast(last.withColumn("_k", F.lit(0))), "_k").drop("_k")
    return report.select(*REPORT_COLUMNS)


def diagnostic_report(df: DataFrame, preds: Sequence[str], baseline: str, target: str,
                      features: Sequence[str], fast: bool = False,
                      tails: bool = True) -> DataFrame:
    """Legacy diagnostics per prediction: legacy era scores (an era with any
    missing prediction or target scores null) and their summary, ordinal
    rank correlation with the baseline, exposure dissimilarity and, unless
    ``fast``, feature exposure, legacy feature-neutral mean and tail
    metrics."""
    preds = list(preds)
    scores = scoring.era_score(df, preds, target, legacy=True)
    report = scoring.summary_table(scores)
    corr = scoring.rank_correlation(df, preds, baseline, "ordinal").groupBy(MODEL).agg(
        F.avg("corr").alias("corr_with_example_preds"))
    dis = exposure.exposure_dissimilarity(df, preds, baseline, features)
    report = report.join(corr, MODEL, "left").join(dis, MODEL, "left")
    if fast:
        for c in ["max_feature_exposure", "feature_neutral_mean", "tb200_mean", "tb200_std",
                  "tb200_sharpe", "tb200_feature_neutral_mean"]:
            report = report.withColumn(c, F.lit(None).cast("double"))
    else:
        neutral = legacy_neutral(df, preds, target, features)
        report = (report
                  .join(exposure.max_feature_exposure(df, preds, features), MODEL, "left")
                  .join(feature_neutral_mean(df, preds, target, features, neutral), MODEL, "left"))
        if tails:
            report = (report.join(tail_summary(df, preds, target), MODEL, "left")
                      .join(tail_feature_neutral_mean(df, preds, target, features, neutral=neutral), MODEL, "left"))
        else:
            for c in ["tb200_mean", "tb200_std", "tb200_sharpe", "tb200_feature_neutral_mean"]:
                report = report.withColumn(c, F.lit(None).cast("double"))
    return report.select(*DIAGNOSTIC_COLUMNS)
