"""Jobs that judge a choice before it is made: how to neutralize, and how to weight a portfolio."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import blend, cleaning, exposure, scoring, selection, solvers
from panelcast.operators.neutralize import residualize_all
from panelcast.operators.scoring import MODEL
from panelcast.plans.neutral_jobs import REPORT_PREDS
from panelcast.plans.training import scored_table
from panelcast.session import new_work_dir
from panelcast.sources import tables as T

#: Labels look this many eras ahead, so a newer era's score is not known yet.
LABEL_ERAS = 12
#: Fewest known eras to choose weights from.
LEAST_HISTORY = 12


def tune_neutralization(spark: SparkSession, root: str, preds: Sequence[str] = tuple(REPORT_PREDS),
                        target: str = T.MAIN_TARGET, k: int = 10,
                        proportions: Sequence[float] = (0.25, 0.5, 1.0)) -> DataFrame:
    """Validation scores of each prediction under each neutralization strategy and proportion.

    Strategies are all features, the ``k`` riskiest of the training eras, and the ``k`` that
    differ most between the eras where the prediction loses and the others; ``none`` is the
    prediction itself.  Each strategy is fitted once, since every proportion removes a share of
    the same fit.  A prediction that never or always loses has no losing-era features.
    """
    preds = list(preds)
    features = [c for c in T.panel_schema_columns(spark, root) if c.startswith(T.FEATURE_PREFIX)]
    out = new_work_dir(spark, "tune_neutralization")
    rows = scored_table(T.validation_frame(spark, root, preds, target, extra=features), f"{out}/rows")

    def names(found: DataFrame) -> list[str]:
        return [r["feature"] for r in found.collect()]  # k names

    train = T.panel(spark, root, [*features, target], splits=("train",))
    fits = [("all_features", preds, features),
            ("riskiest_features", preds, names(exposure.riskiest_features(train, features, target, k)))]
    raw_scores = scoring.era_score(rows, preds, target).checkpoint()
    for pred in preds:
        own = raw_scores.where(F.col(MODEL) == pred)
        sides = own.agg(F.min("score").alias("low"), F.max("score").alias("high")).first()
        if sides["low"] is not None and sides["low"] < 0 <= sides["high"]:
            fits.append(("losing_era_features", [pred], names(exposure.losing_era_features(rows, features, own, target, k))))

    both = T.panel(spark, root, features, splits=("train", "validation"))
    filled = cleaning.impute(rows, cleaning.medians_dict(cleaning.feature_medians(both, features)))
    filled = filled.withColumns({p: F.col(p).cast("double") for p in preds})
    settings = [(p, "none", 0.0, 0) for p in preds]
    values = [F.col(p) for p in preds]
    for i, (strategy, own, chosen) in enumerate(fits):
        rests = {p: f"_rest{i}_{j}" for j, p in enumerate(own)}
        filled = residualize_all(filled, rests, chosen, ["era"])
        for p, rest in rests.items():
            for share in dict.fromkeys(map(float, proportions)):
                settings.append((p, strategy, share, len(chosen)))
                # Rounded, so that an era in which nothing is left scores null instead of noise.
                values.append(F.round(F.col(p) - F.lit(share) * (F.col(p) - F.col(rest)), 10))

    columns = [f"setting{i}" for i in range(len(settings))]
    table = scored_table(filled.select("id", "era", "era_no", target, *[v.alias(c) for v, c in zip(values, columns)]), f"{out}/neutral")
    scores = scoring.era_score(table, columns, target).checkpoint()
    found = scoring.score_summary(scores).join(scoring.max_drawdown(scores), MODEL)
    named = spark.createDataFrame([(c, *s) for c, s in zip(columns, settings)],
                                  "setting string, model string, strategy string, proportion double, features bigint")
    return named.join(found.withColumnRenamed(MODEL, "setting"), "setting").select(
        "model", "strategy", "proportion", "features", "mean", "std", "sharpe", "max_drawdown", "eras")


def weights_by_era(scores: DataFrame, members: Sequence[str], target_return: float = 0.02, max_weight: float = 1.0,
                   min_weight: float = 0.01) -> DataFrame:
    """For each era, portfolio weights chosen from the eras whose scores were known by then.

    ``scores`` has one row per era with ``era``, ``era_no`` and a score column for each member,
    none null.  Returns ``(era, history, weights)`` for eras with enough history; ``weights``
    follow the order of ``members`` and are null where no mix reaches the target return.
    """
    own = scores.select("era", "era_no")
    past = scores.select(F.col("era_no").alias("past"), F.array(*members).alias("scores"))
    # Era-level tables: the join has one short row for each pair of eras.
    known = own.join(past, F.col("past") < F.col("era_no") - LABEL_ERAS)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        history = np.stack(group.sort_values("past")["scores"].to_list())
        weights = None
        if len(history) >= LEAST_HISTORY:
            try:
                found = solvers.min_variance_weights(np.atleast_2d(np.cov(history.T)), history.mean(0), target_return, max_weight)
                kept = blend.prune_weights(dict(enumerate(found)), min_weight)
                weights = [kept.get(i, 0.0) for i in range(len(members))]
            except solvers.UnreachableReturn:
                pass
        return pd.DataFrame({"era": group["era"].iloc[:1], "history": len(history), "weights": [weights]})

    return (known.groupBy("era").applyInPandas(choose, "era string, history bigint, weights array<double>")
            .where(F.col("history") >= LEAST_HISTORY))


def backtest_portfolio(spark: SparkSession, root: str, target: str = T.MAIN_TARGET, out_dir: str | None = None) -> DataFrame:
    """How a low-variance benchmark portfolio would have scored, had it been chosen anew at every era.

    A portfolio's own training metrics are in-sample.  Here each era is scored with weights from
    earlier eras only, beside the members' plain mean and the example predictions.  Writes each
    era's kept weights and a summary of the three scores.
    """
    out = out_dir or new_work_dir(spark, "portfolio_backtest")
    names = [r["column_name"] for r in selection.latest_benchmarks(spark, T.benchmark_names(spark, root)).collect()]
    rows = T.validation_frame(spark, root, names, target, baseline=True).na.drop(how="any", subset=[*names, target, T.BASELINE])
    rows = scored_table(rows, f"{out}/rows")
    scores = (scoring.era_score(rows, names, target).groupBy("era", "era_no").pivot(MODEL, names).agg(F.first("score"))
              .na.drop(how="any", subset=names))
    chosen = scored_table(weights_by_era(scores, names), f"{out}/chosen")
    kept = chosen.select("era", F.explode(F.map_from_arrays(F.array(*map(F.lit, names)), "weights")).alias("member", "weight"))
    kept.where("weight > 0").write.parquet(f"{out}/weights")

    # One row per era.
    mixed = rows.join(F.broadcast(chosen), "era").withColumns({
        "portfolio": sum((F.col("weights")[i] * F.col(n) for i, n in enumerate(names)), F.lit(0.0)),
        "equal_weight": blend.mean_of_present([F.col(n) for n in names])})
    compared = ["portfolio", "equal_weight", T.BASELINE]
    found = scored_table(scoring.era_score(mixed, compared, target), f"{out}/scores")
    scoring.score_summary(found).join(scoring.max_drawdown(found), MODEL).write.parquet(f"{out}/summary")
    return (found.groupBy("era").pivot(MODEL, compared).agg(F.first("score")).join(chosen, "era")
            .select("era", "history", *compared))
