"""Judge a model on every era of the panel by models that never saw it or its neighbours."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import models, scoring, splits
from panelcast.plans.training import at_once, prepare_panel, scored_table
from panelcast.session import new_work_dir
from panelcast.sources import tables as T


def cross_validate_target(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
                          params: Mapping | None = None, version: str = "v5.0", feature_set: str | None = "small",
                          cv: int = 3, embargo: int = 12, out_dir: str | None = None) -> DataFrame:
    """``(era, fold, train_eras, n, score)`` of held-out predictions.

    Each fold tests a stretch of eras and trains on the labelled rows of all eras
    further than ``embargo`` from it, because labels take that long to resolve.
    The folds are fitted at the same time.  Written besides: one held-out
    prediction for every id (``predictions``), and mean, standard deviation and
    Sharpe of the era scores (``summary``).  A fold without a labelled training
    row predicts null.
    """
    out = out_dir or new_work_dir(spark, "cross_validation")
    prep = prepare_panel(spark, root, version, feature_set, out_dir=out)
    panel = prep.panel.select("id", "era", target, *prep.features)
    eras = panel.select("era", F.col("era").try_cast("int").alias("era_no"))
    folds = scored_table(splits.embargoed_folds(eras, cv, embargo), f"{out}/folds")

    def held_out(fold: int) -> DataFrame:
        own = folds.where(F.col("fold") == fold)
        train = panel.join(own.where("role = 'train'"), "era", "left_semi").where(F.col(target).isNotNull())
        test = panel.join(own.where("role = 'test'"), "era", "left_semi")
        if train.isEmpty():
            return test.select("id", "era", target, F.lit(None).cast("double").alias("pred"))
        return models.predict(models.fit_boosted(train, prep.features, target, params), test, keep=["id", "era", target])

    predicted, *others = at_once([lambda fold=fold: held_out(fold) for fold in range(cv)])
    for more in others:
        predicted = predicted.unionByName(more)
    predicted = scored_table(predicted, f"{out}/predictions")
    scores = scoring.era_score(predicted, ["pred"], target)
    labelled = predicted.groupBy("era").agg(F.count(target).alias("n"))
    trained = folds.groupBy("fold").agg(F.count_if(F.col("role") == "train").alias("train_eras"))
    result = (folds.where("role = 'test'").select("era", "fold").join(trained, "fold")
              .join(labelled, "era").join(scores.select("era", "score"), "era")
              .select("era", "fold", "train_eras", "n", "score"))
    result = scored_table(result, f"{out}/eras")
    scoring.score_summary(result.withColumn("model", F.lit("pred"))).write.mode("overwrite").parquet(f"{out}/summary")
    return result
