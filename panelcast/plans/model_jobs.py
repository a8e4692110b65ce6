"""Model-fitting jobs: boosted trees on the clean panel, per target, over
walk-forward blocks and with dropout.

Each job prepares the panel (copies dropped, features imputed with exact
medians and written to the job folder), fits on labelled training rows and
predicts the validation rows.  Models are saved under the job folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import models, splits, trees
from panelcast.plans.training import prepare_panel, walk_forward
from panelcast.session import new_work_dir
from panelcast.sources import tables as T

DEFAULT_VERSION = "v5.0"
DEFAULT_SET = "small"
WALK_FORWARD_BLOCK = 20


def _split(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def fit_boosted(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
                params: Mapping | None = None, seed: int = 0,
                out_dir: str | None = None) -> DataFrame:
    """Boosted trees on labelled train rows, predicting every validation
    row; the train-only model and a refit on all labelled rows are saved."""
    out = out_dir or new_work_dir(spark, "fit_boosted")
    prep = prepare_panel(spark, root, DEFAULT_VERSION, DEFAULT_SET, out_dir=out)
    train_model = models.fit_boosted(_split(prep.panel, "train"), prep.features, target, params,
                                     seed=seed)
    train_model.write().overwrite().save(f"{out}/model_train")
    full = models.fit_boosted(prep.panel, prep.features, target, params, seed=seed)
    full.write().overwrite().save(f"{out}/model_full")
    return models.predict(train_model, _split(prep.panel, "validation")).select("id", "era", "pred")


def fit_per_target(spark: SparkSession, root: str, targets: Sequence[str] | None = None,
                   params: Mapping | None = None, seed: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """One model per target on its own labelled train rows; one prediction
    column per target for every validation row."""
    out = out_dir or new_work_dir(spark, "fit_per_target")
    prep = prepare_panel(spark, root, DEFAULT_VERSION, DEFAULT_SET, out_dir=out)
    targets = list(targets or prep.targets)
    fitted = models.fit_per_target(_split(prep.panel, "train"), prep.features, targets, params,
                                   seed)
    for t, m in fitted.items():
        m.write().overwrite().save(f"{out}/model_{t}")
    return models.predict_many(fitted, _split(prep.panel, "validation"))


def fit_multi_target(spark: SparkSession, root: str, targets: Sequence[str] | None = None,
                     params: Mapping | None = None, seed: int = 0,
                     out_dir: str | None = None) -> DataFrame:
    """One model for all targets, whose trees share their splits, fitted on
    the train rows that have every target; it predicts the validation rows."""
    out = out_dir or new_work_dir(spark, "fit_multi_target")
    prep = prepare_panel(spark, root, DEFAULT_VERSION, DEFAULT_SET, out_dir=out)
    model = trees.grow(_split(prep.panel, "train"), prep.features, list(targets or prep.targets),
                       {**models.DEFAULT_PARAMS, **(params or {})}, seed=seed)
    model.save(f"{out}/model", spark)
    rows = _split(prep.panel, "validation").withColumn("_out", model.predict([F.col(f) for f in model.features]))
    return rows.select("id", "era", *[F.col("_out")[i].alias(f"{t}_pred") for i, t in enumerate(model.outputs)])


def fit_walk_forward(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
                     size: int = WALK_FORWARD_BLOCK, params: Mapping | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Grow a model block by block and predict every block after the first
    as of the checkpoint of the block before it."""
    out = out_dir or new_work_dir(spark, "fit_walk_forward")
    prep = prepare_panel(spark, root, DEFAULT_VERSION, DEFAULT_SET, out_dir=out)
    model = walk_forward(spark, prep.panel, prep.features, target, size, {**models.DEFAULT_PARAMS, **(params or {})},
                         f"{out}/model")
    sizes = spark.createDataFrame(list(model.sizes().items()), "block_end string, trees int")
    blocks = splits.walk_forward_blocks(prep.panel.withColumn("era_no", F.col("era").try_cast("int")), size)
    ends = blocks.select((F.col("block") + 1).alias("block"), "block_end").distinct().join(sizes, "block_end")
    rows = prep.panel.join(blocks.select("era", "block").join(ends, "block"), "era")
    value = model.predict([F.col(f) for f in model.features], F.col("trees"))
    return rows.select("id", "era", "block", value[0].alias("pred"))


def fit_dropout_boosted(spark: SparkSession, root: str, target: str = T.MAIN_TARGET,
                        params: Mapping | None = None, drop_rate: float = 0.1, seed: int = 0,
                        out_dir: str | None = None) -> DataFrame:
    """Dropout-boosted trees on labelled train rows, predicting validation."""
    out = out_dir or new_work_dir(spark, "fit_dropout_boosted")
    prep = prepare_panel(spark, root, DEFAULT_VERSION, DEFAULT_SET, out_dir=out)
    model = trees.grow(_split(prep.panel, "train"), prep.features, [target], {**models.DEFAULT_PARAMS, **(params or {})},
                       drop_rate, seed=seed)
    model.save(f"{out}/model_train", spark)
    value = model.predict([F.col(f) for f in model.features])[0]
    return _split(prep.panel, "validation").select("id", "era", value.alias("pred"))
