"""Boosted regression trees of MLlib, one model per target.  Models that grow
in steps or predict several targets are in :mod:`panelcast.operators.trees`.

Every fit is a distributed MLlib fit over the rows; the driver only holds
the fitted trees.  Models are ``PipelineModel`` objects (assembler plus
regressor) so they save, load and score with their stored feature order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import cells

FEATURES_VEC = "_features"

# Tree settings used when a run names none: a handful of shallow trees.
DEFAULT_PARAMS = {"n_estimators": 5, "learning_rate": 0.1, "max_depth": 3,
                  "colsample_bytree": 1.0}


def _subset(colsample: float | None) -> str:
    if colsample is None or colsample >= 1.0:
        return "all"
    return repr(float(colsample))


def gbt(params: Mapping | None, label: str, out: str, seed: int = 0) -> GBTRegressor:
    """A GBT regressor from tournament-style tree settings."""
    p = {**DEFAULT_PARAMS, **(params or {})}
    kw = dict(featuresCol=FEATURES_VEC, labelCol=label, predictionCol=out, weightCol=cells.WEIGHT,
              maxIter=int(p["n_estimators"]), stepSize=float(p["learning_rate"]),
              maxDepth=int(p["max_depth"]), featureSubsetStrategy=_subset(p.get("colsample_bytree")),
              seed=seed)
    return GBTRegressor(**kw)


def fit_boosted(df: DataFrame, features: Sequence[str], target: str,
                params: Mapping | None = None, out: str = "pred", seed: int = 0) -> PipelineModel:
    """Boosted trees fitted on the rows whose target is present."""
    rows = cells.feature_cells(df.where(F.col(target).isNotNull()), features, [target]).persist()  # read several times
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VEC)
    booster = gbt(params, target, out, seed).setParams(**cells.leaf_size(rows, params or {}))
    model = Pipeline(stages=[assembler, booster]).fit(rows)
    rows.unpersist()
    return model


def model_features(model: PipelineModel) -> list[str]:
    """The feature columns a fitted pipeline reads, in its stored order."""
    return list(model.stages[0].getInputCols())


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("id", "era")) -> DataFrame:
    """Apply a fitted pipeline; every stored feature must be present in
    ``df`` (column order does not matter)."""
    missing = [f for f in model_features(model) if f not in df.columns]
    if missing:
        raise ValueError(f"rows lack the model's features: {missing}")
    out = model.transform(df).drop(FEATURES_VEC)
    return out.select(*[c for c in keep if c in out.columns],
                      *[c for c in out.columns if c not in keep and c not in df.columns])


def fit_per_target(df: DataFrame, features: Sequence[str], targets: Sequence[str],
                   params: Mapping | None = None, seed: int = 0) -> dict[str, PipelineModel]:
    """One model per target, each on its own labelled rows, predicting
    ``<target>_pred``."""
    return {t: fit_boosted(df, features, t, params, f"{t}_pred", seed) for t in targets}


def predict_many(models: Mapping[str, PipelineModel], df: DataFrame,
                 keep: Sequence[str] = ("id", "era")) -> DataFrame:
    """Apply several models to the same rows, one prediction column each."""
    out = df
    for _, m in models.items():
        out = m.transform(out).drop(FEATURES_VEC)
    pred_cols = [c for c in out.columns if c not in df.columns]
    return out.select(*keep, *pred_cols)
