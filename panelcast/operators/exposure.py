"""Feature exposure: per-era correlations of features with a column, and the
statistics built from them.

Each task reduces its rows to moments of every column with every feature, by
matrix products over the rows of an era.  Rows are neither multiplied by the number of
columns nor shuffled: one short row per task, era and column is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.scoring import MODEL
from panelcast.session import ensure_checkpoint_dir


def _era_keys(df: DataFrame) -> list[str]:
    return ["era", "era_no"] if "era_no" in df.columns else ["era"]


def pair_moments(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Count, means and centred second moments (yy, xx, yx) of every column of ``y`` with every
    one of ``x``, each pair over the rows that have both."""
    def shifted(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        there = ~np.isnan(v)
        # Measured from a value of its own, a constant column has moments of exactly zero.
        start = np.where(there.any(0), v[there.argmax(0), np.arange(v.shape[1])], 0.0)
        return there.astype(float), np.where(there, v - start, 0.0), start

    (in_y, y, y0), (in_x, x, x0) = shifted(y), shifted(x)
    n = in_y.T @ in_x
    rows = np.maximum(n, 1)
    sum_y, sum_x = y.T @ in_x, in_y.T @ x
    return np.stack([n, y0[:, None] + sum_y / rows, x0 + sum_x / rows, (y * y).T @ in_x - sum_y**2 / rows,
                     in_y.T @ (x * x) - sum_x**2 / rows, y.T @ x - sum_y * sum_x / rows])


def joined_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1)
    dy, dx, both = b[1] - a[1], b[2] - a[2], a[0] * share
    mean_y, mean_x = np.where(a[0] > 0, a[1] + dy * share, b[1]), np.where(a[0] > 0, a[2] + dx * share, b[2])
    return np.stack([n, mean_y, mean_x, a[3] + b[3] + dy * dy * both, a[4] + b[4] + dx * dx * both, a[5] + b[5] + dy * dx * both])


def model_feature_correlations(df: DataFrame, preds: Sequence[str], features: Sequence[str]) -> DataFrame:
    """One row per (model, era) with the Pearson correlation of every feature with the prediction, over
    the rows that have both; null where either is constant."""
    keys, preds, features = _era_keys(df), list(preds), list(features)
    ys, xs = [f"_y{i}" for i in range(len(preds))], [f"_x{i}" for i in range(len(features))]
    rows = df.select(*keys, *[F.col(c).cast("double").alias(n) for c, n in zip([*preds, *features], [*ys, *xs])])
    kinds = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict = {}
        for batch in batches:
            y, x = batch[ys].to_numpy(dtype=float), batch[xs].to_numpy(dtype=float)
            for era, own in batch.groupby("era", sort=False, dropna=False).indices.items():
                key = tuple(batch[k].iat[own[0]] for k in keys)
                more = pair_moments(y[own], x[own])
                found[era] = (key, joined_moments(found[era][1], more) if era in found else more)
        for key, moments in found.values():
            out = pd.DataFrame([key] * len(preds), columns=keys)
            yield out.assign(**{MODEL: preds, "moments": [moments[:, i].ravel() for i in range(len(preds))]})

    def correlate(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((6, len(features)))
        for part in group["moments"]:  # one for each task
            total = joined_moments(total, part.reshape(6, -1))
        spread = np.sqrt(np.maximum(total[3], 0) * np.maximum(total[4], 0))
        corr = np.divide(total[5], spread, out=np.full(len(features), np.nan), where=spread > 0)
        return pd.concat([group[[MODEL, *keys]].iloc[:1].reset_index(drop=True), pd.DataFrame([corr], columns=features)], axis=1)

    parts = rows.mapInPandas(fold, f"{kinds}, {MODEL} string, moments array<double>")
    columns = ", ".join(f"`{f}` double" for f in features)
    return parts.groupBy(MODEL, "era").applyInPandas(correlate, f"{MODEL} string, {kinds}, {columns}")


def feature_correlations(df: DataFrame, features: Sequence[str], col: str) -> DataFrame:
    """``(era, feature, corr)`` on pairwise complete rows."""
    wide = model_feature_correlations(df, [col], features).drop(MODEL)
    return wide.unpivot(_era_keys(df), list(features), "feature", "corr")


def max_feature_exposure(df: DataFrame, preds: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Mean over eras of the largest absolute feature correlation per model."""
    wide = model_feature_correlations(df, preds, features)
    top = F.greatest(*[F.abs(F.col(f)) for f in features]) if len(features) > 1 \
        else F.abs(F.col(features[0]))
    return (wide.withColumn("_max", top).groupBy(MODEL)
            .agg(F.avg("_max").alias("max_feature_exposure")))


def exposure_dissimilarity(df: DataFrame, preds: Sequence[str], baseline: str,
                           features: Sequence[str]) -> DataFrame:
    """Mean over eras of ``1 - (u.e)/(e.e)``, with u and e the feature
    correlation vectors of the prediction and of the baseline.  An era with
    any null correlation is skipped."""
    ensure_checkpoint_dir(df.sparkSession)
    both = model_feature_correlations(df.withColumn("_baseline", F.col(baseline)), [*preds, "_baseline"], features).checkpoint()
    u, e = both.where(F.col(MODEL) != "_baseline"), both.where(F.col(MODEL) == "_baseline")
    e = e.select(*_era_keys(df), *[F.col(f).alias(f"_e_{f}") for f in features])
    # e has one row per era.
    j = u.join(F.broadcast(e), _era_keys(df))
    dot = sum((F.col(f) * F.col(f"_e_{f}") for f in features), F.lit(0.0))
    ee = sum((F.col(f"_e_{f}") * F.col(f"_e_{f}") for f in features), F.lit(0.0))
    val = F.lit(1.0) - F.try_divide(dot, ee)
    return j.withColumn("_v", val).groupBy(MODEL).agg(
        F.avg("_v").alias("exposure_dissimilarity_mean"))


def _top_changes(changes: DataFrame, k: int) -> DataFrame:
    # Feature-level table: one row per feature.
    w = Window.orderBy(F.abs(F.col("change")).desc_nulls_last(), F.col("feature"))
    return (changes.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("rank", "feature", "change"))


def riskiest_features(df: DataFrame, features: Sequence[str], target: str, k: int = 50) -> DataFrame:
    """The ``k`` features whose mean per-era target correlation changes most
    between the first ``E div 2`` eras of ``df`` and the rest."""
    corr = feature_correlations(df, features, target)
    eras = df.select("era", "era_no").distinct()
    # Era-level table: one row per era.
    w = Window.orderBy("era_no", "era")
    half = (eras.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_e", F.count(F.lit(1)).over(Window.partitionBy()))
            .withColumn("_late", F.col("_i") >= F.floor(F.col("_e") / 2))
            .select("era", "_late"))
    j = corr.join(F.broadcast(half), "era")
    changes = j.groupBy("feature").agg(
        (F.avg(F.when(F.col("_late"), F.col("corr")))
         - F.avg(F.when(~F.col("_late"), F.col("corr")))).alias("change"))
    return _top_changes(changes, k)


def losing_era_features(df: DataFrame, features: Sequence[str], era_scores: DataFrame,
                        target: str, k: int = 50) -> DataFrame:
    """The ``k`` features whose mean target correlation differs most between
    eras where ``era_scores.score < 0`` and eras where it is ``>= 0``."""
    corr = feature_correlations(df, features, target)
    side = era_scores.where(F.col("score").isNotNull()).select(
        "era", (F.col("score") < 0).alias("_losing"))
    # side has one row per era.
    j = corr.join(F.broadcast(side), "era")
    changes = j.groupBy("feature").agg(
        (F.avg(F.when(F.col("_losing"), F.col("corr")))
         - F.avg(F.when(~F.col("_losing"), F.col("corr")))).alias("change"))
    return _top_changes(changes, k)
