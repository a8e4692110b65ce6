"""Learned blends: non-negative ridge stacking, the ridge target smoother and
minimum-variance portfolios.

The rows are reduced on Spark to moment matrices (one aggregate with a
partial phase, members x members in size); only those small matrices reach
the driver for the solve, and the result is applied back as a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import solvers
from panelcast.operators.blend import weighted_sum


def _complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(how="any", subset=list(cols))


def cross_moments(df: DataFrame, xs: Sequence[str], y: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, float, float, int]:
    """Σxxᵀ, Σxy, Σx, Σy, Σy² and n over the rows, from one aggregate."""
    xs = list(xs)
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(y)).alias("sy"),
            F.sum(F.col(y) * F.col(y)).alias("syy")]
    aggs += [F.sum(F.col(a)).alias(f"sx{i}") for i, a in enumerate(xs)]
    aggs += [F.sum(F.col(a) * F.col(y)).alias(f"sxy{i}") for i, a in enumerate(xs)]
    aggs += [F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"sxx{i}_{j}")
             for i in range(k) for j in range(i, k)]
    r = df.agg(*aggs).collect()[0]
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = r[f"sxx{i}_{j}"] or 0.0
    xy = np.array([r[f"sxy{i}"] or 0.0 for i in range(k)])
    sx = np.array([r[f"sx{i}"] or 0.0 for i in range(k)])
    return xx, xy, sx, r["sy"] or 0.0, r["syy"] or 0.0, int(r["n"])


def ridge_stack_weights(df: DataFrame, members: Sequence[str], target: str,
                        alpha: float = 0.05, positive: bool = True,
                        fit_intercept: bool = False) -> dict[str, float]:
    """Weights minimising Σ(target - Σ w_j x_j)² + alpha Σ w_j² over rows
    where the target and every member are present; non-negative when
    ``positive``.  Without an intercept the problem is strictly convex for
    alpha > 0, so the weights are unique."""
    if fit_intercept:
        raise ValueError("stacking weights are fitted without an intercept")
    rows = _complete(df, [*members, target])
    xx, xy, _, _, _, n = cross_moments(rows, members, target)
    if n == 0:
        raise ValueError("no complete rows to fit the stack on")
    if positive:
        w = solvers.nonnegative_ridge(xx, xy, alpha)
    else:
        w = np.linalg.solve(xx + alpha * np.eye(len(members)), xy)
    return {m: float(v) for m, v in zip(members, w)}


@dataclass
class RidgeFit:
    """A ridge fit with an unpenalised intercept."""

    intercept: float
    coefficients: dict[str, float]
    r_squared: float | None
    rows: int


def ridge_with_intercept(df: DataFrame, target: str, others: Sequence[str],
                         alpha: float = 0.05) -> RidgeFit:
    """Fit ``target = a + Σ b_j x_j`` minimising SSE + alpha Σ b_j² over rows
    where the target and all others are present.  The intercept is not
    penalised, so the slopes solve the centred normal equations."""
    others = list(others)
    rows = _complete(df, [target, *others])
    xx, xy, sx, sy, syy, n = cross_moments(rows, others, target)
    if n == 0:
        raise ValueError("no complete rows to fit the smoother on")
    mx, my = sx / n, sy / n
    cxx = xx - n * np.outer(mx, mx)
    cxy = xy - n * mx * my
    b = np.linalg.solve(cxx + alpha * np.eye(len(others)), cxy)
    a = float(my - mx @ b)
    fit = F.lit(a) + sum((F.col(o) * F.lit(float(bj)) for o, bj in zip(others, b)), F.lit(0.0))
    sse = rows.agg(F.sum(F.pow(F.col(target) - fit, 2)).alias("sse")).collect()[0]["sse"]
    sst = syy - n * my * my
    r2 = None if sst <= 0 else float(1.0 - sse / sst)
    return RidgeFit(a, {o: float(v) for o, v in zip(others, b)}, r2, n)


def smooth(df: DataFrame, target: str, fit: RidgeFit, out: str = "smoothed") -> DataFrame:
    """(fitted + target) / 2 on rows where the target and all regressors are
    present, null elsewhere."""
    cols = [target, *fit.coefficients]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    fitted = F.lit(fit.intercept) + sum(
        (F.col(o) * F.lit(b) for o, b in fit.coefficients.items()), F.lit(0.0))
    return df.withColumn(out, F.when(ok, (fitted + F.col(target)) / F.lit(2.0)))


def apply_weights(df: DataFrame, weights: dict[str, float], out: str = "blend") -> DataFrame:
    return df.withColumn(out, weighted_sum(weights))


def min_variance_weights(moments: DataFrame, target_return: float = 0.02,
                         max_weight: float = 1.0) -> tuple[dict[str, float], float]:
    """Weights from a score-moments table (model_a, model_b, mean_a,
    covariance): minimum wᵀCw with Σw = 1, 0 <= w <= max_weight and
    meanᵀw >= target_return.  Returns the weights and wᵀCw."""
    rows = moments.collect()
    names = sorted({r["model_a"] for r in rows})
    idx = {m: i for i, m in enumerate(names)}
    cov = np.zeros((len(names), len(names)))
    mean = np.zeros(len(names))
    for r in rows:
        cov[idx[r["model_a"]], idx[r["model_b"]]] = r["covariance"] if r["covariance"] is not None else np.nan
        mean[idx[r["model_a"]]] = r["mean_a"] if r["mean_a"] is not None else np.nan
    if np.isnan(cov).any() or np.isnan(mean).any():
        raise ValueError("score moments need at least two eras where every member scored")
    w = solvers.min_variance_weights(cov, mean, target_return, max_weight)
    return {m: float(w[i]) for m, i in idx.items()}, float(w @ cov @ w)
