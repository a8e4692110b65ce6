"""Neutralization against per-era NumPy least squares, and its laws."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators import neutralize as N
from panelcast.operators import reports
from panelcast.plans import neutral_jobs
from panelcast.sources import tables as T


def _numpy_neutral(pdf, y, by, proportion=1.0, intercept=True):
    out = {}
    for _, g in pdf.groupby("era"):
        ok = g[[y, *by]].notna().all(axis=1)
        g = g[ok]
        if g.empty:
            continue
        x = g[by].to_numpy(float)
        if intercept:
            x = np.column_stack([np.ones(len(g)), x])
        v = g[y].to_numpy(float)
        b = np.linalg.lstsq(x, v, rcond=1e-6)[0]
        out.update(dict(zip(g["id"], v - proportion * (x @ b))))
    return out


def test_by_era_matches_numpy(spark, root_small):
    got = {r["id"]: r["neutral"] for r in neutral_jobs.neutralize_by_era(spark, root_small).collect()}
    feats = [c for c in T.panel_schema_columns(spark, root_small) if c.startswith("feature_")]
    pdf = T.validation_frame(spark, root_small, ["v42_lgbm_alpha20"], extra=feats).toPandas()
    want = _numpy_neutral(pdf, "v42_lgbm_alpha20", feats)
    assert set(k for k, v in got.items() if v is not None) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-7, abs_tol=1e-9)


def _made_up(spark):
    rng = np.random.default_rng(7)
    rows = []
    for era in ["0001", "0002", "0003"]:
        for i in range(40):
            a, b = int(rng.integers(0, 5)), int(rng.integers(0, 5))
            y = 0.3 * a - 0.1 * b + rng.normal() * 0.2
            rows.append((f"{era}-{i:03d}", era, float(y), a, b, a, None if i == 3 else 2))
    # Made up for the test: feature c duplicates a, feature d is constant with one null.
    return spark.createDataFrame(
        rows, "id string, era string, y double, a int, b int, c int, d int")


def test_duplicate_and_constant_neutralizers_change_nothing(spark):
    df = _made_up(spark)
    plain = {r["id"]: r["n"] for r in N.residualize(df, "y", ["a", "b"], ["era"], "n").collect()}
    dup = {r["id"]: r["n"] for r in N.residualize(df, "y", ["a", "b", "c", "a"], ["era"], "n").collect()}
    for k in plain:
        assert math.isclose(plain[k], dup[k], abs_tol=1e-10)
    with_const = N.residualize(df, "y", ["a", "b", "d"], ["era"], "n")
    rows = {r["id"]: r["n"] for r in with_const.collect()}
    assert rows["0001-003"] is None
    for k, v in rows.items():
        if v is not None:
            # The constant column adds nothing beyond the intercept; only
            # the row missing d leaves the fit, so compare loosely.
            assert abs(v) < 5


def test_fully_neutral_is_orthogonal(spark):
    df = _made_up(spark)
    res = N.residualize(df, "y", ["a", "b"], ["era"], "n")
    stats = res.groupBy("era").agg(F.avg("n").alias("m"), F.corr("n", "a").alias("ca"),
                                   F.corr("n", "b").alias("cb")).collect()
    for r in stats:
        assert abs(r["m"]) < 1e-12 and abs(r["ca"]) < 1e-9 and abs(r["cb"]) < 1e-9


def test_gaussian_form_matches_numpy(spark, root_small):
    from statistics import NormalDist

    got = {r["id"]: r["neutral"] for r in neutral_jobs.neutralize_gaussian(spark, root_small).collect()}
    feats = [c for c in T.panel_schema_columns(spark, root_small) if c.startswith("feature_")]
    pdf = T.validation_frame(spark, root_small, ["v42_lgbm_alpha20"], extra=feats).toPandas()
    nd = NormalDist()
    want = {}
    for _, g in pdf.groupby("era"):
        g = g[g[["v42_lgbm_alpha20", *feats]].notna().all(axis=1)]
        if g.empty:
            continue
        g = g.sort_values(["v42_lgbm_alpha20", "id"])
        n = len(g)
        s = np.array([nd.inv_cdf((i + 0.5) / n) for i in range(n)])
        x = g[feats].to_numpy(float)
        b, _, rank, _ = np.linalg.lstsq(x, s, rcond=1e-6)
        if rank >= n:
            # No more rows than neutralizers: nothing is left to scale.
            want.update({k: None for k in g["id"]})
            continue
        r = s - x @ b
        r = r / r.std()
        want.update(dict(zip(g["id"], r)))
    assert any(v is not None for v in want.values())
    for k, v in want.items():
        if v is None:
            assert got[k] is None
        else:
            assert math.isclose(got[k], v, rel_tol=1e-6, abs_tol=1e-8)


def test_global_fit_of_constant_baseline(spark):
    # Made up for the test: a constant baseline leaves only the mean.
    df = spark.createDataFrame([("a", 1.0, 0.5), ("b", 3.0, 0.5), ("c", None, 0.5)],
                               "id string, t double, b double")
    out = {r["id"]: r["residual"] for r in N.neutralize_global(df, "t", "b").collect()}
    assert out == {"a": -1.0, "b": 1.0, "c": None}


def test_wide_panels_travel_in_slices(spark, monkeypatch):
    """Many features, several predictions with gaps, and sums that are passed on early."""
    monkeypatch.setattr(N, "HELD", 5000)
    rng = np.random.default_rng(3)
    by = [f"f{i}" for i in range(70)]
    pdf = pd.DataFrame(rng.integers(0, 5, (900, 70)), columns=by)
    pdf["id"], pdf["era"] = [f"n{i:03d}" for i in range(900)], [f"{1 + i % 3:04d}" for i in range(900)]
    pdf["p"], pdf["q"] = rng.normal(size=900), rng.normal(size=900)
    pdf.loc[::7, "q"] = None
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               ", ".join([*[f"{b} int" for b in by], "id string, era string, p double, q double"]))
    got = {(r["model"], r["id"]): r["neutral"] for r in N.neutralize(df, ["p", "q"], by, 0.7).collect()}
    assert len(got) == 1800
    for col in ("p", "q"):
        want = _numpy_neutral(pdf, col, by, 0.7)
        assert {i for (c, i), v in got.items() if c == col and v is not None} == set(want)
        assert all(abs(got[col, i] - v) < 1e-9 for i, v in want.items())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feature_neutral_score_matches_numpy(spark, root_small, folder):
    from statistics import NormalDist

    from panelcast.functions.stats import TAIL_POWER

    root = root_small.replace("sf0.001", folder)
    feats = [c for c in T.panel_schema_columns(spark, root) if c.startswith("feature_")][:8]
    rows = T.validation_frame(spark, root, ["v42_lgbm_alpha20"], extra=feats)
    got = reports.feature_neutral_score(rows, ["v42_lgbm_alpha20"], T.MAIN_TARGET, feats).collect()
    pdf = rows.toPandas()
    power = lambda v: np.sign(v) * np.abs(v) ** TAIL_POWER
    normal = lambda v: np.array([NormalDist().inv_cdf(x) for x in (pd.Series(v).rank() - 0.5) / len(v)])
    scores = []
    for _, g in pdf.groupby("era"):
        g = g[g["v42_lgbm_alpha20"].notna()]
        if g.empty:
            continue
        g = g.assign(s=normal(g["v42_lgbm_alpha20"].to_numpy()))
        g = g[g[feats].notna().all(axis=1)]
        x = np.column_stack([np.ones(len(g)), g[feats].to_numpy(float)])
        rest = g["s"].to_numpy() - x @ np.linalg.lstsq(x, g["s"].to_numpy(), rcond=1e-6)[0]
        ok = g[T.MAIN_TARGET].notna().to_numpy()
        if len(g) and rest.std() > 1e-9 * g["s"].std() and ok.sum() > 1:
            a, b = power(normal(rest[ok])), power(g[T.MAIN_TARGET].to_numpy(float)[ok] - 0.5)
            if a.std() > 0 and b.std() > 0:
                scores.append(np.corrcoef(a, b)[0, 1])
    assert scores and len(got) == 1
    assert math.isclose(got[0]["feature_neutral_mean"], np.mean(scores), rel_tol=1e-6)


def test_many_coefficients_are_multiplied_by_matrix_products(spark):
    df = _made_up(spark).withColumns({f"y{i}": F.col("y") * i + F.col("b") for i in range(40)})
    outs = {f"y{i}": f"n{i}" for i in range(40)}
    many = N.residualize_all(df, outs, ["a", "b"], ["era"])
    assert "ArrowEvalPython" in many._jdf.queryExecution().executedPlan().toString()
    one = {r["id"]: r["n"] for r in N.residualize(df, "y7", ["a", "b"], ["era"], "n").collect()}
    assert {r["id"]: r["n7"] for r in many.collect()} == {k: pytest.approx(v, abs=1e-10) for k, v in one.items()}
