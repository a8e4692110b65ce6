"""Choices are judged on what was known, and equal independent computations."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import promotion, strategy_jobs
from panelcast.sources import run_store


def score(pred, target):
    """The main score of one era in NumPy; None where it is undefined."""
    both = pred.notna() & target.notna()
    pred, target = pred[both], target[both]
    if len(pred) < 2 or pred.nunique() < 2 or target.nunique() < 2:
        return None
    normal = np.array([NormalDist().inv_cdf(p) for p in (pred.rank() - 0.5) / len(pred)])
    tails = [np.sign(v) * np.abs(v) ** 1.5 for v in (normal, target.to_numpy() - 0.5)]
    return float(np.corrcoef(*tails)[0, 1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_neutralization_scores_match_least_squares(spark, root_small, root_odd, folder):
    root = root_small if folder == "sf0.001" else root_odd
    name, target = "v42_lgbm_alpha20", "target_main_20"
    got = strategy_jobs.tune_neutralization(spark, root, [name], k=2, proportions=[0.5, 1.0]).toPandas()
    got = got.set_index(["strategy", "proportion"])
    assert got.index.is_unique and got.loc[("none", 0.0), "features"] == 0
    panel = pd.read_parquet(f"{root}/panel_rows.parquet").drop_duplicates("id")
    features = [c for c in panel.columns if c.startswith("feature_")]
    known = panel[panel["data_type"].isin(["train", "validation"])]
    panel[features] = panel[features].fillna(np.trunc(known[features].astype(float).median()))
    rows = panel[panel["data_type"] == "validation"].merge(pd.read_parquet(f"{root}/model_preds.parquet")[["id", name]], on="id")
    rows = rows[rows[name].notna()]
    for share in (0.5, 1.0):
        scores = []
        for _, era in rows.groupby("era"):
            z = np.column_stack([np.ones(len(era)), era[features].astype(float)])
            fit = z @ np.linalg.lstsq(z, era[name], rcond=1e-6)[0]
            scores.append(score((era[name] - share * fit).round(10), era[target]))
        found = [s for s in scores if s is not None]
        line = got.loc[("all_features", share)]
        assert line["eras"] == len(found) and line["features"] == len(features)
        if found:
            assert line["mean"] == pytest.approx(np.mean(found), abs=2e-3)


def test_weights_depend_on_known_eras_only(spark):
    rng = np.random.default_rng(3)
    eras = pd.DataFrame({"era": [f"{i:04d}" for i in range(1, 41)], "era_no": range(1, 41),
                         "a": rng.normal(0.03, 0.02, 40), "b": rng.normal(0.03, 0.04, 40)})

    def weights(frame):
        found = strategy_jobs.weights_by_era(spark.createDataFrame(frame), ["a", "b"], target_return=0.0).toPandas()
        return found.set_index("era").sort_index()

    first = weights(eras)
    assert list(first.index) == [f"{i:04d}" for i in range(25, 41)]
    assert list(first["history"]) == list(range(12, 28))
    for era, row in first.iterrows():
        past = eras[eras["era_no"] < int(era) - 12]
        tried = np.linspace(0, 1, 2001)
        spread = [np.var(w * past["a"] + (1 - w) * past["b"]) for w in tried]
        assert row["weights"][0] == pytest.approx(tried[int(np.argmin(spread))], abs=1e-2)
    later = eras.assign(a=eras["a"].where(eras["era_no"] < 23, 9.0))  # era 35 is the first that may know era 22
    assert [list(w) for w in weights(later).loc[:"0035", "weights"]] == [list(w) for w in first.loc[:"0035", "weights"]]
    unreachable = strategy_jobs.weights_by_era(spark.createDataFrame(eras), ["a", "b"], target_return=1.0)
    assert unreachable.where(F.col("weights").isNull()).count() == 16


def test_backtest_writes_weights_and_summary(spark, root_mid, tmp_path):
    found = strategy_jobs.backtest_portfolio(spark, root_mid, out_dir=str(tmp_path)).toPandas()
    assert found["era"].is_unique and found["history"].min() == 12
    totals = spark.read.parquet(str(tmp_path / "weights")).groupBy("era").agg(F.sum("weight").alias("w")).toPandas()
    assert np.allclose(totals["w"], 1) and len(totals) == found["portfolio"].notna().sum()
    summary = spark.read.parquet(str(tmp_path / "summary")).toPandas().set_index("model")
    assert summary.loc["equal_weight", "mean"] == pytest.approx(found["equal_weight"].mean())


def test_best_run_is_promoted_and_others_are_kept(spark, root_small, tmp_path):
    settings = {"n_estimators": 2, "max_depth": 2}
    got = promotion.promote_best_run(spark, root_small, out_dir=str(tmp_path), model_params=settings).toPandas()
    comparison = spark.read.parquet(str(tmp_path / "comparison")).toPandas().sort_values("place")
    assert set(got["run"]) == {comparison["run"].iloc[0]} and "test" not in set(comparison["run"])
    assert (comparison["sharpe"].dropna().diff().dropna() <= 0).all()
    for _, ranks in got.groupby("round_no")["prediction"]:
        assert ranks.sum() == pytest.approx((len(ranks) + 1) / 2)
    for run in comparison["run"]:
        assert run_store.exists(f"{tmp_path}/runs/{run}/metrics") and run_store.exists(f"{tmp_path}/runs/{run}/config")
