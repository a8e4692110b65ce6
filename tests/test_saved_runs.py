"""Runs of every recipe: live scores, refreshed metrics and borrowed members."""

import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from panelcast.plans import live_jobs, saved_runs, training
from panelcast.session import new_work_dir
from panelcast.sources import run_store
from panelcast.sources import tables as T

SETTINGS = {"model_params": {"n_estimators": 2, "max_depth": 2}, "neutralize_params": {"proportion": 0.5}}


@pytest.fixture(scope="module")
def runs(spark, root_small):
    """One run of each recipe, two of them with metrics."""
    out = new_work_dir(spark, "recipes")
    scored = ["target_ensemble", "walk_forward_stack"]
    made = live_jobs.train_recipes(spark, root_small, scored, out, SETTINGS)
    return made | live_jobs.train_recipes(spark, root_small, [r for r in live_jobs.RECIPES if r not in scored], out, SETTINGS,
                                          evaluate=False)


def same_rows(got, want, keys):
    got, want = ({tuple(r[k] for k in keys): r for r in rows} for rows in (got, want))
    assert got.keys() == want.keys()
    for key, row in want.items():
        for name, value in row.asDict().items():
            assert got[key][name] == (value if value is None or isinstance(value, str) else pytest.approx(value, rel=1e-9, abs=1e-12))


def test_every_recipe_scores_every_live_row(spark, root_small, runs, tmp_path):
    rows = live_jobs.submit_live_rounds(spark, root_small, runs, str(tmp_path)).toPandas()
    live = T.live_rows(spark, root_small).select("round_no", "id").distinct().toPandas()
    assert set(rows["recipe"]) == set(live_jobs.RECIPES) and rows["prediction"].notna().all()
    for _, own in rows.groupby("recipe"):
        assert set(zip(own["round_no"], own["id"])) == set(zip(live["round_no"], live["id"])) and len(own) == len(live)
    for _, one in rows.groupby(["recipe", "round_no"]):
        assert one["prediction"].sum() == pytest.approx((len(one) + 1) / 2)
    # A round scored alone gives the same ranks, and its submission is replaced alone.
    number = int(live["round_no"].value_counts().index[0])
    for recipe in ("target_ensemble", "smoothed_target"):
        run = runs[recipe]
        alone = live_jobs.score_live_round(spark, root_small, number, run, str(tmp_path / recipe)).toPandas()
        own = rows[(rows["recipe"] == recipe) & (rows["round_no"] == number)]
        assert dict(zip(alone["id"], alone["prediction"])) == pytest.approx(dict(zip(own["id"], own["prediction"])))
        assert len([d for d in os.listdir(tmp_path / recipe) if d.startswith("round=")]) == live["round_no"].nunique()


def test_the_latest_copy_of_a_live_row_counts(spark):
    rows = spark.sql("""select * from values (1, 'a', timestamp'2024-01-02', 5), (1, 'a', timestamp'2024-01-01', 7),
                        (2, 'a', timestamp'2024-01-01', 9) as t(round_no, id, arrived_at, feature_x)""")
    got = live_jobs.latest_rows(rows).select("round_no", "feature_x").collect()
    assert sorted(map(tuple, got)) == [(1, 5), (2, 9)]


def test_refresh_on_the_same_panel_gives_the_saved_metrics(spark, root_small, runs):
    for recipe in ("target_ensemble", "walk_forward_stack"):
        before = run_store.read_metrics(spark, runs[recipe]).collect()
        assert len(before) >= 3
        same_rows(training.refresh_run_metrics(spark, root_small, runs[recipe]).collect(), before, ["model"])


def test_a_missing_model_leaves_the_old_metrics(spark, root_small, runs, tmp_path):
    run = str(tmp_path / "run")
    shutil.copytree(runs["target_ensemble"].removeprefix("file:"), run)
    before = run_store.read_metrics(spark, run).collect()
    (tmp_path / "run" / "model_target_alpha_20_train").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="no saved model"):
        training.refresh_run_metrics(spark, root_small, run)
    same_rows(run_store.read_metrics(spark, run).collect(), before, ["model"])


def test_borrowed_runs_predict_as_they_do_alone(spark, root_small, runs):
    members = [runs["single_target"], runs["walk_forward_stack"]]
    got = live_jobs.predict_from_runs(spark, root_small, members).toPandas().set_index("id")
    assert list(got.columns) == [saved_runs.member_name(m) for m in members]
    for run in members:
        cfg = saved_runs.run_config(spark, run)
        rows = T.panel(spark, root_small, None, splits=("validation",))
        alone = saved_runs.with_blend(saved_runs.with_members(spark, run, cfg, rows, "train", root_small), cfg)
        alone = alone.select("id", F.col(cfg["final"]).alias("own")).toPandas().set_index("id")
        assert (got[saved_runs.member_name(run)] - alone["own"]).abs().max() < 1e-12
    for other in ({"version": "v4.3"}, {"feature_set": "medium"}):
        with pytest.raises(ValueError, match="not"):
            live_jobs.predict_from_runs(spark, root_small, members, other)


def test_live_rows_must_have_the_trained_features(spark, root_small, runs):
    rows = T.live_rows(spark, root_small)
    gone = saved_runs.run_config(spark, runs["single_target"])["features"][0]
    with pytest.raises(ValueError, match="differ"):
        live_jobs.score_rows(spark, root_small, runs["single_target"], rows.drop(gone))


def test_walk_forward_checkpoints_judge_the_next_block(spark, root_small, runs):
    cfg, run = saved_runs.run_config(spark, runs["walk_forward"]), runs["walk_forward"]
    from panelcast.operators.trees import TreeModel

    model = TreeModel.load(f"{run}/model", spark)
    trees = {r["era"]: r["trees"] for r in saved_runs.era_trees(spark, root_small, cfg["block_size"], model).collect()}
    sizes = model.sizes()
    assert "0001" not in trees and len(trees) > 100
    for era, count in trees.items():
        assert count == max(n for end, n in sizes.items() if int(end) < int(era))


def test_only_features_in_the_trees_matter(spark, root_small, runs):
    run = runs["single_target"]
    model = saved_runs.load_pipeline(run, "model_train")
    used = {f for f, weight in zip(saved_runs.run_config(spark, run)["features"], model.stages[-1].featureImportances) if weight}
    got = {r["feature"]: r for r in live_jobs.missing_feature_impact(spark, root_small, run).collect()}
    assert set(got) == set(saved_runs.run_config(spark, run)["features"]) and 0 < len(used) < len(got)
    for feature, row in got.items():
        assert row["drop"] == row["base_mean"] - row["mean"] and (feature in used or row["drop"] == 0)
    assert any(row["drop"] != 0 for row in got.values())


def test_members_that_share_a_model_share_its_evaluation(spark, root_small, runs):
    run = runs["multi_target_stack"]
    cfg = saved_runs.run_config(spark, run)
    rows = saved_runs.with_members(spark, run, cfg, T.panel(spark, root_small, cfg["features"]), saved_runs.TRAIN, root_small)
    assert len(cfg["members"]) > 1 and not [c for c in rows.columns if c.startswith("_")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(set(re.findall(r"pythonUDF\d+", plan))) == 1
