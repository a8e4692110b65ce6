"""Ranking of saved runs, and panel scans that filter before copies are removed."""

import datetime as dt

import pytest

from panelcast.plans import panel_jobs
from panelcast.plans.run_jobs import run_leaderboard


def test_leaderboard_of_odd_files(spark, tmp_path):
    # Made-up run files: trials, broken bodies, a rewritten file and missing statistics.
    files = [
        ("a/0/metrics", '{"pred": {"sharpe": 1, "feature_neutral_mean": 0.1, "last_era": "0100"}}', 1),
        ("a/0/config", "{}", 1),
        ("a/1/metrics", '{"pred": {"sharpe": 9}, "pred_neutral": {"sharpe": null, "feature_neutral_mean": 0.3}}', 1),
        ("a/1/config", '{\n "neutralizers": ["feature_x"]}', 1),
        ("a/2/metrics", '{"pred": {"sharpe": 5}}', 1),
        ("a/2/metrics", '{"pred": {"sharpe": 5}, "ensemble": {"sharpe": 0.5}}', 2),
        ("a/2/config", '{"neutralizers": []}', 1),
        ("a/3/metrics", "[1]", 1), ("a/3/config", "{}", 1),
        ("a/4/metrics", '{"pred": {"sharpe": 7}}', 1), ("a/4/config", "{broken", 1),
        ("a/5/metrics", '{"pred": {"sharpe": 7}}', 1),
        ("a/test/metrics", '{"pred": {"sharpe": 7}}', 1), ("a/test/config", "{}", 1),
    ]
    rows = [(f"artifacts/{path}.json", body, dt.datetime(2024, 1, day)) for path, body, day in files]
    spark.createDataFrame(rows, "path string, body string, written_at timestamp").write.parquet(
        str(tmp_path / "run_files.parquet"))
    found = {r.run: tuple(r)[2:] for r in run_leaderboard(spark, str(tmp_path)).collect()}
    assert found == {"0": ("pred", 1.0, 0.1, "0100", 1, 2), "1": ("pred_neutral", None, 0.3, None, 3, 1),
                     "2": ("ensemble", 0.5, None, None, 2, 3)}


@pytest.mark.parametrize("job, pushed", [
    (panel_jobs.filter_eras, "In(era"), (panel_jobs.labelled_rows, "IsNotNull(target_main_20)")])
def test_filters_reach_the_scan(spark, root_small, job, pushed):
    plan = job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan.split("PushedFilters:")[1]


@pytest.mark.parametrize("job", [panel_jobs.walk_forward_blocks, panel_jobs.embargoed_folds])
def test_era_lists_do_not_shuffle_ids(spark, root_small, job):
    plan = job(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id#" not in plan
