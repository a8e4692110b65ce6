"""A stopped run goes on with what it saved."""

import pytest

from panelcast.plans.training import prepare_panel, run_panel
from panelcast.session import new_work_dir
from panelcast.sources import run_store

DATASET = {"version": "v5.0", "feature_set": "small"}


def test_resumed_run_keeps_its_panel_and_medians(spark, root_small, tmp_path):
    run = new_work_dir(spark, "resume-test")
    before = prepare_panel(spark, root_small, **DATASET, out_dir=run)
    # Tables that changed since the run stopped: every feature value is 4.
    rows = spark.read.parquet(f"{root_small}/panel_rows.parquet")
    rows.withColumns({f: (rows[f] * 0 + 4).cast("tinyint") for f in before.features}).write.parquet(
        str(tmp_path / "panel_rows.parquet"))
    spark.read.parquet(f"{root_small}/dataset_catalogs.parquet").write.parquet(
        str(tmp_path / "dataset_catalogs.parquet"))

    after = run_panel(spark, str(tmp_path), DATASET, run)
    assert (after.medians, after.features, after.targets) == (before.medians, before.features, before.targets)
    assert after.panel.columns == before.panel.columns
    assert after.panel.exceptAll(before.panel).count() == 0
    again = run_panel(spark, str(tmp_path), DATASET, run, overwrite=True)
    assert set(again.medians.values()) == {4.0}


def test_unreadable_json_is_an_error(spark):
    run = new_work_dir(spark, "json-test")
    assert run_store.read_json(spark, f"{run}/config") is None
    spark.createDataFrame([("{broken",)], "value string").write.text(f"{run}/config")
    with pytest.raises(ValueError):
        run_store.read_json(spark, f"{run}/config")
