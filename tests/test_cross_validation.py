"""Held-out predictions do not depend on labels of tested or embargoed eras."""

from pyspark.sql import functions as F

from panelcast.plans.cross_validation import cross_validate_target
from panelcast.sources import tables as T

SETTINGS = {"n_estimators": 2, "max_depth": 2}


def test_labels_near_a_fold_leave_its_predictions(spark, root_small, tmp_path):
    first = cross_validate_target(spark, root_small, params=SETTINGS, out_dir=str(tmp_path / "first")).toPandas()
    assert first["era"].is_unique and set(first["fold"]) == {0, 1, 2}
    folds = first.groupby("fold")["era"].agg(["min", "max"]).astype(int)
    number = first["era"].astype(int)
    for fold, (low, high) in folds.iterrows():
        assert (first[first["fold"] == fold]["train_eras"] == ((number < low - 12) | (number > high + 12)).sum()).all()

    low, high = folds.loc[1]
    changed = tmp_path / "changed"
    rows = spark.read.parquet(f"{root_small}/panel_rows.parquet")
    near = F.col("era").cast("int").between(low - 12, high + 12)
    rows.withColumn(T.MAIN_TARGET, F.when(near, 1 - F.col(T.MAIN_TARGET)).otherwise(F.col(T.MAIN_TARGET))).write.parquet(
        str(changed / "panel_rows.parquet"))
    spark.read.parquet(f"{root_small}/dataset_catalogs.parquet").write.parquet(str(changed / "dataset_catalogs.parquet"))
    second = cross_validate_target(spark, str(changed), params=SETTINGS, out_dir=str(tmp_path / "second"))
    assert second.count() == len(first)

    def held_out(name):
        rows = spark.read.parquet(str(tmp_path / name / "predictions"))
        return {r["id"]: r["pred"] for r in rows.where(F.col("era").cast("int").between(low, high)).collect()}

    assert held_out("first") == held_out("second")
    everything = spark.read.parquet(str(tmp_path / "first" / "predictions"))
    assert everything.count() == T.panel(spark, root_small, []).count()
    summary = spark.read.parquet(str(tmp_path / "first" / "summary")).first()
    assert abs(summary["mean"] - first["score"].mean()) < 1e-12 and summary["eras"] == first["score"].count()
