"""Fits on rows with equal features joined, on numbers made up for these tests."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import cells, models, trees


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, (900, 2))
    return spark.createDataFrame([(int(a), int(b), float(a + (b > 1) + e)) for (a, b), e in zip(x, rng.normal(0, 0.1, 900))],
                                 "a int, b int, y double")


def test_cells_hold_the_mean_and_number_of_their_rows(rows):
    got = cells.feature_cells(rows, ["a", "b"], ["y"]).toPandas().sort_values(["a", "b"], ignore_index=True)
    want = rows.toPandas().groupby(["a", "b"], as_index=False).agg(y=("y", "mean"), _weight=("y", "size"))
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_features_without_levels_keep_their_rows(rows):
    apart = cells.feature_cells(rows.withColumn("b", rows.b.cast("double")), ["a", "b"], ["y"])
    assert apart.count() == 900 and apart.agg({"_weight": "sum"}).first()[0] == 900


def test_models_do_not_depend_on_joined_rows(rows):
    settings = {"n_estimators": 3, "learning_rate": 0.5, "max_depth": 2, "min_data_in_leaf": 250}
    apart = rows.withColumn("a", rows.a.cast("double"))
    one, two = (models.predict(models.fit_boosted(r, ["a", "b"], "y", settings), r, ["a", "b"]).toPandas() for r in (rows, apart))
    assert np.allclose(one["pred"], two["pred"]) and one["pred"].nunique() > 1
    grown = [trees.grow(r, ["a", "b"], ["y"], settings) for r in (rows, apart)]
    assert np.allclose(grown[0].base, grown[1].base) and [t.feature for t in grown[0].trees] == [t.feature for t in grown[1].trees]
    table = rows.toPandas()
    leaf = grown[0].trees[0].leaves(table[["a", "b"]].to_numpy(float))
    assert np.unique(leaf, return_counts=True)[1].min() >= 250
