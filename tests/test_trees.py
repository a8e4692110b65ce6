"""Growing tree models against NumPy, on numbers made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.trees import TreeModel, evaluate, grow

FEATURES = ["a", "b", "c"]
SETTINGS = {"n_estimators": 12, "learning_rate": 0.3, "max_depth": 2}


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, (800, 3))
    one = 0.2 * x[:, 0] + 0.1 * (x[:, 1] > 2) + rng.normal(0, 0.05, 800)
    return x, one, 1 - one + 0.3 * (x[:, 2] > 1)


@pytest.fixture(scope="module")
def rows(spark, table):
    x, one, two = table
    return spark.createDataFrame(
        [(*map(int, v), float(p), None if i % 50 == 0 else float(q)) for i, (v, p, q) in enumerate(zip(x, one, two))],
        "a int, b int, c int, one double, two double")


def predicted(rows, model, most=None):
    value = model.predict([F.col(f) for f in FEATURES], most)
    values = rows.select(value.alias("v")).toPandas()["v"].tolist()
    return np.array(values) if most is None else values


def test_each_tree_fits_what_is_left_and_is_shrunk(rows, table):
    x, one, _ = table
    model = grow(rows, FEATURES, ["one"], SETTINGS)
    rest = one - one.mean()
    for tree, weight in zip(model.trees, model.weights):
        leaf = tree.leaves(x.astype(float))
        assert weight == SETTINGS["learning_rate"]
        for node in np.unique(leaf):
            assert abs(tree.value[node][0] - rest[leaf == node].mean()) < 1e-9
        rest = rest - weight * np.array(tree.value)[leaf, 0]
    assert np.allclose(predicted(rows, model)[:, 0], one - rest) and rest.var() < 0.2 * one.var()


def test_dropped_trees_are_left_out_and_rescaled(rows, table):
    x, one, _ = table
    model = grow(rows, FEATURES, ["one"], SETTINGS, drop_rate=0.5, seed=3)
    assert len(set(np.round(model.weights, 12))) > 2 and max(model.weights) <= SETTINGS["learning_rate"]
    error = one - predicted(rows, model)[:, 0]
    assert error.var() < 0.5 * one.var()
    # Dropping every earlier tree fits each one to the same residual.
    alone = grow(rows, FEATURES, ["one"], SETTINGS | {"n_estimators": 3}, drop_rate=1.0)
    assert np.allclose(alone.weights, [0.3 * 1 / 3] * 3)
    assert alone.trees[0] == alone.trees[1] == alone.trees[2]


def test_targets_share_splits(rows, table):
    x, one, two = table
    used = np.arange(len(one)) % 50 != 0
    model = grow(rows, FEATURES, ["one", "two"], SETTINGS)
    leaf = model.trees[0].leaves(x[used].astype(float))
    for k, y in enumerate((one[used], two[used])):
        for node in np.unique(leaf):
            assert abs(model.trees[0].value[node][k] - (y - y.mean())[leaf == node].mean()) < 1e-9
        assert np.var(y - predicted(rows, model)[used, k]) < 0.3 * y.var()


def test_growth_goes_on_from_a_saved_model(spark, rows, tmp_path):
    first, then = rows.where("a < 3"), rows.where("a >= 3")
    model = grow(first, FEATURES, ["one"], SETTINGS | {"n_estimators": 2}, label="early")
    model.save(str(tmp_path), spark)
    more = grow(then, FEATURES, ["one"], SETTINGS | {"n_estimators": 3}, 0.5, TreeModel.load(str(tmp_path), spark), "late")
    more.save(str(tmp_path), spark, first=2)
    again = TreeModel.load(str(tmp_path), spark)
    assert again == more and again.sizes() == {"early": 2, "late": 5}
    assert again.trees[:2] == model.trees and again.weights[:2] == model.weights
    as_of = predicted(rows, again, F.when(F.col("a") < 2, 2).when(F.col("a") < 4, 5))
    early, late = predicted(rows, model)[:, 0], predicted(rows, more)[:, 0]
    a = np.array(rows.toPandas()["a"])
    for value, low, old, new in zip(as_of, a, early, late):
        assert value is None if low == 4 else np.isclose(value[0], old if low < 2 else new)


def test_no_rows_and_other_features(rows):
    model = grow(rows.limit(0), FEATURES, ["one"], SETTINGS)
    assert model.trees == [] and evaluate([], 1, np.zeros((2, 3))).tolist() == [[0.0], [0.0]]
    with pytest.raises(ValueError, match="began with"):
        grow(rows, ["a"], ["one"], SETTINGS, start=model)


def test_trees_on_few_features_fit_what_earlier_ones_leave(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-1, 4, (3000, 10))
    y = 0.2 * x[:, 0] + 0.1 * (x[:, 4] > 1) * x[:, 7] + rng.normal(0, 0.05, 3000)
    names = [f"f{i}" for i in range(10)]
    table = spark.createDataFrame([(*map(int, v), float(t)) for v, t in zip(x, y)], ", ".join(f"{n} int" for n in names) + ", y double")
    settings = {"n_estimators": 45, "learning_rate": 0.3, "max_depth": 4, "colsample_bytree": 0.2}
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("few features", "")
    model = grow(table.repartition(3), names, ["y"], settings)
    jobs = status.getJobIdsForGroup("few features")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.trees) == 45 and len(jobs) < 45  # many trees for each pass over the rows
    rest = y - y.mean()
    for tree, weight in zip(model.trees, model.weights):
        leaf = tree.leaves(x.astype(float))
        assert len({f for f in tree.feature if f >= 0}) <= 2
        for node in np.unique(leaf):
            assert abs(tree.value[node][0] - rest[leaf == node].mean()) < 1e-9
        rest = rest - weight * np.array(tree.value)[leaf, 0]
    assert rest.var() < 0.2 * y.var()


def test_trees_on_combinations_are_those_of_mllib(spark, rows):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor

    for least in (1, 60):
        made = grow(rows, FEATURES, ["one"], SETTINGS | {"n_estimators": 1, "max_depth": 3, "min_data_in_leaf": least})
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="x").transform(rows)
        tree = type(made.trees[0]).read(DecisionTreeRegressor(
            featuresCol="x", labelCol="one", maxDepth=3, minInstancesPerNode=least).fit(vectors), range(3))
        assert (made.trees[0].feature, made.trees[0].threshold, made.trees[0].right) == (tree.feature, tree.threshold, tree.right)
        assert np.allclose(np.array(made.trees[0].value) + made.base[0] * (np.array(tree.feature) < 0)[:, None], tree.value)
