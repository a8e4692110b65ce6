"""Sums of regression trees that grow in steps.

What MLlib's own boosting cannot do is kept here: growth that goes on from a saved model
with new rows, dropout of earlier trees, several outputs that share their splits, features
chosen for each tree, and predictions as of an earlier checkpoint.

Spark reduces the rows to what the trees depend on:

- If all features have few combinations of levels, to one row for each combination.
- If each tree reads few features, to the rows' number for each combination of the features
  of two trees.  One pass over the rows then serves many trees (:mod:`panelcast.operators.counts`).
- Otherwise each tree is one distributed MLlib fit.  Every row carries the sum of its trees as
  last saved; trees that were added or rescaled since then are evaluated in the same pass.
"""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import cells, counts
from panelcast.operators.nodes import Tree
from panelcast.session import ensure_checkpoint_dir
from panelcast.sources import run_store

#: Rows carry a new sum after so many trees.
TREES_PER_SAVE = 10
#: Up to so many combinations of levels, the trees of a model are fitted in memory to one row for each.
CELLS_HELD = 100_000
TREE_SCHEMA = "position int, checkpoint string, weight double, tree string"


def evaluate(trees: Sequence[tuple[Tree, float]], outputs: int, x: np.ndarray, most: np.ndarray | None = None) -> np.ndarray:
    """Weighted sum of the trees for each row and output; only the first `most` trees count for a row."""
    total = np.zeros((len(x), outputs))
    for i, (tree, weight) in enumerate(trees):
        rows = slice(None) if most is None else np.flatnonzero(most > i)
        total[rows] += weight * np.array(tree.value)[tree.leaves(x[rows])]
    return total


def tree_sum(trees: Sequence[tuple[Tree, float]], outputs: int, features: Sequence[Column],
             most: Column | None = None) -> Column:
    """`evaluate` as a column of type array<double>; `features` in the order of the model."""
    stepwise = most is not None
    values = F.struct(*[f.cast("float").alias(f"f{i}") for i, f in enumerate(features)])

    @F.pandas_udf("array<double>")
    def added(x: pd.DataFrame, first: pd.Series) -> pd.Series:
        return pd.Series(list(evaluate(trees, outputs, x.to_numpy(), first.to_numpy() if stepwise else None)), dtype=object)

    return added(values, most if stepwise else F.lit(0))


@dataclass
class TreeModel:
    """A sum of trees over `features` that predicts one value for each of `outputs`."""

    features: list[str]
    outputs: list[str]
    base: list[float]
    trees: list[Tree] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    #: Checkpoint by tree; trees of a checkpoint never change after it.
    labels: list[str] = field(default_factory=list)

    def copy(self) -> TreeModel:
        return TreeModel(self.features, self.outputs, self.base, [*self.trees], [*self.weights], [*self.labels])

    def add(self, tree: Tree, weight: float, label: str, out: Set[int] = frozenset()) -> None:
        """Add a tree that was fitted without the trees ``out``, and share the weight with them."""
        share = 1 / (len(out) + 1)
        self.weights = [w * (1 - share) if i in out else w for i, w in enumerate(self.weights)]
        self.trees.append(tree)
        self.weights.append(weight * share)
        self.labels.append(label)

    def sizes(self) -> dict[str, int]:
        """How many trees the model had at each checkpoint."""
        return {label: i + 1 for i, label in enumerate(self.labels)}

    def predict(self, features: Sequence[Column], most: Column | None = None) -> Column:
        """Outputs as an array; with `most`, as of the time when the model had so many trees."""
        total = tree_sum(list(zip(self.trees, self.weights)), len(self.outputs), features,
                         None if most is None else F.coalesce(most, F.lit(0)))
        value = F.zip_with(total, F.array(*map(F.lit, self.base)), lambda a, b: a + b)
        return value if most is None else F.when(most.isNotNull(), value)

    def save(self, path: str, spark: SparkSession, first: int = 0) -> None:
        """Write the model, or only its trees from number `first` on beside those saved before."""
        if not first:
            run_store.write_json(spark, f"{path}/about", {"features": self.features, "outputs": self.outputs, "base": self.base})
        rows = [(i, self.labels[i], self.weights[i], json.dumps(vars(self.trees[i]))) for i in range(first, len(self.trees))]
        spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1).write.mode("append" if first else "overwrite").parquet(f"{path}/trees")

    @classmethod
    def load(cls, path: str, spark: SparkSession) -> TreeModel:
        about = run_store.read_json(spark, f"{path}/about")
        if about is None or not run_store.exists(f"{path}/trees"):
            raise ValueError(f"no saved model at {path}")
        rows = spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees").orderBy("position").collect()
        return cls(**about, trees=[Tree(**json.loads(r["tree"])) for r in rows],
                   weights=[r["weight"] for r in rows], labels=[r["checkpoint"] for r in rows])


def grow(rows: DataFrame, features: Sequence[str], targets: Sequence[str], params: Mapping,
         drop_rate: float = 0.0, start: TreeModel | None = None, label: str = "", seed: int = 0) -> TreeModel:
    """Add `n_estimators` trees, each fitted to what the model before it leaves of the targets.

    With a `drop_rate`, each new tree is fitted as if a random subset of the trees added here
    did not exist.  With k trees left out, it gets the weight learning_rate / (k + 1) and
    theirs shrinks by k / (k + 1).  Trees of `start` stay as they are.  Rows that lack a
    target are not used; without any row the model stays as it was.

    Several targets share their splits: a tree is fitted to a random mixture of all residuals,
    and each leaf then takes every target's mean residual.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    features, targets, rng = list(features), list(targets), random.Random(seed)
    if start is not None and (start.features, start.outputs) != (features, targets):
        raise ValueError("a model grows only with the features and targets it began with")
    rows = rows.na.drop(how="any", subset=targets)
    found = cells.levels(rows, features)
    most = cells.combinations(found)
    if most > CELLS_HELD and len(targets) == 1 and not drop_rate and start is None and counts.few(found, _subset_size(features, params)):
        return _grown_on_counts(rows, features, targets[0], found, params, label, rng)
    known = cells.feature_cells(rows, features, targets, most).select(
        *features, cells.WEIGHT, F.array(*[F.col(t).cast("double") for t in targets]).alias("_goal"))
    if most <= CELLS_HELD:
        return _grown_on_cells(known.toPandas(), features, targets, params, drop_rate, start, label, rng)
    known = known.checkpoint()
    if start is None:
        means = known.agg(*_means("_goal", len(targets))).first()
        start = TreeModel(features, targets, [m or 0.0 for m in means])
    model = start.copy()
    columns, first = [F.col(f) for f in features], len(model.trees)
    state = known.withColumn("_sum", model.predict(columns)).checkpoint()
    if state.isEmpty():
        return model
    saved = list(model.weights)
    for number in range(int(params["n_estimators"])):
        out = {i for i in range(first, len(model.trees)) if rng.random() < drop_rate}
        now = _brought_up(model, saved, columns, out)
        work = state.select(*features, cells.WEIGHT, F.zip_with("_goal", now, lambda a, b: a - b).alias("_rest"))
        model.add(_fit_tree(work, features, len(targets), params, rng), float(params["learning_rate"]), label, out)
        if (number + 1) % TREES_PER_SAVE == 0 and number + 1 < int(params["n_estimators"]):
            state = state.withColumn("_sum", _brought_up(model, saved, columns)).checkpoint()
            saved = list(model.weights)
    return model


def _grown_on_cells(table: pd.DataFrame, features: list[str], targets: list[str], params: Mapping, drop_rate: float,
                    start: TreeModel | None, label: str, rng: random.Random) -> TreeModel:
    """:func:`grow` on one row for each combination of feature levels."""
    table = table.sort_values(features)  # sums do not depend on the order in which tasks end
    x, weight = table[features].to_numpy(dtype=float), table[cells.WEIGHT].to_numpy(dtype=float)
    goal = np.array(table["_goal"].tolist(), dtype=float).reshape(len(table), len(targets))
    if start is None:
        start = TreeModel(features, targets, (weight @ goal / max(weight.sum(), 1.0)).tolist())
    model = start.copy()
    if not len(table):
        return model

    def values(numbers: Sequence[int]) -> np.ndarray:
        return evaluate([(model.trees[i], model.weights[i]) for i in numbers], len(targets), x)

    first = len(model.trees)
    rest = goal - model.base - values(range(first))
    for _ in range(int(params["n_estimators"])):
        out = {i for i in range(first, len(model.trees)) if rng.random() < drop_rate}
        before = values(out)
        chosen, mix, _ = _drawn(features, len(targets), params, rng)
        tree = counts.fit_tree(x, chosen, weight, rest + before, mix, params)
        model.add(tree, float(params["learning_rate"]), label, out)
        rest = rest + before - values([*out, len(model.trees) - 1])
    return model


def _grown_on_counts(rows: DataFrame, features: list[str], target: str, found: Sequence[tuple[int, int]], params: Mapping,
                     label: str, rng: random.Random) -> TreeModel:
    """:func:`grow` for trees that read few features each, many of them for one pass over the rows."""
    rows = rows.select(*features, F.col(target).cast("double").alias("_goal")).persist()  # read several times
    model = TreeModel(features, [target], [rows.agg(F.avg("_goal")).first()[0] or 0.0])
    left, rate, sums = int(params["n_estimators"]), float(params["learning_rate"]), {}
    while left > 0 and not rows.isEmpty():
        chosen = [tuple(_drawn(features, 1, params, rng)[0]) for _ in range(min(left, counts.TREES_AT_ONCE))]
        for tree in counts.fit_trees(rows, features, found, chosen, model.base[0], sums, params, rate):
            model.add(tree, rate, label)
        left -= len(chosen)
    rows.unpersist()
    return model


def _subset_size(features: Sequence[str], params: Mapping) -> int:
    """How many features a tree may read."""
    return max(1, min(len(features), round(float(params.get("colsample_bytree") or 1.0) * len(features))))


def _drawn(features: Sequence[str], outputs: int, params: Mapping, rng: random.Random) -> tuple[list[int], list[float], int]:
    """What is random in a tree: its features, the weights that mix several targets, and a seed."""
    chosen = sorted(rng.sample(range(len(features)), _subset_size(features, params)))
    return chosen, [1.0] if outputs == 1 else [rng.gauss(0, 1) for _ in range(outputs)], rng.randrange(2**31)


def _brought_up(model: TreeModel, saved: list[float], features: list[Column], without: Set[int] = frozenset()) -> Column:
    """The saved sum of each row with what has changed since, and without some trees."""
    before = [*saved, *[0.0] * (len(model.trees) - len(saved))]
    after = [0.0 if i in without else w for i, w in enumerate(model.weights)]
    changed = [(tree, w - was) for tree, w, was in zip(model.trees, after, before) if w != was]
    if not changed:
        return F.col("_sum")
    return F.zip_with("_sum", tree_sum(changed, len(model.outputs), features), lambda a, b: a + b)


def _means(column: str, outputs: int) -> list[Column]:
    """The mean of each element of an array, over the rows that the cells stand for."""
    return [F.try_divide(F.sum(F.col(column)[i] * F.col(cells.WEIGHT)), F.sum(cells.WEIGHT)) for i in range(outputs)]


def _fit_tree(rows: DataFrame, features: list[str], outputs: int, params: Mapping, rng: random.Random) -> Tree:
    """One tree on a random share of the features, fitted to `_rest`."""
    chosen, mix, seed = _drawn(features, outputs, params, rng)
    label = sum((F.col("_rest")[i] * F.lit(m) for i, m in enumerate(mix)), F.lit(0.0))
    assembler = VectorAssembler(inputCols=[features[i] for i in chosen], outputCol="_x")
    labelled = assembler.transform(rows.withColumn("_label", label)).select("_x", "_label", cells.WEIGHT).persist()  # read several times
    fitted = DecisionTreeRegressor(
        featuresCol="_x", labelCol="_label", weightCol=cells.WEIGHT, maxDepth=int(params["max_depth"]),
        seed=seed).setParams(**cells.leaf_size(labelled, params)).fit(labelled)
    labelled.unpersist()
    tree = Tree.read(fitted, chosen)
    if outputs == 1:
        return tree
    number = Tree(tree.feature, tree.threshold, tree.right, [[float(i)] for i in range(len(tree.feature))])
    leaf = tree_sum([(number, 1.0)], 1, [F.col(f) for f in features])[0].cast("int")
    means = rows.groupBy(leaf.alias("leaf")).agg(F.array(*_means("_rest", outputs)).alias("means")).collect()
    by_leaf = {r["leaf"]: r["means"] for r in means}  # leaves of one tree
    return Tree(tree.feature, tree.threshold, tree.right, [by_leaf.get(i, [0.0] * outputs) for i in range(len(tree.feature))])
