"""Regression trees from sums over combinations of feature levels.

A tree that reads few features needs to know only how many rows each combination of their
levels has, and what is left of the labels there.  What an earlier tree takes from these
labels follows from the number of rows for each combination of both trees' features.  One
pass over the rows therefore finds all that a whole series of boosted trees depends on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelcast.operators.nodes import Tree

#: Trees for which one pass over the rows counts combinations.
TREES_AT_ONCE = 20
#: Greatest number of combinations of the levels of two trees' features.
PAIR_CELLS = 20_000
#: A split that explains less of a node's squares than this explains rounding errors.
LEAST_GAIN = 1e-12


def few(levels: Sequence[tuple[int, int]] | None, size: int) -> bool:
    """Whether any two trees with ``size`` features each have few enough combinations."""
    return levels is not None and math.prod(sorted(count for _, count in levels)[-size:]) ** 2 <= PAIR_CELLS


def fit_tree(x: np.ndarray, chosen: Sequence[int], weight: np.ndarray, rest: np.ndarray, mix: Sequence[float],
             params: Mapping) -> Tree:
    """A tree on the columns ``chosen`` of ``x``.

    Splits reduce the squared error of the mixed outputs;
    each leaf has the mean of every column of ``rest``.
    """
    levels, codes = zip(*[np.unique(x[:, f], return_inverse=True) for f in chosen])
    label, least = rest @ np.array(mix), max(float(params.get("min_data_in_leaf") or 1), 1.0)
    feature, threshold, right, value = [], [], [], []

    def grow(rows: np.ndarray, depth: int) -> None:
        at, w, y = len(feature), weight[rows], label[rows]
        total = w.sum()
        feature.append(-1), threshold.append(0.0), right.append(0), value.append((w @ rest[rows] / total).tolist())
        part, best, where = w * (y - w @ y / total), LEAST_GAIN * (w @ (y * y)), None
        for i, code in enumerate(codes if depth else ()):
            n = np.bincount(code[rows], w, len(levels[i])).cumsum()[:-1]
            s = np.bincount(code[rows], part, len(levels[i])).cumsum()[:-1]
            allowed = (n >= least) & (total - n >= least)
            gain = np.where(allowed, s * s * total / np.where(allowed, n * (total - n), 1.0), 0.0)
            if gain.size and gain.max() > best:
                best, where = gain.max(), (i, int(gain.argmax()))
        if where is None:
            return
        i, cut = where
        left = codes[i][rows] <= cut
        feature[at], threshold[at], value[at] = chosen[i], float(levels[i][cut] + levels[i][cut + 1]) / 2, [0.0] * rest.shape[1]
        grow(rows[left], depth - 1)
        right[at] = len(feature)
        grow(rows[~left], depth - 1)

    grow(np.arange(len(x)), int(params["max_depth"]))
    return Tree(feature, threshold, right, value)


def _grid(levels: Sequence[tuple[int, int]], chosen: Sequence[int]) -> np.ndarray:
    """All combinations of levels of the chosen features, in the order of their numbers."""
    sides = np.meshgrid(*[np.arange(levels[f][1]) for f in chosen], indexing="ij")
    return np.column_stack([side.ravel() + levels[f][0] for side, f in zip(sides, chosen)]).astype(float)


def fit_trees(rows: DataFrame, features: Sequence[str], levels: Sequence[tuple[int, int]], chosen: Sequence[tuple[int, ...]],
              base: float, sums: dict[tuple[int, ...], np.ndarray], params: Mapping, rate: float) -> list[Tree]:
    """One tree for each set of features in ``chosen``, each fitted to what those before it leave of ``_goal``.

    ``sums`` has the sum of all earlier trees by their features, for each combination of
    levels; the new trees are added to it.
    """
    sizes = [math.prod(levels[f][1] for f in own) for own in chosen]
    pairs = [(i, j) for i in range(len(chosen)) for j in range(i + 1)]
    earlier, lows, steps = dict(sums), np.array([low for low, _ in levels]), [count for _, count in levels]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest_of, count_of = [np.zeros(n) for n in sizes], {(i, j): np.zeros(sizes[i] * sizes[j]) for i, j in pairs}
        for batch in batches:
            codes = np.ascontiguousarray((batch[list(features)].to_numpy(dtype=np.int64) - lows).T)

            def number(own: tuple[int, ...]) -> np.ndarray:
                found = codes[own[0]]
                for f in own[1:]:
                    found = found * steps[f] + codes[f]
                return found

            rest = batch["_goal"].to_numpy(dtype=float) - base
            for own, value in earlier.items():
                rest = rest - value[number(own)]
            at = [number(own) for own in chosen]
            for i, n in enumerate(sizes):
                rest_of[i] += np.bincount(at[i], rest, n)
            for i, j in pairs:
                count_of[i, j] += np.bincount(at[i] * sizes[j] + at[j], minlength=sizes[i] * sizes[j])
        yield pd.DataFrame({"part": [np.concatenate([*rest_of, *count_of.values()]).tobytes()]})

    # One array for each task, whose size depends on the levels alone.
    total = rows.mapInPandas(fold, "part binary").rdd.map(lambda r: np.frombuffer(r["part"])).treeReduce(np.add)
    parts = np.split(total, np.cumsum([*sizes, *[sizes[i] * sizes[j] for i, j in pairs]])[:-1])
    rest_of, count_of = parts[:len(sizes)], dict(zip(pairs, parts[len(sizes):]))
    trees, values = [], []
    for i, own in enumerate(chosen):
        rest = rest_of[i] - sum((count_of[i, j].reshape(sizes[i], sizes[j]) @ values[j] for j in range(i)), np.zeros(sizes[i]))
        weight, grid = count_of[i, i].reshape(sizes[i], sizes[i]).diagonal(), _grid(levels, own)
        there = np.flatnonzero(weight)
        x = np.zeros((len(grid), len(features)))
        x[:, own] = grid
        tree = fit_tree(x[there], own, weight[there], (rest[there] / weight[there])[:, None], [1.0], params)
        values.append(rate * np.array(tree.value)[tree.leaves(x), 0])
        sums[own] = sums.get(own, 0.0) + values[-1]
        trees.append(tree)
    return trees
