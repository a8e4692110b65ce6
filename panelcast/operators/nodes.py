"""One regression tree as arrays of nodes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel


@dataclass(frozen=True)
class Tree:
    """Nodes in arrays; a leaf has feature -1 and one value for each output."""

    feature: list[int]
    threshold: list[float]
    right: list[int]
    value: list[list[float]]

    @classmethod
    def read(cls, model: DecisionTreeRegressionModel, positions: Sequence[int]) -> Tree:
        """A fitted tree by its printed rules; `positions` maps its features to the caller's."""
        nodes: list[list] = []
        rules = re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)|(Else)", model.toDebugString)
        open_: list[int] = []
        for feature, threshold, value, other in rules:
            if other:
                nodes[open_.pop()][2] = len(nodes)  # a left child follows its parent
            elif value:
                nodes.append([-1, 0.0, 0, [float(value)]])
            else:
                open_.append(len(nodes))
                nodes.append([positions[int(feature)], float(threshold), 0, [0.0]])
        return cls(*map(list, zip(*nodes)))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of a feature matrix."""
        feature, threshold, right = map(np.array, (self.feature, self.threshold, self.right))
        node = np.zeros(len(x), np.int64)
        while (inner := np.flatnonzero(feature[node] >= 0)).size:
            at = node[inner]
            node[inner] = np.where(x[inner, feature[at]] <= threshold[at], at + 1, right[at])
        return node
