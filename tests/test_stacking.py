"""Stacking weights learned from rows."""

import numpy as np

from panelcast.operators.stacking import ridge_stack_weights


def test_members_of_one_model_can_be_stacked(spark):
    """Outputs of trees that share their splits differ little. The numbers are made up for this test."""
    rng = np.random.default_rng(2)
    shared = rng.choice([0.49, 0.5, 0.51], 3000)
    members = shared[:, None] + 1e-4 * rng.integers(-1, 2, (3000, 6))
    target = shared + rng.normal(0, 0.2, 3000)
    names = [f"m{i}" for i in range(6)]
    rows = spark.createDataFrame([(*map(float, m), float(t)) for m, t in zip(members, target)],
                                 ", ".join(f"{n} double" for n in [*names, "target"]))
    weights = np.array([ridge_stack_weights(rows, names, "target")[n] for n in names])
    slope = members.T @ (target - members @ weights) - 0.05 * weights
    assert weights.min() >= 0 and abs(weights.sum() - 1) < 0.02
    assert slope.max() < 1e-6 and np.abs(slope[weights > 0]).max() < 1e-6
