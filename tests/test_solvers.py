"""Small solvers against the conditions that define their solutions."""

import numpy as np
import pytest

from panelcast.operators.solvers import min_variance_weights, nonnegative_ridge


@pytest.mark.parametrize("n", [1, 3, 10, 30])
@pytest.mark.parametrize("cap", [0.4, 1.0])
@pytest.mark.parametrize("rank", [2, 100])
def test_weights_are_optimal(n, cap, rank):
    if n * cap < 1:
        return
    rng = np.random.default_rng(n)
    scores = 0.02 * rng.normal(size=(rank, n))
    cov, mean = scores.T @ scores / rank, rng.uniform(0, 0.05, n)
    target = 0.7 * np.sort(mean)[::-1][:3].mean()
    w = min_variance_weights(cov, mean, target, cap)
    assert abs(w.sum() - 1) < 1e-9 and w.min() >= 0 and w.max() <= cap + 1e-9
    assert mean @ w >= target - 1e-9
    # Convex problem: no feasible mixture with other weights may have less variance.
    best = np.argsort(-mean)
    top = np.zeros(n)
    for j in best:
        top[j] = min(cap, 1 - top.sum())
    for _ in range(300):
        other = rng.dirichlet(np.full(n, 0.3))
        if other.max() > cap:
            continue
        if mean @ other < target:
            share = (target - mean @ other) / (mean @ top - mean @ other)
            other = share * top + (1 - share) * other
        assert (cov @ w) @ (other - w) >= -1e-9 * np.abs(cov).max()


def test_unreachable_return_is_an_error():
    with pytest.raises(ValueError, match="unreachable"):
        min_variance_weights(np.eye(9), np.full(9, 0.01), 0.02)


@pytest.mark.parametrize("rows", [1e3, 1e6, 1e9])
@pytest.mark.parametrize("spread", [1e-3, 0.3])
def test_stacking_weights_of_almost_equal_members(rows, spread):
    rng = np.random.default_rng(5)
    x = 0.5 + spread * rng.normal(size=(500, 6)) * [1, 1, 1, 1, 1, 0.1]
    y = 0.5 + spread * (x - 0.5) @ [3, 1, -2, 0, 1, 1] + 0.1 * rng.normal(size=500)
    xtx, xty = x.T @ x * rows / 500, x.T @ y * rows / 500
    w = nonnegative_ridge(xtx, xty, 0.05)
    # At the minimum no weight can fall or rise to advantage.
    slope = xty - xtx @ w - 0.05 * w
    assert w.min() >= 0 and w.max() > 0
    assert slope.max() < 1e-9 * xty.max() and np.abs(slope[w > 0]).max() < 1e-9 * xty.max()
