"""Small dense solves on model-sized matrices (features x features or
members x members).  Row-level work never reaches these functions: callers
aggregate the rows on Spark first."""

from __future__ import annotations

import numpy as np

# Singular values of the design below this share of the largest are ignored
# (the minimum-norm least-squares convention).
RCOND = 1e-6


def lstsq_from_gram(gram: np.ndarray, zty: np.ndarray, rcond: float = RCOND) -> np.ndarray:
    """Minimum-norm least-squares coefficients from ``ZᵀZ`` and ``Zᵀy``.

    The eigenvalues of ``ZᵀZ`` are the squared singular values of ``Z``, so
    a cut-off of ``rcond`` on ``Z`` is ``rcond**2`` on the Gram matrix.
    The fitted values ``Zb`` equal those of a pseudo-inverse solve on ``Z``.
    """
    g = 0.5 * (gram + gram.T)
    w, v = np.linalg.eigh(g)
    if w.size == 0 or w[-1] <= 0:
        return np.zeros_like(zty)
    keep = w > (rcond * rcond) * w[-1]
    inv = np.where(keep, 1.0 / np.where(keep, w, 1.0), 0.0)
    return v @ (inv * (v.T @ zty))


def unpack_upper(packed: np.ndarray, k: int) -> np.ndarray:
    """Symmetric k x k matrix from its row-major upper triangle."""
    m = np.zeros((k, k))
    iu = np.triu_indices(k)
    m[iu] = packed
    m[(iu[1], iu[0])] = packed
    return m


def nonnegative_ridge(xtx: np.ndarray, xty: np.ndarray, alpha: float, tol: float = 1e-12) -> np.ndarray:
    """argmin_{w >= 0} wᵀ(XᵀX + alpha I)w - 2 wᵀXᵀy; with alpha > 0 the problem is
    strictly convex, so the minimiser is unique.

    An active-set search: the weight with the steepest descent is freed, the free ones are
    solved exactly, and those that would turn negative go back to zero.  Unlike coordinate
    descent it needs no more steps when members are almost equal or rows are many.
    """
    a = xtx + alpha * np.eye(len(xty))
    size = np.sqrt(np.diag(a))
    unit = np.divide(1.0, size, out=np.zeros(len(size)), where=size > 0)
    a, b = a * np.outer(unit, unit), xty * unit
    w, free = np.zeros(len(b)), np.zeros(len(b), bool)
    least = tol * np.abs(b).max(initial=0.0)
    for _ in range(100 * (len(b) + 1)):
        slope = np.where(free, 0.0, b - a @ w)
        if slope.max(initial=0.0) <= least:
            return w * unit
        new = int(np.argmax(slope))
        free[new] = True
        while True:
            found = np.zeros(len(b))
            found[free] = np.linalg.lstsq(a[np.ix_(free, free)], b[free], rcond=None)[0]
            below = free & (found <= 0)
            if not below.any():
                w = found
                break
            if below[new] and w[new] == 0:
                return w * unit  # the slope was rounding noise
            step = (w[below] / (w[below] - found[below])).min()
            w = w + step * (found - w)
            free &= ~(below & (w <= tol * np.abs(w).max()))
            w[~free] = 0.0
    raise RuntimeError("the non-negative ridge fit did not converge")


class UnreachableReturn(ValueError):
    """No allowed mix of the members has the wanted mean score."""


def min_variance_weights(cov: np.ndarray, mean: np.ndarray, target_return: float,
                         max_weight: float = 1.0, tol: float = 1e-10) -> np.ndarray:
    """Weights minimising wᵀCw with sum(w) = 1, 0 <= w <= max_weight and
    meanᵀw >= target_return, for any number of members.

    An active-set search: from the feasible weights of greatest return, each
    step solves the problem exactly with the active limits as equations, moves
    until a new limit is met, or releases one that holds the variance up.  An
    unreachable target raises :class:`UnreachableReturn`.
    """
    n = len(mean)
    if n == 0:
        raise ValueError("no members to weight")
    if max_weight * n < 1 - 1e-12:
        raise ValueError("max_weight too small for weights summing to one")
    w = _greatest_return(mean, max_weight)
    if mean @ w < target_return - 1e-12:
        raise UnreachableReturn(
            f"target_return {target_return} is unreachable: the best mix returns {mean @ w}")
    c = 0.5 * (cov + cov.T) / max(np.abs(cov).max(), 1e-300)
    limits = np.vstack([np.eye(n), -np.eye(n), mean / max(np.abs(mean).max(), 1e-300)])
    active: list[int] = []
    for _ in range(100 * (n + 1)):
        rows = np.vstack([np.ones(n), limits[active]])
        k = len(rows)
        system = np.block([[c, rows.T], [rows, np.zeros((k, k))]])
        solved = np.linalg.lstsq(system, np.concatenate([-c @ w, np.zeros(k)]), rcond=1e-13)[0]
        step, pull = solved[:n], -solved[n + 1:]
        if np.abs(step).max() <= tol:
            # The lowest of several candidates is released, which rules out cycles.
            loose = [i for i, p in sorted(zip(active, pull)) if p < -tol]
            if not loose:
                w = np.clip(w, 0.0, max_weight)
                return w / w.sum()
            active.remove(loose[0])
            continue
        room = np.concatenate([w, max_weight - w, [(mean @ w - target_return)
                                                   / max(np.abs(mean).max(), 1e-300)]])
        speed = limits @ step
        blocking = [(max(room[i], 0.0) / -speed[i], i) for i in range(len(limits))
                    if i not in active and speed[i] < -1e-14]
        length, met = min(blocking, default=(np.inf, -1))
        w = w + min(1.0, length) * step
        if length < 1.0:
            active.append(met)
    raise RuntimeError("the minimum-variance search did not converge")


def _greatest_return(mean: np.ndarray, cap: float) -> np.ndarray:
    """Weights of the greatest mean: the best members, each up to its cap."""
    w, left = np.zeros(len(mean)), 1.0
    for j in np.argsort(-mean, kind="stable"):
        w[j] = min(cap, left)
        left -= w[j]
    return w
