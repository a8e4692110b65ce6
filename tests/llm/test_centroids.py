"""k-means against a plain version on whole numbers, with vectors made up for these tests."""

import hashlib
import math

import numpy as np
import pytest

from panelcast.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string, cells string"


def plain(rows, count=8, rounds=10):
    """Every kept vector's id, cluster and squared distance, and the centroids."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64
            and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return [], None
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in kept])
    first = sorted(range(len(kept)), key=lambda k: (kept[k][0] is None, hashlib.sha256(f"3:{kept[k][0]}".encode()).hexdigest(),
                                                    kept[k][1]))
    centroids = whole[first[:count]]
    for step in range(rounds + 1):
        far = np.stack([((whole - c) ** 2).sum(1) for c in centroids], 1)
        near = far.argmin(1)
        if step < rounds:
            centroids = np.array([whole[near == k].sum(0) // (near == k).sum() if (near == k).any() else c
                                  for k, c in enumerate(centroids)])
    return [(i, int(k), int(d)) for (i, _), k, d in zip(kept, near, far.min(1))], centroids


def vectors(case: str):
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 0.2, (5, 64))
    rows = [(i, [*map(float, np.float32(centres[i % 5] + rng.normal(0, 0.05 + 0.1 * (i % 2), 64)))]) for i in range(300)]
    if case == "odd":
        rows += [(900, None), (901, []), (902, [0.5] * 63), (903, [0.5] * 63 + [None]), (904, [0.5] * 63 + [float("nan")]),
                 (905, [0.5] * 63 + [float("-inf")]), (None, [0.25] * 64), (906, [-3000.0] * 64), rows[0], rows[0]]
        rows += [(1000 + i, [0.125] * 64) for i in range(200)]
    return {"few": rows[:3], "one place": [(i, [0.5] * 64) for i in range(40)], "none": []}.get(case, rows)


@pytest.mark.parametrize("case", ["spread", "odd", "few", "one place", "none"])
def test_clusters_equal_plain_arithmetic(spark, case):
    rows = vectors(case)
    got = cluster_vectors(spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)).collect()
    want, centroids = plain(rows)
    assert sorted(map(str, ((r.vec_id, r.cluster, r.distance) for r in got))) == sorted(map(str, want))
    for row in got:
        assert row.centroid == centroids[row.cluster].tolist()
        assert row.cluster_inertia == sum(d for _, k, d in want if k == row.cluster)
        assert row.inertia == sum(d for _, _, d in want)
