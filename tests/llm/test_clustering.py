"""Centroid clustering against a plain version that compares everything."""

import hashlib
import math

import numpy as np
import pytest

from marketlake.llm.clustering import Simplex, cluster, nearest


def _plain(rows, k, rounds, dims):
    """All distances in Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = assign()
        for n in range(len(centroids)):
            members = [v for (_, v), (_, c) in zip(kept, own) if c == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (c, d, tuple(centroids[c])) for (i, _), (d, c) in zip(kept, assign())}


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_equals_plain_clustering(spark, spread):
    chance = np.random.default_rng(3)
    middles = chance.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + spread * chance.normal(size=6)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]  # copies
    rows += [(400, None), (401, [1.0]), (402, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (403, [math.nan] * 6), (404, [math.inf] * 6)]
    found = cluster(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), dims=6, k=7, rounds=3).collect()
    want = _plain(rows, 7, 3, 6)
    assert {r.vec_id: (r.cluster, r.distance, tuple(r.centroid)) for r in found} == want and len(found) == len(want)
    assert {r.inertia for r in found} == {sum(d for _, d, _ in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_ties_go_to_the_smaller_number():
    centroids = np.array([[0, 0], [4, 0], [0, 0]])
    simplex = Simplex(centroids)
    rows = np.array([[2, 0], [2, 5], [3, 1], [0, 0]])
    own, distance = nearest(rows, simplex.apexes(rows), centroids, simplex.apexes(centroids))
    assert own.tolist() == [0, 0, 1, 0] and distance.tolist() == [4, 29, 2, 0]


def test_apexes_bound_distances():
    points = np.random.default_rng(5).integers(-500, 500, size=(60, 12))
    simplex = Simplex(points[:20])
    apexes = simplex.apexes(points)
    for i in range(60):
        exact = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        flipped = apexes[i] * np.r_[np.ones(apexes.shape[1] - 1), -1]
        assert (np.linalg.norm(apexes - apexes[i], axis=1) <= exact + 1e-3).all()
        assert (np.linalg.norm(apexes - flipped, axis=1) >= exact - 1e-3).all()


def test_few_equal_and_no_vectors(spark):
    ddl = "embedding array<float>, id string, vec_id int"
    equal = spark.createDataFrame([([0.5, -0.001], "x", i) for i in (1, 1, None)], ddl)
    rows = cluster(equal, dims=2, k=5, rounds=2).collect()
    assert [(r.cluster, r.distance, r.inertia, r.centroid) for r in rows] == [(0, 0, 0, [128, -1])] * 3
    assert sorted(r.vec_id or 0 for r in rows) == [0, 1, 1]
    assert cluster(equal.limit(0), dims=2).collect() == []
