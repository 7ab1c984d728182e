"""Clustering against a dense computation, and the curve that orders the vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from vitrine.llm.vector_clusters import candidates, cluster_vectors, hilbert_keys, nearest


def expected(rows, clusters, rounds, dimensions):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    whole.sort(key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())
    vectors = np.array([v for _, v in whole], dtype=np.int64)
    centroids = vectors[:clusters].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster = distances.argmin(1)
        for c in range(len(centroids)) if step < rounds else ():
            if (cluster == c).any():
                centroids[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    return {(i, int(c), int(d)) for (i, _), c, d in zip(whole, cluster, distances.min(1))}, centroids


def test_equals_dense_computation(spark):
    pick = np.random.default_rng(2)
    centres = pick.normal(size=(5, 6))
    vectors = [list(map(float, centres[i % 5] + pick.normal(size=6) * 0.2)) for i in range(900)]
    vectors += [[0.25] * 6] * 500 + [None, [], [0.1] * 5, [float("nan")] * 6, [0.1] * 5 + [None], [0.1] * 5 + [float("inf")]]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string")
    got, centroids = cluster_vectors(table.repartition(5), clusters=4, rounds=6, dimensions=6)
    want, last = expected(rows, 4, 6, 6)
    assert {tuple(row) for row in got.collect()} == want
    assert (centroids == last).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [1.0, 0.0])], "vec_id long, embedding array<float>")
    got, centroids = cluster_vectors(table, dimensions=2)
    assert len(centroids) == 3 and sorted(row.distance for row in got.collect()) == [0, 0, 0]
    got, centroids = cluster_vectors(table.filter("false"), dimensions=2)
    assert len(centroids) == 0 and got.count() == 0


@pytest.mark.parametrize("bits, dimensions", [(1, 3), (2, 2), (3, 2), (2, 4)])
def test_curve_visits_neighbouring_cells(bits, dimensions):
    """Every cell has its own place, and each step of the curve moves by one cell along one axis."""
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = [key.tobytes() for key in hilbert_keys(cells.copy(), bits)]
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_box_bounds_never_lose_the_nearest_centroid():
    pick = np.random.default_rng(4)
    pruned = 0
    for _ in range(300):
        centroids = pick.integers(-50, 50, (8, 3))
        vectors = pick.integers(-50, 50, 3) + pick.integers(0, 12, (20, 3))
        among = candidates(vectors.min(0), vectors.max(0), centroids)
        cluster, _ = nearest(vectors, centroids, among)
        assert (cluster == ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)).all()
        pruned += 8 - len(among)
    assert pruned > 300
