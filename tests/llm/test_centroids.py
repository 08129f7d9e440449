"""k-means with ns-bounds against distances to every centroid."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.llm import centroids


def plain_kmeans(vectors, start, rounds):
    found = start
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - found[None]) ** 2).sum(2)
        own = distance.argmin(1)
        if step < rounds:
            found = np.array([vectors[own == j].sum(0) // (own == j).sum() if (own == j).any() else found[j] for j in range(len(found))])
    return own, distance[np.arange(len(vectors)), own], found


def blobs(n, seed):
    """Made-up integer vectors around eight places, with repeats and ties."""
    draw = np.random.default_rng(seed)
    places = draw.integers(-60, 60, (8, 5))
    vectors = places[draw.integers(0, 8, n)] + draw.integers(-9, 10, (n, 5))
    vectors[n // 2 :: 7] = vectors[0]
    return vectors


def test_clusters_equal_plain_kmeans(spark):
    vectors = blobs(600, 1)
    table = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)], "vec_id long, vec array<long>, cluster string").repartition(5)
    found, last = centroids.cluster(table, k=9, rounds=6, draw=F.col("vec_id"))
    own, distance, expected = plain_kmeans(vectors, vectors[:9], 6)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (own[i], distance[i]) for i in range(600)}
    assert (last == expected).all()
    rows = centroids.with_inertia(found, last).collect()
    assert {r.inertia for r in rows} == {distance.sum()}
    assert all(r.cluster_inertia == distance[own == r.cluster].sum() for r in rows)


def test_bounds_spare_distances_and_change_nothing():
    vectors = blobs(2000, 2)
    history, own = [vectors[:8]], np.zeros(2000, np.int64)
    distances, rounds = np.zeros((2000, 8), np.float32), np.zeros((2000, 8), np.int16)
    spared = []
    for now in range(8):
        moved = np.array([np.sqrt(((history[-1] - old) ** 2.0).sum(1)) for old in history])
        own, distances, rounds, evaluated = centroids.nearest(vectors, own, distances, rounds, now, history[-1], moved)
        expected = ((vectors[:, None] - history[-1][None]) ** 2).sum(2).argmin(1)
        assert (own == expected).all()
        spared.append(1 - evaluated / distances.size)
        history.append(np.array([vectors[own == j].sum(0) // max(1, (own == j).sum()) for j in range(8)]))
    assert spared[0] == 0 and spared[-1] > 0.7


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [0.5, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1.0]), (6, None), (None, [0.5, -0.01])]
    whole = centroids.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), dimensions=2, scale=64)
    assert [(r.vec_id, r.vec) for r in whole.collect()] == [(1, [32, -1]), (None, [32, -1])]
    found = centroids.with_inertia(*centroids.cluster(whole, k=16, rounds=3, draw=F.col("vec_id"))).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in found) == [(0, 0, 0), (1, 0, 0)]
    assert centroids.with_inertia(*centroids.cluster(whole.where("false"), k=16, rounds=3, draw=F.col("vec_id"))).count() == 0


def test_distances_are_exact_for_large_components():
    large = np.array([[2**27 - 1, -(2**27) + 1], [3, 4]])
    assert centroids.squared_distances(large, np.array([-(2**27) + 1, 0])).tolist() == [(2**28 - 2) ** 2 + (2**27 - 1) ** 2, (2**27 + 2) ** 2 + 16]
    with pytest.raises(OverflowError):
        centroids.squared_distances(np.array([[2**40]]), np.array([0]))
