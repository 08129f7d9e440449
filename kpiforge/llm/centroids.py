"""k-means clustering of integer vectors that skips most distances by ns-bounds.

Each vector keeps the distance to every centroid as last evaluated, and the round of that.
Since then a centroid has moved by the norm of its total displacement, so the distance can
have changed by no more. That is tighter than the sum of its steps round by round, which
counts detours. It needs the history of centroids, from which the displacements of each
round are taken. A vector is looked at again only if another centroid may by these bounds be
as near as its own, and then only distances to such centroids are evaluated.

Components are integers, so that distances, sums and means are exact, and results don't
depend on how the rows are dealt to tasks. Sums of clusters are kept up to date from the
vectors that changed their cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

# Distances are stored as 32-bit floats; a bound gives way by this share of them.
ROUNDING = 1e-6


def quantised(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vec`` of the embeddings with exactly ``dimensions`` finite components, each as floor(scale * x)."""
    whole = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vec = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(whole).select("vec_id", vec.alias("vec"))


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared distance of each integer vector to one centroid."""
    peak = int(max(np.abs(vectors).max(initial=0), np.abs(centroid).max(initial=0)))
    largest = 4 * vectors.shape[1] * peak**2
    if largest >= 2**63:
        raise OverflowError("components are too large for distances of 64 bits")
    if largest < 2**53:  # doubles hold every step exactly, and are faster
        vectors, centroid = vectors.astype(np.float64), centroid.astype(np.float64)
    return (np.einsum("ij,ij->i", vectors, vectors) - 2 * (vectors @ centroid) + centroid @ centroid).astype(np.int64)


def nearest(
    vectors: np.ndarray, own: np.ndarray, distances: np.ndarray, rounds: np.ndarray, now: int, centroids: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), with renewed ``distances`` and ``rounds``.

    ``distances[i, j]`` from vector i to centroid j was evaluated in ``rounds[i, j]``, since when
    centroid j has moved by ``moved[rounds[i, j], j]``. ``own`` is each vector's last centroid.
    Also returns how many distances were evaluated.
    """
    every = np.arange(len(vectors))
    drift = moved[rounds, np.arange(len(centroids))]
    low = distances * (1 - ROUNDING) - drift
    high = (distances * (1 + ROUNDING) + drift)[every, own]
    in_doubt = low <= high[:, None]
    in_doubt[every, own] = False
    # Where another centroid may be as near, the own one is evaluated first, which settles many.
    again = np.flatnonzero(in_doubt.any(1))
    exact = np.full(distances.shape, np.iinfo(np.int64).max)
    distances, rounds, evaluated = distances.copy(), rounds.copy(), 0

    def evaluate(rows: np.ndarray, j: int) -> None:
        nonlocal evaluated
        exact[rows, j] = squared_distances(vectors[rows], centroids[j])
        distances[rows, j], rounds[rows, j] = np.sqrt(exact[rows, j].astype(np.float64)), now
        evaluated += len(rows)

    for j in range(len(centroids)):
        evaluate(again[own[again] == j], j)
    high[again] = distances[again, own[again]] * (1 + ROUNDING)
    in_doubt[again] &= low[again] <= high[again, None]
    for j in range(len(centroids)):
        evaluate(np.flatnonzero(in_doubt[:, j]), j)
    chosen = own.copy()
    chosen[again] = exact[again].argmin(1)
    return chosen, distances, rounds, evaluated


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def assign(state: DataFrame, now: int, centroids: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` after one round: its ``cluster`` is the nearest centroid, ``before`` the one of the last round.

    ``state`` has ``vec_id, vec, cluster, distances, rounds``.
    """
    k, width = centroids.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(2).to_numpy().astype(np.int64)
            distances, rounds = _matrix(batch.column(3), k), _matrix(batch.column(4), k)
            chosen, distances, rounds, _ = nearest(_matrix(batch.column(1), width), own, distances, rounds, now, centroids, moved)
            columns = [pa.array(chosen.astype(np.int32)), _lists(distances), _lists(rounds), batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["vec_id", "vec", "cluster", "distances", "rounds", "before"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "vec", "cluster", "distances", "rounds").mapInArrow(
        assigned, f"vec_id {kind}, vec array<long>, cluster int, distances array<float>, rounds array<smallint>, before int"
    )


def changes(state: DataFrame, k: int, width: int, first: bool) -> tuple[np.ndarray, np.ndarray]:
    """What the round adds to each cluster's number of vectors and to their sum (less than nothing where vectors left).

    Each task sends one row per cluster and component at most.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), width)
            counted = np.hstack([np.ones((len(vectors), 1), np.int64), vectors])
            np.add.at(total, batch.column(1).to_numpy(), counted)
            if not first:
                np.subtract.at(total, batch.column(2).to_numpy(), counted)
        cluster, part = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(total[cluster, part])], ["cluster", "part", "value"])

    went = state if first else state.where("cluster <> before")
    parts = went.select("vec", "cluster", "before").mapInArrow(summed, "cluster long, part long, value long")
    total = np.zeros((k, width + 1), dtype=object)
    for row in parts.groupBy("cluster", "part").agg(F.sum("value").alias("value")).collect():
        total[row.cluster, row.part] = row.value
    return total[:, 0], total[:, 1:]


def first_centroids(vectors: DataFrame, k: int, draw: Column) -> np.ndarray:
    """The vectors of the ``k`` smallest draws in ascending order; of equal draws the smaller vector first."""
    rows = vectors.select("vec", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "vec").limit(k).collect()
    return np.array([r.vec for r in rows], np.int64)


def cluster(vectors: DataFrame, k: int, rounds: int, draw: Column) -> tuple[DataFrame, np.ndarray]:
    """Cluster integer vectors, and return ``vec_id, cluster, distance`` of each with the final centroids.

    ``vectors`` needs ``vec_id`` and ``vec``, arrays of one length. The ``k`` vectors with the
    smallest ``draw`` are the first centroids. In each of ``rounds`` rounds every vector goes to its
    nearest centroid (ties: the smaller number), and every centroid that has vectors moves to the
    floor of their mean. Then vectors are assigned once more. ``distance`` is squared. With fewer
    than ``k`` vectors each starts a cluster; an empty table gives no rows. Rows with repeated or
    NULL ids are vectors of their own.
    """
    vectors = stored(vectors.select("vec_id", "vec"), "vectors")
    centroids = first_centroids(vectors, k, draw)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    k, width = centroids.shape
    # Distances never evaluated count as 0 in round 0, so that the first round is in doubt about all.
    state = vectors.select(
        "*", F.lit(0).alias("cluster"), F.array_repeat(F.lit(0).cast("float"), k).alias("distances"), F.array_repeat(F.lit(0).cast("smallint"), k).alias("rounds")
    )
    counts, sums = np.zeros(k, object), np.zeros((k, width), object)
    history = [centroids]
    for now in range(rounds + 1):
        moved = np.array([np.sqrt(((history[-1] - old).astype(np.float64) ** 2).sum(1)) for old in history])
        state = assign(state, now, history[-1], moved)
        if now == rounds:
            break
        state = stored(state, "bounds")
        more, added = changes(state, k, width, first=now == 0)
        counts, sums = counts + more, sums + added
        history.append(np.array([[s // n for s in row] if n else old for n, row, old in zip(counts, sums, history[-1].tolist(), strict=True)], np.int64))
    return stored(own_distances(state, history[-1]), "clusters"), history[-1]


def own_distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster`` and the exact squared ``distance`` of each vector to the centroid of its cluster."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, own = _matrix(batch.column(1), centroids.shape[1]), batch.column(2).to_numpy()
            distance = np.zeros(len(own), np.int64)
            for j in np.unique(own):
                distance[own == j] = squared_distances(vectors[own == j], centroids[j])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = state.schema["vec_id"].dataType.simpleString()
    return state.select("vec_id", "vec", "cluster").mapInArrow(measured, f"vec_id {kind}, cluster int, distance long")


def with_inertia(clusters: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add to each vector the sum of squared distances over its cluster and over all, and its centroid's SHA-256.

    The digest is taken of the components as decimal integers joined by commas.
    """
    inertia = {r.cluster: r.total for r in clusters.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    total = sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(j, inertia.get(j, 0), total, digest) for j, digest in enumerate(digests)]
    named = clusters.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
