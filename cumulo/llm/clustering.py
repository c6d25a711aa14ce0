"""Clustering vectors around centroids, with bounds that spare most distances.

Every vector is stored with its cluster, its distance to that centroid and a lower
bound of its distance to all others. When centroids move, the bound must be loosened.
It loses the whole drift of a centroid only in the worst direction; but the members of
a cluster lie in a sphere around their old centroid, and in the plane through that
sphere's centre and the moved centroid's path, geometry says how much nearer any point
of the sphere can get. Only vectors whose bounds no longer settle the matter are
compared with all centroids.

Components are whole numbers, so distances and means are exact and do not depend on
how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.llm.staging import stored

SCALE = 1024
ROUNDS = 10
# Bounds are renewed once they leave more than this share of the vectors open.
RENEW_ABOVE = 0.25
_ARC_STEPS = 16
_SLACK = 1e-9
_STATE = "vec_id long, vector array<long>, cluster int, distance long, others double"


@dataclass
class Moves:
    """Centroids when bounds were stored, the radius of each cluster then, and centroids now."""

    before: np.ndarray
    radius: np.ndarray
    now: np.ndarray

    def nearer(self) -> np.ndarray:
        """How much nearer than before any member of cluster i can be to another centroid, by i."""
        out = np.zeros(len(self.now))
        for i in range(len(self.now)):
            for j in range(len(self.now)):
                if i != j:
                    out[i] = max(out[i], approach(self.before[i], self.radius[i], self.before[j], self.now[j]))
        return out


def approach(centre: np.ndarray, radius: float, start: np.ndarray, end: np.ndarray) -> float:
    """At most how much nearer ``end`` than ``start`` is to any point of a sphere.

    In the plane, a point is told by its place along the path from start to end and its
    height above it. The gain rises along the path and falls with the height, so it is
    largest on the sphere's lower front arc. The arc is taken in steps, each by its corner.
    """
    path = (end - start).astype(float)
    drift = np.linalg.norm(path)
    if not drift:
        return 0.0
    offset = (centre - start).astype(float)
    along = offset @ path / drift
    height = np.linalg.norm(offset - along * path / drift)
    angle = np.linspace(0, np.pi / 2, _ARC_STEPS + 1)
    front = along + radius * np.cos(angle[:-1])
    low = np.maximum(0, height - radius * np.sin(angle[1:]))
    gain = np.hypot(front, low) - np.hypot(front - drift, low)
    return float(np.clip(gain.max(), 0, drift)) + _SLACK * (1 + drift + radius + abs(along) + height)


def _squared(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first), its squared distance, and the distance of the next."""
    squares = np.stack([_squared(vectors, centroid) for centroid in centroids], axis=1)
    cluster, rows = squares.argmin(axis=1), np.arange(len(vectors))
    distance = squares[rows, cluster]
    squares[rows, cluster] = np.iinfo(np.int64).max
    return cluster, distance, np.sqrt(squares.min(axis=1).astype(float))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _assigned(batch: pa.RecordBatch, moves: Moves) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """The vectors of a batch with cluster, squared distance and bound for now, and how many were left open."""
    vectors = _matrix(batch.column("vector"), moves.now.shape[1])
    cluster = batch.column("cluster").to_numpy().copy()
    known = cluster >= 0
    distance = np.zeros(len(vectors), np.int64)
    for i in np.unique(cluster[known]):
        members = np.flatnonzero(cluster == i)
        distance[members] = _squared(vectors[members], moves.now[i])
    others = batch.column("others").to_numpy() - moves.nearer()[np.maximum(cluster, 0)]
    unclear = np.flatnonzero(~known | (np.sqrt(distance.astype(float)) * (1 + _SLACK) >= others))
    if len(unclear):
        cluster[unclear], distance[unclear], others[unclear] = nearest(vectors[unclear], moves.now)
    return vectors, cluster, distance, others, len(unclear)


def _totals(batches: Iterator[pa.RecordBatch], moves: Moves) -> Iterator[pa.RecordBatch]:
    """Members, sum of components, largest distance and vectors left open, by cluster and task."""
    count, width = moves.now.shape
    members, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
    unclear = 0
    for batch in batches:
        if len(batch):
            vectors, cluster, _, _, more = _assigned(batch, moves)
            unclear += more
            members += np.bincount(cluster, minlength=count)
            for i in np.unique(cluster):
                sums[i] += vectors[cluster == i].sum(axis=0)
    yield pa.record_batch({"cluster": pa.array(np.arange(count, dtype=np.int32)), "members": pa.array(members),
                           "unclear": pa.array(np.where(np.arange(count), 0, unclear)),
                           "total": pa.array(sums.tolist(), pa.list_(pa.int64()))})


def _renewed(batches: Iterator[pa.RecordBatch], moves: Moves) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            _, cluster, distance, others, _ = _assigned(batch, moves)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "vector": batch.column("vector"),
                                   "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance),
                                   "others": pa.array(others)})


def _renew(state: DataFrame, moves: Moves) -> tuple[DataFrame, np.ndarray]:
    """Store every vector's bounds for the present centroids; return the radius of each cluster too."""
    state = stored(state.mapInArrow(lambda batches: _renewed(batches, moves), _STATE), "clusters")
    radius = np.zeros(len(moves.now))
    for row in state.groupBy("cluster").agg(F.max("distance").alias("farthest")).collect():
        radius[row.cluster] = np.sqrt(float(row.farthest)) * (1 + _SLACK)
    return state, radius


def clusters(vectors: DataFrame, count: int = 8, size: int = 64, seed: int = 3, rounds: int = ROUNDS,
             key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to ``count`` centroids, which move to the mean of their vectors each round.

    Only vectors of exactly ``size`` components, none null or infinite, take part. A
    component x counts as floor(1024 * x) and must stay below 2^27 after that. The first
    centroids are the vectors with the smallest SHA-256 of ``<seed>:<key>``; with fewer
    vectors there are as many centroids. The mean is rounded down; a centroid without
    vectors stays. Of equally near centroids the first is taken. Repeated rows count
    each time; without any usable vector the result is empty.

    Returns a row for each vector (``vec_id``, ``cluster``, ``distance``, squared) and the
    centroids. Each round sends only sums by cluster to the driver.
    """
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.filter((F.size(vector) == size) & F.forall(vector, usable)).select(
        F.col(key).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(count).collect()
    state = rows.withColumns({"cluster": F.lit(-1), "distance": F.lit(0).cast("long"), "others": F.lit(0.0)})
    if not first:
        return state.select("vec_id", "cluster", "distance"), np.zeros((0, size), np.int64)
    now = np.array([row.vector for row in first], np.int64)
    state, radius = _renew(state, Moves(now, np.zeros(len(now)), now))
    before = now
    for _ in range(rounds):
        moves = Moves(before, radius, now)
        found = (state.mapInArrow(lambda batches: _totals(batches, moves), "cluster int, members long, unclear long, total array<long>")
                 .groupBy("cluster").agg(F.sum("members").alias("members"), F.sum("unclear").alias("unclear"),
                                         F.array(*(F.sum(F.col("total")[i]) for i in range(size))).alias("total")).collect())
        if sum(row.unclear for row in found) > RENEW_ABOVE * sum(row.members for row in found):
            state, radius = _renew(state, moves)
            before = now
        now = now.copy()
        for row in found:
            if row.members:
                now[row.cluster] = [total // row.members for total in row.total]
    state, _ = _renew(state, Moves(before, radius, now))
    return state.select("vec_id", "cluster", "distance"), now
