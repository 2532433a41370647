"""Clustering of integer vectors around centroids that a vantage-point tree finds.

Every round builds a tree over the centroids and broadcasts it. A vector looks
for its nearest centroid best first: it opens the branch with the smallest
possible distance until no open branch can hold a centroid as near as the best
one found. Branches that could only draw level are opened too, so that ties go
to the smaller number. Distances are exact integers. Tasks send one sum per
centroid and component, so a centroid that most vectors share costs no more
than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.writers import stored

LEAF = 4  # centroids that a branch doesn't divide further
LARGEST = 1 << 27  # of a component; distances of up to 128 of these fit a long
_ROWS = 4096  # vectors compared at once


class Branch(NamedTuple):
    """Centroids compared when a branch is opened, and the branches below it.

    ``below`` has the number of each branch with the least and the greatest distance
    of its centroids from the first one here.
    """

    centroids: np.ndarray
    below: tuple[tuple[int, float, float], ...]


class VantagePointTree:
    """Finds the nearest of a few integer vectors."""

    def __init__(self, centroids: np.ndarray) -> None:
        self._centroids = centroids
        self._branches: list[Branch] = []
        self._add(np.arange(len(centroids)))

    def _add(self, members: np.ndarray) -> int:
        number = len(self._branches)
        self._branches.append(Branch(members, ()))
        if len(members) > LEAF:
            others = members[1:]
            away = np.sqrt(((self._centroids[others] - self._centroids[members[0]]) ** 2).sum(1))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            below = tuple((self._add(others[half]), away[half].min(), away[half].max()) for half in halves)
            self._branches[number] = Branch(members[:1], below)
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid and the squared distance."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self._centroids))
        least = np.full((len(vectors), len(self._branches)), np.inf)  # of the branches still open
        least[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            branch = least[searching].argmin(1)
            # A branch that starts exactly at the best distance may hold a smaller number.
            worth = least[searching, branch] <= np.sqrt(best[searching])
            searching, branch = searching[worth], branch[worth]
            for number in np.unique(branch):
                self._open(number, searching[branch == number], vectors, best, cluster, least)
        return cluster, best

    def _open(self, number: int, rows: np.ndarray, vectors, best, cluster, least) -> None:
        members, below = self._branches[number]
        own_least = least[rows, number]
        least[rows, number] = np.inf
        for member in members:
            distance = ((vectors[rows] - self._centroids[member]) ** 2).sum(1)
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (member < cluster[rows]))
            best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], member
        for branch, near, far in below:
            away = np.sqrt(distance)
            # Rounded down, as roots aren't exact.
            possible = np.maximum(away - far, near - away) - 1e-14 * (away + far)
            least[rows, branch] = np.maximum(own_least, possible)


def integer_vectors(vectors: DataFrame, length: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """``id_col, vector``: each component times ``scale``, rounded down.

    Vectors that are NULL, have another length or hold a component that is NULL or
    not finite are left out, and so are those with a result beyond
    :data:`LARGEST`, whose distances no long can hold.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = vectors.filter(F.coalesce((F.size(vector_col) == length) & usable, F.lit(False)))
    return kept.select(id_col, F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def hashed_first(vectors: DataFrame, count: int, seed: int, id_col: str) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest SHA-256 with the seed, in that order."""
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    first = vectors.select(ticket.alias("ticket"), "vector").orderBy("ticket", "vector").limit(count)
    return np.array([row.vector for row in first.collect()], np.int64)


def _in_blocks(batches: Iterable[pa.RecordBatch], tree: VantagePointTree) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for low in range(0, batch.num_rows, _ROWS):
            part = batch.slice(low, _ROWS)
            vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)
            yield part.column(0), vectors, *tree.nearest(vectors)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean of the vectors nearest to it, rounded down; one without vectors stays."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)  # the last column counts
        for _, own, cluster, _ in _in_blocks(batches, tree.value):
            for number in np.unique(cluster):
                members = own[cluster == number]
                sums[number, :-1] += members.sum(0)
                sums[number, -1] += len(members)
        cluster, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(sums[cluster, component])], names=["cluster", "component", "total"]
        )

    parts = vectors.mapInArrow(add_up, "cluster long, component long, total long")
    # One row per centroid and component.
    totals = parts.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in totals:
        sums[row.cluster, row.component] = row.total
    tree.unpersist()
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


def assign_clusters(vectors: DataFrame, centroids: np.ndarray, id_col: str) -> DataFrame:
    """``id_col, cluster, distance``: each vector's nearest centroid and the squared distance."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantagePointTree(centroids))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _in_blocks(batches, tree.value):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)], names=[id_col, "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, "vector").mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    length: int = 64,
    scale: float = 64.0,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Clusters vectors; returns ``id_col, cluster, distance`` and the final centroids.

    Vectors are made whole numbers by :func:`integer_vectors`, which names those
    that take no part. Repeated rows count as often as they occur. With fewer
    vectors than ``clusters`` each starts a cluster; an empty table gives no rows and
    no centroids. Ties go to the smaller cluster number. Other columns are ignored.
    """
    vectors = stored(integer_vectors(vectors, length, scale, id_col, vector_col), "integer_vectors")
    centroids = hashed_first(vectors, clusters, seed, id_col)
    if not len(centroids):
        none = vectors.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return none, np.empty((0, length), np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    return stored(assign_clusters(vectors, centroids, id_col), "clusters"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds ``cluster_inertia`` and ``inertia``, the distances summed per cluster and over all, and ``centroid_sha256``."""
    digests = F.array(*[F.lit(centroid_digest(c)) for c in centroids]).cast("array<string>")
    # One row per cluster.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.lit(assigned.agg(F.sum("distance")).first()[0]).cast("long")
    return assigned.join(F.broadcast(sums), "cluster").withColumns(
        {"inertia": total, "centroid_sha256": F.get(digests, F.col("cluster"))}
    )
