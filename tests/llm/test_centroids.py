"""Centroid clustering against a comparison with all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from contrail.llm.centroids import VantagePointTree, cluster_vectors, with_inertia

KIND = "vec_id long, embedding array<double>, cluster string"


@pytest.mark.parametrize("count", [1, 3, 5, 16, 100])
def test_tree_finds_the_smallest_number_of_the_nearest(count):
    random = np.random.default_rng(count)
    # Few different values, so that many distances are equal and some centroids too.
    centroids = random.integers(-2, 3, (count, 3))
    vectors = random.integers(-3, 4, (500, 3))
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = VantagePointTree(centroids).nearest(vectors)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_tree_is_exact_for_large_numbers():
    random = np.random.default_rng(7)
    centroids = random.integers(-(1 << 27), 1 << 27, (40, 64))
    vectors = np.concatenate([centroids + random.integers(-1, 2, centroids.shape), random.integers(-(1 << 27), 1 << 27, (200, 64))])
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    cluster, distance = VantagePointTree(centroids).nearest(vectors)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def brute_force(rows, clusters, rounds):
    vectors = np.array([np.floor(np.array(v) * 64) for _, v in rows]).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), vectors[i].tolist()))
    centroids = vectors[order[:clusters]]
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        for number in np.unique(nearest):
            centroids[number] = vectors[nearest == number].sum(0) // (nearest == number).sum()
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    return [(i, *found) for (i, _), *found in zip(rows, distances.argmin(1).tolist(), distances.min(1).tolist(), strict=True)], centroids


def test_clusters_equal_a_comparison_with_all_centroids(spark):
    random = np.random.default_rng(5)
    good = [(i, v) for i, v in enumerate(random.standard_normal((900, 8)).tolist())]
    good += [(1000 + i, good[0][1]) for i in range(400)] + good[:50]  # a very common vector and repeated rows
    # Made up for the test: vectors that take no part.
    odd = [None, [], [1.0] * 7, [1.0] * 9, [*[1.0] * 7, None], [*[1.0] * 7, float("nan")], [*[1.0] * 7, float("inf")], [1e300] * 8]
    table = spark.createDataFrame([(i, v, "own") for i, v in good + [(5000, v) for v in odd]], KIND).repartition(5)
    found, centroids = cluster_vectors(table, clusters=6, rounds=3, length=8)
    want, want_centroids = brute_force(good, 6, 3)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert (centroids == want_centroids).all()
    totals = with_inertia(found, centroids).toPandas()
    assert len(totals) == len(good) and (totals["inertia"] == totals["distance"].sum()).all()
    assert (totals["cluster_inertia"] == totals.groupby("cluster")["distance"].transform("sum")).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "own"), (None, [0.5, 1.0], None)], KIND)
    found, centroids = cluster_vectors(table, length=2)
    assert {tuple(row) for row in found.collect()} == {(1, 0, 0), (None, 0, 0)} and len(centroids) == 2
    found, centroids = cluster_vectors(table.filter("false"), length=2)
    assert with_inertia(found, centroids).count() == 0 and len(centroids) == 0
