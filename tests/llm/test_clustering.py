"""Clustering against a search through all centroids; all vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from paysentry.llm.clustering import Centroids, cluster_vectors


def _brute_force(rows, clusters, rounds, size, scale):
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    named = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), p) for i, p in points if i is not None)
    centres = [p for _, p in named[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = {}
        for _, p in points:
            members.setdefault(nearest(p)[1], []).append(p)
        centres = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c
                   for k, c in enumerate(centres)]
    return sorted((-1 if i is None else i, *reversed(nearest(p))) for i, p in points), centres


@pytest.mark.parametrize("clusters", [1, 7, 40])
def test_clusters(spark, clusters):
    rng = random.Random(clusters)
    rows = [(i, [rng.choice((-1.5, -0.5, 0.0, 0.26, 3.0)) for _ in range(3)]) for i in range(120)]
    rows += [(200, None), (201, []), (202, [1.0, 2.0]), (203, [1.0, None, 2.0]), (204, [float("nan"), 0.0, 0.0]),
             (205, [float("inf"), 0.0, 0.0]), (206, [1e30, 0.0, 0.0]), (None, [0.1, 0.2, 0.3]), (5, [0.1, 0.2, 0.3])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(3)
    usable = [r for r in rows if r[0] != 206]  # too far out for a 64-bit distance
    rows32 = [(i, [None if x is None else float(np.float32(x)) for x in v] if v else v) for i, v in usable]
    places, centres = cluster_vectors(frame, clusters=clusters, rounds=3, size=3, scale=4)
    found = sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in places.collect())
    expected, expected_centres = _brute_force(rows32, clusters, 3, 3, 4)
    assert found == expected
    assert centres.tolist() == expected_centres


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(frame)[0].count() == 0


def test_search_with_many_equal_distances():
    rng = np.random.default_rng(3)
    centres, vectors = rng.integers(-3, 4, (60, 2)), rng.integers(-5, 6, (500, 2))
    all_distances = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    best, distance = Centroids(centres).nearest(vectors)
    assert (best == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()
