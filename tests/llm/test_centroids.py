"""Clusters equal a plain-Python version that compares every vector with every centroid."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cinelytics.llm.centroids import Centroids, cluster_vectors


def plainly(rows: list[tuple], clusters: int, length: int, scale: int = 64, rounds: int = 3) -> list[tuple]:
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, k, d in found if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), centroids[k]) for i, k, d in found)


@pytest.mark.parametrize("n, values", [(700, None), (300, (-0.02, 0.0, 0.02)), (5, None)])
def test_clusters_equal_plain_ones(spark, n, values):
    rng = random.Random(n)
    # Few distinct values make many ties and repeated vectors.
    rows = [(i, [rng.choice(values) if values else rng.gauss(i % 9, 1) for _ in range(6)]) for i in range(n)]
    rows += [(9001, None), (9002, []), (9003, [1.0] * 5), (9004, [1.0] * 5 + [None]), (9005, [1.0] * 5 + [math.nan]),
             (9006, [1.0] * 5 + [math.inf]), rows[0], rows[1]]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, point string, cluster int")
    got = [tuple(r) for r in cluster_vectors(df.repartition(4), length=6).collect()]
    assert sorted(got) == plainly(rows, 16, 6)


def test_search_of_many_centroids_equals_full_comparison():
    rng = np.random.default_rng(1)
    points = rng.integers(-9, 9, (300, 3))  # close together, so that many are equally near
    vectors = rng.integers(-12, 12, (4000, 3))
    found, distance = Centroids(points).nearest(vectors)
    every = ((vectors[:, None] - points[None]) ** 2).sum(2)
    assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []
