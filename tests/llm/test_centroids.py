"""Clusters against plain rounds over every centroid."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from flowmill.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, point string"


def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    mark = lambda i: (i is None, hashlib.sha256(f"2:{i}".encode()).hexdigest())
    now = [v for i, v in sorted(kept, key=lambda r: (mark(r[0]), r[1]))[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(now))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        now = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(now)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = {n: sum(d for _, m, d in found if m == n) for _, n, _ in found}
    name = lambda n: hashlib.sha256(",".join(map(str, now[n])).encode()).hexdigest()
    return sorted(((i, n, d, inertia[n], sum(inertia.values()), name(n)) for i, n, d in found), key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    found = [(i, [rng.gauss(i % 4, 0.6) for _ in range(6)], i, "x", None) for i in range(300)]
    found += [(1000 + i, [round(rng.gauss(0, 1)) / 2 for _ in range(6)], None, None, None) for i in range(150)]  # many ties
    return found + found[:3] + [(None, [0.5] * 6, 1, None, None), (1, None, 1, None, None), (2, [], 1, None, None),
                                (3, [1.0] * 5, 1, None, None), (4, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, None, None),
                                (5, [float("nan")] * 6, 1, None, None), (6, [float("inf")] * 6, 1, None, None)]


@pytest.mark.parametrize("clusters,rounds", [(12, 4), (1, 2), (40, 0)])
def test_clusters_equal_plain_rounds(spark, rows, clusters, rounds):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = centroids.cluster_vectors(frame, clusters, rounds, width=6)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_clusters(rows, clusters, rounds, 6)


def test_few_and_no_vectors(spark, rows):
    few = centroids.cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA), 12, 2, width=6).collect()
    assert sorted(r.distance for r in few) == [0, 0, 0]
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_finds_the_nearest_without_visiting_all():
    rng = np.random.default_rng(1)
    middles = rng.integers(-2000, 2000, (30, 8))
    points = middles[rng.integers(0, 30, 500)] + rng.integers(-9, 9, (500, 8))
    every = ((points[:, None] - middles[None]) ** 2).sum(2)
    nearest, distance = centroids.Orchard(middles).nearest(points)
    assert (nearest == every.argmin(1)).all() and (distance == every.min(1)).all()
    same = centroids.Orchard(np.array([[1, 1], [0, 0], [1, 1], [0, 0]])).nearest(np.array([[0, 0], [1, 1], [5, 5]]))
    assert same[0].tolist() == [1, 0, 0]
