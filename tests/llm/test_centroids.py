"""Centroid clustering against a plain version that measures every distance, on made-up vectors."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest

from gridmart.llm import centroids, jobs


def plain_clusters(rows, k: int, rounds: int, dimensions: int, scale: int, seed: int):
    """Every vector's cluster and distance, and the centroids, with nothing skipped."""
    points = [
        (i, [math.floor(scale * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    ids = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    middle = [list(v) for _, v in ids[:k]]

    def closest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        groups = [[] for _ in middle]
        for _, v in points:
            groups[closest(v)[1]].append(v)
        middle = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, middle, strict=True)]
    return sorted((i, *reversed(closest(v))) for i, v in points), middle


@pytest.mark.parametrize(("k", "dimensions", "scale"), [(8, 6, 1024), (20, 3, 4), (3, 1, 1)])
def test_clusters_match_every_distance(spark, k, dimensions, scale):
    rng = random.Random(k)
    rows = [(i, [float(np.float32(rng.gauss(i % 5, 0.7))) for _ in range(dimensions)]) for i in range(400)]
    odd = [None, [], [None] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions, [1.0] * (dimensions + 1)]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [rows[3], rows[3]]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, id int, cluster int")
    assigned, found = centroids.cluster_vectors(table.repartition(5), k, 5, dimensions, scale)
    expected, middle = plain_clusters(rows, k, 5, dimensions, scale, 3)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [r["centroid"] for r in found.orderBy("cluster").collect()] == middle


def test_search_finds_the_smaller_number_of_equal_centroids():
    middle = np.array([[5, 5], [0, 2], [2, 0], [5, 5], [-3, 3]])
    cluster, distance = centroids.nearest(np.array([[5, 5], [1, 1], [0, 0], [-9, 9]]), middle)
    assert cluster.tolist() == [0, 1, 1, 4] and distance.tolist() == [0, 2, 4, 72]


def test_few_vectors_and_none(spark):
    schema = "vec_id long, embedding array<float>"
    assigned, found = centroids.cluster_vectors(spark.createDataFrame([], schema), dimensions=2)
    assert assigned.count() == 0 and found.count() == 0
    rows = [(None, [1.0, 1.0]), (5, [0.0, 0.0]), (None, [1.0, 1.0])]
    assigned, found = centroids.cluster_vectors(spark.createDataFrame(rows, schema), dimensions=2, rounds=1)
    assert found.count() == 3 and assigned.where("distance = 0").count() == 3


def test_whole_table(spark, sf001):
    found = jobs.clustered_vectors(spark, sf001).toPandas()
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    expected, middle = plain_clusters(rows, 8, 10, 64, 1024, 3)
    assert sorted(zip(found["vec_id"], found["cluster"], found["distance"], strict=True)) == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    assert all(digests[c] == d for c, d in zip(found["cluster"], found["centroid_sha256"], strict=True))
    assert (found["inertia"] == found["distance"].sum()).all()
    assert (found.groupby("cluster")["distance"].sum() == found.groupby("cluster")["cluster_inertia"].first()).all()
