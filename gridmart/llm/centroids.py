"""Exact k-means over integer vectors, its centroids searched outward from each vector's mean.

Centroids lie sorted by the mean of their components. A vector looks at the centroid
with the closest mean first and goes outward from there. Two vectors are at least as far
apart as their means and their deviations from these means are, so the search ends where
the means alone are too far apart, and passes over a centroid whose deviation is. What is
left is measured in whole numbers, so that results don't depend on how rows are dealt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import stored

# Squared distances of up to 512 such components fit into a long.
LARGEST_COMPONENT = 2**26
# Share of the vectors' size by which rounding can raise a bound at most.
ROUNDING = 1e-11


def whole_numbers(lists: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and ``floor(scale * x)`` of their components, one row per vector."""
    right = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
    flat = lists.filter(right).flatten().cast(pa.float64())
    values = np.floor(flat.to_numpy(zero_copy_only=False) * scale).reshape(-1, dimensions)
    usable = (np.abs(values) <= LARGEST_COMPONENT).all(axis=1)
    kept = np.flatnonzero(right.to_numpy(zero_copy_only=False))[usable]
    return kept, values[usable].astype(np.int64)


def spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's mean times the root of its length, and its distance from that mean."""
    mean = vectors.mean(axis=1, keepdims=True)
    return mean[:, 0] * np.sqrt(vectors.shape[1]), np.sqrt(((vectors - mean) ** 2).sum(axis=1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller one of two) and its squared distance."""
    own_mean, own_deviation = spread(vectors)
    mean, deviation = spread(centroids)
    order = np.argsort(mean, kind="stable")
    edged = np.concatenate(([-np.inf], mean[order], [np.inf]))
    above = np.searchsorted(mean[order], own_mean) + 1
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.full(len(vectors), len(centroids))
    slack = ROUNDING * (own_mean**2 + own_deviation**2 + (mean**2 + deviation**2).max(initial=0) + 1)
    searching = np.arange(len(vectors))
    while searching.size:
        down = own_mean[searching] - edged[below[searching]]
        up = edged[above[searching]] - own_mean[searching]
        gap = np.minimum(down, up) ** 2 - slack[searching]
        going = gap <= best[searching]
        going &= np.isfinite(gap)
        searching, goes_down, gap = searching[going], (down <= up)[going], gap[going]
        place = np.where(goes_down, below[searching], above[searching])
        below[searching] -= goes_down
        above[searching] += ~goes_down
        number = order[place - 1]
        close = gap + (own_deviation[searching] - deviation[number]) ** 2 <= best[searching]
        rows, number = searching[close], number[close]
        distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = distance[better], number[better]
    return chosen, best


def rows_of(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, dimensions)


def to_whole_numbers(dimensions: int, scale: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = whole_numbers(batch.column(1), dimensions, scale)
            offsets = np.arange(0, values.size + 1, dimensions, dtype=np.int32)
            vectors = pa.ListArray.from_arrays(offsets, values.reshape(-1))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(kept)), vectors], ["id", "vector"])

    return convert


def sum_clusters(centroids: np.ndarray) -> Callable:
    """One row for every cluster and component that a task has: their count and sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        sums, counts = np.zeros((k, dimensions), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            vectors = rows_of(batch, dimensions)
            cluster, _ = nearest(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(k), dimensions)),
                pa.array(np.tile(np.arange(dimensions), k)),
                pa.array(np.repeat(counts, dimensions)),
                pa.array(sums.reshape(-1)),
            ],
            ["cluster", "component", "members", "total"],
        )

    return add


def assign(centroids: np.ndarray) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(rows_of(batch, centroids.shape[1]), centroids)
            columns = [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return find


def cluster_vectors(
    vectors: DataFrame,
    k: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: int = 3,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Cluster vectors around ``k`` centroids.

    Returns ``vec_id, cluster, distance`` (squared, between whole numbers) for every vector
    that counts, and ``cluster, centroid`` for every centroid. Components become
    ``floor(scale * x)``. The first centroids are the vectors whose ids have the smallest
    SHA-256 with the seed; a null id comes last, and equal ids go by their vectors. Each
    round replaces a centroid by the rounded-down mean of its vectors; one without vectors
    stays as it is.

    A vector takes no part if it is null, has another number of components, or has one that
    is null, not finite or beyond ``LARGEST_COMPONENT`` after scaling. Repeated rows count
    each time. With fewer than ``k`` vectors there are fewer centroids, and none for an empty
    table. Other columns are ignored.

    A round sends the driver ``k`` times ``dimensions`` sums, however many vectors there are.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema[vec_id].dataType.simpleString()
    points = stored(
        vectors.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).mapInArrow(
            to_whole_numbers(dimensions, scale), f"id {id_type}, vector array<long>"
        ),
        "whole-vectors",
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], dtype=np.int64).reshape(-1, dimensions)
    for _ in range(rounds if first else 0):
        sums = points.mapInArrow(sum_clusters(centroids), "cluster long, component long, members long, total long")
        totals = sums.groupBy("cluster", "component").agg(F.sum("members").alias("members"), F.sum("total").alias("total"))
        centroids = centroids.copy()
        for cluster, component, members, total in totals.where("members > 0").collect():
            centroids[cluster, component] = total // members
    assigned = points.mapInArrow(assign(centroids), f"id {id_type}, cluster int, distance long")
    numbered = [(i, c.tolist()) for i, c in enumerate(centroids)]
    return (
        assigned.withColumnRenamed("id", vec_id),
        spark.createDataFrame(numbered, "cluster int, centroid array<long>"),
    )
