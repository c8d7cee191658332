"""Leading patterns of sea-level pressure variability (empirical orthogonal functions).

They are the principal components of a matrix with a row per time step and a column per
cell, which may have any number of both. The matrix only ever meets narrow blocks of
vectors, in joins that add up its rows or its columns. Multiplying a block by the matrix
and its transpose turns it towards the leading patterns. All blocks so far span a small
space, and the best patterns in it come from sums over the cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number
from gridmart.plans.pressure import MSLP
from gridmart.session import stored

CELL = ("lat", "lon")
# Vectors in a block, and blocks at most.
BLOCK = 32
MOST_BLOCKS = 12
# A pattern is found when the matrix moves it by this share of its own variance at most.
TOLERANCE = 1e-4
# Directions that hold less than this share of a block's length are rounding errors.
RANK_TOLERANCE = 1e-12

BASIS = "lat double, lon double, basis array<double>"


def weighted_anomalies(facts: DataFrame) -> DataFrame:
    """``ts, lat, lon, x`` of every valid pressure: its anomaly times the root of the cell's relative area."""
    valid = facts.where(is_number(MSLP)).select("ts", *CELL, F.col(MSLP).cast("double").alias("p"))
    means = valid.groupBy(*CELL).agg(F.avg("p").alias("mean"))
    # Rounding must not turn the cosine at a pole negative.
    weight = F.sqrt(F.greatest(F.cos(F.radians("lat")), F.lit(0.0)))
    return valid.join(means, list(CELL)).select("ts", *CELL, ((F.col("p") - F.col("mean")) * weight).alias("x"))


def products(entries: DataFrame, block: DataFrame, on: tuple, to: tuple) -> DataFrame:
    """The matrix, or its transpose, times a block of vectors ``v0, v1, ...``."""
    names = [c for c in block.columns if c not in on]
    return entries.join(block, list(on)).groupBy(*to).agg(*[F.sum(F.col("x") * F.col(c)).alias(c) for c in names])


def inner_products(table: DataFrame) -> np.ndarray:
    """Inner products of all columns of ``basis`` and ``image``, added up over the cells."""

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                columns = np.hstack([np.stack(frame["basis"]), np.stack(frame["image"])])
                total = columns.T @ columns + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"sums": [total.reshape(-1)]})

    # The size of a part's sums depends on the number of vectors, not on that of the cells.
    parts = [np.array(r["sums"]) for r in table.select("basis", "image").mapInPandas(add, "sums array<double>").collect()]
    size = int(np.sqrt(len(parts[0])))
    return np.sum(parts, axis=0).reshape(size, size)


def combined(table: DataFrame, columns: list[str], weights: np.ndarray, schema: str) -> DataFrame:
    """``lat, lon`` and the columns' vectors combined by ``weights``."""

    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = np.hstack([np.stack(frame[c]) for c in columns]) @ weights
                yield pd.DataFrame({"lat": frame["lat"], "lon": frame["lon"], "basis": list(vectors)})

    return table.select(*CELL, *columns).mapInPandas(combine, schema)


def whitening(products: np.ndarray) -> np.ndarray:
    """Weights that turn vectors with these inner products into orthonormal ones, as many as they span."""
    scale = 1 / np.sqrt(np.maximum(np.diag(products), np.finfo(float).tiny))
    values, vectors = np.linalg.eigh(products * np.outer(scale, scale))
    kept = values > max(values.max() * RANK_TOLERANCE, 0)
    return scale[:, None] * vectors[:, kept] / np.sqrt(values[kept])


def pressure_modes(facts: DataFrame, modes: int = 5) -> DataFrame:
    """``mode, lat, lon, loading, explained_share`` of the leading patterns, by falling variance.

    A missing pressure counts as the cell's mean. The squared loadings of a mode sum to 1;
    its sign is free. There are no more modes than cells or time steps, and none if
    nothing varies.

    Only sums whose number depends on ``BLOCK`` and ``MOST_BLOCKS`` reach the driver.
    """
    spark = facts.sparkSession
    nothing = spark.createDataFrame([], "mode int, lat double, lon double, loading double, explained_share double")
    cells = stored(facts.select(*CELL).distinct(), "cells")
    modes = min(modes, cells.count(), facts.select("ts").distinct().count())
    entries = stored(weighted_anomalies(facts), "anomalies")
    total = entries.agg(F.sum(F.col("x") * F.col("x"))).first()[0]
    if not total:
        return nothing

    start = [F.xxhash64(*CELL, F.lit(i)) / F.lit(2.0**63) for i in range(BLOCK)]
    newest = cells.select(*CELL, F.array(*start).alias("basis"))
    table = None
    for number in range(1, MOST_BLOCKS + 1):
        width = len(newest.first()["basis"])
        names = [f"v{i}" for i in range(width)]
        newest = stored(newest, "block")
        block = newest.select(*CELL, *[F.col("basis")[i].alias(v) for i, v in enumerate(names)])
        by_time = stored(products(entries, block, CELL, ("ts",)), "by-time")
        by_cell = products(entries, by_time, ("ts",), CELL).select(*CELL, F.array(*names).alias("image"))
        # A cell without a valid pressure has no entries.
        image = F.coalesce("image", F.array(*[F.lit(0.0)] * width)).alias("image")
        grown = newest.join(by_cell, list(CELL), "left").select(*CELL, "basis", image)
        if table is not None:
            grown = table.join(grown.toDF(*CELL, "b", "i"), list(CELL)).select(
                *CELL, F.concat("basis", "b").alias("basis"), F.concat("image", "i").alias("image")
            )
        table = stored(grown, "space")

        sums = inner_products(table)
        size = len(sums) // 2
        own, across, images = sums[:size, :size], sums[:size, size:], sums[size:, size:]
        white = whitening(own)
        variance, turned = np.linalg.eigh(white.T @ (across + across.T) / 2 @ white)
        best = np.argsort(-variance)[:modes]
        variance, weights = variance[best], white @ turned[:, best]
        moved = np.einsum("ij,ik,kj->j", weights, images, weights) - variance**2
        settled = np.sqrt(np.maximum(moved, 0)) <= TOLERANCE * np.maximum(variance, TOLERANCE * total)
        # What the newest images add to the space so far.
        last = np.arange(size - width, size)
        away = np.zeros((2 * size, width))
        away[size + last, np.arange(width)] = 1
        away[:size] = -white @ (white.T @ across[:, last])
        left = away.T @ sums @ away
        lengths = np.diag(images)[last]
        fresh = np.diag(left) > RANK_TOLERANCE * lengths
        if settled.all() or not fresh.any():
            break
        away = away[:, fresh]
        newest = combined(table, ["basis", "image"], away @ whitening(left[np.ix_(fresh, fresh)]), BASIS)

    found = combined(table, ["basis"], weights, BASIS)
    shares = F.array(*[F.lit(float(max(v, 0) / total)) for v in variance])
    return found.select(*CELL, F.posexplode("basis").alias("place", "loading")).select(
        (F.col("place") + 1).alias("mode"), *CELL, "loading", F.get(shares, F.col("place")).alias("explained_share")
    )
