"""The wind layer of a zoomable map: mean wind per Web Mercator tile at every zoom level."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.plans.wind import WIND_RESOURCE_SUMMARY_SQL, wind_resource_summary

# Beyond this latitude the map's square ends.
LAST_LATITUDE = 85.0511
# Tiles of a zoom level lie in up to 2^BLOCK_ZOOM by 2^BLOCK_ZOOM folders.
BLOCK_ZOOM = 3
TILES = "x int, y int, cells long, mean_speed double, power_density double, zoom int, block int"


def wind_map_tiles(facts: DataFrame, first_zoom: int = 0, last_zoom: int = 8) -> DataFrame:
    """``zoom, x, y`` of every tile with a cell, its number of cells and their mean wind.

    ``x`` counts from the date line and ``y`` from the north. The finest level is summed from
    the cells and each other one from the four tiles below, so all levels hold the same cells.
    """
    wind = wind_resource_summary(facts).where(F.abs("lat") <= LAST_LATITUDE)
    size = 2.0**last_zoom
    lat = F.radians("lat")
    x = F.floor(F.pmod(F.col("lon") + 180, F.lit(360.0)) / 360 * size)
    y = F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.lit(math.pi)) / 2 * size)
    finest = wind.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(
        F.count("*").alias("cells"), F.sum("mean_speed").alias("speeds"), F.sum("power_density").alias("powers")
    )
    levels = [finest]
    for _ in range(last_zoom - first_zoom):
        parents = levels[-1].groupBy(F.shiftright("x", 1).alias("x"), F.shiftright("y", 1).alias("y"))
        levels.append(parents.agg(*[F.sum(c).alias(c) for c in ("cells", "speeds", "powers")]))
    numbered = [level.withColumn("zoom", F.lit(last_zoom - i)) for i, level in enumerate(levels)]
    return reduce(DataFrame.union, numbered).select(
        "zoom", "x", "y", "cells", (F.col("speeds") / F.col("cells")).alias("mean_speed"), (F.col("powers") / F.col("cells")).alias("power_density")
    )


def block_of(zoom, x, y):
    """Number of the folder that holds a tile, within its zoom level."""
    shift = F.greatest(zoom - BLOCK_ZOOM, F.lit(0))
    column, row = (F.floor(c / F.pow(F.lit(2.0), shift)).cast("int") for c in (x, y))
    return column * 2**BLOCK_ZOOM + row


def write_tiles(tiles: DataFrame, path: str) -> None:
    """Write tiles so that one of them can be read without the others' files."""
    placed = tiles.withColumn("block", block_of(F.col("zoom"), F.col("x"), F.col("y")))
    ordered = placed.repartitionByRange("zoom", "block", "x", "y").sortWithinPartitions("zoom", "block", "x", "y")
    ordered.write.partitionBy("zoom", "block").parquet(path)


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TILES).parquet(path).select("zoom", "x", "y", "cells", "mean_speed", "power_density", "block")


def read_tile(spark: SparkSession, path: str, zoom: int, x: int, y: int) -> DataFrame:
    """One tile, from the folder that its zoom level and place name."""
    shift = max(zoom - BLOCK_ZOOM, 0)
    block = (x >> shift) * 2**BLOCK_ZOOM + (y >> shift)
    return read_tiles(spark, path).where(f"zoom = {zoom} and block = {block} and x = {x} and y = {y}").drop("block")


# Each zoom level summed from the cells themselves.
WIND_MAP_TILES_SQL = f"""
WITH w AS ({WIND_RESOURCE_SUMMARY_SQL}),
z AS (SELECT unnest(generate_series(0, 8))::INT AS zoom),
t AS (
  SELECT zoom, mean_speed, power_density,
    floor((((lon + 180) % 360 + 360) % 360) / 360 * pow(2, zoom))::INT AS x,
    floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, zoom))::INT AS y
  FROM w, z WHERE abs(lat) <= 85.0511)
SELECT zoom, x, y, count(*) AS cells, avg(mean_speed) AS mean_speed, avg(power_density) AS power_density
FROM t GROUP BY zoom, x, y
"""
