"""Centres of low pressure: strict local minima of sea-level pressure on the grid.

Each row sends its pressure to its up-to-eight neighbour positions (one
``explode`` of nine offsets, including itself), and one aggregate per target
position gathers the valid neighbours. That is a single shuffle of nine
narrow rows per input row, instead of eight self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number
from gridmart.session import stored

MSLP = "air_pressure_at_mean_sea_level"


def line_index(facts: DataFrame, column: str) -> DataFrame:
    """Each grid line's coordinate and its place in ascending order, from 0."""
    lines = facts.select(column).where(F.col(column).isNotNull()).distinct()
    # The window runs over one row per grid line, not over the facts.
    place = F.row_number().over(Window.orderBy(column)) - 1
    return stored(lines.withColumn(f"{column}_idx", place), f"{column}-lines")


def pressure_lows(facts: DataFrame, min_neighbours: int = 3) -> DataFrame:
    """Rows whose valid pressure is strictly below every one of at least three valid neighbours.

    Only the time, the two grid-line indexes, a self flag and the pressure
    travel through the nine-way spread; the coordinates are looked up again
    from the line indexes after the aggregate.
    """
    lat_idx = line_index(facts, "lat")
    lon_idx = line_index(facts, "lon")
    rows = (
        facts.select("ts", "lat", "lon", F.col(MSLP).alias("p"))
        .join(lat_idx, "lat")
        .join(lon_idx, "lon")
    )
    offsets = F.array(
        *[
            F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
            for di in (-1, 0, 1)
            for dj in (-1, 0, 1)
        ]
    )
    spread = rows.select("ts", "lat_idx", "lon_idx", "p", F.explode(offsets).alias("o")).select(
        "ts",
        (F.col("lat_idx") + F.col("o.di")).alias("lat_idx"),
        (F.col("lon_idx") + F.col("o.dj")).alias("lon_idx"),
        ((F.col("o.di") == 0) & (F.col("o.dj") == 0)).alias("self"),
        "p",
    )
    neighbour_p = F.when(~F.col("self") & is_number("p"), F.col("p"))
    gathered = spread.groupBy("ts", "lat_idx", "lon_idx").agg(
        F.min(F.when(F.col("self"), F.col("p"))).alias("pressure"),
        F.bool_or(F.col("self")).alias("present"),
        F.count(neighbour_p).alias("neighbours"),
        F.min(neighbour_p).alias("lowest_neighbour"),
    )
    lows = gathered.where(
        F.col("present")
        & is_number("pressure")
        & (F.col("neighbours") >= min_neighbours)
        & (F.col("pressure") < F.col("lowest_neighbour"))
    )
    return (
        lows.join(lat_idx, "lat_idx")
        .join(lon_idx, "lon_idx")
        .select("ts", "lat", "lon", "pressure", F.col("neighbours").cast("int"))
    )


# Strict local minima of valid pressure with at least three valid neighbours on the grid lines.
PRESSURE_LOWS_SQL = """
WITH la AS (SELECT lat, row_number() OVER (ORDER BY lat) AS i FROM (SELECT DISTINCT lat FROM weather_facts)),
lo AS (SELECT lon, row_number() OVER (ORDER BY lon) AS j FROM (SELECT DISTINCT lon FROM weather_facts)),
g AS (
  SELECT f.ts, f.lat, f.lon, la.i, lo.j, f.air_pressure_at_mean_sea_level AS p
  FROM weather_facts f JOIN la ON f.lat = la.lat JOIN lo ON f.lon = lo.lon),
nb AS (
  SELECT a.ts, a.lat, a.lon, a.p,
    count(b.p) FILTER (WHERE NOT isnan(b.p)) AS n, min(b.p) FILTER (WHERE NOT isnan(b.p)) AS lowest
  FROM g a JOIN g b ON a.ts = b.ts AND abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1
    AND NOT (a.i = b.i AND a.j = b.j)
  GROUP BY a.ts, a.lat, a.lon, a.p)
SELECT ts, lat, lon, p AS pressure, n::INT AS neighbours FROM nb
WHERE NOT isnan(p) AND n >= 3 AND p < lowest
"""
