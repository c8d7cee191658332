"""Storm tracks: the pressure lows of successive time steps, linked where they belong together."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.plans.climate import great_circle_km
from gridmart.plans.pressure import PRESSURE_LOWS_SQL, pressure_lows
from gridmart.session import stored

EARTH_KM = 6371.0
LOW = ("ts", "lat", "lon")


def cube(lat: Column, lon: Column, side_km: float) -> Column:
    """The cube that a place lies in when space is cut into cubes.

    Places within ``side_km`` of each other lie in the same cube or in neighbouring ones,
    at the poles and across the date line too.
    """
    up, round_ = F.radians(lat), F.radians(lon)
    axes = (F.cos(up) * F.cos(round_), F.cos(up) * F.sin(round_), F.sin(up))
    return F.array(*[F.floor(a * F.lit(EARTH_KM / side_km)).cast("int") for a in axes])


def with_neighbours(cell: Column) -> Column:
    """A cube and the 26 around it."""
    moves = itertools.product((-1, 0, 1), repeat=3)
    return F.array(*[F.array(*[cell[axis] + step for axis, step in enumerate(move)]) for move in moves])


def low_links(lows: DataFrame, step_hours: float = 3, reach_km: float = 300) -> DataFrame:
    """``low`` and ``before`` of every pair of lows, one step apart, that choose each other.

    A low chooses the nearest low of the next step and of the one before; of equally near
    ones, that with the lower pressure, then the smaller latitude, then longitude. Only
    pairs within reach count, so a low is compared with those in the cubes around it.

    Tables of lows take up to a hundred times more memory than on disk, which Spark judges
    them by. Here and below they are therefore joined by sorting, and never broadcast.
    """
    place = F.struct(*LOW).alias("low")
    side = reach_km + 0.001
    earlier = lows.select(place, "pressure", F.explode(with_neighbours(cube(F.col("lat"), F.col("lon"), side))).alias("cube"))
    step = F.make_dt_interval(secs=F.lit(step_hours * 3600))
    earlier = earlier.withColumn("next_ts", F.col("low.ts") + step).toDF("before", "before_pressure", "cube", "next_ts")
    later = lows.select(place, "pressure", cube(F.col("lat"), F.col("lon"), side).alias("cube"), F.col("ts").alias("next_ts"))
    metres = F.round(1000 * great_circle_km(F.col("before.lat"), F.col("before.lon"), F.col("low.lat"), F.col("low.lon"), EARTH_KM))
    pairs = later.join(earlier.hint("merge"), ["next_ts", "cube"]).withColumn("metres", metres).where(F.col("metres") <= reach_km * 1000)
    by_successor = F.struct("metres", "pressure", "low.lat", "low.lon", "low")
    by_predecessor = F.struct("metres", "before_pressure", "before.lat", "before.lon", "before")
    successors = pairs.groupBy("before").agg(F.min(by_successor)["low"].alias("low"))
    predecessors = pairs.groupBy("low").agg(F.min(by_predecessor)["before"].alias("before"))
    return successors.join(predecessors.hint("merge"), ["low", "before"])


def first_of_chain(links: DataFrame) -> DataFrame:
    """``low`` and ``first``, the start of its chain, for every low that follows another.

    Every round doubles the number of steps that a low looks back, so a chain of a thousand
    steps takes ten of them.
    """
    known = stored(links.select("low", F.col("before").alias("first")), "chains")
    while True:
        further = known.select(F.col("low").alias("first"), F.col("first").alias("further"))
        joined = stored(known.join(further.hint("merge"), "first", "left"), "chains")
        if not joined.where("further is not null").limit(1).count():
            return known
        known = joined.select("low", F.coalesce("further", "first").alias("first"))


def storm_tracks(facts: DataFrame, step_hours: float = 3, reach_km: float = 300) -> DataFrame:
    """Start, end, number of steps and lowest pressure of every chain of linked lows.

    A low without links is a track of one step.
    """
    lows = stored(pressure_lows(facts).select(*LOW, "pressure"), "lows")
    firsts = first_of_chain(low_links(lows, step_hours, reach_km))
    whole = lows.withColumn("low", F.struct(*LOW)).join(firsts.hint("merge"), "low", "left")
    end = F.max(F.col("low"))
    tracks = whole.groupBy(F.coalesce("first", "low").alias("start")).agg(
        end.alias("end"), F.count("*").alias("steps"), F.min("pressure").alias("min_pressure")
    )
    places = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("start", "end") for c in LOW]
    return tracks.select(*places, "steps", "min_pressure")


# Chains of lows, three hours apart, that are each other's nearest within 300 km.
STORM_TRACKS_SQL = f"""
WITH RECURSIVE lows AS ({PRESSURE_LOWS_SQL}),
pairs AS (
  SELECT a.ts AS ats, a.lat AS alat, a.lon AS alon, a.pressure AS ap, b.ts AS bts, b.lat AS blat, b.lon AS blon, b.pressure AS bp,
    round(12742000 * asin(least(1, sqrt(pow(sin(radians(abs(b.lat - a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(abs(b.lon - a.lon)) / 2), 2))))) AS metres
  FROM lows a JOIN lows b ON b.ts = a.ts + INTERVAL 3 HOUR),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ats, alat, alon ORDER BY metres, bp, blat, blon) AS onward,
    row_number() OVER (PARTITION BY bts, blat, blon ORDER BY metres, ap, alat, alon) AS backward
  FROM pairs),
links AS (SELECT * FROM ranked WHERE onward = 1 AND backward = 1 AND metres <= 300000),
chain AS (
  SELECT ts AS sts, lat AS slat, lon AS slon, ts, lat, lon, pressure FROM lows l
  WHERE NOT EXISTS (SELECT 1 FROM links k WHERE k.bts = l.ts AND k.blat = l.lat AND k.blon = l.lon)
  UNION ALL
  SELECT c.sts, c.slat, c.slon, k.bts, k.blat, k.blon, k.bp
  FROM chain c JOIN links k ON k.ats = c.ts AND k.alat = c.lat AND k.alon = c.lon)
SELECT sts AS start_ts, slat AS start_lat, slon AS start_lon, max(ts) AS end_ts, arg_max(lat, ts) AS end_lat,
  arg_max(lon, ts) AS end_lon, count(*) AS steps, min(pressure) AS min_pressure
FROM chain GROUP BY sts, slat, slon
"""
