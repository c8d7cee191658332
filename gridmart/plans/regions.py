"""Connected regions on the grid: wind storms in space and time, and areas for wind farms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number
from gridmart.operators.audits import LAND_SEA_MASK_SQL, land_sea_mask
from gridmart.operators.components import connected_components
from gridmart.plans.pressure import line_index
from gridmart.plans.wind import WIND_RESOURCE_SUMMARY_SQL, WS100, wind_resource_summary
from gridmart.session import stored

SIDES = ((0, 1), (1, 0))
# Half of the eight neighbours: each pair of cells meets once.
SIDES_AND_CORNERS = (*SIDES, (1, 1), (1, -1))


def touching(rows: DataFrame, node: str, offsets: tuple, same: tuple = ()) -> DataFrame:
    """``a`` and ``b``: the nodes of all rows that lie ``offsets`` apart on the grid lines.

    ``rows`` has ``lat_idx``, ``lon_idx`` and the columns ``same`` that both rows must share.
    """
    moves = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in offsets]))
    moved = rows.select(*same, "lat_idx", "lon_idx", F.col(node).alias("a"), moves.alias("move")).select(
        *same, (F.col("lat_idx") + F.col("move.i")).alias("lat_idx"), (F.col("lon_idx") + F.col("move.j")).alias("lon_idx"), "a"
    )
    there = rows.select(*same, "lat_idx", "lon_idx", F.col(node).alias("b"))
    return moved.join(there.hint("merge"), [*same, "lat_idx", "lon_idx"]).select("a", "b").distinct()


def with_region(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add ``region``, the smallest node connected to the row's own, which may be itself."""
    found = connected_components(links).withColumnRenamed("node", node)
    return rows.join(found.hint("merge"), node, "left").withColumn("region", F.coalesce("component", node)).drop("component")


def seconds(ts: str | Column) -> Column:
    """Seconds since 1970 of a time without a zone."""
    days = F.datediff(ts, F.lit("1970-01-01")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def storm_cells(facts: DataFrame, threshold: float = 15.0, step_hours: int = 3) -> DataFrame:
    """The cells that each wind storm hit: ``storm``, ``lat``, ``lon``, ``last_ts``, ``peak_speed``.

    A storm is a connected region of rows with at least ``threshold`` m/s. Rows touch if they
    are neighbours at the same time, corners included, or one step apart in the same cell.
    ``storm`` is the storm's first row by time, latitude and longitude.

    Unbroken runs of a cell are found first, so that only runs need to be connected.
    """
    stormy = facts.where(is_number(WS100) & (F.col(WS100) >= threshold)).select("ts", "lat", "lon", F.col(WS100).alias("speed"))
    by_time = Window.partitionBy("lat", "lon").orderBy("ts")
    goes_on = seconds("ts") - seconds(F.lag("ts").over(by_time)) == step_hours * 3600
    runs = stormy.withColumn("starts", F.when(~F.coalesce(goes_on, F.lit(False)), F.col("ts")))
    run = F.struct(F.last("starts", ignorenulls=True).over(by_time).alias("ts"), "lat", "lon")
    rows = runs.withColumn("run", run).drop("starts").join(line_index(facts, "lat"), "lat").join(line_index(facts, "lon"), "lon")
    rows = stored(rows, "stormy")
    whole = with_region(rows, "run", touching(rows, "run", SIDES_AND_CORNERS, ("ts",)))
    return whole.groupBy(F.col("region").alias("storm"), "lat", "lon").agg(
        F.max("ts").alias("last_ts"), F.max("speed").alias("peak_speed")
    )


def storm_summary(cells: DataFrame, step_hours: int = 3) -> DataFrame:
    """Start, end, duration, extent and greatest speed of each storm, from its cells.

    A storm has no gaps in time, so its steps follow from its start and end.
    """
    storms = cells.groupBy("storm").agg(
        F.max("last_ts").alias("end_ts"), F.count("*").alias("cells"), F.max("peak_speed").alias("peak_speed")
    )
    steps = (seconds("end_ts") - seconds("storm.ts")) / (step_hours * 3600) + 1
    start = [F.col(f"storm.{c}").alias(f"start_{c}") for c in ("ts", "lat", "lon")]
    return storms.select(*start, "end_ts", steps.cast("long").alias("steps"), "cells", "peak_speed")


def prospect_areas(facts: DataFrame, cells: DataFrame, least_density: float = 400.0) -> DataFrame:
    """Connected stretches of land with a mean wind power density of at least ``least_density`` W/m2.

    Cells touch at their sides, not at their corners. An area is named after its southernmost
    cell, the westernmost of these. The best cell has the greatest power density; of equal
    ones, the southernmost, then the westernmost.
    """
    land = land_sea_mask(cells).where("is_land").select("lat", "lon")
    windy = wind_resource_summary(facts).where(F.col("power_density") >= least_density)
    suitable = windy.join(land, ["lat", "lon"]).select("lat", "lon", "mean_speed", "power_density")
    placed = suitable.join(line_index(facts, "lat"), "lat").join(line_index(facts, "lon"), "lon")
    placed = stored(placed.withColumn("cell", F.struct("lat", "lon")), "prospects")
    whole = with_region(placed, "cell", touching(placed, "cell", SIDES))
    best = F.min(F.struct((-F.col("power_density")).alias("order"), "lat", "lon"))
    areas = whole.groupBy("region").agg(
        F.count("*").alias("cells"),
        F.avg("mean_speed").alias("mean_speed"),
        F.avg("power_density").alias("power_density"),
        best.alias("best"),
    )
    return areas.select(
        F.col("region.lat").alias("area_lat"),
        F.col("region.lon").alias("area_lon"),
        "cells",
        "mean_speed",
        "power_density",
        F.col("best.lat").alias("best_lat"),
        F.col("best.lon").alias("best_lon"),
    )


_LINES_SQL = """
la AS (SELECT lat, row_number() OVER (ORDER BY lat) AS i FROM (SELECT DISTINCT lat FROM weather_facts)),
lo AS (SELECT lon, row_number() OVER (ORDER BY lon) AS j FROM (SELECT DISTINCT lon FROM weather_facts))"""

# Storms of at least 15 m/s: everything that each stormy row reaches, named after the first row reached.
WIND_STORMS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
s AS (
  SELECT row_number() OVER (ORDER BY ts, lat, lon) AS id, ts, lat, lon, i, j, wind_speed_100m AS speed
  FROM weather_facts JOIN la USING (lat) JOIN lo USING (lon)
  WHERE wind_speed_100m >= 15 AND NOT isnan(wind_speed_100m)),
e AS (
  SELECT a.id AS a, b.id AS b FROM s a JOIN s b ON
    (a.ts = b.ts AND abs(a.i - b.i) <= 1 AND abs(a.j - b.j) <= 1)
    OR (a.i = b.i AND a.j = b.j AND (a.ts = b.ts + INTERVAL 3 HOUR OR b.ts = a.ts + INTERVAL 3 HOUR))),
r AS (SELECT id AS a, id AS b FROM s UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a),
m AS (SELECT a AS id, min(b) AS root FROM r GROUP BY a)
SELECT f.ts AS start_ts, f.lat AS start_lat, f.lon AS start_lon, max(s.ts) AS end_ts, count(DISTINCT s.ts) AS steps,
  count(DISTINCT (s.lat, s.lon)) AS cells, max(s.speed) AS peak_speed
FROM m JOIN s ON s.id = m.id JOIN s f ON f.id = m.root GROUP BY f.ts, f.lat, f.lon
"""

# Areas of land with at least 400 W/m2 whose cells touch at their sides.
PROSPECT_AREAS_SQL = f"""
WITH RECURSIVE {_LINES_SQL},
s AS (
  SELECT row_number() OVER (ORDER BY lat, lon) AS id, lat, lon, i, j, mean_speed, power_density
  FROM ({WIND_RESOURCE_SUMMARY_SQL}) JOIN ({LAND_SEA_MASK_SQL}) USING (lat, lon) JOIN la USING (lat) JOIN lo USING (lon)
  WHERE is_land AND power_density >= 400),
r AS (
  SELECT id AS a, id AS b, i, j FROM s
  UNION SELECT r.a, s.id, s.i, s.j FROM r JOIN s ON abs(r.i - s.i) + abs(r.j - s.j) = 1),
m AS (SELECT a AS id, min(b) AS root FROM r GROUP BY a),
k AS (
  SELECT root, s.*, row_number() OVER (PARTITION BY root ORDER BY power_density DESC, lat, lon) AS place FROM m JOIN s USING (id))
SELECT f.lat AS area_lat, f.lon AS area_lon, count(*) AS cells, avg(k.mean_speed) AS mean_speed,
  avg(k.power_density) AS power_density, max(k.lat) FILTER (WHERE place = 1) AS best_lat, max(k.lon) FILTER (WHERE place = 1) AS best_lon
FROM k JOIN s f ON f.id = k.root GROUP BY f.lat, f.lon
"""
