"""Climate statistics over the fact table and the decoded cells.

Per-cell statistics are grouped aggregates (partial aggregation keeps the
shuffle to one row per group and map task). Where a statistic must be set
beside every row (anomalies), a window over a bounded group (one cell and
hour of day) is used instead of a join back to the aggregate.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
as the inputs; the tests compare the DataFrame plans against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import hour_marks, in_box, is_number, is_valid, valid_or_null
from gridmart.operators.versions import current_version, distinct_rows
from gridmart.session import stored
from gridmart.settings import DEFAULT_BOX, FACT_KEY, FACT_MEASURES, WIND_COLUMNS, Box

T2M = "air_temperature_at_2_metres"
DEW = "dew_point_temperature_at_2_metres"
MSLP = "air_pressure_at_mean_sea_level"
MONTH = ("variable", "year", "month")


def _mean(c: str, fill_aware: bool = False):
    return F.avg(valid_or_null(c, fill_aware).cast("double"))


def cell_monthly_stats(facts: DataFrame) -> DataFrame:
    """Per cell and calendar month: temperature, pressure and 100 m wind statistics."""
    return facts.groupBy(
        "lat", "lon", F.year("ts").alias("year"), F.month("ts").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        _mean(T2M).alias("t2m_mean"),
        F.min(valid_or_null(T2M)).alias("t2m_min"),
        F.max(valid_or_null(T2M)).alias("t2m_max"),
        _mean(MSLP).alias("mslp_mean"),
        _mean("wind_speed_100m").alias("ws100_mean"),
        F.max(valid_or_null("wind_speed_100m")).alias("ws100_max"),
    )


CELL_MONTHLY_STATS_SQL = """
SELECT lat, lon, year(ts) AS year, month(ts) AS month, count(*) AS rows,
  avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_mean,
  min(air_temperature_at_2_metres) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_min,
  max(air_temperature_at_2_metres) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_max,
  avg(air_pressure_at_mean_sea_level::DOUBLE) FILTER (WHERE NOT isnan(air_pressure_at_mean_sea_level)) AS mslp_mean,
  avg(wind_speed_100m::DOUBLE) FILTER (WHERE NOT isnan(wind_speed_100m)) AS ws100_mean,
  max(wind_speed_100m) FILTER (WHERE NOT isnan(wind_speed_100m)) AS ws100_max
FROM weather_facts GROUP BY lat, lon, year(ts), month(ts)
"""


def daily_temperature_summary(facts: DataFrame) -> DataFrame:
    """Per cell and date of ``ts`` (as stored, no zone): 2 m temperature and dew point."""
    return facts.groupBy("lat", "lon", F.to_date("ts").alias("day")).agg(
        F.count(valid_or_null(T2M)).alias("t_steps"),
        F.min(valid_or_null(T2M)).alias("t_min"),
        F.max(valid_or_null(T2M)).alias("t_max"),
        _mean(T2M).alias("t_mean"),
        _mean(DEW).alias("dew_mean"),
    )


DAILY_TEMPERATURE_SUMMARY_SQL = """
SELECT lat, lon, ts::DATE AS day,
  count(*) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t_steps,
  min(air_temperature_at_2_metres) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t_min,
  max(air_temperature_at_2_metres) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t_max,
  avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t_mean,
  avg(dew_point_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(dew_point_temperature_at_2_metres)) AS dew_mean
FROM weather_facts GROUP BY lat, lon, ts::DATE
"""


def diurnal_cycle(facts: DataFrame) -> DataFrame:
    """Per cell and hour of day: mean 2 m temperature and 10 m wind speed."""
    return facts.groupBy("lat", "lon", F.hour("ts").alias("hour")).agg(
        F.count(valid_or_null(T2M)).alias("t2m_steps"),
        _mean(T2M).alias("t2m_mean"),
        _mean("wind_speed_10m").alias("ws10_mean"),
    )


DIURNAL_CYCLE_SQL = """
SELECT lat, lon, hour(ts) AS hour,
  count(*) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_steps,
  avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_mean,
  avg(wind_speed_10m::DOUBLE) FILTER (WHERE NOT isnan(wind_speed_10m)) AS ws10_mean
FROM weather_facts GROUP BY lat, lon, hour(ts)
"""


def box_mean_series(facts: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Cosine-of-latitude weighted mean 2 m temperature over the box, per time step."""
    t = valid_or_null(T2M).cast("double")
    w = F.when(t.isNotNull(), F.cos(F.radians(F.col("lat"))))
    return (
        facts.where(in_box(box))
        .groupBy("ts")
        .agg(
            F.count(t).alias("cells"),
            F.sum(w * t).alias("__wt"),
            F.sum(w).alias("__w"),
        )
        .select("ts", "cells", (F.col("__wt") / F.col("__w")).alias("weighted_mean_t2m"))
    )


BOX_MEAN_SERIES_SQL = """
SELECT ts,
  count(*) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS cells,
  sum(cos(radians(lat)) * air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres))
    / sum(cos(radians(lat))) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS weighted_mean_t2m
FROM weather_facts
WHERE lat BETWEEN -50 AND 10 AND lon BETWEEN 100 AND 150
GROUP BY ts
"""


def great_circle_km(lat1, lon1, lat2, lon2, radius_km: float = 6371.0088):
    """Haversine distance between two points given in degrees."""
    # Differences of degrees are exact on the grid, so cells equally far away tie.
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(F.abs(lat2 - lat1)), F.radians(F.abs(lon2 - lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_cell(facts: DataFrame, lat: float, lon: float) -> DataFrame:
    """The stored (lat, lon) nearest to a site; ties to smaller lat, then lon.

    Cells are first reduced to distinct pairs, then a top-1 (a per-partition
    top-k, not a global sort) picks the winner.
    """
    cells = facts.select("lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    ).distinct()
    dist = great_circle_km(F.lit(float(lat)), F.lit(float(lon)), F.col("lat"), F.col("lon"))
    return cells.withColumn("__d", dist).orderBy("__d", "lat", "lon").limit(1).drop("__d")


def point_series(facts: DataFrame, lat: float = -33.3, lon: float = 121.7) -> DataFrame:
    """Every row at the grid cell nearest to a site."""
    cell = stored(nearest_cell(facts, lat, lon), "nearest-cell")
    return facts.join(cell, ["lat", "lon"], "left_semi").select(
        "ts", "lat", "lon", T2M, "wind_speed_100m", "wind_direction_100m"
    )


def temperature_anomaly(facts: DataFrame) -> DataFrame:
    """2 m temperature minus the mean of the same cell and hour of day."""
    w = Window.partitionBy("lat", "lon", F.hour("ts"))
    baseline = F.avg(valid_or_null(T2M).cast("double")).over(w)
    return (
        facts.select(*FACT_KEY, T2M)
        .withColumn("__base", baseline)
        .where(is_number(T2M))
        .select(*FACT_KEY, (F.col(T2M).cast("double") - F.col("__base")).alias("anomaly"))
    )


TEMPERATURE_ANOMALY_SQL = """
WITH base AS (
  SELECT lat, lon, hour(ts) AS h,
    avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS b
  FROM weather_facts GROUP BY ALL)
SELECT f.ts, f.lat, f.lon, f.air_temperature_at_2_metres::DOUBLE - base.b AS anomaly
FROM weather_facts f JOIN base ON f.lat = base.lat AND f.lon = base.lon AND hour(f.ts) = base.h
WHERE NOT isnan(f.air_temperature_at_2_metres)
"""


def grid_coarsen(facts: DataFrame, block: float = 5.0) -> DataFrame:
    """Average temperature and pressure over square blocks of ``block`` degrees."""
    b = F.lit(float(block))
    return facts.groupBy(
        "ts",
        (F.floor(F.col("lat") / b) * b).cast("double").alias("block_lat"),
        (F.floor(F.col("lon") / b) * b).cast("double").alias("block_lon"),
    ).agg(
        F.count(F.lit(1)).alias("cells"),
        _mean(T2M).alias("t2m_mean"),
        _mean(MSLP).alias("mslp_mean"),
    )


GRID_COARSEN_SQL = """
SELECT ts, floor(lat / 5.0) * 5.0 AS block_lat, floor(lon / 5.0) * 5.0 AS block_lon, count(*) AS cells,
  avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_mean,
  avg(air_pressure_at_mean_sea_level::DOUBLE) FILTER (WHERE NOT isnan(air_pressure_at_mean_sea_level)) AS mslp_mean
FROM weather_facts GROUP BY ALL
"""


def month_over_month_change(facts: DataFrame) -> DataFrame:
    """Monthly mean 2 m temperature per cell against the previous calendar month.

    The monthly aggregate holds one row per cell and month, so the window
    that looks one row back only sees one cell's months.
    """
    monthly = facts.groupBy(
        "lat", "lon", F.year("ts").alias("year"), F.month("ts").alias("month")
    ).agg(_mean(T2M).alias("t2m_mean"))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("lat", "lon").orderBy(idx)
    prev_idx = F.lag(idx).over(w)
    prev_mean = F.lag("t2m_mean").over(w)
    return (
        monthly.select(
            "*",
            F.when(prev_idx == idx - 1, prev_mean).alias("prev_t2m_mean"),
        )
        .select(
            "lat",
            "lon",
            "year",
            "month",
            "t2m_mean",
            "prev_t2m_mean",
            (F.col("t2m_mean") - F.col("prev_t2m_mean")).alias("change"),
        )
    )


MONTH_OVER_MONTH_CHANGE_SQL = """
WITH m AS (
  SELECT lat, lon, year(ts) AS year, month(ts) AS month,
    avg(air_temperature_at_2_metres::DOUBLE) FILTER (WHERE NOT isnan(air_temperature_at_2_metres)) AS t2m_mean
  FROM weather_facts GROUP BY ALL)
SELECT a.lat, a.lon, a.year, a.month, a.t2m_mean, b.t2m_mean AS prev_t2m_mean, a.t2m_mean - b.t2m_mean AS change
FROM m a LEFT JOIN m b ON a.lat = b.lat AND a.lon = b.lon
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1
"""


def unpivot_measures(facts: DataFrame) -> DataFrame:
    """One row per fact row and measure column (eight variables plus four wind)."""
    return facts.unpivot(
        list(FACT_KEY), list(FACT_MEASURES + WIND_COLUMNS), "variable", "value"
    )


# Every fact row and measure column as a long row; NULL and NaN kept.
FACT_UNPIVOT_SQL = "\nUNION ALL\n".join(
    f"SELECT ts, lat, lon, '{m}' AS variable, {m} AS value FROM weather_facts"
    for m in FACT_MEASURES + WIND_COLUMNS
)

# Rows of the cell nearest (haversine) to -33.3, 121.7; ties to smaller lat, then lon.
POINT_SERIES_SQL = """
WITH c AS (SELECT DISTINCT lat, lon FROM weather_facts WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (
  SELECT lat, lon, asin(least(1.0, sqrt(
    pow(sin((radians(lat) - radians(-33.3)) / 2), 2)
    + cos(radians(-33.3)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(121.7)) / 2), 2)))) AS dist
  FROM c),
best AS (SELECT lat, lon FROM d ORDER BY dist, lat, lon LIMIT 1)
SELECT f.ts, f.lat, f.lon, f.air_temperature_at_2_metres, f.wind_speed_100m, f.wind_direction_100m
FROM weather_facts f JOIN best b ON f.lat = b.lat AND f.lon = b.lon
"""


def _current_distinct(cells: DataFrame, variables=None) -> DataFrame:
    if variables is not None:
        cells = cells.where(F.col("variable").isin(list(variables)))
    cur = current_version(cells).select("variable", "time0", "lat", "lon", "value")
    return distinct_rows(cur)


def frost_steps(cells: DataFrame, variable: str = T2M, freezing_k: float = 273.15) -> DataFrame:
    """Per cell and day: time steps below freezing, and the day's lowest valid value."""
    rows = _current_distinct(cells, [variable])
    v = F.col("value")
    frosty = is_valid(v) & (v.cast("double") < F.lit(freezing_k))
    return (
        rows.groupBy("lat", "lon", F.to_date("time0").alias("day"))
        .agg(
            F.count_if(frosty).alias("frost_steps"),
            F.min(F.when(is_valid(v), v)).alias("min_t2m"),
        )
        .where(F.col("frost_steps") > 0)
    )


def _monthly_means(rows: DataFrame, *more: Column) -> DataFrame:
    v = F.when(is_valid("value"), F.col("value"))
    return rows.groupBy(*MONTH, "lat", "lon").agg(
        F.count(v).alias("valid_steps"),
        F.avg(v.cast("double")).alias("mean_value"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        *more,
    )


def raw_monthly_means(cells: DataFrame) -> DataFrame:
    """Per variable, month and cell: valid steps, mean, minimum and maximum.

    Only in the months of a variable where some cell has several rows within an hour are
    rows compared, to leave out the repeated ones. All others are summed up where they are read.
    """
    month = [F.year("time0").alias("year"), F.month("time0").alias("month")]
    rows = current_version(cells).select("variable", *month, "time0", "lat", "lon", "value")
    means = stored(_monthly_means(rows, (F.count("*") > hour_marks("time0")).alias("unsure")), "monthly-means")
    # One row per variable and month.
    unsure = stored(means.where("unsure").select(*MONTH).distinct(), "unsure-months")
    compared = distinct_rows(rows.join(F.broadcast(unsure), list(MONTH), "left_semi"))
    certain = means.join(F.broadcast(unsure), list(MONTH), "left_anti").drop("unsure")
    return certain.unionByName(_monthly_means(compared))


RAW_MONTHLY_MEANS_SQL = """
WITH latest AS (SELECT object_key, max(published_at) AS p FROM cell_values GROUP BY 1),
cur AS (
  SELECT DISTINCT c.variable, c.time0, c.lat, c.lon, c.value
  FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p)
SELECT variable, year(time0) AS year, month(time0) AS month, lat, lon,
  count(*) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS valid_steps,
  avg(value::DOUBLE) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS mean_value,
  min(value) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS min_value,
  max(value) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS max_value
FROM cur GROUP BY ALL
"""

FROST_STEPS_SQL = """
WITH latest AS (SELECT object_key, max(published_at) AS p FROM cell_values GROUP BY 1),
cur AS (
  SELECT DISTINCT c.time0, c.lat, c.lon, c.value
  FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p
  WHERE c.variable = 'air_temperature_at_2_metres')
SELECT lat, lon, time0::DATE AS day,
  count(*) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30 AND value::DOUBLE < 273.15) AS frost_steps,
  min(value) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS min_t2m
FROM cur GROUP BY ALL
HAVING count(*) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30 AND value::DOUBLE < 273.15) > 0
"""


# Magnus coefficients over water (Alduchov and Eskridge, 1996): a, and b in degrees Celsius.
MAGNUS_A = 17.625
MAGNUS_B = 243.04


def relative_humidity(facts: DataFrame) -> DataFrame:
    """2 m relative humidity (percent) of every fact row, from temperature and dew point.

    RH = 100 * exp(a * Td / (b + Td)) / exp(a * T / (b + T)) with T and Td in
    degrees Celsius; NULL when either input is NULL or NaN. Rows where the dew
    point exceeds the temperature give more than 100 and are kept as they are.
    """
    t = F.col(T2M).cast("double") - F.lit(273.15)
    d = F.col(DEW).cast("double") - F.lit(273.15)
    a, b = F.lit(MAGNUS_A), F.lit(MAGNUS_B)
    rh = F.lit(100.0) * F.exp(a * d / (b + d) - a * t / (b + t))
    return facts.select(
        *FACT_KEY, F.when(is_number(T2M) & is_number(DEW), rh).alias("relative_humidity")
    )


RELATIVE_HUMIDITY_SQL = """
SELECT ts, lat, lon,
  CASE WHEN NOT isnan(air_temperature_at_2_metres) AND NOT isnan(dew_point_temperature_at_2_metres)
    THEN 100.0 * exp(17.625 * (dew_point_temperature_at_2_metres::DOUBLE - 273.15) / (243.04 + (dew_point_temperature_at_2_metres::DOUBLE - 273.15))
                   - 17.625 * (air_temperature_at_2_metres::DOUBLE - 273.15) / (243.04 + (air_temperature_at_2_metres::DOUBLE - 273.15)))
  END AS relative_humidity
FROM weather_facts
"""
