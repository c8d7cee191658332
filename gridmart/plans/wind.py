"""Wind-resource analyses at 100 m (and 10 m where shear needs it).

Grouped aggregates per cell, plus per-cell windows for the time-ordered
analyses (rolling means, episodes). A cell's time series is bounded by the
number of time steps, never by the size of the grid, so a window partitioned
by cell cannot gather an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number, valid_or_null
from gridmart.settings import FACT_KEY

WS100 = "wind_speed_100m"
WD100 = "wind_direction_100m"


def wind_rose(facts: DataFrame, sectors: int = 16, bin_width: float = 3.0, top_bin: int = 8) -> DataFrame:
    """Counts and shares of time steps per direction sector and speed class."""
    width = 360.0 / sectors
    d = F.col(WD100).cast("double")
    s = F.col(WS100).cast("double")
    sector = F.floor(F.pmod(d + F.lit(width / 2), F.lit(360.0)) / F.lit(width)).cast("int")
    speed_bin = F.least(F.floor(s / F.lit(bin_width)), F.lit(top_bin)).cast("int")
    counts = (
        facts.where(is_number(WS100) & is_number(WD100))
        .groupBy("lat", "lon", sector.alias("sector"), speed_bin.alias("speed_bin"))
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    per_cell = Window.partitionBy("lat", "lon")
    return counts.withColumn(
        "share", F.col("steps") / F.sum("steps").over(per_cell)
    )


WIND_ROSE_SQL = """
WITH v AS (
  SELECT lat, lon,
    floor(((wind_direction_100m::DOUBLE + 11.25) % 360) / 22.5)::INT AS sector,
    least(floor(wind_speed_100m::DOUBLE / 3), 8)::INT AS speed_bin
  FROM weather_facts WHERE NOT isnan(wind_speed_100m) AND NOT isnan(wind_direction_100m)),
c AS (SELECT lat, lon, sector, speed_bin, count(*) AS steps FROM v GROUP BY ALL)
SELECT lat, lon, sector, speed_bin, steps, steps / sum(steps) OVER (PARTITION BY lat, lon) AS share FROM c
"""


def wind_resource_summary(facts: DataFrame, air_density: float = 1.225) -> DataFrame:
    """Mean speed, mean wind power density and operating-range share per cell."""
    s = valid_or_null(WS100).cast("double")
    return (
        facts.where(is_number(WS100))
        .groupBy("lat", "lon")
        .agg(
            F.count(s).alias("valid_steps"),
            F.avg(s).alias("mean_speed"),
            F.avg(s * s * s).alias("mean_cubed_speed"),
            F.avg(F.when((s >= 3) & (s < 25), F.lit(1.0)).otherwise(F.lit(0.0))).alias(
                "operating_share"
            ),
        )
        .select(
            "lat",
            "lon",
            "valid_steps",
            "mean_speed",
            "mean_cubed_speed",
            (F.lit(0.5 * air_density) * F.col("mean_cubed_speed")).alias("power_density"),
            "operating_share",
        )
    )


WIND_RESOURCE_SUMMARY_SQL = """
SELECT lat, lon, count(*) AS valid_steps, avg(wind_speed_100m::DOUBLE) AS mean_speed,
  avg(wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE) AS mean_cubed_speed,
  0.6125 * avg(wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE) AS power_density,
  avg(CASE WHEN wind_speed_100m >= 3 AND wind_speed_100m < 25 THEN 1.0 ELSE 0.0 END) AS operating_share
FROM weather_facts WHERE NOT isnan(wind_speed_100m) GROUP BY lat, lon
"""


def top_windy_cells(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k cells with the highest mean 100 m speed, ranked 1..k without ties.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move; the rank is numbered over those k rows.
    """
    s = valid_or_null(WS100).cast("double")
    per_cell = (
        facts.groupBy("lat", "lon")
        .agg(F.avg(s).alias("mean_speed"), F.count(s).alias("valid_steps"))
        .where(F.col("valid_steps") > 0)
    )
    top = per_cell.orderBy(F.desc("mean_speed"), "lat", "lon").limit(k)
    w = Window.orderBy(F.desc("mean_speed"), "lat", "lon")
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "lat", "lon", "mean_speed", "valid_steps"
    )


TOP_WINDY_CELLS_SQL = """
SELECT row_number() OVER (ORDER BY mean_speed DESC, lat, lon)::INT AS rank, lat, lon, mean_speed, valid_steps
FROM (SELECT lat, lon, avg(wind_speed_100m::DOUBLE) AS mean_speed, count(*) AS valid_steps
      FROM weather_facts WHERE NOT isnan(wind_speed_100m) GROUP BY lat, lon)
ORDER BY mean_speed DESC, lat, lon LIMIT 10
"""


def wind_speed_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50, p90 of 100 m speed per cell (rank error below 1/accuracy)."""
    s = F.col(WS100)
    return (
        facts.where(is_number(WS100))
        .groupBy("lat", "lon")
        .agg(
            F.count(s).alias("valid_steps"),
            F.percentile_approx(s, [0.1, 0.5, 0.9], accuracy).alias("__q"),
        )
        .select(
            "lat",
            "lon",
            "valid_steps",
            F.col("__q")[0].alias("p10"),
            F.col("__q")[1].alias("p50"),
            F.col("__q")[2].alias("p90"),
        )
    )


def wind_shear(facts: DataFrame, height_ratio: float = 10.0) -> DataFrame:
    """Mean power-law shear exponent ln(v100 / v10) / ln(100 / 10) per cell."""
    s10, s100 = F.col("wind_speed_10m"), F.col("wind_speed_100m")
    ok = is_number(s10) & is_number(s100) & (s10 > 0) & (s100 > 0)
    alpha = F.log(s100.cast("double") / s10.cast("double")) / F.log(F.lit(float(height_ratio)))
    return (
        facts.where(ok)
        .groupBy("lat", "lon")
        .agg(F.count(F.lit(1)).alias("valid_steps"), F.avg(alpha).alias("mean_alpha"))
    )


WIND_SHEAR_SQL = """
SELECT lat, lon, count(*) AS valid_steps,
  avg(ln(wind_speed_100m::DOUBLE / wind_speed_10m::DOUBLE) / ln(10.0)) AS mean_alpha
FROM weather_facts
WHERE NOT isnan(wind_speed_10m) AND NOT isnan(wind_speed_100m) AND wind_speed_10m > 0 AND wind_speed_100m > 0
GROUP BY lat, lon
"""


def _micros(ts):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def rolling_24h_wind(facts: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing mean of 100 m speed over (ts - 24 h, ts] per cell, by time not row count."""
    span = hours * 3600 * 1_000_000
    w = (
        Window.partitionBy("lat", "lon")
        .orderBy(_micros(F.col("ts")))
        .rangeBetween(-(span - 1), 0)
    )
    s = valid_or_null(WS100).cast("double")
    return facts.select(
        *FACT_KEY,
        F.count(s).over(w).alias("valid_in_window"),
        F.avg(s).over(w).alias("mean_24h"),
    )


ROLLING_24H_WIND_SQL = """
SELECT a.ts, a.lat, a.lon,
  count(b.wind_speed_100m) FILTER (WHERE NOT isnan(b.wind_speed_100m)) AS valid_in_window,
  avg(b.wind_speed_100m::DOUBLE) FILTER (WHERE NOT isnan(b.wind_speed_100m)) AS mean_24h
FROM weather_facts a JOIN weather_facts b
  ON a.lat = b.lat AND a.lon = b.lon AND b.ts > a.ts - INTERVAL 24 HOURS AND b.ts <= a.ts
GROUP BY a.ts, a.lat, a.lon
"""


def high_wind_episodes(facts: DataFrame, threshold: float = 15.0, step_hours: int = 3) -> DataFrame:
    """Maximal runs of consecutive qualifying time steps per cell (gaps and islands).

    The previous row of the same cell decides whether a qualifying row
    continues an episode: it must qualify too and lie exactly one step
    earlier. A running sum of episode starts then numbers the episodes.
    """
    s = F.col(WS100)
    qual = is_number(s) & (s.cast("double") >= F.lit(float(threshold)))
    w = Window.partitionBy("lat", "lon").orderBy("ts")
    step = F.expr(f"INTERVAL {int(step_hours)} HOURS")
    flagged = facts.select("lat", "lon", "ts", s.alias("speed"), qual.alias("q"))
    prev_q = F.lag("q").over(w)
    prev_ts = F.lag("ts").over(w)
    starts = flagged.withColumn(
        "__start",
        F.when(
            F.col("q")
            & ~(F.coalesce(prev_q, F.lit(False)) & (prev_ts == F.col("ts") - step)),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    numbered = starts.withColumn(
        "__episode", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return (
        numbered.where(F.col("q"))
        .groupBy("lat", "lon", "__episode")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("steps"),
            F.max("speed").alias("peak_speed"),
        )
        .drop("__episode")
    )


def turbine_power(speed, cut_in: float = 3.0, rated: float = 12.0, cut_out: float = 25.0):
    """Share of rated power of a generic turbine at a hub-height speed (cubic ramp)."""
    s = speed.cast("double")
    ramp = (s * s * s - F.lit(cut_in**3)) / F.lit(rated**3 - cut_in**3)
    return (
        F.when((s < cut_in) | (s >= cut_out), F.lit(0.0))
        .when(s < rated, ramp)
        .otherwise(F.lit(1.0))
    )


def wind_capacity_factor(
    facts: DataFrame, cut_in: float = 3.0, rated: float = 12.0, cut_out: float = 25.0
) -> DataFrame:
    """Mean share of rated power per cell at 100 m, and the share of time at full load."""
    s = F.col(WS100)
    return (
        facts.where(is_number(WS100))
        .groupBy("lat", "lon")
        .agg(
            F.count(F.lit(1)).alias("valid_steps"),
            F.avg(turbine_power(s, cut_in, rated, cut_out)).alias("capacity_factor"),
            F.avg(F.when((s >= rated) & (s < cut_out), F.lit(1.0)).otherwise(F.lit(0.0))).alias(
                "full_load_share"
            ),
        )
    )


WIND_CAPACITY_FACTOR_SQL = """
SELECT lat, lon, count(*) AS valid_steps,
  avg(CASE WHEN wind_speed_100m < 3 OR wind_speed_100m >= 25 THEN 0.0
           WHEN wind_speed_100m < 12 THEN (wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE * wind_speed_100m::DOUBLE - 27.0) / (1728.0 - 27.0)
           ELSE 1.0 END) AS capacity_factor,
  avg(CASE WHEN wind_speed_100m >= 12 AND wind_speed_100m < 25 THEN 1.0 ELSE 0.0 END) AS full_load_share
FROM weather_facts WHERE NOT isnan(wind_speed_100m) GROUP BY lat, lon
"""


# Maximal runs of consecutive 3-hourly rows at or above 15 m/s per cell (gaps and islands).
HIGH_WIND_EPISODES_SQL = """
WITH r AS (
  SELECT lat, lon, ts, wind_speed_100m AS s,
    coalesce(NOT isnan(wind_speed_100m) AND wind_speed_100m >= 15, false) AS q
  FROM weather_facts),
w AS (
  SELECT *, lag(q) OVER (PARTITION BY lat, lon ORDER BY ts) AS pq,
    lag(ts) OVER (PARTITION BY lat, lon ORDER BY ts) AS pts
  FROM r),
st AS (
  SELECT *, sum(CASE WHEN q AND NOT (coalesce(pq, false) AND pts = ts - INTERVAL 3 HOURS) THEN 1 ELSE 0 END)
    OVER (PARTITION BY lat, lon ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM w)
SELECT lat, lon, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS steps, max(s) AS peak_speed
FROM st WHERE q GROUP BY lat, lon, e
"""
