"""Repair of a month's staged variables: gaps filled from the same cell's neighbours in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_valid, month_start, next_month, ntz
from gridmart.operators.staging import STAGED_SCHEMA, staged_rows_sql, write_staging
from gridmart.session import stored
from gridmart.settings import FACT_VARIABLES

SERIES = ("variable", "lat", "lon")


def seconds_since(start, time):
    return F.timestamp_diff("SECOND", start, time)


def time_gaps(staged: DataFrame, year: int, month: int, step_hours: int = 3) -> DataFrame:
    """``variable, time0, lat, lon, value`` of every step of the month without a valid value.

    A gap lies between two neighbouring valid values of its cell, and its value on the line
    between them. Where either is missing in the month, the value is NULL. Steps start at
    the month's first midnight, for each cell that a variable has any row for.

    Each series is sorted once; no full list of expected steps is built or joined.
    """
    begin, end = ntz(month_start(year, month)), ntz(month_start(*next_month(year, month)))
    step = step_hours * 3600
    # Seconds since the month began; the edges lie just outside the first and the last step.
    valid = staged.where(is_valid("value")).select(*SERIES, seconds_since(begin, F.col("time0")).alias("second"), F.col("value").cast("double"))
    edges = F.explode(F.array(F.lit(-1).cast("long"), seconds_since(begin, end)))
    outside = staged.select(*SERIES).distinct().select(*SERIES, edges.alias("second"), F.lit(None).cast("double").alias("value"))
    in_time = Window.partitionBy(*SERIES).orderBy("second")
    pairs = valid.union(outside).select(
        *SERIES, "second", "value", F.lead("second").over(in_time).alias("next_second"), F.lead("value").over(in_time).alias("next_value")
    )
    first = (F.floor(F.col("second") / step) + 1) * step
    last = (F.ceil(F.col("next_second") / step) - 1) * step
    gaps = pairs.where(first <= last).withColumn("at", F.explode(F.sequence(first, last, F.lit(step).cast("long"))))
    share = (F.col("at") - F.col("second")) / (F.col("next_second") - F.col("second"))
    value = F.col("value") + (F.col("next_value") - F.col("value")) * share
    time0 = begin + F.make_dt_interval(secs=F.col("at"))
    return gaps.select("variable", time0.alias("time0"), "lat", "lon", value.cast("float").alias("value"))


def repair_month(staged: DataFrame, root: str, year: int, month: int, step_hours: int = 3) -> DataFrame:
    """Write the month's staging tables with their gaps filled, and return all gaps.

    Valid rows stay as they are; gaps that can't be filled are left out of the tables.
    """
    staged = stored(staged.select(*STAGED_SCHEMA.names), "staged")
    gaps = stored(time_gaps(staged, year, month, step_hours), "gaps")
    filled = gaps.where("value is not null").select(*STAGED_SCHEMA.names)
    write_staging(staged.where(is_valid("value")).union(filled), root, year, month)
    return gaps


# February 2024: every expected step without a valid value, with its neighbours found by comparison.
GAP_FILLED_MONTH_SQL = f"""
WITH s AS ({staged_rows_sql(FACT_VARIABLES, "2024-02-01 00:00:00", "2024-03-01 00:00:00")}),
v AS (SELECT * FROM s WHERE NOT isnan(value) AND abs(value) < 1e30),
e AS (
  SELECT variable, lat, lon, t AS time0 FROM (SELECT DISTINCT variable, lat, lon FROM s),
    generate_series(TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-29 21:00:00', INTERVAL 3 HOUR) AS g(t)),
g AS (SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM v WHERE v.variable = e.variable AND v.lat = e.lat AND v.lon = e.lon AND v.time0 = e.time0)),
n AS (
  SELECT g.variable, g.time0, g.lat, g.lon,
    max(v.time0) FILTER (WHERE v.time0 < g.time0) AS t1, arg_max(v.value, v.time0) FILTER (WHERE v.time0 < g.time0) AS v1,
    min(v.time0) FILTER (WHERE v.time0 > g.time0) AS t2, arg_min(v.value, v.time0) FILTER (WHERE v.time0 > g.time0) AS v2
  FROM g LEFT JOIN v ON v.variable = g.variable AND v.lat = g.lat AND v.lon = g.lon GROUP BY ALL)
SELECT variable, time0, lat, lon,
  (v1::DOUBLE + (v2::DOUBLE - v1::DOUBLE) * (epoch(time0 - t1) / epoch(t2 - t1)))::FLOAT AS value FROM n
"""
