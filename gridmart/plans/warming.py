"""Long temperature records: trends per calendar month, and heat waves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number

T2M = "air_temperature_at_2_metres"
CELL = ("lat", "lon")


def temperature_trends(history: DataFrame) -> DataFrame:
    """Warming per decade of each cell and calendar month, with its standard error.

    Fits a line to the monthly means by least squares. The trend needs two years and the
    error three; years without a valid temperature are left out. The sums are taken around
    their means, so the level of the temperatures doesn't matter.
    """
    monthly = (
        history.where(is_number(T2M))
        .groupBy(*CELL, F.month("ts").alias("month"), F.year("ts").cast("double").alias("year"))
        .agg(F.avg(F.col(T2M).cast("double")).alias("mean"))
    )
    fits = monthly.groupBy(*CELL, "month").agg(
        F.count("*").alias("years"),
        F.regr_sxx("mean", "year").alias("sxx"),
        F.regr_sxy("mean", "year").alias("sxy"),
        F.regr_syy("mean", "year").alias("syy"),
    )
    years, sxx = F.col("years"), F.col("sxx")
    left = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / sxx, F.lit(0.0))
    return fits.select(
        *CELL,
        "month",
        "years",
        F.when(years >= 2, 10 * F.col("sxy") / sxx).alias("trend_per_decade"),
        F.when(years >= 3, 10 * F.sqrt(left / (years - 2) / sxx)).alias("std_error"),
    )


# Trend and standard error of the monthly mean temperature, from the residuals of the fitted line.
TEMPERATURE_TRENDS_SQL = """
WITH m AS (
  SELECT lat, lon, month(ts)::INT AS month, year(ts)::DOUBLE AS y, avg(air_temperature_at_2_metres::DOUBLE) AS t
  FROM temperature_history WHERE NOT isnan(air_temperature_at_2_metres) GROUP BY ALL),
f AS (
  SELECT lat, lon, month, count(*) AS years, regr_slope(t, y) AS slope, regr_intercept(t, y) AS base, regr_sxx(t, y) AS sxx
  FROM m GROUP BY lat, lon, month),
r AS (SELECT lat, lon, month, sum(pow(t - base - slope * y, 2)) AS sse FROM m JOIN f USING (lat, lon, month) GROUP BY ALL)
SELECT lat, lon, month, years, CASE WHEN years >= 2 THEN 10 * slope END AS trend_per_decade,
  CASE WHEN years >= 3 THEN 10 * sqrt(sse / (years - 2) / sxx) END AS std_error
FROM f JOIN r USING (lat, lon, month)
"""


def heat_wave_episodes(history: DataFrame, share: float = 0.9, shortest: int = 3) -> DataFrame:
    """Runs of at least ``shortest`` days that are hotter than usual for the cell and calendar day.

    A day's maximum must exceed the smallest maximum of that calendar day, over all years,
    that ``share`` of them don't exceed. Days without a valid temperature end a run.
    """
    daily = history.where(is_number(T2M)).groupBy(*CELL, F.to_date("ts").alias("day")).agg(F.max(T2M).alias("peak"))
    same_day = Window.partitionBy(*CELL, F.month("day"), F.dayofmonth("day"))
    ranked = daily.withColumn("rank", F.cume_dist().over(same_day.orderBy("peak")))
    usual = F.min(F.when(F.col("rank") >= share, F.col("peak"))).over(same_day)
    hot = ranked.withColumn("usual", usual).where("peak > usual")
    # Consecutive days keep the same distance to their place in the list of hot days.
    place = F.row_number().over(Window.partitionBy(*CELL).orderBy("day"))
    return (
        hot.withColumn("run", F.date_sub("day", place))
        .groupBy(*CELL, "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").alias("days"),
            F.max("peak").alias("peak_temperature"),
        )
        .where(F.col("days") >= shortest)
        .drop("run")
    )


# Runs of at least three days above the 90th percentile of the cell's maxima on the same calendar day.
HEAT_WAVE_EPISODES_SQL = """
WITH d AS (
  SELECT lat, lon, ts::DATE AS day, max(air_temperature_at_2_metres) AS peak
  FROM temperature_history WHERE NOT isnan(air_temperature_at_2_metres) GROUP BY ALL),
u AS (
  SELECT lat, lon, month(day) AS m, day(day) AS n, quantile_disc(peak, 0.9) AS usual FROM d GROUP BY ALL),
h AS (
  SELECT d.*, day - row_number() OVER (PARTITION BY lat, lon ORDER BY day)::INT AS run
  FROM d JOIN u USING (lat, lon) WHERE month(day) = m AND day(day) = n AND peak > usual)
SELECT lat, lon, min(day) AS start_day, max(day) AS end_day, count(*) AS days, max(peak) AS peak_temperature
FROM h GROUP BY lat, lon, run HAVING count(*) >= 3
"""


def typical_months(history: DataFrame) -> DataFrame:
    """A typical temperature series: for each cell and calendar month, the rows of its most typical year.

    That is the year whose daily means are spread most like those of all years: the mean gap
    between the two cumulative distributions, taken at the year's own days, is the smallest.
    Ties go to the earliest year. Only years with a valid mean on every day of the month can
    be chosen; a month without such a year has no rows.
    """
    month, year = F.month("day").alias("month"), F.year("day").alias("year")
    daily = (
        history.where(is_number(T2M))
        .groupBy(*CELL, F.to_date("ts").alias("day"))
        .agg(F.avg(F.col(T2M).cast("double")).alias("mean"))
        .select(*CELL, "day", month, year, "mean")
    )
    # A window holds one cell's days of one calendar month.
    over_all = F.cume_dist().over(Window.partitionBy(*CELL, "month").orderBy("mean"))
    within_year = F.cume_dist().over(Window.partitionBy(*CELL, "month", "year").orderBy("mean"))
    years = (
        daily.withColumn("gap", F.abs(over_all - within_year))
        .groupBy(*CELL, "month", "year")
        .agg(F.round(F.avg("gap"), 9).alias("distance"), F.count("*").alias("days"), F.max(F.day(F.last_day("day"))).alias("length"))
        .where("days = length")
    )
    chosen = years.groupBy(*CELL, "month").agg(F.min(F.struct("distance", "year"))["year"].alias("year"))
    dated = history.withColumn("month", F.month("ts")).withColumn("year", F.year("ts"))
    return dated.join(chosen, [*CELL, "month", "year"], "left_semi").select("ts", *CELL, T2M)


# Rows of the year whose daily means are spread most like all years', per cell and calendar month.
TYPICAL_MONTHS_SQL = """
WITH d AS (
  SELECT lat, lon, ts::DATE AS day, month(ts) AS m, year(ts) AS y, avg(air_temperature_at_2_metres::DOUBLE) AS t
  FROM temperature_history WHERE NOT isnan(air_temperature_at_2_metres) GROUP BY ALL),
g AS (
  SELECT *, cume_dist() OVER (PARTITION BY lat, lon, m ORDER BY t) AS f, cume_dist() OVER (PARTITION BY lat, lon, m, y ORDER BY t) AS g
  FROM d),
c AS (
  SELECT lat, lon, m, y, round(avg(abs(f - g)), 9) AS distance FROM g
  GROUP BY lat, lon, m, y HAVING count(*) = max(day(last_day(day)))),
k AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY lat, lon, m ORDER BY distance, y) = 1)
SELECT h.ts, h.lat, h.lon, h.air_temperature_at_2_metres
FROM temperature_history h JOIN k ON h.lat = k.lat AND h.lon = k.lon AND month(h.ts) = k.m AND year(h.ts) = k.y
"""
