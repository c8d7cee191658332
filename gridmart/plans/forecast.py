"""A day-ahead forecast of 100 m wind speed for every grid cell.

Weather systems pass in waves of several days, so the speeds of the last days before the
forecast is made tell where in the wave a cell is. A linear model over half-day means of
these speeds, taken as departures from the cell's usual speed, is learned from all cells.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number, is_valid, ntz
from gridmart.plans.wind import WS100
from gridmart.session import stored

CELL = ("lat", "lon")
# Half days before the forecast is made that the model sees.
HALF_DAYS = 12


def with_history(facts: DataFrame, usual: DataFrame, horizon_hours: float) -> DataFrame:
    """``ts, lat, lon, speed, usual`` and the departures ``h0, h1, ...`` of the half days before.

    ``h0`` ends one horizon before ``ts``, that moment included, so no feature knows
    anything later. A half day without a valid speed counts as usual.
    """
    seconds = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)")
    rows = facts.select("ts", *CELL, F.col(WS100).alias("speed"), seconds.alias("second")).join(usual, list(CELL), "left")
    valid = F.when(is_valid("speed"), F.col("speed").cast("double"))
    in_time = Window.partitionBy(*CELL).orderBy("second")
    horizon, half_day = int(horizon_hours * 3600), 12 * 3600
    usual_speed = F.coalesce("usual", F.lit(0.0))
    history = [
        F.coalesce(
            F.avg(valid).over(in_time.rangeBetween(-horizon - (i + 1) * half_day + 1, -horizon - i * half_day)) - usual_speed,
            F.lit(0.0),
        ).alias(f"h{i}")
        for i in range(HALF_DAYS)
    ]
    return rows.select("ts", *CELL, "speed", usual_speed.alias("usual"), *history)


def wind_speed_forecast(
    facts: DataFrame, horizon_hours: float = 24, split: datetime | str = "2023-12-28 00:00:00"
) -> DataFrame:
    """``ts, lat, lon, actual_speed, predicted_speed`` of every fact from ``split`` on.

    The model learns from earlier facts only. A prediction is never negative or missing: a
    cell without history gets its usual speed, and one that was not seen before the split
    the usual speed of all cells.
    """
    known = facts.where((F.col("ts") < ntz(split)) & is_valid(WS100))
    everywhere = known.agg(F.avg(F.col(WS100).cast("double"))).first()[0] or 0.0
    means = known.groupBy(*CELL).agg(F.avg(F.col(WS100).cast("double")).alias("mean"))
    # One row for each cell.
    cells = facts.select(*CELL).distinct().join(means, list(CELL), "left")
    usual = stored(cells.select(*CELL, F.coalesce("mean", F.lit(everywhere)).alias("usual")), "usual-speeds")
    rows = with_history(facts, usual, horizon_hours)

    features = VectorAssembler(inputCols=[f"h{i}" for i in range(HALF_DAYS)], outputCol="features")
    departure = (F.col("speed") - F.col("usual")).cast("double").alias("departure")
    lessons = features.transform(rows.where((F.col("ts") < ntz(split)) & is_valid("speed"))).select("features", departure)
    wanted = rows.where(F.col("ts") >= ntz(split))
    predicted = F.col("usual")
    if known.limit(2).count() == 2:
        model = LinearRegression(labelCol="departure", predictionCol="ahead", regParam=0.01, solver="normal").fit(lessons)
        wanted = model.transform(features.transform(wanted))
        predicted = F.when(is_number("ahead"), F.col("usual") + F.col("ahead")).otherwise(F.col("usual"))
    return wanted.select(
        "ts", *CELL, F.col("speed").alias("actual_speed"), F.greatest(predicted, F.lit(0.0)).alias("predicted_speed")
    )
