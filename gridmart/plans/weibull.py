"""Weibull distributions of wind speed, as wind atlases and yield estimates use them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.functions.columns import is_number
from gridmart.plans.wind import WS100

FIT = StructType().add("shape", "double").add("scale", "double")


def fit_weibull(speeds: np.ndarray) -> tuple[float, float]:
    """Shape and scale under which positive speeds are most likely; NaN without two different ones.

    The logarithm of each speed is taken relative to the largest, so no power overflows.
    The shape's equation rises from minus infinity to a positive number, and Newton's
    steps are kept between the bounds found so far.
    """
    if not len(speeds) or speeds.min() == speeds.max():
        return np.nan, np.nan
    logs = np.log(speeds / speeds.max())
    mean = logs.mean()
    low, high, shape = 0.0, np.inf, 1.28 / logs.std()
    for _ in range(200):
        powers = np.exp(shape * logs)
        total, first = powers.sum(), (powers * logs).sum()
        value = first / total - 1 / shape - mean
        low, high = (shape, high) if value < 0 else (low, shape)
        slope = (powers * logs**2).sum() / total - (first / total) ** 2 + 1 / shape**2
        following = shape - value / slope
        if not low < following < high:
            following = (low + high) / 2 if np.isfinite(high) else 2 * shape
        if abs(following - shape) <= 1e-14 * shape:
            break
        shape = following
    return shape, speeds.max() * np.exp(shape * logs).mean() ** (1 / shape)


def weibull_wind_fit(facts: DataFrame) -> DataFrame:
    """Steps, calm steps and the fitted ``shape`` and ``scale`` (m/s) of every cell's 100 m wind speed.

    Speeds that are missing, infinite or negative don't count, and calm ones are left out
    of the fit. Shape and scale are NULL with fewer than two different speeds. A task holds
    one cell's speeds at a time in each row, whose number depends on the length of the record.
    """

    @F.pandas_udf(FIT)
    def fitted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for cells in batches:
            yield pd.DataFrame([fit_weibull(np.asarray(speeds)) for speeds in cells], columns=["shape", "scale"], dtype=float)

    speed = F.col(WS100).cast("double")
    valid = is_number(speed) & (speed >= 0) & (speed < float("inf"))
    cells = facts.groupBy("lat", "lon").agg(
        F.count_if(valid).alias("valid_steps"),
        F.count_if(valid & (speed == 0)).alias("calm_steps"),
        F.sort_array(F.collect_list(F.when(valid & (speed > 0), speed))).alias("speeds"),
    )
    fits = cells.select("lat", "lon", "valid_steps", "calm_steps", fitted("speeds").alias("fit"))
    return fits.select(
        "lat", "lon", "valid_steps", "calm_steps", *[F.nanvl(f"fit.{c}", F.lit(None).cast("double")).alias(c) for c in ("shape", "scale")]
    )
