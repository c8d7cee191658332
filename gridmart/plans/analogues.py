"""Weather analogues: for every time step, the earlier pressure maps most like it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number
from gridmart.plans.pressure import MSLP, line_index

# One task compares this many time steps with as many others, over this many cells.
BLOCK_STEPS = 512
BLOCK_CELLS = 512
SUMS = "later int, earlier int, squares double, weight double"


def block_comparison(block_steps: int, block_cells: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function for grouped rows that compares all pairs of maps of two blocks of time steps.

    It returns their weighted squared differences, summed over one block of cells.
    """

    def block_sums(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, later_block, earlier_block = key
        blocks, places = rows["step"].to_numpy() // block_steps, rows["cell"].to_numpy() % block_cells
        weights = np.zeros(block_cells)
        weights[places] = rows["weight"]

        def maps(block: int) -> np.ndarray:
            inside = blocks == block
            table = np.full((block_steps, block_cells), np.nan)
            table[rows["step"].to_numpy()[inside] % block_steps, places[inside]] = rows["pressure"].to_numpy()[inside]
            return table

        later, earlier, found = maps(later_block), maps(earlier_block), []
        for number in np.flatnonzero(~np.isnan(later).all(axis=1)):
            before = earlier[:number] if later_block == earlier_block else earlier
            known = ~np.isnan(later[number])
            gaps = before[:, known] - later[number, known]
            both = ~np.isnan(gaps)
            weight = both @ weights[known]
            squares = np.square(np.where(both, gaps, 0)) @ weights[known]
            some = np.flatnonzero(both.any(axis=1))
            found.append(
                pd.DataFrame(
                    {
                        "later": np.full(len(some), later_block * block_steps + number),
                        "earlier": earlier_block * block_steps + some,
                        "squares": squares[some],
                        "weight": weight[some],
                    }
                )
            )
        return pd.concat(found) if found else pd.DataFrame({"later": [], "earlier": [], "squares": [], "weight": []})

    return block_sums


def weather_analogues(
    facts: DataFrame,
    analogues: int = 5,
    least_age_hours: int = 24,
    block_steps: int = BLOCK_STEPS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """``ts, rank, analogue_ts, difference``: the most similar pressure maps that are old enough.

    The difference of two maps is the root mean square of their pressure differences in Pa,
    weighted by the cells' areas, over the cells that both have a valid pressure for. Ties go
    to the earlier map.

    The search is exact. Each task holds one block of cells at two blocks of time steps, so
    its memory depends on neither the grid nor the length of the record. The work grows with
    the cells and with the square of the time steps.
    """
    steps, lats, lons = (line_index(facts, c) for c in ("ts", "lat", "lon"))
    n_blocks, n_lons = -(-steps.count() // block_steps), lons.count()
    cell = F.col("lat_idx").cast("long") * n_lons + F.col("lon_idx")
    valid = facts.where(is_number(MSLP)).join(steps, "ts").join(lats, "lat").join(lons, "lon")
    rows = valid.select(
        F.col("ts_idx").alias("step"),
        cell.alias("cell"),
        F.col(MSLP).cast("double").alias("pressure"),
        F.cos(F.radians("lat")).alias("weight"),
    )
    own, other = F.floor(F.col("step") / block_steps).cast("int"), F.col("other")
    blocks = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))))
    sums = (
        blocks.groupBy(
            F.floor(F.col("cell") / block_cells).alias("cells"),
            F.greatest(own, other).alias("later_block"),
            F.least(own, other).alias("earlier_block"),
        )
        .applyInPandas(block_comparison(block_steps, block_cells), SUMS)
        .groupBy("later", "earlier")
        .agg(F.sum("squares").alias("squares"), F.sum("weight").alias("weight"))
    )
    pairs = sums.join(steps.toDF("ts", "later"), "later").join(steps.toDF("analogue_ts", "earlier"), "earlier")
    old_enough = F.col("analogue_ts") <= F.col("ts") - F.make_dt_interval(hours=F.lit(least_age_hours))
    found = pairs.where(old_enough).withColumn("difference", F.round(F.sqrt(F.col("squares") / F.col("weight")), 3))
    nearest = Window.partitionBy("ts").orderBy("difference", "analogue_ts")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= analogues)
    return ranked.select("ts", "rank", "analogue_ts", "difference")


# The five most similar pressure maps that are at least a day older, from all pairs of maps.
WEATHER_ANALOGUES_SQL = """
WITH v AS (
  SELECT ts, lat, lon, air_pressure_at_mean_sea_level::DOUBLE AS p, cos(radians(lat)) AS w
  FROM weather_facts WHERE NOT isnan(air_pressure_at_mean_sea_level)),
d AS (
  SELECT a.ts, b.ts AS analogue_ts, round(sqrt(sum(a.w * pow(a.p - b.p, 2)) / sum(a.w)), 3) AS difference
  FROM v a JOIN v b ON a.lat = b.lat AND a.lon = b.lon AND b.ts <= a.ts - INTERVAL 24 HOUR GROUP BY ALL)
SELECT ts, row_number() OVER (PARTITION BY ts ORDER BY difference, analogue_ts)::INT AS rank, analogue_ts, difference
FROM d QUALIFY rank <= 5
"""
