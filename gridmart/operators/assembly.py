"""Aligning variables on (time0, lat, lon) and deriving wind.

Instead of chaining one join per variable (one shuffle each), the staged
rows of all variables are grouped once on the key, with a conditional
aggregate per variable and a presence flag. With at most one value per
variable and key this returns the same rows as the inner join, in a single
shuffle whose groups hold at most a few rows each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import wind_direction, wind_speed
from gridmart.settings import (
    ARCHIVE_VARIABLES,
    FACT_COLUMNS,
    FACT_MEASURES,
    WIND_COLUMNS,
    WIND_HEIGHTS,
)


def align_variables(
    staged: DataFrame, variables: Sequence[str], require_all: bool
) -> DataFrame:
    """Long rows ``(variable, time0, lat, lon, value)`` to one wide row per key.

    A variable's column is NULL where it has no row. With ``require_all`` only
    keys present in every variable are kept (an inner join); without it, every
    key present in any variable is kept (a full outer join). Stored values,
    NaN and -0.0 included, pass through unchanged.
    """
    aggs = []
    for v in variables:
        is_v = F.col("variable") == F.lit(v)
        aggs.append(F.min(F.when(is_v, F.col("value"))).alias(v))
        if require_all:
            aggs.append(F.bool_or(is_v).alias(f"__has_{v}"))
    wide = (
        staged.where(F.col("variable").isin(list(variables)))
        .groupBy("time0", "lat", "lon")
        .agg(*aggs)
    )
    if require_all:
        present = None
        for v in variables:
            flag = F.col(f"__has_{v}")
            present = flag if present is None else present & flag
        wide = wide.where(present).drop(*[f"__has_{v}" for v in variables])
    return wide.select("time0", "lat", "lon", *variables)


def with_wind(df: DataFrame) -> DataFrame:
    """Add speed and direction at 10 m and 100 m from the U and V components."""
    cols = []
    for height, u, v in WIND_HEIGHTS:
        cols.append(wind_speed(u, v).alias(f"wind_speed_{height}"))
        cols.append(wind_direction(u, v).alias(f"wind_direction_{height}"))
    return df.select("*", *cols)


def wind_staging(staged: DataFrame) -> DataFrame:
    """Keys present in all four wind components, with derived speed and direction."""
    components = [c for _, u, v in WIND_HEIGHTS for c in (u, v)]
    wide = align_variables(staged, components, require_all=True)
    return with_wind(wide).select("time0", "lat", "lon", *WIND_COLUMNS)


def wide_assembly(staged: DataFrame) -> DataFrame:
    """Fifteen-column fact rows for keys present in all eight variables."""
    wide = align_variables(staged, FACT_MEASURES, require_all=True)
    return with_wind(wide).withColumnRenamed("time0", "ts").select(*FACT_COLUMNS)


def global_assembly(current_cells: DataFrame, variables: Sequence[str] = ARCHIVE_VARIABLES) -> DataFrame:
    """Every key present in any variable, whole grid, NULL where a variable lacks it."""
    return align_variables(
        current_cells.select("variable", "time0", "lat", "lon", "value"),
        variables,
        require_all=False,
    )


def _staged_sql(variables: Sequence[str], month_start: str, month_end: str, box: bool) -> str:
    names = ", ".join(f"'{v}'" for v in variables)
    box_cut = "AND c.lat BETWEEN -50 AND 10 AND c.lon BETWEEN 100 AND 150" if box else ""
    return f"""
latest AS (
  SELECT object_key, max(published_at) AS p FROM cell_values
  WHERE variable IN ({names}) AND time0 >= TIMESTAMP '{month_start}' AND time0 < TIMESTAMP '{month_end}'
  GROUP BY object_key),
s AS (
  SELECT DISTINCT c.variable, c.time0, c.lat, c.lon, c.value
  FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p
  WHERE c.variable IN ({names}) AND c.time0 >= TIMESTAMP '{month_start}' AND c.time0 < TIMESTAMP '{month_end}' {box_cut})"""


def _present_in_all_sql(variables: Sequence[str]) -> str:
    """January's current cells in the box, one row for each key that all the variables have."""
    names = ", ".join(f"'{v}'" for v in variables)
    columns = ",\n    ".join(f"any_value(value) FILTER (variable = '{v}') AS {v}" for v in variables)
    return f"""
WITH published AS (
  SELECT variable, time0, lat, lon, value
  FROM cell_values
  WHERE date_trunc('month', time0) = DATE '2024-01-01' AND variable IN ({names})
  QUALIFY published_at = max(published_at) OVER (PARTITION BY object_key)
), aligned AS (
  SELECT time0, lat, lon,
    {columns}
  FROM published
  WHERE lat BETWEEN -50 AND 10 AND lon BETWEEN 100 AND 150 AND time0 IS NOT NULL
  GROUP BY time0, lat, lon
  HAVING count(DISTINCT variable) = {len(variables)}
)"""


def _wind_sql(height: str, metres: int) -> str:
    u, v = (f"{way}_wind_at_{metres}_metres::DOUBLE" for way in ("eastward", "northward"))
    return f"""
  sqrt({u} ^ 2 + {v} ^ 2)::FLOAT AS wind_speed_{height},
  (180 + degrees(atan2({u} + 0.0, {v} + 0.0)))::FLOAT AS wind_direction_{height}"""


_WIND_SQL = f"{_wind_sql('10m', 10)},{_wind_sql('100m', 100)}"

# January 2024 fact rows: keys present in all eight variables, with the derived wind columns.
WIDE_ASSEMBLY_SQL = f"""{_present_in_all_sql(FACT_MEASURES)}
SELECT time0 AS ts, * EXCLUDE (time0),{_WIND_SQL}
FROM aligned
"""

# January 2024 wind staging rows: keys present in all four wind components.
WIND_STAGING_SQL = f"""{_present_in_all_sql([c for _, u, v in WIND_HEIGHTS for c in (u, v)])}
SELECT time0, lat, lon,{_WIND_SQL}
FROM aligned
"""

# January 2024, whole grid, all ten variables: every key of any variable, left-joined per variable.
GLOBAL_ASSEMBLY_SQL = (
    "WITH"
    + _staged_sql(ARCHIVE_VARIABLES, "2024-01-01 00:00:00", "2024-02-01 00:00:00", box=False)
    + ",\nk AS (SELECT DISTINCT time0, lat, lon FROM s)\nSELECT k.time0, k.lat, k.lon, "
    + ", ".join(f"t{i}.value AS {v}" for i, v in enumerate(ARCHIVE_VARIABLES))
    + "\nFROM k"
    + "".join(
        f"\n  LEFT JOIN (SELECT * FROM s WHERE variable = '{v}') t{i}"
        f" ON k.time0 = t{i}.time0 AND k.lat = t{i}.lat AND k.lon = t{i}.lon"
        for i, v in enumerate(ARCHIVE_VARIABLES)
    )
)
