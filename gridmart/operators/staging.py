"""Staging: one month of one or more variables, current version, cut to the box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.columns import in_box, in_month
from gridmart.operators.versions import current_version, distinct_rows
from gridmart.settings import DEFAULT_BOX, FACT_VARIABLES, Box

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("variable", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("time0", T.TimestampNTZType()),
        T.StructField("value", T.FloatType()),
    ]
)


def month_scope(cells: DataFrame, variables: Sequence[str], year: int, month: int) -> DataFrame:
    """Cells of the given variables whose time falls in the month (predicates reach the scan)."""
    return cells.where(F.col("variable").isin(list(variables)) & in_month("time0", year, month))


def staged_cells(
    cells: DataFrame,
    variables: Sequence[str] = FACT_VARIABLES,
    year: int | None = None,
    month: int | None = None,
    box: Box | None = DEFAULT_BOX,
    as_of=None,
    distinct: bool = True,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Distinct current-version rows ``(variable, lat, lon, time0, value)``.

    With no month given, every month is staged at once (objects are monthly
    files, so each object's current version is still picked per month).
    Variable, month and box predicates reach the Parquet scan. Callers that
    aggregate per key anyway (assembly) pass ``distinct=False`` and save the
    extra shuffle, since repeats cannot change a per-key minimum.
    """
    if year is not None:
        scoped = month_scope(cells, variables, year, month)
    else:
        scoped = cells.where(F.col("variable").isin(list(variables)))
    current = current_version(scoped, as_of, latest)
    if box is not None:
        current = current.where(in_box(box))
    rows = current.select("variable", "lat", "lon", "time0", "value")
    return distinct_rows(rows) if distinct else rows


def stage_variable(
    cells: DataFrame,
    variable: str,
    year: int,
    month: int,
    box: Box = DEFAULT_BOX,
    as_of=None,
) -> DataFrame:
    """One variable's staging table: ``lat, lon, time0, {variable}``."""
    rows = staged_cells(cells, [variable], year, month, box, as_of)
    return rows.select("lat", "lon", "time0", F.col("value").alias(variable))


def staging_path(root: str, year: int, month: int, variable: str | None = None) -> str:
    base = f"{root.rstrip('/')}/staging/month={year:04d}-{month:02d}"
    return base if variable is None else f"{base}/variable={variable}"


def write_staging(staged: DataFrame, root: str, year: int, month: int) -> None:
    """Replace the month's staging tables, one folder per variable.

    The whole month folder is rewritten, so a variable that has no rows this
    time is left empty instead of keeping an earlier run's rows.
    """
    (
        staged.sortWithinPartitions("variable", "time0", "lon", "lat")
        .write.mode("overwrite")
        .partitionBy("variable")
        .parquet(staging_path(root, year, month))
    )


def write_variable_staging(table: DataFrame, root: str, year: int, month: int, variable: str) -> str:
    """Replace one variable's staging table for one month; returns its path."""
    path = staging_path(root, year, month, variable)
    table.sortWithinPartitions("time0", "lon", "lat").write.mode("overwrite").parquet(path)
    return path


def read_staging(spark: SparkSession, root: str, year: int, month: int) -> DataFrame:
    """The month's staged rows back from storage, typed, with ``variable``."""
    return spark.read.schema(STAGED_SCHEMA).parquet(staging_path(root, year, month))


# January 2024 staging table of the 2 m air temperature: current version, box, distinct rows.
STAGE_VARIABLE_SQL = """
WITH latest AS (
  SELECT object_key, max(published_at) AS p FROM cell_values
  WHERE variable = 'air_temperature_at_2_metres'
    AND time0 >= TIMESTAMP '2024-01-01 00:00:00' AND time0 < TIMESTAMP '2024-02-01 00:00:00'
  GROUP BY object_key)
SELECT DISTINCT c.lat, c.lon, c.time0, c.value AS air_temperature_at_2_metres
FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p
WHERE c.variable = 'air_temperature_at_2_metres'
  AND c.time0 >= TIMESTAMP '2024-01-01 00:00:00' AND c.time0 < TIMESTAMP '2024-02-01 00:00:00'
  AND c.lat BETWEEN -50 AND 10 AND c.lon BETWEEN 100 AND 150
"""


def staged_rows_sql(variables, first: str | None = None, end: str | None = None) -> str:
    """SQL for staged rows (variable, lat, lon, time0, value) of the default box, as a CTE body.

    ``first`` and ``end`` bound time0 as ``[first, end)``; without them every month counts.
    """
    names = ", ".join(f"'{v}'" for v in variables)
    window = f"AND time0 >= TIMESTAMP '{first}' AND time0 < TIMESTAMP '{end}'" if first else ""
    return f"""SELECT DISTINCT c.variable, c.lat, c.lon, c.time0, c.value
  FROM cell_values c
  JOIN (SELECT object_key, max(published_at) AS p FROM cell_values
        WHERE variable IN ({names}) {window} GROUP BY object_key) l
    ON c.object_key = l.object_key AND c.published_at = l.p
  WHERE c.variable IN ({names}) {window.replace('time0', 'c.time0')}
    AND c.lat BETWEEN -50 AND 10 AND c.lon BETWEEN 100 AND 150"""
