"""Dense grid blocks to cell rows.

A file scan yields a variable's grid as blocks: axis arrays plus a nested
array of values. Flattening is two ``posexplode`` calls with index lookups
into the axis arrays, all inside the JVM; a block whose shape disagrees with
its axes fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import ntz



def _shape_error(frames: DataFrame):
    lats, lons, cells = F.col("lats"), F.col("lons"), F.col("cells")
    bad_rows = F.size(cells) != F.size(lats)
    bad_cols = F.exists(cells, lambda row: row.isNotNull() & (F.size(row) != F.size(lons)))
    return F.coalesce(bad_rows | bad_cols, F.lit(False))


def flatten_frames(frames: DataFrame) -> DataFrame:
    """One row per block element: ``object_key, variable, time0, lat, lon, value``.

    Axis order is kept as stored. A NULL inner row gives NULL values; a block
    stored twice gives its rows twice.
    """
    checked = frames.withColumn(
        "__ok",
        F.when(
            _shape_error(frames),
            F.raise_error(
                F.concat(
                    F.lit("grid block shape does not match its axes: "),
                    F.col("object_key"),
                    F.lit(" "),
                    F.col("time0").cast("string"),
                )
            ),
        ).otherwise(F.lit(True)),
    )
    by_lat = checked.where(F.col("__ok")).select(
        "object_key",
        "variable",
        "time0",
        "lons",
        F.posexplode("lats").alias("i", "lat"),
        "cells",
    )
    return by_lat.select(
        "object_key",
        "variable",
        "time0",
        "lat",
        F.posexplode("lons").alias("j", "lon"),
        F.get(F.col("cells"), F.col("i")).alias("row"),
    ).select(
        "object_key",
        "variable",
        "time0",
        "lat",
        "lon",
        F.get(F.col("row"), F.col("j")).alias("value"),
    )


class MissingTimeSlice(LookupError):
    """A requested variable has no block at the requested time label."""


def time_slice(frames: DataFrame, time0: str, variables: Sequence[str] | None = None) -> DataFrame:
    """Blocks whose time equals ``time0`` exactly, flattened to cell rows.

    The label predicate reaches the Parquet scan. Every requested variable
    must have at least one block at the label, otherwise the job raises.
    """
    label = ntz(time0)
    at_label = frames.where(F.col("time0") == label)
    if variables is None:
        # Variable names: a handful per archive, whatever the grid size.
        wanted = sorted(r[0] for r in frames.select("variable").distinct().collect())
    else:
        wanted = list(variables)
    found = {r[0] for r in at_label.select("variable").distinct().collect()}
    missing = [v for v in wanted if v not in found]
    if missing:
        raise MissingTimeSlice(f"no block at time0={time0} for: {', '.join(missing)}")
    rows = flatten_frames(at_label.where(F.col("variable").isin(wanted)))
    return rows.select("variable", "time0", "lat", "lon", "value")


# One row per block element, axis values taken by position.
GRID_FLATTEN_SQL = """
SELECT object_key, variable, time0, lats[i] AS lat, lons[j] AS lon, cells[i][j] AS value
FROM grid_frames, generate_series(1, len(lats)) AS a(i), generate_series(1, len(lons)) AS b(j)
"""

# Cells of every block at exactly 2024-03-02 06:00:00.
TIME_SLICE_SELECT_SQL = """
SELECT variable, time0, lats[i] AS lat, lons[j] AS lon, cells[i][j] AS value
FROM grid_frames, generate_series(1, len(lats)) AS a(i), generate_series(1, len(lons)) AS b(j)
WHERE time0 = TIMESTAMP '2024-03-02 06:00:00'
"""
