"""Audits of decoded files and of the fact table.

Each audit is a grouped aggregate (partial on the map side, so a hot file
version or variable never lands whole in one task) or a narrow filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import (
    hour_marks,
    is_fill,
    is_negative_zero,
    is_number,
    is_valid,
    same_value,
    wind_direction,
    wind_speed,
)
from gridmart.operators.versions import current_version
from gridmart.session import stored
from gridmart.settings import FACT_KEY, FACT_VARIABLES, WIND_HEIGHTS

VERSION = ("object_key", "published_at")
CELL = ("variable", "time0", "lat", "lon")


def missing_value_report(cells: DataFrame) -> DataFrame:
    """Per file version: rows, NaN, NULL, fill and negative-zero counts."""
    v = F.col("value")
    return cells.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNotNull() & F.isnan(v)).alias("nan_values"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(is_fill(v)).alias("fill_values"),
        F.count_if(is_negative_zero(v)).alias("negative_zeros"),
    )


def duplicate_row_report(cells: DataFrame) -> DataFrame:
    """Per file version: rows, distinct rows, repeats and keys with conflicting values.

    Versions in which no cell has several rows within an hour have no repeats, which is
    seen from a few numbers per cell and month. Only the rows of the others are compared.
    """
    by_cell = cells.groupBy(*VERSION, "variable", F.year("time0"), F.month("time0"), "lat", "lon").agg(
        F.count("*").alias("rows"), hour_marks("time0").alias("hours")
    )
    # One row per file version.
    versions = stored(
        by_cell.groupBy(*VERSION).agg(F.sum("rows").alias("rows"), F.bool_or(F.col("rows") > F.col("hours")).alias("unsure")),
        "versions",
    )
    unsure = F.broadcast(versions.where("unsure").select(*VERSION))
    none = F.lit(0).cast("long")
    certain = versions.where("NOT unsure").select(
        *VERSION, "rows", F.col("rows").alias("distinct_rows"), none.alias("repeated_rows"), none.alias("conflicting_keys")
    )
    return certain.unionByName(_compared_rows(cells.join(unsure, list(VERSION), "left_semi")))


def _compared_rows(cells: DataFrame) -> DataFrame:
    """The report from three aggregation levels: exact rows, then keys, then versions.

    Keys count their distinct values, NaN equal to NaN and NULL one value of its own.
    """
    exact = cells.groupBy(*VERSION, *CELL, "value").agg(F.count(F.lit(1)).alias("copies"))
    keys = exact.groupBy(*VERSION, *CELL).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("values")
    )
    return (
        keys.groupBy(*VERSION)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("values").alias("distinct_rows"),
            F.count_if(F.col("values") >= 2).alias("conflicting_keys"),
        )
        .select(
            *VERSION,
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "conflicting_keys",
        )
    )


def publication_revisions(cells: DataFrame) -> DataFrame:
    """Cells whose value in the earliest publication differs from the latest one.

    Only the rows of files that were published more than once are compared.
    """
    files = cells.groupBy("object_key").agg(F.min("published_at").alias("first"), F.max("published_at").alias("last"))
    again = stored(files.where("first < last").select("object_key"), "published-again")
    per_key = cells.join(again, "object_key", "left_semi").groupBy("object_key", *CELL).agg(
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.min_by("value", "published_at").alias("first_value"),
        F.max_by("value", "published_at").alias("last_value"),
    )
    return per_key.where(
        (F.col("first_published") < F.col("last_published"))
        & ~same_value(F.col("first_value"), F.col("last_value"))
    ).select(
        *CELL, "first_published", "first_value", "last_published", "last_value"
    )


def file_versions(cells: DataFrame, listing: DataFrame) -> DataFrame:
    """Publications per decoded file, and whether the listing points at the latest."""
    per_version = cells.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("rows"))
    per_object = per_version.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        F.max_by("rows", "published_at").alias("latest_rows"),
    )
    listed = listing.groupBy("object_key").agg(
        F.max("last_modified").alias("listed_last_modified")
    )
    return per_object.join(listed, "object_key", "left").select(
        "object_key",
        "versions",
        "first_published",
        "last_published",
        "latest_rows",
        "listed_last_modified",
        F.coalesce(
            F.col("listed_last_modified") == F.col("last_published"), F.lit(False)
        ).alias("listing_current"),
    )


_MONTH_OF_KEY = r"^(\d{4})/(\d{1,2})/data/[^/]+\.nc$"


def time_axis_gaps(cells: DataFrame, step_hours: int = 3) -> DataFrame:
    """Expected time steps missing from each object's current version.

    Present times are reduced to one row per (object, time) before the
    anti-join, and the expected axis is generated per object with
    ``sequence``, so neither side grows with the grid.
    """
    current = current_version(cells)
    present = current.groupBy("object_key", "time0").agg(F.min("variable").alias("variable"))
    objects = present.groupBy("object_key").agg(F.min("variable").alias("variable"))
    year = F.regexp_extract("object_key", _MONTH_OF_KEY, 1)
    month = F.regexp_extract("object_key", _MONTH_OF_KEY, 2)
    start = F.make_timestamp_ntz(
        year.cast("int"), month.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )
    step = F.expr(f"INTERVAL {int(step_hours)} HOURS")
    end = F.add_months(start.cast("date"), 1).cast("timestamp_ntz") - step
    expected = (
        objects.where(year != "")
        .select("object_key", "variable", F.explode(F.sequence(start, end, step)).alias("time0"))
    )
    return expected.join(
        present.select("object_key", "time0"), ["object_key", "time0"], "left_anti"
    ).select("object_key", "variable", "time0")


def grid_completeness(cells: DataFrame) -> DataFrame:
    """Time steps of an object's current version that lack some lattice cells."""
    current = current_version(cells).select("object_key", "time0", "lat", "lon")
    lattice = current.groupBy("object_key").agg(
        (F.count_distinct("lat") * F.count_distinct("lon")).alias("cells_expected")
    )
    present = (
        current.distinct()
        .groupBy("object_key", "time0")
        .agg(F.count(F.lit(1)).alias("cells_present"))
    )
    return (
        present.join(lattice, "object_key")
        .where(F.col("cells_present") < F.col("cells_expected"))
        .select("object_key", "time0", "cells_present", "cells_expected")
    )


def land_sea_mask(cells: DataFrame, variable: str = "sea_surface_temperature") -> DataFrame:
    """A cell with no valid sea temperature at any time step is land."""
    sst = cells.where(F.col("variable") == variable)
    return sst.groupBy("lat", "lon").agg(
        F.count_distinct(F.when(is_valid("value"), F.col("time0"))).alias("sea_steps")
    ).select("lat", "lon", "sea_steps", (F.col("sea_steps") == 0).alias("is_land"))


def approx_distinct_keys(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct grid keys per variable.

    -0.0 is folded onto 0.0 before hashing, so equal coordinates count once.
    """
    def folded(c: str):
        return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c))

    key = F.struct(F.col("time0"), folded("lat"), folded("lon"))
    return cells.groupBy("variable").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).cast("long").alias("approx_keys"),
    )


def fact_key_audit(facts: DataFrame) -> DataFrame:
    """Keys stored more than once, and keys with a NULL component."""
    has_null = F.col("ts").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    return (
        facts.groupBy(*FACT_KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | has_null)
    )


def _missing(c):
    return ~is_number(c)


def wind_consistency_audit(
    facts: DataFrame, speed_rtol: float = 1e-4, direction_tol: float = 1e-3
) -> DataFrame:
    """Rows whose stored wind disagrees with the value recomputed from U and V."""
    per_height = []
    for height, u, v in WIND_HEIGHTS:
        per_height.append(
            F.struct(
                F.lit(height).alias("height"),
                F.col(f"wind_speed_{height}").alias("stored_speed"),
                wind_speed(u, v).alias("computed_speed"),
                F.col(f"wind_direction_{height}").alias("stored_direction"),
                wind_direction(u, v).alias("computed_direction"),
            )
        )
    rows = facts.select(*FACT_KEY, F.inline(F.array(*per_height)))
    ss, cs = F.col("stored_speed"), F.col("computed_speed")
    sd, cd = F.col("stored_direction"), F.col("computed_direction")
    both_speed = is_number(ss) & is_number(cs)
    both_dir = is_number(sd) & is_number(cd)
    speed_off = both_speed & (
        F.abs(ss.cast("double") - cs.cast("double"))
        > F.lit(speed_rtol) * F.greatest(F.lit(1.0), cs.cast("double"))
    )
    gap = F.pmod(F.abs(sd.cast("double") - cd.cast("double")), F.lit(360.0))
    dir_off = both_dir & (F.least(gap, F.lit(360.0) - gap) > F.lit(direction_tol))
    one_missing = (_missing(ss) != _missing(cs)) | (_missing(sd) != _missing(cd))
    return rows.where(speed_off | dir_off | one_missing).select(
        *FACT_KEY,
        "height",
        "stored_speed",
        "computed_speed",
        "stored_direction",
        "computed_direction",
    )


def dew_point_consistency(facts: DataFrame) -> DataFrame:
    """Rows where the dew point is strictly above the air temperature."""
    t = F.col("air_temperature_at_2_metres")
    d = F.col("dew_point_temperature_at_2_metres")
    return facts.where(is_number(t) & is_number(d) & (d > t)).select(
        *FACT_KEY,
        t.alias("air_temperature_at_2_metres"),
        d.alias("dew_point_temperature_at_2_metres"),
        (d.cast("double") - t.cast("double")).alias("excess"),
    )


def quarantine_split(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (clean, quarantine with a reason) — every row goes to one side."""
    v = F.col("value")
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(F.isnan(v), F.lit("nan"))
        .when(is_fill(v), F.lit("fill"))
    )
    tagged = staged.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "variable", "time0", "lat", "lon", "reason"
    )
    return clean, bad


def archive_completeness(
    manifest: DataFrame,
    first: tuple[int, int] = (1979, 1),
    last: tuple[int, int] = (2024, 3),
    variables: Sequence[str] = FACT_VARIABLES,
) -> DataFrame:
    """Per calendar month: marker present, marker empty, fact files present and missing."""
    spark = manifest.sparkSession
    months = spark.range(1).select(
        F.explode(
            F.sequence(
                F.make_date(F.lit(first[0]), F.lit(first[1]), F.lit(1)),
                F.make_date(F.lit(last[0]), F.lit(last[1]), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("d")
    ).select(F.year("d").alias("year"), F.month("d").alias("month"))
    is_marker = F.col("variable").isNull()
    per_month = manifest.groupBy("year", "month").agg(
        F.count_if(is_marker).alias("markers"),
        F.count_if(is_marker & (F.col("length") == 0)).alias("empty_markers"),
        F.collect_set(
            F.when(F.col("variable").isin(list(variables)), F.col("variable"))
        ).alias("present"),
    )
    wanted = F.array(*[F.lit(v) for v in variables])
    present = F.coalesce(F.col("present"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(wanted, present))
    return months.join(per_month, ["year", "month"], "left").select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        (F.coalesce(F.col("markers"), F.lit(0)) > 0).alias("has_marker"),
        (
            (F.coalesce(F.col("markers"), F.lit(0)) > 0)
            & (F.col("markers") == F.col("empty_markers"))
        ).alias("empty_marker"),
        (F.lit(len(variables)) - F.size(missing)).cast("int").alias("fact_variables"),
        missing.alias("missing_variables"),
    )


_LATEST_SQL = """latest AS (SELECT object_key, max(published_at) AS p FROM cell_values GROUP BY object_key),
cur AS (SELECT c.* FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p)"""

MISSING_VALUE_REPORT_SQL = """
SELECT object_key, published_at, count(*) AS rows,
  count(*) FILTER (WHERE isnan(value)) AS nan_values,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE NOT isnan(value) AND abs(value) >= 1e30) AS fill_values,
  count(*) FILTER (WHERE value = 0 AND signbit(value)) AS negative_zeros
FROM cell_values GROUP BY object_key, published_at
"""

DUPLICATE_ROW_REPORT_SQL = """
WITH k AS (
  SELECT object_key, published_at, variable, time0, lat, lon, count(*) AS n,
    count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS vals
  FROM cell_values GROUP BY ALL)
SELECT object_key, published_at, sum(n) AS rows, sum(vals) AS distinct_rows,
  sum(n) - sum(vals) AS repeated_rows, count(*) FILTER (WHERE vals >= 2) AS conflicting_keys
FROM k GROUP BY object_key, published_at
"""

PUBLICATION_REVISIONS_SQL = """
WITH k AS (
  SELECT object_key, variable, time0, lat, lon, min(published_at) AS fp, max(published_at) AS lp
  FROM cell_values GROUP BY ALL),
f AS (SELECT DISTINCT object_key, variable, time0, lat, lon, published_at, value FROM cell_values)
SELECT k.variable, k.time0, k.lat, k.lon, k.fp AS first_published, a.value AS first_value,
  k.lp AS last_published, b.value AS last_value
FROM k
JOIN f a ON a.object_key = k.object_key AND a.variable = k.variable AND a.time0 = k.time0
  AND a.lat = k.lat AND a.lon = k.lon AND a.published_at = k.fp
JOIN f b ON b.object_key = k.object_key AND b.variable = k.variable AND b.time0 = k.time0
  AND b.lat = k.lat AND b.lon = k.lon AND b.published_at = k.lp
WHERE k.fp < k.lp AND a.value IS DISTINCT FROM b.value
"""

FILE_VERSIONS_SQL = """
WITH v AS (SELECT object_key, published_at, count(*) AS n FROM cell_values GROUP BY 1, 2),
o AS (SELECT object_key, count(*) AS versions, min(published_at) AS first_published,
        max(published_at) AS last_published FROM v GROUP BY 1),
l AS (SELECT object_key, max(last_modified) AS m FROM archive_objects GROUP BY 1)
SELECT o.object_key, o.versions, o.first_published, o.last_published, v.n AS latest_rows,
  l.m AS listed_last_modified, coalesce(l.m = o.last_published, false) AS listing_current
FROM o JOIN v ON v.object_key = o.object_key AND v.published_at = o.last_published
LEFT JOIN l ON l.object_key = o.object_key
"""

TIME_AXIS_GAPS_SQL = (
    "WITH "
    + _LATEST_SQL
    + r""",
o AS (
  SELECT object_key, min(variable) AS variable,
    make_timestamp(regexp_extract(object_key, '^(\d{4})/(\d{1,2})/data/', 1)::INT,
                   regexp_extract(object_key, '^(\d{4})/(\d{1,2})/data/', 2)::INT, 1, 0, 0, 0) AS s
  FROM cur GROUP BY object_key),
e AS (
  SELECT object_key, variable,
    unnest(generate_series(s, s + INTERVAL 1 MONTH - INTERVAL 3 HOURS, INTERVAL 3 HOURS)) AS time0
  FROM o)
SELECT e.object_key, e.variable, e.time0 FROM e
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.object_key = e.object_key AND cur.time0 = e.time0)
"""
)

GRID_COMPLETENESS_SQL = (
    "WITH "
    + _LATEST_SQL
    + """,
d AS (SELECT DISTINCT object_key, time0, lat, lon FROM cur),
x AS (SELECT object_key, count(DISTINCT lat) * count(DISTINCT lon) AS e FROM d GROUP BY 1),
p AS (SELECT object_key, time0, count(*) AS n FROM d GROUP BY 1, 2)
SELECT p.object_key, p.time0, p.n AS cells_present, x.e AS cells_expected
FROM p JOIN x ON p.object_key = x.object_key WHERE p.n < x.e
"""
)

LAND_SEA_MASK_SQL = """
SELECT lat, lon,
  count(DISTINCT time0) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) AS sea_steps,
  count(DISTINCT time0) FILTER (WHERE NOT isnan(value) AND abs(value) < 1e30) = 0 AS is_land
FROM cell_values WHERE variable = 'sea_surface_temperature' GROUP BY lat, lon
"""

FACT_KEY_AUDIT_SQL = """
SELECT ts, lat, lon, count(*) AS n FROM weather_facts GROUP BY ts, lat, lon
HAVING count(*) > 1 OR ts IS NULL OR lat IS NULL OR lon IS NULL
"""

DEW_POINT_CONSISTENCY_SQL = """
SELECT ts, lat, lon, air_temperature_at_2_metres, dew_point_temperature_at_2_metres,
  dew_point_temperature_at_2_metres::DOUBLE - air_temperature_at_2_metres::DOUBLE AS excess
FROM weather_facts
WHERE NOT isnan(air_temperature_at_2_metres) AND NOT isnan(dew_point_temperature_at_2_metres)
  AND dew_point_temperature_at_2_metres > air_temperature_at_2_metres
"""

BOX_FILTER_SQL = """
SELECT * FROM cell_values
WHERE lat BETWEEN -50 AND 10 AND lon BETWEEN 100 AND 150 AND NOT isnan(lat) AND NOT isnan(lon)
"""


_FACT_NAMES = ", ".join(f"'{v}'" for v in FACT_VARIABLES)

# February 2024 staged fact-variable rows that are NaN, NULL or fill values, with the reason.
MISSING_VALUE_QUARANTINE_SQL = f"""
WITH latest AS (
  SELECT object_key, max(published_at) AS p FROM cell_values
  WHERE variable IN ({_FACT_NAMES})
    AND time0 >= TIMESTAMP '2024-02-01 00:00:00' AND time0 < TIMESTAMP '2024-03-01 00:00:00'
  GROUP BY object_key),
s AS (
  SELECT DISTINCT c.variable, c.lat, c.lon, c.time0, c.value
  FROM cell_values c JOIN latest l ON c.object_key = l.object_key AND c.published_at = l.p
  WHERE c.variable IN ({_FACT_NAMES})
    AND c.time0 >= TIMESTAMP '2024-02-01 00:00:00' AND c.time0 < TIMESTAMP '2024-03-01 00:00:00'
    AND c.lat BETWEEN -50 AND 10 AND c.lon BETWEEN 100 AND 150)
SELECT variable, time0, lat, lon,
  CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan' ELSE 'fill' END AS reason
FROM s WHERE value IS NULL OR isnan(value) OR abs(value) >= 1e30
"""


def _wind_audit_height_sql(h: str, u: str, v: str) -> str:
    speed = f"sqrt({u}::DOUBLE * {u}::DOUBLE + {v}::DOUBLE * {v}::DOUBLE)::FLOAT"
    direction = f"(180 + degrees(atan2({u}::DOUBLE + 0.0, {v}::DOUBLE + 0.0)))::FLOAT"
    return f"""SELECT ts, lat, lon, '{h}' AS height, wind_speed_{h} AS stored_speed, {speed} AS computed_speed,
    wind_direction_{h} AS stored_direction, {direction} AS computed_direction FROM weather_facts"""


# Fact rows whose stored wind disagrees with the value recomputed from the components.
WIND_CONSISTENCY_AUDIT_SQL = f"""
WITH r AS (
  {_wind_audit_height_sql("10m", "eastward_wind_at_10_metres", "northward_wind_at_10_metres")}
  UNION ALL
  {_wind_audit_height_sql("100m", "eastward_wind_at_100_metres", "northward_wind_at_100_metres")}),
m AS (
  SELECT *, coalesce(isnan(stored_speed), true) AS ms, coalesce(isnan(computed_speed), true) AS mc,
    coalesce(isnan(stored_direction), true) AS md, coalesce(isnan(computed_direction), true) AS me,
    abs(stored_direction::DOUBLE - computed_direction::DOUBLE) % 360 AS g
  FROM r)
SELECT ts, lat, lon, height, stored_speed, computed_speed, stored_direction, computed_direction FROM m
WHERE (NOT ms AND NOT mc AND abs(stored_speed::DOUBLE - computed_speed::DOUBLE) > 1e-4 * greatest(1.0, computed_speed::DOUBLE))
   OR (NOT md AND NOT me AND least(g, 360 - g) > 0.001)
   OR ms <> mc OR md <> me
"""

# Per month of 1979-01 to 2024-03: marker present, all markers empty, fact files present and missing.
ARCHIVE_COMPLETENESS_SQL = r"""
WITH k AS (SELECT object_key, arg_max(size_bytes, last_modified) AS length FROM archive_objects GROUP BY 1),
p AS (
  SELECT regexp_extract(object_key, '^(\d{4})/(\d{1,2})/(main\.nc|data/([^/]+)\.nc)$', 1)::INT AS year,
         regexp_extract(object_key, '^(\d{4})/(\d{1,2})/(main\.nc|data/([^/]+)\.nc)$', 2)::INT AS month,
         regexp_extract(object_key, '^(\d{4})/(\d{1,2})/(main\.nc|data/([^/]+)\.nc)$', 3) AS kind,
         regexp_extract(object_key, '^(\d{4})/(\d{1,2})/(main\.nc|data/([^/]+)\.nc)$', 4) AS name,
         length
  FROM k WHERE regexp_matches(object_key, '^(\d{4})/(\d{1,2})/(main\.nc|data/([^/]+)\.nc)$')),
months AS (
  SELECT year(d)::INT AS year, month(d)::INT AS month
  FROM (SELECT unnest(generate_series(DATE '1979-01-01', DATE '2024-03-01', INTERVAL 1 MONTH)) AS d)),
fv AS (SELECT unnest([""" + _FACT_NAMES + r"""]) AS variable),
have AS (SELECT DISTINCT year, month, name FROM p WHERE kind <> 'main.nc'),
mk AS (SELECT year, month, count(*) AS markers, count(*) FILTER (WHERE length = 0) AS empty
       FROM p WHERE kind = 'main.nc' GROUP BY 1, 2),
miss AS (
  SELECT m.year, m.month,
    coalesce(list_sort(list(fv.variable) FILTER (WHERE h.name IS NULL)), []::VARCHAR[]) AS missing
  FROM months m CROSS JOIN fv
  LEFT JOIN have h ON h.year = m.year AND h.month = m.month AND h.name = fv.variable
  GROUP BY 1, 2)
SELECT m.year, m.month, coalesce(mk.markers, 0) > 0 AS has_marker,
  coalesce(mk.markers, 0) > 0 AND mk.markers = mk.empty AS empty_marker,
  (8 - len(miss.missing))::INT AS fact_variables, miss.missing AS missing_variables
FROM months m JOIN miss ON miss.year = m.year AND miss.month = m.month
LEFT JOIN mk ON mk.year = m.year AND mk.month = m.month
"""
