"""Merging assembled rows into the fact table.

Plain Parquet has no key constraint, so "insert if absent" is an anti-join
of the new rows against the stored keys of the touched months only, then an
append into those months' partitions. Key columns compare numerically
(0.0 joins -0.0), as in a primary-key index.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.functions.columns import is_number, same_value
from gridmart.operators.layout import FactTable
from gridmart.session import path_exists
from gridmart.settings import FACT_COLUMNS, FACT_KEY, FACT_MEASURES, WIND_COLUMNS
from gridmart.sources.tables import FACT_SCHEMA


def null_key_rows(rows: DataFrame) -> int:
    cond = F.col("ts").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    return rows.where(cond).limit(1).count()


def ensure_keys_present(rows: DataFrame) -> None:
    if null_key_rows(rows):
        raise ValueError("new rows contain a NULL key component; nothing was written")


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Collapse repeated keys to the row smallest by its eight measures.

    Struct ordering compares fields in table order, NULL first and NaN
    greatest, so the survivor is deterministic. The aggregate is partial on
    the map side; a key's group holds only its repeats.
    """
    payload = F.struct(*[F.col(c) for c in FACT_MEASURES + WIND_COLUMNS])
    return (
        rows.groupBy(*FACT_KEY)
        .agg(F.min(payload).alias("__row"))
        .select(*FACT_KEY, "__row.*")
        .select(*FACT_COLUMNS)
    )


def keys_and_months(rows: DataFrame) -> list[tuple[int, int]]:
    """Fail on a NULL key component, else return the rows' (year, month) pairs, in one pass.

    The month set is bounded by the calendar, not by the data.
    """
    null_key = F.col("ts").isNull() | F.col("lat").isNull() | F.col("lon").isNull()
    got = rows.agg(
        F.count_if(null_key).alias("null_keys"),
        F.collect_set(F.struct(F.year("ts").alias("y"), F.month("ts").alias("m"))).alias("months"),
    ).first()
    if got["null_keys"]:
        raise ValueError("new rows contain a NULL key component; nothing was written")
    return sorted((r["y"], r["m"]) for r in got["months"] if r["y"] is not None)


def touched_months(rows: DataFrame) -> list[tuple[int, int]]:
    """The (year, month) pairs of the rows; bounded by the calendar, not by the data."""
    got = rows.select(F.year("ts").alias("y"), F.month("ts").alias("m")).distinct().collect()
    return sorted((r["y"], r["m"]) for r in got)


@dataclass
class MergeResult:
    inserted: DataFrame
    count: int
    months: list[tuple[int, int]]


def _materialize_unique(rows: DataFrame, path: str) -> DataFrame:
    """Write one row per key once and read it back, so later steps never recompute the input.

    The NULL-key check and the touched months then come from cheap scans of
    the key columns of this batch, not from re-running the assembly.
    """
    spark = rows.sparkSession
    one_row_per_key(rows.select(*FACT_COLUMNS)).write.mode("overwrite").parquet(path)
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def insert_if_absent(table: FactTable, rows: DataFrame, batch_path: str, resume: bool = False) -> MergeResult:
    """Append rows whose key is not stored yet; stored rows never change.

    The input is evaluated once: its one-row-per-key form is written under
    ``batch_path``. A NULL key fails before the fact table is touched. Only the
    months present in the batch are read for the anti-join and appended to.
    Running it again with the same rows appends nothing.

    With ``resume``, an earlier run that stopped after it had chosen its new rows is taken
    up again: what is left of them is appended, and the result counts all of them.
    """
    spark = rows.sparkSession
    chosen = f"{batch_path}/new"
    if resume and path_exists(spark, f"{chosen}/_SUCCESS"):
        batch = spark.read.schema(FACT_SCHEMA).parquet(chosen)
        months = keys_and_months(batch)
        left = batch.join(table.read_months(months).select(*FACT_KEY), list(FACT_KEY), "left_anti")
    else:
        unique = _materialize_unique(rows, f"{batch_path}/rows")
        months = keys_and_months(unique)
        stored_keys = table.read_months(months).select(*FACT_KEY)
        unique.join(stored_keys, list(FACT_KEY), "left_anti").write.mode("overwrite").parquet(chosen)
        left = batch = spark.read.schema(FACT_SCHEMA).parquet(chosen)
    count = batch.count()
    if count:
        table.append(left)
    return MergeResult(batch, count, months)


def upsert_latest(table: FactTable, rows: DataFrame, work_path: str, resume: bool = False) -> MergeResult:
    """Replace stored rows by new rows with the same key and add new keys.

    Only the partitions of the touched months are rewritten: their merged
    content is materialised under ``work_path`` and then swapped in with a
    dynamic partition overwrite.

    With ``resume``, an earlier run that stopped after it had merged the months is taken up
    again: what it merged is swapped in, whatever state the stop left the partitions in.
    """
    spark = rows.sparkSession
    if resume and path_exists(spark, f"{work_path}/merged/_SUCCESS"):
        table.overwrite_partitions(spark.read.schema(FACT_SCHEMA).parquet(f"{work_path}/merged"))
        unique = spark.read.schema(FACT_SCHEMA).parquet(f"{work_path}/rows")
        return MergeResult(unique, unique.count(), keys_and_months(unique))
    unique = _materialize_unique(rows, f"{work_path}/rows")
    months = keys_and_months(unique)
    table.ensure_own(months)
    kept = table.read_months(months).select(*FACT_COLUMNS).join(
        unique.select(*FACT_KEY), list(FACT_KEY), "left_anti"
    )
    kept.unionByName(unique).write.mode("overwrite").parquet(f"{work_path}/merged")
    table.overwrite_partitions(spark.read.schema(FACT_SCHEMA).parquet(f"{work_path}/merged"))
    return MergeResult(unique, unique.count(), months)


def revision_counts(stored: DataFrame, rows: DataFrame) -> tuple[int, int]:
    """How many of the rows have a new key, and how many differ in a measure from the stored row."""
    old = stored.select(*FACT_KEY, *[F.col(m).alias(f"old_{m}") for m in FACT_MEASURES], F.lit(True).alias("known"))
    differs = reduce(operator.or_, [~same_value(F.col(m), F.col(f"old_{m}")) for m in FACT_MEASURES])
    found = rows.join(old, list(FACT_KEY), "left").agg(
        F.count_if(F.col("known").isNull()), F.count_if(F.col("known") & differs)
    )
    return tuple(found.first())


def skipped_conflicts(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys a first-write-wins insert would skip although a measure differs.

    NULL equals NULL and NaN equals NaN; ``max_abs_diff`` covers measures that
    are numbers on both sides.
    """
    new = one_row_per_key(rows.select(*FACT_COLUMNS)).select(
        *FACT_KEY, *[F.col(m).alias(f"new_{m}") for m in FACT_MEASURES]
    )
    old = stored.select(*FACT_KEY, *[F.col(m).alias(f"old_{m}") for m in FACT_MEASURES])
    both = new.join(old, list(FACT_KEY), "inner")
    differs = []
    gaps = []
    for m in FACT_MEASURES:
        a, b = F.col(f"new_{m}"), F.col(f"old_{m}")
        d = ~same_value(a, b)
        differs.append(d.cast("int"))
        gaps.append(
            F.when(d & is_number(a) & is_number(b), F.abs(a.cast("double") - b.cast("double")))
        )
    n_diff = sum(differs[1:], differs[0])
    return (
        both.select(
            *FACT_KEY,
            n_diff.cast("int").alias("differing"),
            F.greatest(*gaps).alias("max_abs_diff"),
        )
        .where(F.col("differing") > 0)
    )


def _new_rows_cte() -> str:
    from gridmart.operators.assembly import WIDE_ASSEMBLY_SQL

    return f"n AS ({WIDE_ASSEMBLY_SQL})"


_KEY_MATCH = "f.ts = n.ts AND f.lat = n.lat AND f.lon = n.lon"

# The fact table after adding January 2024's assembled rows whose keys are new.
INSERT_IF_ABSENT_SQL = f"""
WITH {_new_rows_cte()}
SELECT * FROM weather_facts
UNION ALL
SELECT n.* FROM n WHERE NOT EXISTS (SELECT 1 FROM weather_facts f WHERE {_KEY_MATCH})
"""

# The fact table after January 2024's assembled rows replace stored rows with the same key.
LATEST_REVISION_UPSERT_SQL = f"""
WITH {_new_rows_cte()}
SELECT f.* FROM weather_facts f WHERE NOT EXISTS (SELECT 1 FROM n WHERE {_KEY_MATCH})
UNION ALL
SELECT * FROM n
"""

_DIFFERS = " + ".join(
    f"(CASE WHEN n.{m} IS NOT DISTINCT FROM f.{m} THEN 0 ELSE 1 END)" for m in FACT_MEASURES
)
_GAPS = ", ".join(
    f"CASE WHEN n.{m} IS DISTINCT FROM f.{m} AND NOT isnan(n.{m}) AND NOT isnan(f.{m}) "
    f"THEN abs(n.{m}::DOUBLE - f.{m}::DOUBLE) END"
    for m in FACT_MEASURES
)

# Stored keys of January 2024's new rows whose measures differ, with the largest gap.
SKIPPED_CONFLICTS_SQL = f"""
WITH {_new_rows_cte()}
SELECT * FROM (
  SELECT n.ts, n.lat, n.lon, ({_DIFFERS})::INT AS differing,
    CASE WHEN coalesce({_GAPS}) IS NULL THEN NULL ELSE greatest({_GAPS}) END AS max_abs_diff
  FROM n JOIN weather_facts f ON {_KEY_MATCH})
WHERE differing > 0
"""
