"""Data-quality checks: fused gate aggregates, a SQL check runner, enforcement.

Every gate over a table is one aggregate (partial on the map side, final on a
handful of rows), reshaped into report rows with ``inline``. Only the small
report reaches the driver, and only when a caller enforces it.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.operators.staging import staged_rows_sql
from gridmart.session import stored
from gridmart.settings import (
    DEFAULT_BOX,
    FACT_VARIABLES,
    MAX_DAYS,
    MIN_DAYS,
    MIN_ROWS,
    Box,
)

OPERATORS: Mapping[str, Callable[[Column, Column], Column]] = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "ge": operator.ge,
    "lt": operator.lt,
    "le": operator.le,
}


class QualityCheckError(RuntimeError):
    """Raised after a report, naming the checks that failed."""

    def __init__(self, message: str, failed: list[dict]):
        super().__init__(message)
        self.failed = failed


def verdict(observed: Column, op: str, expected: float) -> Column:
    """``observed op expected``; a NULL or NaN observation never passes."""
    return F.coalesce(OPERATORS[op](observed, F.lit(float(expected))) & ~F.isnan(observed), F.lit(False))


def _check(name: str, observed: Column, op: str, expected: float) -> Column:
    observed = observed.cast("double")
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.lit(float(expected)).alias("expected"),
        verdict(observed, op, expected).alias("passed"),
    )


def extent_checks(box: Box) -> list[tuple[str, str, float]]:
    return [
        ("max_lat", "max_lat", box.lat_max),
        ("min_lat", "min_lat", box.lat_min),
        ("max_lon", "max_lon", box.lon_max),
        ("min_lon", "min_lon", box.lon_min),
    ]


def staging_gate_report(
    staged: DataFrame,
    months: DataFrame,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    min_rows: int = MIN_ROWS,
    min_days: int = MIN_DAYS,
    max_days: int = MAX_DAYS,
) -> DataFrame:
    """Six checks per (variable, year, month), including variables with no rows.

    ``staged`` holds ``variable, lat, lon, time0`` rows; ``months`` holds the
    ``year, month`` pairs to judge. Expected pairs are built by exploding the
    variable list over the months (no join fan-out), then the per-group
    statistics are left-joined on, so a missing variable still gets checked.
    """
    stats = (
        staged.withColumn("year", F.year("time0"))
        .withColumn("month", F.month("time0"))
        .groupBy("variable", "year", "month")
        .agg(
            F.count("time0").alias("n_rows"),
            F.count_distinct(F.to_date("time0")).alias("n_days"),
            F.max("lat").alias("max_lat"),
            F.min("lat").alias("min_lat"),
            F.max("lon").alias("max_lon"),
            F.min("lon").alias("min_lon"),
        )
    )
    expected = stored(
        months.select("year", "month").distinct()
    ).select("year", "month", F.explode(F.array(*[F.lit(v) for v in variables])).alias("variable"))
    joined = expected.join(stats, ["variable", "year", "month"], "left")
    n_days = F.coalesce(F.col("n_days"), F.lit(0))
    checks = [
        _check("row_count", F.coalesce(F.col("n_rows"), F.lit(0)), "gt", min_rows),
        _check(
            "day_coverage",
            F.when(n_days.between(min_days, max_days), F.lit(0)).otherwise(F.lit(1)),
            "eq",
            0,
        ),
    ] + [_check(name, F.col(c), "eq", exp) for name, c, exp in extent_checks(box)]
    return joined.select(
        "variable", "year", "month", F.inline(F.array(*checks))
    )


def fact_gate_report(facts: DataFrame, box: Box = DEFAULT_BOX, min_rows: int = MIN_ROWS) -> DataFrame:
    """The five fact-table checks, from one aggregate over the whole table."""
    stats = facts.agg(
        F.max("lat").alias("max_lat"),
        F.min("lat").alias("min_lat"),
        F.max("lon").alias("max_lon"),
        F.min("lon").alias("min_lon"),
        F.count("ts").alias("n_rows"),
    )
    checks = [_check(name, F.col(c), "eq", exp) for name, c, exp in extent_checks(box)]
    checks.append(_check("row_count", F.col("n_rows"), "gt", min_rows))
    return stats.select(F.inline(F.array(*checks)))


def fact_gate_report_from_stats(stats: DataFrame, box: Box = DEFAULT_BOX, min_rows: int = MIN_ROWS) -> DataFrame:
    """The five fact-table checks from per-partition statistics (same verdicts as a full scan)."""
    combined = stats.agg(
        F.max("max_lat").alias("max_lat"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lon").alias("max_lon"),
        F.min("min_lon").alias("min_lon"),
        F.coalesce(F.sum("ts_rows"), F.lit(0)).alias("n_rows"),
    )
    checks = [_check(name, F.col(c), "eq", exp) for name, c, exp in extent_checks(box)]
    checks.append(_check("row_count", F.col("n_rows"), "gt", min_rows))
    return combined.select(F.inline(F.array(*checks)))


@dataclass(frozen=True)
class SqlCheck:
    """A free-form check on the first row of a query.

    ``op`` is ``eq``, ``ne``, ``gt``, ``ge``, ``lt`` or ``le`` (first column
    against ``expected``), or any callable taking the first row (or None when
    the result is empty) and returning whether the check passes.
    """

    name: str
    sql: str
    op: str | Callable
    expected: float | None = None


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("expected", T.DoubleType()),
        T.StructField("criterion_passed", T.BooleanType()),
    ]
)


def _first_row(spark: SparkSession, sql: str):
    """The first row of a query and its first column as a number (None if not numeric)."""
    df = spark.sql(sql)
    rows = df.limit(1).collect()
    if not rows:
        return None, None
    row = rows[0]
    numeric = isinstance(df.schema.fields[0].dataType, T.NumericType)
    observed = float(row[0]) if numeric and row[0] is not None else math.nan
    return (None if math.isnan(observed) else observed), row


def run_sql_checks(
    spark: SparkSession, checks: Sequence[SqlCheck], views: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every check in order and return ``position, check_name, observed, expected, passed``.

    Each query runs as its own Spark job; only its first row comes back.
    Views are registered under their names first.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    rows = []
    for i, c in enumerate(checks, start=1):
        observed, first = _first_row(spark, c.sql)
        by_callable = bool(c.op(first)) if callable(c.op) else None
        expected = None if c.expected is None else float(c.expected)
        rows.append((i, c.name, observed, expected, by_callable))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    verdicts = None
    for i, c in enumerate(checks, start=1):
        if callable(c.op):
            v = F.col("criterion_passed")
        else:
            v = verdict(F.col("observed"), c.op, c.expected)
        verdicts = (
            F.when(F.col("position") == i, v)
            if verdicts is None
            else verdicts.when(F.col("position") == i, v)
        )
    if verdicts is None:
        verdicts = F.lit(True)
    return report.withColumn("passed", verdicts).drop("criterion_passed")


def failed_checks(report: DataFrame) -> list[dict]:
    """Every failed row of a report (reports are bounded by checks x groups)."""
    return [r.asDict() for r in report.where(~F.col("passed")).collect()]


def raise_if_failed(report: DataFrame, what: str) -> None:
    """Raise a :class:`QualityCheckError` naming every failed check of a report."""
    failed = failed_checks(report)
    if failed:
        names = "; ".join(
            ", ".join(f"{k}={v}" for k, v in row.items() if k not in ("passed",)) for row in failed
        )
        raise QualityCheckError(f"{what}: {len(failed)} check(s) failed: {names}", failed)


def store_and_enforce(report: DataFrame, path: str, what: str) -> DataFrame:
    """Write a report to the new folder ``path``, then raise if any of its checks failed.

    Returns the stored report, so that its checks run once.
    """
    report.coalesce(1).write.parquet(path)
    written = report.sparkSession.read.parquet(path)
    raise_if_failed(written, what)
    return written


def _gate_rows_sql(source: str, keys: str) -> str:
    checks = [
        ("row_count", "coalesce(n, 0)", "10000.0", "coalesce(n, 0) > 10000"),
        ("day_coverage", "CASE WHEN coalesce(d, 0) BETWEEN 28 AND 31 THEN 0 ELSE 1 END",
         "0.0", "CASE WHEN coalesce(d, 0) BETWEEN 28 AND 31 THEN 0 ELSE 1 END = 0"),
        ("max_lat", "max_lat", "10.0", "coalesce(max_lat = 10, false)"),
        ("min_lat", "min_lat", "-50.0", "coalesce(min_lat = -50, false)"),
        ("max_lon", "max_lon", "150.0", "coalesce(max_lon = 150, false)"),
        ("min_lon", "min_lon", "100.0", "coalesce(min_lon = 100, false)"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT {keys}, '{name}' AS check_name, ({obs})::DOUBLE AS observed, {exp} AS expected, {ok} AS passed FROM {source}"
        for name, obs, exp, ok in checks
    )


# Six checks per fact variable and month of the cells, missing variables included.
STAGING_GATES_SQL = (
    "WITH s AS ("
    + staged_rows_sql(FACT_VARIABLES)
    + """),
m AS (SELECT DISTINCT year(time0) AS y, month(time0) AS mo FROM cell_values),
v AS (SELECT unnest(["""
    + ", ".join(f"'{v}'" for v in FACT_VARIABLES)
    + """]) AS variable),
st AS (SELECT variable, year(time0) AS y, month(time0) AS mo, count(time0) AS n,
         count(DISTINCT time0::DATE) AS d, max(lat) AS max_lat, min(lat) AS min_lat,
         max(lon) AS max_lon, min(lon) AS min_lon FROM s GROUP BY ALL),
j AS (SELECT v.variable, m.y::INT AS year, m.mo::INT AS month, st.n, st.d, st.max_lat, st.min_lat, st.max_lon, st.min_lon
      FROM m CROSS JOIN v LEFT JOIN st ON st.variable = v.variable AND st.y = m.y AND st.mo = m.mo)
"""
    + _gate_rows_sql("j", "variable, year, month")
)

# The five checks over the whole fact table.
FACT_GATES_SQL = """
WITH a AS (SELECT max(lat) AS max_lat, min(lat) AS min_lat, max(lon) AS max_lon, min(lon) AS min_lon,
                  count(ts) AS n FROM weather_facts)
SELECT 'max_lat' AS check_name, max_lat AS observed, 10.0 AS expected, coalesce(max_lat = 10, false) AS passed FROM a
UNION ALL SELECT 'min_lat', min_lat, -50.0, coalesce(min_lat = -50, false) FROM a
UNION ALL SELECT 'max_lon', max_lon, 150.0, coalesce(max_lon = 150, false) FROM a
UNION ALL SELECT 'min_lon', min_lon, 100.0, coalesce(min_lon = 100, false) FROM a
UNION ALL SELECT 'row_count', n::DOUBLE, 10000.0, n > 10000 FROM a
"""
