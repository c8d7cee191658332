"""The monthly load: stage, gate, derive wind, assemble, insert new keys, gate again.

State lives in a warehouse folder: staging tables, the partitioned fact
table, the load batches and a small load log. The log makes the load
restartable and reruns harmless:

* a ``started`` entry pins the load id and the publication cut-off (as_of),
  so a restart stages exactly the same rows;
* the fact append is an anti-join against stored keys, so a restart after a
  partial append adds only the keys still missing;
* a ``committed`` entry is written only after the append;
* a ``failed`` entry closes a load that a gate stopped before the append, so the
  next run starts anew and reads what was published since;
* a ``replaced`` entry closes an interrupted load once another one has completed its month.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmart.functions.columns import (
    in_box,
    in_month,
    is_number,
    is_valid,
    month_start,
    ntz,
    next_month,
    prev_month,
)
from gridmart.operators.assembly import WIDE_ASSEMBLY_SQL, wide_assembly
from gridmart.operators.audits import quarantine_split
from gridmart.operators.layout import FactTable, partition_filter
from gridmart.operators.merge import insert_if_absent
from gridmart.operators.quality import (
    QualityCheckError,
    failed_checks,
    fact_gate_report,
    fact_gate_report_from_stats,
    staging_gate_report,
)
from gridmart.operators.staging import STAGED_SCHEMA, month_scope, read_staging, staged_cells, write_staging
from gridmart.operators.versions import latest_publications
from gridmart.session import stored, path_exists
from gridmart.settings import DEFAULT_BOX, DEFAULT_ERAS, FACT_COLUMNS, FACT_VARIABLES, Box, Era
from gridmart.sources.archive import (
    ensure_published,
    month_availability,
    month_files,
    month_range,
    months_frame,
    successful_months,
)
from gridmart.sources.netcdf import scan

LOG_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


# What a missing value inside the box does to a load.
MISSING_CHOICES = ("error", "null", "quarantine")
# The check that fails where a variable has missing values.
NO_MISSING = "no_missing_values"


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one deployment (any Hadoop filesystem URI).

    ``base`` holds facts that lie elsewhere and are read in place.
    """

    root: str
    base: DataFrame | None = None

    @property
    def facts(self) -> str:
        return f"{self.root.rstrip('/')}/weather_facts"

    @property
    def log(self) -> str:
        return f"{self.root.rstrip('/')}/_load_log"

    @property
    def reports(self) -> str:
        return f"{self.root.rstrip('/')}/_reports"

    def batch(self, load_id: str) -> str:
        return f"{self.root.rstrip('/')}/_batches/{load_id}"

    def table(self, spark: SparkSession, eras: Sequence[Era] = DEFAULT_ERAS) -> FactTable:
        return FactTable(spark, self.facts, eras, self.base)


def read_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    if not path_exists(spark, wh.log):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(wh.log)


def write_log(spark: SparkSession, wh: Warehouse, year: int, month: int, load_id: str,
              phase: str, as_of, rows: int | None = None, replaces: Sequence[str] = ()) -> None:
    """Append an entry, and one for each earlier load that it ``replaces``, all or none of them."""
    now = datetime.now().replace(microsecond=0)
    entries = [(year, month, load_id, phase, as_of, rows, now)]
    entries += [(year, month, other, "replaced", None, None, now) for other in replaces]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(wh.log)


def completed_months(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Months whose append has been committed; readers treat others as incomplete."""
    return read_log(spark, wh).where(F.col("phase") == "committed").select("year", "month").distinct()


def open_months(spark: SparkSession, wh: Warehouse) -> list[tuple[int, int]]:
    """Months with a load that was interrupted, so that its append may be partial."""
    log = read_log(spark, wh)
    closed = log.where(F.col("phase") != "started").select("load_id")
    pending = log.where(F.col("phase") == "started").join(closed, "load_id", "left_anti").select("year", "month").distinct()
    return sorted((r["year"], r["month"]) for r in pending.collect())


def readable_facts(spark: SparkSession, wh: Warehouse, eras: Sequence[Era] = DEFAULT_ERAS) -> DataFrame:
    """Fact rows a reader may treat as complete: months with an unfinished load are left out."""
    table = wh.table(spark, eras)
    hidden = open_months(spark, wh)
    rows = table.read()
    if hidden:
        rows = rows.where(~partition_filter(hidden))
    return rows.select(*FACT_COLUMNS)


def interrupted_loads(spark: SparkSession, wh: Warehouse, year: int, month: int) -> list:
    """Log entries of the month's loads that neither ended nor were replaced, oldest first."""
    rows = (
        read_log(spark, wh)
        .where((F.col("year") == year) & (F.col("month") == month))
        .orderBy("logged_at")
        .collect()
    )
    closed = {r["load_id"] for r in rows if r["phase"] != "started"}
    return [r for r in rows if r["load_id"] not in closed]


def write_report(report: DataFrame, path: str) -> DataFrame:
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


class LoadFailed(QualityCheckError):
    """A staging gate failed or a staged value was missing; the fact table is untouched."""


@dataclass
class LoadResult:
    year: int
    month: int
    load_id: str
    rows_inserted: int
    inserted: DataFrame | None
    staging_report: DataFrame | None = None
    fact_report: DataFrame | None = None


def target_of(run_date: str | date | datetime) -> tuple[int, int]:
    """The calendar month before a run date."""
    d = run_date if isinstance(run_date, (date, datetime)) else datetime.fromisoformat(str(run_date))
    return prev_month(d.year, d.month)


def monthly_load(
    spark: SparkSession,
    cells: DataFrame,
    listing: DataFrame | None,
    wh: Warehouse,
    run_date: str = "2024-02-01",
    as_of=None,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    eras: Sequence[Era] = DEFAULT_ERAS,
    missing: str = "error",
) -> LoadResult:
    """Load the month before ``run_date`` into the warehouse's fact table.

    Fails before any write unless the month's marker is listed; a caller that has seen
    the marker passes no ``listing``. Staging is
    replaced per variable and month, all 48 staging checks are reported (and
    stored) before anything reaches the fact table, and the five fact checks
    are reported after the insert. A month can be loaded again at any time: keys that
    arrived since are added, and stored ones stay as they are. An interrupted load is
    resumed with its own cut-off, unless ``as_of`` asks for another.

    ``missing`` decides what a NaN, NULL or fill value inside the box does:
    ``"error"`` (default) stops the load, ``"null"`` stores it as NULL, and
    ``"quarantine"`` moves the row to a quarantine table beside the staging
    tables and loads the rest.
    """
    year, month = target_of(run_date)
    if listing is not None:
        ensure_published(listing, year, month)

    as_of = datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    interrupted = interrupted_loads(spark, wh, year, month)
    latest = None
    if interrupted and as_of in (None, interrupted[-1]["as_of"]):
        load_id, as_of = interrupted[-1]["load_id"], interrupted[-1]["as_of"]
    else:
        load_id = uuid.uuid4().hex[:16]
        if as_of is None:
            # The per-file latest publications pin the cut-off and select the current rows.
            latest = stored(latest_publications(month_scope(cells, variables, year, month)))
            as_of = latest.agg(F.max("published_at")).first()[0]
        write_log(spark, wh, year, month, load_id, "started", as_of)

    staged = staged_cells(cells, variables, year, month, box, as_of, latest=latest)
    started = StartedLoad(year, month, load_id, as_of)
    return load_staged(spark, staged, wh, started, variables, box, eras, missing)


def archive_load(
    spark: SparkSession,
    archive: str,
    wh: Warehouse,
    run_date: str = "2024-02-01",
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    eras: Sequence[Era] = DEFAULT_ERAS,
    missing: str = "error",
) -> LoadResult:
    """Load the month before ``run_date`` from the NetCDF files of an archive folder.

    ``archive`` may lie on disk or in object storage. Fails before any write if the
    month's marker or the file of a variable is absent. The files are read in parallel, and
    of each only the cells inside the box. From there on the load is :func:`monthly_load`'s:
    the same staging tables, checks, joins and log. A fill value counts as missing.

    A restart after an interruption reads the files as they are then.
    """
    year, month = target_of(run_date)
    files = month_files(spark, archive, year, month, variables)
    interrupted = interrupted_loads(spark, wh, year, month)
    load_id = interrupted[-1]["load_id"] if interrupted else uuid.uuid4().hex[:16]
    if not interrupted:
        write_log(spark, wh, year, month, load_id, "started", files.newest)
    cells = scan(spark, list(files.paths.values()))
    staged = cells.where(F.col("variable").isin(list(variables)) & in_box(box) & in_month("time0", year, month))
    staged = staged.select(*STAGED_SCHEMA.names)
    return load_staged(spark, staged, wh, StartedLoad(year, month, load_id, files.newest), variables, box, eras, missing)


def check_staged(
    spark: SparkSession,
    staged: DataFrame,
    wh: Warehouse,
    year: int,
    month: int,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    refuse_missing: bool = True,
) -> tuple[DataFrame, DataFrame, list[dict]]:
    """Replace a month's staging tables and run their checks: staged rows, stored report, failed checks.

    With ``refuse_missing``, each variable with a NaN or NULL value is a failed check too.
    """
    write_staging(staged, wh.root, year, month)
    staged = read_staging(spark, wh.root, year, month)
    report = write_report(
        staging_gate_report(staged, months_frame(spark, [(year, month)]), variables, box),
        f"{wh.reports}/staging_gates/month={year:04d}-{month:02d}",
    )
    absent = staged.where(~is_number("value")).groupBy("variable").count().collect() if refuse_missing else []
    return staged, report, failed_checks(report) + [
        {"variable": r["variable"], "check_name": NO_MISSING, "observed": float(r["count"]), "expected": 0.0, "passed": False}
        for r in absent
    ]


@dataclass(frozen=True)
class StartedLoad:
    """A load whose start is in the log."""

    year: int
    month: int
    load_id: str
    as_of: datetime | None


def load_staged(
    spark: SparkSession,
    staged: DataFrame,
    wh: Warehouse,
    load: StartedLoad,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    eras: Sequence[Era] = DEFAULT_ERAS,
    missing: str = "error",
) -> LoadResult:
    """Carry a started load through: staging tables, checks, new fact rows, log and final checks.

    When it commits, it also closes the month's interrupted loads: whatever those had
    appended is part of the month that readers see from then on.
    """
    if missing not in MISSING_CHOICES:
        raise ValueError(f"missing must be one of {', '.join(MISSING_CHOICES)}, not {missing!r}")
    year, month, load_id, as_of = load.year, load.month, load.load_id, load.as_of
    if missing == "null":
        staged = staged.withColumn("value", F.when(is_valid("value"), F.col("value")))
    elif missing == "quarantine":
        staged, quarantined = quarantine_split(staged)
        quarantined.write.mode("overwrite").parquet(quarantine_path(wh, year, month))
    staged, report, failures = check_staged(spark, staged, wh, year, month, variables, box, missing == "error")
    tag = f"{year:04d}-{month:02d}"
    if failures:
        problems = [
            f"{f['variable']}: {f['observed']:.0f} NaN or NULL value(s)"
            if f["check_name"] == NO_MISSING
            else f"{f['variable']}: {f['check_name']} observed {f['observed']}"
            for f in failures
        ]
        write_log(spark, wh, year, month, load_id, "failed", as_of)
        raise LoadFailed(f"load of {tag} stopped before the fact table: " + "; ".join(problems), failures)

    table = wh.table(spark, eras)
    merged = insert_if_absent(table, wide_assembly(staged), wh.batch(load_id), resume=True)
    table.refresh_stats(merged.months)
    replaced = [r["load_id"] for r in interrupted_loads(spark, wh, year, month) if r["load_id"] != load_id]
    write_log(spark, wh, year, month, load_id, "committed", as_of, merged.count, replaced)
    stats = table.stats()
    whole = fact_gate_report(table.facts(), box) if stats is None else fact_gate_report_from_stats(stats, box)
    fact_report = write_report(whole, f"{wh.reports}/fact_gates/month={tag}")
    return LoadResult(year, month, load_id, merged.count, merged.inserted, report, fact_report)


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)

FAILURE_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("variable", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("expected", T.DoubleType()),
    ]
)


def pending_gates(
    spark: SparkSession,
    cells: DataFrame,
    months: list[tuple[int, int]],
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
) -> list[dict]:
    """Failed staging checks of many months at once: one scan, gates grouped by (variable, month).

    Includes a ``no_missing_values`` failure for each variable-month with NaN or
    NULL staged values. The result is bounded by months x 49 checks.
    """
    if not months:
        return []
    first, last = min(months), max(months)
    end = next_month(*last)
    scoped = cells.where(
        (F.col("time0") >= ntz(month_start(*first)))
        & (F.col("time0") < ntz(month_start(*end)))
    )
    wanted = months_frame(spark, months)
    staged = (
        staged_cells(scoped, variables, box=box)
        .withColumn("year", F.year("time0"))
        .withColumn("month", F.month("time0"))
        .join(F.broadcast(wanted), ["year", "month"], "left_semi")
    )
    report = staging_gate_report(staged, wanted, variables, box)
    failed = failed_checks(report)
    missing = (
        staged.where(~is_number("value"))
        .groupBy("year", "month", "variable")
        .count()
        .collect()
    )
    failed += [
        {"year": r["year"], "month": r["month"], "variable": r["variable"],
         "check_name": NO_MISSING, "observed": float(r["count"]), "expected": 0.0, "passed": False}
        for r in missing
    ]
    return failed


def backfill(
    spark: SparkSession,
    cells: DataFrame,
    listing: DataFrame,
    runs: DataFrame,
    wh: Warehouse,
    first: tuple[int, int] = (2023, 11),
    last: tuple[int, int] = (2024, 3),
    **load_options,
) -> DataFrame:
    """Load every pending month of a range, oldest first, and report each month's status.

    A month is done when the run history has a successful run for it or the
    load log has committed it; unpublished months are reported. The staging
    checks of all remaining months run as one grouped job first, so a month
    that fails is reported (its failed checks recorded) without starting its
    load, and does not stop later months.
    """
    wanted = month_range(spark, first, last)
    done = {
        (r["year"], r["month"])
        for r in successful_months(runs).unionByName(completed_months(spark, wh)).collect()
    }
    available = {
        (r["year"], r["month"]): r["available"]
        for r in month_availability(listing, wanted).collect()
    }
    pending = [ym for ym in sorted(available) if ym not in done and available[ym]]
    loaded = load_passing_months(spark, cells, wh, pending, f"{wh.reports}/backfill_failures", **load_options)
    statuses = [
        (*ym, *(("done", None) if ym in done else loaded.get(ym, ("unavailable", None)))) for ym in sorted(available)
    ]
    return spark.createDataFrame(statuses, BACKFILL_SCHEMA)


def load_passing_months(
    spark: SparkSession, cells: DataFrame, wh: Warehouse, months: list[tuple[int, int]], failures_path: str, **load_options
) -> dict[tuple[int, int], tuple[str, int]]:
    """Load published months that pass their staging checks, oldest first.

    The checks of all months run as one job, so a month that fails them costs no load of
    its own. Returns ``loaded`` with the number of new rows, or ``failed`` with 0, for each
    month. The failed checks are added to ``failures_path``.
    """
    gate_failures: dict[tuple[int, int], list[dict]] = {}
    options = {k: load_options[k] for k in ("variables", "box") if k in load_options}
    for f in pending_gates(spark, cells, months, **options):
        gate_failures.setdefault((f["year"], f["month"]), []).append(f)
    outcomes, failures = {}, []
    for year, month in sorted(months):
        failed = gate_failures.get((year, month), [])
        if not failed:
            ny, nm = next_month(year, month)
            try:
                result = monthly_load(spark, cells, None, wh, f"{ny:04d}-{nm:02d}-01", **load_options)
                outcomes[year, month] = ("loaded", result.rows_inserted)
                continue
            except LoadFailed as exc:
                failed = exc.failed
        outcomes[year, month] = ("failed", 0)
        failures += [
            (year, month, f.get("variable"), f.get("check_name"), f.get("observed"), f.get("expected"))
            for f in failed
        ]
    if failures:
        spark.createDataFrame(failures, FAILURE_SCHEMA).coalesce(1).write.mode("append").parquet(failures_path)
    return outcomes


def load_when_triggered(
    spark: SparkSession, cells: DataFrame, wh: Warehouse, **load_options
) -> Callable[[list[tuple[int, int]]], None]:
    """A callback for month triggers: load the new months and record every outcome in the log.

    A month that the log holds as committed or failed is left alone, so a trigger that is
    replayed after a crash loads nothing twice. Failed checks are added to the reports.
    """

    def on_months(months: list[tuple[int, int]]) -> None:
        ended = {(r["year"], r["month"]) for r in month_loads(spark, wh).collect()}
        new = [ym for ym in months if ym not in ended]
        if not new:
            return
        outcomes = load_passing_months(spark, cells, wh, new, f"{wh.reports}/triggered_failures", **load_options)
        logged = datetime.now().replace(microsecond=0)
        failed = [(*ym, uuid.uuid4().hex[:16], "failed", None, None, logged) for ym, (end, _) in outcomes.items() if end == "failed"]
        if failed:
            spark.createDataFrame(failed, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(wh.log)

    return on_months


def month_loads(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``year, month, status, rows_inserted`` of every month whose load has ended, from the log.

    A month is ``loaded`` once any of its loads has committed, with the rows that they all
    inserted, and ``failed`` otherwise.
    """
    committed = F.col("phase") == "committed"
    ended = read_log(spark, wh).where(F.col("phase").isin("committed", "failed"))
    return ended.groupBy("year", "month").agg(
        F.when(F.bool_or(committed), "loaded").otherwise("failed").alias("status"),
        F.coalesce(F.sum(F.when(committed, F.col("rows_inserted"))), F.lit(0)).alias("rows_inserted"),
    )


def quarantine_path(wh: Warehouse, year: int, month: int) -> str:
    return f"{wh.root.rstrip('/')}/quarantine/month={year:04d}-{month:02d}"


def quarantine_month(
    spark: SparkSession,
    cells: DataFrame,
    wh: Warehouse,
    year: int,
    month: int,
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
) -> tuple[DataFrame, DataFrame]:
    """Stage a month with missing and fill values moved to a quarantine table.

    Returns ``(staged_clean, quarantine)``, both read back from storage.
    """
    staged = staged_cells(cells, variables, year, month, box)
    clean, bad = quarantine_split(staged)
    q_path = quarantine_path(wh, year, month)
    bad.write.mode("overwrite").parquet(q_path)
    write_staging(clean, wh.root, year, month)
    return read_staging(spark, wh.root, year, month), spark.read.parquet(q_path)


# Rows the January 2024 load inserts: assembled rows whose key is not stored yet.
MONTHLY_LOAD_SQL = """
WITH n AS ({wide})
SELECT n.* FROM n WHERE NOT EXISTS (
  SELECT 1 FROM weather_facts f WHERE f.ts = n.ts AND f.lat = n.lat AND f.lon = n.lon)
""".replace("{wide}", WIDE_ASSEMBLY_SQL)
