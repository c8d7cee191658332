"""Daily updates: every morning, take over what was published since the last run.

Unlike a monthly load, an update replaces stored rows by their latest revision. Each run
reads the archive as it was at the run's time, so runs that were missed can be made up for
in order, with the result that they would have had.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.operators.assembly import wide_assembly
from gridmart.operators.merge import one_row_per_key, revision_counts, upsert_latest
from gridmart.operators.staging import staged_cells
from gridmart.plans.load import FAILURE_SCHEMA, Warehouse, check_staged
from gridmart.session import path_exists
from gridmart.settings import DEFAULT_BOX, DEFAULT_ERAS, FACT_COLUMNS, FACT_VARIABLES, Box, Era

RUN_TIME = time(7)
OUTCOMES = "run_at timestamp_ntz, year int, month int, status string, rows_added long, rows_changed long"


@dataclass(frozen=True, order=True)
class DueRun:
    """A month that a daily run has new files for; ``complete`` if each variable has a file by then."""

    run_at: datetime
    year: int
    month: int
    complete: bool

    @property
    def name(self) -> str:
        return f"{self.run_at:%Y%m%dT%H%M%S}-{self.year:04d}-{self.month:02d}"


def due_runs(cells: DataFrame, at: time = RUN_TIME, variables: Sequence[str] = FACT_VARIABLES) -> list[DueRun]:
    """The runs that take over every publication, oldest first.

    A file published at the very time of a run belongs to that run. Only one row per
    published file and month reaches the driver.
    """
    published = (
        cells.where(F.col("variable").isin(list(variables)))
        .select("variable", "published_at", F.year("time0").alias("year"), F.month("time0").alias("month"))
        .distinct()
    )
    seen: dict[tuple[int, int], set[str]] = {}
    due: dict[tuple, bool] = {}
    for row in sorted(published.collect(), key=lambda r: r["published_at"]):
        run_at = datetime.combine(row["published_at"].date(), at)
        if run_at < row["published_at"]:
            run_at += timedelta(days=1)
        month = (row["year"], row["month"])
        known = seen.setdefault(month, set())
        known.add(row["variable"])
        due[run_at, *month] = len(known) == len(set(variables))
    return sorted(DueRun(*key, complete) for key, complete in due.items())


def outcomes_path(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/_daily_updates"


def failures_path(wh: Warehouse) -> str:
    return f"{wh.reports}/daily_failures"


def daily_updates(
    spark: SparkSession,
    cells: DataFrame,
    wh: Warehouse,
    runs: Sequence[DueRun],
    variables: Sequence[str] = FACT_VARIABLES,
    box: Box = DEFAULT_BOX,
    eras: Sequence[Era] = DEFAULT_ERAS,
) -> DataFrame:
    """Carry out the runs that have no outcome yet; returns the outcomes of all runs so far.

    A month is ``waiting`` while a variable has no file for it, ``failed`` if a staging check
    fails or a staged value is missing, and else ``updated``: its rows are added to the fact
    table or replace the stored ones. The failed checks are kept under
    :func:`failures_path`. A failed month stops neither other months nor later runs.

    A run that was interrupted is finished first, with the counts that it had taken.
    """
    done = set()
    if path_exists(spark, outcomes_path(wh)):
        done = {(r["run_at"], r["year"], r["month"]) for r in spark.read.schema(OUTCOMES).parquet(outcomes_path(wh)).collect()}
    for run in sorted(runs):
        if (run.run_at, run.year, run.month) in done:
            continue
        status, added, changed = "waiting", 0, 0
        if run.complete:
            status, added, changed = update_month(spark, cells, wh, run, variables, box, eras)
        outcome = spark.createDataFrame([(run.run_at, run.year, run.month, status, added, changed)], OUTCOMES)
        outcome.coalesce(1).write.mode("append").parquet(outcomes_path(wh))
    if not path_exists(spark, outcomes_path(wh)):
        return spark.createDataFrame([], OUTCOMES)
    return spark.read.schema(OUTCOMES).parquet(outcomes_path(wh))


def update_month(
    spark: SparkSession, cells: DataFrame, wh: Warehouse, run: DueRun, variables: Sequence[str], box: Box, eras: Sequence[Era]
) -> tuple[str, int, int]:
    """Status, new keys and changed rows of one month in one run."""
    table, batch = wh.table(spark, eras), wh.batch(f"daily-{run.name}")
    counts = f"{batch}/counts"
    if not path_exists(spark, f"{counts}/_SUCCESS"):
        staged = staged_cells(cells, variables, run.year, run.month, box, run.run_at)
        staged, _, failures = check_staged(spark, staged, wh, run.year, run.month, variables, box)
        if failures:
            rows = [(run.year, run.month, f["variable"], f["check_name"], f["observed"], f["expected"]) for f in failures]
            report = spark.createDataFrame(rows, FAILURE_SCHEMA).coalesce(1)
            report.write.mode("overwrite").parquet(f"{failures_path(wh)}/run={run.name}")
            return "failed", 0, 0
        rows = one_row_per_key(wide_assembly(staged).select(*FACT_COLUMNS))
        rows.write.mode("overwrite").parquet(f"{batch}/assembled")
        found = revision_counts(table.read_months([(run.year, run.month)]), spark.read.parquet(f"{batch}/assembled"))
        # Written before the table changes: afterwards, nothing would count as new.
        spark.createDataFrame([found], "added long, changed long").coalesce(1).write.mode("overwrite").parquet(counts)
    upsert_latest(table, spark.read.parquet(f"{batch}/assembled"), f"{batch}/upsert", resume=True)
    table.refresh_stats([(run.year, run.month)])
    return "updated", *spark.read.parquet(counts).first()
