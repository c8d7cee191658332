"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``cell_values``, ``grid_frames``, ``weather_facts``,
``archive_objects`` and ``load_runs`` as Parquet. Jobs that write (staging,
fact-table loads, exports) work in a fresh folder under the cluster's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.functions.columns import in_box, in_month
from gridmart.operators import assembly, audits, layout, merge, quality, repair, staging
from gridmart.operators.layout import FactTable
from gridmart.operators.versions import current_version
from gridmart.plans import analogues, climate, daily, forecast, load, modes, pressure, regions, storms, tiles, warming, weibull, wind
from gridmart.session import new_work_dir, stored
from gridmart.settings import ARCHIVE_VARIABLES, DEFAULT_BOX, FACT_VARIABLES, Box
from gridmart.sources import archive, frames, tsv
from gridmart.sources.tables import (
    archive_objects,
    cell_values,
    grid_frames,
    load_runs,
    temperature_history,
    weather_facts,
)


# --- analyses of the fact table -------------------------------------------------


def cell_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.cell_monthly_stats(weather_facts(spark, data_dir))


def daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.daily_temperature_summary(weather_facts(spark, data_dir))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.diurnal_cycle(weather_facts(spark, data_dir))


def box_mean_series(spark: SparkSession, data_dir: str, box: Box = DEFAULT_BOX) -> DataFrame:
    return climate.box_mean_series(weather_facts(spark, data_dir), box)


def point_series(spark: SparkSession, data_dir: str, lat: float = -33.3, lon: float = 121.7) -> DataFrame:
    return climate.point_series(weather_facts(spark, data_dir), lat, lon)


def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.temperature_anomaly(weather_facts(spark, data_dir))


def grid_coarsen(spark: SparkSession, data_dir: str, block: float = 5.0) -> DataFrame:
    return climate.grid_coarsen(weather_facts(spark, data_dir), block)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.month_over_month_change(weather_facts(spark, data_dir))


def fact_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.unpivot_measures(weather_facts(spark, data_dir))


def relative_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.relative_humidity(weather_facts(spark, data_dir))


def wind_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_capacity_factor(weather_facts(spark, data_dir))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_rose(weather_facts(spark, data_dir))


def wind_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_resource_summary(weather_facts(spark, data_dir))


def top_windy_cells(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return wind.top_windy_cells(weather_facts(spark, data_dir), k)


def wind_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_speed_quantiles(weather_facts(spark, data_dir))


def wind_shear(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.wind_shear(weather_facts(spark, data_dir))


def rolling_24h_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    return wind.rolling_24h_wind(weather_facts(spark, data_dir))


def high_wind_episodes(
    spark: SparkSession, data_dir: str, threshold: float = 15.0, step_hours: int = 3
) -> DataFrame:
    return wind.high_wind_episodes(weather_facts(spark, data_dir), threshold, step_hours)


def pressure_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pressure.pressure_lows(weather_facts(spark, data_dir))


def pressure_modes(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    return modes.pressure_modes(weather_facts(spark, data_dir), count)


def storm_tracks(spark: SparkSession, data_dir: str, step_hours: float = 3, reach_km: float = 300) -> DataFrame:
    return storms.storm_tracks(weather_facts(spark, data_dir), step_hours, reach_km)


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return weibull.weibull_wind_fit(weather_facts(spark, data_dir))


def wind_speed_forecast(
    spark: SparkSession, data_dir: str, horizon_hours: float = 24, split: str = "2023-12-28 00:00:00"
) -> DataFrame:
    return forecast.wind_speed_forecast(weather_facts(spark, data_dir), horizon_hours, split)


def wind_map_tiles(spark: SparkSession, data_dir: str, first_zoom: int = 0, last_zoom: int = 8) -> DataFrame:
    """Write the map tiles where single ones can be read, and return all of them."""
    path = f"{new_work_dir(spark, 'tiles')}/wind"
    tiles.write_tiles(tiles.wind_map_tiles(weather_facts(spark, data_dir), first_zoom, last_zoom), path)
    return tiles.read_tiles(spark, path).drop("block")


# --- earlier temperatures -----------------------------------------------------------


def temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return warming.temperature_trends(temperature_history(spark, data_dir))


def heat_wave_episodes(spark: SparkSession, data_dir: str, share: float = 0.9, shortest: int = 3) -> DataFrame:
    return warming.heat_wave_episodes(temperature_history(spark, data_dir), share, shortest)


# --- audits of the fact table -------------------------------------------------------


def fact_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.fact_key_audit(weather_facts(spark, data_dir))


def wind_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.wind_consistency_audit(weather_facts(spark, data_dir))


def dew_point_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.dew_point_consistency(weather_facts(spark, data_dir))


def fact_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return layout.partition_summary(weather_facts(spark, data_dir))


def fact_gates(spark: SparkSession, data_dir: str, box: Box = DEFAULT_BOX) -> DataFrame:
    """The five fact-table checks as a report; ``quality.raise_if_failed`` enforces it."""
    return quality.fact_gate_report(weather_facts(spark, data_dir), box)


def enforce_checks(spark: SparkSession, data_dir: str, reports: str) -> None:
    """Check staging, the fact table and the default queries as a job that fails if any check does.

    Each report is stored below the new folder ``reports`` first, all of them before any
    failure is raised.
    """
    failures = []
    for name, report in (("staging_gates", staging_gates), ("fact_gates", fact_gates), ("check_report", check_report)):
        try:
            quality.store_and_enforce(report(spark, data_dir), f"{reports.rstrip('/')}/{name}", name)
        except quality.QualityCheckError as failure:
            failures.append(failure)
    if failures:
        raise quality.QualityCheckError("; ".join(map(str, failures)), [f for failure in failures for f in failure.failed])


def require_months(spark: SparkSession, data_dir: str, reports: str, first=(2023, 10), last=(2024, 4)) -> None:
    """Store which months of a range are published, then fail if one is not."""
    month_availability_check(spark, data_dir, first, last).write.parquet(reports)
    archive.ensure_available(spark.read.parquet(reports))


DEFAULT_SQL_CHECKS = (
    quality.SqlCheck("row_count", "SELECT COUNT(ts) FROM weather_facts", "gt", 10000),
    quality.SqlCheck(
        "polar_snow", "SELECT MAX(snow_density) FROM weather_facts WHERE lat > 80", "eq", 0
    ),
    quality.SqlCheck("no_rows", "SELECT ts FROM weather_facts WHERE lat > 90", "eq", 0),
)


# The default checks' verdicts: the second observes NULL (no row above 80 degrees in the box),
# the third reads a timestamp column, which is not a number.
CHECK_REPORT_SQL = """
SELECT 1 AS position, 'row_count' AS check_name, (SELECT count(ts) FROM weather_facts)::DOUBLE AS observed,
  10000.0 AS expected, (SELECT count(ts) FROM weather_facts) > 10000 AS passed
UNION ALL
SELECT 2, 'polar_snow', (SELECT max(snow_density) FROM weather_facts WHERE lat > 80)::DOUBLE, 0.0,
  coalesce((SELECT max(snow_density) FROM weather_facts WHERE lat > 80) = 0, false)
UNION ALL
SELECT 3, 'no_rows', NULL::DOUBLE, 0.0, false
"""


def check_report(spark: SparkSession, data_dir: str, checks=DEFAULT_SQL_CHECKS) -> DataFrame:
    """Every SQL check's verdict, in order; ``quality.raise_if_failed`` enforces it."""
    views = {"weather_facts": weather_facts(spark, data_dir)}
    return quality.run_sql_checks(spark, checks, views)


# --- decoded cells ----------------------------------------------------------------


def box_filter(spark: SparkSession, data_dir: str, box: Box = DEFAULT_BOX) -> DataFrame:
    return cell_values(spark, data_dir).where(in_box(box))


def stage_variable(
    spark: SparkSession,
    data_dir: str,
    variable: str = "air_temperature_at_2_metres",
    year: int = 2024,
    month: int = 1,
) -> DataFrame:
    """Stage one variable-month and return the staging table read back."""
    table = staging.stage_variable(cell_values(spark, data_dir), variable, year, month)
    path = staging.write_variable_staging(table, new_work_dir(spark, "stage"), year, month, variable)
    return spark.read.schema(table.schema).parquet(path)


def staging_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six checks per fact variable and month present in the cells, as a report."""
    cells = cell_values(spark, data_dir)
    months = cells.select(F.year("time0").alias("year"), F.month("time0").alias("month")).distinct()
    staged = staging.staged_cells(cells, FACT_VARIABLES)
    return quality.staging_gate_report(staged, months)


def _assembly_rows(cells: DataFrame, year: int, month: int, variables) -> DataFrame:
    return staging.staged_cells(cells, variables, year, month, distinct=False)


def wind_staging(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Wind staging table for a month, written (replacing any earlier one) and read back."""
    comps = [
        "eastward_wind_at_10_metres",
        "eastward_wind_at_100_metres",
        "northward_wind_at_10_metres",
        "northward_wind_at_100_metres",
    ]
    rows = assembly.wind_staging(_assembly_rows(cell_values(spark, data_dir), year, month, comps))
    path = f"{new_work_dir(spark, 'wind')}/staging/wind/month={year:04d}-{month:02d}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def wide_assembly(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    return assembly.wide_assembly(
        _assembly_rows(cell_values(spark, data_dir), year, month, FACT_VARIABLES)
    )


def global_assembly(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    cells = cell_values(spark, data_dir)
    scoped = cells.where(F.col("variable").isin(list(ARCHIVE_VARIABLES)) & in_month("time0", year, month))
    return assembly.global_assembly(current_version(scoped))


def raw_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.raw_monthly_means(cell_values(spark, data_dir))


def frost_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate.frost_steps(cell_values(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.approx_distinct_keys(cell_values(spark, data_dir))


def land_sea_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.land_sea_mask(cell_values(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.missing_value_report(cell_values(spark, data_dir))


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_row_report(cell_values(spark, data_dir))


def publication_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.publication_revisions(cell_values(spark, data_dir))


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.file_versions(cell_values(spark, data_dir), archive_objects(spark, data_dir))


def time_axis_gaps(spark: SparkSession, data_dir: str, step_hours: int = 3) -> DataFrame:
    return audits.time_axis_gaps(cell_values(spark, data_dir), step_hours)


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.grid_completeness(cell_values(spark, data_dir))


def missing_value_quarantine(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2) -> DataFrame:
    """Quarantine of a month's missing and fill values; clean rows are staged beside it."""
    wh = load.Warehouse(new_work_dir(spark, "quarantine"))
    _, bad = load.quarantine_month(spark, cell_values(spark, data_dir), wh, year, month)
    return bad


def gap_filled_month(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 2, step_hours: int = 3
) -> DataFrame:
    """Gaps of a month's staged variables with the values that fill them in the repaired tables."""
    staged = staging.staged_cells(cell_values(spark, data_dir), FACT_VARIABLES, year, month)
    return repair.repair_month(staged, new_work_dir(spark, "repair"), year, month, step_hours)


def tsv_export(
    spark: SparkSession,
    data_dir: str,
    variable: str = "air_temperature_at_2_metres",
    year: int = 2024,
    month: int = 1,
) -> DataFrame:
    """Export a staging table as headerless TSV and read the files back typed."""
    table = staging.stage_variable(cell_values(spark, data_dir), variable, year, month)
    path = f"{new_work_dir(spark, 'tsv')}/{variable}-{year:04d}-{month:02d}"
    tsv.export_tsv(table, path, variable)
    return tsv.read_tsv(spark, path)


# --- regions, analogues and typical years -----------------------------------------------


def wind_storms(spark: SparkSession, data_dir: str, threshold: float = 15.0, step_hours: int = 3) -> DataFrame:
    """Every wind storm; the cells that it hit are written to the work folder."""
    cells = stored(regions.storm_cells(weather_facts(spark, data_dir), threshold, step_hours), "storm-cells")
    return regions.storm_summary(cells, step_hours)


def prospect_areas(spark: SparkSession, data_dir: str, least_density: float = 400.0) -> DataFrame:
    return regions.prospect_areas(weather_facts(spark, data_dir), cell_values(spark, data_dir), least_density)


def weather_analogues(spark: SparkSession, data_dir: str, count: int = 5, least_age_hours: int = 24) -> DataFrame:
    return analogues.weather_analogues(weather_facts(spark, data_dir), count, least_age_hours)


def typical_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return warming.typical_months(temperature_history(spark, data_dir))


# --- grid blocks --------------------------------------------------------------------


def grid_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.flatten_frames(grid_frames(spark, data_dir)).select(
        "object_key", "variable", "time0", "lat", "lon", "value"
    )


def time_slice_select(
    spark: SparkSession, data_dir: str, time0: str = "2024-03-02 06:00:00", variables=None
) -> DataFrame:
    return frames.time_slice(grid_frames(spark, data_dir), time0, variables)


# --- archive and runs ----------------------------------------------------------------


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.manifest(archive_objects(spark, data_dir))


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.archive_completeness(archive.manifest(archive_objects(spark, data_dir)))


def month_availability_check(
    spark: SparkSession, data_dir: str, first=(2023, 10), last=(2024, 4)
) -> DataFrame:
    """Availability report; ``archive.ensure_available`` raises naming unpublished months."""
    return archive.month_availability(
        archive_objects(spark, data_dir), archive.month_range(spark, first, last)
    )


def run_target_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.run_targets(load_runs(spark, data_dir))


def load_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.load_run_summary(load_runs(spark, data_dir))


# --- fact-table layout and loads -----------------------------------------------------


def warehouse_with_facts(
    spark: SparkSession, data_dir: str, label: str, rewritten: Sequence[tuple[int, int]] = ()
) -> load.Warehouse:
    """A fresh warehouse that adds to the given weather_facts, which are read in place.

    Only the months that a job rewrites are laid out by era first.
    """
    facts, root = weather_facts(spark, data_dir), new_work_dir(spark, label)
    if not rewritten:
        return load.Warehouse(root, facts)
    inside = reduce(operator.or_, [in_month("ts", year, month) for year, month in rewritten])
    load.Warehouse(root).table(spark).write_new(facts.where(inside))
    return load.Warehouse(root, facts.where(~inside))


def era_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by era/year/month and read the routing back."""
    table = FactTable(spark, f"{new_work_dir(spark, 'era')}/weather_facts")
    table.write_new(weather_facts(spark, data_dir))
    return table.read().select("ts", "lat", "lon", "era", "year", "month")


def fact_reorganize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table key-ordered within its partitions, swapping it in when complete."""
    table = warehouse_with_facts(spark, data_dir, "reorg").table(spark)
    table.reorganize()
    return table.facts()


def fact_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 10),
    end: datetime = datetime(2023, 12, 12),
    box: Box = Box(-50.0, -20.0, 100.0, 130.0),
) -> DataFrame:
    """A ts range and sub-box from the partitioned, key-ordered table."""
    table = FactTable(spark, f"{new_work_dir(spark, 'range')}/weather_facts")
    table.write_new(weather_facts(spark, data_dir))
    return table.read_range(start, end, box)


def insert_if_absent(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """The fact table after adding a month's assembled rows whose keys are new."""
    wh = warehouse_with_facts(spark, data_dir, "insert")
    rows = wide_assembly(spark, data_dir, year, month)
    merge.insert_if_absent(wh.table(spark), rows, wh.batch("insert"))
    return wh.table(spark).facts()


def latest_revision_upsert(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """The fact table after replacing stored rows with a month's latest revision."""
    wh = warehouse_with_facts(spark, data_dir, "upsert", [(year, month)])
    rows = wide_assembly(spark, data_dir, year, month)
    merge.upsert_latest(wh.table(spark), rows, wh.batch("upsert"))
    return wh.table(spark).facts()


def skipped_conflicts(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    return merge.skipped_conflicts(
        weather_facts(spark, data_dir), wide_assembly(spark, data_dir, year, month)
    )


# Compaction changes files, not rows: the table holds exactly the rows after the insert.
FACT_COMPACTION_SQL = merge.INSERT_IF_ABSENT_SQL


def fact_compaction(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1) -> DataFrame:
    """The fact table after a month's assembled rows are appended and its partition compacted."""
    wh = warehouse_with_facts(spark, data_dir, "compact", [(year, month)])
    table = wh.table(spark)
    merge.insert_if_absent(table, wide_assembly(spark, data_dir, year, month), wh.batch("compact"))
    table.compact([(year, month)], f"{wh.root}/_compaction/{year:04d}-{month:02d}")
    return table.facts()


def monthly_load(spark: SparkSession, data_dir: str, run_date: str = "2024-02-01", as_of=None) -> DataFrame:
    """Run the monthly load into a warehouse holding the given facts; returns the inserted rows."""
    wh = warehouse_with_facts(spark, data_dir, "load")
    result = load.monthly_load(
        spark,
        cell_values(spark, data_dir),
        archive_objects(spark, data_dir),
        wh,
        run_date,
        as_of,
    )
    return result.inserted


def backfill_months(spark: SparkSession, data_dir: str, first=(2023, 11), last=(2024, 3)) -> DataFrame:
    """Status of every month of the range after catching up the pending ones."""
    wh = warehouse_with_facts(spark, data_dir, "backfill")
    return load.backfill(
        spark,
        cell_values(spark, data_dir),
        archive_objects(spark, data_dir),
        load_runs(spark, data_dir),
        wh,
        first,
        last,
    )


def daily_update(spark: SparkSession, data_dir: str, at: time = daily.RUN_TIME) -> DataFrame:
    """Outcome of every daily run that found newly published files, one row per run and month."""
    cells = cell_values(spark, data_dir)
    runs = daily.due_runs(cells, at)
    wh = warehouse_with_facts(spark, data_dir, "daily", sorted({(run.year, run.month) for run in runs}))
    return daily.daily_updates(spark, cells, wh, runs)
