"""Plan checks: plans stay in the JVM, and stored-key reads prune partitions."""

from __future__ import annotations

import pytest

from gridmart import jobs
from gridmart.operators.components import connected_components
from gridmart.operators.layout import FactTable
from gridmart.plans import storms
from gridmart.session import new_work_dir, stored
from gridmart.sources.tables import weather_facts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonMapInArrow", "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

READ_ONLY_JOBS = [
    jobs.cell_monthly_stats, jobs.daily_temperature_summary, jobs.diurnal_cycle, jobs.box_mean_series,
    jobs.point_series, jobs.temperature_anomaly, jobs.grid_coarsen, jobs.month_over_month_change,
    jobs.fact_unpivot, jobs.relative_humidity, jobs.wind_capacity_factor, jobs.wind_rose,
    jobs.wind_resource_summary, jobs.top_windy_cells, jobs.wind_speed_quantiles, jobs.wind_shear,
    jobs.rolling_24h_wind, jobs.high_wind_episodes, jobs.pressure_lows, jobs.fact_key_audit,
    jobs.wind_consistency_audit, jobs.dew_point_consistency, jobs.fact_partition_summary, jobs.fact_gates,
    jobs.box_filter, jobs.staging_gates, jobs.wide_assembly, jobs.global_assembly, jobs.raw_monthly_means,
    jobs.frost_steps, jobs.approx_distinct_keys, jobs.land_sea_mask, jobs.missing_value_report,
    jobs.duplicate_row_report, jobs.publication_revisions, jobs.file_versions, jobs.time_axis_gaps,
    jobs.grid_completeness, jobs.grid_flatten, jobs.time_slice_select, jobs.archive_manifest,
    jobs.archive_completeness, jobs.month_availability_check, jobs.run_target_month, jobs.load_run_summary,
    jobs.skipped_conflicts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(jobs.wind_shear(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "wind_speed_100m" in schema and "air_pressure_at_mean_sea_level" not in schema


def test_stored_key_read_prunes_partitions(spark, sf001):
    table = FactTable(spark, new_work_dir(spark, "t-plan") + "/facts")
    table.write_new(weather_facts(spark, sf001))
    plan = _plan(table.read_months([(2024, 1)]).select("ts", "lat", "lon"))
    assert "PartitionFilters: [" in plan and "202401" in plan


def test_assembly_is_one_exchange_and_a_broadcast(spark, sf001):
    plan = _plan(jobs.wide_assembly(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PushedFilters: [" in plan and "In(variable" in plan


def test_lows_and_links_are_never_broadcast(spark):
    lows = stored(spark.range(9).selectExpr("timestamp_ntz'2024-01-01 00:00:00' AS ts", "id * 1D AS lat", "0D AS lon", "1F AS pressure"))
    links = storms.low_links(lows)
    assert "SortMergeJoin" in _plan(links) and "BroadcastHashJoin" not in _plan(links)
    assert "BroadcastHashJoin" not in _plan(connected_components(links, "low", "before"))
