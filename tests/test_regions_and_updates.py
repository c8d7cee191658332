"""Wind storms, areas for wind farms, weather analogues, typical months and daily updates."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql

from gridmart import jobs
from gridmart.operators.components import connected_components
from gridmart.plans import analogues, daily, regions, warming
from gridmart.plans.pressure import MSLP
from gridmart.sources.tables import cell_values, weather_facts

CASES = [
    (jobs.wind_storms, regions.WIND_STORMS_SQL),
    (jobs.prospect_areas, regions.PROSPECT_AREAS_SQL),
    (jobs.weather_analogues, analogues.WEATHER_ANALOGUES_SQL),
    (jobs.typical_months, warming.TYPICAL_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_lower_limit_joins_more_land(spark, sf001):
    sql = regions.PROSPECT_AREAS_SQL.replace(">= 400", ">= 50")
    areas = jobs.prospect_areas(spark, sf001, 50.0)
    assert_matches_sql(areas, sf001, sql)
    assert areas.agg(F.max("cells")).first()[0] > 1


def test_components_of_struct_nodes(spark):
    rng = random.Random(5)
    edges = [((rng.randrange(60), "x"), (rng.randrange(60), "x")) for _ in range(45)] + [(None, (1, "x"))]
    root = {n: n for edge in edges[:-1] for n in edge if edge[0] != edge[1]}

    def find(n):
        return n if root[n] == n else find(root[n])

    for a, b in edges[:-1]:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    node = "struct<n: int, s: string>"
    found = connected_components(spark.createDataFrame(edges, f"a {node}, b {node}")).collect()
    assert {tuple(r["node"]): tuple(r["component"]) for r in found} == {n: find(n) for n in root}
    assert len(found) == len(root)


def test_analogues_across_blocks_and_levels(spark, sf001):
    facts = weather_facts(spark, sf001).withColumn(MSLP, F.col(MSLP).cast("double"))
    whole = {tuple(r) for r in analogues.weather_analogues(facts).collect()}
    assert {tuple(r) for r in analogues.weather_analogues(facts.withColumn(MSLP, F.col(MSLP) + 4096)).collect()} == whole
    # The sums of small blocks are added in another order.
    small = {tuple(r) for r in analogues.weather_analogues(facts, block_steps=100, block_cells=8).collect()}
    assert {r[:2] for r in small} == {r[:2] for r in whole} and len(small - whole) < len(whole) / 100


def test_daily_updates_revise_and_go_on_after_failures(spark, sf001):
    cells = cell_values(spark, sf001)
    runs = daily.due_runs(cells)
    wh = jobs.warehouse_with_facts(spark, sf001, "daily-test", [(2024, 1), (2024, 2)])
    stored = wh.table(spark).facts().where("ts >= '2024-01-01'").count()
    done = daily.daily_updates(spark, cells, wh, runs)
    outcomes = {(str(r["run_at"]), r["month"]): tuple(r)[3:] for r in done.collect()}
    first, failed, revised = (outcomes[k] for k in (("2024-02-08 07:00:00", 1), ("2024-03-09 07:00:00", 2), ("2024-04-03 07:00:00", 1)))
    assert {o[0] for k, o in outcomes.items() if k[0] < "2024-02-08"} == {"waiting"} and len(outcomes) == len(runs)
    assert first[0] == revised[0] == "updated" and failed == ("failed", 0, 0)
    assert revised[1] == 0 < revised[2]
    facts = wh.table(spark).facts()
    latest = jobs.wide_assembly(spark, sf001)
    assert facts.where("ts >= '2024-01-01'").count() == stored + first[1]
    assert latest.exceptAll(facts.select(*latest.columns)).count() == 0
    # Between the first and the second update, only the air temperature of five days was revised.
    before = jobs.assembly.wide_assembly(
        jobs.staging.staged_cells(cells, jobs.FACT_VARIABLES, 2024, 1, as_of=datetime.datetime(2024, 2, 8, 7))
    )
    assert latest.exceptAll(before.select(*latest.columns)).count() == revised[2]
    assert spark.read.parquet(daily.failures_path(wh)).where("month = 2").count() > 0

    again = daily.daily_updates(spark, cells, wh, runs)
    assert sorted(again.collect()) == sorted(done.collect()) and facts.count() == wh.table(spark).facts().count()


def test_a_stopped_update_keeps_its_counts(spark, sf001, monkeypatch):
    cells = cell_values(spark, sf001)
    run = next(r for r in daily.due_runs(cells) if r.complete)
    wh = jobs.warehouse_with_facts(spark, sf001, "daily-stop", [(2024, 1)])
    with monkeypatch.context() as patch:
        # The stop is made up for the test: the table is updated, but the outcome is not stored.
        patch.setattr(daily, "outcomes_path", lambda wh: f"{wh.root}/none")
        lost = daily.daily_updates(spark, cells, wh, [run]).collect()
    rows = wh.table(spark).facts().count()
    assert daily.daily_updates(spark, cells, wh, [run]).collect() == lost and lost[0]["rows_added"] > 0
    assert wh.table(spark).facts().count() == rows


def test_a_file_published_at_the_run_belongs_to_it(spark):
    # Made-up publications, at and just after seven o'clock.
    rows = [("a", datetime.datetime(2024, 2, 5, 7), datetime.datetime(2024, 1, 1)), ("b", datetime.datetime(2024, 2, 5, 7, 0, 1), datetime.datetime(2024, 1, 1))]
    cells = spark.createDataFrame(rows, "variable string, published_at timestamp_ntz, time0 timestamp_ntz")
    found = daily.due_runs(cells, variables=("a", "b"))
    assert found == [daily.DueRun(datetime.datetime(2024, 2, 5, 7), 2024, 1, False), daily.DueRun(datetime.datetime(2024, 2, 6, 7), 2024, 1, True)]
