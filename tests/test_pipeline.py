"""Monthly load, backfill and merges: idempotence, first write wins, failures write nothing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from gridmart import jobs
from gridmart.operators.layout import FactTable
from gridmart.operators.merge import insert_if_absent, one_row_per_key, upsert_latest
from gridmart.plans import load
from gridmart.session import new_work_dir
from gridmart.settings import FACT_COLUMNS
from gridmart.sources.tables import FACT_SCHEMA, archive_objects, cell_values, load_runs, weather_facts


def _keys(df):
    return {(r["ts"], r["lat"], r["lon"]) for r in df.select("ts", "lat", "lon").collect()}


def laid_out_warehouse(spark, data_dir):
    """A warehouse that holds all facts itself, era by era."""
    wh = load.Warehouse(new_work_dir(spark, "t-laid-out"))
    wh.table(spark).write_new(weather_facts(spark, data_dir))
    return wh


def test_monthly_load_inserts_new_keys_once(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-load")
    cells, listing = cell_values(spark, sf001), archive_objects(spark, sf001)
    before = weather_facts(spark, sf001)
    result = load.monthly_load(spark, cells, listing, wh, "2024-02-01")
    expected_new = _keys(jobs.wide_assembly(spark, sf001)) - _keys(before)
    assert result.rows_inserted == len(expected_new) > 0
    assert _keys(result.inserted) == expected_new
    table = wh.table(spark).facts()
    assert table.count() == before.count() + len(expected_new)
    # stored rows are unchanged
    assert before.exceptAll(table).count() == 0
    assert {r["check_name"] for r in result.staging_report.collect()} >= {"row_count", "max_lat"}
    assert result.staging_report.count() == 48
    assert result.fact_report.count() == 5
    again = load.monthly_load(spark, cells, listing, wh, "2024-02-01")
    assert again.rows_inserted == 0 and wh.table(spark).facts().count() == table.count()


def test_failed_gate_leaves_facts_untouched(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-fail")
    before = wh.table(spark).facts().count()
    with pytest.raises(load.LoadFailed) as err:
        load.monthly_load(spark, cell_values(spark, sf001), archive_objects(spark, sf001), wh, "2024-03-01")
    assert any(f["check_name"] == "day_coverage" for f in err.value.failed)
    assert wh.table(spark).facts().count() == before


def test_backfill_statuses_and_rerun(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-backfill")
    args = (cell_values(spark, sf001), archive_objects(spark, sf001), load_runs(spark, sf001), wh)
    first = {(r["year"], r["month"]): (r["status"], r["rows_inserted"]) for r in load.backfill(spark, *args).collect()}
    assert first[(2023, 11)] == ("done", None)
    assert first[(2023, 12)] == ("done", None)
    assert first[(2024, 1)][0] == "loaded" and first[(2024, 1)][1] > 0
    assert first[(2024, 2)] == ("failed", 0)
    assert first[(2024, 3)] == ("unavailable", None)
    n = wh.table(spark).facts().count()
    second = {(r["year"], r["month"]): r["status"] for r in load.backfill(spark, *args).collect()}
    assert second[(2024, 1)] == "done"
    assert wh.table(spark).facts().count() == n


def _rows(spark, data):
    return spark.createDataFrame(data, FACT_SCHEMA)


def _row(ts, lat, lon, *measures):
    vals = list(measures) + [None] * (12 - len(measures))
    return (ts, lat, lon, *vals)


def test_first_write_wins_and_duplicates_collapse(spark):
    from datetime import datetime

    t = datetime(2024, 1, 5, 3)
    table = FactTable(spark, new_work_dir(spark, "t-merge") + "/facts")
    table.write_new(_rows(spark, [_row(t, -10.0, 110.0, 1.0)]))
    # made-up fact rows for the test: a stored key, a key repeated three times, a new key
    new = _rows(
        spark,
        [
            _row(t, -10.0, 110.0, 9.0),  # stored key: skipped
            _row(t, -20.0, 120.0, float("nan")),
            _row(t, -20.0, 120.0, 5.0),
            _row(t, -20.0, 120.0, None),  # NULL sorts first, so this one survives
            _row(t, 0.0, 100.0, 2.0),
        ],
    )
    result = insert_if_absent(table, new, new_work_dir(spark, "t-batch"))
    assert result.count == 2
    got = {(r["lat"], r["lon"]): r["eastward_wind_at_100_metres"] for r in table.facts().collect()}
    assert got[(-10.0, 110.0)] == 1.0
    assert got[(-20.0, 120.0)] is None
    assert insert_if_absent(table, new, new_work_dir(spark, "t-batch")).count == 0
    assert table.facts().count() == 3


def test_nan_is_greatest_when_choosing_survivor(spark):
    from datetime import datetime

    t = datetime(2024, 1, 5, 3)
    rows = _rows(spark, [_row(t, 1.0, 1.0, float("nan")), _row(t, 1.0, 1.0, 7.0)])
    assert one_row_per_key(rows).first()["eastward_wind_at_100_metres"] == 7.0


def test_null_key_fails_before_writing(spark):
    from datetime import datetime

    table = FactTable(spark, new_work_dir(spark, "t-null") + "/facts")
    with pytest.raises(ValueError):
        insert_if_absent(table, _rows(spark, [_row(None, 1.0, 1.0, 1.0), _row(datetime(2024, 1, 1), 1.0, 1.0)]),
                         new_work_dir(spark, "t-b"))
    assert not table.exists()


def test_upsert_replaces_and_is_idempotent(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-upsert", [(2024, 1)])
    rows = jobs.wide_assembly(spark, sf001)
    upsert_latest(wh.table(spark), rows, wh.batch(uuid.uuid4().hex))
    once = wh.table(spark).facts()
    n = once.count()
    assert once.join(rows, ["ts", "lat", "lon"], "left_semi").exceptAll(rows.select(*FACT_COLUMNS)).count() == 0
    upsert_latest(wh.table(spark), rows, wh.batch(uuid.uuid4().hex))
    assert wh.table(spark).facts().count() == n
    untouched = weather_facts(spark, sf001).where(F.month("ts") == 12)
    assert untouched.exceptAll(wh.table(spark).facts()).count() == 0


def test_partition_stats_judge_like_a_full_scan(spark, sf001):
    from gridmart.operators.quality import fact_gate_report, fact_gate_report_from_stats

    wh = laid_out_warehouse(spark, sf001)
    load.monthly_load(spark, cell_values(spark, sf001), archive_objects(spark, sf001), wh, "2024-02-01")
    upsert_latest(wh.table(spark), jobs.wide_assembly(spark, sf001), wh.batch(uuid.uuid4().hex))
    table = wh.table(spark)
    # statistics left short by a stop between an append and its statistics heal on refresh
    table._write_stats(table.read_months([(2024, 1)]).limit(1), "overwrite")
    table.refresh_stats([(2024, 1)])
    full = sorted(map(tuple, fact_gate_report(table.facts()).collect()))
    quick = sorted(map(tuple, fact_gate_report_from_stats(table.stats()).collect()))
    assert full == quick
    assert table.stats().agg(F.sum("rows")).first()[0] == table.facts().count()


def test_triggered_months_load_once(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-trigger")
    before = wh.table(spark).facts().count()
    on_months = load.load_when_triggered(spark, cell_values(spark, sf001), wh)
    on_months([(2023, 11), (2024, 1)])
    on_months([(2024, 2), (2024, 1)])
    entries = load.read_log(spark, wh).count()
    on_months([(2024, 1), (2024, 2), (2023, 11)])
    assert load.read_log(spark, wh).count() == entries
    got = {(r["year"], r["month"]): (r["status"], r["rows_inserted"]) for r in load.month_loads(spark, wh).collect()}
    added = wh.table(spark).facts().count() - before
    assert got == {(2023, 11): ("failed", 0), (2024, 1): ("loaded", added), (2024, 2): ("failed", 0)} and added > 0
    failures = spark.read.parquet(f"{wh.reports}/triggered_failures")
    assert {(r[0], r[1]) for r in failures.select("year", "month").distinct().collect()} == {(2023, 11), (2024, 2)}


class Stopped(RuntimeError):
    """Stands for the loss of the process that runs a load."""


def stop_at(monkeypatch, stage: str) -> None:
    """Let the next load stop at a stage, with what it had written until then."""
    write_staging, write_log, append = load.write_staging, load.write_log, FactTable.append

    def staging(staged, *where):
        if stage == "during staging":
            write_staging(staged.where("variable < 'e'"), *where)
        raise Stopped

    def part(table, rows):
        append(table, rows.where(F.dayofmonth("ts") <= 10))
        raise Stopped

    def log(*entry):
        if "committed" in entry:
            raise Stopped
        write_log(*entry)

    if stage.endswith("staging"):
        monkeypatch.setattr(load, "write_staging", staging)
    elif stage == "during the append":
        monkeypatch.setattr(FactTable, "append", part)
    else:
        monkeypatch.setattr(load, "write_log", log)


@pytest.mark.parametrize("other_cut_off", [False, True])
@pytest.mark.parametrize("stage", ["before staging", "during staging", "during the append", "before the log entry"])
def test_load_resumes_from_any_stop(spark, sf001, monkeypatch, stage, other_cut_off):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-stop")
    cells, listing = cell_values(spark, sf001), archive_objects(spark, sf001)
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        stop_at(patched, stage)
        load.monthly_load(spark, cells, listing, wh, "2024-02-01")
    assert load.readable_facts(spark, wh).where("ts >= '2024-01-01'").count() == 0
    result = load.monthly_load(spark, cells, listing, wh, "2024-02-01", as_of="2024-12-31 00:00:00" if other_cut_off else None)
    expected = jobs.insert_if_absent(spark, sf001)
    readable = load.readable_facts(spark, wh)
    assert readable.count() == expected.count() and readable.exceptAll(expected).count() == 0
    if not other_cut_off:
        assert result.rows_inserted == expected.count() - weather_facts(spark, sf001).count()


def test_missing_values_stored_as_null_or_quarantined_on_request(spark, odd):
    cells, listing = cell_values(spark, odd), archive_objects(spark, odd)
    with pytest.raises(load.LoadFailed):
        load.monthly_load(spark, cells, listing, jobs.warehouse_with_facts(spark, odd, "t-miss"), "2024-02-01")
    wh = jobs.warehouse_with_facts(spark, odd, "t-null")
    as_null = load.monthly_load(spark, cells, listing, wh, "2024-02-01", missing="null")
    measures = [c for c in FACT_COLUMNS[3:11]]
    nulls = as_null.inserted.where(" OR ".join(f"{m} IS NULL" for m in measures)).count()
    assert as_null.rows_inserted > 0 and nulls > 0
    assert as_null.inserted.where(" OR ".join(f"isnan({m})" for m in measures)).count() == 0
    wh2 = jobs.warehouse_with_facts(spark, odd, "t-quar")
    quarantined = load.monthly_load(spark, cells, listing, wh2, "2024-02-01", missing="quarantine")
    assert 0 < quarantined.rows_inserted < as_null.rows_inserted
    assert spark.read.parquet(load.quarantine_path(wh2, 2024, 1)).count() > 0


def test_readers_skip_a_month_whose_load_is_unfinished(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-readable")
    cells, listing = cell_values(spark, sf001), archive_objects(spark, sf001)
    as_of = cells.agg(F.max("published_at")).first()[0]
    # a load that stopped after appending part of January
    load.write_log(spark, wh, 2024, 1, "stopped-load", "started", as_of)
    partial = jobs.wide_assembly(spark, sf001).where(F.dayofmonth("ts") > 20)
    wh.table(spark).append(partial)
    assert load.open_months(spark, wh) == [(2024, 1)]
    assert load.readable_facts(spark, wh).where(F.month("ts") == 1).count() == 0
    assert load.readable_facts(spark, wh).where(F.month("ts") == 12).count() > 0
    load.monthly_load(spark, cells, listing, wh, "2024-02-01")
    assert load.open_months(spark, wh) == []
    readable = load.readable_facts(spark, wh)
    assert readable.count() == wh.table(spark).facts().count()
    assert readable.groupBy("ts", "lat", "lon").count().where("count > 1").count() == 0


def test_compaction_keeps_rows_and_orders_files(spark, sf001):
    from gridmart.session import list_files

    wh = laid_out_warehouse(spark, sf001)
    table = wh.table(spark)
    rows = jobs.wide_assembly(spark, sf001)
    for day_lo, day_hi in ((1, 10), (11, 20), (21, 31)):
        part = rows.where(F.dayofmonth("ts").between(day_lo, day_hi))
        insert_if_absent(table, part, wh.batch(uuid.uuid4().hex))
    before = sorted(map(tuple, table.facts().collect()))
    month_dir = f"{table.path}/era=2020-2029/year=2024/month=1"
    files_before = len(list_files(spark, month_dir))
    n = table.compact([(2024, 1)], new_work_dir(spark, "t-compact-copy"))
    assert n == table.read_months([(2024, 1)]).count()
    assert sorted(map(tuple, table.facts().collect())) == before
    assert len(list_files(spark, month_dir)) <= files_before
    assert sorted(map(tuple, fact_gate_rows(table))) == sorted(map(tuple, fact_gate_rows(table, full=True)))


def fact_gate_rows(table, full=False):
    from gridmart.operators.quality import fact_gate_report, fact_gate_report_from_stats

    return (fact_gate_report(table.facts()) if full else fact_gate_report_from_stats(table.stats())).collect()

def test_failed_month_loads_once_a_fix_is_published(spark, sf001):
    wh = jobs.warehouse_with_facts(spark, sf001, "t-recover")
    cells, listing = cell_values(spark, sf001), archive_objects(spark, sf001)
    stored = load.readable_facts(spark, wh).count()
    short = cells.where("variable <> 'snow_density' OR dayofmonth(time0) <= 10")
    with pytest.raises(load.LoadFailed):
        load.monthly_load(spark, short, listing, wh, "2024-02-01")
    assert load.readable_facts(spark, wh).count() == stored
    # One cell arrives only after the month has been loaded.
    late = "lat = 0 AND lon = 120 AND dayofmonth(time0) = 20 AND hour(time0) = 12"
    first = load.monthly_load(spark, cells.where(f"NOT ({late})"), listing, wh, "2024-02-01")
    again = load.monthly_load(spark, cells, listing, wh, "2024-02-01")
    missed = jobs.wide_assembly(spark, sf001).where(late.replace("time0", "ts")).count()
    assert first.rows_inserted > 0 and again.rows_inserted == missed == again.inserted.count()


def test_readers_keep_the_layout_they_began_with(spark, sf001):
    facts = weather_facts(spark, sf001)
    table = FactTable(spark, new_work_dir(spark, "t-versions") + "/facts", base=facts)
    day = facts.where("ts = '2023-12-05 00:00:00'")
    shifted = day.withColumn("ts", F.expr("ts + interval 60 days"))
    table.append(shifted)
    assert not table.compact([(2024, 2)], new_work_dir(spark, "t-copy")) == 0
    with pytest.raises(ValueError, match="reorganize"):
        upsert_latest(table, day, new_work_dir(spark, "t-copy"))
    before = table.facts()
    previous = table.reorganize()
    assert previous == table.path and table.base is None
    again = FactTable(spark, table.path)
    upsert_latest(again, day, new_work_dir(spark, "t-copy"))
    again.append(shifted.withColumn("ts", F.expr("ts + interval 1 hour")))
    assert again.reorganize() == again.versions[0]
    expected = facts.count() + day.count()
    assert before.count() == expected and again.facts().count() == expected + day.count()
    assert FactTable(spark, table.path).facts().exceptAll(again.facts()).count() == 0
