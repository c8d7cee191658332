"""Gates, era routing, TSV round trips, archive parsing and grid blocks on small built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from gridmart.operators.layout import FactTable, route
from gridmart.operators.quality import (
    QualityCheckError,
    SqlCheck,
    fact_gate_report,
    raise_if_failed,
    run_sql_checks,
    staging_gate_report,
)
from gridmart.session import new_work_dir
from gridmart.sources.frames import MissingTimeSlice, flatten_frames, time_slice
from gridmart.sources.tables import FACT_SCHEMA, GRID_FRAMES_SCHEMA
from gridmart.sources.tsv import BulkLoadError, bulk_load_tsv, export_tsv, read_tsv


def _staged(spark, n_rows: int, days: int, lat_max: float = 10.0):
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(n_rows):
        day = i % days
        rows.append(("snow_density", -50.0 if i % 3 == 0 else lat_max, 100.0 if i % 2 else 150.0,
                     start + timedelta(days=day, microseconds=i), 1.0))
    return spark.createDataFrame(rows, "variable string, lat double, lon double, time0 timestamp_ntz, value float")


def _report(spark, staged):
    months = spark.createDataFrame([(2024, 1)], "year int, month int")
    rep = staging_gate_report(staged, months, variables=["snow_density", "snow_depth"])
    return {(r["variable"], r["check_name"]): (r["observed"], r["passed"]) for r in rep.collect()}


def test_row_count_gate_is_strict(spark):
    assert _report(spark, _staged(spark, 10_000, 31))[("snow_density", "row_count")] == (10_000.0, False)
    assert _report(spark, _staged(spark, 10_001, 31))[("snow_density", "row_count")] == (10_001.0, True)


@pytest.mark.parametrize("days,ok", [(27, False), (28, True), (31, True)])
def test_day_coverage(spark, days, ok):
    assert _report(spark, _staged(spark, 10_001, days))[("snow_density", "day_coverage")][1] is ok


def test_missing_variable_fails_all_six(spark):
    rep = _report(spark, _staged(spark, 10_001, 31))
    checks = {k: v for k, v in rep.items() if k[0] == "snow_depth"}
    assert len(checks) == 6 and not any(passed for _, passed in checks.values())
    assert checks[("snow_depth", "row_count")][0] == 0.0
    assert checks[("snow_depth", "day_coverage")][0] == 1.0
    assert checks[("snow_depth", "max_lat")][0] is None


def test_missing_northern_edge_fails_only_max_lat(spark):
    rep = _report(spark, _staged(spark, 10_001, 31, lat_max=9.75))
    failed = {k[1] for k, (_, ok) in rep.items() if k[0] == "snow_density" and not ok}
    assert failed == {"max_lat"}


def test_fact_gates_on_empty_table_and_enforcement(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    rep = {r["check_name"]: (r["observed"], r["passed"]) for r in fact_gate_report(empty).collect()}
    assert rep["row_count"] == (0.0, False) and rep["max_lat"] == (None, False)
    with pytest.raises(QualityCheckError):
        raise_if_failed(fact_gate_report(empty), "facts")


def test_sql_checks_report_every_verdict(spark):
    facts = spark.createDataFrame([(datetime(2024, 1, 1), 1.0, 2.0) + (1.0,) * 12], FACT_SCHEMA)
    checks = [
        SqlCheck("count", "SELECT COUNT(ts) FROM weather_facts", "ge", 1),
        SqlCheck("empty", "SELECT ts FROM weather_facts WHERE lat > 90", "eq", 0),
        SqlCheck("text", "SELECT 'x' FROM weather_facts", "eq", 0),
        SqlCheck("null", "SELECT MAX(lat) FROM weather_facts WHERE lat > 5", "le", 0),
    ]
    rep = run_sql_checks(spark, checks, {"weather_facts": facts})
    got = [(r["position"], r["check_name"], r["observed"], r["passed"]) for r in rep.orderBy("position").collect()]
    assert got == [(1, "count", 1.0, True), (2, "empty", None, False), (3, "text", None, False), (4, "null", None, False)]


def test_era_boundaries(spark):
    ok = [datetime(1987, 12, 31, 23, 59, 58), datetime(1988, 1, 1), datetime(2029, 12, 31, 23, 59, 58)]
    rows = spark.createDataFrame([(t, 0.0, 0.0) + (None,) * 12 for t in ok], FACT_SCHEMA)
    eras = [r["era"] for r in route(rows).orderBy("ts").collect()]
    assert eras == ["1949-1987", "1988-1995", "2020-2029"]
    for bad in (datetime(1987, 12, 31, 23, 59, 59), datetime(1948, 6, 1), datetime(2030, 1, 1)):
        table = FactTable(spark, new_work_dir(spark, "t-era") + "/facts")
        with pytest.raises(ValueError):
            table.write_new(spark.createDataFrame([(bad, 0.0, 0.0) + (None,) * 12], FACT_SCHEMA))
        assert not table.exists()


def test_range_read_prunes_partitions(spark):
    rows = [(datetime(2023, m, 15), -30.0, 110.0) + (float(m),) * 12 for m in range(1, 13)]
    table = FactTable(spark, new_work_dir(spark, "t-range") + "/facts")
    table.write_new(spark.createDataFrame(rows, FACT_SCHEMA))
    df = table.read_range(datetime(2023, 3, 1), datetime(2023, 4, 1))
    assert df.count() == 1
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan and "PushedFilters" in plan


def test_tsv_round_trip_and_bulk_load(spark):
    # made-up staging rows for the test, including micro-second times, NaN, NULL and -0.0
    rows = [
        (-50.0, 100.0, datetime(2024, 1, 1, 0, 0, 0), 1.5),
        (10.0, 150.0, datetime(2024, 1, 1, 3, 0, 0, 120), -0.0),
        (0.25, 100.25, datetime(2024, 1, 2), float("nan")),
        (0.5, 100.5, datetime(2024, 1, 3), None),
        (1.0, 101.0, datetime(2024, 1, 4), 123456.78),
    ]
    df = spark.createDataFrame(rows, "lat double, lon double, time0 timestamp_ntz, v float")
    work = new_work_dir(spark, "t-tsv")
    export_tsv(df, f"{work}/out", "v")
    text = sorted(r["value"] for r in spark.read.text(f"{work}/out").collect())
    assert any("2024-01-01 03:00:00.000120" in line for line in text)
    assert any(line.endswith("\t") for line in text)
    back = {(r["lat"], r["time0"]): r["value"] for r in read_tsv(spark, f"{work}/out").collect()}
    assert back[(-50.0, datetime(2024, 1, 1))] == 1.5
    assert back[(0.25, datetime(2024, 1, 2))] is None and back[(0.5, datetime(2024, 1, 3))] is None
    with pytest.raises(BulkLoadError):
        bulk_load_tsv(spark, f"{work}/out", f"{work}/strict")
    loaded = bulk_load_tsv(spark, f"{work}/out", f"{work}/lenient", empty_as_null=True)
    assert loaded.count() == 5


@pytest.mark.parametrize("line", ["", "3.5f\t1\t2024-01-01 00:00:00\t1", "1\t1\t2024-01-01 00:00:00\t1d", "1\t1", "1\t1\t2024-01-01 00:00:00\t1\t"])
def test_one_bad_line_fails_the_bulk_load(spark, line):
    # Made-up lines, of which only the second is wrong.
    work, good = new_work_dir(spark, "t-lines"), "1.5\t-2e1\t2024-01-01 00:00:00\t.5"
    spark.createDataFrame([(good,), (line,), (good,)], "value string").coalesce(1).write.text(f"{work}/in")
    with pytest.raises(BulkLoadError):
        bulk_load_tsv(spark, f"{work}/in", f"{work}/target")
    spark.createDataFrame([(good,)], "value string").write.text(f"{work}/good")
    assert bulk_load_tsv(spark, f"{work}/good", f"{work}/target").count() == 1


def test_bulk_load_is_all_or_nothing(spark):
    work = new_work_dir(spark, "t-bad")
    spark.createDataFrame([("1.0\t2.0\t2024-01-01 00:00:00\t3.0",), ("1.0\t2.0\tnot-a-time\t3.0",)], "line string") \
        .coalesce(1).write.text(f"{work}/in")
    with pytest.raises(BulkLoadError):
        bulk_load_tsv(spark, f"{work}/in", f"{work}/target", empty_as_null=True)
    assert not _exists(spark, f"{work}/target")


def _exists(spark, path):
    from gridmart.session import list_files

    return bool(list_files(spark, path))


def _frames(spark, rows):
    return spark.createDataFrame(rows, GRID_FRAMES_SCHEMA)


def test_flatten_keeps_axis_order_and_nulls(spark):
    t = datetime(2024, 3, 1)
    df = _frames(spark, [("k", "v", t, [10.0, 0.0], [100.0, 110.0, 120.0], [None, [1.0, float("nan"), None]])])
    got = [(r["lat"], r["lon"], r["value"]) for r in flatten_frames(df).collect()]
    assert got[:3] == [(10.0, 100.0, None), (10.0, 110.0, None), (10.0, 120.0, None)]
    assert got[3][2] == 1.0 and got[4][2] != got[4][2] and got[5][2] is None


def test_flatten_rejects_bad_shapes(spark):
    t = datetime(2024, 3, 1)
    bad = _frames(spark, [("k", "v", t, [10.0, 0.0], [100.0, 110.0], [[1.0, 2.0]])])
    with pytest.raises(Exception):
        flatten_frames(bad).collect()
    ragged = _frames(spark, [("k", "v", t, [10.0], [100.0, 110.0], [[1.0]])])
    with pytest.raises(Exception):
        flatten_frames(ragged).collect()


def test_time_slice_requires_exact_label(spark):
    t = datetime(2024, 3, 1, 6)
    df = _frames(spark, [("k", "a", t, [1.0], [2.0], [[3.0]]), ("k", "b", t + timedelta(microseconds=1), [1.0], [2.0], [[4.0]])])
    assert time_slice(df, "2024-03-01 06:00:00", ["a"]).count() == 1
    with pytest.raises(MissingTimeSlice, match="b"):
        time_slice(df, "2024-03-01 06:00:00")


def test_callable_criterion(spark):
    facts = spark.createDataFrame([(datetime(2024, 1, 1), 1.0, 2.0) + (1.0,) * 12], FACT_SCHEMA)
    checks = [
        SqlCheck("has_rows", "SELECT ts, lat FROM weather_facts", lambda row: row is not None and row["lat"] == 1.0),
        SqlCheck("none", "SELECT ts FROM weather_facts WHERE lat > 5", lambda row: row is None),
        SqlCheck("bad", "SELECT ts FROM weather_facts", lambda row: False),
    ]
    rep = run_sql_checks(spark, checks, {"weather_facts": facts}).orderBy("position").collect()
    assert [r["passed"] for r in rep] == [True, True, False]


def test_fact_writes_conform_to_schema(spark):
    from gridmart.settings import FACT_COLUMNS

    table = FactTable(spark, new_work_dir(spark, "t-conform") + "/facts")
    wide = spark.createDataFrame(
        [(datetime(2024, 1, 1), 1, 2) + (1.25,) * 12], ["ts", "lat", "lon"] + list(FACT_COLUMNS[3:])
    )
    table.write_new(wide)
    got = table.facts()
    assert got.schema == FACT_SCHEMA and got.first()["lat"] == 1.0


def test_cluster_settings_scale_with_input():
    from gridmart.session import cluster_settings

    small, large = cluster_settings(10 * 2**20), cluster_settings(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_rewrite_tasks_follow_the_size_estimate(spark, sf001):
    from gridmart.operators.layout import target_partitions
    from gridmart.sources.tables import weather_facts

    facts = route(weather_facts(spark, sf001))
    assert target_partitions(facts) == 1
    assert target_partitions(facts, target_bytes=16 * 1024) > 4


def test_time_literals_ignore_the_session_zone(spark):
    from gridmart.functions.columns import in_month
    from gridmart.operators.versions import current_version
    from gridmart.sources.tables import CELL_VALUES_SCHEMA

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        edges = [datetime(1987, 12, 31, 23, 59, 58), datetime(1988, 1, 1), datetime(2024, 2, 1)]
        rows = spark.createDataFrame([(t, 0.0, 0.0) + (None,) * 12 for t in edges], FACT_SCHEMA)
        got = [(r["era"], r["in_jan"]) for r in route(rows).withColumn("in_jan", in_month("ts", 2024, 1))
               .orderBy("ts").collect()]
        assert got == [("1949-1987", False), ("1988-1995", False), ("2020-2029", False)]
        p1, p2 = datetime(2024, 2, 5, 1), datetime(2024, 2, 5, 2)
        cells = spark.createDataFrame(
            [("k", "v", datetime(2024, 1, 1), 1.0, 1.0, 1.0, p1), ("k", "v", datetime(2024, 1, 1), 1.0, 1.0, 2.0, p2)],
            CELL_VALUES_SCHEMA,
        )
        assert [r["value"] for r in current_version(cells, as_of=p1).collect()] == [1.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
