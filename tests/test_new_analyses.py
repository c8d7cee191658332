"""Storms, wind fits, forecasts, map tiles, temperature records and repairs."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from table_checks import assert_matches_sql

from gridmart import jobs
from gridmart.functions.columns import is_valid
from gridmart.operators import repair, staging
from gridmart.plans import forecast, storms, tiles, warming, weibull
from gridmart.session import new_work_dir
from gridmart.sources.tables import cell_values, temperature_history, weather_facts

CASES = [
    (jobs.storm_tracks, storms.STORM_TRACKS_SQL),
    (jobs.wind_map_tiles, tiles.WIND_MAP_TILES_SQL),
    (jobs.heat_wave_episodes, warming.HEAT_WAVE_EPISODES_SQL),
    (jobs.gap_filled_month, repair.GAP_FILLED_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, 6 if job is jobs.gap_filled_month else 10)


def test_trends_match_sql(spark, sf001):
    assert_matches_sql(jobs.temperature_trends(spark, sf001), sf001, warming.TEMPERATURE_TRENDS_SQL, 7)


def test_trends_ignore_the_level(spark, sf001):
    history = temperature_history(spark, sf001).where("lat = 0").withColumn(warming.T2M, F.col(warming.T2M).cast("double"))
    raised = history.withColumn(warming.T2M, F.col(warming.T2M) + 1000)
    key = ["lat", "lon", "month"]
    a, b = (warming.temperature_trends(h).toPandas().sort_values(key).reset_index(drop=True) for h in (history, raised))
    pd.testing.assert_frame_equal(a, b, rtol=1e-7)


def test_lows_are_linked_across_the_date_line_and_ties_go_to_lower_pressure(spark):
    start = datetime.datetime(2024, 1, 1)
    later = start + datetime.timedelta(hours=3)
    # Made-up lows: one crosses the date line, one has two equally near successors, one is alone.
    lows = [(start, 0.0, 179.5, 990.0), (later, 0.0, 0.5 - 180, 980.0), (start, 60.0, 10.0, 1.0), (later, 60.0, 9.0, 3.0),
            (later, 60.0, 11.0, 2.0), (start, -89.9, 0.0, 5.0), (later, -89.9, 180.0, 5.0), (later, 30.0, 0.0, 7.0)]
    table = spark.createDataFrame(lows, "ts timestamp_ntz, lat double, lon double, pressure float")
    links = {(r["before"]["lat"], r["before"]["lon"], r["low"]["lon"]) for r in storms.low_links(table).collect()}
    assert links == {(0.0, 179.5, -179.5), (60.0, 10.0, 11.0), (-89.9, 0.0, 180.0)}


def test_one_tile_is_read_without_the_others(spark, sf001):
    path = f"{new_work_dir(spark, 'tiles-test')}/wind"
    tiles.write_tiles(tiles.wind_map_tiles(weather_facts(spark, sf001)), path)
    every = tiles.read_tiles(spark, path)
    totals = {r[0]: r[1] for r in every.groupBy("zoom").agg(F.sum("cells")).collect()}
    assert len(totals) == 9 and len(set(totals.values())) == 1
    some = every.where("zoom = 8").first()
    one = tiles.read_tile(spark, path, 8, some["x"], some["y"])
    assert [r["cells"] for r in one.collect()] == [some["cells"]]
    assert len(one.inputFiles()) > 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(zoom" in plan and f"(block#" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


def test_weibull_solves_its_equation(spark, sf001):
    fits = jobs.weibull_wind_fit(spark, sf001).toPandas().set_index(["lat", "lon"])
    facts = weather_facts(spark, sf001).select("lat", "lon", "wind_speed_100m").toPandas()
    for cell, group in facts.groupby(["lat", "lon"]):
        fit, speeds = fits.loc[cell], group["wind_speed_100m"].astype(float)
        speeds = speeds[speeds >= 0]
        assert fit["valid_steps"] == len(speeds) and fit["calm_steps"] == (speeds == 0).sum()
        v, k = speeds[speeds > 0].to_numpy(), fit["shape"]
        assert abs((v**k * np.log(v)).sum() / (v**k).sum() - 1 / k - np.log(v).mean()) < 1e-9
        assert fit["scale"] == pytest.approx((v**k).mean() ** (1 / k), rel=1e-12)


def test_weibull_scales_and_needs_two_speeds(spark):
    rng = np.random.default_rng(1)
    speeds = 7 * rng.weibull(2.2, 4000)
    shape, scale = weibull.fit_weibull(speeds)
    assert abs(shape - 2.2) < 0.1 and abs(scale - 7) < 0.2
    assert weibull.fit_weibull(speeds * 1000) == pytest.approx((shape, scale * 1000), rel=1e-10)
    assert weibull.fit_weibull(np.array([5.0, 5.0 + 1e-9]))[0] > 1e8
    rows = [(0.0, 0.0, v) for v in (3.0, 3.0, 0.0, math.nan, None, -1.0, math.inf)] + [(1.0, 0.0, None)]
    table = spark.createDataFrame(rows, "lat double, lon double, wind_speed_100m float")
    found = sorted(map(tuple, weibull.weibull_wind_fit(table).collect()))
    assert found == [(0.0, 0.0, 3, 1, None, None), (1.0, 0.0, 0, 0, None, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_beats_usual_speed_and_persistence(spark, request, which):
    facts = weather_facts(spark, request.getfixturevalue(which))
    found = forecast.wind_speed_forecast(facts).toPandas()
    known = facts.select("ts", "lat", "lon", F.col("wind_speed_100m").alias("speed")).toPandas()
    split = pd.Timestamp("2023-12-28")
    assert len(found) == (known["ts"] >= split).sum()
    assert np.isfinite(found["predicted_speed"]).all() and (found["predicted_speed"] >= 0).all()
    usual = known[known["ts"] < split].groupby(["lat", "lon"])["speed"].mean().rename("usual").reset_index()
    before = known.assign(ts=known["ts"] + pd.Timedelta(hours=24)).rename(columns={"speed": "before"})
    rows = found.merge(usual, on=["lat", "lon"]).merge(before, on=["ts", "lat", "lon"], how="left").dropna(subset=["actual_speed"])

    def error(frame, column):
        return math.sqrt(((frame[column].astype(float) - frame["actual_speed"]) ** 2).mean())

    assert error(rows, "predicted_speed") <= 0.95 * error(rows, "usual")
    repeated = rows.dropna(subset=["before"])
    assert error(repeated, "predicted_speed") < error(repeated, "before")


def test_later_facts_change_no_prediction(spark, sf001):
    facts = weather_facts(spark, sf001)
    moment = "timestamp_ntz '2023-12-31 00:00:00'"
    # Made-up speeds replace all facts less than a day older than the moment, and later ones.
    changed = facts.withColumn(
        "wind_speed_100m", F.expr(f"if(ts > {moment} - interval 24 hours, cast(99 as float), wind_speed_100m)")
    )
    a, b = (forecast.wind_speed_forecast(f).where(f"ts <= {moment}").drop("actual_speed") for f in (facts, changed))
    a, b = (f.toPandas().sort_values(["ts", "lat", "lon"]).reset_index(drop=True) for f in (a, b))
    pd.testing.assert_frame_equal(a, b, rtol=1e-9)


def test_forecast_without_earlier_facts(spark, sf001):
    late = weather_facts(spark, sf001).where("ts >= '2024-01-02'")
    assert forecast.wind_speed_forecast(late).where("predicted_speed = 0").count() == late.count() > 0


def test_repaired_tables_hold_valid_rows_and_filled_gaps(spark, sf001):
    root = new_work_dir(spark, "repair-test")
    staged = staging.staged_cells(cell_values(spark, sf001), year=2024, month=2)
    gaps = repair.repair_month(staged, root, 2024, 2)
    repaired = staging.read_staging(spark, root, 2024, 2)
    names = staging.STAGED_SCHEMA.names
    valid, filled = staged.where(is_valid("value")).select(names), gaps.where("value is not null").select(names)
    assert filled.count() > 0 and repaired.count() == valid.count() + filled.count()
    assert repaired.select(names).exceptAll(valid.union(filled)).count() == 0


def test_heat_waves_cross_the_year_and_end_at_missing_days(spark):
    rows = []
    for year in range(2000, 2021):
        for day in pd.date_range(f"{year}-12-20", f"{year + 1}-03-05"):
            hot = year == 2010 and (day.month, day.day) in [(12, 30), (12, 31), (1, 1), (1, 2), (1, 4), (1, 5)]
            hot |= year == 2019 and (day.month, day.day) in [(2, 28), (2, 29), (3, 1)]
            if year == 2010 and (day.month, day.day) == (1, 3):
                continue
            rows.append((day.to_pydatetime(), 0.0, 0.0, 300.0 if hot else 280.0))
    table = spark.createDataFrame(rows, f"ts timestamp_ntz, lat double, lon double, {warming.T2M} float")
    runs = [{(str(r["start_day"]), r["days"]) for r in warming.heat_wave_episodes(table, share).collect()} for share in (0.8, 0.9)]
    assert runs[0] == {("2010-12-30", 4), ("2020-02-28", 3)}
    # Of the five 29 Februaries, nine tenths are all five, so none is hotter than that.
    assert runs[1] == {("2010-12-30", 4)}
