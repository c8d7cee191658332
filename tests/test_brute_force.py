"""Queries without a plain-SQL statement, checked against direct pandas computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from gridmart import jobs


def _facts(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, "weather_facts.parquet"))


def _valid(s: pd.Series) -> pd.Series:
    return s.notna() & ~np.isnan(s.astype("float64"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_high_wind_episodes(spark, request, which):
    data_dir = request.getfixturevalue(which)
    f = _facts(data_dir).sort_values(["lat", "lon", "ts"])
    want = set()
    step = pd.Timedelta(hours=3)
    for (lat, lon), g in f.groupby(["lat", "lon"]):
        run = []
        prev_ts, prev_q = None, False
        for ts, s in zip(g["ts"], g["wind_speed_100m"]):
            q = s is not None and not math.isnan(s) and s >= 15.0
            if q and prev_q and prev_ts is not None and ts - prev_ts == step:
                run.append((ts, s))
            else:
                if run:
                    want.add((lat, lon, run[0][0], run[-1][0], len(run), max(x for _, x in run)))
                run = [(ts, s)] if q else []
            prev_ts, prev_q = ts, q
        if run:
            want.add((lat, lon, run[0][0], run[-1][0], len(run), max(x for _, x in run)))
    got = {
        (r["lat"], r["lon"], pd.Timestamp(r["start_ts"]), pd.Timestamp(r["end_ts"]), r["steps"], r["peak_speed"])
        for r in jobs.high_wind_episodes(spark, data_dir).collect()
    }
    want = {(a, b, pd.Timestamp(c), pd.Timestamp(d), e, float(np.float32(p))) for a, b, c, d, e, p in want}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pressure_lows(spark, request, which):
    data_dir = request.getfixturevalue(which)
    f = _facts(data_dir)
    lats = {v: i for i, v in enumerate(sorted(f["lat"].unique()))}
    lons = {v: i for i, v in enumerate(sorted(f["lon"].unique()))}
    want = set()
    for ts, g in f.groupby("ts"):
        grid = {}
        for lat, lon, p in zip(g["lat"], g["lon"], g["air_pressure_at_mean_sea_level"]):
            grid[(lats[lat], lons[lon])] = (lat, lon, p)
        for (i, j), (lat, lon, p) in grid.items():
            if p is None or math.isnan(p):
                continue
            nb = [grid[(i + di, j + dj)][2] for di in (-1, 0, 1) for dj in (-1, 0, 1)
                  if (di, dj) != (0, 0) and (i + di, j + dj) in grid]
            nb = [x for x in nb if x is not None and not math.isnan(x)]
            if len(nb) >= 3 and p < min(nb):
                want.add((pd.Timestamp(ts), lat, lon, float(p), len(nb)))
    got = {
        (pd.Timestamp(r["ts"]), r["lat"], r["lon"], r["pressure"], r["neighbours"])
        for r in jobs.pressure_lows(spark, data_dir).collect()
    }
    assert got == want and len(got) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantile_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    f = _facts(data_dir)
    f = f[_valid(f["wind_speed_100m"])]
    speeds = {k: np.sort(g["wind_speed_100m"].to_numpy()) for k, g in f.groupby(["lat", "lon"])}
    rows = jobs.wind_speed_quantiles(spark, data_dir).collect()
    assert len(rows) == len(speeds)
    for r in rows:
        s = speeds[(r["lat"], r["lon"])]
        n = len(s)
        assert r["valid_steps"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = np.flatnonzero(s == np.float32(v)) + 1
            target = math.ceil(q * n)
            assert ranks.size and min(abs(ranks - target)) <= max(1, 0.01 * n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_keys(spark, request, which):
    data_dir = request.getfixturevalue(which)
    c = pd.read_parquet(os.path.join(data_dir, "cell_values.parquet"))
    c["lat"] = c["lat"] + 0.0
    c["lon"] = c["lon"] + 0.0
    exact = c.drop_duplicates(["variable", "time0", "lat", "lon"]).groupby("variable").size()
    rows = {r["variable"]: (r["rows"], r["approx_keys"]) for r in jobs.approx_distinct_keys(spark, data_dir).collect()}
    for v, n in exact.items():
        assert rows[v][0] == (c["variable"] == v).sum()
        assert abs(rows[v][1] - n) <= 0.05 * n and rows[v][1] >= 1


def test_point_series_picks_nearest_cell(spark, sf001):
    f = _facts(sf001)
    cells = f[["lat", "lon"]].drop_duplicates()
    p1, l1 = math.radians(-33.3), math.radians(121.7)
    def dist(row):
        p2, l2 = math.radians(row["lat"]), math.radians(row["lon"])
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 2 * math.asin(math.sqrt(a))
    cells = cells.assign(d=cells.apply(dist, axis=1)).sort_values(["d", "lat", "lon"])
    lat, lon = cells.iloc[0]["lat"], cells.iloc[0]["lon"]
    got = jobs.point_series(spark, sf001).collect()
    assert {(r["lat"], r["lon"]) for r in got} == {(lat, lon)}
    assert len(got) == ((f["lat"] == lat) & (f["lon"] == lon)).sum()
