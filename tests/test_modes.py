"""Pressure patterns against NumPy's singular value decomposition of the whole matrix."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridmart.plans.modes import pressure_modes
from gridmart.plans.pressure import MSLP
from gridmart.sources.tables import weather_facts

SCHEMA = f"ts timestamp_ntz, lat double, lon double, {MSLP} float"


def decomposed(facts):
    """The weighted matrix, its cells, and the share and direction of every component."""
    table = facts.select("ts", "lat", "lon", MSLP).toPandas().pivot_table(index="ts", columns=["lat", "lon"], values=MSLP, dropna=False, observed=False)
    lat = np.array([c[0] for c in table.columns])
    matrix = np.nan_to_num((table - table.mean()).to_numpy(dtype=float) * np.sqrt(np.cos(np.radians(lat))))
    _, sizes, directions = np.linalg.svd(matrix, full_matrices=False)
    return matrix, list(table.columns), sizes**2 / (sizes**2).sum(), directions


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_modes_match_a_full_decomposition(spark, request, which):
    facts = weather_facts(spark, request.getfixturevalue(which))
    matrix, cells, shares, directions = decomposed(facts)
    found = pressure_modes(facts).toPandas()
    assert len(found) == 5 * len(cells)
    for mode in range(5):
        own = found[found["mode"] == mode + 1].set_index(["lat", "lon"])
        loading = own.loc[cells, "loading"].to_numpy()
        assert own["explained_share"].nunique() == 1 and abs(own["explained_share"].iloc[0] - shares[mode]) < 1e-6
        assert abs(((matrix @ loading) ** 2).sum() / (matrix**2).sum() - shares[mode]) < 1e-6
        assert abs(abs(loading @ directions[mode]) - 1) < 1e-4


def test_few_steps_and_nothing_that_varies(spark):
    def rows(steps, value):
        return [
            (datetime.datetime(2024, 1, 1, t), float(y), float(x), value(t, y, x))
            for t in range(steps) for y in range(3) for x in range(40)
        ]

    made_up = spark.createDataFrame(rows(3, lambda t, y, x: float((t * 7 + x * 3 + y * t * x) % 11)), SCHEMA)
    found = pressure_modes(made_up).toPandas().pivot(index="mode", columns=["lat", "lon"], values="loading").to_numpy()
    assert found.shape == (3, 120) and np.abs(found @ found.T - np.eye(3)).max() < 1e-6
    assert pressure_modes(spark.createDataFrame(rows(3, lambda t, y, x: 5.0), SCHEMA)).count() == 0
    assert pressure_modes(spark.createDataFrame(rows(3, lambda t, y, x: None), SCHEMA)).count() == 0
    assert pressure_modes(made_up.where(F.lit(False))).count() == 0
