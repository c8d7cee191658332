"""Assembly plans against chained joins, and wind against hand-computed cases."""

from __future__ import annotations

import math

import pytest

from table_checks import assert_matches_sql
from gridmart import jobs
from gridmart.functions.columns import wind_direction, wind_speed
from gridmart.operators.assembly import GLOBAL_ASSEMBLY_SQL, WIDE_ASSEMBLY_SQL, WIND_STAGING_SQL


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.wide_assembly, WIDE_ASSEMBLY_SQL),
        (jobs.wind_staging, WIND_STAGING_SQL),
        (jobs.global_assembly, GLOBAL_ASSEMBLY_SQL),
    ],
    ids=["wide_assembly", "wind_staging", "global_assembly"],
)
def test_assembly_matches_joins(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql, digits=7)


# (u, v, speed, direction): due north gives 360, calm gives 180, signed zero counts as zero.
WIND_CASES = [
    (0.0, -1.0, 1.0, 360.0),
    (-1.0, 0.0, 1.0, 90.0),
    (0.0, 1.0, 1.0, 180.0),
    (1.0, 0.0, 1.0, 270.0),
    (3.0, 4.0, 5.0, 216.8699),
    (-3.0, -4.0, 5.0, 36.8699),
    (0.0, 0.0, 0.0, 180.0),
    (-0.0, -1.0, 1.0, 360.0),
    (None, 1.0, None, None),
    (float("nan"), 1.0, float("nan"), float("nan")),
]


def test_wind_cases(spark):
    df = spark.createDataFrame(
        [(u, v) for u, v, _, _ in WIND_CASES], "u float, v float"
    ).select(wind_speed("u", "v").alias("s"), wind_direction("u", "v").alias("d"))
    for (u, v, s, d), row in zip(WIND_CASES, df.collect()):
        for want, got in ((s, row["s"]), (d, row["d"])):
            if want is None:
                assert got is None, (u, v)
            elif math.isnan(want):
                assert math.isnan(got), (u, v)
            else:
                assert got == pytest.approx(want, abs=1e-4), (u, v, got)


def test_speed_and_direction_rebuild_components(spark):
    rows = [(float(u) / 4, float(v) / 4) for u in range(-20, 21, 3) for v in range(-20, 21, 5)]
    df = spark.createDataFrame(rows, "u float, v float").select(
        "u", "v", wind_speed("u", "v").alias("s"), wind_direction("u", "v").alias("d")
    )
    for r in df.collect():
        rad = math.radians(r["d"] - 180.0)
        assert r["s"] * math.sin(rad) == pytest.approx(r["u"], abs=1e-4)
        assert r["s"] * math.cos(rad) == pytest.approx(r["v"], abs=1e-4)
