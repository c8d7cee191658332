"""Property tests: wind reconstructs its components; inserting twice equals inserting once."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridmart.functions.columns import wind_direction, wind_speed
from gridmart.operators.layout import FactTable
from gridmart.operators.merge import insert_if_absent
from gridmart.session import new_work_dir
from gridmart.sources.tables import FACT_SCHEMA

components = st.floats(min_value=-60, max_value=60, allow_nan=False, width=32)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(components, components), min_size=1, max_size=300))
def test_speed_and_direction_reconstruct_components(spark, pairs):
    df = spark.createDataFrame(pairs, "u float, v float").select(
        "u", "v", wind_speed("u", "v").alias("s"), wind_direction("u", "v").alias("d")
    )
    for r in df.collect():
        assert 0.0 <= r["d"] <= 360.0
        rad = math.radians(r["d"] - 180.0)
        tol = 1e-4 * max(1.0, r["s"])
        assert abs(r["s"] * math.sin(rad) - r["u"]) <= tol
        assert abs(r["s"] * math.cos(rad) - r["v"]) <= tol


T0 = datetime(2024, 1, 1)
keys = st.tuples(st.integers(0, 3), st.sampled_from([-10.0, 0.0, 10.0]), st.sampled_from([100.0, 110.0]))
measure = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.5, 0.0, 2.25, 7.0]))


def _model_key(v):
    """Sort key of one measure: NULL first, NaN greatest."""
    if v is None:
        return (0, 0.0)
    if math.isnan(v):
        return (2, 0.0)
    return (1, v)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    stored=st.lists(st.tuples(keys, measure), max_size=6, unique_by=lambda x: x[0]),
    new=st.lists(st.tuples(keys, measure, measure), min_size=1, max_size=12),
)
def test_insert_if_absent_matches_model(spark, stored, new):
    def row(k, a, b=None):
        return (T0 + timedelta(hours=3 * k[0]), k[1], k[2], a, b) + (None,) * 10

    table = FactTable(spark, new_work_dir(spark, "t-prop") + "/facts")
    if stored:
        table.write_new(spark.createDataFrame([row(k, a) for k, a in stored], FACT_SCHEMA))
    incoming = spark.createDataFrame([row(k, a, b) for k, a, b in new], FACT_SCHEMA)
    insert_if_absent(table, incoming, new_work_dir(spark, "t-prop-batch"))
    once = sorted(map(repr, map(tuple, table.facts().collect())))
    insert_if_absent(table, incoming, new_work_dir(spark, "t-prop-batch"))
    twice = sorted(map(repr, map(tuple, table.facts().collect())))
    assert once == twice

    expected = {k: (a, None) for k, a in stored}
    for k, a, b in sorted(new, key=lambda x: (_model_key(x[1]), _model_key(x[2]))):
        expected.setdefault(k, (a, b))
    got = {
        (int((r["ts"] - T0) / timedelta(hours=3)), r["lat"], r["lon"]): (
            r["eastward_wind_at_100_metres"],
            r["eastward_wind_at_10_metres"],
        )
        for r in table.facts().collect()
    }
    assert set(got) == set(expected)
    for k, (a, b) in expected.items():
        ga, gb = got[k]
        assert repr(ga) == repr(None if a is None else float(a)) or (a is not None and math.isnan(a) and math.isnan(ga))
        assert repr(gb) == repr(None if b is None else float(b)) or (b is not None and math.isnan(b) and math.isnan(gb))
