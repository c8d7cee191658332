"""Comparison of a DataFrame with reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    for name in ("cell_values", "grid_frames", "weather_facts", "temperature_history", "archive_objects", "load_runs"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def same_rows(left: list[tuple], right: list[tuple], digits: int = 10) -> tuple[bool, str]:
    """Multiset equality of rows, comparing floats to ``digits`` significant digits."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in left)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; only left {only_a}; only right {only_b}"


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 10) -> None:
    cols, expected = duck(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    ok, why = same_rows(got, expected, digits)
    assert ok, why
