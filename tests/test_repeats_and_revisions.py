"""Repeated and revised cells: only files that can hold them are compared row by row."""

from __future__ import annotations

from datetime import datetime

import pytest

from gridmart.operators import audits
from gridmart.plans import climate
from gridmart.sources.tables import CELL_VALUES_SCHEMA

FIRST, SECOND = datetime(2024, 2, 5), datetime(2024, 4, 2)


def cell(key: str, hour: int, minute: int, value: float | None, published: datetime = FIRST) -> tuple:
    return f"2024/1/data/{key}.nc", key, datetime(2024, 1, 31, hour, minute), 1.0, 2.0, value, published


@pytest.fixture(scope="module")
def cells(spark):
    rows = [cell("plain", 0, 0, 1.0), cell("plain", 23, 0, 3.0)]
    rows += [cell("repeated", 0, 0, 1.0)] * 2 + [cell("repeated", 3, 0, 4.0)]
    rows += [cell("half_hours", 5, 0, 2.0), cell("half_hours", 5, 30, None)]
    rows += [cell("revised", 0, 0, 1.0), cell("revised", 0, 0, 5.0, SECOND)]
    return spark.createDataFrame(rows, CELL_VALUES_SCHEMA)


def joins(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_monthly_means_compare_only_doubtful_months(cells):
    found = climate.raw_monthly_means(cells)
    assert "LeftAnti" in joins(found)
    means = {r["variable"]: (r["valid_steps"], r["mean_value"], r["min_value"], r["max_value"]) for r in found.collect()}
    assert means == {"plain": (2, 2, 1, 3), "repeated": (2, 2.5, 1, 4), "half_hours": (1, 2, 2, 2), "revised": (1, 5, 5, 5)}


def test_duplicate_report_compares_only_doubtful_versions(cells):
    report = audits.duplicate_row_report(cells)
    assert "LeftSemi" in joins(report)
    found = sorted((r["object_key"].split("/")[-1], r["rows"], r["distinct_rows"], r["repeated_rows"], r["conflicting_keys"]) for r in report.collect())
    assert found == [("half_hours.nc", 2, 2, 0, 0), ("plain.nc", 2, 2, 0, 0), ("repeated.nc", 3, 2, 1, 0)] + [("revised.nc", 1, 1, 0, 0)] * 2


def test_revisions_compare_only_files_published_again(cells):
    found = audits.publication_revisions(cells)
    assert "LeftSemi" in joins(found)
    assert [(r["variable"], r["first_value"], r["last_value"]) for r in found.collect()] == [("revised", 1, 5)]
