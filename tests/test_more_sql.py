"""Gates, merges, loads, text export, grid blocks and audits against plain-SQL statements."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql
from gridmart import jobs
from gridmart.operators import audits, merge
from gridmart.plans import load


def test_monthly_load_matches_sql(spark, sf001):
    assert_matches_sql(jobs.monthly_load(spark, sf001), sf001, load.MONTHLY_LOAD_SQL, digits=7)
