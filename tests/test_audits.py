"""Audits, layout reads and staging against plain-SQL statements of their results."""

from __future__ import annotations

import pytest

from table_checks import assert_matches_sql
from gridmart import jobs
from gridmart.operators import audits, layout, staging

CASES = [
    (jobs.missing_value_report, audits.MISSING_VALUE_REPORT_SQL),
    (jobs.duplicate_row_report, audits.DUPLICATE_ROW_REPORT_SQL),
    (jobs.publication_revisions, audits.PUBLICATION_REVISIONS_SQL),
    (jobs.file_versions, audits.FILE_VERSIONS_SQL),
    (jobs.time_axis_gaps, audits.TIME_AXIS_GAPS_SQL),
    (jobs.grid_completeness, audits.GRID_COMPLETENESS_SQL),
    (jobs.land_sea_mask, audits.LAND_SEA_MASK_SQL),
    (jobs.fact_key_audit, audits.FACT_KEY_AUDIT_SQL),
    (jobs.dew_point_consistency, audits.DEW_POINT_CONSISTENCY_SQL),
    (jobs.box_filter, audits.BOX_FILTER_SQL),
    (jobs.fact_partition_summary, layout.FACT_PARTITION_SUMMARY_SQL),
    (jobs.fact_range_read, layout.FACT_RANGE_READ_SQL),
    (jobs.era_partitioned_write, layout.ERA_PARTITIONED_WRITE_SQL),
    (jobs.fact_reorganize, "SELECT * FROM weather_facts"),
    (jobs.stage_variable, staging.STAGE_VARIABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
