"""Each job with reference SQL returns the same rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from tessera.plans import case_jobs, observation_jobs, region_jobs, village_jobs
from tessera.plans.oracle import oracle_queries

from .compare import assert_same, duck, rows_of, spark_rows

JOBS = {}
for mod in (case_jobs, observation_jobs, region_jobs, village_jobs):
    for name in oracle_queries():
        if hasattr(mod, name):
            JOBS[name] = getattr(mod, name)

# Key columns (by position) that identify a row of each job.
KEYS = {
    "normalize_case_districts": [0, 1], "ingest_case_reports": [0], "assign_cases_to_weeks": [0],
    "cases_by_region_period": [0, 2], "cases_by_period_all_regions": [0, 1],
    "case_aggregate_modes": [0, 1], "calendar_periods": [0, 1], "calendar_day_membership": [0, 3],
    "list_regions": [0, 1, 2], "count_region_matches": [0, 1, 2], "standardize_admin_regions": [4, 2],
    "scan_boundary_table_regions": [0], "profile_village_features": [0],
    "distinct_village_property_values": [0, 1], "count_matching_villages": [0, 1],
    "source_availability": [0, 1],
}


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_reference_sql(spark, name, which, request):
    data_dir = request.getfixturevalue(which)
    assert name in JOBS, f"no job named {name}"
    got = spark_rows(JOBS[name](spark, data_dir))
    ref = rows_of(duck(data_dir, oracle_queries()[name]))
    keys = KEYS.get(name, [0, 1, 2])
    assert_same(got, ref, keys, rel=1e-9)
