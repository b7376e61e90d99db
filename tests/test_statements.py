"""Check that every job with a reference SQL statement returns the same rows as that statement."""

import pytest

from ledgervane.plans.catalog import all_jobs
from ledgervane.plans.statements import list_statement_names
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    name for name in all_jobs() if name in list_statement_names()
]


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        all_jobs()[name](spark, data_dir), run_reference_sql(data_dir, name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert run_reference_sql(awkward_dir, name).num_rows > 0
