"""Check that each job with a reference SQL query returns the same result as that query."""

import pytest

from riskward.catalog import jobs, load_sql_statements
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = sorted(load_sql_statements())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_sample_tables(spark, sample_dir, job):
    assert_same_rows(jobs()[job](spark, sample_dir), run_sql(job, sample_dir))
