"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

import pytest

from groundstop import plain_sql
from groundstop.catalog import get_all_jobs
from tests.support import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in get_all_jobs() if plain_sql.has_statement(name)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    actual_df = get_all_jobs()[name](spark, data_dir)
    expected = run_reference_sql(data_dir, name)
    assert actual_df.columns == list(expected[0])
    assert_same_rows(actual_df, expected)
