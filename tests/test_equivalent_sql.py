"""Test that every job with an equivalent SQL query returns exactly the same rows as DuckDB."""

import pytest

from lateboard.catalog import load_equivalent_sql
from tests.comparison import assert_same_rows, run_sql
from tests.sessions import LARGE_INPUT_SETTINGS, run_jobs, session_settings

SQL = load_equivalent_sql()


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def finished(request, spark):
    data_dir = request.getfixturevalue(request.param)
    with session_settings(
        spark, LARGE_INPUT_SETTINGS if request.param == "awkward_dir" else {}
    ):
        return data_dir, run_jobs(spark, SQL, data_dir)


@pytest.mark.parametrize("job", SQL)
def test_job_matches_equivalent_sql(finished, job):
    data_dir, futures = finished
    assert_same_rows(futures[job].result(), run_sql(SQL[job], data_dir))
