"""Compare each job that has an exact result with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starlode import statements
from starlode.jobs import all_jobs
from tests.support import assert_same_rows, collect_rows, run_job_sql

SQL_JOBS = [name for name in all_jobs() if name in statements.names()]


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    """Yield a future per selected job. Jobs run concurrently because query planning dominates on small tables."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: collect_rows(job(spark, small_dir)), all_jobs()[name]
        )
        for name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(results, small_dir, name):
    expected = run_job_sql(name, small_dir)
    assert expected
    assert_same_rows(results[name].result(), expected)
