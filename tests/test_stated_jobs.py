"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from postlens.plans.catalog import JOBS
from postlens.plans.sql import SQL_JOBS, load_sql
from tests.support import assert_results_equal, query_duckdb


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected test cases concurrently, since query planning dominates runtime on tables this small."""

    def run_job(job, tables_dir):
        return JOBS[job](spark, tables_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["folder"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", SQL_JOBS)
def test_job_matches_reference_sql(results, request, job, folder):
    assert_results_equal(
        results[job, folder].result(),
        query_duckdb(request.getfixturevalue(folder), load_sql(job)),
    )
