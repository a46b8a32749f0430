"""Check every job that has a reference SQL query against it, on realistic and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from dnsrollup.jobs.catalog import all_jobs
from dnsrollup.jobs.sql import statement_names
from tests.support.compare import assert_tables_equal, run_reference_query

JOBS = all_jobs()


@pytest.fixture(scope="module")
def folders(small_tables, awkward_tables):
    return {"sample": small_tables, "awkward": awkward_tables}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a result future for each selected test case.

    Jobs run concurrently because a single job leaves cores idle on tables this small.
    """
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in statement_names()])
def test_job_matches_reference_query(results, folders, name, tables):
    expected = run_reference_query(name, folders[tables])
    assert (
        expected.num_rows or tables == "sample"
    ), "the awkward tables must hold something to find"
    assert_tables_equal(results[name, tables].result(), expected)
