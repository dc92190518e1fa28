"""Compare each job that has reference SQL against that query, using the sample tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, run_duckdb_query
from wharfline.plans.registry import all_jobs, sql_definition, sql_files

JOBS = {name: job for name, job in all_jobs().items() if name in sql_files()}


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables):
    """Run the selected jobs in a thread pool, since a single job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, awkward_tables).toArrow(), JOBS[name])
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, results, awkward_tables):
    expected = run_duckdb_query(awkward_tables, sql_definition(name))
    actual = results[name].result()
    assert actual.column_names == expected.column_names
    assert actual.num_rows > 0
    assert_rows_equal(actual, expected)
