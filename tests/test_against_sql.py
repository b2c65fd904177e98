"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drawlake.checksql import has_statement, load_statement
from drawlake.jobs import find_jobs
from tests.comparison import assert_matches_sql

JOBS = {name: job for name, job in find_jobs().items() if has_statement(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single job uses only one core on small tables."""

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_statement(name))

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    # PySpark initializes its batch callbacks on first use without a lock, so streaming jobs share one thread.
    stream_pool = ThreadPoolExecutor(1)
    batch_pool = ThreadPoolExecutor(4)
    yield {
        name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
            compare, name
        )
        for name in selected
    }
    for pool in (stream_pool, batch_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
