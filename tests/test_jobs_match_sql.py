"""Tests that every job with a reference SQL query returns exactly that query's result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfready.cli import get_all_jobs
from shelfready.plans.sql import build_statements
from tests.support import assert_matches_sql

JOBS = get_all_jobs()
STATEMENTS = build_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir):
    """Run the selected comparisons concurrently, since one job on small data leaves cores idle."""
    data_dirs = {"sample": str(data_root / "sf0.01"), "awkward": awkward_dir}

    def compare(name, extract):
        data_dir = data_dirs[extract]
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "awkward"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() & STATEMENTS.keys()))
def test_job_matches_reference_sql(request, comparisons, name, extract):
    comparisons[request.node.name].result()
