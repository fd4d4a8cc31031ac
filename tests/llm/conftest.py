"""Fixtures for the corpus operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest


def _get_job(test):
    return getattr(getattr(test, "function", None), "job", None)


@pytest.fixture(scope="package")
def running_jobs(spark, request):
    """Run the Spark jobs of all selected tests concurrently, since startup latency dominates small jobs."""
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(job, spark)
        for job in dict.fromkeys(filter(None, map(_get_job, request.session.items)))
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running_jobs, request):
    """Return the result of the job passed to the test's ``with_job_outcome`` decorator."""
    return running_jobs[_get_job(request.node)].result()
