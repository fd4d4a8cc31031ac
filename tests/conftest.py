"""Shared fixtures. The TEST_DATA_DIR environment variable points to the root directory of the sample datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapewise.session import build_session
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="sample folder on which queries are compared with their SQL",
    )


def pytest_configure(config):
    config.addinivalue_line(
        "markers",
        "runs(query, on): the query and folder fixture behind the result fixture",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session(spark):
    """Return an isolated session, so that config changes do not leak into other tests."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="session")
def sample_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def _get_requested_query(test):
    marker = test.get_closest_marker("runs")
    return marker and (marker.kwargs["query"], marker.kwargs["on"])


@pytest.fixture(scope="session")
def running_queries(spark, request):
    """Run the queries of all selected tests concurrently, since job start-up dominates small queries."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    requested = dict.fromkeys(
        filter(None, map(_get_requested_query, request.session.items))
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (query, fixture): pool.submit(
            run_query, query, request.getfixturevalue(fixture)
        )
        for query, fixture in requested
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, request):
    """Return the result of the query in the test's ``runs`` marker as an Arrow table."""
    return running_queries[_get_requested_query(request.node)].result()
