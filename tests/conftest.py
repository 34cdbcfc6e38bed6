"""Shared fixtures for the Spark session, data directories and query results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronlens.runtime.session import get_session
from patronlens.runtime.small_tables import create_local_dataframe
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Queries on small tables finish before the JVM's optimizing compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.patronlens.fitPartitions": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, using the smallest scale factor unless ``TEST_SAMPLE`` overrides it."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SAMPLE", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small synthetic tables with missing values, duplicates, ties, hot keys and extremes."""
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dirs):
    """Yield query futures for a module's selected tests, run concurrently since each leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    runs = dict.fromkeys(
        (test.callspec.params["query"], data_dirs[test.callspec.params["data_dir"]])
        for test in tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            run: pool.submit(
                lambda query, directory: query(spark, directory).toArrow(), *run
            )
            for run in runs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, query, data_dir):
    """Return the result of the test's ``query`` parameter on ``data_dir`` as an Arrow table."""
    return started_queries[query, data_dir].result()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)
