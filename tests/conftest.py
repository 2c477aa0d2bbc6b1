"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from hearsift.functions.dates import TODAY_ENV_VAR
from hearsift.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.rows import LAST_DAY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Let Python workers import models defined in tests, regardless of pytest's working directory.
    paths = [str(Path(__file__).parents[1]), os.environ.get("PYTHONPATH")]
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    os.environ[TODAY_ENV_VAR] = LAST_DAY.isoformat()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Thousands of tiny jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, request) -> Iterator[Callable[[Callable, str], pa.Table]]:
    """Yield a function that returns the result of a `stated_query` for a data directory.

    A single small query leaves most cores idle, so the first call for a directory submits all
    queries needed by the module's selected tests to a thread pool.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    tests = [test for test in tests if "stated_query" in test.fixturenames]
    queries = dict.fromkeys(test.callspec.params["stated_query"] for test in tests)

    def run_query(query: Callable, directory: str) -> pa.Table:
        return query(spark, directory).toArrow()

    @cache
    def submit_queries(directory: str) -> dict[Callable, Future]:
        return {query: pool.submit(run_query, query, directory) for query in queries}

    pool = ThreadPoolExecutor(max_workers=6)
    yield lambda query, directory: submit_queries(directory)[query].result()
    pool.shutdown(cancel_futures=True)
