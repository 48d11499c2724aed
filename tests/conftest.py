"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_rows, write_dataset
from tests.runs import DATASETS, Query, Result
from triplake.session import get_session, apply_recommended_settings
from triplake.sinks.table import Warehouse

_SMALL_DATA_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = get_session("tests", "local[*]", _SMALL_DATA_CONF | dir_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset with header-only monthly CSV files and no trips, messages, pages or lookup rows."""
    headers = {"trip_csv_files": generate_edge_case_rows()["trip_csv_files"]}
    return write_dataset(tmp_path_factory.mktemp("empty"), headers)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def pending_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple[Query, str], Future]]:
    """Submit the module's test queries to a thread pool, since one query leaves most cores idle."""
    # Streaming starts the callback server on first use, which is not thread-safe, so start it now.
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params["result"]
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    inputs = {}
    for dataset in {dataset for _, dataset in cases}:
        session = apply_recommended_settings(spark.newSession())
        for key, value in DATASETS.get(dataset, {}).items():
            session.conf.set(key, value)
        inputs[dataset] = session, request.getfixturevalue(dataset)
    pool = ThreadPoolExecutor(6)
    yield {
        (query, name): pool.submit(Result.of, query, *inputs[name])
        for query, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request: pytest.FixtureRequest, pending_results) -> Result:
    return pending_results[request.param].result()
