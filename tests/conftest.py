"""Shared fixtures for Spark sessions and source tables."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from consort.catalog import named_queries
from consort.session import build_session
from tests.comparison import assert_matches_sql
from tests.fleets import make_messy_fleet
from tests.sessions import get_physical_plan, under_stress

_SQL_VARIANTS = {
    "sample": (SparkSession.newSession, "small_tables"),
    "messy": (under_stress, "messy_tables"),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Test tables are tiny, so reduce the task count, shuffle file count and buffer sizes.
        "spark.default.parallelism": "2",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.buffer.pageSize": "1m",
        "spark.broadcast.blockSize": "128k",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("consort-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stressed(spark: SparkSession) -> SparkSession:
    return under_stress(spark)


@pytest.fixture(params=["spark", "stressed"], ids=["plain", "sliced"], scope="session")
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test on both the default and the skew-handling code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_messy_fleet(seed=7).write(tmp_path_factory.mktemp("messy"))


def _is_sql_comparison_test(item: pytest.Item) -> bool:
    return item.name.startswith("test_query_matches_its_sql[")


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    items.sort(key=_is_sql_comparison_test)


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected SQL comparisons in the background; the tests that check them run last.

    On small tables a query mostly waits for Spark's scheduler and leaves the other cores idle.
    """

    def check_query(session: SparkSession, query_name: str, data_dir: str) -> None:
        result = queries[query_name](session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, query_name, data_dir)

    queries = named_queries()
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in filter(_is_sql_comparison_test, request.session.items):
        query_name, variant = (
            item.callspec.params["name"],
            item.callspec.params["variant"],
        )
        session_factory, fixture_name = _SQL_VARIANTS[variant]
        session = session_factory(request.getfixturevalue("spark"))
        data_dir = request.getfixturevalue(fixture_name)
        futures[query_name, variant] = pool.submit(
            check_query, session, query_name, data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)
