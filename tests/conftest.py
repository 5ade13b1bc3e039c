from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparison import sorted_rows
from tests.odd_tables import generate_edge_case_tables
from tests.tables import REWARD_ROWS, STATUS_ROWS, write_tables
from vouchlens.session import build_session
from vouchlens.sources.schema import REWARDS, STATUSES


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST, to catch results that depend on the host time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def session_with(spark: SparkSession) -> Callable[[dict[str, object]], SparkSession]:
    """Return a factory that creates a separate Spark session with config overrides."""

    def create_session(settings: dict[str, object]) -> SparkSession:
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


def sample_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that queries the given tables plus default statuses and rewards, optionally selecting columns."""

    def run_query(query, tables, *columns):
        result = query(
            spark,
            write_tables(
                tmp_path, {STATUSES: STATUS_ROWS, REWARDS: REWARD_ROWS, **tables}
            ),
        )
        return sorted_rows(result.select(*columns or result.columns))

    return run_query
