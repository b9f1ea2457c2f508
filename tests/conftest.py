from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_snapshot
from tests.support import write_text_file
from tillhouse.session import build_session
from tillhouse.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spark(shared_session: SparkSession) -> Iterator[SparkSession]:
    with scratch_scope():
        yield shared_session


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def deliver(tmp_path: Path) -> Callable[..., str]:
    """Return a function that writes lines to a new CSV file and returns its path."""
    counter = count()
    return lambda *lines: write_text_file(
        tmp_path / f"delivery_{next(counter)}.csv", *lines
    )


@pytest.fixture(scope="session")
def awkward_snapshot(
    shared_session: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_snapshot(
    shared_session: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})
