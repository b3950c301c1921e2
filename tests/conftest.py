from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoppulse.locations import Location
from shoppulse.operators.slices import MIN_SLICE_ROWS_SETTING
from shoppulse.session import default_settings
from tests.failures import unreliable_rename
from tests.inbox import Inbox
from tests.odd_logs import generate_edge_case_logs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_commits() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename_to", unreliable_rename)
        yield


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample logs in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Inbox(tmp_path_factory.mktemp("odd")).deliver_part(
        generate_edge_case_logs(seed=1)
    )


@pytest.fixture
def inbox(tmp_path: Path) -> Inbox:
    return Inbox(tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Treat keys with a few dozen rows as hot keys, so that small inputs exercise the skew handling."""
    with default_settings(spark, {MIN_SLICE_ROWS_SETTING: "8"}):
        yield
