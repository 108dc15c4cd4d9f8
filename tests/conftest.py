"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import hostile_data
from tripmart.session import build_session
from tripmart.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_data_dir(data_root, tmp_path_factory) -> str:
    """Path to a small dataset full of extreme values."""
    return hostile_data.write_adversarial(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd data")
    )


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return hostile_data.write_empty(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(
    scope="session", params=["typical_data", "hostile_data_dir", "empty_data"]
)
def any_data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
