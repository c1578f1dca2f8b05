"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables at several scale factors."""

import os
from pathlib import Path

import pytest

from aislewise.session import build_session, default_settings
from tests.awkward_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the jobs on these tables: a folder, a name below TEST_DATA_DIR or 'awkward' (repeatable)",
    )


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        tables = metafunc.config.getoption("tables") or ["awkward"]
        metafunc.parametrize("data_dir", tables, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(request, small_dir, tmp_path_factory):
    if request.param != "awkward":
        return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir).with_name("sf0.01"), edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast at production scale."""
    monkeypatch.setattr("aislewise.operators.joins.MAX_BROADCAST_BYTES", -1)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def no_coalescing(spark):
    """Disable AQE coalescing to simulate shuffle partitions that are too large to coalesce at production scale."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
