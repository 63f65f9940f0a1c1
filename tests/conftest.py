"""Shared fixtures for the Spark session and test data snapshots."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from quayside.plans.sandbox import create_sandbox_warehouse
from quayside.session import build_session, settings
from tests import odd_rows
from tests.support import FORCE_SHUFFLE_CONF, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with DST to verify that timezone-naive timestamps are not shifted.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def snapshot(request, spark):
    """Yield the sample, edge-case or empty snapshot. Edge cases force the code paths for large, skewed data."""
    if request.param == "sample":
        yield str(request.getfixturevalue("data_dir") / "sf0.001")
    else:
        with settings(spark, FORCE_SHUFFLE_CONF if request.param == "odd" else {}):
            yield request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture(params=["whole", "split"])
def either_path(request, spark):
    """Run a test on both code paths: one for small data and one for large, skewed data."""
    with settings(spark, FORCE_SHUFFLE_CONF if request.param == "split" else {}):
        yield request.param


@pytest.fixture
def warehouse(spark):
    return create_sandbox_warehouse(spark)


@pytest.fixture(params=["sample", "odd", "empty"])
def larger_snapshot(request):
    """Like ``snapshot``, but with a sample large enough to measure estimation error."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_snapshot")
