"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from homeward.operators.sizing import (
    MAX_BROADCAST_BYTES_SETTING,
    MAX_SINGLE_TASK_ROWS_SETTING,
)
from homeward.runtime import CHECKPOINT_DIR_SETTING, build_session
from homeward.sources.warehouse import Warehouse
from tests.support import override_spark_conf

# Disable small-table optimizations so that tiny inputs use the same query plans as cluster-scale data.
LARGE_DATA_SETTINGS = {
    MAX_BROADCAST_BYTES_SETTING: "-1",
    MAX_SINGLE_TASK_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def large_data_plans(spark):
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request):
    """Parametrize a test over the small-data and large-data query plans."""
    if request.param == "large-data plans":
        request.getfixturevalue("large_data_plans")
