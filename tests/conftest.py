from __future__ import annotations

import os
from pathlib import Path

import pytest

from studytrail.operators import skew
from studytrail.session import settings, start_session
from tests.awkward import generate_edge_case_rows
from tests.support import write_tables

# The tests run many tiny queries, for which the optimising JIT compiler never pays off.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a SparkSession in a time zone with daylight saving; results must not depend on it."""
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(params=["ordinary", "busy"])
def either_slicing(request, spark):
    """Run a test once with default settings and once with every account treated as a hot key."""
    hot_key_conf = {skew.HOT_KEY_ROWS: 0, skew.SLICE_MINUTES: 60}
    with settings(spark, hot_key_conf if request.param == "busy" else {}):
        yield
