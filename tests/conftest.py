import os
from pathlib import Path

import pytest

from spatewatch.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from spatewatch.session import build_session
from spatewatch.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so test in one with DST transitions.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("spatewatch-tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def tight_limits(spark):
    """Lower the size thresholds so small inputs exercise the code paths for large data."""
    limits = {
        MAX_GROUP_ROWS: 20,
        MAX_BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, limits):
        yield
