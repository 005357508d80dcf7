import os

import pytest

from tests import awkward_shop
from tests.support import create_duckdb_from_dir, write_tables
from tillroll import Warehouse, create_session
from tillroll.session import local_mode_settings


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[4]", local_mode_settings(cores=4, memory="6g"))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spread(spark):
    """Return a session that plans small inputs like large ones: many shuffle partitions and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Use a zone with daylight saving time; results must not depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    return session


def _sample_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def duck(data_dir):
    return create_duckdb_from_dir(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
