"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager

import pytest

from clubmart.schemas import SCHEMAS
from clubmart.session import build_session
from clubmart.sources import filesystem
from clubmart.sources.warehouse import Warehouse
from tests.awkward_tables import EdgeCaseRowGenerator, write_tables
from tests.support import LARGE_SCALE_SETTINGS, SimulatedCrash, settings, stop


def data_dir_for_size(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "clubmart-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset with DST exposes code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return data_dir_for_size("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return data_dir_for_size("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir():
    return data_dir_for_size("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    generator = EdgeCaseRowGenerator(seed=1)
    tables = {name: getattr(generator, name)() for name in SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def large_scale_plans(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "my warehouse"))


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a context manager that crashes a job after its writes but before it publishes."""

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(filesystem, "create_text", stop)
            yield

    return simulate_crash
