"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest

from duebook.operators.calendar import BusinessCalendar
from duebook.operators.loading import build_holiday_table
from duebook.session import build_session
from duebook.sources.warehouse import Warehouse
from tests.support.awkward import generate_edge_case_tables
from tests.support.extracts import write_extracts
from tests.support.worked_example import HOLIDAYS


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to extracts with about 15,000 orders."""
    return sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder():
    """Return the path to extracts with about 150,000 orders, for testing behavior at scale."""
    return sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def calendar(spark):
    return BusinessCalendar(build_holiday_table(spark, HOLIDAYS))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
