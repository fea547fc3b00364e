"""Shared pytest fixtures for the Spark session and test directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from evenkeel.session import SETTINGS
from evenkeel.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session. The time zone is deliberately not UTC, since results must not depend on it."""
    settings = SETTINGS | {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, setting):
    """Run a test twice: with default settings, and with broadcast joins disabled to simulate large lookup tables."""
    if request.param == "salted":
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
