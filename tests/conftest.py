from __future__ import annotations

import os

import pytest

from quayside.lakehouse import Lakehouse
from quayside.session import build_session
from tests.odd_tables import EdgeCaseShopGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST; results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseShopGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
