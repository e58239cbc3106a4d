import os
from pathlib import Path

import pytest

from cardloom.operators import joins, sequences
from cardloom.session import start_session
from tests import odd_tables
from tests.support import spark_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session", name="odd_tables")
def odd_tables_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force large-table code paths on small data: salting, multiple partitions, no broadcasts."""
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "HOT_KEY_PARTITION_SHARE", 0.003)
    monkeypatch.setattr(sequences, "ROWS_PER_RUN", 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with spark_settings(spark, settings):
        yield
