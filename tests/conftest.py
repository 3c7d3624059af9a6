from __future__ import annotations

import os
from pathlib import Path

import pytest

from graftwork import Snapshot, build_session
from graftwork.sources.landing import read_rows
from tests.support import record_plans, write_table, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the tables that the test stages or publishes."""
    return record_plans(monkeypatch)


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that creates a DataFrame with the named table's declared schema."""

    def make_table(name, rows):
        path = tmp_path_factory.mktemp(name) / "rows.parquet"
        write_table(path, name, rows)
        return read_rows(spark, path, name)

    return make_table


@pytest.fixture
def store(spark, tmp_path_factory):
    """Return a factory that writes tables to a temporary location and returns its snapshot."""

    def make_snapshot(**tables):
        return Snapshot.latest(
            spark, write_tables(tmp_path_factory.mktemp("store"), tables)
        )

    return make_snapshot


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
