"""Shared fixtures for the Spark session, its settings and the source data folders."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from duecourse.session import (
    MIN_HOT_KEY_ROWS_SETTING,
    build_session,
    temporary_settings,
)
from duecourse.sources.files import ClusterPath
from tests.sources import generate_edge_case_tables, write_source

# Make a few hundred rows exercise the same code paths as large tables on a cluster: auto-broadcast
# is disabled, hot keys are salted and split, and the time zone observes daylight saving time.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/New_York",
    MIN_HOT_KEY_ROWS_SETTING: "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def as_if_large(spark):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def rows_written(monkeypatch):
    """Return a function that counts the rows written so far to Parquet files with a given column."""
    file_stats = {}
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        for file in Path(urlparse(path).path).glob("*.parquet"):
            file_stats[file] = (
                parquet.read_schema(file).names,
                parquet.read_metadata(file).num_rows,
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return lambda column: sum(
        num_rows for columns, num_rows in file_stats.values() if column in columns
    )


@pytest.fixture
def folder(spark, tmp_path) -> ClusterPath:
    return ClusterPath(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})
