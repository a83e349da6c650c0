"""Shared pytest fixtures for the Spark session and input tables."""

import inspect
import os
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from gridloom.filesystem import FileSystem
from gridloom.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables

# The tests run thousands of tiny jobs, so startup time matters more than peak throughput.
_TEST_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", _TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-input query plans on small inputs: many tasks and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
            "spark.sql.files.maxPartitionBytes": "2048",
            "spark.sql.shuffle.partitions": "5",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def written_rows(spark, monkeypatch) -> dict[str, int]:
    """Record the row count of each Parquet table written during a test, keyed by path."""
    row_counts = {}
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts[path] = ds.dataset(path.removeprefix("file:")).count_rows()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture
def file_operations(monkeypatch) -> list[str]:
    """Record the name of each ``FileSystem`` method called on the driver during a test."""
    calls = []

    def make_spy(name, method):
        return lambda *args: calls.append(name) or method(*args)

    for name, method in inspect.getmembers(FileSystem, inspect.isfunction):
        monkeypatch.setattr(FileSystem, name, make_spy(name, method))
    return calls
