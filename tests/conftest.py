"""Fixtures for a shared Spark session and sample tables extended with edge-case rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from reelmart.session import start_session, temporary_settings
from reelmart.sources.datasets import TABLE_SCHEMAS, StagedData
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Limit UI history, which would fill the default heap after thousands of small jobs.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        "spark.driver.memory": "3g",
    }
    session = start_session("reelmart tests", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span several tasks, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample plus ``EDGE_CASE_ROWS`` to Parquet and return the directory."""
    data_dir = tmp_path_factory.mktemp("odd")
    conn = _create_duckdb_views(samples / "sf0.001")
    for table in TABLE_SCHEMAS:
        conn.execute(f"CREATE TABLE odd_{table} AS SELECT * FROM {table}")
        for rows_sql in EDGE_CASE_ROWS.get(table, []):
            conn.execute(f"INSERT INTO odd_{table} {rows_sql}")
        conn.execute(f"COPY odd_{table} TO '{data_dir}/{table}.parquet'")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir):
    return _create_duckdb_views(odd_dir)


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> StagedData:
    return StagedData(spark, odd_dir)


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    """Return the path of a sample large enough to measure model and sketch accuracy."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def medium_sql(medium_dir):
    return _create_duckdb_views(medium_dir)


def _create_duckdb_views(data_dir) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return conn
