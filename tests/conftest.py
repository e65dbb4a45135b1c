"""Shared fixtures: one local SparkSession, the test tables folder and a DuckDB view of it."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="tally-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark) -> str:
    """A path that does not exist yet, under a fresh temporary folder kept for the session."""
    return os.path.join(tempfile.mkdtemp(prefix="tally-out-"), "out")


@pytest.fixture(scope="session")
def duck(sf01):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ["store_orders", "text_lines", "export_lines", "keyword_lists", "documents"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf01}/{table}.parquet')")
    return con
