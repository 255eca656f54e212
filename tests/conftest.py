"""Shared Spark session and helpers for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from weekpanel.schemas import SHEET_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("weekpanel-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def line(
    start,
    state,
    product,
    retail=3.0,
    *,
    file_id=1,
    row=19,
    region="NORTE",
    stations=40,
    unit="R$/l",
    wholesale="2.600",
    margin="0.500",
):
    """One landing line (made-up values for the tests)."""
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    end = None if start is None else start + dt.timedelta(days=6)
    return (file_id, row, start, end, region, state, product, stations, unit, retail, None, None, None, wholesale, margin)


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET_SCHEMA)
