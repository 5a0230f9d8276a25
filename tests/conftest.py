"""Shared Spark session and test-data locations."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("silverline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for one test's files."""
    return str(tmp_path)


def data_dir(sf: str) -> str:
    """Folder of the tables at scale ``sf`` (e.g. ``sf0.01`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)
