"""Shared fixtures: one local Spark session and the folder of input tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and `odd`, a small copy with nulls and repeated rows).
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[4]")
        .appName("rasterfold-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("rasterfold.work.dir", str(tmp_path_factory.mktemp("work")))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def raster(spark):
    """Build a pixel table (y, x, v) from text rows; row 0 is the first string.

    '#' is snow, '.' no snow, '?' unknown.
    """
    chars = {"#": 1, ".": -1, "?": 0}

    def build(rows: list[str]):
        data = [(y, x, chars[c]) for y, line in enumerate(rows) for x, c in enumerate(line)]
        return spark.createDataFrame(data, "y int, x int, v tinyint")

    return build
