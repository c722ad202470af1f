"""Scalar column functions: file time stamps, max-date completion, pixel classes."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from rasterfold.functions import columns as c


def epoch(*parts) -> float:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp()


def test_first_stamp_wins(spark):
    df = spark.createDataFrame(
        [
            ("s3://b/X_OL_1_20191214T093535_20191214T093835_2160.nc",),
            ("s3://b/abc.nc",),
            ("s3://b/X_20191399T093535_20191214T093835_.nc",),
            ("s3://b/X20191214T093535_glued.nc",),
        ],
        "path string",
    )
    out = df.select(c.file_stamp(F.col("path")).alias("s")).select("s", c.stamp_epoch(F.col("s")).alias("ts")).collect()
    assert out[0]["s"] == "20191214T093535"
    assert out[0]["ts"] == epoch(2019, 12, 14, 9, 35, 35)
    assert out[1]["s"] is None and out[1]["ts"] is None
    assert out[2]["s"] == "20191399T093535" and out[2]["ts"] is None
    assert out[3]["s"] is None


@pytest.mark.parametrize(
    "short,full",
    [("20191214", "20191214T2359"), ("20191214T09", "20191214T0959"), ("20191214T0935", "20191214T0935")],
)
def test_max_date_completion(spark, short, full):
    assert c.complete_max_date_string(short) == full
    got = spark.createDataFrame([(short,)], "s string").select(c.complete_max_date_column(F.col("s"))).first()[0]
    assert got == full


def test_max_date_epoch_is_minute_granular():
    assert c.max_date_to_epoch("20191214") == epoch(2019, 12, 14, 23, 59)
    assert c.max_date_to_epoch(None) is None
    with pytest.raises(ValueError):
        c.max_date_to_epoch("2019121")
    with pytest.raises(ValueError):
        c.max_date_to_epoch("20191332")


def test_classification_rules(spark):
    nan = float("nan")
    rows = [
        # cloud, snow, red, buffer, invalid, expected
        (0.0, 0.0, 0.3, None, None, -1),
        (2.0, 2.0, 0.3, None, None, 1),  # snow beats cloud
        (0.0, 0.0, None, None, None, 0),  # masked red is unknown
        (0.0, 255.0, None, None, None, 1),  # snow beats masked red
        (0.0, 0.0, nan, None, None, -1),  # NaN red is a value, not a mask
        (1.0, 1.0, 0.3, 1.0, 1.0, -1),  # a flag is set only above 1
        (0.0, 0.0, 0.3, 2.0, None, 0),
        (0.0, 0.0, 0.3, None, 255.0, 0),
        (None, None, 0.3, None, None, -1),  # null flags are not set
        (nan, 0.0, 0.3, None, None, -1),
    ]
    df = spark.createDataFrame(
        rows, "cloud double, snow double, red double, buf double, inv double, want int"
    )
    out = df.select(
        "want",
        c.classify_bands(F.col("cloud"), F.col("snow"), F.col("red"), F.col("buf"), F.col("inv")).alias("v"),
    ).collect()
    assert [r["v"] for r in out] == [r["want"] for r in out]


def test_nan_red_can_count_as_masked(spark):
    df = spark.createDataFrame([(0.0, 0.0, math.nan)], "cloud double, snow double, red double")
    v = df.select(
        c.classify_bands(
            F.col("cloud"), F.col("snow"), F.col("red"), F.lit(None), F.lit(None), nan_is_null=True
        )
    ).first()[0]
    assert v == 0


def test_scene_id_of_path(spark):
    df = spark.createDataFrame([("s3://bucket/a/b/S_1_20191214T093535_x.nc",)], "path string")
    assert df.select(c.scene_id_of(F.col("path"))).first()[0] == "S_1_20191214T093535_x"
