"""Stream folds: any split and arrival order gives the batch fold; a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from rasterfold.grid import ALPS_300M
from rasterfold.operators import fold, resample
from rasterfold.sinks.store import StateStore
from rasterfold.sources import scenes as sc
from rasterfold.sources.state import Manifest
from rasterfold.tables import SCENE_PIXELS

G = ALPS_300M
LAT_STEP = G.lat_span / (G.ny - 1)
LON_STEP = G.lon_span / (G.nx - 1)


def scene_rows(rng: random.Random, name: str):
    """A 3 x 4 scene on the grid's south-west corner, random flags."""
    pixels = []
    for row in range(3):
        for col in range(4):
            snow = rng.choice([0.0, 2.0])
            cloud = rng.choice([0.0, 0.0, 2.0])
            red = rng.choice([0.2, None])
            pixels.append((name, row, col, cloud, snow, red, None, None, None))
    lat = [(name, i, G.lat_min + i * LAT_STEP) for i in range(3)]
    lon = [(name, i, G.lon_min + i * LON_STEP) for i in range(4)]
    return pixels, lat, lon


def build(spark, n_scenes=6, seed=3):
    rng = random.Random(seed)
    files, pixels, lat, lon = [], [], [], []
    for k in range(n_scenes):
        # Two scenes share a sensing time: the path breaks the tie.
        t = dt.datetime(2020, 1, 11 + k // 2 * 2, 9, 30, 0)
        name = f"S3_TEST_{t:%Y%m%dT%H%M%S}_{t:%Y%m%dT%H%M%S}_{k:02d}"
        files.append((f"s3://bucket/{name}.nc", 100, t + dt.timedelta(hours=1)))
        p, la, lo = scene_rows(rng, name)
        pixels += p
        lat += la
        lon += lo
    files_df = spark.createDataFrame(files, "path string, size_bytes bigint, modified timestamp_ntz")
    pixels_df = spark.createDataFrame(pixels, SCENE_PIXELS)
    lat_df = spark.createDataFrame(lat, "scene_id string, idx int, coord double")
    lon_df = spark.createDataFrame(lon, "scene_id string, idx int, coord double")
    return files_df, pixels_df, lat_df, lon_df


def batch_fold(state, files, pixels, lat, lon):
    scenes = sc.listing_checks(files).where(F.col("reason").isNull()).select("path", "scene_id", "ts")
    lat_map, lon_map = resample.scene_axis_maps(lat, lon, G)
    res = resample.resample(sc.classify_pixels(pixels), lat_map, lon_map)
    return fold.fold_onto(state, fold.observations(res, scenes))


def as_dict(df):
    return {(r["y"], r["x"]): r["v"] for r in df.collect()}


def test_days_with_known_paths_only_have_a_row(spark):
    rows = [("a.nc", dt.datetime(2020, 1, 1, 5)), ("a.nc", dt.datetime(2020, 1, 3, 5)), ("b.nc", None)]
    files = spark.createDataFrame(rows, "path string, modified timestamp_ntz")
    valid = spark.createDataFrame([("a.nc", 1577836800.0)], "path string, ts double")
    got = [tuple(r) for r in sc.arrivals(files, valid).orderBy("day").collect()]
    assert got == [(dt.date(2020, 1, 1), 1, 1, 0, 5.0), (dt.date(2020, 1, 3), 0, 0, 0, None)]
