"""Nearest lookup of source axes onto a target mesh."""

from __future__ import annotations

from pyspark.sql import functions as F

from rasterfold.operators import resample


def mapping(spark, coords: list[float], origin=0.0, span=4.0, n=5) -> dict[int, int]:
    axis = spark.createDataFrame([("s", i, c) for i, c in enumerate(coords)], "scene_id string, idx int, coord double")

    def mesh(k):
        return F.lit(origin) + k * F.lit(span) / F.lit(n - 1)

    m = resample.axis_map(resample.axis_intervals(axis), origin, span, n, mesh)
    return {r["tgt"]: r["src"] for r in m.collect()}


def test_targets_outside_the_source_have_no_source(spark):
    assert mapping(spark, [1.0, 2.0, 3.0]) == {1: 0, 2: 1, 3: 2}


def test_half_way_goes_to_the_lower_coordinate(spark):
    # Target 1.0 lies exactly between 0.5 and 1.5; target 3.0 is beyond 2.5's half-way.
    assert mapping(spark, [0.5, 1.5, 3.25]) == {1: 0, 2: 1, 3: 2}


def test_descending_axis_maps_by_value(spark):
    assert mapping(spark, [3.0, 2.0, 1.0]) == {1: 2, 2: 1, 3: 0}


def test_irregular_axis(spark):
    # Targets 0 and 4 lie outside 0.1..3.9; target 2 is nearer to 0.3 (1.7) than to 3.9 (1.9).
    assert mapping(spark, [0.1, 0.3, 3.9]) == {1: 1, 2: 1, 3: 2}


def test_resample_joins_both_axes(spark):
    lat = spark.createDataFrame([("s", 0, 1.0), ("s", 1, 2.0)], "scene_id string, idx int, coord double")
    lon = spark.createDataFrame([("s", 0, 0.0), ("s", 1, 4.0)], "scene_id string, idx int, coord double")

    def mesh(k):
        return k * F.lit(1.0)

    lat_map = resample.axis_map(resample.axis_intervals(lat), 0.0, 4.0, 5, mesh)
    lon_map = resample.axis_map(resample.axis_intervals(lon), 0.0, 4.0, 5, mesh)
    pixels = spark.createDataFrame(
        [("s", 0, 0, 1), ("s", 0, 1, 0), ("s", 1, 0, -1), ("s", 1, 1, 1)],
        "scene_id string, row int, col int, v tinyint",
    )
    got = sorted((r["y"], r["x"], r["v"]) for r in resample.resample(pixels, lat_map, lon_map).collect())
    # Rows: lat 1 -> row 0, lat 2 -> row 1. Columns: x 0..2 -> col 0, x 3..4 -> col 1 (2 is half-way: lower).
    want = sorted(
        [(1, x, 1) for x in (0, 1, 2)] + [(2, x, -1) for x in (0, 1, 2)] + [(2, x, 1) for x in (3, 4)]
    )
    assert got == want


def test_pixels_are_never_broadcast(spark):
    axis = spark.createDataFrame([("s", 0, 0), ("s", 1, 1)], "scene_id string, src int, tgt int")
    pixels = spark.createDataFrame([("s", 0, 0, 1), ("s", 1, 1, -1)], "scene_id string, row int, col int, v tinyint")
    cells = resample.resample(pixels, axis, axis)
    assert sorted(map(tuple, cells.collect())) == [("s", 0, 0, 1), ("s", 1, 1, -1)]
    plan = cells._jdf.queryExecution().executedPlan().toString()
    joined = plan[: plan.index("ShuffledHashJoin")]
    assert "BroadcastHashJoin" not in joined and "REPARTITION_BY_NUM" in plan
