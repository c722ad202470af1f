"""Copies of a pixel are found with one shuffle, and the largest scene spreads over tasks."""

from __future__ import annotations

from rasterfold.functions.copies import first_copies
from rasterfold.operators.resample import with_targets
from rasterfold.sources.scenes import classify_pixels


def test_copies_meet_in_the_shuffle_of_their_row(spark, capsys):
    pixels = spark.range(400).selectExpr("if(xxhash64(id) = 0, 't', 's') scene_id", "cast(id % 200 div 10 as int) `row`", "cast(id % 10 as int) col")
    once = first_copies(pixels.repartitionByRange("scene_id", "row"), "scene_id", "row", "col")
    once.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    assert once.count() == once.distinct().count() == 200


def test_pixels_meet_their_axes_by_bands_of_rows(spark, capsys):
    # One scene of 200 rows and 3 columns, each pixel given twice and each source index serving its own target.
    rows = spark.range(200).selectExpr("if(xxhash64(id) = 0, 't', 's') scene_id", "cast(id as int) src", "cast(id as int) tgt")
    pixels = spark.range(1200).selectExpr("if(xxhash64(id) = 0, 't', 's') scene_id", "cast(id % 600 div 3 as int) `row`", "cast(id % 3 as int) col")
    served = with_targets(pixels, rows, rows.where("src < 3"), dedupe=True)
    served.explain()
    assert "hashpartitioning(scene_id" in (plan := capsys.readouterr().out) and "_band" in plan.split("hashpartitioning(scene_id")[1]
    got = served.selectExpr("row", "col", "y_to.lo", "y_to.hi", "x_to.lo", "x_to.hi").collect()
    assert sorted(map(tuple, got)) == [(r, c, r, r, c, c) for r in range(200) for c in range(3)]


def test_classified_pixels_count_once_in_a_set_number_of_partitions(spark):
    # Made-up pixels: copies, a scene without a name and a pixel without a column.
    rows = [("a", 0, 0, 2.0), ("a", 0, 0, 2.0), ("a", 0, 1, None), ("b", 0, 0, 0.0), (None, 0, 0, 2.0), (None, 0, 0, 2.0), ("a", 1, None, 2.0), ("a", 1, None, 2.0)]
    pixels = spark.createDataFrame(
        [(s, r, c, 0.0, snow, 0.1) for s, r, c, snow in rows],
        "scene_id string, row int, col int, idepix_cloud double, idepix_snow_ice double, red double",
    )
    once = classify_pixels(pixels)
    assert once.columns == ["scene_id", "row", "col", "v"]
    assert sorted(map(tuple, once.collect()), key=str) == sorted(
        [("a", 0, 0, 1), ("a", 0, 1, -1), ("b", 0, 0, -1), (None, 0, 0, 1), ("a", 1, None, 1)], key=str
    )
    assert once.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert "HashAggregate" not in once._jdf.queryExecution().executedPlan().toString()
    assert classify_pixels(pixels.limit(0)).count() == 0
