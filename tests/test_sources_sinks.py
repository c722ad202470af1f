"""Listing, RGBA encodings and the catalog document."""

from __future__ import annotations

import os

from rasterfold.sinks import catalog as cat
from rasterfold.sources import rgba as rg
from rasterfold.sources import scenes as sc


def test_listing_reads_metadata_only(spark, tmp_path):
    folder = tmp_path / "bucket"
    folder.mkdir()
    # Invented object names for the test; contents are placeholders.
    names = ["S3_A_20191214T093535_20191214T093835_x.nc", "S3_B_20191215T100000_20191215T100300_y.nc", "notes.txt"]
    for i, n in enumerate(names):
        (folder / n).write_bytes(b"x" * (10 + i))
    listing = sc.list_scene_files(spark, str(folder))
    assert listing.columns == ["path", "size_bytes", "modified"]
    rows = {os.path.basename(r["path"]): r["size_bytes"] for r in listing.collect()}
    assert rows == {names[0]: 10, names[1]: 11, names[2]: 12}
    times = {os.path.basename(r["path"]): r["ts"] for r in sc.scene_file_times(listing).collect()}
    assert times[names[2]] is None and times[names[0]] is not None


def test_rgba_encodings(spark):
    px = spark.createDataFrame(
        [("i", 0, 0, 255, 255, 255, 255), ("i", 0, 1, 0, 0, 0, 255), ("i", 0, 2, 0, 0, 0, 0), ("i", 0, 3, 128, 128, 128, 255)],
        "image_id string, y int, x int, r int, g int, b int, a int",
    )
    raster = [r["v"] for r in rg.classify(px).orderBy("x").collect()]
    image = [r["v"] for r in rg.classify(px, encoding="image").orderBy("x").collect()]
    assert raster == [1, -1, 0]
    assert image == [1, 0, -1]
    assert rg.quarantine(px).count() == 1


def test_catalog_document_round_trip(spark, tmp_path):
    entries = spark.createDataFrame(
        [(3, 1.5e9, "https://maps.example.invalid/a.json"), (1, 1.4e9, "https://maps.example.invalid/b.json")],
        "id bigint, datetime double, url string",
    )
    path = str(tmp_path / "catalog")
    cat.write_catalog_json(entries, path, "https://maps.example.invalid/", 1.6e9)
    back = sorted(tuple(r) for r in cat.read_catalog_json(spark, path).collect())
    assert back == sorted(tuple(r) for r in entries.collect())
    empty = spark.createDataFrame([], "id bigint, datetime double, url string")
    cat.write_catalog_json(empty, str(tmp_path / "empty"), "b", 0.0)
    assert cat.read_catalog_json(spark, str(tmp_path / "empty")).count() == 0
    nxt = cat.append(empty, cat.new_entries(spark, [(1.0, "u")]))
    assert [r["id"] for r in nxt.collect()] == [1]


def test_geojson_round_trip_of_the_state(spark, small_dir):
    from rasterfold.plans import queries as q

    rows = q.geojson_roundtrip(spark, small_dir).collect()
    assert rows
    assert all(r["equal"] for r in rows)
    assert all(r["points_written"] == r["points_read"] for r in rows)
