"""Outlines back to cells, against the raster they came from and against testing every cell."""

import json
import random

from tiny import GRID

from rasterfold.operators import contour, fill
from rasterfold.operators.components import label_cells
from rasterfold.sinks import geojson


def test_traced_outlines_give_back_the_raster(spark, raster):
    rows = ["##.....#", "#.#...##", ".....###", "..####.#", "..#..#..", "..####.."]
    snow = raster(rows).where("v = 1").select("y", "x")
    _, _, points = contour.outlines(label_cells(snow, GRID.nx), GRID.nx)
    features = geojson.features(contour.to_lonlat(contour.clean_rings(points), GRID))
    parsed = geojson.read_features(features.selectExpr("'u' url", "feature").unionByName(features.selectExpr("'u' url", "feature")))
    got = fill.covered_cells(fill.valid_features(parsed), GRID).collect()
    assert {(r["y"], r["x"]) for r in got} == {tuple(r) for r in snow.collect()}
    assert {r["features"] for r in got} == {1}


def polygon(rnd):
    def ring():
        points = [[round(rnd.uniform(9.9, 10.8), 6), round(rnd.uniform(39.9, 40.6), 6)] for _ in range(rnd.randint(3, 7))]
        return points + points[:1] * rnd.randint(0, 1)  # some rings are not closed

    return [ring() for _ in range(rnd.randint(1, 3))]


def inside(rings, lon, lat):
    n = 0
    for ring in rings:
        for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
            if (y0 > lat) != (y1 > lat) and x0 + (lat - y0) * (x1 - x0) / (y1 - y0) > lon:
                n += 1
    return n % 2 == 1


def feature(rings):
    return json.dumps({"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": rings}})


def test_any_polygon_covers_what_a_cell_test_finds(spark):
    # Invented polygons, crossing themselves and the grid's edge.
    rnd = random.Random(5)
    shapes = [(f"u{k % 7}", polygon(rnd)) for k in range(60)]
    want = {}
    for url, rings in shapes:
        for y in range(GRID.ny):
            for x in range(GRID.nx):
                if inside(rings, round(10 + x * 0.7 / 8, 6), round(40 + y * 0.5 / 6, 6)):
                    want[url, y, x] = want.get((url, y, x), 0) + 1
    texts = [(u, feature(r)) for u, r in shapes] + [("u0", '{"type": "Feat')]
    parsed = geojson.read_features(spark.createDataFrame(texts, "url string, feature string"))
    got = fill.covered_cells(fill.valid_features(parsed), GRID)
    assert {(r["url"], r["y"], r["x"]): r["features"] for r in got.collect()} == want


def test_areas_subtract_holes_and_count_texts_once(spark):
    square = [[0, 0], [0, 4], [4, 4], [4, 0], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    texts = [("a", feature([square, hole])), ("a", feature([square, hole])), ("a", feature([hole])), ("a", "{"), ("b", "x")]
    catalog = spark.createDataFrame([(1, 0.0, "a"), (2, 0.0, "b"), (3, 0.0, "c"), (4, 0.0, "a")], "id long, datetime double, url string")
    parsed = geojson.read_features(spark.createDataFrame(texts, "url string, feature string"))
    got = {r["id"]: (r["features"], r["broken"], r["area_km2"]) for r in fill.published_areas(catalog, parsed, GRID).collect()}
    km2 = GRID.m_per_deg_lon * GRID.m_per_deg_lat / 1e6
    assert got[1] == got[4] and got[1][:2] == (2, 1) and abs(got[1][2] - 16 * km2) < 1e-6
    assert (got[2], got[3]) == ((0, 1, None), (0, 0, None))
