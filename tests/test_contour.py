"""Outline rings of hand-made patches: counts of rings and points, areas, clean-up."""

from __future__ import annotations

from pyspark.sql import functions as F

from rasterfold.operators import contour
from rasterfold.operators.components import label_cells


def outline(spark, rows: list[str]):
    cells = [(y, x) for y, r in enumerate(rows) for x, c in enumerate(r) if c == "#"]
    width = max(len(r) for r in rows)
    labels = label_cells(spark.createDataFrame(cells, "y int, x int"), width)
    members, rings, points = contour.outlines(labels, width)
    clean = contour.clean_rings(points)
    return rings, points, clean


def ring_sizes(points):
    """{(comp, ring): points} including the repeated closing point."""
    rows = points.groupBy("comp", "ring").count().collect()
    return {(r["comp"], r["ring"]): r["count"] for r in rows}


def quad_area(patch: set[tuple[int, int]]) -> float:
    """Area inside the 0.5 level line, summed quad by quad (diagonal pairs stay apart)."""
    quads = {(y + dy, x + dx) for y, x in patch for dy in (0, 1) for dx in (0, 1)}
    total = 0.0
    for qy, qx in quads:
        corners = [(qy - 1, qx - 1), (qy - 1, qx), (qy, qx), (qy, qx - 1)]
        on = [c in patch for c in corners]
        n = sum(on)
        if n == 2 and on[0] == on[2]:
            total += 0.25
        else:
            total += {0: 0.0, 1: 0.125, 2: 0.5, 3: 0.875, 4: 1.0}[n]
    return total


def test_single_pixel(spark):
    rings, points, clean = outline(spark, ["#"])
    assert sorted(ring_sizes(points).values()) == [5]
    assert sorted(ring_sizes(clean).values()) == [5]
    pts = [(r["x"], r["y"]) for r in points.orderBy("seq").collect()]
    assert pts[0] == pts[-1]
    assert {p for p in pts} == {(0.0, -0.5), (0.5, 0.0), (0.0, 0.5), (-0.5, 0.0)}


def test_diagonal_pair_has_two_rings(spark):
    rings, points, _ = outline(spark, ["#.", ".#"])
    sizes = ring_sizes(points)
    assert len(sizes) == 2
    assert sorted(sizes.values()) == [5, 5]


def test_saddle_opens_the_centre(spark):
    rings, points, clean = outline(spark, ["##.", "#.#", "###"])
    assert rings.count() == 1
    assert list(ring_sizes(points).values()) == [17]
    assert list(ring_sizes(clean).values()) == [13]


def test_doughnut_has_outer_ring_and_hole(spark):
    rings, points, clean = outline(spark, ["###", "#.#", "###"])
    sizes = ring_sizes(points)
    assert sizes == {(0, 0): 13, (0, 1): 5}
    assert ring_sizes(clean) == {(0, 0): 9, (0, 1): 5}
    summary = contour.ring_summary(rings).collect()[0]
    assert summary["rings"] == 2 and summary["holes"] == 1
    # Eight cells around one hole.
    assert summary["area"] == 8.0


def test_border_row_closes_below_zero(spark):
    rings, points, clean = outline(spark, ["####", "...."])
    assert list(ring_sizes(points).values()) == [11]
    assert list(ring_sizes(clean).values()) == [7]
    assert points.agg(F.min("y")).first()[0] == -0.5


def test_area_equals_cells_for_every_patch(spark):
    rows = [
        "##..####.",
        "#.#.#..#.",
        "###.####.",
        "....#....",
        "##.##.###",
        "#..#..#.#",
        "####..###",
    ]
    cells = [(y, x) for y, r in enumerate(rows) for x, c in enumerate(r) if c == "#"]
    labels = label_cells(spark.createDataFrame(cells, "y int, x int"), 9)
    members, rings, points = contour.outlines(labels, 9)
    by_comp: dict[int, set] = {}
    for r in labels.collect():
        by_comp.setdefault(r["comp"], set()).add((r["y"], r["x"]))
    summary = {r["comp"]: r for r in contour.ring_summary(rings).collect()}
    assert set(by_comp) == set(summary)
    for comp, patch in by_comp.items():
        assert summary[comp]["area"] == len(patch)
    for r in contour.area_check(labels, contour.ring_table(members)).collect():
        assert r["ring_area"] == quad_area(by_comp[r["comp"]])
    # Every ring is closed: first and last point are equal.
    ends = points.groupBy("comp", "ring").agg(
        F.min_by(F.struct("x", "y"), "seq").alias("a"), F.max_by(F.struct("x", "y"), "seq").alias("b")
    )
    assert ends.where(F.col("a") != F.col("b")).count() == 0


def test_outer_ring_first_and_start_at_smallest_point(spark):
    rings, points, _ = outline(spark, ["###", "#.#", "###"])
    first = points.where((F.col("ring") == 0) & (F.col("seq") == 0)).first()
    assert (first["y"], first["x"]) == (-0.5, 0.0)


def test_area_check_agrees_on_every_patch(spark):
    rows = ["##.###", "#.#..#", "###.##", "......", "#.#.#.", ".#.#.#"]
    cells = [(y, x) for y, r in enumerate(rows) for x, c in enumerate(r) if c == "#"]
    labels = label_cells(spark.createDataFrame(cells, "y int, x int"), 6)
    members = contour.ring_members(contour.segments(labels), 6)
    out = contour.area_check(labels, contour.ring_table(members)).collect()
    patches: dict[int, set] = {}
    for r in labels.collect():
        patches.setdefault(r["comp"], set()).add((r["y"], r["x"]))
    assert len(out) == len(patches)
    for r in out:
        assert r["equal"]
        assert r["quad_area"] == quad_area(patches[r["comp"]])
