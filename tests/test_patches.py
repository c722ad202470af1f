"""Small-patch filters: size limits, limit 0, unknown islands, filter order."""

from __future__ import annotations

from rasterfold.grid import ALPS_300M, Grid
from rasterfold.operators import patches

# A small grid for hand-made rasters (width 6, height 5).
TINY = Grid("tiny", 0.0, 6.0, 0.0, 5.0, 6.0, 5.0, 1.0, 1.0, 1.0)


def as_rows(df, width=6, height=5) -> list[str]:
    chars = {1: "#", -1: ".", 0: "?"}
    grid = [[" "] * width for _ in range(height)]
    for r in df.collect():
        grid[r["y"]][r["x"]] = chars[r["v"]]
    return ["".join(line) for line in grid]


BASE = [
    "###...",
    "......",
    "..#...",
    "..#.##",
    "....##",
]


def test_size_boundary(spark, raster):
    st = raster(BASE)
    # Snow patches of 3, 2 and 4 cells: a limit equal to a size keeps the patch.
    assert as_rows(patches.drop_small_snow(st, TINY, 3, include_unknown=False)) == [
        "###...",
        "......",
        "......",
        "....##",
        "....##",
    ]
    assert as_rows(patches.drop_small_snow(st, TINY, 4, include_unknown=False)) == [
        "......",
        "......",
        "......",
        "....##",
        "....##",
    ]


def test_limit_zero_is_unchanged(spark, raster):
    st = raster(BASE)
    assert as_rows(patches.drop_small_snow(st, TINY, 0)) == BASE
    assert as_rows(patches.fill_small_nonsnow(st, TINY, 0)) == BASE


def test_unknown_island_inside_snow_becomes_snow(spark, raster):
    st = raster(["######", "##?###", "######", "######", "######"])
    out = as_rows(patches.fill_small_nonsnow(st, TINY, 2, include_unknown=True))
    assert out == ["######"] * 5


def test_unknown_island_inside_nosnow_becomes_nosnow(spark, raster):
    st = raster(["......", "..?...", "......", "......", "......"])
    out = as_rows(patches.drop_small_snow(st, TINY, 2, include_unknown=True))
    assert out == ["......"] * 5


def test_unknown_without_include_stays(spark, raster):
    st = raster(["......", "..?...", "......", "....#.", "......"])
    out = as_rows(patches.drop_small_snow(st, TINY, 2, include_unknown=False))
    assert out == ["......", "..?...", "......", "......", "......"]


def test_filter_both_runs_snow_first(spark, raster):
    # The lone snow cell goes first, so the no-snow ring around it grows
    # from 8 to 9 cells and is no longer below the fill limit of 9.
    st = raster(["######", "#...##", "#.#.##", "#...##", "######"])
    out = as_rows(patches.filter_both(st, TINY, 2, 9, include_unknown=False))
    assert out == ["######", "#...##", "#...##", "#...##", "######"]
    # Filling first would have closed the ring instead.
    other = patches.drop_small_snow(patches.fill_small_nonsnow(st, TINY, 9, False), TINY, 2, False)
    assert as_rows(other) == ["######"] * 5


def test_patch_change_kinds(spark, raster):
    def labels(rows):
        return patches.label_patches(raster(rows), ALPS_300M, "snow").select("y", "x", "comp")

    old = labels(["##.#.#.###", "..........", "###..#....", "..........", "#.#.#.#..."])
    new = labels(["###..#.#.#", "..........", "##..##..##", "..........", "###.#.#.##", "......#..."][:5])
    got = {(r["old_comp"], r["new_comp"]): (r["kind"], r["old_cells"], r["new_cells"], r["shared_cells"]) for r in patches.patch_change(old, new, ALPS_300M.nx).collect()}
    w = ALPS_300M.nx
    assert got == {
        (0, 0): ("grew", 2, 3, 2),
        (3, None): ("vanished", 1, 0, 0),
        (5, 5): ("same_size", 1, 1, 1),
        (7, 7): ("split", 3, 1, 1),
        (7, 9): ("split", 3, 1, 1),
        (2 * w, 2 * w): ("shrank", 3, 2, 2),
        (2 * w + 5, 2 * w + 4): ("grew", 1, 2, 1),
        (None, 2 * w + 8): ("appeared", 0, 2, 0),
        (4 * w, 4 * w): ("merged", 1, 3, 1),
        (4 * w + 2, 4 * w): ("merged", 1, 3, 1),
        (4 * w + 4, 4 * w + 4): ("same_size", 1, 1, 1),
        (4 * w + 6, 4 * w + 6): ("same_size", 1, 1, 1),
        (None, 4 * w + 8): ("appeared", 0, 2, 0),
    }
