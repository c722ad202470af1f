"""Filled clouds, in space and in time, against trying every known cell and every seen day."""

import datetime as dt
import random

from tiny import GRID

from rasterfold.operators.nearest import nearest_known
from rasterfold.operators.season import gap_filled_cover


def check_fill(spark, cells):
    state = spark.createDataFrame([(y, x, v) for (y, x), v in cells.items()], "y int, x int, v tinyint")
    got = {(r["y"], r["x"]): (r["v"], r["distance_m"]) for r in nearest_known(state, GRID).collect()}
    assert got.keys() == cells.keys()
    known = [(y, x, v) for (y, x), v in cells.items() if v in (1, -1)]
    for y, x in cells:
        near = min(((y - b) ** 2 + (x - a) ** 2, -v) for b, a, v in known) if known else None
        v, metres = got[y, x]
        assert v == (-near[1] if near else 0)
        assert metres is None if near is None else abs(metres - near[0] ** 0.5 * GRID.cell_m) < 1e-6


def test_unknown_cells_take_the_nearest_known_value(spark):
    rnd = random.Random(2)
    # Some cells are missing from the raster altogether, and 7 is no known value.
    cells = {(y, x): rnd.choice([0] * 12 + [1, -1, 7]) for y in range(14) for x in range(11) if rnd.random() < 0.9}
    check_fill(spark, cells)


def test_without_known_cells_nothing_is_filled(spark):
    check_fill(spark, {(y, x): 0 for y in range(3) for x in range(2)})
    assert nearest_known(spark.createDataFrame([], "y int, x int, v tinyint"), GRID).count() == 0


def test_every_day_takes_the_nearest_seen_day(spark):
    rnd, first = random.Random(5), dt.date(2020, 1, 30)
    seen = {(y, d): rnd.choice([1, -1]) for y in range(30) for d in range(0, 40) if rnd.random() < 0.12 and d != 20}
    rows = [(first + dt.timedelta(d), y, 3, v) for (y, d), v in seen.items()]
    got = gap_filled_cover(spark.createDataFrame(rows, "day date, y int, x int, v tinyint")).collect()
    days, cells = [d for _, d in seen], {y for y, _ in seen}
    assert sorted(r["day"] for r in got) == [first + dt.timedelta(d) for d in range(min(days), max(days) + 1)]
    for r in got:
        d = (r["day"] - first).days
        near = [min((abs(d - t), t, v) for (c, t), v in seen.items() if c == y) for y in cells]
        want = (days.count(d), sum(n[2] == 1 for n in near), sum(n[2] == -1 for n in near))
        assert (r["seen_cells"], r["snow_cells"], r["nosnow_cells"]) == want
        assert abs(r["mean_gap"] - sum(n[0] for n in near) / len(near)) < 1e-9


def test_no_seen_day(spark):
    assert gap_filled_cover(spark.createDataFrame([], "day date, y int, x int, v tinyint")).count() == 0
