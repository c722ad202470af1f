"""Folding scenes: the last certain value in (ts, path) order wins per cell."""

from __future__ import annotations

import random

from rasterfold.operators import fold


def sequential(state: dict, scenes: list[tuple[float, str, dict]]) -> dict:
    """Apply scenes one by one in (ts, path) order: certain values overwrite."""
    out = dict(state)
    for _, _, cells in sorted(scenes, key=lambda s: (s[0], s[1])):
        for k, v in cells.items():
            if v != 0:
                out[k] = v
    return out


def test_fold_equals_sequential_overlay(spark):
    rng = random.Random(7)
    cells = [(y, x) for y in range(6) for x in range(7)]
    state = {c: rng.choice([-1, 0, 1]) for c in cells}
    scenes = []
    for i in range(6):
        ts = float(rng.choice([100, 200, 200, 300]))
        path = f"s3://b/scene_{i}.nc"
        scenes.append((ts, path, {c: rng.choice([-1, 0, 0, 1]) for c in cells if rng.random() < 0.7}))
    obs = spark.createDataFrame(
        [(y, x, v, ts, path, path) for ts, path, cs in scenes for (y, x), v in cs.items()],
        "y int, x int, v tinyint, ts double, path string, scene_id string",
    )
    st = spark.createDataFrame([(y, x, v) for (y, x), v in state.items()], "y int, x int, v tinyint")
    got = {(r["y"], r["x"]): r["v"] for r in fold.fold_onto(st, obs).collect()}
    assert got == sequential(state, scenes)


def test_unknown_keeps_the_old_value(spark):
    st = spark.createDataFrame([(0, 0, 1), (0, 1, -1), (0, 2, 0)], "y int, x int, v tinyint")
    new = spark.createDataFrame([(0, 0, 0), (0, 1, 1)], "y int, x int, v tinyint")
    got = sorted(tuple(r) for r in fold.overlay(st, new).collect())
    assert got == [(0, 0, 1), (0, 1, 1), (0, 2, 0)]


def test_equal_times_break_ties_by_path(spark):
    obs = spark.createDataFrame(
        [(0, 0, 1, 5.0, "b", "b"), (0, 0, -1, 5.0, "a", "a")],
        "y int, x int, v tinyint, ts double, path string, scene_id string",
    )
    r = fold.last_certain(obs).first()
    assert (r["v"], r["scene_id"]) == (1, "b")


def test_cells_without_certain_value_are_absent(spark):
    obs = spark.createDataFrame(
        [(0, 0, 0, 1.0, "a", "a"), (0, 1, -1, 1.0, "a", "a")],
        "y int, x int, v tinyint, ts double, path string, scene_id string",
    )
    assert [(r["y"], r["x"]) for r in fold.last_certain(obs).collect()] == [(0, 1)]


def test_ranked_fold_equals_max_by_fold(spark):
    rng = random.Random(11)
    scenes = [(float(rng.choice([10, 20, 20, 30])), f"p{i:02d}") for i in range(8)]
    ranked = {s: r + 1 for r, s in enumerate(sorted(scenes))}
    rows = []
    for ts, path in scenes:
        for y in range(4):
            for x in range(4):
                if rng.random() < 0.8:
                    rows.append((y, x, rng.choice([-1, 0, 1]), ts, path, path, ranked[(ts, path)]))
    obs = spark.createDataFrame(rows, "y int, x int, v tinyint, ts double, path string, scene_id string, rank int")
    sc = spark.createDataFrame([(r, ts, p) for (ts, p), r in ranked.items()], "rank int, ts double, scene_id string")
    a = sorted(tuple(r) for r in fold.last_certain(obs).select("y", "x", "v", "ts", "scene_id").collect())
    b = sorted(tuple(r) for r in fold.last_certain_ranked(obs, sc).select("y", "x", "v", "ts", "scene_id").collect())
    assert a == b
