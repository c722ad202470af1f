"""Connected patches (4-neighbour) against a plain breadth-first search."""

from __future__ import annotations

import random
from collections import deque

import pytest

from rasterfold.operators.components import label_cells


def bfs_labels(cells: set[tuple[int, int]], width: int) -> dict[tuple[int, int], int]:
    """Label = smallest y * width + x of the cell's 4-connected patch."""
    label: dict[tuple[int, int], int] = {}
    for start in sorted(cells):
        if start in label:
            continue
        seen, queue = [start], deque([start])
        label[start] = -1
        while queue:
            y, x = queue.popleft()
            for n in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if n in cells and n not in label:
                    label[n] = -1
                    seen.append(n)
                    queue.append(n)
        root = min(y * width + x for y, x in seen)
        for c in seen:
            label[c] = root
    return label


def spark_labels(spark, cells, width):
    df = spark.createDataFrame(sorted(cells), "y int, x int")
    return {(r["y"], r["x"]): r["comp"] for r in label_cells(df, width).collect()}


def test_diagonal_cells_are_separate(spark):
    got = spark_labels(spark, {(0, 0), (1, 1)}, 4)
    assert got == {(0, 0): 0, (1, 1): 5}


def test_u_shape_joins_through_the_bottom(spark):
    rows = ["#.#", "#.#", "###"]
    cells = {(y, x) for y, r in enumerate(rows) for x, c in enumerate(r) if c == "#"}
    got = spark_labels(spark, cells, 3)
    assert set(got.values()) == {0}


def test_spiral_needs_many_rounds(spark):
    # A long snake forces many label-propagation rounds.
    rows = [
        "#########",
        "........#",
        "#######.#",
        "#.....#.#",
        "#.###.#.#",
        "#.#...#.#",
        "#.#####.#",
        "#.......#",
        "#########",
    ]
    cells = {(y, x) for y, r in enumerate(rows) for x, c in enumerate(r) if c == "#"}
    assert spark_labels(spark, cells, 9) == bfs_labels(cells, 9)


@pytest.mark.parametrize("seed,share", [(1, 0.45), (2, 0.6), (3, 0.7)])
def test_random_masks_equal_bfs(spark, seed, share):
    rng = random.Random(seed)
    h, w = 30, 40
    cells = {(y, x) for y in range(h) for x in range(w) if rng.random() < share}
    assert spark_labels(spark, cells, w) == bfs_labels(cells, w)


def test_empty_mask(spark):
    df = spark.createDataFrame([], "y int, x int")
    assert label_cells(df, 10).count() == 0
