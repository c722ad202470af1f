"""Unknown cells of a raster filled from the nearest known ones, by straight-line distance.

The squared distance to a cell is the sum of its parts along rows and columns. So
each cell first learns its distance to the nearest snow and no snow within its own
row, and then every column looks up and down for the smallest sum. The look ends
at the distance found so far: a hole costs as much as it is wide.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.grid import Grid

_FAR = np.iinfo(np.int64).max // 4


def _in_row(value: int) -> Column:
    """Columns to the nearest cell with v = `value` in the same row; null if there is none."""
    at = F.when(F.col("v") == value, F.col("x"))
    rows = Window.partitionBy("y")
    west = F.last(at, ignorenulls=True).over(rows.orderBy("x").rowsBetween(Window.unboundedPreceding, 0))
    east = F.last(at, ignorenulls=True).over(rows.orderBy(F.desc("x")).rowsBetween(Window.unboundedPreceding, 0))
    return F.least(F.col("x") - west, east - F.col("x"))


def smallest_sums(across: np.ndarray) -> np.ndarray:
    """For each place i of a column the least (i - k) ** 2 + across[k] over all k."""
    best = across.copy()
    for step in range(1, len(across)):
        if step * step >= best.max():
            break
        np.minimum(best[step:], across[:-step] + step * step, out=best[step:])
        np.minimum(best[:-step], across[step:] + step * step, out=best[:-step])
    return best


def _filled_column(cells: pd.DataFrame) -> pd.DataFrame:
    """One column of the grid; its rows may come in any order and with gaps."""
    y = cells["y"].to_numpy() - cells["y"].min()
    sums = []
    for name in ("snow", "nosnow"):
        across = np.full(y.max() + 1, _FAR, np.int64)
        across[y] = np.where(cells[name].isna(), _FAR, cells[name].fillna(0).to_numpy(np.int64) ** 2)
        sums.append(smallest_sums(across)[y])
    snow, nosnow = sums
    near = np.minimum(snow, nosnow)
    found = near < _FAR
    out = cells[["y", "x", "there"]].copy()
    out["v"] = np.where(found, np.where(snow <= nosnow, 1, -1), 0)
    out["distance"] = np.where(found, np.sqrt(near), -1.0)
    return out


def nearest_known(state: DataFrame, grid: Grid) -> DataFrame:
    """y, x, v, distance_m of each cell of `state` (y, x, v), unknown ones as the nearest known cell.

    Of equally near cells that differ, snow wins. Only cells known in `state` are
    sources. Known cells keep their value at distance 0. Without any known cell
    all stay 0, without a distance. Repeated rows count once. A column of the
    grid is worked on as a whole, so memory follows the grid's height.
    """
    cells = state.select("y", "x", "v").distinct()
    ends = cells.agg(F.min("x").alias("low"), F.max("x").alias("high")).first()
    # Cells that the state lacks still pass on what lies beside them.
    xs = F.sequence(F.lit(ends["low"]).cast("int"), F.lit(ends["high"]).cast("int"))
    every = cells.select("y").distinct().select("y", F.explode(xs).alias("x"))
    full = every.join(cells.withColumn("there", F.lit(True)), ["y", "x"], "left").na.fill(False, ["there"])
    across = full.select("y", "x", "there", _in_row(1).alias("snow"), _in_row(-1).alias("nosnow"))
    filled = across.groupBy("x").applyInPandas(_filled_column, "y int, x int, there boolean, v tinyint, distance double")
    metres = F.when(F.col("distance") >= 0, F.col("distance") * grid.cell_m)
    return filled.where("there").select("y", "x", "v", metres.alias("distance_m"))
