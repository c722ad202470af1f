"""A grid of 8 x 6 cells and scenes on it, small enough to check runs by hand."""

from __future__ import annotations

import datetime as dt

from rasterfold.grid import Grid
from rasterfold.plans.jobs import SceneInputs, StateInput
from rasterfold.sources.state import Manifest, blank_state
from rasterfold.tables import SCENE_PIXELS

GRID = Grid(
    grid_id="tiny", lon_min=10.0, lon_max=10.7, lat_min=40.0, lat_max=40.5, lon_span=0.7, lat_span=0.5,
    cell_m=1000.0, m_per_deg_lon=8000 / 0.7, m_per_deg_lat=6000 / 0.5,
)
BANDS = {"#": (0.0, 2.0), "?": (2.0, 0.0), ".": (0.0, 0.0)}


def scenes(spark, listed: dict[str, tuple[str, list[str]]]) -> SceneInputs:
    """Made-up scenes, one pixel for each cell: sensing time -> (arrival, rows of '#' snow, '.' none, '?' cloud)."""
    files, pixels, lat, lon = [], [], [], []
    for stamp, (arrived, rows) in listed.items():
        name = f"T_{stamp}_X"
        files.append((f"s3://bucket/{name}.nc", 1, dt.datetime.fromisoformat(arrived)))
        for y, line in enumerate(rows):
            pixels += [(name, y, x, *BANDS[c], 0.1, None, None, None) for x, c in enumerate(line)]
        lat += [(name, i, 40.0 + i * 0.1) for i in range(6)]
        lon += [(name, i, 10.0 + i * 0.1) for i in range(8)]
    axis = "scene_id string, idx int, coord double"
    return SceneInputs(
        spark.createDataFrame(files, "path string, size_bytes bigint, modified timestamp_ntz"),
        spark.createDataFrame(pixels, SCENE_PIXELS),
        spark.createDataFrame(lat, axis),
        spark.createDataFrame(lon, axis),
    )


def blank(spark, ts: float | None = None) -> StateInput:
    return StateInput(blank_state(spark, GRID), Manifest(GRID.grid_id, GRID.nx, GRID.ny, ts))


def drawn(state) -> list[str]:
    """A state as rows of characters."""
    v = {(r["y"], r["x"]): r["v"] for r in state.collect()}
    return ["".join("?#."[v[y, x]] for x in range(GRID.nx)) for y in range(GRID.ny)]
