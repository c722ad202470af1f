"""The fixed target grid that every scene is resampled onto."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A regular lon/lat grid given by its box and a cell size in metres.

    Row y = 0 is the southern edge, column x = 0 the western edge. Two index
    to degree scales exist: the axis mesh used for resampling spans the box
    with both ends included (span / (n - 1)); the scale used for published
    outlines is span / n. They differ by up to one cell at the far edge.
    """

    grid_id: str
    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float
    lon_span: float
    lat_span: float
    cell_m: float
    m_per_deg_lon: float
    m_per_deg_lat: float

    @property
    def nx(self) -> int:
        return int(round(self.lon_span * self.m_per_deg_lon / self.cell_m))

    @property
    def ny(self) -> int:
        return int(round(self.lat_span * self.m_per_deg_lat / self.cell_m))

    @property
    def cells(self) -> int:
        return self.nx * self.ny

    @property
    def cell_area_km2(self) -> float:
        return (self.cell_m / 1000.0) ** 2

    def mesh_lon(self, idx: Column) -> Column:
        """Longitude of mesh column idx, both box edges included."""
        return F.lit(self.lon_min) + idx * F.lit(self.lon_span) / F.lit(self.nx - 1)

    def mesh_lat(self, idx: Column) -> Column:
        """Latitude of mesh row idx, both box edges included."""
        inner = F.lit(self.lat_min) + idx * F.lit(self.lat_span) / F.lit(self.ny - 1)
        # The sum can miss the far edge by a rounding step.
        return F.when(idx == self.ny - 1, F.lit(self.lat_max)).otherwise(inner)

    def cell_lon(self, x: Column) -> Column:
        """Longitude of a (possibly fractional) column index for outlines."""
        return F.lit(self.lon_min) + x * F.lit(self.lon_span) / F.lit(self.nx)

    def cell_lat(self, y: Column) -> Column:
        """Latitude of a (possibly fractional) row index for outlines."""
        return F.lit(self.lat_min) + y * F.lit(self.lat_span) / F.lit(self.ny)


# The snow map grid over the Alps: box 5.7..10.7 E, 45.7..47.9 N at 300 m,
# with 76 km per degree of longitude and 111 km per degree of latitude.
ALPS_300M = Grid(
    grid_id="alps_300m",
    lon_min=5.7,
    lon_max=10.7,
    lat_min=45.7,
    lat_max=47.9,
    lon_span=5.0,
    lat_span=2.2,
    cell_m=300.0,
    m_per_deg_lon=76000.0,
    m_per_deg_lat=111000.0,
)

GRIDS = {ALPS_300M.grid_id: ALPS_300M}


def grid_by_id(grid_id: str) -> Grid:
    try:
        return GRIDS[grid_id]
    except KeyError:
        raise ValueError(f"unknown grid {grid_id!r}") from None
