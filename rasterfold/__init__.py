"""rasterfold: snow-cover raster time series as Spark tables.

Scenes arrive as pixel tables with per-pixel flag bands. They are classified
into three values (snow 1, unknown 0, no snow -1), put on a fixed lon/lat grid
by nearest lookup, and folded in time order into one state raster where the
newest certain observation wins. On the state the library labels connected
patches, removes small ones, traces patch outlines and publishes them as
GeoJSON with an incremental catalog.

Subpackages:
  functions  column expressions (classification, time stamps, grid maths)
  sources    readers and checks of the input tables
  operators  resampling, folding, patch labelling, contouring
  sinks      versioned state store, GeoJSON and catalog writers
  streaming  Structured Streaming versions of the fold and publishing
  plans      whole jobs and the query entry points taking (spark, root)
"""

from rasterfold.grid import ALPS_300M, Grid

__all__ = ["ALPS_300M", "Grid"]
