"""Nearest-neighbour resampling of scene rasters onto the fixed grid.

Nearest lookup on a regular target grid is separable: the nearest source row
depends only on the target latitude and the nearest source column only on
the target longitude. So per scene and axis we compute a small map
(source index -> target indices). The targets of a source index follow each other,
so both maps of a scene fit in one row as arrays of first and last target, and
resampling is one join by scene (and band of rows) and two array lookups. No target grid is ever
crossed with a scene.

Per axis, source point i owns the interval (mid(i-1, i), mid(i, i+1)]: a
target exactly half-way goes to the smaller coordinate. The first interval is
closed at the first coordinate, the last ends at the last coordinate, so a
target outside the source range has no source. The rule uses coordinate values
only, so a descending axis is handled without flipping rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasterfold.functions.copies import first_copies
from rasterfold.grid import Grid


def grid_axes(spark: SparkSession, grid: Grid) -> DataFrame:
    """axis ('lon' / 'lat'), idx, coord of the grid mesh, both box edges included."""
    lon = spark.range(grid.nx).select(
        F.lit("lon").alias("axis"), F.col("id").cast("int").alias("idx")
    ).withColumn("coord", grid.mesh_lon(F.col("idx")))
    lat = spark.range(grid.ny).select(
        F.lit("lat").alias("axis"), F.col("id").cast("int").alias("idx")
    ).withColumn("coord", grid.mesh_lat(F.col("idx")))
    return lon.unionByName(lat)


def cell_lonlat(spark: SparkSession, grid: Grid) -> DataFrame:
    """lon/lat of every cell index on the outline scale (span / n), 6 decimals."""
    cells = spark.range(grid.cells).select(
        (F.col("id") / grid.nx).cast("int").alias("y"), (F.col("id") % grid.nx).cast("int").alias("x")
    )
    return cells.select(
        "y",
        "x",
        F.round(grid.cell_lon(F.col("x")), 6).alias("lon"),
        F.round(grid.cell_lat(F.col("y")), 6).alias("lat"),
    )


def axis_intervals(axis: DataFrame, key: str = "scene_id") -> DataFrame:
    """key, idx, lo, lo_closed, hi: the coordinate interval each source index owns."""
    w = Window.partitionBy(key).orderBy("coord")
    prev = F.lag("coord").over(w)
    nxt = F.lead("coord").over(w)
    return axis.select(
        key,
        "idx",
        F.coalesce((prev + F.col("coord")) / 2.0, F.col("coord")).alias("lo"),
        prev.isNull().alias("lo_closed"),
        F.coalesce((F.col("coord") + nxt) / 2.0, F.col("coord")).alias("hi"),
    )


def axis_map(intervals: DataFrame, origin: float, span: float, n: int, mesh, key: str = "scene_id") -> DataFrame:
    """key, src, tgt: for each target mesh index, the source index that owns it.

    Candidate target indices come from the interval bounds with one index of
    margin on each side; the exact test then uses the same mesh formula as the
    grid axes, so floating-point rounding cannot move a target.
    """
    step = span / (n - 1)
    k_from = F.greatest(F.lit(0), F.floor((F.col("lo") - F.lit(origin)) / F.lit(step)) - 1)
    k_to = F.least(F.lit(n - 1), F.ceil((F.col("hi") - F.lit(origin)) / F.lit(step)) + 1)
    cand = intervals.select(
        key,
        "idx",
        "lo",
        "lo_closed",
        "hi",
        F.explode(
            F.when(k_from <= k_to, F.sequence(k_from, k_to)).otherwise(F.array().cast("array<bigint>"))
        ).alias("k"),
    )
    t = mesh(F.col("k"))
    inside = ((t > F.col("lo")) | (F.col("lo_closed") & (t >= F.col("lo")))) & (t <= F.col("hi"))
    return cand.where(inside).select(key, F.col("idx").alias("src"), F.col("k").cast("int").alias("tgt"))


def scene_axis_maps(lat: DataFrame, lon: DataFrame, grid: Grid, key: str = "scene_id"):
    """(lat_map, lon_map) for the scenes present in both axis tables."""
    lat_map = axis_map(axis_intervals(lat, key), grid.lat_min, grid.lat_span, grid.ny, grid.mesh_lat, key)
    lon_map = axis_map(axis_intervals(lon, key), grid.lon_min, grid.lon_span, grid.nx, grid.mesh_lon, key)
    return lat_map, lon_map


#: Source rows that form a band. Pixels meet their scene's axes by band, so the largest scene spreads over tasks.
BAND = 64


def band(row: str) -> Column:
    return F.floor(F.col(row) / BAND).cast("int")


def packed(axis_map: DataFrame, name: str, *keys: str) -> DataFrame:
    """One row for each value of `keys`: `name`_first, the first source index with a target, and `name`_to, an array from it on.

    Its elements have the first and last target (lo, hi) of a source index, null for one without.
    """
    own = axis_map.groupBy(*keys, "src").agg(F.min("tgt").alias("lo"), F.max("tgt").alias("hi"))
    following = F.lead("src").over(Window.partitionBy(*keys).orderBy("src"))
    own = own.withColumn("end", F.coalesce(following - 1, "src"))
    holes = own.withColumn("at", F.explode(F.sequence("src", "end")))
    here = F.col("at") == F.col("src")
    entry = F.struct("at", F.when(here, F.col("lo")).alias("lo"), F.when(here, F.col("hi")).alias("hi"))
    return holes.groupBy(*keys).agg(F.min("src").alias(f"{name}_first"), F.array_sort(F.collect_list(entry)).alias(f"{name}_to"))


def with_targets(
    pixels: DataFrame,
    lat_map: DataFrame,
    lon_map: DataFrame,
    key: str = "scene_id",
    row: str = "row",
    col: str = "col",
    dedupe: bool = False,
) -> DataFrame:
    """Pixels that serve a grid cell, with the rows (`y_to`) and columns (`x_to`) they serve, from lo to hi.

    `dedupe` keeps one of the copies of a pixel. Pixels are so well compressed that
    by file size Spark would broadcast them, and merge partitions until a task held
    tens of millions. So they are shuffled into a set number of partitions.
    """
    rows = packed(lat_map.withColumn("_band", band("src")), "_lat", key, "_band")
    axes = rows.join(packed(lon_map, "_lon", key), key)
    parts = int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = pixels.withColumn("_band", band(row)).repartition(parts, key, "_band")
    if dedupe:
        banded = first_copies(banded, key, "_band", row, col)
    joined = banded.join(axes.hint("shuffle_hash"), [key, "_band"])
    y_to = F.get("_lat_to", F.col(row) - F.col("_lat_first"))
    x_to = F.get("_lon_to", F.col(col) - F.col("_lon_first"))
    return joined.select(*pixels.columns, y_to.alias("y_to"), x_to.alias("x_to")).where("y_to.lo is not null and x_to.lo is not null")


def resample(
    classified: DataFrame,
    lat_map: DataFrame,
    lon_map: DataFrame,
    key: str = "scene_id",
    row: str = "row",
    col: str = "col",
    dedupe: bool = False,
) -> DataFrame:
    """key, y, x, v for grid cells whose nearest source pixel is certain (v != 0).

    Unknown pixels are dropped before the joins: a cell without a certain value
    is 0, which is what an absent row means. `dedupe` keeps one of the copies of a pixel.
    """
    found = with_targets(classified.where(F.col("v") != 0), lat_map, lon_map, key, row, col, dedupe)
    return found.select(key, F.explode(F.sequence("y_to.lo", "y_to.hi")).alias("y"), "x_to", "v").select(
        key, "y", F.explode(F.sequence("x_to.lo", "x_to.hi")).alias("x"), "v"
    )


def inside_cells(lat_map: DataFrame, lon_map: DataFrame, key: str = "scene_id") -> DataFrame:
    """key, inside_cells: grid cells with a source on both axes (product of the two counts)."""
    a = lat_map.groupBy(key).agg(F.countDistinct("tgt").alias("n_y"))
    b = lon_map.groupBy(key).agg(F.countDistinct("tgt").alias("n_x"))
    return a.join(b, key).select(key, (F.col("n_y") * F.col("n_x")).alias("inside_cells"))


def coverage(resampled: DataFrame, scenes: DataFrame, lat_map: DataFrame, lon_map: DataFrame) -> DataFrame:
    """Per scene: snow and no-snow cells on the grid, cells inside, snow fraction."""
    counts = resampled.groupBy("scene_id").agg(
        F.count_if(F.col("v") == 1).alias("snow_cells"),
        F.count_if(F.col("v") == -1).alias("nosnow_cells"),
    )
    j = (
        scenes.select("scene_id", "ts")
        .join(counts, "scene_id", "left")
        .join(inside_cells(lat_map, lon_map), "scene_id", "left")
    )
    snow = F.coalesce("snow_cells", F.lit(0)).cast("long")
    nos = F.coalesce("nosnow_cells", F.lit(0)).cast("long")
    return j.select(
        "scene_id",
        "ts",
        snow.alias("snow_cells"),
        nos.alias("nosnow_cells"),
        F.coalesce("inside_cells", F.lit(0)).cast("long").alias("inside_cells"),
        F.when(snow + nos > 0, snow / (snow + nos)).alias("snow_fraction"),
    )
