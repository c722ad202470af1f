"""Turning outlines back into grid cells, and their areas.

Filling works by scan lines. Each edge of a polygon is spread over the grid rows it
crosses, where it gives one crossing; a row's crossings, from the east, are paired,
and the cells between the two of a pair are covered. So the work follows the length
of the outlines and the cells inside them, and no cell is tested against an edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterfold.grid import Grid


def valid_features(parsed: DataFrame) -> DataFrame:
    """url, feature, coordinates: each valid feature text of a url once (rows as read_features gives them)."""
    return parsed.where("valid").dropDuplicates(["url", "feature"]).select("url", "feature", "coordinates")


def _edges(features: DataFrame) -> DataFrame:
    """url, id, a, b: successive points of each ring of each feature."""
    rings = features.select("url", F.sha2("feature", 256).alias("id"), F.explode("coordinates").alias("ring"))
    pairs = F.arrays_zip(F.col("ring").alias("a"), F.slice("ring", F.lit(2), F.size("ring")).alias("b"))
    return rings.select("url", "id", F.inline(pairs)).where("b is not null")


def _span(low: Column, high: Column, origin: float, step: float, n: int) -> Column:
    """Indices whose coordinate may lie between `low` and `high`, with one to spare on each side."""
    first = F.greatest(F.lit(0), F.floor((low - origin) / step) - 1)
    last = F.least(F.lit(n - 1), F.ceil((high - origin) / step) + 1)
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(F.array().cast("array<int>"))


def covered_cells(features: DataFrame, grid: Grid) -> DataFrame:
    """url, y, x, features: cells that `features` (url, feature, coordinates) cover, and how many do.

    A cell is covered by a feature when an odd number of its edges lie east of
    the cell's point, on the cell's latitude; so holes are not covered.
    """
    lat, lon = F.round(grid.cell_lat(F.col("y")), 6), F.round(grid.cell_lon(F.col("x")), 6)
    edges = _edges(features).select(
        "url", "id", F.col("a")[0].alias("x0"), F.col("a")[1].alias("y0"), F.col("b")[0].alias("x1"), F.col("b")[1].alias("y1")
    )
    rows = _span(F.least("y0", "y1"), F.greatest("y0", "y1"), grid.lat_min, grid.lat_span / grid.ny, grid.ny)
    crossing = F.col("x0") + (F.col("lat") - F.col("y0")) * (F.col("x1") - F.col("x0")) / (F.col("y1") - F.col("y0"))
    crossed = (
        edges.withColumn("y", F.explode(rows))
        .withColumn("lat", lat)
        .where((F.col("y0") > F.col("lat")) != (F.col("y1") > F.col("lat")))
        .select("url", "id", "y", crossing.alias("at"))
    )
    # A row of one feature has at most as many crossings as its rings have edges there.
    lines = crossed.groupBy("url", "id", "y").agg(F.sort_array(F.collect_list("at"), asc=False).alias("at"))
    pairs = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("at") - 1), lambda i: i % 2 == 0),
        lambda i: F.struct(F.coalesce(F.get("at", i + 1), F.lit(grid.lon_min - 1)).alias("west"), F.get("at", i).alias("east")),
    )
    cells = lines.select("url", "id", "y", F.inline(pairs)).withColumn(
        "x", F.explode(_span(F.col("west"), F.col("east"), grid.lon_min, grid.lon_span / grid.nx, grid.nx))
    )
    inside = cells.where((lon >= F.col("west")) & (lon < F.col("east")))
    return inside.groupBy("url", "y", "x").agg(F.count("*").alias("features"))


def ring_area(ring: Column) -> Column:
    """Area inside a ring of [lon, lat] points in square degrees, whatever its direction."""
    steps = F.zip_with(ring, F.slice(ring, F.lit(2), F.size(ring)), lambda p, q: p[0] * q[1] - q[0] * p[1])
    return F.abs(F.aggregate(steps, F.lit(0.0), lambda total, s: total + F.coalesce(s, F.lit(0.0)))) / 2


def area_km2(coordinates: Column, grid: Grid) -> Column:
    """Area of a polygon: its first ring less its other rings."""
    holes = F.aggregate(F.slice(coordinates, F.lit(2), F.size(coordinates)), F.lit(0.0), lambda total, r: total + ring_area(r))
    return (ring_area(coordinates[0]) - holes) * (grid.m_per_deg_lon * grid.m_per_deg_lat / 1e6)


def published_areas(catalog: DataFrame, parsed: DataFrame, grid: Grid) -> DataFrame:
    """Each catalog entry with its valid and broken features and the area of the valid ones (null without any)."""
    texts = parsed.dropDuplicates(["url", "feature"])
    area = F.when(F.col("valid"), area_km2(F.col("coordinates"), grid))
    per_url = texts.groupBy("url").agg(
        F.count_if("valid").alias("features"), F.count_if(~F.col("valid")).alias("broken"), F.sum(area).alias("area_km2")
    )
    return catalog.join(per_url, "url", "left").na.fill(0, ["features", "broken"]).select(
        "id", "datetime", "url", "features", "broken", "area_km2"
    )
