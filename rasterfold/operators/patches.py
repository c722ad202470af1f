"""Patch masks, patch sizes and the small-patch filters of the outline job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.grid import Grid
from rasterfold.operators.components import label_cells

CATEGORY_VALUE = {"snow": 1, "nosnow": -1}


def category_mask(state: DataFrame, category: str, include_unknown: bool = True) -> DataFrame:
    """Distinct cells (y, x, v) of one category, plus unknown cells when asked."""
    if category not in CATEGORY_VALUE:
        raise ValueError(f"category must be 'snow' or 'nosnow', not {category!r}")
    values = [CATEGORY_VALUE[category]] + ([0] if include_unknown else [])
    return state.where(F.col("v").isin(*values)).select("y", "x", "v").dropDuplicates(["y", "x"])


def label_patches(state: DataFrame, grid: Grid, category: str = "snow", include_unknown: bool = False) -> DataFrame:
    """y, x, v, comp for the cells of one category (and unknown cells when asked)."""
    mask = category_mask(state, category, include_unknown)
    labels = label_cells(mask.select("y", "x"), grid.nx)
    return mask.join(labels, ["y", "x"])


def patch_sizes(labels: DataFrame) -> DataFrame:
    """comp, cells: partial counts per task before the shuffle, so a huge patch costs nothing extra."""
    return labels.groupBy("comp").agg(F.count("*").alias("cells"))


def ranked_patch_sizes(labels: DataFrame) -> DataFrame:
    """comp, cells, rank (1-based in ascending comp).

    rank is a dense rank over the patch table, one row per patch; the cell
    table is never ordered globally.
    """
    sizes = patch_sizes(labels)
    return sizes.withColumn("rank", F.row_number().over(Window.orderBy("comp")).cast("int"))


def patch_count(state: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: number of snow patches and number of snow cells."""
    per = labels.groupBy("comp").agg(F.count("*").alias("n"))
    return per.agg(
        F.count("*").alias("patches"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("snow_cells")
    )


def _set_small(state: DataFrame, labels: DataFrame, limit: int, new_value: int) -> DataFrame:
    """Give `new_value` to every cell of patches with fewer than `limit` cells."""
    small = patch_sizes(labels).where(F.col("cells") < limit).select("comp")
    flip = labels.join(small, "comp", "left_semi").select("y", "x", F.lit(True).alias("_flip"))
    j = state.join(flip, ["y", "x"], "left")
    v = F.when(F.col("_flip"), F.lit(new_value)).otherwise(F.col("v")).cast("tinyint")
    return j.select("y", "x", v.alias("v"))


def drop_small_snow(state: DataFrame, grid: Grid, limit: int, include_unknown: bool = True) -> DataFrame:
    """Set snow patches (with unknown cells when asked) below `limit` cells to no snow."""
    if limit < 1:
        return state.select("y", "x", "v")
    labels = label_patches(state, grid, "snow", include_unknown)
    return _set_small(state, labels, limit, -1)


def fill_small_nonsnow(state: DataFrame, grid: Grid, limit: int, include_unknown: bool = True) -> DataFrame:
    """Set no-snow patches (with unknown cells when asked) below `limit` cells to snow."""
    if limit < 1:
        return state.select("y", "x", "v")
    labels = label_patches(state, grid, "nosnow", include_unknown)
    return _set_small(state, labels, limit, 1)


def filter_both(
    state: DataFrame, grid: Grid, snow_limit: int, nonsnow_limit: int, include_unknown: bool = True
) -> DataFrame:
    """The outline job's filter: drop small snow patches, then fill small no-snow patches.

    The intermediate raster is checkpointed so the second labelling starts from
    a short plan.
    """
    first = drop_small_snow(state, grid, snow_limit, include_unknown)
    if snow_limit >= 1 and nonsnow_limit >= 1:
        first = first.checkpoint(eager=True)
    return fill_small_nonsnow(first, grid, nonsnow_limit, include_unknown)


def patch_stats(labels: DataFrame, grid: Grid) -> DataFrame:
    """Per patch: cells, area in km2, bounding box and mean cell lon/lat."""
    return labels.groupBy("comp").agg(
        F.count("*").alias("cells"),
        (F.count("*") * F.lit(grid.cell_area_km2)).alias("area_km2"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.avg(grid.cell_lon(F.col("x"))).alias("lon_c"),
        F.avg(grid.cell_lat(F.col("y"))).alias("lat_c"),
    )


def patch_extent(labels: DataFrame) -> DataFrame:
    """Per patch: cells and the first and last row it covers."""
    return labels.groupBy("comp").agg(
        F.count("*").alias("cells"),
        F.min("y").cast("long").alias("min_y"),
        F.max("y").cast("long").alias("max_y"),
    )


def largest_patches(sizes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest patches, ties to the smaller comp; a top-k report."""
    top = sizes.orderBy(F.col("cells").desc(), F.col("comp")).limit(k)
    w = Window.orderBy(F.col("cells").desc(), F.col("comp"))
    return top.select("comp", "cells", F.row_number().over(w).cast("int").alias("position"))


def size_quantiles(sizes: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of patch sizes (rank error at most count / accuracy)."""
    arr = sizes.agg(F.percentile_approx("cells", list(qs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("cells_q"))
    return arr.select(F.inline(pairs)).select(F.col("q"), F.col("cells_q").cast("long"))


def patch_change(old: DataFrame, new: DataFrame, width: int) -> DataFrame:
    """What became of each patch between two labelled rasters (y, x, comp).

    Patches that share a cell are linked; one row per link and per patch without
    one. `cell` is the smallest shared cell, or the lone patch's smallest. The
    sizes are those of the whole patches, 0 for a missing side.
    """
    a = old.select("y", "x", F.col("comp").alias("old_comp"))
    b = new.select("y", "x", F.col("comp").alias("new_comp"))
    links = a.join(b, ["y", "x"]).groupBy("old_comp", "new_comp").agg(
        F.min(F.col("y").cast("long") * width + F.col("x")).alias("cell"), F.count("*").alias("shared_cells")
    )
    links = links.checkpoint(eager=True)

    def side(labels: DataFrame, name: str) -> DataFrame:
        sizes = patch_sizes(labels).select(F.col("comp").alias(f"{name}_comp"), F.col("cells").alias(f"{name}_cells"))
        count = links.groupBy(f"{name}_comp").agg(F.count("*").alias(f"{name}_links"))
        return sizes.join(count, f"{name}_comp", "left")

    # A patch is named by its smallest cell.
    j = links.join(side(old, "old"), "old_comp", "full").join(side(new, "new"), "new_comp", "full")
    split, merged = F.col("old_links") > 1, F.col("new_links") > 1
    kind = (
        F.when(F.col("old_comp").isNull(), "appeared")
        .when(F.col("new_comp").isNull(), "vanished")
        .when(split & merged, "regrouped")
        .when(split, "split")
        .when(merged, "merged")
        .when(F.col("new_cells") > F.col("old_cells"), "grew")
        .when(F.col("new_cells") < F.col("old_cells"), "shrank")
        .otherwise("same_size")
    )

    def filled(c: str):
        return F.coalesce(c, F.lit(0)).cast("long").alias(c)

    return j.select(
        F.coalesce("cell", "old_comp", "new_comp").alias("cell"),
        "old_comp", "new_comp", filled("old_cells"), filled("new_cells"), filled("shared_cells"), kind.alias("kind"),
    )
