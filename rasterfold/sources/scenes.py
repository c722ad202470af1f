"""Scene listing, scene checks and scene pixel classification.

A scene is one satellite file. The bucket listing gives its path and
arrival time; the sensing time is read from the file name. A scene is valid
when its key ends with '.nc', carries a real sensing stamp, has pixel rows
and has usable axes (strictly increasing longitude; strictly increasing or
strictly decreasing latitude).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasterfold.functions.columns import (
    classify_bands,
    epoch_seconds,
    file_stamp,
    scene_id_of,
    stamp_epoch,
)
from rasterfold.functions.copies import first_copies
from rasterfold.grid import Grid
from rasterfold.session import checkpoint_dir
from rasterfold.tables import OPTIONAL_BANDS, REQUIRED_BANDS


def list_scene_files(spark: SparkSession, pattern: str) -> DataFrame:
    """The bucket listing as a table: path, size_bytes, modified for every object matching `pattern`.

    Spark's file source lists the objects in parallel; the file contents are
    never read, because only metadata columns are selected.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    return listing.select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def scene_file_times(files: DataFrame) -> DataFrame:
    """One row per distinct path: the first sensing stamp in it and its epoch seconds."""
    paths = files.select("path").distinct()
    stamp = file_stamp(F.col("path"))
    return paths.select("path", stamp.alias("stamp")).select(
        "path", "stamp", stamp_epoch(F.col("stamp")).alias("ts")
    )


def first_listing(files: DataFrame) -> DataFrame:
    """One row per distinct path with the time it was first listed."""
    return files.groupBy("path").agg(F.min("modified").alias("arrived"))


def axis_orientation(lat: DataFrame, lon: DataFrame) -> DataFrame:
    """Per scene: latitude order ('asc', 'desc', 'invalid'), longitude check and lengths.

    Monotonicity is tested with lag() over a window partitioned by scene, so the
    work per task is one scene axis, never a whole table.
    """
    w = Window.partitionBy("scene_id").orderBy("idx")

    def summary(axis: DataFrame, prefix: str) -> DataFrame:
        prev = F.lag("coord").over(w)
        steps = axis.select("scene_id", "idx", (F.col("coord") - prev).alias("d"))
        return steps.groupBy("scene_id").agg(
            F.count("*").cast("int").alias(f"n_{prefix}"),
            F.coalesce(F.bool_and(F.col("d") > 0), F.lit(True)).alias(f"{prefix}_up"),
            F.coalesce(F.bool_and(F.col("d") < 0), F.lit(True)).alias(f"{prefix}_down"),
        )

    la = summary(lat.select("scene_id", "idx", "coord"), "lat")
    lo = summary(lon.select("scene_id", "idx", "coord"), "lon")
    j = la.join(lo, "scene_id", "full")
    lat_order = (
        F.when(F.col("n_lat").isNull() | F.col("n_lon").isNull(), F.lit("invalid"))
        .when(F.col("lat_up"), F.lit("asc"))
        .when(F.col("lat_down"), F.lit("desc"))
        .otherwise(F.lit("invalid"))
    )
    lon_ok = F.coalesce(F.col("lon_up"), F.lit(False))
    return j.select(
        "scene_id",
        lat_order.alias("lat_order"),
        lon_ok.alias("lon_ok"),
        ((lat_order != F.lit("invalid")) & lon_ok).alias("valid"),
        "n_lat",
        "n_lon",
    )


def listing_checks(files: DataFrame) -> DataFrame:
    """Checks that need only the listing: path, scene_id, ts, and 'suffix' / 'no_time'."""
    times = scene_file_times(files)
    reason = F.when(~F.col("path").endswith(".nc"), F.lit("suffix")).when(
        F.col("ts").isNull(), F.lit("no_time")
    )
    return times.select(
        "path", scene_id_of(F.col("path")).alias("scene_id"), "ts", reason.alias("reason")
    )


def _content_checks(
    candidates: DataFrame, pixels: DataFrame, lat: DataFrame, lon: DataFrame
) -> DataFrame:
    """Add 'no_pixels' and 'bad_axis' to rows that passed the listing checks.

    The pixel table is touched only through its scene_id column, and each task
    sends one row per scene on, however many pixels the scene has.
    """
    ids = candidates.where(F.col("reason").isNull()).select("scene_id").distinct()
    present = (
        pixels.select("scene_id")
        .distinct()
        .join(ids, "scene_id", "left_semi")
        .withColumn("has_pixels", F.lit(True))
    )
    axes = axis_orientation(
        lat.join(ids, "scene_id", "left_semi"), lon.join(ids, "scene_id", "left_semi")
    ).select("scene_id", F.col("valid").alias("axis_ok"))
    j = candidates.join(present, "scene_id", "left").join(axes, "scene_id", "left")
    reason = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("has_pixels").isNull(), F.lit("no_pixels"))
        .when(~F.coalesce(F.col("axis_ok"), F.lit(False)), F.lit("bad_axis"))
    )
    return j.select(
        "path", "scene_id", "ts", reason.isNull().alias("valid"), reason.alias("reason")
    )


def scene_quarantine(
    files: DataFrame, pixels: DataFrame, lat: DataFrame, lon: DataFrame
) -> DataFrame:
    """One row per distinct listed path with valid and the first failing reason."""
    return _content_checks(listing_checks(files), pixels, lat, lon)


def valid_scenes(
    files: DataFrame, pixels: DataFrame, lat: DataFrame, lon: DataFrame
) -> DataFrame:
    """Valid scenes: path, scene_id, ts."""
    q = scene_quarantine(files, pixels, lat, lon)
    return q.where("valid").select("path", "scene_id", "ts")


def scene_list(chosen: DataFrame) -> DataFrame:
    """The chosen scenes as a table of its own in the checkpoint folder.

    Several joins read it. Its files tell Spark its size, by which Spark decides
    whether to broadcast it or to shuffle the pixels.
    """
    spark = chosen.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/scenes-{uuid.uuid4().hex}"
    chosen.coalesce(1).write.parquet(path)
    return spark.read.schema(chosen.schema).parquet(path)


def time_window(state_ts: float | None, max_ts: float | None):
    """Predicate of a fold run: newer than the state (strict), not after max (inclusive)."""
    cond = F.lit(True)
    if state_ts is not None:
        cond = cond & (F.col("ts") > F.lit(state_ts))
    if max_ts is not None:
        cond = cond & (F.col("ts") <= F.lit(max_ts))
    return cond


def select_scenes(
    files: DataFrame,
    pixels: DataFrame,
    lat: DataFrame,
    lon: DataFrame,
    state_ts: float | None,
    max_ts: float | None,
) -> DataFrame:
    """Valid scenes a fold run must read, with their 1-based rank in (ts, path) order.

    The time test runs on the listing first, so pixel and axis checks only look
    at scenes the run could use.
    """
    listed = listing_checks(files).where(F.col("reason").isNull() & time_window(state_ts, max_ts))
    chosen = _content_checks(listed, pixels, lat, lon).where("valid").select("path", "scene_id", "ts")
    return with_rank(chosen)


def select_and_reject(
    files: DataFrame,
    pixels: DataFrame,
    lat: DataFrame,
    lon: DataFrame,
    state_ts: float | None,
    max_ts: float | None,
) -> tuple[DataFrame, DataFrame]:
    """(chosen, rejected) for one fold run.

    chosen is `select_scenes`; rejected holds the listed paths inside the run's
    time window that fail a check (path, scene_id, ts, reason). Paths without a
    readable time are rejected too, since no window can place them. The checks
    run once: the checked listing (one row per path) is checkpointed.
    """
    checked_listing = listing_checks(files)
    in_window = F.col("reason").isNotNull() | time_window(state_ts, max_ts)
    checked = _content_checks(checked_listing.where(in_window), pixels, lat, lon).checkpoint(eager=True)
    chosen = with_rank(checked.where("valid").select("path", "scene_id", "ts"))
    rejected = checked.where(~F.col("valid")).select("path", "scene_id", "ts", "reason")
    return chosen, rejected


def with_rank(scenes: DataFrame) -> DataFrame:
    """Rank of each scene in (ts, path) order. Scenes are listing rows, not pixels."""
    w = Window.orderBy("ts", "path")
    return scenes.withColumn("rank", F.row_number().over(w).cast("int"))


def selection_counts(valid: DataFrame, state_ts: float | None, max_ts: float | None) -> DataFrame:
    """One row: total valid scenes, chosen, too old (ts <= state_ts), too new (ts > max)."""
    old = F.lit(False) if state_ts is None else F.col("ts") <= F.lit(state_ts)
    new = F.lit(False) if max_ts is None else F.col("ts") > F.lit(max_ts)
    return valid.agg(
        F.count("*").alias("total"),
        F.count_if(~old & ~new).alias("chosen"),
        F.count_if(old).alias("too_old"),
        F.count_if(new).alias("too_new"),
    )


def scene_band_columns(pixels: DataFrame) -> DataFrame:
    """Required bands must exist; absent optional bands are added as null."""
    missing = [b for b in REQUIRED_BANDS if b not in pixels.columns]
    if missing:
        raise ValueError(f"scene pixels lack required bands: {missing}")
    for b in OPTIONAL_BANDS:
        if b not in pixels.columns:
            pixels = pixels.withColumn(b, F.lit(None).cast("double"))
    return pixels


def classify_pixels(pixels: DataFrame, dedupe: bool = True, nan_is_null: bool = False) -> DataFrame:
    """scene_id, row, col, v for every scene pixel (stored indices, not flipped).

    Repeated deliveries are exact copies; `dedupe` keeps one. Callers whose later
    aggregation is insensitive to copies (last-value folds) can skip that shuffle.
    Its partitions have a set number: pixels are so well compressed that by size
    Spark would merge partitions until a task held tens of millions.
    """
    p = scene_band_columns(pixels)
    v = classify_bands(
        F.col("idepix_cloud"),
        F.col("idepix_snow_ice"),
        F.col("red"),
        F.col("idepix_cloud_buffer"),
        F.col("idepix_invalid"),
        nan_is_null=nan_is_null,
    )
    out = p.select("scene_id", "row", "col", v.alias("v"))
    if dedupe:
        parts = int(pixels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = first_copies(out.repartition(parts, "scene_id", "row"), "row", "scene_id", "col")
    return out


def scene_value_histogram(classified: DataFrame) -> DataFrame:
    return classified.groupBy("scene_id", "v").agg(F.count("*").alias("n"))


def band_check(pixels: DataFrame) -> DataFrame:
    """Per scene: distinct pixels, masked values per band, whether optional bands exist."""
    p = scene_band_columns(pixels).dropDuplicates(["scene_id", "row", "col"])

    def nulls(c: str):
        return F.count_if(F.col(c).isNull())

    return p.groupBy("scene_id").agg(
        F.count("*").alias("pixels"),
        nulls("red").alias("null_red"),
        F.count_if(F.isnan("red")).alias("nan_red"),
        nulls("idepix_cloud").alias("null_cloud"),
        nulls("idepix_snow_ice").alias("null_snow"),
        nulls("idepix_cloud_buffer").alias("null_buffer"),
        nulls("idepix_invalid").alias("null_invalid"),
        (F.count("idepix_cloud_buffer") > 0).alias("has_buffer"),
        (F.count("idepix_invalid") > 0).alias("has_invalid"),
    )


def duplicate_report(pixels: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Scenes with pixel rows delivered more than once: rows, distinct pixels, repeats.

    Both tables are only counted by scene, so no pixel is shuffled.
    """
    rows = pixels.groupBy("scene_id").agg(F.count("*").alias("rows"))
    distinct = deduplicated.groupBy("scene_id").agg(F.count("*").alias("distinct_pixels"))
    return rows.join(distinct, "scene_id").withColumn("repeated", F.col("rows") - F.col("distinct_pixels")).where(
        F.col("repeated") > 0
    )


def dedupe_pixels(pixels: DataFrame) -> DataFrame:
    """Scene pixels with each (scene_id, row, col) once."""
    return pixels.dropDuplicates(["scene_id", "row", "col"])


def write_deduplicated_pixels(pixels: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated pixel table, clustered by scene for selective reads, and return it.

    Range partitioning on (scene_id, row) keeps each file to a contiguous key
    range, so readers of one scene touch few files, while a very large scene
    still spreads over many partitions instead of one task. Copies of a pixel meet
    there, so this is the only shuffle.
    """
    ranges = pixels.repartitionByRange("scene_id", "row")
    first_copies(ranges, "scene_id", "row", "col").write.mode("errorifexists").parquet(path)
    return pixels.sparkSession.read.schema(pixels.schema).parquet(path)


def explicit_scene_check(explicit: DataFrame, files: DataFrame) -> DataFrame:
    """Check an operator-given scene list: suffix, listed, time stamp, repeats.

    The state time plays no part. A path given again at a later position is
    a 'repeat'.
    """
    listed = files.select("path").distinct().withColumn("listed", F.lit(True))
    e = explicit.select("position", "path")
    w = Window.partitionBy("path").orderBy("position")
    e = e.withColumn("occurrence", F.row_number().over(w))
    ts = stamp_epoch(file_stamp(F.col("path")))
    j = e.join(listed, "path", "left").withColumn("ts", ts)
    reason = (
        F.when(~F.col("path").endswith(".nc"), F.lit("suffix"))
        .when(F.col("listed").isNull(), F.lit("missing"))
        .when(F.col("ts").isNull(), F.lit("no_time"))
        .when(F.col("occurrence") > 1, F.lit("repeat"))
    )
    return j.select(
        "position", "path", "ts", reason.isNull().alias("accepted"), reason.alias("reason")
    )


def scene_footprints(lat: DataFrame, lon: DataFrame, grid: Grid) -> DataFrame:
    """Bounding box of each scene's axes and how it meets the grid box."""
    la = lat.groupBy("scene_id").agg(F.min("coord").alias("min_lat"), F.max("coord").alias("max_lat"))
    lo = lon.groupBy("scene_id").agg(F.min("coord").alias("min_lon"), F.max("coord").alias("max_lon"))
    j = la.join(lo, "scene_id")
    overlaps = (
        (F.col("min_lon") <= grid.lon_max)
        & (F.col("max_lon") >= grid.lon_min)
        & (F.col("min_lat") <= grid.lat_max)
        & (F.col("max_lat") >= grid.lat_min)
    )
    inside = (
        (F.col("min_lon") >= grid.lon_min)
        & (F.col("max_lon") <= grid.lon_max)
        & (F.col("min_lat") >= grid.lat_min)
        & (F.col("max_lat") <= grid.lat_max)
    )
    return j.select(
        "scene_id", "min_lat", "max_lat", "min_lon", "max_lon",
        overlaps.alias("overlaps"), inside.alias("inside"),
    )


def arrivals(files: DataFrame, valid: DataFrame, late_hours: float = 72.0) -> DataFrame:
    """Per UTC day with any listed path: files first listed then, valid scenes, late ones and the largest lag."""
    first = first_listing(files)
    v = valid.select("path", "ts", F.lit(True).alias("is_valid"))
    j = first.join(v, "path", "left")
    lag_h = (epoch_seconds(F.col("arrived")) - F.col("ts")) / F.lit(3600.0)
    j = j.select(
        F.to_date("arrived").alias("day"),
        F.coalesce("is_valid", F.lit(False)).alias("is_valid"),
        F.when(F.col("is_valid"), lag_h).alias("lag_h"),
    )
    # A day on which only known paths were listed again has a row of zeros.
    again = files.where("modified is not null").select(F.to_date("modified").alias("day")).distinct()
    j = j.where("day is not null").withColumn("first", F.lit(True)).unionByName(again, allowMissingColumns=True)
    return j.groupBy("day").agg(
        F.count("first").alias("files"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(F.col("lag_h") > F.lit(late_hours)).alias("late"),
        F.max("lag_h").alias("max_lag_hours"),
    )
