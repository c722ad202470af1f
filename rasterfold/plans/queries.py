"""Entry points over a folder of input tables: each takes (spark, root) and returns a DataFrame.

`root` holds the tables as root/<name>.parquet. Jobs that write (state
versions, GeoJSON, catalogs, quarantine tables) write below a fresh folder of
the session's work directory, never into `root`.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasterfold import session
from rasterfold.functions.columns import max_date_to_epoch
from rasterfold.grid import ALPS_300M, grid_by_id
from rasterfold.operators import contour, fill, fold, nearest, patches, resample, season
from rasterfold.operators.components import label_cells
from rasterfold.plans import jobs, seasons
from rasterfold.sinks import catalog as cat
from rasterfold.sinks import geojson
from rasterfold.sinks.store import StateStore
from rasterfold.sources import rgba as rg
from rasterfold.sources import scenes as sc
from rasterfold.sources import state as st
from rasterfold.sources.archive import SceneArchive
from rasterfold.tables import Tables

GRID = ALPS_300M
DEFAULT_MAX_DATE = "20200315"
DEFAULT_OVERLAY_SCENE = "SNX_OL_1_EFR_20200117T101500_20200117T104500_0417_MOSAIC_IDEPIX"
DEFAULT_LIMIT = 50
BASE_URL_FALLBACK = "https://maps.snow-example.invalid/"


def _open(spark: SparkSession, root: str) -> Tables:
    session.prepare(spark)
    return Tables(spark, root)


def _inputs(t: Tables) -> jobs.SceneInputs:
    return jobs.SceneInputs.from_tables(t)


def _state(t: Tables) -> jobs.StateInput:
    return jobs.load_state(t.spark, t.path("snow_state"), t.path("state_manifest"), GRID)


def _valid(t: Tables) -> DataFrame:
    return sc.valid_scenes(t.scene_files, t.scene_pixels, t.scene_axis_lat, t.scene_axis_lon)


def _resampled(t: Tables, scenes: DataFrame, dedupe: bool) -> DataFrame:
    return jobs.scene_observations(_inputs(t), jobs.scene_list(scenes), GRID, dedupe=dedupe)


def _archived(t: Tables, valid: DataFrame) -> SceneArchive:
    """The archive over these tables, with all valid scenes in it."""
    archive = SceneArchive(t.spark, session.job_dir(t.spark, "archive", t.root))
    archive.add(valid, t.scene_pixels)
    return archive


# --- scene listing and scene checks -------------------------------------------------


def scene_file_times(spark: SparkSession, root: str) -> DataFrame:
    """Sensing start stamp and epoch seconds of every listed path."""
    return sc.scene_file_times(_open(spark, root).scene_files)


def scene_file_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every listed path with valid and the first failing reason; rejected keys are written aside."""
    t = _open(spark, root)
    q = sc.scene_quarantine(t.scene_files, t.scene_pixels, t.scene_axis_lat, t.scene_axis_lon).checkpoint()
    q.where(~F.col("valid")).write.parquet(session.new_run_dir(spark, "scene-quarantine"))
    return q


def axis_orientation(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return sc.axis_orientation(t.scene_axis_lat, t.scene_axis_lon)


def scene_select(spark: SparkSession, root: str, max_date: str | None = DEFAULT_MAX_DATE) -> DataFrame:
    """Valid scenes newer than the state and not after the max date, ranked by (ts, path)."""
    t = _open(spark, root)
    m = st.read_manifest_table(spark, t.path("state_manifest"))
    return sc.select_scenes(
        t.scene_files, t.scene_pixels, t.scene_axis_lat, t.scene_axis_lon, m.state_ts, max_date_to_epoch(max_date)
    )


def scene_select_counts(spark: SparkSession, root: str, max_date: str | None = DEFAULT_MAX_DATE) -> DataFrame:
    t = _open(spark, root)
    m = st.read_manifest_table(spark, t.path("state_manifest"))
    return sc.selection_counts(_valid(t), m.state_ts, max_date_to_epoch(max_date))


def explicit_scene_check(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return sc.explicit_scene_check(t.explicit_scenes, t.scene_files)


def scene_band_check(spark: SparkSession, root: str) -> DataFrame:
    return sc.band_check(_open(spark, root).scene_pixels)


def scene_pixel_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Scenes with repeated pixel rows; the deduplicated pixel table is written for later jobs."""
    t = _open(spark, root)
    once = sc.write_deduplicated_pixels(t.scene_pixels, session.new_run_dir(spark, "scene-pixels-dedup"))
    return sc.duplicate_report(t.scene_pixels, once)


def classify_scene_pixels(spark: SparkSession, root: str) -> DataFrame:
    return sc.classify_pixels(_open(spark, root).scene_pixels, dedupe=True)


def scene_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return sc.scene_value_histogram(sc.classify_pixels(_open(spark, root).scene_pixels, dedupe=True))


def scene_footprints(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return sc.scene_footprints(t.scene_axis_lat, t.scene_axis_lon, GRID)


def stream_scene_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first listing: files, valid scenes, late scenes, largest lag (listing read as a stream)."""
    from rasterfold.streaming import arrivals

    t = _open(spark, root)
    return arrivals.arrivals_from_stream(
        spark, t.path("scene_files"), _valid(t), session.new_run_dir(spark, "arrivals")
    )


def stream_scene_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Per scene its pixels by class and whether both they and its listing row have come (both read as streams)."""
    from rasterfold.streaming import pairing

    t = _open(spark, root)
    work = session.new_run_dir(spark, "pairing")
    return pairing.run_pairing_stream(spark, t.path("scene_files"), t.path("scene_pixels"), work).summary()


# --- grid and resampling -----------------------------------------------------------


def _manifest_grid(t: Tables):
    m = st.read_manifest_table(t.spark, t.path("state_manifest"))
    g = grid_by_id(m.grid_id)
    st.check_grid(m, g)
    return g


def grid_axes(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return resample.grid_axes(spark, _manifest_grid(t))


def cell_lonlat(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return resample.cell_lonlat(spark, _manifest_grid(t))


def nearest_resample(spark: SparkSession, root: str) -> DataFrame:
    """Certain cells of every valid scene on the grid."""
    t = _open(spark, root)
    return _resampled(t, _valid(t), dedupe=True).select("scene_id", "y", "x", "v")


def scene_grid_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    valid = jobs.scene_list(_valid(t))
    ids = valid.select("scene_id")
    lat = t.scene_axis_lat.join(ids, "scene_id", "left_semi")
    lon = t.scene_axis_lon.join(ids, "scene_id", "left_semi")
    lat_map, lon_map = resample.scene_axis_maps(lat, lon, GRID)
    pixels = t.scene_pixels.join(ids, "scene_id", "left_semi")
    res = resample.resample(sc.classify_pixels(pixels, dedupe=False), lat_map, lon_map, dedupe=True)
    return resample.coverage(res, valid, lat_map, lon_map)


# --- folding -----------------------------------------------------------------------


def fold_scenes(spark: SparkSession, root: str, max_date: str | None = DEFAULT_MAX_DATE) -> DataFrame:
    """Per cell, the last certain value over the selected scenes, with its ts and scene."""
    t = _open(spark, root)
    chosen = jobs.scene_list(scene_select(spark, root, max_date))
    obs = jobs.scene_observations(_inputs(t), chosen, GRID)
    return fold.last_certain_ranked(obs, chosen).select("y", "x", "v", "ts", "scene_id")


def overlay_state(spark: SparkSession, root: str, scene_id: str = DEFAULT_OVERLAY_SCENE) -> DataFrame:
    """One scene put on the grid and laid over the state: a certain value wins."""
    t = _open(spark, root)
    one = _valid(t).where(F.col("scene_id") == scene_id)
    res = _resampled(t, one, dedupe=False).select("y", "x", "v").dropDuplicates(["y", "x"])
    return fold.overlay(t.snow_state, res)


def _fold_job(t: Tables, max_date: str | None = None) -> jobs.FoldResult:
    """Fold into a new run folder: state versions under state/, rejected scenes under quarantine/."""
    run = session.new_run_dir(t.spark, "fold")
    store = StateStore(t.spark, f"{run}/state")
    return jobs.fold_job(t.spark, _inputs(t), _state(t), store, GRID, max_date, quarantine_path=f"{run}/quarantine")


def fold_job(spark: SparkSession, root: str, max_date: str | None = None) -> DataFrame:
    """Fold all valid scenes newer than the state into a new saved state version.

    With a lasting work folder a run starts from the version saved last.
    """
    t = _open(spark, root)
    run = session.job_dir(spark, "fold", root)
    store = StateStore(spark, f"{run}/state")
    state = jobs.current_state(store, _state(t), GRID)
    return jobs.fold_job(spark, _inputs(t), state, store, GRID, max_date, quarantine_path=f"{run}/quarantine").state


def scene_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per sensing date, what the archive of all valid scenes holds; only scenes not yet stored are added."""
    t = _open(spark, root)
    return _archived(t, _valid(t)).by_day()


def _replayed(t: Tables, seen_path: str | None = None) -> tuple[DataFrame, DataFrame, jobs.StateInput, StateStore]:
    """(runs, scenes, given state, store) of the season's daily runs."""
    scenes = seasons.arrived_scenes(_inputs(t))
    store = StateStore(t.spark, session.job_dir(t.spark, "season", t.root) + "/state")
    archive = _archived(t, scenes.select("path", "scene_id", "ts"))
    given = _state(t)
    runs = seasons.replay(t.spark, archive, t.scene_axis_lat, t.scene_axis_lon, scenes, given, store, GRID, seen_path)
    return runs, scenes, given, store


def season_replay(spark: SparkSession, root: str) -> DataFrame:
    """One row per scheduled daily run over the season, each continuing from the state saved last."""
    return _replayed(_open(spark, root))[0]


def late_scene_repair(spark: SparkSession, root: str) -> DataFrame:
    """The scenes that daily runs missed, the cells they should have decided, and a saved state with both set right."""
    t = _open(spark, root)
    seen_path = session.new_run_dir(spark, "seen")
    _, scenes, given, store = _replayed(t, seen_path)
    repaired = StateStore(spark, session.new_run_dir(spark, "repaired"))
    seen = seasons.read_seen(spark, seen_path)
    return seasons.repair(spark, _inputs(t), scenes, given, store, repaired, GRID, seen)


def state_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return st.value_histogram(_fold_job(_open(spark, root)).state)


def state_change(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return fold.state_change(t.snow_state, _fold_job(t).state)


def state_save_version(spark: SparkSession, root: str) -> DataFrame:
    """The manifest row written for the new state version."""
    t = _open(spark, root)
    store = StateStore(spark, session.new_run_dir(spark, "state"))
    r = jobs.fold_job(spark, _inputs(t), _state(t), store, GRID, None)
    current = store.current() or r.manifest
    return store.manifest_frame(current)


def state_load_check(spark: SparkSession, root: str) -> DataFrame:
    """Manifest fields, distinct cells, domain problems and whether the state can be loaded."""
    t = _open(spark, root)
    try:
        m = st.read_manifest_table(spark, t.path("state_manifest"))
        manifest_ok = True
    except (st.StateMissingError, st.DamagedStateError):
        m, manifest_ok = st.Manifest(None, None, None, None), False
    try:
        pixels = st.read_pixels(spark, t.path("snow_state"))
        pixels_ok = True
    except (st.StateMissingError, st.DamagedStateError):
        pixels, pixels_ok = None, False
    cells = problems = None
    if pixels_ok:
        cells = pixels.select("y", "x").distinct().count()
        problems = st.domain_problems(pixels, GRID).count()
    grid_ok = manifest_ok and (m.grid_id, m.nx, m.ny) == (GRID.grid_id, GRID.nx, GRID.ny)
    loadable = bool(manifest_ok and pixels_ok and grid_ok and problems == 0)
    return spark.createDataFrame(
        [(m.grid_id, m.nx, m.ny, m.state_ts, cells, problems, loadable)],
        "grid_id string, nx int, ny int, state_ts double, cells bigint, problems bigint, loadable boolean",
    )


def state_domain_check(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return st.domain_problems(t.snow_state, _manifest_grid(t))


def state_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return st.distinct_values(_open(spark, root).snow_state)


def _valid_ranked(t: Tables) -> DataFrame:
    """Valid scenes with their rank in (ts, path) order, for packed last-value aggregates."""
    return sc.with_rank(_valid(t))


def pixel_last_certain_time(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return fold.last_certain_time(_resampled(t, _valid_ranked(t), dedupe=False))


def pixel_observation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return fold.observation_counts(_resampled(t, _valid(t), dedupe=True))


def daily_composite(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return fold.daily_composite(_resampled(t, _valid_ranked(t), dedupe=True))


def snow_season(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's longest unbroken snow cover, with its first and last day and the melt-out."""
    return season.longest_snow(daily_composite(spark, root))


def gap_filled_cover(spark: SparkSession, root: str) -> DataFrame:
    """Snow and snow-free cells on every day of the season, unseen days filled from the nearest seen one."""
    return season.gap_filled_cover(daily_composite(spark, root))


def cloud_hole_fill(spark: SparkSession, root: str) -> DataFrame:
    """The saved state with every unknown cell set as its nearest known one."""
    return nearest.nearest_known(_open(spark, root).snow_state, GRID)


def suspect_scenes(spark: SparkSession, root: str) -> DataFrame:
    """Per valid scene, the observations that those directly before and after contradict."""
    t = _open(spark, root)
    scenes = jobs.scene_list(_valid_ranked(t))
    return season.contradictions(jobs.scene_observations(_inputs(t), scenes, GRID, dedupe=True), scenes)


def scene_cloud_share(spark: SparkSession, root: str) -> DataFrame:
    """Valid scenes ranked by the share of their grid cells that cloud hides, the clearest first."""
    t = _open(spark, root)
    scenes = jobs.scene_list(_valid(t))
    ids = scenes.select("scene_id")
    lat, lon = (a.join(ids, "scene_id", "left_semi") for a in (t.scene_axis_lat, t.scene_axis_lon))
    pixels = sc.dedupe_pixels(t.scene_pixels.join(ids, "scene_id", "left_semi"))
    return season.cloud_shares(scenes, pixels, *resample.scene_axis_maps(lat, lon, GRID))


def snow_days_per_cell(spark: SparkSession, root: str) -> DataFrame:
    return fold.snow_days(daily_composite(spark, root))


def approx_observed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cells seen certain per UTC month of valid scenes (exact counts)."""
    t = _open(spark, root)
    valid = jobs.scene_list(_valid(t))
    return fold.observed_cells_per_month(jobs.scene_observations(_inputs(t), valid, GRID), valid)


def snow_cover_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Whole-grid snow, no-snow and unknown counts after each selected scene in order."""
    t = _open(spark, root)
    chosen = scene_select(spark, root, None)
    obs = _resampled(t, chosen, dedupe=False)
    return fold.cover_timeseries(t.snow_state, obs, chosen)


def explicit_scene_update(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    run = session.new_run_dir(spark, "explicit")
    store = StateStore(spark, f"{run}/state")
    return jobs.explicit_update(
        spark, _inputs(t), t.explicit_scenes, _state(t), store, GRID, report_path=f"{run}/report"
    ).state


def blank_state_start(spark: SparkSession, root: str, max_date: str | None = None) -> DataFrame:
    """Fold every valid scene onto an all-unknown grid (no saved state, blank start allowed)."""
    t = _open(spark, root)
    state = jobs.load_state(spark, None, None, GRID, allow_blank=True)
    store = StateStore(spark, session.new_run_dir(spark, "state"))
    return jobs.fold_job(spark, _inputs(t), state, store, GRID, max_date).state


# --- patches -----------------------------------------------------------------------


def category_mask(spark: SparkSession, root: str, category: str = "snow", include_unknown: bool = True) -> DataFrame:
    return patches.category_mask(_open(spark, root).snow_state, category, include_unknown)


def _snow_labels(t: Tables) -> DataFrame:
    return patches.label_patches(t.snow_state, GRID, "snow", False).select("y", "x", "comp")


def label_snow_patches(spark: SparkSession, root: str) -> DataFrame:
    return _snow_labels(_open(spark, root))


def label_nonsnow_patches(spark: SparkSession, root: str, include_unknown: bool = True) -> DataFrame:
    t = _open(spark, root)
    return patches.label_patches(t.snow_state, GRID, "nosnow", include_unknown).select("y", "x", "v", "comp")


def patch_sizes(spark: SparkSession, root: str) -> DataFrame:
    return patches.ranked_patch_sizes(_snow_labels(_open(spark, root)))


def patch_count(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return patches.patch_count(t.snow_state, _snow_labels(t))


def drop_small_snow(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT, include_unknown: bool = True) -> DataFrame:
    return patches.drop_small_snow(_open(spark, root).snow_state, GRID, limit, include_unknown)


def fill_small_nonsnow(spark: SparkSession, root: str, limit: int = DEFAULT_LIMIT, include_unknown: bool = True) -> DataFrame:
    return patches.fill_small_nonsnow(_open(spark, root).snow_state, GRID, limit, include_unknown)


def filter_both(
    spark: SparkSession, root: str, snow_limit: int = DEFAULT_LIMIT, nonsnow_limit: int = DEFAULT_LIMIT
) -> DataFrame:
    return patches.filter_both(_open(spark, root).snow_state, GRID, snow_limit, nonsnow_limit, True)


def patch_stats(spark: SparkSession, root: str) -> DataFrame:
    return patches.patch_stats(_snow_labels(_open(spark, root)), GRID)


def largest_snow_patches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return patches.largest_patches(patches.patch_sizes(_snow_labels(_open(spark, root))), k)


def patch_change(spark: SparkSession, root: str) -> DataFrame:
    """Snow patches of the saved and of the newly folded state, matched by shared cells."""
    t = _open(spark, root)
    new = patches.label_patches(_fold_job(t).state, GRID, "snow", False).select("y", "x", "comp")
    return patches.patch_change(_snow_labels(t).checkpoint(), new.checkpoint(), GRID.nx)


def patch_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return patches.size_quantiles(patches.patch_sizes(_snow_labels(_open(spark, root))))


def filtered_patch_count(spark: SparkSession, root: str) -> DataFrame:
    """Patches, holes and snow cells after both size filters (limits 50 and 50)."""
    t = _open(spark, root)
    raster = patches.filter_both(t.snow_state, GRID, DEFAULT_LIMIT, DEFAULT_LIMIT, True).checkpoint()
    labels = label_cells(raster.where(F.col("v") == 1).select("y", "x"), GRID.nx)
    members = contour.ring_members(contour.segments(labels), GRID.nx)
    summary = contour.ring_summary(contour.ring_table(members))
    per_patch = patches.patch_sizes(labels).join(summary.select("comp", "holes"), "comp", "left")
    return per_patch.agg(
        F.count("*").alias("patches"),
        F.coalesce(F.sum("holes"), F.lit(0)).cast("long").alias("holes"),
        F.coalesce(F.sum("cells"), F.lit(0)).cast("long").alias("snow_cells"),
    )


# --- outlines ----------------------------------------------------------------------


def _outlines(t: Tables, snow_limit: int = 0, nonsnow_limit: int = 0) -> jobs.Outlines:
    return jobs.outline_job(t.snow_state, GRID, snow_limit, nonsnow_limit)


def contour_segments(spark: SparkSession, root: str) -> DataFrame:
    return contour.segments(_snow_labels(_open(spark, root)))


def outline_ring_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    members = contour.ring_members(contour.segments(_snow_labels(t)), GRID.nx)
    return contour.ring_summary(contour.ring_table(members))


def outline_area_check(spark: SparkSession, root: str) -> DataFrame:
    """Per snow patch of the state: ring area against the per-quad area, as a check of the outlines."""
    t = _open(spark, root)
    labels = _snow_labels(t).checkpoint(eager=True)
    members = contour.ring_members(contour.segments(labels), GRID.nx)
    return contour.area_check(labels, contour.ring_table(members))


def outline_rings(spark: SparkSession, root: str) -> DataFrame:
    """comp, ring, seq, x, y: closed rings in grid index coordinates, outer ring 0."""
    return _outlines(_open(spark, root)).points


def outline_rings_clean(spark: SparkSession, root: str) -> DataFrame:
    return _outlines(_open(spark, root)).clean


def outline_lonlat(spark: SparkSession, root: str) -> DataFrame:
    return _outlines(_open(spark, root)).lonlat


def geojson_features(spark: SparkSession, root: str) -> DataFrame:
    return _outlines(_open(spark, root)).features()


def outline_job(spark: SparkSession, root: str, snow_limit: int = DEFAULT_LIMIT, nonsnow_limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Size filters, then cleaned outline rings (index coordinates) of every remaining snow patch."""
    return _outlines(_open(spark, root), snow_limit, nonsnow_limit).clean


def geojson_file_name(spark: SparkSession, root: str, prefix: str = "snowmap") -> DataFrame:
    t = _open(spark, root)
    return t.state_manifest.select(geojson.file_name(F.col("state_ts"), prefix).alias("name"))


def geojson_read(spark: SparkSession, root: str) -> DataFrame:
    """Parse published features; invalid feature text is written to a quarantine table."""
    t = _open(spark, root)
    parsed = geojson.read_features(t.published_features)
    bad = parsed.where(~F.col("valid")).select("url", "feature")
    bad.write.parquet(session.new_run_dir(spark, "feature-quarantine"))
    return parsed.select("url", "valid", "n_rings", "n_points", "min_lon", "max_lon", "min_lat", "max_lat")


def geojson_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the state's features as GeoJSON, read the file back and compare ring by ring.

    One row per feature: comp, rings and points written and read, and equal.
    """
    t = _open(spark, root)
    feats = _outlines(t).features()
    path = session.new_run_dir(spark, "geojson") + "/roundtrip.json"
    geojson.write_feature_collection(feats, path)
    doc = spark.read.option("multiLine", True).schema(
        "type string, features array<struct<type:string, geometry:struct<type:string, coordinates:array<array<array<double>>>>>>"
    ).json(path)
    back = doc.select(F.posexplode("features").alias("i", "f")).select(
        "i", F.col("f.geometry.coordinates").alias("coords")
    )
    written = geojson.read_features(feats).select("comp", F.col("coordinates").alias("coords"))
    # Features are written in comp order; number the patch ids alone (a narrow
    # table) and join the positions back, so no task holds all feature text.
    order = feats.select("comp").withColumn("i", F.row_number().over(Window.orderBy("comp")) - 1)
    written = written.join(order, "comp")
    j = written.join(back.withColumnRenamed("coords", "back"), "i", "full")
    return j.select(
        "comp",
        F.size("coords").alias("rings_written"),
        F.size("back").alias("rings_read"),
        F.size(F.flatten("coords")).alias("points_written"),
        F.size(F.flatten("back")).alias("points_read"),
        F.coalesce(F.col("coords") == F.col("back"), F.lit(False)).alias("equal"),
    )


# --- catalog and publishing ---------------------------------------------------------


def catalog_check(spark: SparkSession, root: str) -> DataFrame:
    return cat.check(_open(spark, root).snow_catalog)


def catalog_append(spark: SparkSession, root: str, pairs=None) -> DataFrame:
    """Append (datetime, url) pairs with consecutive new ids and save the catalog as a new version.

    By default the new entries are the next two hourly outlines after the
    catalog's latest entry, named as published files are named.
    """
    t = _open(spark, root)
    old = t.snow_catalog
    if pairs is None:
        latest = old.agg(F.max("datetime").alias("m")).first()["m"] or 0.0
        base = jobs.catalog_base_url(old, BASE_URL_FALLBACK)
        pairs = [(latest + 3600.0 * k, base + jobs.geojson_name(spark, latest + 3600.0 * k)) for k in (1, 2)]
    new = cat.append(old, cat.new_entries(spark, pairs))
    store = cat.CatalogStore(spark, session.new_run_dir(spark, "catalog"))
    store.write(new, 1)
    return store.read(1)


def operator_publish_run(spark: SparkSession, root: str) -> DataFrame:
    """Fold an operator's scene list, publish the outlines, and read the catalog document back.

    One row per entry of the document: id, datetime, url, updated, and features,
    the number of features in the new entry's outline file. Without a scene to
    fold nothing is published, and the entries are those of the live catalog.
    """
    t = _open(spark, root)
    run = session.job_dir(spark, "operator", root)
    before = cat.CatalogStore(spark, f"{run}/catalog").current_version()
    jobs.update_run(
        spark, _inputs(t), _state(t), t.snow_catalog, run, GRID, explicit=t.explicit_scenes,
        snow_limit=DEFAULT_LIMIT, nonsnow_limit=DEFAULT_LIMIT, base_url=BASE_URL_FALLBACK,
    )
    live = cat.CatalogStore(spark, f"{run}/catalog")
    version = live.current_version()
    if version == before:
        old = live.read() if version > 0 else t.snow_catalog
        return old.select("id", "datetime", "url", F.lit(None).cast("double").alias("updated"), F.lit(None).cast("long").alias("features"))
    entries = cat.read_document(spark, f"{run}/geojson/catalog-{version}.json")
    newest = entries.orderBy(F.col("id").desc()).first()
    n = geojson.count_features(spark, f"{run}/geojson/" + newest["url"].rpartition("/")[2])
    return entries.withColumn("features", F.when(F.col("id") == newest["id"], F.lit(n)).cast("long"))


def published_area_history(spark: SparkSession, root: str) -> DataFrame:
    """The snow area of every catalog entry's outlines."""
    t = _open(spark, root)
    return fill.published_areas(t.snow_catalog, geojson.read_features(t.published_features), GRID)


def published_map_cells(spark: SparkSession, root: str) -> DataFrame:
    """Published outlines as grid cells, with the number of features that cover each."""
    t = _open(spark, root)
    return fill.covered_cells(fill.valid_features(geojson.read_features(t.published_features)), GRID)


def state_restore(spark: SparkSession, root: str) -> DataFrame:
    """The state rebuilt without a saved one: the newest published outlines, then all scenes since.

    Outlines tell snow only, so other cells start unknown. `source` says whether a
    scene or an outline gave the value. The state is saved as a new version.
    """
    t = _open(spark, root)
    parsed = fill.valid_features(geojson.read_features(t.published_features))
    usable = t.snow_catalog.join(parsed.select("url").distinct(), "url", "left_semi")
    newest = usable.orderBy(F.col("datetime").desc(), F.col("id").desc()).first()
    start, since = st.blank_state(spark, GRID), None
    if newest is not None:
        since = newest["datetime"]
        snow = fill.covered_cells(parsed.where(F.col("url") == newest["url"]), GRID)
        start = fold.overlay(start, snow.select("y", "x", F.lit(1).alias("v"))).checkpoint()
    chosen = jobs.scene_list(sc.with_rank(_valid(t).where(sc.time_window(since, None))))
    last = fold.last_certain_ranked(jobs.scene_observations(_inputs(t), chosen, GRID)).checkpoint()
    newest_ts = chosen.agg(F.max("ts")).first()[0]
    store = StateStore(spark, session.new_run_dir(spark, "restored"))
    ts = since if newest_ts is None else newest_ts
    saved = store.write_version(fold.overlay(start, last), GRID.grid_id, GRID.nx, GRID.ny, ts, 0)
    seen = last.select("y", "x", F.lit("scene").alias("seen"))
    source = F.coalesce("seen", F.when(F.col("v") == 1, F.lit("outline")))
    return store.read_pixels(saved).join(seen, ["y", "x"], "left").select("y", "x", "v", source.alias("source"))


def _publish(spark: SparkSession, root: str, dry_run: bool = False, wipe: bool = False) -> DataFrame:
    """The catalog after publishing the outlines of the state under `root`.

    Dry runs and backups are numbered in a folder that all runs over `root` share.
    """
    t = _open(spark, root)
    m = st.read_manifest_table(spark, t.path("state_manifest"))
    shared = session.lasting_dir(spark, "publish", root)
    home = session.job_dir(spark, "publish", root)
    live = cat.CatalogStore(spark, home + "/catalog")
    if live.current_version() > 0:
        old = live.read()
        if not (dry_run or wipe) and old.orderBy(F.col("id").desc()).first()["datetime"] == m.state_ts:
            return old  # this state is the one published last
    else:
        old = jobs.readable(lambda: t.snow_catalog) if wipe else t.snow_catalog
    base = BASE_URL_FALLBACK if old is None else jobs.catalog_base_url(old, BASE_URL_FALLBACK)
    out = jobs.dry_run_root(spark, shared) if dry_run else home
    p = jobs.publish(
        spark,
        _outlines(t).features(),
        m.state_ts,
        old,
        cat.CatalogStore(spark, out + "/catalog"),
        out + "/geojson",
        base,
        updated=True,
        wipe=wipe,
        backup_root=shared + "/backups",
    )
    return p.catalog


def publish_job(spark: SparkSession, root: str) -> DataFrame:
    """The catalog after publishing the state's outlines: old entries plus one new entry."""
    return _publish(spark, root)


def dry_run_publish(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, dry_run=True)


def wipe_and_publish(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, wipe=True)


def snow_map_update_run(spark: SparkSession, root: str, max_date: str | None = None, explicit: bool = False) -> DataFrame:
    """Fold, filter, trace and publish in one run; one summary row.

    With `explicit` the scenes listed in explicit_scenes are folded, whatever
    their time, else those newer than the state. With a lasting work folder a
    run continues from the state and catalog that the one before saved.
    """
    t = _open(spark, root)
    return jobs.update_run(
        spark,
        _inputs(t),
        jobs.load_state(spark, t.path("snow_state"), t.path("state_manifest"), GRID, allow_blank=True),
        t.snow_catalog,
        session.job_dir(spark, "update", root),
        GRID,
        explicit=t.explicit_scenes if explicit else None,
        max_date=max_date,
        snow_limit=DEFAULT_LIMIT,
        nonsnow_limit=DEFAULT_LIMIT,
        base_url=jobs.catalog_base_url(t.snow_catalog, BASE_URL_FALLBACK),
    )


# --- RGBA images --------------------------------------------------------------------


def rgba_classify(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    rgba = t.rgba_pixels
    rg.quarantine(rgba).write.parquet(session.new_run_dir(spark, "rgba-quarantine"))
    return rg.classify(rgba)


def rgba_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return rg.quarantine(_open(spark, root).rgba_pixels)


def rgba_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rg.value_histogram(_open(spark, root).rgba_pixels)


def corner_axes(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    table = rg.corner_table(t.image_corners, t.rgba_pixels).checkpoint()
    rg.unaligned(table).write.parquet(session.new_run_dir(spark, "unaligned-images"))
    return rg.corner_axes(table)


def rgba_to_grid(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    axes = rg.corner_axes(rg.corner_table(t.image_corners, t.rgba_pixels))
    lat = axes.where(F.col("axis") == "lat").select("image_id", "idx", "coord")
    lon = axes.where(F.col("axis") == "lon").select("image_id", "idx", "coord")
    lat_map, lon_map = resample.scene_axis_maps(lat, lon, GRID, key="image_id")
    return resample.resample(rg.classify(t.rgba_pixels), lat_map, lon_map, key="image_id", row="y", col="x")


def image_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per aligned image, the grid cells on which it and the saved state agree and differ."""
    t = _open(spark, root)
    images = rg.corner_table(t.image_corners, t.rgba_pixels).where("aligned").select("image_id")
    return rg.agreement(images, rgba_to_grid(spark, root), t.snow_state)


# --- reference SQL -----------------------------------------------------------------

_SQL_DIR = Path(__file__).parent / "sql"


def reference_sql_names() -> list[str]:
    """Queries that have DuckDB SQL stating their result (files in plans/sql)."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """DuckDB SQL over the input tables (as views of the same names) computing query `name`."""
    return (_SQL_DIR / f"{name}.sql").read_text()
