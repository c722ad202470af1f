"""Whole jobs: fold scenes into a new state, trace outlines, publish them.

Each job builds one lazy plan and acts only where a decision or a write needs
it: counting the selected scenes (nothing to do when zero), writing a state
version, writing GeoJSON, writing the catalog last.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rasterfold.functions.columns import max_date_to_epoch
from rasterfold.grid import ALPS_300M, Grid
from rasterfold.operators import contour, fold, patches, resample
from rasterfold.operators.components import label_cells
from rasterfold.sinks import catalog as cat
from rasterfold.sinks import geojson
from rasterfold.sinks.paths import first_free
from rasterfold.sinks.store import StateStore
from rasterfold.sources import scenes as sc
from rasterfold.sources.archive import SceneArchive
from rasterfold.sources.scenes import scene_list
from rasterfold.sources.state import (
    Manifest,
    DamagedStateError,
    StateMissingError,
    blank_state,
    cell_counts,
    check_grid,
    is_sound,
    manifest_from_row,
    read_manifest_table,
    read_pixels,
)
from rasterfold.tables import Tables


class NoUpdateError(RuntimeError):
    """Publishing was asked for a run that folded no new scene."""


@dataclass
class SceneInputs:
    files: DataFrame | None
    pixels: DataFrame
    lat: DataFrame
    lon: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "SceneInputs":
        return cls(t.scene_files, t.scene_pixels, t.scene_axis_lat, t.scene_axis_lon)


@dataclass
class StateInput:
    pixels: DataFrame
    manifest: Manifest


@dataclass
class FoldResult:
    state: DataFrame
    manifest: Manifest
    applied: int
    updated: bool


def exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds a table folder or file at `path`."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def load_state(
    spark: SparkSession,
    pixels_path: str | None,
    manifest_path: str | None,
    grid: Grid = ALPS_300M,
    allow_blank: bool = False,
) -> StateInput:
    """Load a saved state (pixels + manifest), or an all-unknown grid when allowed.

    A missing part raises StateMissingError unless `allow_blank` and no part
    exists. A damaged manifest, a grid mismatch or any problem of the raster
    (a value other than -1, 0 and 1, a missing, repeated or outside cell)
    raises before anything is folded.
    """
    try:
        if pixels_path is None or manifest_path is None:
            raise StateMissingError("no saved state given")
        manifest = read_manifest_table(spark, manifest_path)
        pixels = read_pixels(spark, pixels_path)
    except StateMissingError:
        if not allow_blank or any(p is not None and exists(spark, p) for p in (pixels_path, manifest_path)):
            raise
        return StateInput(blank_state(spark, grid), Manifest(grid.grid_id, grid.nx, grid.ny, None))
    check_grid(manifest, grid)
    return _sound(StateInput(pixels, manifest), grid)


def _sound(state: StateInput, grid: Grid) -> StateInput:
    if not is_sound(state.pixels, grid):
        raise DamagedStateError("the state raster has domain problems; run the domain check")
    return state


def current_state(store: StateStore, fallback: StateInput, grid: Grid | None = None) -> StateInput:
    """The store's newest version if it has one, else the given state; with `grid` a saved version is checked."""
    m = store.current()
    if m is None:
        return fallback
    saved = StateInput(store.read_pixels(m), m)
    if grid is None:
        return saved
    check_grid(m, grid)
    return _sound(saved, grid)


def scene_observations(
    inputs: SceneInputs, chosen: DataFrame, grid: Grid, dedupe: bool = False
) -> DataFrame:
    """Certain resampled cells of the chosen scenes (a table of `scene_list`) with ts, path and rank.

    Only pixels and axes of chosen scenes are kept (semi joins on scene_id).
    Pixel copies need no dedupe for last-value folds: a copy never changes which
    observation is last.
    """
    ids = chosen.select("scene_id")
    pixels = inputs.pixels.join(ids, "scene_id", "left_semi")
    lat = inputs.lat.join(ids, "scene_id", "left_semi")
    lon = inputs.lon.join(ids, "scene_id", "left_semi")
    lat_map, lon_map = resample.scene_axis_maps(lat, lon, grid)
    res = resample.resample(sc.classify_pixels(pixels, dedupe=False), lat_map, lon_map, dedupe=dedupe)
    return fold.observations(res, chosen)


def apply_scenes(
    spark: SparkSession,
    inputs: SceneInputs,
    state: StateInput,
    chosen: DataFrame,
    store: StateStore | None,
    grid: Grid,
    record: str | None = None,
    seen: DataFrame | None = None,
    counts: Observation | None = None,
) -> FoldResult:
    """Fold the `chosen` scenes onto `state`; `seen` has the last certain value they give each cell (y, x, v), if known already.

    `counts` gets the new state's cell_counts as it is written, so that nobody has to read it for them.
    """
    if seen is None:
        chosen = scene_list(chosen)
    summary = chosen.agg(F.count("*").alias("n"), F.max("ts").alias("ts")).collect()[0]
    if summary["n"] == 0:
        return FoldResult(state.pixels, state.manifest, 0, False)
    if seen is None:
        new_state = fold.fold_onto(state.pixels, scene_observations(inputs, chosen, grid))
    else:
        new_state = fold.overlay(state.pixels, seen)
    if counts is not None:
        new_state = new_state.observe(counts, *cell_counts())
    new_ts = summary["ts"]
    if store is None:
        m = Manifest(grid.grid_id, grid.nx, grid.ny, new_ts, state.manifest.version + 1)
        return FoldResult(new_state, m, int(summary["n"]), True)
    m = store.write_version(new_state, grid.grid_id, grid.nx, grid.ny, new_ts, state.manifest.version, record=record)
    return FoldResult(store.read_pixels(m), m, int(summary["n"]), True)


def _attempt(root: str, state: StateInput) -> str:
    """A folder below `root` for one attempt at the version after `state`."""
    return f"{root.rstrip('/')}/v{state.manifest.version + 1}-{uuid.uuid4().hex[:12]}"


def fold_job(
    spark: SparkSession,
    inputs: SceneInputs,
    state: StateInput,
    store: StateStore | None,
    grid: Grid = ALPS_300M,
    max_date: str | None = None,
    quarantine_path: str | None = None,
    record: str | None = None,
) -> FoldResult:
    """Fold all valid scenes newer than the state (and not after max_date) and save the result.

    With no selected scene nothing is written and the state stays as it was.
    The new state time is the largest selected ts. With `quarantine_path`,
    the rejected listed paths of the run's time window are written below it
    with their reason, in a folder of this run.
    """
    check_grid(state.manifest, grid)
    chosen, rejected = sc.select_and_reject(
        inputs.files, inputs.pixels, inputs.lat, inputs.lon, state.manifest.state_ts, max_date_to_epoch(max_date)
    )
    if quarantine_path is not None:
        rejected.write.parquet(_attempt(quarantine_path, state))
    return apply_scenes(spark, inputs, state, chosen, store, grid, record)


def fold_archived(
    spark: SparkSession,
    archive: SceneArchive,
    lat: DataFrame,
    lon: DataFrame,
    state: StateInput,
    store: StateStore | None,
    grid: Grid = ALPS_300M,
    max_date: str | None = None,
    record: str | None = None,
) -> FoldResult:
    """`fold_job` over archived scenes: only pixels of the sensing dates in question are read."""
    check_grid(state.manifest, grid)
    window = state.manifest.state_ts, max_date_to_epoch(max_date)
    inputs = SceneInputs(None, archive.pixels(*window), lat, lon)
    return apply_scenes(spark, inputs, state, archive.selected(*window), store, grid, record)


def explicit_scenes(inputs: SceneInputs, explicit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(chosen, report): the given scenes that can be folded, and each given path with accepted and reason.

    A path is refused by its name or listing, or because its scene has no
    pixels or a bad axis.
    """
    listed = inputs.files.join(explicit.select("path").distinct(), "path", "left_semi")
    chosen, rejected = sc.select_and_reject(listed, inputs.pixels, inputs.lat, inputs.lon, None, None)
    faults = rejected.select("path", F.col("reason").alias("fault"))
    report = sc.explicit_scene_check(explicit, inputs.files).join(faults, "path", "left")
    reason = F.coalesce("reason", "fault")
    return chosen, report.select("position", "path", "ts", reason.isNull().alias("accepted"), reason.alias("reason"))


def explicit_update(
    spark: SparkSession,
    inputs: SceneInputs,
    explicit: DataFrame,
    state: StateInput,
    store: StateStore | None,
    grid: Grid = ALPS_300M,
    report_path: str | None = None,
    record: str | None = None,
) -> FoldResult:
    """Fold an operator-given scene list regardless of state time or max date.

    Bad paths are skipped, not fatal; with `report_path` each given path is
    written below it with accepted and its reason, in a folder of this run.
    """
    check_grid(state.manifest, grid)
    chosen, report = explicit_scenes(inputs, explicit)
    if report_path is not None:
        report.write.parquet(_attempt(report_path, state))
    return apply_scenes(spark, inputs, state, chosen, store, grid, record)


def filtered_state(state: DataFrame, grid: Grid, snow_limit: int, nonsnow_limit: int) -> DataFrame:
    """The raster outlines are traced on; the saved state is not changed by it."""
    return patches.filter_both(state, grid, snow_limit, nonsnow_limit, include_unknown=True)


@dataclass
class Outlines:
    raster: DataFrame
    labels: DataFrame
    members: DataFrame
    rings: DataFrame
    points: DataFrame
    clean: DataFrame
    lonlat: DataFrame

    def features(self) -> DataFrame:
        return geojson.features(self.lonlat)


def outline_job(
    state: DataFrame,
    grid: Grid = ALPS_300M,
    snow_limit: int = 0,
    nonsnow_limit: int = 0,
    deviation: float = 0.1,
) -> Outlines:
    """Filter small patches, then trace, clean and project the outline rings of every snow patch."""
    raster = filtered_state(state, grid, snow_limit, nonsnow_limit) if (snow_limit >= 1 or nonsnow_limit >= 1) else state
    cells = raster.where(F.col("v") == 1).select("y", "x")
    labels = label_cells(cells, grid.nx)
    members, rings, points = contour.outlines(labels, grid.nx)
    clean = contour.clean_rings(points, deviation)
    return Outlines(raster, labels, members, rings, points, clean, contour.to_lonlat(clean, grid))


def geojson_name(spark: SparkSession, state_ts: float | None, prefix: str = "snowmap") -> str:
    return spark.range(1).select(geojson.file_name(F.lit(state_ts).cast("double"), prefix).alias("n")).first()["n"]


@dataclass
class Published:
    catalog: DataFrame
    geojson_path: str
    url: str
    catalog_version: int
    document: str


def _document(geojson_root: str, version: int) -> str:
    return f"{geojson_root.rstrip('/')}/catalog-{version}.json"


def publish(
    spark: SparkSession,
    features: DataFrame | None,
    state_ts: float | None,
    old_catalog: DataFrame | None,
    catalog_store: cat.CatalogStore,
    geojson_root: str,
    base_url: str,
    updated: bool,
    allow_without_update: bool = False,
    prefix: str = "snowmap",
    wipe: bool = False,
    backup_root: str | None = None,
    state_version: int | None = None,
) -> Published:
    """Write the GeoJSON FeatureCollection, then the catalog with one new entry and its JSON document.

    Refused when the run folded nothing new unless `allow_without_update`.
    With `wipe`, the old catalog is first copied to the first free backup slot
    (1..100) and the new catalog holds only the new entry; an `old_catalog` of
    None stands for one that cannot be read, which only a wipe accepts. The
    catalog names `state_version`, so that it is not published again.
    """
    if features is None:
        raise ValueError("outlines were not computed")
    if not updated and not allow_without_update:
        raise NoUpdateError("no new scene was folded; publishing refused")
    if old_catalog is None and not wipe:
        raise ValueError("the old catalog cannot be read; only a wipe starts a new one")
    name = geojson_name(spark, state_ts, prefix)
    gpath = f"{geojson_root.rstrip('/')}/{name}"
    geojson.write_feature_collection(features, gpath)
    url = base_url + name
    when = state_ts if state_ts is not None else float(spark.range(1).select(F.unix_timestamp()).first()[0])
    entry = cat.new_entries(spark, [(when, url)])
    if wipe:
        if backup_root is None:
            raise ValueError("wiping needs a backup folder")
        if old_catalog is not None:
            slot = first_free(spark, backup_root, "backup", limit=100)
            old_catalog.write.parquet(f"{backup_root.rstrip('/')}/backup-{slot}")
        new_catalog = cat.append(spark.createDataFrame([], "id long, datetime double, url string"), entry, top=0)
    else:
        new_catalog = cat.append(old_catalog, entry)
    version = catalog_store.current_version() + 1
    catalog_store.write(new_catalog, version, state_version)
    published = catalog_store.read(version)
    document = _document(geojson_root, version)
    cat.write_catalog_json(published, document, base_url, when)
    return Published(published, gpath, url, version, document)


@dataclass(frozen=True)
class Publication:
    """How the outlines of a state are to be published; saved with the state until they are."""

    base_url: str
    snow_limit: int = 0
    nonsnow_limit: int = 0
    prefix: str = "snowmap"
    wipe: bool = False

    def record(self) -> str:
        return json.dumps({"publish": asdict(self)})

    @classmethod
    def of(cls, manifest: Manifest) -> "Publication | None":
        wanted = json.loads(manifest.record or "{}").get("publish")
        return None if wanted is None else cls(**wanted)


def finish_publications(
    spark: SparkSession, root: str, first_catalog: DataFrame | None, grid: Grid = ALPS_300M
) -> list[Published]:
    """Publish what the states saved below `root` still ask for, oldest first.

    A saved state carries its Publication; the catalog names the states whose
    outlines it has. So whatever a stopped run left is done by the next one,
    once: an outline file that is there already has the same text, a catalog
    version is written as a whole, and its document is written again if it is
    missing. `first_catalog` is the catalog to start from where none is live.
    """
    root = root.rstrip("/")
    store, live = StateStore(spark, f"{root}/state"), cat.CatalogStore(spark, f"{root}/catalog")
    version = live.current_version()
    if version > 0 and not exists(spark, _document(f"{root}/geojson", version)):
        rows = live.read(version)
        last = rows.orderBy(F.col("id").desc()).first()
        cat.write_catalog_json(rows, _document(f"{root}/geojson", version), last["url"].rpartition("/")[0] + "/", last["datetime"])
    saved = store.manifests()
    asked = [] if saved is None else [manifest_from_row(r) for r in saved.where("record is not null").orderBy("version").collect()]
    done, out = live.published_states(), []
    for m in asked:
        wanted = Publication.of(m)
        if wanted is None or m.version in done:
            continue
        features = outline_job(store.read_pixels(m), grid, wanted.snow_limit, wanted.nonsnow_limit).features().checkpoint()
        old = live.read() if live.current_version() > 0 else first_catalog
        out.append(
            publish(
                spark, features, m.state_ts, old, live, f"{root}/geojson", wanted.base_url, True, prefix=wanted.prefix,
                wipe=wanted.wipe, backup_root=f"{root}/backups", state_version=m.version,
            )
        )
    return out


def readable(catalog: Callable[[], DataFrame]) -> DataFrame | None:
    """The catalog that `catalog` opens, or None where Spark cannot read its rows."""
    try:
        rows = catalog()
        cat.max_id(rows)
    except (PySparkException, Py4JJavaError):
        return None
    return rows


def dry_run_root(spark: SparkSession, root: str) -> str:
    """root/dry-run-n for the smallest n not used yet."""
    return f"{root.rstrip('/')}/dry-run-{first_free(spark, root, 'dry-run')}"


def catalog_base_url(catalog: DataFrame, default: str) -> str:
    """Folder part of the newest catalog url, or `default` for an empty catalog."""
    r = catalog.orderBy(F.col("id").desc()).select(F.regexp_extract("url", r"^(.*/)", 1).alias("b")).limit(1).collect()
    return r[0]["b"] if r and r[0]["b"] else default


def update_run(
    spark: SparkSession,
    inputs: SceneInputs,
    state: StateInput,
    old_catalog: DataFrame,
    run_root: str,
    grid: Grid = ALPS_300M,
    explicit: DataFrame | None = None,
    max_date: str | None = None,
    snow_limit: int = 0,
    nonsnow_limit: int = 0,
    base_url: str = "",
    allow_without_update: bool = False,
    no_outlines: bool = False,
    no_publish: bool = False,
    dry_run: bool = False,
    wipe: bool = False,
) -> DataFrame:
    """A whole update: fold (searched or explicit scenes), save, filter, trace, publish.

    Runs with the same `run_root` continue from each other: the newest state
    and catalog saved there replace the given ones, and a publication that a
    stopped run left is finished first. Returns one summary row. A refused
    publication (nothing new folded) is reported in `message`, not raised, and
    traces no outlines.
    """
    root = run_root.rstrip("/")
    store = StateStore(spark, f"{root}/state")
    state = current_state(store, state, grid)
    live = cat.CatalogStore(spark, f"{root}/catalog")
    left = finish_publications(spark, root, old_catalog, grid)
    wanted = Publication(base_url, snow_limit, nonsnow_limit, wipe=wipe)
    record = None if no_outlines or no_publish or dry_run else wanted.record()
    if explicit is not None:
        r = explicit_update(spark, inputs, explicit, state, store, grid, f"{root}/explicit-report", record)
    else:
        r = fold_job(spark, inputs, state, store, grid, max_date, f"{root}/quarantine", record)
    features_n = url = catalog_id = None
    message = "folded" if r.updated else "no new scene"
    published = finish_publications(spark, root, old_catalog, grid)[-1:]
    refused = not no_publish and not r.updated and not allow_without_update
    if refused and not no_outlines:
        message += ", an earlier state published" if left else ", nothing published"
    elif not no_outlines and not published:
        feats = outline_job(r.state, grid, snow_limit, nonsnow_limit).features().checkpoint()
        features_n = feats.count()
        if not no_publish:
            pub_root = dry_run_root(spark, root) if dry_run else root
            old = live.read() if live.current_version() > 0 else old_catalog
            to = cat.CatalogStore(spark, f"{pub_root}/catalog")
            published = [
                publish(
                    spark, feats, r.manifest.state_ts, old, to, f"{pub_root}/geojson", base_url, r.updated,
                    allow_without_update, wipe=wipe, backup_root=f"{root}/backups",
                )
            ]
    for p in published or left[-1:]:
        url, catalog_id = p.url, cat.max_id(p.catalog)
        features_n = geojson.count_features(spark, p.geojson_path)
    if published:
        message += ", published"
    return spark.createDataFrame(
        [(r.manifest.state_ts, r.manifest.version, r.applied, r.updated, features_n, features_n, catalog_id, url, message)],
        "state_ts double, version bigint, applied bigint, updated boolean, patches bigint, "
        "features bigint, catalog_id bigint, url string, message string",
    )
