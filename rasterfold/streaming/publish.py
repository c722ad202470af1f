"""Publishing from a stream: one GeoJSON file and catalog entry per batch that changed the state.

The stream only folds its batches; each leaves a state version that names it. Then
the outlines of all batches not published yet are traced, several at a time, since
tracing is a long row of small steps that leaves most of a cluster idle.

The catalog version written for batch b is version b + 1, and batches are
published in order. A restart therefore goes on after the newest catalog version, so no
batch is ever left out or published twice. The fold of a replayed batch is skipped by
the batch id in the state manifest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rasterfold.grid import ALPS_300M, Grid
from rasterfold.operators.fold import state_change
from rasterfold.plans import jobs
from rasterfold.sinks import catalog as cat
from rasterfold.sinks import geojson
from rasterfold.sinks.store import StateStore
from rasterfold.sources.state import Manifest, manifest_from_row
from rasterfold.streaming.fold import StaticScenes, run_scene_stream

#: Batches whose outlines are traced at the same time.
TRACED_AT_ONCE = 4


def publish_batches(
    spark: SparkSession,
    store: StateStore,
    base_state: DataFrame,
    first_catalog: DataFrame,
    catalog_store: cat.CatalogStore,
    geojson_root: str,
    base_url: str,
    grid: Grid = ALPS_300M,
) -> None:
    """Publish each batch in `store` that changed the state and is not published yet, in order."""
    saved = store.manifests()
    batches = [] if saved is None else [manifest_from_row(r) for r in saved.orderBy("version").collect()]
    top = catalog_store.current_version()
    pending = [(old, new) for old, new in zip([None, *batches], batches) if new.batch_id + 1 > top]

    def outlined(versions: tuple[Manifest | None, Manifest]) -> str | None:
        """Name of the outline file written for a batch, or None where it changed nothing."""
        old, new = versions
        old_state = base_state if old is None else store.read_pixels(old)
        new_state = store.read_pixels(new)
        if state_change(old_state, new_state).isEmpty():
            return None
        # Batches of late scenes share a state time, so each batch has a folder.
        name = f"batch-{new.batch_id}/{jobs.geojson_name(spark, new.state_ts)}"
        geojson.write_feature_collection(jobs.outline_job(new_state, grid).features(), f"{geojson_root.rstrip('/')}/{name}")
        return name

    with ThreadPoolExecutor(TRACED_AT_ONCE) as pool:
        for (_, new), name in zip(pending, pool.map(outlined, pending)):
            if name is not None:
                old = first_catalog if catalog_store.current_version() == 0 else catalog_store.read()
                entry = cat.new_entries(spark, [(new.state_ts, base_url + name)])
                catalog_store.write(cat.append(old, entry), new.batch_id + 1)


def run_publishing_stream(
    spark: SparkSession,
    source: str,
    static: StaticScenes,
    base_state: DataFrame,
    base_manifest: Manifest,
    first_catalog: DataFrame,
    store_root: str,
    catalog_store: cat.CatalogStore,
    geojson_root: str,
    base_url: str,
    checkpoint_location: str,
    grid: Grid = ALPS_300M,
    files_per_trigger: int | None = None,
) -> StateStore:
    """Fold every scene pixel file available under `source`, then publish the batches."""
    store = run_scene_stream(
        spark, source, static, base_state, base_manifest, store_root, checkpoint_location, grid,
        files_per_trigger=files_per_trigger,
    )
    publish_batches(spark, store, base_state, first_catalog, catalog_store, geojson_root, base_url, grid)
    return store
