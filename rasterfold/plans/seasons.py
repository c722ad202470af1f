"""Series of runs over a season: scheduled daily runs, and what they missed.

Which scenes a run folds follows from the listing alone, so the plan of a season is
made from one row per scene. Each run then folds its few scenes onto the state that
the run before it saved.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rasterfold.grid import ALPS_300M, Grid
from rasterfold.operators import fold
from rasterfold.plans.jobs import SceneInputs, StateInput, apply_scenes, current_state, scene_list, scene_observations
from rasterfold.session import checkpoint_dir
from rasterfold.sinks.store import StateStore
from rasterfold.sources import scenes as sc
from rasterfold.sources.archive import SceneArchive
from rasterfold.sources.state import Manifest, cell_counts, manifest_from_row

RUNS = (
    "day date, arrived bigint, folded bigint, version bigint, state_ts double, "
    "snow_cells bigint, nosnow_cells bigint, unknown_cells bigint"
)


def arrived_scenes(inputs: SceneInputs) -> DataFrame:
    """Valid scenes with their first listing: path, scene_id, ts, arrived, day."""
    valid = sc.valid_scenes(inputs.files, inputs.pixels, inputs.lat, inputs.lon)
    return scene_list(valid.join(sc.first_listing(inputs.files), "path").withColumn("day", F.to_date("arrived")))


def _finished(store: StateStore) -> list[tuple[dt.date, int, Manifest]]:
    """(day, scenes folded, manifest) of each run that saved a state, in order."""
    saved = store.manifests()
    rows = [] if saved is None else saved.orderBy("version").collect()
    out = []
    for m in map(manifest_from_row, rows):
        r = json.loads(m.record)
        out.append((dt.date.fromisoformat(r["day"]), r["folded"], m))
    return out


def _cells(store: StateStore, given: DataFrame, saved: list[Manifest]) -> dict[int, tuple]:
    """Snow, no-snow and unknown cells of each of the `saved` versions; version 0 is the given state."""
    states = given.select(F.lit(0).alias("version"), "v")
    for m in saved:
        states = states.unionByName(store.read_pixels(m).select(F.lit(m.version).alias("version"), "v"))
    counts = states.groupBy("version").agg(*cell_counts())
    return {r[0]: tuple(r[1:]) for r in counts.collect()}


def read_seen(spark: SparkSession, path: str) -> DataFrame:
    """What scenes give each cell, as `replay` stored it: y, x, v, rank, and the day of the run that folds them or null."""
    return spark.read.schema("y int, x int, v tinyint, rank int, day date").parquet(path)


def _store_seen(
    archive: SceneArchive, lat: DataFrame, lon: DataFrame, scenes: DataFrame, runs: list[tuple[dt.date, float | None]],
    others: Column, grid: Grid, path: str,
) -> DataFrame:
    """For runs given as (day, state time before it): the scenes that each folds. What these give each cell is stored.

    So is what other scenes give for which `others` holds; their day is null. The
    cells are stored by day, so a run reads only its own. Their partitions have
    a set number: by size Spark would merge many days into one task.
    """
    spark = scenes.sparkSession
    planned = F.broadcast(spark.createDataFrame([(*r, True) for r in runs], "day date, before double, due boolean"))
    due = F.col("due") & (F.col("before").isNull() | (F.col("ts") > F.col("before")))
    ranked = sc.with_rank(scenes).join(planned, "day", "left").withColumn("day", F.when(due, F.col("day")))
    found = scene_list(ranked.where(F.col("day").isNotNull() | others).select("path", "scene_id", "ts", "rank", "day"))
    stored = archive.scenes().join(found, "scene_id", "left_semi").agg(F.min("ts"), F.max("ts")).first()
    inputs = SceneInputs(None, archive.pixels(*stored), lat, lon)
    obs = scene_observations(inputs, found.select("path", "scene_id", "ts", "rank"), grid).join(found.select("rank", "day"), "rank")
    seen = fold.last_certain_ranked(obs, keys=("day", "y", "x"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    seen.repartition(parts, "day").write.partitionBy("day").parquet(path)
    return found


def replay(
    spark: SparkSession,
    archive: SceneArchive,
    lat: DataFrame,
    lon: DataFrame,
    scenes: DataFrame,
    given: StateInput,
    store: StateStore,
    grid: Grid = ALPS_300M,
    seen_path: str | None = None,
) -> DataFrame:
    """One run for each date on which a scene of `scenes` (see arrived_scenes) arrived, in order; one row per run.

    A run folds the scenes arrived so far that are newer than the state saved
    last, and saves the result; without any it saves nothing. A scene that
    arrives too late is never folded. Each saved state names its run, so a
    repeated call goes on with the first unfinished one. Pixels come from
    `archive`, of which only the sensing dates of scenes still to fold are read,
    once for all runs.

    With `seen_path`, a new folder, the scenes that no run folds are read too if they
    are newer than the given state. What all these scenes give each cell is left there
    for `repair` (see read_seen).
    """
    days = scenes.groupBy("day").agg(F.count("*").alias("n"), F.max("ts").alias("newest")).orderBy("day").collect()
    runs = {day: (folded, m) for day, folded, m in _finished(store)}
    cells = _cells(store, given.pixels, [m for _, m in runs.values()])
    state = current_state(store, given)
    ts, due_runs = state.manifest.state_ts, []
    for d in days:
        # Scenes of earlier dates were folded or were too old; a finished run has raised the state's time.
        if d["day"] not in runs and (ts is None or d["newest"] > ts):
            due_runs.append((d["day"], ts))
            ts = d["newest"]
    if due_runs or seen_path is not None:
        others = F.lit(False) if seen_path is None else sc.time_window(given.manifest.state_ts, None)
        path = seen_path or f"{checkpoint_dir(spark).rstrip('/')}/seen-{uuid.uuid4().hex}"
        due = _store_seen(archive, lat, lon, scenes, due_runs, others, grid, path)
        seen = read_seen(spark, path)
        folded = {r["day"]: r["count"] for r in due.groupBy("day").count().collect()}
        for day, _ in due_runs:
            record = json.dumps({"day": day.isoformat(), "folded": folded[day]})
            mine = F.col("day") == F.lit(day)
            counts = Observation()
            r = apply_scenes(spark, None, state, due.where(mine), store, grid, record, seen.where(mine), counts)
            state = StateInput(r.state, r.manifest)
            runs[day] = folded[day], r.manifest
            cells[r.manifest.version] = tuple(counts.get[c] for c in ("snow_cells", "nosnow_cells", "unknown_cells"))
    version, ts, rows = 0, given.manifest.state_ts, []
    for d in days:
        folded = 0
        if d["day"] in runs:
            folded, m = runs[d["day"]]
            version, ts = m.version, m.state_ts
        rows.append((d["day"], d["n"], folded, version, ts, *cells[version]))
    return spark.createDataFrame(rows, RUNS)


def repair(
    spark: SparkSession, inputs: SceneInputs, scenes: DataFrame, given: StateInput, replayed: StateStore, repaired: StateStore,
    grid: Grid = ALPS_300M, seen: DataFrame | None = None,
) -> DataFrame:
    """What each scene newer than the given state decides, and the cells that `replayed` runs got wrong without it.

    The corrected state is saved in `repaired`. `seen` has what the scenes give
    each cell (see read_seen), if known already. Returns path, scene_id, ts,
    arrived, missed (no run folded it), deciding_cells and repaired_cells.
    """
    new = scene_list(sc.with_rank(scenes).where(sc.time_window(given.manifest.state_ts, None)))
    if seen is None:
        seen = scene_observations(inputs, new.select("path", "scene_id", "ts", "rank"), grid)
    last = fold.last_certain_ranked(seen.join(new, "rank", "left_semi")).checkpoint(eager=True)
    left = current_state(replayed, given)
    if repaired.current() is None and not new.isEmpty():
        ts = new.agg(F.max("ts")).first()[0]
        repaired.write_version(fold.overlay(given.pixels, last), grid.grid_id, grid.nx, grid.ny, ts, 0)
    held = left.pixels.select("y", "x", F.col("v").alias("held"))
    cells = last.join(held, ["y", "x"]).groupBy("rank").agg(
        F.count("*").alias("deciding_cells"), F.count_if(F.col("v") != F.col("held")).alias("repaired_cells")
    )
    # A run folded what arrived on its date and was newer than the state before it.
    before, marks = given.manifest.state_ts, []
    for day, _, m in _finished(replayed):
        marks.append((day, before))
        before = m.state_ts
    runs = spark.createDataFrame(marks, "day date, before double")
    folded = F.col("run").isNotNull() & (F.col("before").isNull() | (F.col("ts") > F.col("before")))
    return (
        new.join(runs.withColumn("run", F.lit(True)), "day", "left")
        .join(cells, "rank", "left")
        .select(
            "path",
            "scene_id",
            "ts",
            F.col("arrived").cast("timestamp").alias("arrived"),
            (~folded).alias("missed"),
            F.coalesce("deciding_cells", F.lit(0)).cast("long").alias("deciding_cells"),
            F.coalesce("repaired_cells", F.lit(0)).cast("long").alias("repaired_cells"),
        )
    )
