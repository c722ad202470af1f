"""Daily runs over a season, their repair, and the pixel archive they read."""

from tiny import GRID, blank, drawn, scenes

from rasterfold.plans import jobs, seasons
from rasterfold.sinks.store import StateStore
from rasterfold.sources import scenes as sc
from rasterfold.sources.archive import SceneArchive


def line(text):
    return [text] + ["?" * 8] * 5


# Made-up scenes: the third is sensed before the second but arrives after it, so no run folds it.
LISTED = {
    "20200101T100000": ("2020-01-01T12:00", line("####????")),
    "20200103T100000": ("2020-01-03T12:00", line("....????")),
    "20200102T100000": ("2020-01-05T12:00", line("??######")),
    "20200106T100000": ("2020-01-06T12:00", line("???????.")),
}


def test_runs_continue_and_late_scenes_are_repaired(spark, tmp_path, monkeypatch):
    inputs, given = scenes(spark, LISTED), blank(spark)
    archive = SceneArchive(spark, f"{tmp_path}/archive")
    listed = seasons.arrived_scenes(inputs)
    assert archive.add(listed.select("path", "scene_id", "ts"), inputs.pixels) == 4
    store = StateStore(spark, f"{tmp_path}/state")

    def replay():
        return seasons.replay(spark, archive, inputs.lat, inputs.lon, listed, given, store, GRID)

    # A stop after the first saved run.
    done = []

    def once(*args, **kwargs):
        if done:
            raise KeyboardInterrupt
        done.append(1)
        return jobs.apply_scenes(*args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(seasons, "apply_scenes", once)
        try:
            replay()
        except KeyboardInterrupt:
            pass
    assert store.current().version == 1
    rows = sorted(map(tuple, replay().collect()))
    assert [(r[0].day, *r[1:4], *r[5:]) for r in rows] == [
        (1, 1, 1, 1, 4, 0, 44), (3, 1, 1, 2, 0, 4, 44), (5, 1, 0, 2, 0, 4, 44), (6, 1, 1, 3, 0, 5, 43),
    ]
    assert sorted(map(tuple, replay().collect())) == rows and store.current().version == 3

    fixed = StateStore(spark, f"{tmp_path}/repaired")
    got = {r["path"][14:22]: r for r in seasons.repair(spark, inputs, listed, given, store, fixed, GRID).collect()}
    assert {k[-2:]: (r["missed"], r["deciding_cells"], r["repaired_cells"]) for k, r in got.items()} == {
        "01": (False, 0, 0), "03": (False, 4, 0), "02": (True, 3, 3), "06": (False, 1, 0),
    }
    assert drawn(fixed.read_pixels(fixed.current()))[0] == "....###."
    whole = jobs.fold_job(spark, inputs, given, None, GRID)
    assert drawn(whole.state) == drawn(fixed.read_pixels(fixed.current()))


def test_a_saved_state_is_read_by_the_next_run_only(spark, tmp_path, monkeypatch):
    inputs, given = scenes(spark, LISTED), blank(spark)
    archive = SceneArchive(spark, f"{tmp_path}/archive")
    listed = seasons.arrived_scenes(inputs)
    archive.add(listed.select("path", "scene_id", "ts"), inputs.pixels)
    store, opened = StateStore(spark, f"{tmp_path}/state"), []
    read = store.read_pixels
    monkeypatch.setattr(store, "read_pixels", lambda m: opened.append(m.version) or read(m))
    rows = seasons.replay(spark, archive, inputs.lat, inputs.lon, listed, given, store, GRID).collect()
    assert opened == [1, 2, 3]
    assert sorted(tuple(r[5:]) for r in rows) == [(0, 4, 44), (0, 4, 44), (0, 5, 43), (4, 0, 44)]


def test_repair_resamples_no_scene_again(spark, tmp_path, monkeypatch):
    inputs, given = scenes(spark, LISTED), blank(spark, 1577872800.0)  # as old as the first scene
    archive = SceneArchive(spark, f"{tmp_path}/archive")
    listed = seasons.arrived_scenes(inputs)
    archive.add(listed.select("path", "scene_id", "ts"), inputs.pixels)
    store = StateStore(spark, f"{tmp_path}/state")

    def repaired(folder, seen=None):
        fixed = StateStore(spark, f"{tmp_path}/{folder}")
        rows = seasons.repair(spark, inputs, listed, given, store, fixed, GRID, seen).collect()
        return sorted(map(tuple, rows)), drawn(fixed.read_pixels(fixed.current()))

    # The second time all runs are finished; what their scenes see is still left for the repair.
    for n in range(2):
        seasons.replay(spark, archive, inputs.lat, inputs.lon, listed, given, store, GRID, f"{tmp_path}/seen-{n}")
    assert store.current().version == 2
    wanted = repaired("resampled")
    assert [r[4:] for r in wanted[0]] == [(True, 3, 3), (False, 4, 0), (False, 1, 0)]
    monkeypatch.setattr(seasons, "scene_observations", None)
    for n in range(2):
        assert repaired(f"known-{n}", seasons.read_seen(spark, f"{tmp_path}/seen-{n}")) == wanted


def test_archive_grows_only_and_prunes(spark, tmp_path):
    inputs = scenes(spark, LISTED)
    archive = SceneArchive(spark, str(tmp_path))
    assert archive.by_day().count() == 0
    valid = sc.valid_scenes(inputs.files, inputs.pixels, inputs.lat, inputs.lon)
    twice = inputs.pixels.unionByName(inputs.pixels)
    assert archive.add(valid.where("path like '%20200101%'"), twice) == 1
    assert archive.add(valid, twice) == 3
    assert archive.add(valid, twice) == 0
    assert {r["day"].day: (r["scenes"], r["pixels"]) for r in archive.by_day().collect()} == {d: (1, 48) for d in (1, 2, 3, 6)}
    # A stopped run leaves pixels without a list of scenes; they do not count.
    inputs.pixels.selectExpr("*", "date'2020-01-01' day").write.partitionBy("day").parquet(f"{tmp_path}/pixels/batch=stopped")
    assert archive.pixels().count() == 4 * 48
    some = archive.pixels(1577959200.0, 1578045600.0)
    assert sorted(f.split("day=")[1][:10] for f in some.inputFiles()) != [] and some.count() == 2 * 48
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan.split("PartitionFilters")[1].split("]")[0]

    given = blank(spark, 1577872800.0)
    one = jobs.fold_archived(spark, archive, inputs.lat, inputs.lon, given, None, GRID, "20200103")
    two = jobs.fold_job(spark, inputs, given, None, GRID, "20200103")
    assert one.applied == two.applied == 2 and drawn(one.state) == drawn(two.state)


def test_known_cells_are_laid_over_the_state_as_they_are(spark, monkeypatch):
    monkeypatch.setattr(jobs, "scene_list", None)  # the scenes are listed already
    chosen = spark.createDataFrame([("a.nc", "a", 1.0, 1)], "path string, scene_id string, ts double, rank int")
    seen = spark.createDataFrame([(0, 0, 1), (0, 2, -1)], "y int, x int, v tinyint")
    r = jobs.apply_scenes(spark, None, blank(spark), chosen, None, GRID, seen=seen)
    assert (r.applied, r.manifest.state_ts, drawn(r.state)[0]) == (1, 1.0, "#?.?????")
