"""Saved states: broken ones are refused, and a stopped write can be repeated."""

import os

import pytest

from rasterfold.grid import ALPS_300M
from rasterfold.plans import jobs
from rasterfold.sinks.store import StateStore
from rasterfold.sources.state import DamagedStateError, GridMismatchError, StateMissingError, blank_state

SIZE = (ALPS_300M.grid_id, ALPS_300M.nx, ALPS_300M.ny)


def save(spark, folder, pixels, rows):
    pixels.write.parquet(f"{folder}/pixels")
    spark.createDataFrame(rows, "grid_id string, nx int, ny int, state_ts double").write.parquet(f"{folder}/manifest")
    return f"{folder}/pixels", f"{folder}/manifest"


def test_broken_states_are_refused(spark, tmp_path):
    good = blank_state(spark, ALPS_300M)
    one = good.where("y = 0 and x = 0")
    row = (*SIZE, 1.0)
    cases = {
        "value": (good.selectExpr("y", "x", "cast(if(x = 3 and y = 3, 7, v) as tinyint) v"), [row], DamagedStateError),
        "missing": (good.where("y != 0 or x != 0"), [row], DamagedStateError),
        "repeated": (good.unionByName(one), [row], DamagedStateError),
        "two-rows": (good, [row, row], DamagedStateError),
        "grid": (good, [("other", 3, 4, 1.0)], GridMismatchError),
    }
    for name, (pixels, rows, error) in cases.items():
        paths = save(spark, f"{tmp_path}/{name}", pixels, rows)
        with pytest.raises(error):
            jobs.load_state(spark, *paths, allow_blank=True)
    gone = [f"{tmp_path}/none/{p}" for p in ("pixels", "manifest")]
    with pytest.raises(StateMissingError):
        jobs.load_state(spark, *gone)
    assert jobs.load_state(spark, *gone, allow_blank=True).manifest.state_ts is None


def test_a_stopped_manifest_write_can_be_repeated(spark, tmp_path):
    store = StateStore(spark, str(tmp_path))
    os.makedirs(f"{tmp_path}/manifest/version=1/_temporary/0")
    pixels = spark.createDataFrame([(0, 0, 1)], "y int, x int, v tinyint")
    assert store.current() is None
    store.write_version(pixels, *SIZE, 5.0, 0)
    assert store.current().version == 1 and store.manifests().count() == 1
    with pytest.raises(FileExistsError):
        store.write_version(pixels, *SIZE, 5.0, 0)
    store.write_version(pixels, *SIZE, 6.0, 1)
    assert store.before(2).state_ts == 5.0
