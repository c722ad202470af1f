"""Update runs that stop between two writes are finished by the next run, once."""

import json
import os

import pytest
from tiny import GRID, blank, drawn, scenes

from rasterfold.plans import jobs
from rasterfold.sinks import catalog as cat
from rasterfold.sinks import geojson
from rasterfold.sinks.store import StateStore

URL = "https://maps.example.invalid/"
MAP = ["##......", "##......", "........", "....###.", "....#.#.", "....###."]


class Stopped(Exception):
    pass


def run(spark, root, inputs):
    old = spark.createDataFrame([(4, 1.0, URL + "old.json")], "id long, datetime double, url string")
    return jobs.update_run(spark, inputs, blank(spark), old, str(root), GRID, base_url=URL).first()


def result(root):
    """The catalog document and all outline files."""
    web = f"{root}/geojson"
    return {f: json.load(open(f"{web}/{f}")) for f in sorted(os.listdir(web)) if f.endswith(".json")}


def test_stops_between_writes_lose_and_repeat_nothing(spark, tmp_path, monkeypatch):
    inputs = scenes(spark, {"20200101T100000": ("2020-01-01", MAP)})
    whole = run(spark, tmp_path / "whole", inputs)
    assert (whole["message"], whole["features"], whole["catalog_id"]) == ("folded, published", 2, 5)
    want = result(tmp_path / "whole")
    assert [e["id"] for e in want["catalog-1.json"]["data"]] == [4, 5]

    def stop(*args, **kwargs):
        raise Stopped

    # The first write that no longer happens: outline file, catalog version, catalog document.
    for k, (owner, name) in enumerate([(geojson, "write_feature_collection"), (cat.CatalogStore, "write"), (cat, "write_catalog_json")]):
        root = tmp_path / f"stopped-{k}"
        with monkeypatch.context() as m:
            m.setattr(owner, name, stop)
            with pytest.raises(Stopped):
                run(spark, root, inputs)
        again = run(spark, root, inputs)
        assert (again["applied"], again["version"]) == (0, 1)
        assert result(root) == want
    assert run(spark, root, inputs)["message"] == "no new scene, nothing published"
    assert result(root) == want


def test_publications_add_up_and_saved_states_are_checked(spark, tmp_path):
    first = scenes(spark, {"20200101T100000": ("2020-01-01", MAP)})
    both = scenes(spark, {"20200101T100000": ("2020-01-01", MAP), "20200102T100000": ("2020-01-02", ["?" * 8] * 5 + ["#" * 8])})
    assert run(spark, tmp_path, first)["catalog_id"] == 5
    assert run(spark, tmp_path, both)["catalog_id"] == 6
    store = StateStore(spark, f"{tmp_path}/state")
    assert drawn(store.read_pixels(store.current())) == MAP[:5] + ["#" * 8]
    store.write_version(store.read_pixels(store.current()).where("x > 0"), GRID.grid_id, GRID.nx, GRID.ny, 1.0, 2)
    with pytest.raises(jobs.DamagedStateError):
        run(spark, tmp_path, both)
