"""Update runs and publishing: runs continue, documents are real files, refusals write nothing."""

import json
import os

import pytest

from rasterfold.grid import ALPS_300M
from rasterfold.plans import jobs
from rasterfold.sinks.catalog import CatalogStore, new_entries
from rasterfold.sinks.document import write_document
from rasterfold.sinks.store import StateStore
from rasterfold.sources.state import Manifest, blank_state
from rasterfold.streaming import publish as sp
from test_streaming import build
from tiny import GRID

G = ALPS_300M
URL = "https://maps.example.invalid/"


@pytest.fixture
def features(spark):
    return spark.createDataFrame([(5, '{"n":5}'), (2, '{"n":2}')], "comp long, feature string")


def entries(spark, n):
    rows = [(i, float(i), f"{URL}{i}.json") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "id long, datetime double, url string")


def test_document_is_one_file_and_never_replaced(spark, tmp_path):
    path = f"{tmp_path}/a.json"
    for _ in range(2):
        write_document(spark.createDataFrame([("one",)], "value string").coalesce(1), path)
    with pytest.raises(FileExistsError):
        write_document(spark.createDataFrame([("two",)], "value string").coalesce(1), path)
    assert open(path).read() == "one\n"
    assert [f for f in os.listdir(tmp_path) if not f.startswith(".")] == ["a.json"]


def test_published_documents_stand_at_their_urls(spark, tmp_path, features):
    store = CatalogStore(spark, f"{tmp_path}/catalog")
    os.makedirs(f"{tmp_path}/catalog/version=1/_temporary/0")  # left by a stopped write
    p = jobs.publish(spark, features, 0.0, entries(spark, 2), store, f"{tmp_path}/web", URL, updated=True)
    assert p.url == URL + "snowmap_19700101_0000.json"
    outline = json.load(open(f"{tmp_path}/web/{p.url.removeprefix(URL)}"))
    assert outline == {"type": "FeatureCollection", "features": [{"n": 2}, {"n": 5}]}
    document = json.load(open(p.document))
    assert (document["version"], document["bucket"], [e["id"] for e in document["data"]]) == ("0.1", URL, [1, 2, 3])
    assert sorted(r["id"] for r in p.catalog.collect()) == [1, 2, 3]


def test_wipe_backs_up_and_survives_an_unreadable_catalog(spark, tmp_path, features):
    def wipe(old):
        store = CatalogStore(spark, f"{tmp_path}/catalog")
        return jobs.publish(
            spark, features, 0.0, old, store, f"{tmp_path}/web", URL, updated=True, wipe=True, backup_root=f"{tmp_path}/old"
        )

    for n in (2, 3):
        assert [r["id"] for r in wipe(entries(spark, n)).catalog.collect()] == [1]
    assert [spark.read.parquet(f"{tmp_path}/old/backup-{k}").count() for k in (1, 2)] == [2, 3]
    os.makedirs(f"{tmp_path}/broken")
    open(f"{tmp_path}/broken/part-0.parquet", "w").write("not a table")
    for path in (f"{tmp_path}/missing", f"{tmp_path}/broken"):
        old = jobs.readable(lambda: spark.read.schema("id long, datetime double, url string").parquet(path))
        assert old is None
    assert [r["id"] for r in wipe(old).catalog.collect()] == [1]
    assert sorted(os.listdir(f"{tmp_path}/old")) == ["backup-1", "backup-2"]


def test_refused_publication_writes_nothing(spark, tmp_path, features):
    store = CatalogStore(spark, f"{tmp_path}/catalog")
    args = (spark, features, 0.0, entries(spark, 1), store, f"{tmp_path}/web", URL)
    with pytest.raises(jobs.NoUpdateError):
        jobs.publish(*args, updated=False)
    with pytest.raises(ValueError):
        jobs.publish(spark, None, *args[2:], updated=True)
    assert os.listdir(tmp_path) == []
    jobs.publish(*args, updated=False, allow_without_update=True)


def test_update_runs_continue_from_each_other(spark, tmp_path):
    files, pixels, lat, lon = build(spark)
    early = files.where("path not like '%20200115%'")
    state = jobs.StateInput(
        blank_state(spark, G),
        Manifest(G.grid_id, G.nx, G.ny, None),
    )
    catalog = new_entries(spark, []).selectExpr("position id", "datetime", "url")
    rows = []
    for listed in (early, files, files):
        inputs = jobs.SceneInputs(listed, pixels, lat, lon)
        rows.append(jobs.update_run(spark, inputs, state, catalog, str(tmp_path), base_url=URL).first())
    assert [(r["applied"], r["version"], r["catalog_id"]) for r in rows] == [(4, 1, 1), (2, 2, 2), (0, 2, None)]
    assert CatalogStore(spark, f"{tmp_path}/catalog").read().count() == 2


def test_each_dry_run_has_its_own_folder(spark, small_dir):
    from rasterfold import session
    from rasterfold.plans import queries as q

    first, second = (sorted(map(tuple, q.dry_run_publish(spark, small_dir).collect())) for _ in range(2))
    assert first == second
    folder = session.lasting_dir(spark, "publish", small_dir)
    assert sorted(os.listdir(folder)) == ["dry-run-1", "dry-run-2"]


def test_batches_left_by_a_stream_are_published_together(spark, tmp_path):
    store, live = StateStore(spark, f"{tmp_path}/state"), CatalogStore(spark, f"{tmp_path}/catalog")
    blank = blank_state(spark, GRID)

    def publish():
        sp.publish_batches(spark, store, blank, entries(spark, 2), live, f"{tmp_path}/web", URL, GRID)
        return sorted((r["id"], r["url"].removeprefix(URL).split("/")[0]) for r in live.read().collect())

    # The second of the made-up batches leaves the raster as it is.
    for batch, snow in enumerate(("x < 2", "x < 2", "x < 4", "x = 7")):
        pixels = blank.selectExpr("y", "x", f"cast(if({snow}, 1, -1) as tinyint) v")
        store.write_version(pixels, GRID.grid_id, GRID.nx, GRID.ny, 0.0, batch, batch_id=batch)
        if batch == 2:
            assert publish()[2:] == [(3, "batch-0"), (4, "batch-2")]
    for _ in range(2):
        assert publish()[2:] == [(3, "batch-0"), (4, "batch-2"), (5, "batch-3")]
    assert live.current_version() == 4
