"""Pixels and listing rows in any order of arrival give what one batch of all gives."""

import random

import pytest
from pyspark.sql import functions as F
from test_streaming import build

from rasterfold.operators import resample
from rasterfold.sources import scenes as sc
from rasterfold.sources.state import Manifest
from rasterfold.streaming.pairing import ScenePairing, run_pairing_stream


def batches(files, pixels, n, seed):
    """Rows of both inputs dealt at random to `n` batches, some of them twice."""
    both = files.select(F.struct("*").alias("file")).unionByName(pixels.select(F.struct("*").alias("pixel")), allowMissingColumns=True)
    rnd, rows = random.Random(seed), both.collect()
    parts = [[] for _ in range(n)]
    for row in rows + rows[::5]:
        parts[rnd.randrange(n)].append(row)
    return [files.sparkSession.createDataFrame(p, both.schema) for p in parts]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_any_order_and_a_repeated_batch(spark, tmp_path):
    files, pixels, _, _ = build(spark, n_scenes=5)[:4]
    ids = sorted(r[0] for r in pixels.select("scene_id").distinct().collect())
    files = files.where(~F.col("path").contains(ids[0])).unionByName(
        spark.createDataFrame([("b/only_listed.nc", 1), ("b/other.txt", 1)], "path string, size_bytes long").withColumn("modified", F.lit("2020-01-01").cast("timestamp_ntz"))
    )
    whole = ScenePairing(spark, str(tmp_path / "whole"))
    whole(batches(files, pixels, 1, 0)[0], 0)
    want = rows(whole.summary())
    assert {r[0]: r[-1] for r in want} == {ids[0]: "no_listing", "only_listed": "no_pixels"} | {i: "ready" for i in ids[1:]}
    counts = {(r["scene_id"], r["v"]): r["n"] for r in sc.scene_value_histogram(sc.classify_pixels(pixels)).collect()}
    for scene_id, _, n, snow, unknown, nosnow, _ in want:
        assert (snow, unknown, nosnow) == tuple(counts.get((scene_id, v), 0) for v in (1, 0, -1)) and n == snow + unknown + nosnow

    parts = ScenePairing(spark, str(tmp_path / "parts"))
    for k, batch in enumerate(batches(files, pixels, 3, 1)):
        if k == 1:  # stopped just before the commit, then repeated
            def stop(*_):
                raise RuntimeError("stopped")

            parts.then = stop
            with pytest.raises(RuntimeError):
                parts(batch, k)
            parts = ScenePairing(spark, str(tmp_path / "parts"))
        parts(batch, k)
        parts(batch, k)
    assert rows(parts.summary()) == want
    listed = pixels.where(F.col("scene_id") != ids[0]).distinct()
    assert rows(parts.released().select(*pixels.columns)) == rows(listed)
