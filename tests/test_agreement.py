"""Images against the saved state, and a state restored from outlines."""

from rasterfold.plans import queries as q
from rasterfold.sources import rgba


def test_agreement_counts_by_hand(spark, raster):
    state = raster(["##..", "??#."])
    images = spark.createDataFrame([("a",), ("off",), ("new",)], "image_id string")
    seen = [("a", 0, 0, 1), ("a", 0, 1, -1), ("a", 0, 2, 1), ("a", 0, 3, -1), ("a", 1, 0, 1), ("a", 1, 2, 1), ("new", 1, 1, -1)]
    on_grid = spark.createDataFrame(seen, "image_id string, y int, x int, v tinyint")
    got = {r[0]: tuple(r[1:]) for r in rgba.agreement(images, on_grid, state).collect()}
    assert got == {"a": (2, 1, 1, 1, 1, 0.6), "off": (0, 0, 0, 0, 0, None), "new": (0, 0, 0, 0, 1, None)}


def test_restored_state_is_made_of_outlines_and_scenes(spark, small_dir):
    rows = q.state_restore(spark, small_dir).groupBy("source", "v").count().collect()
    cells = {(r["source"], r["v"]): r["count"] for r in rows}
    assert sum(cells.values()) == 814 * 1267
    assert set(cells) <= {("scene", 1), ("scene", -1), ("outline", 1), (None, 0)}
    assert cells["outline", 1] > 0 and cells["scene", 1] > 0
