"""Connected patches of a raster mask with 4-neighbour connectivity.

1. Runs: consecutive mask cells of one row form a run (gaps and islands:
   x - row_number() is constant along a run). A window partitioned by row keeps
   each task's work to one raster row.
2. Edges: two runs touch when a cell of one lies directly above a cell of the
   other. That is an equi-join of the cell table with itself shifted by one row,
   so no pairs of runs are ever enumerated per row.
3. Components of the run graph by alternating large-star and small-star
   rounds (Kiveris et al., "Connected Components in MapReduce and Beyond",
   2014). Each round is two grouped operations; the edge table is written to
   the checkpoint folder every round so the plan stays short and a lost
   executor only repeats the current round.

A run is named by the cell index y * width + x of its first cell, and so is a
patch by its smallest run; the label is therefore the smallest cell index of
the patch, independent of row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.session import checkpoint_dir


def cell_runs(cells: DataFrame, width: int) -> DataFrame:
    """y, x, rid for every mask cell; rid = y * width + first x of the cell's run."""
    w = Window.partitionBy("y").orderBy("x")
    g = cells.select("y", "x").withColumn("_g", F.col("x") - F.row_number().over(w))
    wr = Window.partitionBy("y", "_g")
    return g.select(
        "y", "x", (F.col("y").cast("long") * width + F.min("x").over(wr)).alias("rid")
    )


def run_edges(runs: DataFrame) -> DataFrame:
    """Undirected edges (a, b), a < b, between runs of neighbouring rows."""
    up = runs.select((F.col("y") + 1).alias("y"), "x", F.col("rid").alias("a"))
    down = runs.select("y", "x", F.col("rid").alias("b"))
    e = up.join(down, ["y", "x"]).select("a", "b")
    return e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _smaller_min(e: DataFrame) -> DataFrame:
    """u, m: for every vertex with a smaller neighbour, the smallest neighbour.

    Edges are stored with a < b, so the smaller neighbours of b are exactly
    the a's of its edges. A grouped min is combined on the map side, so a hub
    vertex with millions of edges costs one partial row per task, not one task.
    """
    return e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))


def _normalised(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest member of N(u) and u.

    The larger neighbours of u are the b's of edges (u, b); the smallest of
    N(u) and u is u's smallest smaller neighbour, or u itself.
    """
    m = _smaller_min(e)
    j = e.join(m, e["a"] == m["u"], "left")
    out = j.select(F.col("b").alias("a"), F.coalesce(F.col("m"), F.col("a")).alias("b"))
    # No distinct here: repeated edges do not change the small-star step, which dedupes.
    return _normalised(out)


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = _smaller_min(e)
    nbrs = e.join(m, e["b"] == m["u"]).select("a", F.col("m").alias("b"))
    self_ = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalised(nbrs.unionByName(self_)).distinct()


def _signature(e: DataFrame):
    r = e.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return (r["n"], r["h"])


def component_roots(edges: DataFrame) -> DataFrame:
    """v, comp for every vertex with an edge; comp = smallest vertex of its component."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.checkpoint(eager=True)
    sig = _signature(e)
    before = None
    while sig != before:
        e = _small_star(_large_star(e)).checkpoint(eager=True)
        before, sig = sig, _signature(e)
    # After convergence every component is a star around its smallest vertex.
    leaves = e.select(F.col("b").alias("v"), F.col("a").alias("comp"))
    centres = e.select(F.col("a").alias("v"), F.col("a").alias("comp")).distinct()
    return leaves.unionByName(centres)


def label_runs(cells: DataFrame, width: int) -> DataFrame:
    """y, x, rid, comp for every mask cell."""
    runs = cell_runs(cells, width).checkpoint(eager=True)
    roots = component_roots(run_edges(runs))
    j = runs.join(roots.withColumnRenamed("v", "rid"), "rid", "left")
    return j.select("y", "x", "rid", F.coalesce(F.col("comp"), F.col("rid")).alias("comp"))


def label_cells(cells: DataFrame, width: int) -> DataFrame:
    """y, x, comp: 4-neighbour patches of a mask given as distinct (y, x) cells."""
    return label_runs(cells, width).select("y", "x", "comp")
