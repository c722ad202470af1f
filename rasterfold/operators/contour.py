"""Outlines of snow patches: marching squares as relational work.

Segments. Every patch cell adds one bit to each of the four 2x2 quads it is a
corner of; summing the bits per (patch, quad) gives the marching-squares
case, and a 16-row case table turns each case into directed segments between
edge midpoints. Coordinates are doubled so they stay integers. Saddle cases
keep diagonal cells apart, as 4-neighbour patches require.

Rings. Within a patch every segment start is unique, so "next segment" is a
pointer. Rings are the cycles of that pointer. They are found by pointer
doubling: after k rounds each segment knows the segment 2^k steps ahead, the
smallest start key within those 2^k steps and where it first occurs. Once 2^k
reaches the patch's segment count, the smallest key is the ring's name and
its offset gives each point's place in the ring. Patches drop out of the
iteration as soon as they are done, so only the largest patches take many
rounds, and no task ever holds a whole ring or patch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rasterfold.grid import Grid
from rasterfold.session import checkpoint_dir

# Edge midpoints of quad (qy, qx) as offsets from (2qx, 2qy), in doubled (x, y).
MIDPOINTS = {"T": (1, 0), "R": (2, 1), "B": (1, 2), "L": (0, 1)}

# Directed segments per marching-squares case; case bits are 1 top-left,
# 2 top-right, 4 bottom-right, 8 bottom-left cell of the quad.
CASE_SEGMENTS = {
    1: ["LT"],
    2: ["TR"],
    3: ["LR"],
    4: ["RB"],
    5: ["LT", "RB"],
    6: ["TB"],
    7: ["LB"],
    8: ["BL"],
    9: ["BT"],
    10: ["TR", "BL"],
    11: ["BR"],
    12: ["RL"],
    13: ["RT"],
    14: ["TL"],
}


def case_table(spark: SparkSession) -> DataFrame:
    rows = []
    for case, segs in CASE_SEGMENTS.items():
        for s in segs:
            (ax, ay), (bx, by) = MIDPOINTS[s[0]], MIDPOINTS[s[1]]
            rows.append((case, ax, ay, bx, by))
    return spark.createDataFrame(rows, "case int, ax int, ay int, bx int, by int")


def quad_cases(labels: DataFrame) -> DataFrame:
    """comp, qy, qx, case: the marching-squares case of every quad touching a patch."""
    y, x = F.col("y"), F.col("x")

    def corner(qy, qx, bit):
        return F.named_struct(F.lit("qy"), qy, F.lit("qx"), qx, F.lit("bit"), F.lit(bit))

    contrib = labels.select(
        "comp",
        F.inline(
            F.array(
                corner(y, x, 1),
                corner(y, x - 1, 2),
                corner(y - 1, x - 1, 4),
                corner(y - 1, x, 8),
            )
        ),
    )
    return contrib.groupBy("comp", "qy", "qx").agg(F.sum("bit").cast("int").alias("case"))


def case_area(case: Column) -> Column:
    """Area of a unit quad inside the 0.5 level line for a case.

    One corner cuts a triangle of 1/8, two adjacent corners half the quad,
    three corners all but 1/8, a saddle (diagonal corners, kept apart) two
    triangles, four corners the whole quad.
    """
    return (
        F.when(case == 15, F.lit(1.0))
        .when(case.isin(7, 11, 13, 14), F.lit(0.875))
        .when(case.isin(3, 6, 9, 12), F.lit(0.5))
        .when(case.isin(5, 10), F.lit(0.25))
        .otherwise(F.lit(0.125))
    )


def segments(labels: DataFrame) -> DataFrame:
    """comp, qy, qx, x0, y0, x1, y1: directed outline segments in doubled coordinates."""
    quads = quad_cases(labels).where(F.col("case") != 15)
    cases = F.broadcast(case_table(labels.sparkSession))
    j = quads.join(cases, "case")
    return j.select(
        "comp",
        "qy",
        "qx",
        (2 * F.col("qx") + F.col("ax")).alias("x0"),
        (2 * F.col("qy") + F.col("ay")).alias("y0"),
        (2 * F.col("qx") + F.col("bx")).alias("x1"),
        (2 * F.col("qy") + F.col("by")).alias("y1"),
    )


def _point_key(x, y, width: int):
    """Order-preserving key of a doubled point: smaller y first, then smaller x."""
    kw = 2 * width + 8
    return (y + 2).cast("long") * kw + (x + 2).cast("long")


def ring_members(segs: DataFrame, width: int) -> DataFrame:
    """comp, ring_key, seq, L, x0, y0, x1, y1: each segment's ring and place in it.

    ring_key is the smallest start key on the ring (its smallest (y, x) point);
    seq counts steps from that point along the ring direction.
    """
    spark = segs.sparkSession
    checkpoint_dir(spark)
    s = segs.select(
        "comp", "x0", "y0", "x1", "y1",
        _point_key(F.col("x0"), F.col("y0"), width).alias("sk"),
        _point_key(F.col("x1"), F.col("y1"), width).alias("nxt"),
    )
    n = s.groupBy("comp").agg(F.count("*").alias("n"))
    active = s.join(n, "comp").select(
        "comp", "x0", "y0", "x1", "y1", "sk", "nxt", "n",
        F.col("sk").alias("mn"), F.lit(0).cast("long").alias("off"),
    ).checkpoint(eager=True)
    # The largest patch fixes the number of doubling rounds in advance, so a
    # round costs one job: the join and its checkpoint. A patch leaves the
    # iteration once the span covers it; its rows are read from the
    # checkpointed table of that round.
    largest = active.agg(F.max("n")).first()[0] or 0
    done = []
    span = 1
    while True:
        done.append(active.where(F.col("n") <= span))
        if span >= largest:
            break
        active = active.where(F.col("n") > span)
        ahead = active.select(
            "comp",
            F.col("sk").alias("nxt"),
            F.col("nxt").alias("_nxt"),
            F.col("mn").alias("_mn"),
            F.col("off").alias("_off"),
        )
        active = active.join(ahead, ["comp", "nxt"]).select(
            "comp", "x0", "y0", "x1", "y1", "sk",
            F.col("_nxt").alias("nxt"),
            "n",
            F.least("mn", "_mn").alias("mn"),
            F.when(F.col("mn") <= F.col("_mn"), F.col("off")).otherwise(F.lit(span) + F.col("_off")).alias("off"),
        ).checkpoint(eager=True)
        span *= 2
    members = done[0]
    for d in done[1:]:
        members = members.unionByName(d)
    # One table again: later steps read the members several times, and a
    # union of every round's checkpoint under each read multiplies the plan.
    members = members.select(
        "comp", "x0", "y0", "x1", "y1", F.col("mn").alias("ring_key"), "off"
    ).checkpoint(eager=True)
    lengths = members.groupBy("comp", "ring_key").agg(F.count("*").alias("L"))
    m = members.join(lengths, ["comp", "ring_key"])
    seq = ((F.col("L") - F.col("off")) % F.col("L")).cast("int")
    return m.select("comp", "ring_key", seq.alias("seq"), "L", "x0", "y0", "x1", "y1")


def ring_table(members: DataFrame) -> DataFrame:
    """comp, ring_key, ring, L, area2, cells2: one row per ring; ring 0 is the outer ring.

    area2 is the shoelace sum in doubled coordinates (8 x signed area). With
    rows counted downwards, outer rings come out negative and holes positive.
    cells2 is twice the number of cells inside the ring (negative for a hole):
    each segment that starts on a vertical line through cell centres crosses
    that column once, and the crossings' heights differ by the cells between.
    """
    rings = members.groupBy("comp", "ring_key").agg(
        F.first("L").alias("L"),
        F.sum(F.col("x0") * F.col("y1") - F.col("x1") * F.col("y0")).alias("area2"),
        F.sum(F.when(F.col("x0") % 2 == 0, F.signum(F.col("x1") - F.col("x0")) * F.col("y0")).otherwise(0)).alias("cells2"),
    )
    w = Window.partitionBy("comp").orderBy((F.col("area2") < 0).desc(), F.col("ring_key"))
    return rings.withColumn("ring", (F.row_number().over(w) - 1).cast("int"))


def ring_points(members: DataFrame, rings: DataFrame) -> DataFrame:
    """comp, ring, seq, x, y: closed point sequences in grid index coordinates.

    Each ring starts at its smallest (y, x) point and repeats it at the end.
    """
    m = members.join(rings.select("comp", "ring_key", "ring"), ["comp", "ring_key"])
    pts = m.select(
        "comp", "ring", "seq", (F.col("x0") / 2.0).alias("x"), (F.col("y0") / 2.0).alias("y")
    )
    closing = m.where(F.col("seq") == 0).select(
        "comp", "ring", F.col("L").cast("int").alias("seq"),
        (F.col("x0") / 2.0).alias("x"), (F.col("y0") / 2.0).alias("y"),
    )
    return pts.unionByName(closing)


def ring_summary(rings: DataFrame) -> DataFrame:
    """Per patch: rings, holes, segments and the cells its rings enclose (holes subtracted)."""
    return rings.groupBy("comp").agg(
        F.count("*").alias("rings"),
        (F.count("*") - 1).alias("holes"),
        F.sum("L").alias("segments"),
        (F.sum("cells2") / 2.0).alias("area"),
    )


def area_check(labels: DataFrame, rings: DataFrame) -> DataFrame:
    """Per patch: cells, area enclosed by its rings, area summed over its quads, and whether they agree.

    The two areas are computed independently (shoelace sums over the traced
    rings against a per-quad table), so a ring that failed to close or was
    assigned to the wrong patch shows up as a mismatch.
    """
    cells = labels.groupBy("comp").agg(F.count("*").alias("cells"))
    quads = quad_cases(labels).groupBy("comp").agg(F.sum(case_area(F.col("case"))).alias("quad_area"))
    traced = rings.groupBy("comp").agg(F.count("*").alias("rings"), (-F.sum("area2") / 8.0).alias("ring_area"))
    j = cells.join(quads, "comp", "left").join(traced, "comp", "left")
    same = F.coalesce(F.abs(F.col("ring_area") - F.col("quad_area")) < F.lit(1e-6), F.lit(False))
    return j.select("comp", "cells", "rings", "ring_area", "quad_area", same.alias("equal"))


def clean_rings(points: DataFrame, deviation: float = 0.1) -> DataFrame:
    """Drop inner points within `deviation` (both axes) of their original neighbours' midpoint.

    Neighbours are found by equi-joins on (comp, ring, seq +- 1), so a long
    ring is spread over all tasks instead of one window partition. Ring ends
    are kept and seq keeps its gaps, which preserves the order.
    """
    prev = points.select(
        "comp", "ring", (F.col("seq") + 1).alias("seq"), F.col("x").alias("px"), F.col("y").alias("py")
    )
    nxt = points.select(
        "comp", "ring", (F.col("seq") - 1).alias("seq"), F.col("x").alias("nx_"), F.col("y").alias("ny_")
    )
    j = points.join(prev, ["comp", "ring", "seq"], "left").join(nxt, ["comp", "ring", "seq"], "left")
    keep = (
        F.col("px").isNull()
        | F.col("nx_").isNull()
        | (F.abs((F.col("px") + F.col("nx_")) * 0.5 - F.col("x")) > deviation)
        | (F.abs((F.col("py") + F.col("ny_")) * 0.5 - F.col("y")) > deviation)
    )
    return j.where(keep).select("comp", "ring", "seq", "x", "y")


def to_lonlat(points: DataFrame, grid: Grid) -> DataFrame:
    """comp, ring, seq, lon, lat: index coordinates on the outline scale, 6 decimals."""
    return points.select(
        "comp",
        "ring",
        "seq",
        F.round(grid.cell_lon(F.col("x")), 6).alias("lon"),
        F.round(grid.cell_lat(F.col("y")), 6).alias("lat"),
    )


def outlines(labels: DataFrame, width: int):
    """(members, rings, points) for labelled snow cells."""
    members = ring_members(segments(labels), width)
    rings = ring_table(members)
    # The clean-up reads the points three times (point, previous, next).
    return members, rings, ring_points(members, rings).checkpoint(eager=True)
