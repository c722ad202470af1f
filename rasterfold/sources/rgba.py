"""Classified RGBA images: palette decoding, quarantine and corner axes.

The images use three colours: opaque white is snow, opaque black no snow,
fully transparent black no data. The output uses the raster encoding (snow 1,
no data 0 as unknown, no snow -1), rows and columns as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Palette of the classified images: (r, g, b, a) -> value in the raster encoding
# (snow 1, no snow -1, no data 0 as unknown).
PALETTE = {
    (255, 255, 255, 255): 1,
    (0, 0, 0, 255): -1,
    (0, 0, 0, 0): 0,
}

# The images' own encoding of the same colours: snow 1, no snow 0, no data -1.
IMAGE_ENCODING = {1: 1, -1: 0, 0: -1}

CORNERS = ("upper_left", "lower_left", "upper_right", "lower_right")


def _palette_value():
    c = None
    for (r, g, b, a), v in PALETTE.items():
        cond = (F.col("r") == r) & (F.col("g") == g) & (F.col("b") == b) & (F.col("a") == a)
        c = F.when(cond, F.lit(v)) if c is None else c.when(cond, F.lit(v))
    return c.cast("tinyint")


def with_palette_value(rgba: DataFrame) -> DataFrame:
    return rgba.withColumn("v", _palette_value())


def classify(rgba: DataFrame, encoding: str = "raster") -> DataFrame:
    """image_id, y, x, v for in-palette pixels.

    encoding "raster" gives the state raster's values (no snow -1, no data 0);
    "image" keeps the images' own values (no snow 0, no data -1).
    """
    if encoding not in ("raster", "image"):
        raise ValueError("encoding must be 'raster' or 'image'")
    out = with_palette_value(rgba).where(F.col("v").isNotNull())
    if encoding == "image":
        recode = None
        for raster_v, image_v in IMAGE_ENCODING.items():
            cond = F.col("v") == raster_v
            recode = F.when(cond, F.lit(image_v)) if recode is None else recode.when(cond, F.lit(image_v))
        out = out.withColumn("v", recode.cast("tinyint"))
    return out.select("image_id", "y", "x", "v")


def quarantine(rgba: DataFrame) -> DataFrame:
    """Pixels whose colour is outside the palette, as stored."""
    return with_palette_value(rgba).where(F.col("v").isNull()).select("image_id", "y", "x", "r", "g", "b", "a")


def value_histogram(rgba: DataFrame) -> DataFrame:
    """Per image: snow, no snow, no data and off-palette pixel counts."""
    v = with_palette_value(rgba)
    return v.groupBy("image_id").agg(
        F.count_if(F.col("v") == 1).alias("snow"),
        F.count_if(F.col("v") == -1).alias("nosnow"),
        F.count_if(F.col("v") == 0).alias("nodata"),
        F.count_if(F.col("v").isNull()).alias("invalid"),
    )


def corner_table(corners: DataFrame, rgba: DataFrame) -> DataFrame:
    """Per image: the four corners, the image size and whether the corners are axis aligned."""
    def pick(name: str, c: str):
        return F.max(F.when(F.col("corner") == name, F.col(c))).alias(f"{name}_{c}")

    wide = corners.groupBy("image_id").agg(*[pick(n, c) for n in CORNERS for c in ("lon", "lat")])
    size = rgba.groupBy("image_id").agg((F.max("x") + 1).alias("w"), (F.max("y") + 1).alias("h"))
    j = wide.join(size, "image_id")
    aligned = F.coalesce(
        (F.col("upper_left_lat") == F.col("upper_right_lat"))
        & (F.col("lower_left_lat") == F.col("lower_right_lat"))
        & (F.col("upper_left_lon") == F.col("lower_left_lon"))
        & (F.col("upper_right_lon") == F.col("lower_right_lon")),
        F.lit(False),
    )
    return j.withColumn("aligned", aligned)


def corner_axes(table: DataFrame) -> DataFrame:
    """image_id, axis, idx, coord: linear axes between the corners of aligned images."""
    a = table.where("aligned")
    lon = a.select(
        "image_id",
        F.lit("lon").alias("axis"),
        F.explode(F.sequence(F.lit(0), F.col("w") - 1)).alias("idx"),
        F.col("upper_left_lon").alias("c0"),
        F.col("upper_right_lon").alias("c1"),
        F.col("w").alias("n"),
    )
    lat = a.select(
        "image_id",
        F.lit("lat").alias("axis"),
        F.explode(F.sequence(F.lit(0), F.col("h") - 1)).alias("idx"),
        F.col("upper_left_lat").alias("c0"),
        F.col("lower_left_lat").alias("c1"),
        F.col("h").alias("n"),
    )
    both = lon.unionByName(lat)
    coord = F.when(
        F.col("n") > 1, F.col("c0") + F.col("idx") * (F.col("c1") - F.col("c0")) / (F.col("n") - 1)
    ).otherwise(F.col("c0"))
    return both.select("image_id", "axis", F.col("idx").cast("int").alias("idx"), coord.alias("coord"))


def unaligned(table: DataFrame) -> DataFrame:
    """Images whose corners are not axis aligned: reported, never resampled."""
    return table.where(~F.col("aligned")).select("image_id", F.lit("corners not axis aligned").alias("reason"))


def agreement(images: DataFrame, on_grid: DataFrame, state: DataFrame) -> DataFrame:
    """Per image of `images`, its certain grid cells (`on_grid`) against the state's values.

    image_only and state_only count cells where only that one has snow and the
    other has none; filled counts cells unknown in the state. agreement is the
    share of equal cells among those certain in both, null without any.
    """
    j = on_grid.join(state.select("y", "x", F.col("v").alias("s")), ["y", "x"])
    v, s = F.col("v"), F.col("s")
    cases = {
        "both_snow": (v == 1) & (s == 1),
        "both_nosnow": (v == -1) & (s == -1),
        "image_only": (v == 1) & (s == -1),
        "state_only": (v == -1) & (s == 1),
        "filled": s == 0,
    }
    counts = j.groupBy("image_id").agg(*[F.count_if(c).alias(n) for n, c in cases.items()])
    same, other = F.col("both_snow") + F.col("both_nosnow"), F.col("image_only") + F.col("state_only")
    return images.join(counts, "image_id", "left").na.fill(0, list(cases)).select(
        "image_id", *cases, F.when(same + other > 0, same / (same + other)).alias("agreement")
    )
