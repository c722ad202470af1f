"""GeoJSON features of patch outlines and their published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasterfold.sinks.document import write_document

COORDS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", COORDS)]),
        ),
    ]
)


def feature_coordinates(lonlat: DataFrame) -> DataFrame:
    """comp, coordinates: rings in ring order, points in seq order, [lon, lat] each.

    A feature is one JSON value, so one patch's points meet in one row; the
    size is bounded by the grid (a patch outline has at most about twice as
    many points as the grid has cells), not by the amount of input data.
    """
    rings = lonlat.groupBy("comp", "ring").agg(
        F.sort_array(F.collect_list(F.struct("seq", "lon", "lat"))).alias("pts")
    )
    rings = rings.select("comp", "ring", F.transform("pts", lambda p: F.array(p["lon"], p["lat"])).alias("coords"))
    feats = rings.groupBy("comp").agg(F.sort_array(F.collect_list(F.struct("ring", "coords"))).alias("rs"))
    return feats.select("comp", F.transform("rs", lambda r: r["coords"]).alias("coordinates"))


def feature_json(coordinates: Column) -> Column:
    """One Polygon Feature with empty properties, as compact JSON text."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.create_map().cast("map<string,string>").alias("properties"),
        F.struct(F.lit("Polygon").alias("type"), coordinates.alias("coordinates")).alias("geometry"),
    )
    return F.to_json(feature)


def features(lonlat: DataFrame) -> DataFrame:
    """comp, feature: one GeoJSON Feature per patch."""
    c = feature_coordinates(lonlat)
    return c.select("comp", feature_json(F.col("coordinates")).alias("feature"))


def file_name(state_ts: Column, prefix: str = "snowmap") -> Column:
    """prefix_yyyyMMdd_HHmm.json from the state time (UTC); now when it is null."""
    t = F.coalesce(F.timestamp_seconds(state_ts), F.current_timestamp())
    return F.concat(F.lit(prefix + "_"), F.date_format(t, "yyyyMMdd_HHmm"), F.lit(".json"))


def write_feature_collection(feats: DataFrame, path: str) -> None:
    """Write one FeatureCollection document as the file `path`.

    Lines are the header, the features in comp order with separating commas,
    and the footer. The text is bounded by the grid size (see
    feature_coordinates).
    """
    spark = feats.sparkSession
    body = feats.select(F.lit(1).alias("part"), "comp", "feature")
    header = spark.createDataFrame([(0, -1, '{"type":"FeatureCollection","features":[')], "part int, comp long, feature string")
    footer = spark.createDataFrame([(2, -1, "]}")], "part int, comp long, feature string")
    w = Window.partitionBy("part").orderBy(F.col("comp").desc())
    body = body.withColumn("_last", F.row_number().over(w) == 1)
    body = body.select(
        "part", "comp", F.when(F.col("_last"), F.col("feature")).otherwise(F.concat("feature", F.lit(","))).alias("feature")
    )
    lines = header.unionByName(body).unionByName(footer)
    write_document(lines.repartition(1).sortWithinPartitions("part", "comp").select("feature"), path)


def count_features(spark: SparkSession, path: str) -> int:
    """Number of features in a published FeatureCollection."""
    doc = spark.read.option("multiLine", True).schema("features array<struct<type: string>>").json(path)
    return doc.select(F.size("features")).first()[0]


def read_features(text: DataFrame, col: str = "feature") -> DataFrame:
    """Parse feature text: valid, n_rings, n_points and the lon/lat extent.

    Invalid or truncated JSON, other geometry types and points that are not
    [lon, lat] pairs give valid = false and nulls elsewhere. Whitespace and line
    breaks do not matter.
    """
    parsed = F.from_json(F.col(col), FEATURE_SCHEMA, {"mode": "PERMISSIVE"})
    t = text.withColumn("_f", parsed)
    coords = F.col("_f.geometry.coordinates")
    pts = F.flatten(coords)
    ok_points = F.forall(pts, lambda p: (F.size(p) == 2) & p[0].isNotNull() & p[1].isNotNull())
    valid = F.coalesce(
        (F.col("_f.type") == "Feature")
        & (F.col("_f.geometry.type") == "Polygon")
        & coords.isNotNull()
        & (F.size(coords) > 0)
        & F.forall(coords, lambda r: r.isNotNull() & (F.size(r) > 0))
        & ok_points,
        F.lit(False),
    )
    lons = F.transform(pts, lambda p: p[0])
    lats = F.transform(pts, lambda p: p[1])
    return t.select(
        *[c for c in text.columns if c != col],
        valid.alias("valid"),
        F.when(valid, F.size(coords)).alias("n_rings"),
        F.when(valid, F.size(pts)).alias("n_points"),
        F.when(valid, F.array_min(lons)).alias("min_lon"),
        F.when(valid, F.array_max(lons)).alias("max_lon"),
        F.when(valid, F.array_min(lats)).alias("min_lat"),
        F.when(valid, F.array_max(lats)).alias("max_lat"),
        F.when(valid, coords).alias("coordinates"),
        F.col(col),
    )
