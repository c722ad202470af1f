"""Fixed schemas of the input tables and a reader that applies them.

Reading with a fixed schema keeps the plan stable: an optional band missing
from a file comes back as null, and Catalyst prunes every column the query
does not use from the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.ByteType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCENE_FILES = _schema(("path", S), ("size_bytes", L), ("modified", T.TimestampNTZType()))

# Decoded scene bands, one row per pixel. Cloud buffer and invalid are
# optional bands; the land band is carried but never used.
SCENE_PIXELS = _schema(
    ("scene_id", S),
    ("row", I),
    ("col", I),
    ("idepix_cloud", D),
    ("idepix_snow_ice", D),
    ("red", D),
    ("idepix_cloud_buffer", D),
    ("idepix_invalid", D),
    ("idepix_land", D),
)
REQUIRED_BANDS = ("idepix_cloud", "idepix_snow_ice", "red")
OPTIONAL_BANDS = ("idepix_cloud_buffer", "idepix_invalid")

SCENE_AXIS = _schema(("scene_id", S), ("idx", I), ("coord", D))
PIXELS = _schema(("y", I), ("x", I), ("v", B))
STATE_MANIFEST = _schema(("grid_id", S), ("nx", I), ("ny", I), ("state_ts", D))
CATALOG = _schema(("id", L), ("datetime", D), ("url", S))
PUBLISHED_FEATURES = _schema(("url", S), ("feature", S))
RGBA_PIXELS = _schema(
    ("image_id", S), ("y", I), ("x", I), ("r", I), ("g", I), ("b", I), ("a", I)
)
IMAGE_CORNERS = _schema(("image_id", S), ("corner", S), ("lon", D), ("lat", D))
EXPLICIT_SCENES = _schema(("path", S), ("position", I))

SCHEMAS: dict[str, T.StructType] = {
    "scene_files": SCENE_FILES,
    "scene_pixels": SCENE_PIXELS,
    "scene_axis_lat": SCENE_AXIS,
    "scene_axis_lon": SCENE_AXIS,
    "snow_state": PIXELS,
    "state_manifest": STATE_MANIFEST,
    "snow_catalog": CATALOG,
    "published_features": PUBLISHED_FEATURES,
    "rgba_pixels": RGBA_PIXELS,
    "image_corners": IMAGE_CORNERS,
    "explicit_scenes": EXPLICIT_SCENES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root`, with its fixed schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, root).scene_files`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
