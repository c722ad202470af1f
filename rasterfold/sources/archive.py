"""Scene pixels stored by sensing date, so that a run reads only the dates it needs.

    pixels/batch=<token>/day=<date>/   pixel rows of the scenes that one run added
    scenes/batch=<token>/              those scenes: scene_id, path, ts, day

The list of scenes is written last and makes a batch count: pixels of a stopped run
are never read, and the next run adds its scenes anew. A stored scene is never
stored again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasterfold.functions.copies import first_copies
from rasterfold.sources import scenes as sc
from rasterfold.tables import SCENE_PIXELS

SCENES = "scene_id string, path string, ts double, day date, batch string"
PIXELS = T.StructType([*SCENE_PIXELS, T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])


def sensing_day(ts: float | None) -> str | None:
    """UTC date of epoch seconds, as yyyy-mm-dd."""
    return None if ts is None else dt.datetime.fromtimestamp(ts, dt.timezone.utc).date().isoformat()


class SceneArchive:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def scenes(self) -> DataFrame:
        """scene_id, path, ts, day, batch: one row per stored scene."""
        try:
            return self.spark.read.schema(SCENES).parquet(f"{self.root}/scenes")
        except AnalysisException:
            return self.spark.createDataFrame([], SCENES)

    def pixels(self, after: float | None = None, until: float | None = None) -> DataFrame:
        """Stored pixel rows with their day; of the sensing dates from `after` to `until` (epoch seconds) if given.

        Dates and batches are folders, so nothing else is listed or read.
        """
        batches = [r["batch"] for r in self.scenes().select("batch").distinct().collect()]
        if not batches:
            return self.spark.createDataFrame([], PIXELS).drop("batch")
        rows = self.spark.read.schema(PIXELS).parquet(f"{self.root}/pixels").where(F.col("batch").isin(batches))
        if after is not None:
            rows = rows.where(F.col("day") >= F.lit(sensing_day(after)).cast("date"))
        if until is not None:
            rows = rows.where(F.col("day") <= F.lit(sensing_day(until)).cast("date"))
        return rows.drop("batch")

    def add(self, valid: DataFrame, pixels: DataFrame) -> int:
        """Store the pixels of those `valid` scenes (path, scene_id, ts) that are not stored yet; returns how many."""
        first = valid.groupBy("scene_id").agg(F.min(F.struct("ts", "path")).alias("first"))
        new = first.join(self.scenes().select("scene_id"), "scene_id", "left_anti").select(
            "scene_id", "first.path", "first.ts", F.to_date(F.timestamp_seconds("first.ts")).alias("day")
        )
        new = sc.scene_list(new)
        n = new.count()
        if n == 0:
            return 0
        batch = uuid.uuid4().hex
        # Ranges of rows: a large scene spreads over tasks, a date has few files, and copies of a pixel meet.
        rows = pixels.join(new.select("scene_id", "day"), "scene_id").repartitionByRange("day", "scene_id", "row")
        rows = first_copies(rows, "day", "scene_id", "row", "col")
        rows.write.partitionBy("day").parquet(f"{self.root}/pixels/batch={batch}")
        new.coalesce(1).write.parquet(f"{self.root}/scenes/batch={batch}")
        return n

    def selected(self, state_ts: float | None, max_ts: float | None) -> DataFrame:
        """Stored scenes that a fold run must read, with their rank in (ts, path) order; no pixels are read."""
        return sc.with_rank(self.scenes().where(sc.time_window(state_ts, max_ts)).select("path", "scene_id", "ts"))

    def by_day(self) -> DataFrame:
        """day, scenes, pixels, first_ts, last_ts: what is stored of each sensing date."""
        rows = self.pixels().groupBy("day", "scene_id").agg(F.count("*").alias("n"))
        return rows.join(self.scenes().select("scene_id", "ts"), "scene_id").groupBy("day").agg(
            F.count("*").alias("scenes"), F.sum("n").alias("pixels"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
