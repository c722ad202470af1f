"""Pixels and listing rows of scenes as two streams that wait for each other.

Pixels can arrive before the listing names their scene. They are held back in a
table and released as soon as the listing row is there; only then is the scene
folded. Both inputs are read by one streaming query, so one checkpoint keeps the
progress of both.

Each batch writes its rows under an attempt of its own and commits the attempt
last. Rows of attempts that were never committed do not count, so a stopped and
repeated batch neither loses nor repeats a pixel.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterfold.functions.copies import first_copies
from rasterfold.sources import scenes as sc
from rasterfold.streaming.arrivals import stream_source
from rasterfold.streaming.fold import SceneStreamFold
from rasterfold.tables import SCENE_FILES, SCENE_PIXELS

PIXEL = ["scene_id", "row", "col"]
#: Tables below the root of a pairing; each also has the attempt that wrote a row.
SCHEMAS = {
    "commits": "batch_id long",
    "listing": "scene_id string, path string, size_bytes long, modified timestamp_ntz",
    "held": ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCENE_PIXELS),
    "counts": "scene_id string, snow long, unknown long, nosnow long",
}
SCHEMAS["released"] = SCHEMAS["held"]


def listed_scenes(files: DataFrame) -> DataFrame:
    """`files` that name a scene, with its scene_id: the file name without folder and '.nc'."""
    name = F.substring_index("path", "/", -1)
    scene_id = F.substring(name, F.lit(1), F.length(name) - 3)
    return files.where(F.col("path").endswith(".nc")).select(scene_id.alias("scene_id"), "path", "size_bytes", "modified")


def _once(pixels: DataFrame) -> DataFrame:
    """Each pixel once. Copies meet by their row of the scene, which is the only shuffle."""
    return first_copies(pixels.repartition("scene_id", "row"), *PIXEL)


def _counts(pixels: DataFrame) -> DataFrame:
    v = sc.classify_pixels(pixels, dedupe=False)
    of = {"snow": 1, "unknown": 0, "nosnow": -1}
    return v.groupBy("scene_id").agg(*[F.count_if(F.col("v") == k).alias(n) for n, k in of.items()])


class ScenePairing:
    """foreachBatch handler that releases the pixels of listed scenes, each pixel once.

    `then(pixels, listing, batch_id)` gets the pixels released by a batch and the
    whole listing so far. It runs before the batch is committed, so it can see a
    batch_id twice and must ignore the second.
    """

    def __init__(self, spark: SparkSession, root: str, then: Callable[[DataFrame, DataFrame, int], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.then = then

    def _all(self, table: str) -> DataFrame:
        schema = f"{SCHEMAS[table]}, attempt string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], schema)

    def _write(self, table: str, rows: DataFrame, attempt: str) -> DataFrame:
        """Adds `rows` and returns them as stored."""
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("attempt").parquet(f"{self.root}/{table}")
        return self._all(table).where(F.col("attempt") == attempt).drop("attempt")

    def _committed(self, table: str) -> DataFrame:
        return self._all(table).join(F.broadcast(self._all("commits").select("attempt")), "attempt", "left_semi")

    def listing(self) -> DataFrame:
        """scene_id, path, size_bytes, modified of every listing row that names a scene."""
        return self._committed("listing").drop("attempt")

    def released(self) -> DataFrame:
        """The pixels of all scenes that are listed, each once."""
        return self._committed("released").drop("attempt")

    def held(self) -> DataFrame:
        """The pixels still waiting for their listing row: those that the last batch left."""
        last = self._all("commits").agg(F.max_by("attempt", "batch_id").alias("attempt"))
        return self._all("held").join(F.broadcast(last), "attempt", "left_semi").drop("attempt")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self._all("commits").where(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = f"b{batch_id}-{uuid.uuid4().hex}"
        known = self.listing()
        new = self._write("listing", listed_scenes(batch.where("file is not null").select("file.*")).distinct(), attempt)
        listing = known.unionByName(new)
        ids = sc.scene_list(listing.select("scene_id").distinct())
        waiting = batch.where("pixel is not null").select("pixel.*").unionByName(self.held())
        self._write("held", _once(waiting.join(ids, "scene_id", "left_anti")), attempt)
        ready = waiting.join(ids, "scene_id", "left_semi")
        # Scenes can come in several batches; only the batches that released some of them are read again.
        again = self._committed("counts").join(ready.select("scene_id").distinct(), "scene_id", "left_semi")
        earlier = [r["attempt"] for r in again.select("attempt").distinct().collect()]
        if earlier:
            ready = ready.join(self._all("released").where(F.col("attempt").isin(earlier)), PIXEL, "left_anti")
        released = self._write("released", _once(ready), attempt)
        self._write("counts", _counts(released), attempt)
        if self.then is not None:
            self.then(released, listing, batch_id)
        self._write("commits", self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")), attempt)

    def summary(self) -> DataFrame:
        """Per scene seen in either input: arrived, its pixels by class, and whether it is ready.

        status is 'ready', 'no_pixels' (only listed) or 'no_listing' (pixels still held back).
        """
        arrived = self.listing().groupBy("scene_id").agg(F.min("modified").alias("arrived"))
        kinds = ["snow", "unknown", "nosnow"]
        counts = self._committed("counts").drop("attempt").unionByName(_counts(self.held()))
        counts = counts.groupBy("scene_id").agg(*[F.sum(k).alias(k) for k in kinds])
        status = F.when(F.col("arrived").isNull(), "no_listing").when(F.col("pixels") == 0, "no_pixels").otherwise("ready")
        return (
            arrived.join(counts, "scene_id", "full")
            .na.fill(0, kinds)
            .withColumn("pixels", F.col("snow") + F.col("unknown") + F.col("nosnow"))
            .select("scene_id", "arrived", "pixels", *kinds, status.alias("status"))
        )


def folding(handler: SceneStreamFold) -> Callable[[DataFrame, DataFrame, int], None]:
    """A step for `ScenePairing` that folds released scenes into the state store of `handler`."""

    def then(pixels: DataFrame, listing: DataFrame, batch_id: int) -> None:
        handler.static = replace(handler.static, files=listing.drop("scene_id"))
        handler(pixels, batch_id)

    return then


def run_pairing_stream(
    spark: SparkSession,
    files: str,
    pixels: str,
    root: str,
    then: Callable[[DataFrame, DataFrame, int], None] | None = None,
    files_per_trigger: int | None = None,
) -> ScenePairing:
    """Pair every listing file under `files` with every pixel file under `pixels` that is available now."""

    def source(path: str, schema, name: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.parquet(stream_source(path)).select(F.struct("*").alias(name))

    both = source(files, SCENE_FILES, "file").unionByName(source(pixels, SCENE_PIXELS, "pixel"), allowMissingColumns=True)
    handler = ScenePairing(spark, root, then)
    q = (
        both.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{handler.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return handler
