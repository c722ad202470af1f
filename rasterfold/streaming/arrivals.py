"""Monitoring scene arrivals from the bucket listing read as a stream.

Each micro-batch of listing rows adds its first listing times per path and day
to a log (min of modified is associative, so batches can come in any split);
the day summary is then a batch aggregation over that log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterfold.sources import scenes as sc
from rasterfold.tables import SCENE_FILES


class FirstListing:
    """foreachBatch handler that logs when each path was first listed on each UTC day.

    A batch only adds its own rows. A repeated batch adds them again, which
    changes no minimum.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = f"{root.rstrip('/')}/first"

    @staticmethod
    def _first(listing: DataFrame) -> DataFrame:
        return listing.groupBy("path", F.to_date("modified").alias("day")).agg(F.min("modified").alias("modified"))

    def read(self) -> DataFrame:
        """path, day, modified over all batches."""
        try:
            return self._first(self.spark.read.parquet(self.log))
        except AnalysisException:
            return self.spark.createDataFrame([], "path string, day date, modified timestamp_ntz")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._first(batch).write.mode("append").parquet(self.log)


def stream_source(path: str) -> str:
    """A glob matching exactly `path`, so a table stored as one file can be read as a stream.

    For a plain (non-glob) path the file stream source uses the path itself as
    the partition base path, which must be a folder. A glob naming the same
    object, file or folder alike, avoids that and lists the same files.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[]{}"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_listing_stream(
    spark: SparkSession, source: str, root: str, files_per_trigger: int | None = None
) -> FirstListing:
    """Merge every listing file available under `source` (a folder or glob) into first listing times."""
    reader = spark.readStream.schema(SCENE_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    handler = FirstListing(spark, root)
    q = (
        reader.parquet(stream_source(source))
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return handler


def arrivals_from_stream(spark: SparkSession, source: str, valid: DataFrame, root: str) -> DataFrame:
    handler = run_listing_stream(spark, source, root)
    return sc.arrivals(handler.read(), valid)
