"""The outline catalog: one entry (id, datetime, url) per published GeoJSON file.

Each catalog state is written as a whole new version folder
(catalog/version=N); the highest complete version is the live catalog, so a
reader never sees a half-written catalog. Writing the catalog is the last step
of publishing and acts as the commit marker.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterfold.sinks.document import write_document
from rasterfold.tables import CATALOG

CATALOG_VERSION = "0.1"


def check(catalog: DataFrame) -> DataFrame:
    """One row: entries, next id, id gaps below the largest id, shared urls, latest datetime."""
    per_url = catalog.groupBy("url").agg(
        F.count("*").alias("n"),
        F.max("id").alias("max_id"),
        F.count_if(F.col("id") >= 1).alias("positive"),
        F.max("datetime").alias("latest"),
    )
    return per_url.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("entries"),
        (F.coalesce(F.max("max_id"), F.lit(0)) + 1).cast("long").alias("next_id"),
        (F.coalesce(F.max("max_id"), F.lit(0)) - F.coalesce(F.sum("positive"), F.lit(0))).cast("long").alias("gaps"),
        F.count_if(F.col("n") > 1).alias("shared_urls"),
        F.max("latest").alias("latest"),
    )


def max_id(catalog: DataFrame) -> int:
    """Largest id of a catalog, 0 when it is empty (one aggregated value)."""
    r = catalog.agg(F.max("id").alias("m")).collect()[0]["m"]
    return int(r or 0)


def append(catalog: DataFrame, new_entries: DataFrame, top: int | None = None) -> DataFrame:
    """Old rows unchanged plus new (position, datetime, url) rows with ids max + position."""
    top = max_id(catalog) if top is None else top
    new = new_entries.select((F.lit(top) + F.col("position")).cast("long").alias("id"), "datetime", "url")
    return catalog.select("id", "datetime", "url").unionByName(new)


def new_entries(spark: SparkSession, pairs) -> DataFrame:
    """(position, datetime, url) rows from a list of (datetime, url), positions 1..k."""
    rows = [(i + 1, float(d), u) for i, (d, u) in enumerate(pairs)]
    return spark.createDataFrame(rows, "position long, datetime double, url string")


class CatalogStore:
    """Catalog versions; each names the state version whose outlines it added, if it added any."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(
                "id long, datetime double, url string, state long, version int"
            ).parquet(self.root)
        except AnalysisException:
            return None

    def current_version(self) -> int:
        v = self.versions()
        if v is None:
            return 0
        r = v.agg(F.max("version").alias("m")).collect()[0]["m"]
        return int(r or 0)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.versions()
        if v is None:
            return self.spark.createDataFrame([], CATALOG)
        version = self.current_version() if version is None else version
        return v.where(F.col("version") == version).select("id", "datetime", "url")

    def published_states(self) -> set[int]:
        """State versions whose outlines are in the catalog."""
        v = self.versions()
        return set() if v is None else {r["state"] for r in v.where("state is not null").select("state").distinct().collect()}

    def write(self, catalog: DataFrame, version: int, state: int | None = None) -> str:
        """Commit `catalog` as `version`: one file, also where a stopped attempt left a folder without rows."""
        if version <= self.current_version():
            raise FileExistsError(f"catalog version {version} is already committed below {self.root}")
        path = f"{self.root}/version={version}"
        rows = catalog.select("id", "datetime", "url", F.lit(state).cast("long").alias("state"))
        rows.coalesce(1).write.mode("append").parquet(path)
        return path


# The published catalog document: a header and the entries.
CATALOG_DOCUMENT = (
    "version string, bucket string, updated double, "
    "data array<struct<id: bigint, datetime: double, url: string>>"
)


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Entries (id, datetime, url) of a published catalog document.

    The document is one JSON value (possibly spread over many lines); its
    entries are exploded into rows.
    """
    doc = spark.read.option("multiLine", True).schema(CATALOG_DOCUMENT).json(path)
    return doc.select(F.inline("data")).select("id", "datetime", "url")


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """Entries of a published catalog document with its time `updated`."""
    doc = spark.read.option("multiLine", True).schema(CATALOG_DOCUMENT).json(path)
    return doc.select("updated", F.inline("data")).select("id", "datetime", "url", "updated")


def write_catalog_json(catalog: DataFrame, path: str, bucket: str, updated: float) -> None:
    """Write the catalog as one JSON document: version, bucket, updated and the entries by id.

    A catalog has one entry per published run, so the document is small; it is
    built in one aggregation and written as a single text file.
    """
    entries = F.sort_array(F.collect_list(F.struct("id", "datetime", "url")))
    doc = catalog.agg(entries.alias("data")).select(
        F.to_json(
            F.struct(
                F.lit(CATALOG_VERSION).alias("version"),
                F.lit(bucket).alias("bucket"),
                F.lit(float(updated)).alias("updated"),
                F.coalesce(F.col("data"), F.array().cast("array<struct<id:bigint,datetime:double,url:string>>")).alias("data"),
            )
        ).alias("value")
    )
    write_document(doc.coalesce(1), path)
