"""A versioned state store on plain parquet.

Layout under the store folder:
  pixels/v<N>-<token>/       the raster of version N (one attempt folder per write)
  manifest/version=<N>/      one manifest row naming the pixel folder of version N

Pixels are written first, the manifest last; a manifest folder is committed
by Spark's output committer as a whole, and a committed version is never
written again. Readers take the highest
manifest version, so a stop before the manifest leaves the previous version
current, and a stopped attempt's pixel folder is simply never referenced.
The state being read is never overwritten. A stopped manifest write leaves a
folder without a row; the next write of that version commits its row there.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasterfold.sources.state import Manifest, StateMissingError, manifest_from_row

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.StringType()),
        T.StructField("nx", T.IntegerType()),
        T.StructField("ny", T.IntegerType()),
        T.StructField("state_ts", T.DoubleType()),
        T.StructField("pixels_path", T.StringType()),
        T.StructField("mark", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("evidence_path", T.StringType()),
        T.StructField("record", T.StringType()),
    ]
)


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_root(self) -> str:
        return f"{self.root}/manifest"

    def manifests(self) -> DataFrame | None:
        try:
            schema = T.StructType([*MANIFEST_SCHEMA, T.StructField("version", T.IntegerType())])
            return self.spark.read.schema(schema).parquet(self.manifest_root)
        except AnalysisException:
            return None

    def current(self) -> Manifest | None:
        """Manifest of the highest committed version, or None for an empty store."""
        return self.before(None)

    def before(self, version: int | None) -> Manifest | None:
        """Manifest of the highest committed version below `version`, if any."""
        m = self.manifests()
        if m is not None and version is not None:
            m = m.where(F.col("version") < version)
        if m is None:
            return None
        rows = m.orderBy(F.col("version").desc()).limit(1).collect()
        return manifest_from_row(rows[0]) if rows else None

    def read_pixels(self, manifest: Manifest) -> DataFrame:
        if not manifest.pixels_path:
            raise StateMissingError("manifest names no pixel table")
        try:
            return self.spark.read.parquet(manifest.pixels_path).select("y", "x", "v")
        except AnalysisException as e:
            raise StateMissingError(f"missing pixels {manifest.pixels_path}: {e}") from None

    def write_evidence(self, evidence: DataFrame, version: int) -> str:
        """Write the observations behind `version`; its manifest names the returned folder."""
        path = f"{self.root}/evidence/v{version}-{uuid.uuid4().hex[:12]}"
        evidence.write.mode("errorifexists").parquet(path)
        return path

    def write_version(
        self,
        pixels: DataFrame | None,
        grid_id: str,
        nx: int,
        ny: int,
        state_ts: float | None,
        previous_version: int,
        mark: float | None = None,
        batch_id: int | None = None,
        evidence_path: str | None = None,
        reuse_pixels: str | None = None,
        record: str | None = None,
    ) -> Manifest:
        """Write pixels, then the manifest of version previous_version + 1.

        `record` is what the run leaves for later ones, committed with the version.

        With `reuse_pixels` (the pixel folder of an earlier version, for a
        version whose raster did not change) no pixels are written; pixel
        folders are never changed after they are written, so sharing one is safe.
        """
        version = previous_version + 1
        committed = self.current()
        if committed is not None and committed.version >= version:
            raise FileExistsError(f"state version {version} is already committed below {self.root}")
        if reuse_pixels is not None:
            path = reuse_pixels
        else:
            path = f"{self.root}/pixels/v{version}-{uuid.uuid4().hex[:12]}"
            (
                pixels.select("y", "x", F.col("v").cast("tinyint").alias("v"))
                .sortWithinPartitions("y", "x")
                .write.mode("errorifexists")
                .parquet(path)
            )
        row = [(grid_id, nx, ny, state_ts, path, mark, batch_id, evidence_path, record)]
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.manifest_root}/version={version}"
        )
        return Manifest(grid_id, nx, ny, state_ts, version, path, mark, batch_id, evidence_path, record)

    def manifest_frame(self, manifest: Manifest) -> DataFrame:
        return self.spark.createDataFrame(
            [(manifest.grid_id, manifest.nx, manifest.ny, manifest.state_ts, manifest.version)],
            "grid_id string, nx int, ny int, state_ts double, version bigint",
        )
