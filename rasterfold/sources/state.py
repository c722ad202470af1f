"""The state raster: one value per grid cell plus a one-row manifest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rasterfold.grid import Grid
from rasterfold.tables import PIXELS, STATE_MANIFEST


class StateMissingError(FileNotFoundError):
    """The saved state lacks its manifest or its pixel table."""


class DamagedStateError(ValueError):
    """A saved state exists but cannot be trusted: its manifest or its raster is not valid."""


class GridMismatchError(ValueError):
    """A raster or manifest does not describe the expected grid."""


@dataclass(frozen=True)
class Manifest:
    grid_id: str
    nx: int
    ny: int
    state_ts: float | None
    version: int = 0
    pixels_path: str | None = None
    mark: float | None = None
    batch_id: int | None = None
    evidence_path: str | None = None
    record: str | None = None


def read_parquet_or_missing(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise DamagedStateError(f"unreadable state part {path}: {e}") from None
        raise StateMissingError(f"missing state part {path}: {e}") from None
    return df


def manifest_from_row(row) -> Manifest:
    d = row.asDict()
    return Manifest(
        grid_id=d["grid_id"],
        nx=int(d["nx"]),
        ny=int(d["ny"]),
        state_ts=d.get("state_ts"),
        version=int(d.get("version") or 0),
        pixels_path=d.get("pixels_path"),
        mark=d.get("mark"),
        batch_id=d.get("batch_id"),
        evidence_path=d.get("evidence_path"),
        record=d.get("record"),
    )


def read_manifest_table(spark: SparkSession, path: str) -> Manifest:
    """The manifest row of a state given as a single table (version 0)."""
    rows = read_parquet_or_missing(spark, path, STATE_MANIFEST).limit(2).collect()
    if len(rows) != 1:
        raise DamagedStateError(f"manifest {path} must hold exactly one row, found {len(rows)}")
    return manifest_from_row(rows[0])


def check_grid(manifest: Manifest, grid: Grid) -> None:
    """Refuse a state whose manifest names another grid or size."""
    if (manifest.grid_id, manifest.nx, manifest.ny) != (grid.grid_id, grid.nx, grid.ny):
        raise GridMismatchError(
            f"state grid {manifest.grid_id} {manifest.nx}x{manifest.ny} is not "
            f"{grid.grid_id} {grid.nx}x{grid.ny}"
        )


def read_pixels(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_missing(spark, path, PIXELS).select("y", "x", "v")


def blank_state(spark: SparkSession, grid: Grid) -> DataFrame:
    """Every cell of the grid, unknown (v = 0)."""
    return spark.range(grid.cells).select(
        (F.col("id") / grid.nx).cast("int").alias("y"),
        (F.col("id") % grid.nx).cast("int").alias("x"),
        F.lit(0).cast("tinyint").alias("v"),
    )


def domain_problems(state: DataFrame, grid: Grid) -> DataFrame:
    """One row per problem: 'value', 'repeat', 'missing', 'outside'; none for a valid state."""
    inside = (F.col("x") >= 0) & (F.col("x") < grid.nx) & (F.col("y") >= 0) & (F.col("y") < grid.ny)
    value = state.where(~F.col("v").isin(-1, 0, 1) | F.col("v").isNull()).select(
        F.lit("value").alias("kind"), "y", "x", "v", F.lit(None).cast("long").alias("n")
    )
    per_cell = state.groupBy("y", "x").agg(F.count("*").alias("n"))
    repeat = per_cell.where(F.col("n") > 1).select(
        F.lit("repeat").alias("kind"), "y", "x", F.lit(None).cast("tinyint").alias("v"), "n"
    )
    outside = state.where(~inside).select(
        F.lit("outside").alias("kind"), "y", "x", "v", F.lit(None).cast("long").alias("n")
    )
    cells = blank_state(state.sparkSession, grid).select("y", "x")
    missing = cells.join(per_cell.select("y", "x"), ["y", "x"], "left_anti").select(
        F.lit("missing").alias("kind"), "y", "x", F.lit(None).cast("tinyint").alias("v"),
        F.lit(0).cast("long").alias("n"),
    )
    return value.unionByName(repeat).unionByName(missing).unionByName(outside)


def is_sound(state: DataFrame, grid: Grid) -> bool:
    """Whether `state` has no domain problems, in one pass: every cell once, with -1, 0 or 1."""
    x, y = F.col("x"), F.col("y")
    good = F.col("v").isin(-1, 0, 1) & x.between(0, grid.nx - 1) & y.between(0, grid.ny - 1)
    r = state.agg(
        F.count("*").alias("n"),
        F.count_if(good).alias("good"),
        F.count_distinct(F.when(good, y * grid.nx + x)).alias("cells"),
    ).first()
    return r["n"] == r["good"] == r["cells"] == grid.cells


def distinct_values(state: DataFrame) -> DataFrame:
    return state.select("v").distinct().select("v", F.col("v").isin(-1, 0, 1).alias("in_domain"))


def cell_counts() -> list[Column]:
    """Aggregates over a state: its snow, no-snow and unknown cells."""
    names = {1: "snow_cells", -1: "nosnow_cells", 0: "unknown_cells"}
    return [F.count_if(F.col("v") == v).alias(name) for v, name in names.items()]


def value_histogram(state: DataFrame) -> DataFrame:
    return state.groupBy("v").agg(F.count("*").alias("n"))
