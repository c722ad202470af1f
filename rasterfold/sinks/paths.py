"""Finding numbered output folders (dry-run-1, backup-2, ...) with Spark's own file listing."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def used_numbers(spark: SparkSession, root: str, prefix: str) -> set[int]:
    """Numbers n for which a folder root/prefix-n holds at least one file."""
    pattern = f"{root.rstrip('/')}/{prefix}-*"
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(pattern)
            .select("path")
        )
        found = listing.select(
            F.regexp_extract("path", rf"/{re.escape(prefix)}-(\d+)/", 1).alias("n")
        ).where(F.col("n") != "").distinct().collect()
    except AnalysisException:
        return set()
    return {int(r["n"]) for r in found}


def first_free(spark: SparkSession, root: str, prefix: str, limit: int | None = None) -> int:
    """Smallest positive n with no root/prefix-n folder yet (at most `limit`)."""
    used = used_numbers(spark, root, prefix)
    n = 1
    while n in used:
        n += 1
    if limit is not None and n > limit:
        raise RuntimeError(f"all {limit} {prefix} slots under {root} are used")
    return n
