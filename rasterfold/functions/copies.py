"""Keeping one of several copies of a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """One row of those equal in `keys`, sorted by `keys` within each partition.

    A sort finds the copies. It spills where rows do not fit in memory, and needs no
    shuffle when `rows` were partitioned by some of `keys`. Aggregates would first
    build a table of all rows of a task, which in a well-compressed file are many.
    """
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[-1]))
    return rows.withColumn("_copy", copy).where("_copy = 1").drop("_copy")
