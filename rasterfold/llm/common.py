"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterfold.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """`df` written once as Parquet in the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor repeats only reads.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """`rows` with the columns of `table`, which has one row for each value of `key`.

    Rows go to tasks by their value, so a frequent one would fill a task. Fewer
    than 1,000 values can have over a thousandth of the rows each; their few rows
    of `table` are broadcast, and all other rows join by a shuffle. Both tables
    are read more than once. Rows without a value in `table` are left out.
    """
    total = rows.count()
    often = stored(rows.groupBy(key).count().where(F.col("count") * 1000 > total).select(key))
    near = rows.join(F.broadcast(table.join(F.broadcast(often), key, "left_semi")), key)
    return near.unionByName(rows.join(F.broadcast(often), key, "left_anti").join(table, key))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` evaluated once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names starting with `names` that `df` does not have (case ignored)."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out
