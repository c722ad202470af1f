"""Single documents: one file at exactly the path that its url names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _digest(spark: SparkSession, path: str) -> str:
    return spark.read.format("binaryFile").load(path).select(F.sha2("content", 256)).first()[0]


def write_document(lines: DataFrame, path: str) -> None:
    """Write `lines` (one text column, one partition) as the file `path`.

    Spark writes a draft folder beside it, whose only part file is then renamed,
    so that a reader sees the whole document or none. A published document is
    never replaced: the same text again changes nothing, another text raises
    FileExistsError.
    """
    spark = lines.sparkSession
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    source, target = hadoop.Path(draft), hadoop.Path(path)
    files = source.getFileSystem(spark._jsc.hadoopConfiguration())
    lines.write.text(draft)
    try:
        part = next(s.getPath() for s in files.listStatus(source) if s.getPath().getName().startswith("part-"))
        if files.exists(target):
            if _digest(spark, path) != _digest(spark, part.toString()):
                raise FileExistsError(f"another document is published as {path}")
        elif not files.rename(part, target):
            raise OSError(f"could not publish {name} in {folder}")
    finally:
        files.delete(source, True)
