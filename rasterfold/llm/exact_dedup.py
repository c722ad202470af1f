"""Exact deduplication by deterministic block naming.

Each text, without its white space, is cut into blocks of fixed size. The
distinct blocks are sorted and numbered, so two blocks have one integer name
only if they are the same characters. Neighbouring names are paired, the
distinct pairs are numbered in the same way, and so on until one name is left
for each document: after k levels, two texts of equal depth share their name
exactly when they are identical. (Karp, Miller and Rosenberg's naming, 1972,
as joins.)

Block text crosses the network once, as distinct blocks combined on the map
side. What joins the names back to their positions is a 64-bit fingerprint of
the block; fingerprints that stand for more than one block text are found in
the numbered table, and blocks with such a fingerprint are joined by their
whole text, so a collision never merges two documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterfold.llm.common import GAP, fresh, looked_up, stored

BLOCK_CHARS = 1024


def _numbered(distinct: DataFrame, *by: str) -> DataFrame:
    """The rows with an integer `name` each, in sorted order within their partition."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(blocks: DataFrame, places: DataFrame) -> DataFrame:
    """`places` (row, pos, print, ...) with the name of each block; `blocks` has row, pos, print and block."""
    distinct = blocks.select("print", "block").distinct()
    names = stored(_numbered(distinct, "print", "block").select("print", "name"))
    shared = stored(names.groupBy("print").count().where("count > 1").select("print"))
    if shared.isEmpty():
        return looked_up(places, names, "print")
    single = looked_up(places, stored(names.join(shared, "print", "left_anti")), "print")
    clashing = blocks.join(shared, "print", "left_semi")
    by_text = stored(_numbered(clashing.select("block").distinct(), "block"))
    # Negative names stay apart from those above.
    told = clashing.join(by_text, "block").select("row", "pos", (-1 - F.col("name")).alias("name"))
    return single.unionByName(places.join(shared, "print", "left_semi").join(told, ["row", "pos"]))


def text_classes(
    docs: DataFrame,
    block_chars: int = BLOCK_CHARS,
    fingerprint: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the class of texts it belongs to.

    Texts are equal when identical without ASCII white space; a null text
    counts as empty, and all empty texts are one class. The row of a class
    with the longest original text stays, then that with the smallest doc_id
    (null last); of rows repeated with one doc_id and length, one stays.
    Other columns of `docs` are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256, text_chars.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.length(text).cast("long").alias("text_chars"),
        F.regexp_replace(text, GAP, "").alias("bare"),
    )
    cut = F.when(F.col("bare") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    # Row numbers are given once and stored with the blocks: a second reading of
    # `docs` may be split in another way and would number the rows differently.
    blocks = stored(
        rows.withColumn("text_sha256", F.sha2(F.col("bare").cast("binary"), 256))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("cut", cut)
        .select(
            "row", "doc_id", "text_chars", "text_sha256", F.size("cut").alias("n"), F.posexplode("cut").alias("pos", "block")
        )
        .withColumn("print", fingerprint(F.col("block")))
    )
    places = blocks.drop("block")
    level = stored(_name_blocks(blocks, places.select("row", "pos", "n", "print")).select("row", "pos", "n", "name"))
    whole = level.where("n = 1").select("row", F.lit(0).alias("depth"), "name")
    depth = 0
    longest = places.agg(F.max("n")).first()[0] or 1
    while longest > 1:
        depth, longest = depth + 1, (longest + 1) // 2
        pairs = stored(
            level.where("n > 1")
            .groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos"), F.ceil(F.col("n") / 2).cast("int").alias("n"))
            .agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))).alias("right"),
            )
        )
        names = stored(_numbered(pairs.select("left", "right").distinct(), "left", "right"))
        level = stored(
            pairs.alias("p")
            .join(names.alias("q"), F.expr("p.left = q.left and p.right <=> q.right"))
            .select("row", "pos", "n", "name")
        )
        whole = whole.unionByName(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "name"))
    named = stored(
        places.where("pos = 0").select("row", "doc_id", "text_chars", "text_sha256").join(whole, "row")
        .withColumn("class", F.struct("depth", "name")).drop("depth", "name")
    )
    first = F.min(F.struct(-F.col("text_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    classes = stored(
        named.groupBy("class")
        .agg(F.count("*").alias("group_size"), first.alias("first"))
        .select("class", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    )
    return looked_up(named, classes, "class").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256", "text_chars"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that stay, one for each class of `text_classes`, with all their columns."""
    chars, sha, key = fresh(docs, "text_chars", "text_sha256", "doc_key")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = (
        docs.withColumn(chars, F.length(text).cast("long"))
        .withColumn(sha, F.sha2(F.regexp_replace(text, GAP, "").cast("binary"), 256))
        .withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    )
    kept = text_classes(docs).where("kept").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key),
        F.col("text_sha256").alias(sha),
        F.col("text_chars").alias(chars),
    )
    on = [key, sha, chars]
    return keyed.join(kept, on, "left_semi").dropDuplicates(on).select(*docs.columns)
