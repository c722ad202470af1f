"""How text filters interact, for every order in which they could run.

Each filter has a table of the ids that fail it. What a filter removes after some
others is a join of such tables: the left semi join of the documents with its own
failing ids, then a left anti join with those of each filter before it. Only the
set of earlier filters matters, not their order, and the sets of all orders are
followed at once: each anti join splits the rows into those that go without the
next filter and those that pass it. The counts by part, filter and set are a few
rows each, from which every order's report is read.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from rasterfold.llm.common import WORD, stored

#: The filter that rejects a text if a smaller doc_id has the same.
REPEATED = "E"


def text_filters() -> dict[str, Column]:
    """Failure conditions by letter, over the columns text (never null) and words."""
    words, different = F.size("words"), F.size(F.array_distinct("words"))
    return {
        "A": words < 100,
        "B": 100 * different < 80 * words,
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def _failing(docs: DataFrame, filters: Mapping[str, Column], repeated: str, part: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents (row, doc_id, part) and, by filter, the table of rows that fail it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text")).withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    )
    marked = stored(
        read.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "part",
            F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("print"),
            *[F.coalesce(fails, F.lit(False)).alias(f"fails_{name}") for name, fails in filters.items()],
        )
    )
    failing = {name: stored(marked.where(f"fails_{name}").select("row")) for name in filters}
    first = marked.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    failing[repeated] = stored(
        marked.where("doc_id is not null").join(first, ["doc_id", "print"], "left_anti").select("row")
    )
    return marked.select("row", "doc_id", "part"), failing


def _removed(docs: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """part, filter, before, removed, good_lost, toxic_lost: what a filter removes after those in `before`."""
    rows = None
    for name, ids in failing.items():
        own = docs.join(ids, "row", "left_semi").withColumn("filter", F.lit(name))
        rows = own if rows is None else rows.unionByName(own)
    rows = rows.withColumn("before", F.lit(""))
    for name in sorted(failing):
        ways = F.when(F.col("filter") == name, F.array(F.lit(""))).otherwise(F.array(F.lit(""), F.lit(name)))
        gone = failing[name].select(F.col("row").alias("gone"))
        rows = (
            rows.withColumn("next", F.explode(ways))
            .join(gone, (F.col("row") == F.col("gone")) & (F.col("next") == name), "left_anti")
            .withColumn("before", F.concat("before", "next"))
            .drop("next")
        )
    return rows.groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost")
    )


def filter_interactions(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    repeated: str = REPEATED,
    part: str = "lang",
) -> DataFrame:
    """One row per part of `docs` (doc_id, text and the column `part`), order of the filters and step.

    `filters` maps single letters to failure conditions over text and words;
    `repeated` is the letter of the filter for repeated texts. `labels` (doc_id,
    quality, toxic) marks good and toxic documents; a document counts as such if
    any of its labels says so. A null text is empty; a null part is the empty
    string. Rows that repeat a doc_id count as documents of their own, and neither
    repeats the other; a row without doc_id repeats none and has no label. Other
    columns are ignored. An empty table gives no rows.

    Returns part, filter_order, step, filter and, counted in documents of the
    part: kept after the step; removed by it; redundant, failing its filter but
    removed before; unique_fails, failing its filter only; good_lost and
    toxic_lost of those removed; shapley, its filter's removed over all orders.
    """
    filters = text_filters() if filters is None else filters
    rows, failing = _failing(docs, filters, repeated, part)
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("of")).agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    labelled = stored(rows.join(marks, rows["doc_id"] == marks["of"], "left").select("row", "part", "good", "toxic"))
    removed = stored(_removed(labelled, failing))

    names = "".join(sorted(failing))
    orders = F.split(F.lit(",".join(map("".join, permutations(names)))), ",")
    steps = (
        labelled.groupBy("part")
        .agg(F.count("*").alias("documents"))
        .withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("before", F.expr("array_join(array_sort(split(substring(filter_order, 1, step - 1), '')), '')"))
        .withColumn("others", F.replace(F.lit(names), F.col("filter"), F.lit("")))
    )
    alone = removed.select("part", "filter", F.col("before").alias("others"), F.col("removed").alias("unique_fails"))
    failed = removed.where("before = ''").select("part", "filter", F.col("removed").alias("failed"))
    report = (
        steps.join(removed, ["part", "filter", "before"], "left")
        .join(alone, ["part", "filter", "others"], "left")
        .join(failed, ["part", "filter"], "left")
        .na.fill(0, ["removed", "good_lost", "toxic_lost", "unique_fails", "failed"])
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return report.select(
        "part",
        "filter_order",
        "step",
        "filter",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("failed") - F.col("removed")).alias("redundant"),
        "unique_fails",
        "good_lost",
        "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
