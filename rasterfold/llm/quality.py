"""Quality rules for texts, applied as a short-circuit cascade.

All measures are column expressions over the words and lines of a text. The
rules that need more than the measures returned run one after another and stop
at the first that rejects. Their order comes from a sample: each rule is timed
on it and its share of rejections counted, and rules run by rejections per
second, highest first. The order changes the cost only, never the verdict.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterfold.llm.common import GAP, WORD, fresh, let

SAMPLE_ROWS = 1000
WINDOW_WORDS = 8


def _repeated_words(prints: Column, k: int) -> Column:
    """Words covered by windows of `k` words that occur at least twice; `prints` has a number per word."""
    windows = F.transform(F.sequence(F.lit(1), F.size(prints) - (k - 1)), lambda i: F.xxhash64(F.slice(prints, i, k)))

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(
            ordered,
            lambda o: F.array_sort(
                F.transform(
                    F.filter(o, lambda x, j: (F.get(o, j - 1)["h"] == x["h"]) | (F.get(o, j + 1)["h"] == x["h"])),
                    lambda x: x["i"],
                )
            ),
        )
        steps = let(again, lambda p: F.transform(p, lambda x, j: F.least(F.lit(k), F.coalesce(F.get(p, j + 1) - x, F.lit(k)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    counted = let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w))
    )
    return F.when(F.size(prints) < k, F.lit(0).cast("long")).otherwise(counted)


def measured(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text has no words and no lines: all measures are 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    base = docs.select(
        "doc_id",
        text.alias("text"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("prints"),
    )
    return base.select(
        "doc_id",
        "text",
        "prints",
        F.size("prints").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", GAP, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("prints"), WINDOW_WORDS).alias("n_repeat_words"),
    )


def rules() -> dict[str, Column]:
    """Rules by name, over the columns of `measured`; true rejects the text."""
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    stutter = let(
        F.col("prints"), lambda p: F.size(F.filter(F.transform(p, lambda x, i: F.get(p, i + 1) == x), lambda same: same))
    )
    lines = F.size(F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "same_lines": F.col("n_dup_lines") * 2 > lines,
        "capitals": capitals * 2 > letters,
        "stutter": stutter * 4 > F.col("n_words"),
    }


def _seconds(rows: DataFrame, value: Column) -> float:
    """Time to add up `value` over `rows`: the shortest of three, as the first compiles code."""
    times = []
    for _ in range(3):
        began = time.perf_counter()
        rows.agg(F.sum(value)).collect()
        times.append(time.perf_counter() - began)
    return min(times)


def cascade_order(sample: DataFrame, checks: dict[str, Column]) -> list[str]:
    """Rule names by rejections per second on `sample`, highest first.

    `sample` should be persisted; it is filled before any rule runs. A rule's time
    is what it adds to a run without a rule, over so many repeats of each row that
    it outweighs the run itself.
    """
    sample.count()
    gain = {}
    for name, fails in checks.items():
        rejected = sample.agg(F.count_if(fails)).first()[0]
        for repeats in (4, 64):
            (again,) = fresh(sample, "again")
            rows = sample.withColumn(again, F.explode(F.sequence(F.lit(1), F.lit(repeats))))
            idle, busy = _seconds(rows, F.col(again)), _seconds(rows, fails.cast("int"))
            if busy > 2 * idle:
                break
        gain[name] = rejected / max((busy - idle) / repeats, 1e-6)
    return sorted(checks, key=lambda name: -gain[name])


def judged(docs: DataFrame, checks: dict[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict for each row of `docs` (doc_id, text).

    base_failed: fewer than 20 words, or over 30 % of the words lie in repeated
    windows of eight. kept: neither that nor any of the rules rejects it. Null
    and blank texts fail. Other columns of `docs` are ignored.
    """
    checks = rules() if checks is None else checks
    # take() reads as few files as it needs; a limit inside a plan would read rows of every file.
    rows = docs.select("doc_id", "text").take(sample_rows)
    sample = measured(docs.sparkSession.createDataFrame(rows, docs.select("doc_id", "text").schema)).persist()
    order = cascade_order(sample, checks)
    sample.unpersist()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    kept = F.when(failed, False)
    for name in order:
        kept = kept.when(checks[name], False)
    return measured(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        kept.otherwise(True).alias("kept"),
    )
