"""Exact deduplication against a dictionary of white-space-free texts."""

import hashlib
import itertools
import re

from pyspark.sql import functions as F

from rasterfold.llm import exact_dedup
from rasterfold.llm.exact_dedup import text_classes, without_copies

# Invented texts: copies with other white space, ties, null, blank, long ones.
LONG = "abc def " * 90
ROWS = [
    (1, "same text"), (2, "same  text "), (3, "sametext"), (4, None), (5, ""), (6, " \n\t"), (7, LONG), (8, LONG + "x"),
    (9, LONG.replace(" ", "\n")), (10, "other"), (11, "é" * 21), (12, "é" * 20 + "e"), (13, "é " * 21), (14, "a b"), (15, "ab"),
    (16, "other"), (16, "other"), (None, "other"), (17, "abcabc"), (18, "abcabcabc"),
]


def expected(rows):
    groups = {}
    for d, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), d is None, d))
    out = []
    for bare, g in groups.items():
        keep = min(g, key=lambda x: (x[0], x[1], x[2] or 0))
        left = 1
        for x in sorted(g, key=lambda x: (x[0], x[1], x[2] or 0)):
            out.append((x[2], keep[2], len(g), left == 1, hashlib.sha256(bare.encode()).hexdigest()))
            left = 0
    return sorted(out, key=str)


def check(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit(1)).withColumn("row", F.lit("x"))
    got = text_classes(docs, **settings).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_blocks_of_three_characters(spark):
    check(spark, ROWS, block_chars=3)


def test_clashing_fingerprints_do_not_merge_texts(spark):
    check(spark, ROWS, block_chars=7, fingerprint=lambda b: F.length(b).cast("long"))


def test_empty_table(spark):
    assert text_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_class_stays_with_its_columns(spark):
    docs = spark.createDataFrame([(d, t, "s") for d, t in ROWS], "doc_id long, text string, text_chars string")
    left = without_copies(docs)
    assert left.columns == docs.columns
    want = sorted({r[1] for r in expected(ROWS)}, key=str)
    assert sorted((r["doc_id"] for r in left.collect()), key=str) == want


def test_no_row_is_lost_when_tables_are_split_anew(spark, tmp_path, monkeypatch):
    # Fingerprints clash, and each stored table is followed by another way of splitting files.
    rows = [(i, f"text {i % 700} " * (1 + i % 3)) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(f"{tmp_path}/docs")
    name, store = "spark.sql.files.maxPartitionBytes", exact_dedup.stored
    before, sizes = spark.conf.get(name), itertools.cycle(["3k", "900k", "9k", "40k"])

    def stored(df):
        out = store(df)
        spark.conf.set(name, next(sizes))
        return out

    monkeypatch.setattr(exact_dedup, "stored", stored)
    try:
        got = text_classes(spark.read.parquet(f"{tmp_path}/docs"), 9, lambda b: F.length(b).cast("long")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in got) == sorted(expected(rows))
