"""The filter report against running every order of the filters, one document at a time."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from rasterfold.llm.filter_audit import filter_interactions


def failed(text, earlier):
    words = text.split()
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": text in earlier,
    }


def expected(docs, labels):
    fails = {d: failed(t or "", {u or "" for e, u, _ in docs if e < d}) for d, t, _ in docs}
    quality, toxic = {d: q for d, q, _ in labels}, {d: t for d, _, t in labels}
    out = {}
    for part in {p or "" for _, _, p in docs}:
        ids = [d for d, _, p in docs if (p or "") == part]
        gone = {}
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                cut = [d for d in left if fails[d][f]]
                left = [d for d in left if not fails[d][f]]
                gone[f] = gone.get(f, 0) + len(cut)
                out[part, order, step] = [
                    len(left),
                    len(cut),
                    sum(fails[d][f] for d in ids) - len(cut),
                    sum(fails[d][f] and sum(fails[d].values()) == 1 for d in ids),
                    sum(quality.get(d) == 1 for d in cut),
                    sum(toxic.get(d) == 1 for d in cut),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(gone[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def invented_documents():
    # Invented texts that fail between none and all of the filters.
    rnd, docs = random.Random(3), []
    for d in range(150):
        if docs and rnd.random() < 0.3:
            text = rnd.choice(docs)[1]
        else:
            pool = 400 if rnd.random() < 0.6 else 30
            words = [f"w{rnd.randrange(pool)}" for _ in range(rnd.choice([0, 99, 100, 150]))]
            text = " ".join(w.upper() * 3 if rnd.random() < 0.3 else w for w in words) + rnd.choice(["", "", " #"])
        docs.append((d, text, rnd.choice(["en", "de", None])))
    return docs + [(900, None, "xx"), (901, "", "xx")]


COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_report_equals_brute_force(spark):
    docs = invented_documents()
    labels = [(d, d % 2, int(d % 3 == 0)) for d in range(0, 150, 2)] + [(4000, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("row", F.lit("x")).withColumn("words", F.lit(1))
    got = filter_interactions(table.repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COLUMNS) for r in got.collect()} == expected(docs, labels)


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (5, "a", "x"), (5, "a", "x"), (6, "a", "x"), (5, "b", "x"), (2, "b", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(6, None, None), (6, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    r = filter_interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) == (5, 2, 1, 0)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_interactions(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
