"""Toxicity scores: held-out accuracy, and what a swap of group names changes."""

import random

from rasterfold.llm.toxicity import features, learned, scored, swapped


def corpus(n=1200):
    # Invented texts: a tenth are rude, and rude ones name one group more often.
    rnd, rows = random.Random(7), []
    for i in range(n):
        words = [f"w{chr(97 + rnd.randint(0, 25))}{chr(97 + rnd.randint(0, 25))}" for _ in range(rnd.randint(5, 120))]
        rude = int(rnd.random() < 0.1)
        for _ in range(2 * rude):
            words.insert(rnd.randrange(len(words)), rnd.choice(["Dolt!", "blockhead", "nitwit."]))
        if rnd.random() < (0.7 if rude else 0.1):
            words.append("muslims")
        elif rnd.random() < 0.2:
            words.append("christians")
        rows.append((i, " ".join(words), rude))
    return rows


def test_held_out_texts_and_neutral_mentions(spark):
    rows = corpus()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:800]] + [(3, None), (None, 1), (99999, 1)], "doc_id long, toxic int")
    model = learned(docs, labels)
    got = {r["doc_id"]: r["score"] for r in scored(docs, model).collect()}
    assert sum((got[i] >= 0.5) == bool(y) for i, _, y in rows[800:]) >= 390
    a, b = model.scores(["wab wcd muslims wef", "wab wcd christians wef"])
    assert abs(a - b) < 0.05 and a < 0.5


def test_swap_changes_group_names_only():
    found = features("idiot") | features("women")
    assert swapped(found) == features("idiot") | features("men")


def test_odd_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 100000)], "doc_id long, text string")
    got = scored(docs, learned(docs, labels)).collect()
    assert len(got) == 3 and all(0 <= r["score"] <= 1 for r in got)
    assert scored(docs.limit(0), learned(docs.limit(0), labels)).count() == 0
