"""Language identification: slopes against differences, and held-out accuracy."""

import random

import numpy as np

from rasterfold.llm.language import ByteNetwork, identified, learned


def test_slopes_equal_differences():
    rnd = np.random.default_rng(1)
    net = ByteNetwork(3, hidden=4)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    data, label = rnd.integers(97, 103, (7, 5)).astype(np.uint8), rnd.integers(0, 3, 5)
    weight = rnd.integers(0, 2, (7, 5)).astype(float)
    _, slopes = net.slopes(data, label, weight)
    for k, v in net.p.items():
        for _ in range(6):
            i = tuple(rnd.integers(0, s) if k[:2] != "in" or a else rnd.integers(97, 103) for a, s in enumerate(v.shape))
            old, step = v[i], 1e-3
            v[i] = old + step
            up, _ = net.slopes(data, label, weight)
            v[i] = old - step
            down, _ = net.slopes(data, label, weight)
            v[i] = old
            assert abs((up - down) / (2 * step) - slopes[k][i]) < 1e-3, k


def corpus(n=900):
    # Invented languages: words of two to five syllables from sets of their own.
    sets = {"aa": ["ka", "ti", "mo", "ren", "sul"], "bb": ["ché", "eau", "re", "ti", "ment"], "cc": ["schu", "ber", "mo", "ung", "ß"]}
    rnd, rows = random.Random(3), []
    for i in range(n):
        lang = rnd.choice(list(sets))
        words = ["".join(rnd.choices(sets[lang], k=rnd.randint(2, 5))) for _ in range(rnd.choice([8, 40, 200]))]
        rows.append((i, " ".join(words).capitalize() + ".", lang))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, x if i < 600 else None) for i, t, x in rows], "doc_id long, text string, lang string")
    net, names = learned(docs)
    odd = spark.createDataFrame([(2000, None), (2001, ""), (2002, "12 — !"), (2003, "Ж"), (None, "ka")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identified(docs.select("doc_id", "text").unionByName(odd), net, names).collect()}
    assert sum(got[i][0] == x for i, _, x in rows[600:]) >= 294
    assert [got[i][0] for i in (2000, 2001, 2002)] == ["und"] * 3 and got[2003][0] in names and len(got) == 905
    assert all(0 <= s <= 1 for _, s in got.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identified(docs, *learned(docs)).count() == 0
