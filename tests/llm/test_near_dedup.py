"""Near duplicates against comparing every pair."""

import random

import numpy as np

from rasterfold.llm import near_dedup
from rasterfold.llm.near_dedup import near_classes, one_of_each_class, signatures
from rasterfold.llm.shingles import mixed


def brute(rows):
    sets = {}
    for d, t in rows:
        w = (t or "").split()
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}

    def top(d):
        return d if root[d] == d else top(root[d])

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: top(d) for d in sets}


def form_letters():
    # Invented letters on one form with eight entries: 0.78 similar to each other, a few pairs that share two entries 0.83.
    out = []
    for k in range(320):
        text = [f"f{i}" for i in range(328)]
        for entry in range(8):
            text[20 + 40 * entry] = f"e{k // 2 if k < 24 and entry < 2 else k + 1000}-{entry}"
        out.append(" ".join(text))
    return out


def corpus():
    # Invented texts: families of edited copies, exact copies, short, null and blank ones.
    rnd, rows = random.Random(4), []
    for _ in range(40):
        base = [f"w{rnd.randint(0, 300)}" for _ in range(rnd.choice([3, 8, 60, 300]))]
        for _ in range(rnd.choice([1, 2, 5, 12])):
            text = list(base)
            for _ in range(rnd.randint(0, max(1, len(text) // 60))):
                text[rnd.randrange(len(text))] = f"x{rnd.randint(0, 99)}"
            rows.append("  ".join(text))
    rows += [None, "", " \n", "one", "one ", "é ü", rows[3] + "\n"] + form_letters()
    rnd.shuffle(rows)
    return list(enumerate(rows))


def test_classes_equal_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_classes(docs).collect()}
    want = brute(rows)
    assert got == want
    left = one_of_each_class(docs)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(want.values()))


def test_repeated_passages_do_not_part_texts(spark):
    # Invented pairs with 0.81 of their shingles in common; the second text repeats a third of them 50 times.
    rows = []
    for k in range(0, 300, 2):
        words = [f"p{k}-{i}" for i in range(104)]
        rows += [(k, " ".join(words[:96])), (k + 1, " ".join(words[4:] + words[60:90] * 50))]
    got = near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"]) for r in got} == {(d, d - d % 2) for d, _ in rows}


def clause_texts(n):
    # Invented contracts: 12 of 40 clauses each, in any order; every tenth is the one before it with a new last word.
    rnd, out = random.Random(9), []
    for k in range(n):
        picked = rnd.sample(range(40), 12)
        text = " ".join(f"c{c}-{i}" for c in picked for i in range(25))
        out.append(out[-1].rsplit(" ", 1)[0] + " new" if k % 10 == 9 else text)
    return list(enumerate(out))


def test_texts_of_common_clauses_are_not_all_compared(spark, monkeypatch):
    compared, links = [], near_dedup._links

    def counted(pairs, sets, similarity):
        compared.append(pairs.count())
        return links(pairs, sets, similarity)

    monkeypatch.setattr(near_dedup, "_links", counted)
    rows = clause_texts(1200)
    got = near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {d: d - (d % 10 == 9) for d, _ in rows}
    assert sum(compared) < 4 * len(rows), compared


def test_rows_without_id_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(map(tuple, near_classes(docs).collect()), key=str)
    assert got == sorted([(None, None, 1), (None, None, 1), (1, 1, 2), (1, 1, 2), (2, 2, 1)], key=str)
    assert one_of_each_class(docs).count() == 5


def test_empty_table(spark):
    assert near_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_agreement_estimates_the_probability_jaccard():
    items = mixed(np.arange(60, dtype=np.uint64))
    p, q = np.r_[np.full(40, 3.0), np.zeros(20)], np.r_[np.zeros(10), np.ones(30), np.full(20, 2.0)]
    both = (p > 0) & (q > 0)
    want = sum(1 / np.maximum(p / p[i], q / q[i]).sum() for i in np.flatnonzero(both))
    rows = np.r_[np.zeros(40, int), np.ones(50, int)]
    got = signatures(np.r_[items[:40], items[10:]], rows, np.r_[p[:40], q[10:]], 2, 20000)
    assert abs((got[0] == got[1]).mean() - want) < 0.02
