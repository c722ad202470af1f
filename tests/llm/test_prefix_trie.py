"""The prefix trie against dictionaries of prefixes."""

import hashlib
import random

from rasterfold.llm.prefix_trie import ordered_turns, prefix_trie


def expected(turns, ids=()):
    said = {c: [] for c in ids}
    for c, place, role, text in sorted(turns):
        said.setdefault(c, []).append((role, text))
    members = {}
    for c, path in said.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in of if tuple(said[c]) == node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(of), len(node), parent, len(of), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def invented_turns():
    # Invented conversations over a few short turns, so that many share their openings.
    rnd, rows = random.Random(7), []
    for c in range(120):
        for place in range(rnd.choice([1, 2, 3, 4, 9])):
            rows.append((c, place, rnd.choice(["user", "model"]), rnd.choice(["", "yes", "no no", "a b c"])))
    return rows + [(500 + c, p, "user", f"same {p}") for c in range(60) for p in range(5)]


def test_trie_equals_brute_force(spark):
    rows = invented_turns()
    turns = spark.createDataFrame(rows, "conv_id long, place int, role string, text string").repartition(7)
    ids = spark.createDataFrame([(3,), (900,), (901,)], "conv_id long")
    for width in (2, 8):
        got = sorted(map(tuple, prefix_trie(turns, ids, width).collect()), key=str)
        assert got == expected(rows, (3, 900, 901))


def test_order_of_turns_with_nulls_and_ties(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, None, "y"), (None, 0, "a", "z"), (1, 2, "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = sorted(map(tuple, ordered_turns(turns).collect()))
    assert got == [(1, 0, "a", ""), (1, 1, "", "y"), (1, 2, "b", "x"), (1, 3, "b", "x")]


def test_role_and_text_are_told_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc")], "conv_id long, place int, role string, text string")
    assert prefix_trie(turns).where("depth = 1").count() == 2


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, place int, role string, text string")).count() == 0
