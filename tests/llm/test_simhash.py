"""SimHash components against comparing every pair of fingerprints."""

import random
import re

import xxhash

from rasterfold.llm.simhash import linked_texts, posted_together


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = [fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 4:
                root[top(i)] = top(j)
    least = {}
    for i, (d, _) in enumerate(rows):
        if d is not None:
            least[top(i)] = min(d, least.get(top(i), d))
    return sorted(((d, f"{p:016x}", least.get(top(i))) for i, ((d, _), p) in enumerate(zip(rows, prints))), key=str)


def invented_texts():
    # Invented texts: families of edited copies, exact copies in other case, short, blank and null ones.
    rnd, texts = random.Random(11), []
    for family in range(30):
        base = [f"w{rnd.randint(0, 500)}" for _ in range(rnd.choice([2, 5, 80, 700]))]
        for _ in range(rnd.choice([1, 3, 12])):
            text = list(base)
            for _ in range(rnd.randint(0, max(1, len(text) // 80))):
                text[rnd.randrange(len(text))] = f"X{rnd.randint(0, 99)}"
            texts.append(rnd.choice(["  ", "\n", " "]).join(text))
    texts += [None, "", " \t", "One", "oNE", "Ünder", "ünder", "a b c", texts[0].upper()]
    rnd.shuffle(texts)
    return [(d, t) for d, t in enumerate(texts)] + [(None, "one"), (None, "none like it"), (3, "twice used id"), (3, "x")]


def test_components_equal_brute_force(spark):
    rows = invented_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string").repartition(5)
    want = expected(rows)
    assert len({c for _, _, c in want}) < len(want) - 40
    # With short lists off, all links go through common values.
    for long in (1058, 1):
        assert sorted(map(tuple, linked_texts(docs, long=long).collect()), key=str) == want


def test_empty_table(spark):
    assert linked_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_entries_of_a_small_table_stay_off_the_driver(spark, tmp_path, capsys):
    spark.range(1000).selectExpr("xxhash64(id) print").write.parquet(f"{tmp_path}/prints")
    posted_together(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
