"""Mixing against its promises and a seat-by-seat Sainte-Lague."""

import random

from pyspark.sql import functions as F

from rasterfold.llm.mixing import highest_quotients, mix, mixed_corpus, source_targets


def seat_by_seat(weights, seats, caps):
    held = [0] * len(weights)
    for _ in range(seats):
        free = [i for i in range(len(weights)) if held[i] < caps[i] and weights[i] > 0]
        if not free:
            break
        held[max(free, key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
    return held


def test_quotients_equal_seat_by_seat():
    rnd = random.Random(3)
    for _ in range(200):
        weights = [rnd.choice([0, rnd.randint(1, 20), rnd.random() * 500]) for _ in range(rnd.randint(1, 9))]
        caps = [rnd.choice([1, 5, 1000]) for _ in weights]
        seats = rnd.randint(0, 60)
        assert highest_quotients(weights, seats, [1000] * len(weights)) == seat_by_seat(weights, seats, [1000] * len(weights))
        assert sum(highest_quotients(weights, seats, caps)) == sum(seat_by_seat(weights, seats, caps))


def test_targets_stop_at_twice_the_size():
    got = source_targets([10, 1000, 1000], [3, 1, 2])
    assert got[0] == 20 and abs(sum(got) - 1.5 * 2010) < 1e-6 and abs(got[2] - 2 * got[1]) < 1e-6
    assert source_targets([], []) == [] and source_targets([0, 0], [3, 1]) == [0, 0]


def corpus(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join("w%d" % j for j in range(rnd.choice([0, 1, 30, 90, 400]))), rnd.choice("aaaab") if i % 9 else None) for i in range(1500)]
    rows += [(1500, None, "a"), (1500, " \n ", "a"), (None, "x y", "c"), (7, rows[7][1], rows[7][2])]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("s"))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows, docs = corpus(spark)
    got = mix(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(7)).collect()))
    by = {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        t = by.setdefault(r["source"], [0, 0, r["target"], r["source_size"]])
        t[0] += r["taken"]
        t[1] += r["size"]
    names = sorted(by, key=lambda s: (s is None, s or ""))
    want = source_targets([by[s][1] for s in names], [(3, 1, 2)[i % 3] for i in range(len(names))])
    for s, w in zip(names, want, strict=True):
        taken, size, target, source_size = by[s]
        assert size == source_size and abs(target - w) < 1e-6 and abs(taken - target) <= 128


def test_mixed_corpus_has_whole_documents_near_the_mix(spark):
    _, docs = corpus(spark)
    docs = docs.where("doc_id is not null and doc_id != 7 and doc_id != 1500")
    out = mixed_corpus(docs)
    assert out.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    words, times = {}, {}
    for r in out.collect():
        assert r["text"] == texts[r["doc_id"]]
        words[r["source"]] = words.get(r["source"], 0) + len(r["text"].split())
        times[r["doc_id"]] = times.get(r["doc_id"], 0) + 1
    mixed = {r["doc_id"]: r for r in mix(docs).collect()}
    assert max(times.values()) <= 2
    # Documents away from the edges are taken as often as the mix says; a source has at most three shards here.
    assert sum(times.get(d, 0) * r["size"] != r["taken"] for d, r in mixed.items()) <= 2 * 3 * 3
    for source in {r["source"] for r in mixed.values()}:
        taken = sum(r["taken"] for r in mixed.values() if r["source"] == source)
        assert abs(words[source] - taken) <= 3 * 200


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_many_small_sources_come_near_their_targets(spark):
    rows = [(i, "one two three four five six seven eight nine ten", f"s{i:04}") for i in range(1000)]
    got = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 1 for r in got)


def test_columns_with_like_names_are_kept(spark):
    rows = [(i, "a b c " * (i + 1), "s", "mine", "too") for i in range(9)]
    mixed = mixed_corpus(spark.createDataFrame(rows, "doc_id long, text string, source string, size_ string, words string"))
    assert {(r["size_"], r["words"]) for r in mixed.collect()} == {("mine", "too")}
