"""Quality measures against plain Python."""

import re
from collections import Counter

from pyspark.sql import functions as F

from rasterfold.llm.quality import cascade_order, judged, measured

LINE = "one two three four five six seven eight nine ten eleven twelve\n"
# Invented texts: null, blank, repeated lines and windows that overlap themselves, other white space.
TEXTS = [None, "", " \n\n", "a " * 40, LINE * 3, LINE + "x " + LINE, "a b c d e f g h " * 2 + "z", "#* $ | <a>\n#* $ | <a>\n\n", "é x y\x0bz",
         " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}%%%" for i in range(60)), " ".join(f"WORD{i}" for i in range(60)),
         " ".join(f"word{i // 3}" for i in range(60)), "w" * 50000]


def measures(t):
    t = t or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", t)
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered), failed


def test_measures_equal_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: r[1:] for r in judged(docs).collect()}
    for i, t in enumerate(TEXTS):
        assert tuple(got[i][:6]) == measures(t), t
    assert [i for i in got if got[i][6]] == [9]


def test_empty_table(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_slow_rules_run_last(spark):
    docs = spark.createDataFrame([(i, f"{LINE} {i}") for i in range(400)], "doc_id long, text string")
    sample = measured(docs).persist()
    # Both reject every text; one hashes its words a hundred times before.
    slow = F.size(F.filter(F.sequence(F.lit(1), F.lit(100)), lambda k: F.sha2(F.concat("text", k.cast("string")), 512) != "")) == 100
    for checks in ({"slow": slow, "quick": F.col("n_words") > 1}, {"quick": F.col("n_words") > 1, "slow": slow}):
        assert cascade_order(sample, checks) == ["quick", "slow"]
    sample.unpersist()
