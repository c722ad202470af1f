"""Personal data against the plain patterns, and what the classifier adds. All data are made up."""

import random
import re
import time

import pyarrow as pa

from rasterfold.llm.personal_data import KINDS, _found, exact_spans, luhn, personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(EMAIL, text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            if low <= len(d) <= high and (kind == 3 or luhn(d)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_exact_rules_equal_the_plain_patterns():
    rnd = random.Random(1)
    parts = ["a", "b@", "@", ".", "c.de", "1", "22", "255", "256", "-", " ", "+", "(", ")", "+1 555", "4111111111111111", "é", "%", "\n", "000001"]
    for _ in range(20000):
        text = "".join(rnd.choices(parts, k=rnd.randint(1, 25)))
        assert exact_spans(text) == plain(text), text


def test_spans_of_texts(spark):
    rows = [(i, f"word call (212) 555-01{i % 90 + 10} word and mail a{i}@mail.com, host 10.2.3.{i % 250}") for i in range(300)]
    rows += [(900, None), (901, ""), (902, "nothing at all, version 1.2"), (903, "1" * 200000), (904, "é +1 (212) 555-0100 x")]
    got = {r["doc_id"]: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, t in rows:
        exact = [f"{KINDS[k]}:{a}:{b}" for a, k, b in exact_spans(t or "")]
        assert got[i]["exact"] == exact and set(exact) <= set(got[i]["spans"])
    assert got[5]["spans"][0] == "phone:10:24" and got[904]["exact"] == ["phone:2:19"]
    assert not any(got[i]["spans"] for i in (900, 901, 902, 903))


def test_written_out_addresses_in_any_case():
    # Invented addresses; the last text also has a digit.
    small = ["write to joe (at) example (dot) com", "joe [at] example.com", "room 5, joe (at) example (dot) com"]
    for text in small:
        batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, text.upper()]})
        one, two = next(_found(iter([batch])))["voted"].to_pylist()
        assert len(one) == 1 and one == two


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_many_spans_in_one_text_take_seconds(spark):
    text = " ".join(f"name{i} (at) host{i} (dot) com, user{i}@mail.example" for i in range(50000))
    began = time.perf_counter()
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row["exact"]) == 50000 and time.perf_counter() - began < 60
