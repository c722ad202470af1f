"""Encoding and decoding against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from rasterfold.llm.bpe import VOCABULARY, WordBpe, encoded

# Invented odd texts: special tokens as text, other scripts, marks, controls, long words.
TEXTS = [
    None, "", " \n", "Hello, World's best don't 1234 déjà-vu", "<|startoftext|>a <|endoftext|><|endoftext|>b<|x|>", "ΣΑΣ ΟΔΟΣ. ΑΣ",
    "İstanbul é ́x ﬁ Å", "a\x1cb\x1d c\x85d e　f​g᠎h", "日本語 한국어 𝔘𝔫𝔦 😀😀 ½ Ⅷ ٣", "a" * 3000, "ab" * 700 + "!" * 900,
    "x" * 61 + " " + "the" * 21, "'s 'T can'ts ''re", "ǅ ẞ Ω K ͅ",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_texts_equal_the_library(spark, library):
    rnd = random.Random(1)
    pools = ["abcdefghijklmnopqrstuvwxyz  ", "aábBcÇ'-.,0123 \n", "".join(map(chr, range(1, 0x250))), "ΑΒΣσςЖж日あ̧́ "]
    texts = TEXTS + ["".join(rnd.choices(p, k=rnd.randint(1, 200))) for p in pools for _ in range(100)]
    got = encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == want, texts[r["doc_id"]]
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_queue_equals_scan():
    bpe = WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rnd = random.Random(2)
    words = ["".join(rnd.choices("aaabent", k=rnd.randint(1, 50))).encode() for _ in range(300)]
    assert bpe._merged(words) == [bpe._merged_by_queue(w) for w in words]


def test_empty_table(spark):
    assert encoded(spark.createDataFrame([], "doc_id long, text string")).count() == 0
