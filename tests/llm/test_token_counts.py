"""Token counts against greedy matching and the tokenizers library's word pieces."""

import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import WhitespaceSplit

from rasterfold.llm.token_counts import VOCABULARY, PieceCounter, token_counts


def greedy(word, pieces):
    rest, n = "▁" + word, 0
    while rest:
        size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces and not (n and rest[0] == "▁")), 0)
        if not size:
            return 0
        rest, n = rest[size:], n + 1
    return n


def test_counts_equal_greedy_matching_on_random_vocabularies():
    rnd = random.Random(1)
    for _ in range(300):
        pieces = {rnd.choice(["", "▁"]) + "".join(rnd.choices("abc", k=rnd.randint(1, 5))) for _ in range(rnd.randint(1, 25))}
        pieces |= {"▁"} if rnd.random() < 0.5 else set()
        counter = PieceCounter(pieces)
        for _ in range(40):
            word = "".join(rnd.choices("abc▁", [5, 5, 5, 1], k=rnd.randint(1, 12)))
            assert counter.word(word) == greedy(word, pieces), (word, pieces)


def test_texts_equal_word_pieces_of_the_library(spark):
    p = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    plain = [p.id_to_piece(i) for i in range(3, p.get_piece_size()) if not p.is_byte(i)]
    # The library marks what follows a first piece; it has no piece for a bare word start.
    words = [w for w in plain if w != "▁"]
    vocabulary = {"[UNK]": 0} | {w[1:] if w[0] == "▁" else "##" + w: i + 1 for i, w in enumerate(words)}
    library = Tokenizer(WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6))
    library.pre_tokenizer = WhitespaceSplit()
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choices("abcdeinorstéß", k=rnd.randint(1, 12))) for _ in range(50)) for _ in range(20)]
    texts = [" ".join(w for w in t.split() if "▁" + w[0] in plain) for t in texts]
    counter = PieceCounter(words)
    for t in texts:
        assert counter.text(t)[1] == len(library.encode(t).tokens)
    rows = [*enumerate(texts), (90, None), (91, " \n"), (92, "\U0001f9ff a" * 3), (93, "ab" * 30000)]
    got = {r[0]: r[1:] for r in token_counts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pieces = set(plain)
    for i, t in rows[:-1]:
        counts = [greedy(w, pieces) for w in (t or "").split()]
        assert got[i] == (len(counts), sum(c or 1 for c in counts), counts.count(0))
    assert got[93][0] == 1 and got[93][1] > 1000
