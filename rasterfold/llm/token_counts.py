"""Word-piece token counts by one pass over each word.

The vocabulary is a trie. A node has a failure link: where matching goes on
once the longest pieces of what was read are cut off, and a number: how many
pieces that cuts off. Following links when no child fits gives the length of
the greedy longest-match split in time linear in the word, without building a
piece (Song et al., "Fast WordPiece Tokenization", 2021).

The pieces that may start a word carry a mark, so the walk starts at the
mark's node and goes on, after the first cut, at the root.
"""

from __future__ import annotations

import os
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

VOCABULARY = "piece_bpe_32k.model"
MARK = "▁"
#: A Python worker forgets the words it has counted once there are more.
REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces of words over a vocabulary of strings; word starts begin with `mark`."""

    def __init__(self, pieces: Iterable[str], mark: str = MARK):
        self.child: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            at = 0
            for c in piece:
                at = self._step(at, c, whole)
            whole[at] = at > 0
        self.start = self._step(0, mark, whole)
        # What follows a first piece never starts with the mark.
        starts = self.child[0].pop(mark)
        self.link: list[int] = [-1] * len(whole)
        self.cut = [0] * len(whole)
        # The bare mark costs a piece only if the vocabulary has it on its own.
        if whole[self.start]:
            self.link[self.start], self.cut[self.start] = 0, 1
        queue = deque([(0, c, v) for c, v in self.child[0].items()] + [(starts, c, v) for c, v in self.child[starts].items()])
        while queue:
            parent, c, node = queue.popleft()
            if whole[node]:
                self.link[node], self.cut[node] = 0, 1
            elif parent:
                at, cut = self.link[parent], self.cut[parent]
                while at >= 0 and c not in self.child[at]:
                    cut, at = cut + self.cut[at], self.link[at]
                if at >= 0:
                    self.link[node], self.cut[node] = self.child[at][c], cut
            queue.extend((node, d, v) for d, v in self.child[node].items())
        self.known: dict[str, int] = {}

    def _step(self, at: int, c: str, whole: list[bool]) -> int:
        if c not in self.child[at]:
            self.child[at][c] = len(self.child)
            self.child.append({})
            whole.append(False)
        return self.child[at][c]

    def word(self, text: str) -> int:
        """Pieces of the word, or 0 if the vocabulary cannot spell it."""
        child, link, cut = self.child, self.link, self.cut
        at, n = self.start, 0
        for c in text:
            while (to := child[at].get(c)) is None:
                n += cut[at]
                at = link[at]
                if at < 0:
                    return 0
            at = to
        while at > 0:
            n += cut[at]
            at = link[at]
        return n if at == 0 else 0

    def text(self, text: str) -> tuple[int, int, int]:
        """Words, tokens and unknown words; an unknown word is one token."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, words, tokens, unknown = self.known, 0, 0, 0
        for w, times in Counter(text.split()).items():
            n = known.get(w)
            if n is None:
                n = known[w] = self.word(w)
            words += times
            tokens += times * (n or 1)
            unknown += 0 if n else times
        return words, tokens, unknown


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceCounter:
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_proto=model)
    ids = range(p.get_piece_size())
    return PieceCounter(p.id_to_piece(i) for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i)))


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_words, n_tokens and n_unknown for each row of `docs` (doc_id, text).

    Words stand between white space (Unicode's). `vocabulary` is the path of a
    sentencepiece model whose pieces are used, by default piece_bpe_32k.model
    in the folder that TOKENIZER_DIR names. Null and blank texts have no
    tokens. Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _loaded(model.value)
        for batch in batches:
            counts = [counter.text(t.as_py() or "") for t in batch["text"]]
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long")
