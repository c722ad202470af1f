"""Byte-pair encoding of whole texts with a word-based vocabulary, and decoding.

Each short word keeps its parts and the merge ranks of neighbouring parts in
two contiguous arrays. The lowest rank is found by scanning, the boundary
between its parts is deleted and the two ranks beside it are looked up again,
until no pair of parts can merge. The new words of some hundred documents take
these steps side by side. Words with many parts use a queue of ranks in place
of the scan, with the same result in n log n steps.

Text between white space is encoded on its own, so a Python worker remembers
the words it has seen, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOCABULARY = "word_bpe_49k.json"
#: A Python worker forgets the words it has seen once there are more.
REMEMBERED = 300_000
SCANNED_PARTS = 60
#: Characters of Unicode's White_Space property, as they stand in a pattern's class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NONE = 1 << 30


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100."""
    out, free = [], 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            out.append(chr(b))
        else:
            out.append(chr(free))
            free += 1
    return out


class WordBpe:
    """Encodes and decodes with one tokenizer file."""

    def __init__(self, path: str, content: str | None = None):
        if content is None:
            with open(path, encoding="utf-8") as f:
                content = f.read()
        spec = json.loads(content)
        model = spec["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | special).items()}
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.made = np.array([self.ids[a + b] for a, b in model["merges"]], np.int32)
        pairs = sorted((a << 32 | b, rank) for (a, b), rank in self.ranks.items())
        self.pair_keys = np.array([k for k, _ in pairs], np.int64)
        self.pair_ranks = np.array([r for _, r in pairs], np.int64)
        self.special = special
        self.marks = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", SPACE)
        self.words = regex.compile(pattern + r"|\n").findall
        self.gap = regex.compile(f"[{SPACE}]+").split
        letters = _byte_letters()
        self.inner = np.array([self.ids[x] for x in letters], np.int32)
        self.last = np.array([self.ids[x + self.suffix] for x in letters], np.int32)
        self.controls = regex.compile(r"[\x1c-\x1f]").search
        self.forget()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, NONE where they do not merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def _merged(self, words: list[bytes]) -> list[list[int]]:
        """The ids of short words, all scanned and merged side by side.

        Row w of `parts` has the parts of a word and row w of `ranks` those of
        its neighbouring parts. A step merges the lowest-ranked pair of every
        word, so each row loses one part and the arrays one column.
        """
        size = np.array([len(w) for w in words])
        width = int(size.max())
        column = np.arange(width)
        parts = np.full((len(words), width), -1, np.int32)
        letters = np.frombuffer(b"".join(words), np.uint8)
        parts[column < size[:, None]] = self.inner[letters]
        rows = np.arange(len(words))
        parts[rows, size - 1] = self.last[letters[np.cumsum(size) - 1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        out: list[list[int]] = [[]] * len(words)
        while len(rows):
            done = ranks.min(axis=1, initial=NONE) == NONE
            for row, ids, n in zip(rows[done].tolist(), parts[done].tolist(), size[done].tolist(), strict=True):
                out[row] = ids[:n]
            rows, parts, ranks, size = rows[~done], parts[~done], ranks[~done], size[~done] - 1
            if not len(rows):
                break
            each, at = np.arange(len(rows)), ranks.argmin(axis=1)
            parts[each, at] = self.made[ranks[each, at]]
            parts = np.delete(parts.ravel(), each * parts.shape[1] + at + 1).reshape(len(rows), -1)
            ranks = np.delete(ranks.ravel(), each * ranks.shape[1] + at).reshape(len(rows), -1)
            right = each[at < ranks.shape[1]]
            ranks[right, at[right]] = self._ranks(parts[right, at[right]], parts[right, at[right] + 1])
            left = each[at > 0]
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
        return out

    def _merged_by_queue(self, word: bytes) -> list[int]:
        """The ids of a word of any length."""
        parts, ranks, n = self.inner[list(word)].tolist(), self.ranks, len(word)
        parts[-1] = int(self.last[word[-1]])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks]
        heapq.heapify(queue)
        while queue:
            least, i, a, b = heapq.heappop(queue)
            j = after[i] if parts[i] == a else n
            if j >= n or parts[j] != b:
                continue  # one of the two has merged since
            parts[i], parts[j] = int(self.made[least]), -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n and (pair := (parts[x], parts[y])) in ranks:
                    heapq.heappush(queue, (ranks[pair], x, *pair))
        return [p for p in parts if p >= 0]

    def _learn(self, chunks: list[str]) -> None:
        """Remembers the ids and the decoded text of runs without white space."""
        # Letters are lowered one by one: a sigma at a word's end is no exception.
        plain = unicodedata.normalize("NFC", "\n".join(chunks)).replace("Σ", "σ").lower()
        words = self.words(plain)
        new = [(w, w.encode("utf-8")) for w in set(words).difference(self.known, "\n")]
        short = [(w, b) for w, b in new if len(b) <= SCANNED_PARTS]
        long = [(w, b) for w, b in new if len(b) > SCANNED_PARTS]
        found = self._merged([b for _, b in short]) if short else []
        found += [self._merged_by_queue(b) for _, b in long]
        for (word, _), ids in zip(short + long, found, strict=True):
            self.known[word] = np.array(ids, np.int32).tobytes(), self.decode(ids)
        at, ids, text = 0, b"", ""
        for word in [*words, "\n"]:
            if word == "\n":
                self.ids_of[chunks[at]], self.text_of[chunks[at]] = ids, text
                at, ids, text = at + 1, b"", ""
            else:
                more = self.known[word]
                ids, text = (ids + more[0], f"{text} {more[1]}") if ids else more

    def _runs(self, text: str) -> list[str]:
        """The runs of a text without white space; special tokens are runs of their own."""
        parts = self.marks.split(text) if "<|" in text else [text]
        return [c for part in parts for c in ([part] if part in self.special else filter(None, self.gap(part)))]

    def encode_batch(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """For each whole text its ids, as bytes of 32-bit integers, and its decoded text."""
        # str.split takes four control characters for white space that the vocabulary has as symbols.
        runs = [self._runs(t) if "<|" in t or self.controls(t) else t.split() for t in texts]
        if len(self.ids_of) > REMEMBERED or len(self.known) > REMEMBERED:
            self.forget()
        if new := list(set(chain.from_iterable(runs)).difference(self.ids_of)):
            self._learn(new)
        ids, text = self.ids_of.__getitem__, self.text_of.__getitem__
        return [b"".join(map(ids, r)) for r in runs], [" ".join(map(text, r)) for r in runs]

    def forget(self) -> None:
        """Starts with the special tokens alone."""
        self.known: dict[str, tuple[bytes, str]] = {}
        self.ids_of = {t: np.array([i], np.int32).tobytes() for t, i in self.special.items()}
        self.text_of = {t: t for t in self.special}

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_batch([text])[0][0], np.int32).tolist()

    def decode(self, ids) -> str:
        """Tokens joined by blanks, word-end marks and special tokens included."""
        return " ".join([self.tokens[i] for i in ids])


@lru_cache(maxsize=2)
def _loaded(content: str) -> WordBpe:
    return WordBpe("", content)


def encoded(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids (array of int) and decoded (string) for each row of `docs` (doc_id, text).

    `vocabulary` is the path of a tokenizer file, by default word_bpe_49k.json
    in the folder that TOKENIZER_DIR names; the calling process reads it and
    sends its content, of fixed size, to the tasks. A null text counts as
    empty: no ids and an empty decoded text. Other columns are ignored.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(content.value)
        for batch in batches:
            # Slices bound the memory that long texts need at once.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, decoded = bpe.encode_batch([t or "" for t in part["text"].to_pylist()])
                ends = pa.array(np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32))
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, flat), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"]
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)
