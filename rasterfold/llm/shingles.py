"""Word shingles of Arrow text columns as 64-bit numbers, computed in numpy.

A word is a run of characters other than ASCII white space. All functions work
on whole batches: positions of words come from one pass over the bytes, hashes
of words from running sums, so no Python loop runs over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone, as a whole.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of `x` (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of `column`, at least one row each."""
    sizes = np.array([0 if n is None else n for n in pc.binary_length(batch[column]).to_pylist()], np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the row borders in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = borders[(borders > 0) & (borders < len(data))]
    first[cut] |= inside[cut]
    last[cut - 1] |= inside[cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array, read_as: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, and for each row where its words start (one more at the end).

    `read_as` gives the byte to read for each of the 256.
    """
    data, borders = text_bytes(texts)
    data = data if read_as is None else read_as[data]
    starts, ends = word_spans(data, borders)
    powers = np.cumprod(np.full(len(data) + 1, _BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers[: len(data)])])
    back = np.cumprod(np.full(len(data) + 1, _INVERSE))
    return mixed((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, borders)


def shingles(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each run of `width` words within a row, and its row.

    A row with fewer words has one shingle of all its words, an empty row none.
    """
    n = np.diff(rows)
    count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), count)
    first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + rows[:-1][row]
    padded = np.append(words, np.zeros(1, np.uint64))
    out = np.zeros(len(row), np.uint64)
    for k in range(width):
        at = first + k
        out = out * _BASE + padded[np.where(at < rows[1:][row], at, len(words))]
    return mixed(out), row
