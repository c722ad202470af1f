"""Language identification with a bidirectional gated recurrent network over bytes.

Text is read in windows of fixed length that together cover every byte. One
gated recurrent layer reads a window forwards, another backwards; from both
states each position gets a probability for every language, and the
probabilities of a document's letters are averaged. The network is trained in
numpy by backpropagation through time, on pieces drawn at random from the whole
texts of a bounded sample of documents.

All windows of a piece of text take a step together, so a step is one small
matrix product over some thousand windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.llm.shingles import slices, text_bytes

WINDOW, HIDDEN = 96, 8
#: What is learned from: documents for each language, pieces drawn from them, and characters of a piece.
SAMPLE, PIECES, PIECE = 600, 900, 300
UNKNOWN = "und"
#: Capital ASCII letters are read as small ones.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _gate(x: np.ndarray) -> np.ndarray:
    """A straight-line sigmoid."""
    return np.clip(0.25 * x + 0.5, 0, 1)


class ByteNetwork:
    """Parameters of the two layers and the output; arrays have one column per window."""

    def __init__(self, n_labels: int, hidden: int = HIDDEN, seed: int = 5):
        rnd = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {}
        for side in "fb":
            self.p["in_" + side] = rnd.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.p["gates_" + side] = rnd.normal(0, 0.3, (2 * hidden, hidden)).astype(np.float32)
            self.p["new_" + side] = rnd.normal(0, 0.3, (hidden, hidden)).astype(np.float32)
            self.p["out_" + side] = rnd.normal(0, 0.3, (n_labels, hidden)).astype(np.float32)
        self.p["bias"] = np.zeros((n_labels, 1), np.float32)

    def _layer(self, data: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each position of `data` (positions x windows), and what training needs."""
        n, h = self.hidden, np.zeros((self.hidden, data.shape[1]), np.float32)
        table, gates, new = (np.ascontiguousarray(self.p[k + side]) for k in ("in_", "gates_", "new_"))
        states, past = np.empty((len(data), n, data.shape[1]), np.float32), []
        for t in range(len(data)) if side == "f" else reversed(range(len(data))):
            x = table[data[t]].T
            a = x[: 2 * n] + gates @ h
            g = _gate(a)
            r, z = g[:n], g[n:]
            c = np.tanh(x[2 * n :] + new @ (r * h))
            after = h + z * (c - h)
            if keep:
                past.append((t, h, r, z, c))
            states[t] = h = after
        return states, past

    def labels(self, data: np.ndarray) -> np.ndarray:
        """Probability of each label at each position: positions x labels x windows."""
        z = self.p["out_f"] @ self._layer(data, "f", False)[0]
        z += self.p["out_b"] @ self._layer(data, "b", False)[0]
        z += self.p["bias"]
        np.exp(z - z.max(axis=1, keepdims=True), out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def slopes(self, data: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the positions, weighted, and its slope for each parameter."""
        layers = {side: self._layer(data, side, True) for side in "fb"}
        z = sum(self.p["out_" + s] @ layers[s][0] for s in "fb") + self.p["bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        z /= z.sum(axis=1, keepdims=True)
        each = np.arange(data.shape[1])
        weight = weight / max(weight.sum(), 1)
        loss = float(-(weight * np.log(z[:, label, each] + 1e-9)).sum())
        z[:, label, each] -= 1
        z *= weight[:, None, :]
        out = {"bias": z.sum(axis=(0, 2))[:, None]}
        n, one_hot = self.hidden, np.eye(256, dtype=np.float32)
        for side in "fb":
            states, past = layers[side]
            out["out_" + side] = np.einsum("tlb,tnb->ln", z, states)
            from_out = self.p["out_" + side].T @ z
            d_table, d_gates, d_new = (np.zeros_like(self.p[k + side]) for k in ("in_", "gates_", "new_"))
            back = np.zeros_like(states[0])
            for t, h, r, u, c in reversed(past):
                d = from_out[t] + back
                d_c = d * u * (1 - c * c)
                through = self.p["new_" + side].T @ d_c
                d_u = d * (c - h) * (0.25 * ((u > 0) & (u < 1)))
                d_r = through * h * (0.25 * ((r > 0) & (r < 1)))
                d_a = np.concatenate([d_r, d_u])
                back = d * (1 - u) + through * r + self.p["gates_" + side].T @ d_a
                d_gates += d_a @ h.T
                d_new += d_c @ (r * h).T
                d_table += one_hot[:, data[t]] @ np.concatenate([d_a, d_c]).T
            out |= {"in_" + side: d_table, "gates_" + side: d_gates, "new_" + side: d_new}
        return loss, out


def _windows(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions x windows of bytes, which of them are letters, and each window's row."""
    sizes = np.diff(borders)
    count = -(-sizes // length)
    row = np.repeat(np.arange(len(sizes)), count)
    first = borders[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * length
    at = first + np.arange(length)[:, None]
    inside = at < borders[1:][row]
    cut = np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))], 32) if len(row) else np.zeros((length, 0), np.uint8)
    return _FOLD[cut], _LETTER[cut], row


def trained(texts: list[str], labels: list[str], steps: int = 300, batch: int = 256, seed: int = 5) -> tuple[ByteNetwork, list[str]]:
    """A network fitted to labelled texts, and its labels in order."""
    names = sorted(set(labels))
    net = ByteNetwork(max(1, len(names)), seed=seed)
    data, letter, row = _windows(*text_bytes(pa.array(texts, pa.string())), WINDOW)
    if len(names) < 2 or not letter.any():
        return net, names
    label = np.array([names.index(x) for x in labels])[row]
    share = 1 / np.bincount(label, minlength=len(names)).clip(1)[label]
    rnd = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rnd.choice(len(row), batch, p=share / share.sum())
        _, slopes = net.slopes(data[:, pick], label[pick], letter[:, pick].astype(np.float32))
        size = np.sqrt(sum(float((v * v).sum()) for v in slopes.values()))
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for k, v in slopes.items():
            v = v / max(1.0, size)
            first[k] = 0.9 * first[k] + 0.1 * v
            second[k] = 0.99 * second[k] + 0.01 * v * v
            net.p[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net, names


def learned(docs: DataFrame, sample: int = SAMPLE, pieces: int = PIECES) -> tuple[ByteNetwork, list[str]]:
    """A network trained on up to `sample` rows of `docs` (doc_id, text, lang) per language.

    Their whole texts are cut up, and `pieces` for each language are drawn from all.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.where("lang is not null").select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= sample)
    # `sample` rows for each language at most.
    chosen = F.broadcast(ids.select("doc_id").distinct())
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "at"), "text")
    rows = (
        docs.where("lang is not null and text is not null")
        .join(chosen, "doc_id", "left_semi")
        .select("lang", "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))).alias("at", "text"))
        .withColumn("n", F.row_number().over(drawn))
        .where(F.col("n") <= pieces)
        .select("lang", "text")
        .collect()
    )
    rows.sort()
    return trained([r["text"] for r in rows], [r["lang"] for r in rows])


def identified(docs: DataFrame, net: ByteNetwork, names: list[str]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of `docs` (doc_id, text).

    The whole text is read, and nothing but the text. A text that is null or
    has no letter is `und` with score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((net, names))

    def pooled(net: ByteNetwork, names: list[str], texts: pa.Array) -> tuple[list[str], np.ndarray]:
        data, borders = text_bytes(texts)
        cut, letter, row = _windows(data, borders, WINDOW)
        total = np.zeros((len(texts), max(1, len(names))))
        for at in range(0, len(row), 2048):
            part = slice(at, at + 2048)
            found = np.einsum("tlb,tb->bl", net.labels(cut[:, part]), letter[:, part].astype(np.float32))
            np.add.at(total, row[part], found)
        letters = np.bincount(row, letter.sum(axis=0), len(texts))
        share = total / np.maximum(letters, 1)[:, None]
        has = np.bincount(np.repeat(np.arange(len(texts)), np.diff(borders)), _LETTER[data] & (data < 128), len(texts)) > 0
        for i in np.flatnonzero(~has & (letters > 0)):
            has[i] = any(map(str.isalpha, texts[int(i)].as_py()))
        best = share.argmax(axis=1)
        known = has & bool(names)
        return [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.where(known, share.max(axis=1).clip(0, 1), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, names = shared.value
        for batch in batches:
            for part in slices(batch):
                lang, score = pooled(net, names, part["text"])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
