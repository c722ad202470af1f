"""Toxicity scores from a counterfactual-regularised classifier.

A logistic model over words and word beginnings is fitted to labelled texts.
Where a labelled text names a group of people ("women", "muslims"), a copy of
it names another group of the same kind instead, and the fit is penalised for
any change of score between the two. Group names that happen to be frequent
in toxic texts thus gain no weight of their own, and neutral mentions of a
group keep a low score.

The model is fitted on a bounded sample of labelled texts; which words and
beginnings it looks at is counted over that sample by Spark. Every text is
then scored whole, in the tasks that read it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterfold.llm.common import stored

#: Names of groups that take each other's place, by kind.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("disabled", "deaf", "blind"),
    ("old", "young", "elderly"),
)
#: At most so many labelled texts of each class are learned from, and features looked at.
SAMPLE, FEATURES = 4000, 3000
STARTS = (4, 5, 6)
REMEMBERED = 500_000
_letters = re.compile(r"[^\W\d_]+").findall


def features(run: str) -> set[str]:
    """The words in a run without white space, and their beginnings."""
    out = set()
    for word in _letters(run.lower()):
        out.add(word)
        out.update(word[:n] + "-" for n in STARTS if len(word) >= n)
    return out


def swapped(found: set[str], terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> set[str]:
    """The features of a text once each group name gave way to the next of its kind."""
    out = set(found)
    for kind in terms:
        named = [w for w in kind if w in found]
        for w in named:
            out -= features(w)
        for w in named:
            out |= features(kind[(kind.index(w) + 1) % len(kind)])
    return out


def fit(
    rows: list[tuple[np.ndarray, np.ndarray, int]], n_features: int, fairness: float = 10.0, l2: float = 2e-3, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias from (features, features after the swap, label) rows, by Adam steps.

    Both classes weigh the same. `fairness` is the weight of the mean squared
    change of score (before the logistic function) that the swap causes.
    """
    weights, bias = np.zeros(n_features), 0.0
    label = np.array([y for _, _, y in rows], float)
    if not len(rows) or label.min() == label.max():
        # Nothing to tell apart: without toxic examples no text is called toxic.
        return weights, 4.0 if len(rows) and label[0] else -4.0
    row = np.repeat(np.arange(len(rows)), [len(x) for x, _, _ in rows])
    column = np.concatenate([x for x, _, _ in rows]).astype(np.int64)
    changes = [(np.setdiff1d(x, z), np.setdiff1d(z, x)) for x, z, _ in rows]
    changes = [c for c in changes if len(c[0]) + len(c[1])]
    c_row = np.repeat(np.arange(len(changes)), [len(a) + len(b) for a, b in changes])
    c_column = np.concatenate([np.concatenate(c) for c in changes] or [np.zeros(0)]).astype(np.int64)
    sign = np.concatenate([np.r_[-np.ones(len(a)), np.ones(len(b))] for a, b in changes] or [np.zeros(0)])
    share = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    first, second = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], len(rows)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label)
        slope = np.bincount(column, error[row], n_features) + l2 * weights
        if changes:
            gap = np.bincount(c_row, sign * weights[c_column], len(changes))
            slope += 2 * fairness / len(changes) * np.bincount(c_column, sign * gap[c_row], n_features)
        slope = np.append(slope, error.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [set().union(*map(features, set((t.as_py() or "").split()))) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays(
            [batch["toxic"], pa.array(map(sorted, found), pa.list_(pa.string()))], ["toxic", "found"]
        )


class ToxicityModel:
    """Weights of words and word beginnings."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[str, ...]] = {}

    def scores(self, texts: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, weights, out = self.known, self.weights, []
        for text in texts:
            runs = set(text.split())
            for run in runs.difference(known):
                known[run] = tuple(f for f in features(run) if f in weights)
            present = {f for run in runs for f in known[run]}
            out.append(self.bias + sum(weights[f] for f in sorted(present)))
        return 1 / (1 + np.exp(-np.clip(np.array(out, float), -30, 30)))


def learned(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, n_features: int = FEATURES) -> ToxicityModel:
    """A model fitted to `labels` (doc_id, toxic) of `docs`, up to `sample` texts of each class.

    Labels other than 0 and 1 and labels of unknown documents are ignored.
    """
    some = [labels.where(f"toxic = {y}").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    # Two small integers a row, `sample` rows of each class at most.
    chosen = F.broadcast(some[0].unionByName(some[1]).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    texts = stored(
        docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text").mapInArrow(_described, "toxic int, found array<string>")
    )
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    ones, zeros = max(1, sizes.get(1, 0)), max(1, sizes.get(0, 0))
    counts = texts.select("toxic", F.explode("found").alias("f")).groupBy("f").agg(F.sum("toxic").alias("p"), F.count("*").alias("n"))
    rate, p, q = F.col("n") / (ones + zeros), F.col("p") / ones, (F.col("n") - F.col("p")) / zeros
    # How many standard errors the shares of the two classes lie apart.
    apart = F.abs(p - q) / F.sqrt(rate * (1.0000001 - rate) * (1 / ones + 1 / zeros))
    top = counts.where("n >= 3").orderBy(apart.desc(), "f").limit(n_features).select("f").collect()
    named = [w for kind in IDENTITY_TERMS for term in kind for w in sorted(features(term))]
    names = list(dict.fromkeys([r["f"] for r in top] + named))
    index = {f: i for i, f in enumerate(names)}

    rows = []
    wanted = docs.sparkSession.createDataFrame([(f,) for f in names], "f string")
    narrow = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select("row", "toxic", F.explode("found").alias("f"))
        .join(F.broadcast(wanted), "f")
        .groupBy("row", "toxic")
        .agg(F.sort_array(F.collect_list("f")).alias("found"))
    )
    for r in narrow.orderBy("toxic", "found").collect():
        found = set(r["found"])
        other = [index[f] for f in swapped(found) if f in index]
        rows.append((np.array(sorted(index[f] for f in found)), np.array(sorted(other)), r["toxic"]))
    weights, bias = fit(rows, len(names))
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for each row of `docs` (doc_id, text); null counts as empty.

    Only the text is looked at; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            scores = own.scores([t.as_py() or "" for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def below(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` whose text scores below `limit`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(own.scores([t.as_py() or "" for t in batch.column(text)]) < limit))

    return docs.mapInArrow(run, docs.schema)
