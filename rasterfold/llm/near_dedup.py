"""Near-duplicate texts by ProbMinHash, banding and exact verification.

Signatures. The word shingles of a text are weighted by 1 + ln(occurrences).
Each shingle sends arrivals of a Poisson process whose rate is its weight, and
each arrival falls on a random component of the signature; a component keeps
the shingle that came first. Two signatures agree in a component with
probability equal to the probability Jaccard similarity of the texts (Ertl,
"ProbMinHash", 2020). A shingle stops sending once its next arrival is later
than what every component holds, so a long text costs little more than one
arrival per shingle. A text that repeats shingles has a second signature, with
equal weights, whose components agree with the probability that links go by: the
Jaccard similarity of the sets.

Candidates. Texts that agree in all components of a band share a bucket. Texts
with the same words are one node from the start. No bucket is expanded into
pairs: it has a leader, its text with the most company over all buckets. In a
large group that is a text with few edits, which is similar to most others and
leads most of their buckets. First each text is compared with one leader only;
then leaders are compared with all texts of other classes in their buckets and
make room for the next, until a round finds no further link. Texts whose buckets
still hold several classes, such as letters written on one form, are then
matched by their rarest shingles, which misses no link within a bucket. Where
even the rarest are common, as in texts put together from the same clauses, only
texts of one bucket are matched, so unlike texts are not compared.

Verification. A link needs a Jaccard similarity of the two sets of shingles of
at least the threshold. Classes are the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.llm.common import fresh, let, stored
from rasterfold.llm.shingles import mixed, shingles, slices, word_hashes
from rasterfold.operators.components import component_roots

WIDTH = 5
SIMILARITY = 0.8
#: A pair at 0.8 shares a bucket with probability 1 - (1 - 0.8 ** 6) ** 30 = 0.9999, one at 0.3 with 0.02.
BANDS, BAND_ROWS = 30, 6
#: A shingle of more texts than this pairs only those that share a bucket.
FEW_TEXTS = 50
_STEP = np.uint64(0xD1B54A32D192ED03)


def signatures(items: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """ProbMinHash signature of each row, given its distinct items and their weights.

    `items` are 64-bit numbers and `rows` the row of each. A row without items
    has zeros.
    """
    first = np.full(n_rows * size, np.inf)
    out = np.zeros(n_rows * size, np.uint64)
    at, state = np.zeros(len(items)), items
    while len(items):
        state = mixed(state + _STEP)
        # The upper 52 bits give the waiting time, the others the component.
        at = at - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weights
        slot = rows * size + (mixed(state) % np.uint64(size)).astype(np.int64)
        early = at < first[slot]
        np.minimum.at(first, slot[early], at[early])
        won = early & (at == first[slot])
        out[slot[won]] = items[won]
        last = first.reshape(n_rows, size).max(axis=1)
        on = at < last[rows]
        items, rows, weights, at, state = items[on], rows[on], weights[on], at[on], state[on]
    return out.reshape(n_rows, size)


def _distinct(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles in order of row and number, their rows and how often each occurs."""
    found, row = shingles(words, rows, width)
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    return found[first], row[first], np.diff(np.append(first, len(found)))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _band_keys(signature: np.ndarray, bands: int, band_rows: int) -> np.ndarray:
    """A number for each band of each signature."""
    keys = np.zeros((len(signature), bands), np.uint64)
    for k in range(band_rows):
        keys = mixed(keys * _STEP + signature[:, k::band_rows] + np.uint64(1))
    return mixed(keys + np.arange(bands, dtype=np.uint64))


def _signed(batches: Iterator[pa.RecordBatch], width: int, bands: int, band_rows: int) -> Iterator[pa.RecordBatch]:
    """doc_id, two numbers for the sequence of words, and the keys of its bands (none without words)."""
    for batch in batches:
        for part in slices(batch):
            words, rows = word_hashes(part["text"])
            found, row, count = _distinct(words, rows, width)
            n = part.num_rows
            # Without repeated shingles both signatures are the same.
            repeats = (np.bincount(row, count > 1, n) > 0)[row]
            keys = _band_keys(signatures(found, row, np.ones(len(found)), n, bands * band_rows), bands, band_rows)
            weighted = signatures(found[repeats], row[repeats], 1 + np.log(count[repeats]), n, bands * band_rows)
            more = _band_keys(weighted, bands, band_rows)
            used = np.repeat(np.diff(rows)[:, None] > 0, 2 * bands, axis=1)
            used[:, bands:] &= (np.bincount(row[repeats], minlength=n) > 0)[:, None] & (more != keys)
            keys = np.hstack([keys, more])[used]
            place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
            texts = []
            for salt in (1, 2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(words + mixed(place.astype(np.uint64) * _STEP + np.uint64(salt))))])
                texts.append(pa.array((sums[rows[1:]] - sums[rows[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *texts, _lists(keys, used.sum(axis=1))], ["doc_id", "text_a", "text_b", "keys"]
            )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, rows = word_hashes(part["text"])
            found, row, _ = _distinct(words, rows, width)
            sizes = np.bincount(row, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part["node"], _lists(found, sizes)], ["node", "items"])


def _enough(common: Column, one: Column, two: Column, similarity: float) -> Column:
    """Whether sets of sizes `one` and `two` with `common` shared items are similar enough."""
    return common >= similarity * (one + two - common)


def _links(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of `pairs` (a, b and other columns) whose sets are similar enough.

    The set of a text travels to its leader b, so that a leader's own set is
    sent once, however many texts it leads.
    """
    one = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    alike = let(F.size(F.array_intersect("x", "y")), lambda n: _enough(n, F.size("x"), F.size("y"), similarity))
    return pairs.join(one, "a").join(two, "b").where(alike).select(*pairs.columns)


def _spread(items: DataFrame, *by: str) -> DataFrame:
    """How the texts of each value of `by` spread over classes; values of a single class are left out.

    n is their number, least their smallest set and main the class with most of them.
    """
    return (
        items.groupBy(*by, "class")
        .agg(F.count("*").alias("n"), F.min("size").alias("least"))
        .groupBy(*by)
        .agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.count("*").alias("classes"), F.max_by("class", F.struct("n", "class")).alias("main"))
        .where("classes > 1")
        .drop("classes")
    )


def _rare_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """a, b: every link between texts of different classes that share a bucket (`members`: key, node, class).

    Shingles are ordered by the number of texts that have them, the rarest
    first. All that two texts share comes from their first common shingle on,
    so the shingles left there bound their similarity, and only pairs that can
    still reach the threshold are compared.
    """
    texts = members.select("node", "class").distinct()
    items = texts.join(sets, "node").select("node", "class", F.size("items").alias("size"), F.explode("items").alias("item"))
    rarest_last = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("item"))
    # Shingles of a single class cannot link two.
    left = items.join(_spread(items, "item"), "item").withColumn("left", F.row_number().over(rarest_last))
    able = _enough(F.col("left"), F.col("size"), F.col("least"), similarity) & (F.col("left") >= similarity * F.col("size"))
    kept = stored(left.where(able).select("item", "node", "class", "size", "left", "main", "n"))
    rare = kept.where(F.col("n") <= FEW_TEXTS).withColumn("key", F.lit(0).cast("long"))
    common = kept.where(F.col("n") > FEW_TEXTS).drop("main", "n").join(members.select("node", "key"), "node")
    common = common.join(_spread(common, "key", "item").select("key", "item", "main"), ["key", "item"])
    places = stored(rare.drop("n").unionByName(common))
    # Texts of the main class are never paired with each other, so a large class costs no more than its size.
    one, two = places.where("class != main").alias("one"), places.alias("two")
    same = F.expr("one.item = two.item and one.key = two.key")
    apart = F.expr("one.class != two.class and (two.class = two.main or one.node < two.node)")
    reach = _enough(F.least("one.left", "two.left"), F.col("one.size"), F.col("two.size"), similarity)
    pairs = one.join(two, same & apart & reach).select(F.col("one.node").alias("a"), F.col("two.node").alias("b")).distinct()
    return _links(pairs, sets, similarity)


def _lower(links: DataFrame) -> DataFrame:
    """near: the first class within two links of each linked node."""
    ends = F.explode(F.array("node", "lead.node")).alias("node")
    near = links.select(ends, F.least("class", "lead.class").alias("near")).groupBy("node").agg(F.min("near").alias("near"))
    onward = near.select(F.col("node").alias("near"), F.col("near").alias("next"))
    return near.join(onward, "near", "left").select("node", F.least("near", "next").alias("near"))


def _roots(links: DataFrame) -> DataFrame:
    """node, root: the smallest node of its class for each end of `links` (a, b)."""
    return stored(component_roots(links).select(F.col("v").alias("node"), F.col("comp").alias("root")))


def near_classes(
    docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY, bands: int = BANDS, band_rows: int = BAND_ROWS
) -> DataFrame:
    """class_id (smallest doc_id of the class) and class_size for each row of `docs` (doc_id, text).

    Texts are compared by their words, whatever the white space. A text of
    fewer than `width` words is one shingle, so it has only exact copies. Null
    and blank texts are classes of their own, and so are rows without doc_id,
    whose class is null. Rows that repeat a doc_id are one document: they
    share a class even if their texts differ. Other columns are ignored.

    Returns doc_id, class_id, class_size.
    """
    signed = stored(
        docs.select("doc_id", "text").mapInArrow(
            partial(_signed, width=width, bands=bands, band_rows=band_rows),
            "doc_id long, text_a long, text_b long, keys array<long>",
        )
    )
    worded = signed.where("doc_id is not null and size(keys) > 0")
    same = stored(worded.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("node")))
    buckets = stored(
        worded.join(same.withColumnRenamed("node", "doc_id"), ["text_a", "text_b", "doc_id"], "left_semi")
        .select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    )
    crowded = (
        buckets.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
        .where("low < high")
        .select("key", "n")
    )
    shared = stored(buckets.join(crowded, "key"))
    # Nodes sort by company, the most first; a class is named by its first node.
    ranked = shared.groupBy("node").agg(F.struct((-F.sum("n")).alias("company"), F.col("node").alias("id")).alias("ranked"))
    members = stored(shared.join(ranked, "node").select("key", F.col("ranked").alias("node"), F.col("ranked").alias("class")))
    sets = stored(
        docs.select(F.col("doc_id").alias("node"), "text")
        .join(shared.select("node").distinct(), "node", "left_semi")
        .groupBy("node")
        .agg(F.min("text").alias("text"))
        .mapInArrow(partial(_sets, width=width), "node long, items array<long>")
    )
    links, first = None, True
    while True:
        leaders = (
            members.groupBy("key")
            .agg(F.min(F.struct("node", "class")).alias("lead"), F.min("class").alias("low"), F.max("class").alias("high"))
            .where("low < high")
            .select("key", "lead")
        )
        led = stored(members.join(leaders, "key"))
        pairs = led.where("class != lead.class").select("node", "class", "lead")
        if first:  # one comparison for each text joins most of a large group
            pairs = pairs.groupBy("node", "class").agg(F.min("lead").alias("lead"))
        pairs = pairs.distinct().withColumns({"a": F.col("node.id"), "b": F.col("lead.node.id")})
        found = stored(_links(pairs, sets, similarity))
        if found.isEmpty() and not first:
            break
        ends = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        links = ends if links is None else links.unionByName(ends)
        # A leader leaves its bucket once all others there have been compared with it.
        rest = (led if first else led.where("node != lead.node")).select("key", "node", "class")
        # Classes between rounds only save comparisons; components are found once, at the end.
        members = stored(rest.join(_lower(found), "node", "left").select("key", "node", F.least("class", "near").alias("class")))
        first = False
    classes = _roots(links)
    # What is left in the buckets has been compared with their leaders only.
    rest = led.where("node != lead.node").select("key", F.col("node.id").alias("node")).join(classes, "node", "left")
    rest = stored(rest.select("key", "node", F.coalesce("root", "node").alias("class")))
    mixed_keys = rest.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    rest = stored(rest.join(mixed_keys, "key", "left_semi"))
    if not rest.isEmpty():
        late = stored(_rare_links(rest, sets, similarity).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        if not late.isEmpty():
            classes = _roots(links.unionByName(late))
    rooted = same.join(classes, "node", "left").select("text_a", "text_b", F.coalesce("root", "node").alias("node"))
    placed = stored(
        signed.join(stored(rooted), ["text_a", "text_b"], "left").select(
            "doc_id", F.when(F.col("doc_id").isNotNull() & (F.size("keys") > 0), F.col("node")).otherwise(F.col("doc_id")).alias("class_id")
        )
    )
    sizes = stored(placed.groupBy("class_id").agg(F.count("*").alias("class_size")))
    alone = placed.where("doc_id is null").select("doc_id", "class_id", F.lit(1).cast("long").alias("class_size"))
    return placed.join(sizes, "class_id").select("doc_id", "class_id", "class_size").unionByName(alone)


def one_of_each_class(docs: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` that stay: of each class that with the smallest doc_id, with all columns.

    Rows without doc_id stay.
    """
    (key,) = fresh(docs, "gone")
    gone = near_classes(docs, **settings).where("doc_id != class_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(gone, docs["doc_id"] == gone[key], "left_anti")
