"""Near-duplicate texts by SimHash fingerprints and an inverted index over their bytes.

Fingerprint. Every word shingle of a text is hashed to 64 bits; a bit of the
fingerprint is 1 where it is set in more than half of the hashes. Similar texts
have fingerprints that differ in few bits.

Index. Fingerprints that differ in at most `DISTANCE` = 4 bits differ in at most
four of their eight bytes, so they have at least four bytes in common at the same
positions: the count that a pair must reach. A posting list for one byte would
hold a 256th of the corpus. The index therefore posts bytes in fours: two
fingerprints meet in a list exactly when they share four positional bytes, which
is when their tally reaches the minimum, and pairs below it are never made. Pairs
that meet are verified by their differing bits.

Long lists. Comparing all members of a list costs its square. In a list with more
than `LONG` members each fingerprint instead names every value within two bits of
it in the four bytes that the list leaves open. Two fingerprints name a common
value exactly when they differ in at most four bits, so all links of a long list
go through such values, at a fixed cost for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rasterfold.llm.common import looked_up, stored
from rasterfold.llm.shingles import slices
from rasterfold.operators.components import component_roots

WIDTH = 4
SEED = 42
DISTANCE = 4
#: Positions of the bytes that a posting list fixes, as masks: 70 choices of four out of eight.
MASKS = [sum(0xFF << 8 * p for p in places) for places in combinations(range(8), 8 - DISTANCE)]
#: Values within two bits of a given one in 32 bits: 1 + 32 + 32 * 31 / 2. Twice as many members cost as much in pairs.
LONG = 2 * 529


def fingerprint(text: bytes, width: int = WIDTH, block: int = 1 << 19) -> int:
    """SimHash of a text given as UTF-8, without regard to the case of ASCII letters; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - width)]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[width - 1 :] or ends[-1:], strict=True)])
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), block):
        bits = np.unpackbits(np.frombuffer(hashes[i : i + block], np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def _printed(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            texts = part["text"].cast(pa.large_binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """print, the fingerprint as a signed number, for each row of `docs` (doc_id, text)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(_printed, width=width), f"doc_id {kind}, print long")


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def _differing(one: str, two: str) -> Column:
    return F.bit_count(F.col(one).bitwiseXOR(F.col(two)))


def _short_links(entries: DataFrame) -> DataFrame:
    """a, b: fingerprints that meet in a list and are near enough."""
    two = entries.select("place", "posted", F.col("print").alias("b"))
    met = entries.withColumnRenamed("print", "a").join(two, ["place", "posted"])
    return met.where((F.col("a") < F.col("b")) & (_differing("a", "b") <= DISTANCE)).select("a", "b")


def _long_links(entries: DataFrame) -> DataFrame:
    """a, b: links that join, in each list, whatever is near enough to each other."""
    flips = []
    for place, mask in enumerate(MASKS):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        for flip in [0, *free, *(a | b for a, b in combinations(free, 2))]:
            flips.append((place, flip - (1 << 64) if flip >> 63 else flip))
    near = entries.join(F.broadcast(entries.sparkSession.createDataFrame(flips, "place int, flip long")), "place")
    # A value is named by at most 529 fingerprints, those within two bits of it.
    named = near.groupBy("place", F.col("print").bitwiseXOR(F.col("flip")).alias("value")).agg(F.collect_list("print").alias("by"))
    return named.where("size(by) > 1").select(F.array_min("by").alias("a"), F.explode("by").alias("b")).where("a < b")


def posted_together(prints: DataFrame) -> DataFrame:
    """place, posted, print, members: the entries of all posting lists with two or more fingerprints.

    Each fingerprint has 70 entries, which Spark does not see in the size of
    `prints`. Both sides are therefore shuffled, whatever that size is: a
    broadcast would bring all entries to the driver.
    """
    places = F.posexplode(F.array(*[F.col("print").bitwiseAND(_signed(m)) for m in MASKS])).alias("place", "posted")
    entries = prints.select("print", places)
    lists = entries.groupBy("place", "posted").agg(F.count("*").alias("members")).where("members > 1")
    return entries.join(lists.hint("merge"), ["place", "posted"])


def near_prints(prints: DataFrame, long: int = LONG) -> DataFrame:
    """a, b: links between the distinct fingerprints `prints` (print) that join all those within DISTANCE bits."""
    met = stored(posted_together(prints))
    links = _short_links(met.where(F.col("members") <= long).drop("members"))
    crowded = met.where(F.col("members") > long)
    if not crowded.isEmpty():
        links = links.unionByName(_long_links(crowded))
    return links.distinct()


def linked_texts(docs: DataFrame, width: int = WIDTH, long: int = LONG) -> DataFrame:
    """fingerprint and component_id for each row of `docs` (doc_id, text).

    Rows are linked when their fingerprints differ in at most DISTANCE bits; a
    component holds all that links reach, and is named by its smallest doc_id
    (null if it has none). Null and blank texts have the fingerprint 0 and are
    linked like any other; a text of fewer than `width` words is one shingle.
    Rows that repeat a doc_id count as texts of their own. Other columns are
    ignored.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    printed = stored(fingerprints(docs, width))
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = stored(component_roots(near_prints(distinct, long)).select(F.col("v").alias("print"), "comp"))
    placed = stored(distinct.join(roots, "print", "left").select("print", "first", F.coalesce("comp", "print").alias("comp")))
    named = stored(placed.groupBy("comp").agg(F.min("first").alias("component_id")))
    found = stored(looked_up(placed, named, "comp").select("print", "component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return looked_up(printed, found, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
