"""Mixing the sources of a corpus to target weights.

The mix is counted in words. Every source gets a target; the targets are cut
into blocks of equal size, and Sainte-Lague's method hands the blocks out by
highest quotients: first to sources, then, within a source, to its shards, so
each shard has an integer quota of blocks. A shard lays its documents in a
seeded order and takes its quota from a seeded starting block on, going round
when it reaches the end; a source may be taken up to `max_repeats` times.

A large source has as many shards as its share of the corpus asks for, so no
task orders a whole source. Only one row per shard, of which there are about
`shards` plus one per source, comes to the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rasterfold.llm.common import WORD, fresh, stored

#: Words in a block at most; blocks are smaller where a source has a small target.
BLOCK_WORDS = 64
SHARDS = 2048
SEED = 17


def source_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float = 1.5, max_repeats: float = 2.0
) -> list[float]:
    """Words to take from each source.

    The sources share `share` times all words by weight. A target stops at
    `max_repeats` times its source's size; what is over goes to the others by
    weight, until no target is above its limit.
    """
    caps = [max_repeats * s for s in sizes]
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), share * sum(sizes)
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * each > caps[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * each
            break
        for i in full:
            targets[i] = caps[i]
        left = max(0.0, left - sum(caps[i] for i in full))
        open_ -= full
    return targets


def highest_quotients(weights: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Sainte-Lague: each seat goes to the highest weight / (2 * seats held + 1).

    Ties go to the earlier party; nobody gets more than their cap. All but the
    last few seats are given at once: with the divisor total / (seats - n / 2)
    no party is ahead of its final count.
    """
    n, total = len(weights), sum(weights)
    held = [0] * n
    if total <= 0:
        return held
    if seats > n / 2:
        divisor = total / (seats - n / 2)
        held = [min(c, max(0, int(w / divisor + 0.5 - 1e-9))) for w, c in zip(weights, caps, strict=True)]
    queue = [(-w / (2 * h + 1), i) for i, (w, h, c) in enumerate(zip(weights, held, caps, strict=True)) if w > 0 and h < c]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        held[i] += 1
        if held[i] < caps[i]:
            heapq.heappush(queue, (-weights[i] / (2 * held[i] + 1), i))
    return held


def _quotas(rows: list, weights: Sequence[float], share: float, max_repeats: float, block_words: int, seed: int) -> list[tuple]:
    """(source, shard, source_size, target, first word, words to take) for each shard."""
    by_source: dict = {}
    for r in sorted(rows, key=lambda r: r["shard"]):
        by_source.setdefault(r["source"], []).append(r)
    # Python orders strings by code point; null comes last.
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["words"] for r in by_source[s]) for s in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], share, max_repeats)
    # At least 20 blocks for each source keep it within a few hundredths of its target.
    block_words = max(1, min(block_words, int(min((t for t in targets if t > 0), default=0) / 20)))
    fits = [int(-(-max_repeats * size // block_words)) for size in sizes]
    blocks = highest_quotients(targets, round(sum(targets) / block_words), fits)
    out = []
    for name, size, target, seats in zip(names, sizes, targets, blocks, strict=True):
        shards = by_source[name]
        words = [r["words"] for r in shards]
        quota = highest_quotients(words, seats, [int(-(-max_repeats * w // block_words)) for w in words])
        for r, w, q in zip(shards, words, quota, strict=True):
            start = (seed * 2654435761 + r["shard"] * 40503) % max(1, w // block_words) * block_words
            out.append((name, r["shard"], size, target, start, min(q * block_words, int(max_repeats * w))))
    return out


def _laid(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = SEED,
) -> DataFrame:
    """Each row of `docs` with its size, its place in its shard, and the shard's quota.

    `at` is the number of words before it in the shard, which has `shard_words`.
    """
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    per_source = stored(
        sized.groupBy("source").agg(F.sum("size").alias("source_words"), F.count("*").alias("source_docs"))
    )
    total = per_source.agg(F.sum("source_docs")).first()[0] or 1
    n_shards = F.ceil(F.col("source_docs") * shards / F.lit(total))
    # Small tables keep a few hundred documents in a shard.
    n_shards = F.least(n_shards, F.ceil(F.col("source_docs") / 500))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sharded = sized.join(
        per_source.select(F.col("source").alias("_s"), n_shards.alias("n_shards")), F.expr("source <=> _s")
    ).select("doc_id", "source", "size", order.alias("order"), F.pmod("order", "n_shards").cast("int").alias("shard"))
    sharded = stored(sharded)
    counted = sharded.groupBy("source", "shard").agg(F.sum("size").alias("words")).collect()
    schema = T.StructType(
        [
            T.StructField("_source", T.StringType()),
            T.StructField("_shard", T.IntegerType()),
            T.StructField("source_size", T.LongType()),
            T.StructField("target", T.DoubleType()),
            T.StructField("start", T.LongType()),
            T.StructField("quota", T.LongType()),
        ]
    )
    quotas = docs.sparkSession.createDataFrame(_quotas(counted, weights, share, max_repeats, block_words, seed), schema)
    shard = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
    at = F.sum("size").over(shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    laid = sharded.withColumn("at", at).withColumn("shard_words", F.sum("size").over(Window.partitionBy("source", "shard")))
    return laid.join(F.broadcast(quotas), F.expr("source <=> _source and shard = _shard"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes of each row of `docs` (doc_id, text, source).

    Sources in code-point order, null last, have `weights` in turn, repeating.
    A null or blank text has size 0 and nothing is taken of it. Rows that
    repeat a doc_id count as documents of their own. Other columns are ignored.

    Returns doc_id, source, size, source_size, target (of the source), taken
    (words, repeats counted) and parts: for each time the document is taken,
    the first word (from 0) and the number of words.
    """
    # The quota is the stretch [start, start + quota) of the shard's words laid
    # end to end again and again; a document lies at `at` in every round.
    parts = F.expr(
        "filter(transform(sequence(0L, cast(ceil((start + quota) / greatest(shard_words, 1)) as long)),"
        " k -> struct(greatest(start - at - k * shard_words, 0L) as first,"
        " least(start + quota - at - k * shard_words, size) - greatest(start - at - k * shard_words, 0L) as n)),"
        " p -> p.n > 0)"
    )
    return (
        _laid(docs, **settings)
        .withColumn("parts", parts)
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.aggregate("parts", F.lit(0).cast("long"), lambda a, p: a + p["n"]).alias("taken"),
            "parts",
        )
    )


def mixed_corpus(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: a row for each time one is taken, with the columns of `docs`.

    Documents are taken whole: a shard begins with the first one that starts in
    its quota, and the one at the end is taken if at least half of it fits, so a
    shard is at most half a document off its quota. doc_id must tell documents
    apart; of rows that repeat one with the same number of words, each is taken
    like the first.
    """
    times, size, key, words = fresh(docs, "times", "size", "doc_key", "words")
    laid = _laid(docs, **settings).where("size > 0")
    begin = F.coalesce(F.min(F.when(F.col("at") >= F.col("start"), F.col("at"))).over(Window.partitionBy("source", "shard")), F.lit(0))
    # In round k the document lies at `at` + k * shard_words; those before `begin` start in round 1.
    rounds = F.expr("cast(floor((2 * (begin + quota - at) - size) / (2 * shard_words)) as int) + if(at < begin, 0, 1)")
    taken = (
        laid.withColumn("begin", begin)
        .withColumn("times", rounds)
        .where("times > 0")
        .dropDuplicates(["doc_id", "size"])
        .select(F.col("doc_id").alias(key), F.col("size").alias(size), F.explode(F.sequence(F.lit(1), "times")).alias(times))
    )
    counted = docs.withColumn(words, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    joined = counted.join(taken, (counted["doc_id"].eqNullSafe(taken[key])) & (counted[words] == taken[size]))
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns])
