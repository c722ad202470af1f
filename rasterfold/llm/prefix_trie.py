"""The trie of openings that conversations share.

Conversations are laid out with one column for each of their first turns. Spark's
ROLLUP over these columns groups them by every prefix at once, and grouping_id
tells how long a group's prefix is: each group is a node of the trie. Conversations
that are longer go on in further blocks of columns, each keyed by the node that the
blocks before it lead to, so all blocks are grouped together, however many there are.

What lies below a node is a sum over its members, too. A leaf counts for one of the
conversations that end there, and the words of a node are saved by all its members
but the smallest. So a second ROLLUP adds up, for each node, what its members have
from its last turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rasterfold.llm.common import WORD, looked_up, stored

#: Turns in a block of columns.
BLOCK_TURNS = 8
NODE = pa.struct([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place, role, text: the turns of each conversation, numbered from 0.

    Turns are in order of `turn`, null first, then of role and text. Null roles
    and texts become empty. Rows without conv_id belong to no conversation.
    """
    filled = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "role", "text")


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.alias("depth"), a.alias("a"), b.alias("b"))


def _root() -> Column:
    return _node(*[F.lit(0).cast("long")] * 3)


def _named(turns: DataFrame) -> DataFrame:
    """conv_id, place, id, words of each turn, with the node it leads to (`node`) and the one before (`parent`).

    A node is named by its depth and the exclusive-or of 128 bits for each of its
    turns and their places, so one running pass names all prefixes.
    """
    said = turns.select(
        "conv_id",
        F.col("place").cast("long").alias("place"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)).alias("id"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    ).withColumns({"a": F.xxhash64("id", "place"), "b": F.xxhash64("place", F.lit("b"), "id")})
    so_far = Window.partitionBy("conv_id").orderBy("place")
    said = said.withColumns({"a_all": F.bit_xor("a").over(so_far), "b_all": F.bit_xor("b").over(so_far)})
    before = F.col("a_all").bitwiseXOR(F.col("a")), F.col("b_all").bitwiseXOR(F.col("b"))
    return said.select(
        "conv_id", "place", "id", "words", _node(F.col("place") + 1, F.col("a_all"), F.col("b_all")).alias("node"), _node(F.col("place"), *before).alias("parent")
    )


def _rolled(said: DataFrame, silent: DataFrame, width: int, totals: str) -> DataFrame:
    """conv_id (smallest), depth, n_convs and `totals` of every prefix.

    `said` has turns with `saved`, whose sum over the members is s0, s1 and so on
    for the turn of that column; `silent` has the conversations without turns.
    """
    columns = [f"t{i}" for i in range(width)]
    start = F.floor(F.col("place") / width) * width
    here = [F.col("place") == F.col("start") + i for i in range(width)]
    wide = said.withColumn("start", start).groupBy("conv_id", "start").agg(
        F.max(F.when(here[0], F.col("parent"))).alias("top"),
        *[F.max(F.when(h, F.col("id"))).alias(f"t{i}") for i, h in enumerate(here)],
        *[F.max(F.when(h, F.col("saved"))).alias(f"s{i}") for i, h in enumerate(here)],
        F.max("leaf").alias("leaf"),
    )
    none = silent.select("conv_id", F.lit(0).cast("long").alias("start"), _root().alias("top"), "leaf")
    # A group whose last column is null stands for conversations that ended before it.
    last = " or ".join(f"(level = {n + 1} and {c} is not null)" for n, c in enumerate(columns))
    return said.sparkSession.sql(
        f"select conv_id, start + level as depth, n_convs, {totals} from ("
        f" select start, {', '.join(columns)}, {width} - bit_count(grouping_id()) as level, count(*) as n_convs,"
        f" min(conv_id) as conv_id, sum(leaf) as leaves, {', '.join(f'sum(s{i}) as s{i}' for i in range(width))}"
        f" from {{wide}} group by start, top, rollup({', '.join(columns)})"
        f") where (level = 0 and start = 0) or {last}",
        wide=wide.unionByName(none, allowMissingColumns=True),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of one node in a row become one text; `first` keeps the order."""
    for batch in batches:
        nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if nodes[i] != nodes[i - 1]), len(ids)]
        runs = [(a, b) for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([nodes[a] for a, _ in runs], NODE),
                pa.array([ids[a] for a, _ in runs], pa.int64()),
                pa.array([",".join(map(str, ids[a:b])) for a, b in runs], pa.string()),
            ],
            ["node", "first", "piece"],
        )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces joined by commas; one state is held at a time."""

    def out(done: list[tuple[dict, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], NODE), pa.array([h for _, h in done], pa.string())], ["node", "ends_sha256"]
        )

    node, state = None, None
    for batch in batches:
        done = []
        for at, piece in zip(batch["node"].to_pylist(), batch["piece"].to_pylist()):
            if at == node:
                state.update(b",")
            else:
                if state is not None:
                    done.append((node, state.hexdigest()))
                node, state = at, hashlib.sha256()
            state.update(piece.encode())
        yield out(done)
    if state is not None:
        yield out([(node, state.hexdigest())])


def _end_digests(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: SHA-256 of the ids of the conversations that end at a node.

    The digest depends on the order of all ids, so one state must read them. They
    are sorted and joined in many tasks; the state only reads long texts.
    """
    node = "node struct<depth: long, a: long, b: long>"
    pieces = (
        ends.repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(_pieces, f"{node}, first long, piece string")
    )
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hashed, f"{node}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in `turns` (conv_id, place, role, text).

    Places count from 0 without gaps, as `ordered_turns` gives them. Conversations
    named in `conversations` (conv_id) count at the root even without turns. Two
    turns are equal if role and text are. Other columns are ignored; without any
    conversation there is no row.

    Returns conv_id (smallest member of the node: a conversation that starts with
    its turns), depth, parent_conv_id, n_convs (members), n_children, n_leaves and
    saved_tokens (the words that members need not repeat), both summed over the
    node and all below it, and ends_sha256 (of the ascending ids of members that
    end there).
    """
    said = stored(_named(turns))
    silent = said.select("conv_id").limit(0) if conversations is None else conversations.select("conv_id").distinct()
    silent = stored(silent.join(said.select("conv_id").distinct(), "conv_id", "left_anti"))
    blank = {"saved": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")}
    first = stored(_rolled(said.withColumns(blank), silent.withColumns(blank), block_turns, "0 as none").drop("none"))

    # The smallest member of a node is the one whose words count; the others save theirs.
    names = said.select("conv_id", (F.col("place") + 1).alias("depth"), "node", "parent")
    root = first.where("depth = 0").select("conv_id", "depth", _root().alias("node"), F.lit(None).cast(said.schema["parent"].dataType).alias("parent"))
    nodes = stored(first.join(names, ["conv_id", "depth"]).select("conv_id", "depth", "node", "parent").unionByName(root))
    children = stored(nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))
    # Each leaf is counted through one conversation that ends there.
    leaves = nodes.join(children, "node", "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    own = nodes.select("conv_id", (F.col("depth") - 1).alias("place"), F.lit(0).cast("long").alias("own"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("place"))
    saving = said.join(own, ["conv_id", "place"], "left").withColumn("saved", F.sum(F.coalesce("own", "words")).over(onward)).join(leaves, "conv_id", "left")
    level = " ".join(f"when {n} then s{max(0, n - 1)}" for n in range(block_turns + 1))
    sums = _rolled(
        saving, silent.join(leaves, "conv_id", "left"), block_turns,
        f"coalesce(leaves, 0) as n_leaves, coalesce(case level {level} end, 0) as saved_tokens",
    )

    last = said.groupBy("conv_id").agg(F.max_by("node", "place").alias("node")).unionByName(silent.select("conv_id", _root().alias("node")))
    whole = stored(
        nodes.join(sums, ["conv_id", "depth"]).join(children, "node", "left").join(_end_digests(last), "node", "left").withColumns(
            {
                "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
                "ends_sha256": F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())),
            }
        )
    )
    parents = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rooted = whole.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return looked_up(whole.where("parent is not null"), parents, "parent").unionByName(rooted).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
