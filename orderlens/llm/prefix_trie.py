"""The prefix trie of a table of conversations: which turns at their beginning they share.

A node is a sequence of turns with which at least one conversation begins; the root is the empty
sequence. Turns are hashed together with their position, so the exclusive or of the hashes of some
turns names them, and names of longer stretches follow from those of shorter ones.

Conversations are first grouped by their blocks of ``BLOCK`` turns: those with the same turns up to a
block and the same block go through it together. Where only one block follows the turns before it,
all its nodes have the same conversations. Only where several follow, that is, where siblings
diverge, the single turns are compared, and then only those of one conversation for each block.

What a subtree holds is summed over conversations instead of nodes: the nodes that a conversation
is the smallest to reach are the end of its path, so every node is counted once, at that
conversation, whatever the depth of the trie.

Null roles and texts are empty ones. Turns go by ``turn`` (null first), equal ones by their hash.
Repeated rows are turns of their own. Rows without ``conv_id`` are left out. An empty table has no
nodes. Only the four named columns are read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

BLOCK = 8
WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]  # two hashes and the depth name a node


class Trie(NamedTuple):
    """``nodes``: one row a node, see ``prefix_trie``; ``ends``: the node at which each ends."""

    nodes: DataFrame
    ends: DataFrame


def both(use) -> list[Column]:
    return [use(h).alias(h) for h in ("a", "b")]


def placed_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, block, a, b, words) of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("x"),
        F.xxhash64(F.lit(2), role, text).alias("y"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    return rows.select(
        "conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
        F.xxhash64("depth", "x", "y").alias("a"), F.xxhash64("y", "depth", "x").alias("b"), "words")


def blocks_of(turns: DataFrame) -> DataFrame:
    """Every conversation's blocks: names of the turns before the block and up to its end."""
    blocks = turns.groupBy("conv_id", "block").agg(
        F.max("depth").alias("depth"), *both(F.bit_xor), F.sum("words").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return blocks.select(
        "conv_id", "block", "depth", *both(lambda h: F.bit_xor(h).over(so_far)),
        *[F.bit_xor(h).over(so_far).bitwiseXOR(F.col(h)).alias(f"{h}_before") for h in ("a", "b")],
        (F.sum("words").over(so_far) - F.col("words")).alias("words_before"),
        F.sum("words").over(so_far).alias("words"))


SAME_BLOCK = ["block", "a_before", "b_before", "depth", "a", "b"]


def traced(turns: DataFrame, blocks: DataFrame) -> DataFrame:
    """The turns of one conversation for each distinct block, with the names of their nodes.

    ``forked`` tells whether other blocks follow the same turns; ``n_convs`` counts the
    conversations that share the block.
    """
    groups = blocks.groupBy(*SAME_BLOCK).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("words_before").alias("words_before"))
    siblings = ["block", "a_before", "b_before"]
    forks = groups.groupBy(*siblings).count().where("count > 1").select(
        *siblings, F.lit(True).alias("forked"))
    groups = groups.drop("depth", "a", "b").join(forks, siblings, "left")
    in_block = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    names = {h: F.bit_xor(h).over(in_block).bitwiseXOR(F.col(f"{h}_before")) for h in ("a", "b")}
    return turns.join(groups, ["conv_id", "block"]).select(
        "conv_id", "block", "depth", F.coalesce("forked", F.lit(False)).alias("forked"), "n_convs",
        *[name.alias(h) for h, name in names.items()],
        *[name.bitwiseXOR(F.col(h)).alias(f"{h}_up") for h, name in names.items()],
        (F.col("words_before") + F.sum("words").over(in_block) - F.col("words")).alias("before"))


def per_node(traced_turns: DataFrame, **combine) -> DataFrame:
    """One row a node: turns of forked blocks are combined, all others are nodes already."""
    columns = [*NODE, *combine]
    forked = traced_turns.where("forked").groupBy(*NODE).agg(
        *[use(name).alias(name) for name, use in combine.items()])
    return traced_turns.where("not forked").select(*columns).unionByName(forked.select(*columns))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """All nodes, and the node at which every conversation ends.

    ``nodes`` has ``conv_id``, the smallest conversation of the node, and ``depth``, which name it
    together; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes from it
    down; and ``saved_words``, the words that need not be stored again from it down, because each
    node's last turn is stored once for all its conversations. ``conversations`` lists ids that may
    have no turns.
    """
    turns = stored(placed_turns(turns), "prefix-trie")
    blocks = stored(blocks_of(turns), "prefix-trie")
    ends = blocks.groupBy("conv_id").agg(
        F.max(F.struct("depth", "a", "b", "words")).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        nowhere = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*NODE, "words")]
        ends = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            ends, "conv_id", "left").select("conv_id", *nowhere)
    ends = stored(ends, "prefix-trie")
    trace = stored(traced(turns, blocks), "prefix-trie")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where(
        "n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in (*NODE, "before", "a_up", "b_up")],
        "conv_id", "n_convs")
    nodes = stored(per_node(trace, conv_id=F.min, n_convs=F.sum, before=F.first, a_up=F.first,
                            b_up=F.first).unionByName(root), "prefix-trie")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("a_up").alias("a"), F.col("b_up").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    # The first node that each conversation is the smallest to reach, and whether it ends in a leaf.
    firsts = stored(nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before", "a_up", "b_up")).alias("first"),
        F.max((F.col("n_children") == 0).cast("long")).alias("n_leaves")).select(
        "conv_id", F.col("first.depth").alias("own_from"), F.col("first.before").alias("shared"),
        "first.a_up", "first.b_up", "n_leaves"), "prefix-trie")
    values = ends.join(firsts, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "words").alias("shared"),
        F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"))
    sums = [F.sum("shared").alias("shared"), F.sum("n_leaves").alias("n_leaves")]
    by_block = blocks.join(values, "conv_id").groupBy(*SAME_BLOCK).agg(
        F.min("conv_id").alias("conv_id"), *sums).select("conv_id", "block", "shared", "n_leaves")
    in_subtree = per_node(trace.join(by_block, ["conv_id", "block"]), shared=F.sum, n_leaves=F.sum)
    at_root = values.agg(*sums).select(*[F.lit(0).cast("long").alias(c) for c in NODE], "*")

    parents = firsts.where("own_from > 0").select(
        "conv_id", (F.col("own_from") - 1).alias("depth"), F.col("a_up").alias("a"),
        F.col("b_up").alias("b")).join(
        nodes.select(*NODE, F.col("conv_id").alias("parent")), NODE).select("conv_id", "parent")
    first = firsts.select("conv_id", "own_from", F.col("shared").alias("own_shared")).join(
        parents, "conv_id", "left")
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
    found = nodes.join(in_subtree.unionByName(at_root), NODE).join(first, "conv_id").select(
        "conv_id", "depth",
        F.when(F.col("depth") == F.col("own_from"), F.col("parent")).otherwise(
            F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", saved.alias("saved_words"), "a", "b")
    return Trie(found, ends.drop("words"))
