"""Repair of damaged conversations with the cheapest edits of their turns.

A good conversation is empty, or an optional system turn and then user and assistant turns in
alternation, the assistant last. Turns may be kept, deleted, given another role, or inserted; blank
and repeated turns must be deleted, and keeping a turn that breaks off has a price.

The edits of a conversation are the shortest path through a graph of its turns and the role that
came last. Every step's weight is one integer: its high digits are the price, and below them each
turn has a fixed place for the letters of its edits, zero where there are none. The smallest sum
thus has the lowest price and, among equal ones, the first audit in alphabetical order. Long
conversations are read in runs of ``RUN`` turns; between runs, what follows is replaced by its rank,
so that the integers stay short.

Null roles and texts are empty ones. Turns go by ``turn`` (null first), then role and text. Repeated
rows are repeated turns. Rows without ``conv_id`` are left out. An empty table has no conversations.
Only the four named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
PRICE = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5
BLANKS = " \t\n\x0b\x0c\r"
# What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Up to two inserted turns come before any turn; three would lead nowhere else than one.
INSERTS = 2
DIGIT_BITS, RUN = 3, 64
PLACE_BITS = DIGIT_BITS * (INSERTS + 1)
RANK_BITS = 2
PRICE_SHIFT = PLACE_BITS * RUN + RANK_BITS


class Repair(NamedTuple):
    """``conversations``: faults, price and audit of each; ``turns``: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


class Step(NamedTuple):
    price: int
    digits: int
    to: int
    letters: str


def follow(last: int) -> int:
    """The role that comes after ``last``, unless it is a system turn at the start."""
    return ASSISTANT if last == USER else USER


def digits(letters: str) -> int:
    """The letters as digits that keep their alphabetical order, filled up with zeros."""
    value = 0
    for letter in letters.ljust(INSERTS + 1):
        value = value << DIGIT_BITS | (" " + DELETE + INSERT + KEEP + REROLE).index(letter)
    return value


@lru_cache(None)
def steps(turn: str) -> list[list[Step]]:
    """The best step from each state to each other one over a turn, or over the end ("").

    ``turn`` is its role's initial, as a capital if the text breaks off; x: to be deleted.
    """
    found = []
    for last in range(4):
        best: dict[int, Step] = {}
        for inserts in range(INSERTS + 1):
            at = last
            for _ in range(inserts):
                at = follow(at)
            ways = {DELETE: at}
            if not turn:
                ways = {"": at} if at in (START, ASSISTANT) else {}
            elif turn != "x":
                ways[REROLE] = follow(at)
                role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
                if role == follow(at) or (role == SYSTEM and at == START):
                    ways[KEEP] = role
            for edit, to in ways.items():
                price = PRICE.get(edit, 0) + inserts * PRICE[INSERT]
                price += BROKEN_OFF * (turn.isupper() and edit != DELETE)
                letters = INSERT * inserts + edit
                step = Step(price, digits(letters), to, letters)
                best[to] = min(best.get(to, step), step)
        found.append(list(best.values()))
    return found


@lru_cache(1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Price and letters of the edits that repair a conversation, given a letter for each turn."""
    rows = [steps(turn) for turn in (*turns, "")]
    chosen: list[list[Step]] = [[]] * len(rows)
    after = [0] * 4
    for i in range(len(rows) - 1, -1, -1):
        place = RUN - 1 - i % RUN
        if place == 0:  # a new run: keep prices, and only the order of what follows
            low = [value & ((1 << PRICE_SHIFT) - 1) for value in after]
            ranks = {value: rank for rank, value in enumerate(sorted(set(low)))}
            after = [value >> PRICE_SHIFT << PRICE_SHIFT | ranks[part]
                     for value, part in zip(after, low)]
        shift = place * PLACE_BITS + RANK_BITS
        now = [min((((step.price << PRICE_SHIFT) + (step.digits << shift) + after[step.to], step)
                    for step in ways)) for ways in rows[i]]
        after, chosen[i] = [value for value, _ in now], [step for _, step in now]
    audit, at = [], START
    for ways in chosen:
        audit.append(ways[at].letters)
        at = ways[at].to
    return after[START] >> PRICE_SHIFT, "".join(audit)


def faulty(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation, its letter, and what is wrong with it."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "hash", "size").orderBy("place")
    rows = rows.withColumns({
        "place": F.row_number().over(order), "initial": F.substring("role", 1, 1),
        "hash": F.xxhash64("text"), "size": F.length("text"),
        "end": F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)),
        "last_role": F.lag(F.substring("role", 1, 1)).over(order),
        "last_turn": F.lag("turn").over(order)})
    rows = rows.withColumn("seen", F.row_number().over(same) > 1)
    blank = F.col("end") == ""
    duplicate = ~blank & F.col("seen")
    truncated = ~blank & ~duplicate & ~F.col("end").isin(".", "!", "?")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    return rows.select(
        "conv_id", "turn", "role", "text", "place", blank.alias("blank"),
        duplicate.alias("duplicate"), truncated.alias("truncated"),
        (~F.concat("last_role", "initial").isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("new_turn"),
        F.when(blank | duplicate, "x").when(truncated, F.upper(initial)).otherwise(initial).alias("letter"))


def repaired(turns: DataFrame, conversations: DataFrame | None = None) -> Repair:
    """Repair every conversation.

    ``conversations`` of the result has ``conv_id``; ``gaps``, the missing turn numbers; the number of
    ``blank``, ``duplicate`` and ``truncated`` turns, each counted for its first fault; ``illegal``
    neighbours; and ``cost`` and ``audit`` of the edits. ``turns`` has ``conv_id``, ``place``, ``role`` and
    ``text``. The argument ``conversations`` lists ids that may have no turns.
    """
    rows = stored(faulty(turns), "conversation-repair")
    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))["letter"]
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
        F.concat_ws("", letters).alias("letters"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = [cheapest_edits(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([cost for cost, _ in edits], pa.int64()),
                 pa.array([audit for _, audit in edits], pa.string())],
                names=[*batch.schema.names[:-1], "cost", "audit"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    decided = stored(found.mapInArrow(decide, ", ".join(
        [f"conv_id {id_type}", *[f"{c} long" for c in counts], "cost long", "audit string"])),
        "conversation-repair")
    report = decided
    if conversations is not None:
        report = conversations.select("conv_id").where("conv_id is not null").distinct().join(
            decided, "conv_id", "left").select(
            "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "cost")],
            F.coalesce("audit", F.lit("")).alias("audit"))
    return Repair(report, new_turns(rows, decided))


def new_turns(rows: DataFrame, decided: DataFrame) -> DataFrame:
    """Apply every conversation's audit to its turns."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, audits = batch.column(0), batch.column(1).to_pylist()
            owner, edit, source, place = [], [], [], []
            for i, audit in enumerate(audits):
                old = new = 0
                for letter in audit:
                    old += letter != INSERT
                    if letter != DELETE:
                        new += 1
                        owner.append(i)
                        edit.append(letter)
                        source.append(None if letter == INSERT else old)
                        place.append(new)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owner, pa.int64())), pa.array(edit, pa.string()),
                 pa.array(source, pa.int32()), pa.array(place, pa.int32())],
                names=["conv_id", "edit", "source", "new_place"])

    id_type = decided.schema["conv_id"].dataType.simpleString()
    edits = decided.select("conv_id", "audit").mapInArrow(
        results, f"conv_id {id_type}, edit string, source int, new_place int")
    old = rows.select("conv_id", F.col("place").alias("source"), "role", "text")
    first = Window.partitionBy("conv_id")
    has_system = F.max((F.col("new_place") == 1) & (F.col("edit") == KEEP)
                       & F.col("role").startswith("s")).over(first)
    turn = F.col("new_place") - F.coalesce(has_system, F.lit(False)).cast("int")
    role = F.when(F.col("edit") == KEEP, F.col("role")).otherwise(
        F.when(turn % 2 == 1, "user").otherwise("assistant"))
    return edits.join(old, ["conv_id", "source"], "left").select(
        "conv_id", F.col("new_place").alias("place"), role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
