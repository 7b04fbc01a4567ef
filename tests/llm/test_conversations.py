"""Prefix trie and repair of conversations against brute force. All chat turns are made up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from orderlens.llm import conversation_repair as cr
from orderlens.llm.digests import joined_sha256
from orderlens.llm.prefix_trie import BLOCK, NODE, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, place double"


def made_up_turns():
    """Shared openings of all lengths, copies, a long one, nulls, repeated rows and odd columns."""
    rng = random.Random(3)
    rows = []
    for conv in range(80):
        opening = rng.randrange(3)
        size = rng.choice([1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK]) if conv else 150
        for turn in range(size):
            own = turn > rng.choice([0, 2, BLOCK - 1, BLOCK, 99]) and conv % 4
            text = f"words of {conv if own else opening}" + rng.choice(["", "", ".", "?"]) * bool(own)
            rows.append((conv, turn, "assistant" if turn % 2 else "user", text, "kept", 0.5))
    rows += [(90, None, None, None, None, None), (90, 1, "user", "", "", 1.0), (90, 1, "user", "", "", 1.0),
             (91, 5, "system", "Be brief.", "", 1.0), (None, 1, "user", "nobody's", "", 1.0),
             (92, 3, "user", "x" * 50_000, "", 1.0)]
    return rows


def by_conversation(rows):
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


def test_trie_matches_brute_force(spark):
    rows = made_up_turns()
    paths = {c: tuple(t[2:] for t in turns) for c, turns in by_conversation(rows).items()} | {95: ()}
    members = defaultdict(set)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (
            (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0)
    want = sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
         len(children[node]), leaves[node], saved[node]) for node, convs in members.items())

    turns = spark.createDataFrame(rows, SCHEMA)
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in (*paths, None)], "conv_id long"))
    got = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                            "saved_words").na.fill(-1).collect()
    assert sorted(map(tuple, got)) == want
    ends = trie.ends.join(trie.nodes.withColumnRenamed("conv_id", "first"), NODE).collect()
    assert {r.conv_id: r.first for r in ends} == {
        conv: min(members[path]) for conv, path in paths.items()}
    assert prefix_trie(turns.where("false")).nodes.count() == 0


def cheapest_by_search(letters, insert):
    """Uniform-cost search over (turn, last role), cheapest and then first audit first."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(letters) and last in ("", "a"):
            return cost, audit
        after = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + insert, audit + "I", i, after))
        if i < len(letters):
            letter = letters[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last))
            if letter != "x":
                broken = 5 * letter.isupper()
                heapq.heappush(heap, (cost + 1 + broken, audit + "R", i + 1, after))
                if letter.lower() == after or (letter.lower() == "s" and not last):
                    heapq.heappush(heap, (cost + broken, audit + "K", i + 1, letter.lower()))


@pytest.mark.parametrize("insert", [5, 1])
def test_cheapest_edits_match_a_search(monkeypatch, insert):
    rng = random.Random(insert)
    monkeypatch.setitem(cr.PRICE, cr.INSERT, insert)
    cr.steps.cache_clear()
    cr.cheapest_edits.cache_clear()
    for size in [*range(9)] * 20 + [63, 64, 65, 200]:
        letters = "".join(rng.choices("uaUAsSox", [6, 6, 1, 1, 1, 1, 1, 2], k=size))
        assert cr.cheapest_edits(letters) == cheapest_by_search(letters, insert), letters
    monkeypatch.undo()
    cr.steps.cache_clear()
    cr.cheapest_edits.cache_clear()


def test_repaired_conversations(spark):
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "user", "Hello."), (1, 6, "user", "Hi?"),
            (1, 7, "assistant", "Good, and"), (2, None, None, " \n"), (3, 4, "user", "One."),
            (3, 5, "tool", "Two."), (None, 1, "user", "Nobody's.")]
    turns = spark.createDataFrame([(*r, "kept", 0.5) for r in rows], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "conv_id long")
    repair = cr.repaired(turns, ids)
    assert sorted(map(tuple, repair.conversations.collect())) == [
        (1, 2, 0, 1, 1, 2, 5, "KKRDD"), (2, 0, 1, 0, 0, 0, 2, "D"), (3, 0, 0, 0, 0, 1, 1, "KR"),
        (4, 0, 0, 0, 0, 0, 0, "")]
    assert sorted(map(tuple, repair.turns.collect())) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Hello."),
        (3, 1, "user", "One."), (3, 2, "assistant", "Two.")]
    assert cr.repaired(turns.where("false")).conversations.count() == 0


def test_digests_follow_the_order(spark):
    rows = [(k, i, None if i == 3 else f"é{k}.{i}") for k in (1, 2, None) for i in range(5)]
    frame = spark.createDataFrame(rows, "k long, i int, piece string")
    got = {r.k: r.sha256 for r in joined_sha256(frame, ["k"], ["i"], "piece", "\n").collect()}
    assert got == {k: hashlib.sha256("\n".join(p or "" for j, _, p in rows if j == k).encode()).hexdigest()
                   for k in (1, 2, None)}
