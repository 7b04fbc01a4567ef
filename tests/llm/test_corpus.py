"""Corpus-wide operators against brute force, on rows made up for these tests."""

import math
import random
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language_model, neighbours, revisits, sharding, simhash


# ---------------------------------------------------------------- near duplicates


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = {0, 1, 3, 7, 15}  # a chain: its ends differ in four bits
    for s in seeds:
        for _ in range(10):
            prints.add(s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints |= {5 << 40 | i for i in range(400)}  # very many share all other segments
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    edges = simhash.linked_pairs(spark.createDataFrame([(p,) for p in prints], "p long"), 2)
    got = {r.node: r.root for r in simhash.component_roots(edges).collect()}

    def classes(root_of):
        found = {}
        for p in prints:
            found.setdefault(root_of(p), set()).add(p)
        return sorted(map(sorted, found.values()))

    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                parent[root(a)] = root(b)
    assert classes(lambda p: got.get(p, p)) == classes(root)


def test_one_row_of_each_class_stays(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    blank = [r for r in rows if not (r.text or "").strip()]
    assert {(r.fingerprint, r.component_id) for r in blank} == {(0, 0)}
    assert sum(r.stays for r in rows) == len({r.fingerprint for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0


# ---------------------------------------------------------------- benchmark leaks


QUESTION = "If Maria buys 12 apples for 3 dollars each, how many dollars does Maria pay in total?"


def test_reworded_questions_are_found_and_inconsistent_ones_are_not(spark, odd_docs):
    texts = [
        f"Some page. {QUESTION} And more.",
        "Quiz: If Peter buys 15 apples for 4 euros each, how many euros does Peter pay in total?",
        "Quiz: If Peter buys 15 apples for 4 euros each, how many pounds does Anna pay in total?",
        "If you like apples, how many do you buy in a year?", None, "",
        "Quiz: If Peter buys 5 apples for 5 euros each, how many euros does Peter pay in total?",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, QUESTION), (8, None), (9, "Too short")],
                                      "item_id long, text string")
    found = decontamination.leaked_questions(docs.union(docs.limit(1)), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 7), (1, 7), (6, 7)]
    kept = decontamination.keep_uncontaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert decontamination.leaked_questions(docs, benchmark.where("false")).count() == 0


def test_questions_are_found_without_case_and_punctuation(spark):
    question = "A made-up rod is 12 in long, and a cut takes 3 in. How many in. are left of the rod?"
    copy = "a made-up rod is 12 in long and a cut takes 3 in how many in are left of the rod"
    docs = spark.createDataFrame([(0, copy)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    found = decontamination.leaked_questions(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.words) for r in found] == [(0, 7, 21)]


def test_leaks_of_number_lists_changed_copies_and_short_questions(spark):
    """All texts are made up for the test."""
    asked = ("A train with 12 red cars leaves the old station at 9 and passes 4 small towns. It stops in "
             "the third one for 12 minutes before the last 30 miles. When does the train arrive?")
    items = [(1, "Sort these: 4 8 15 16 23 42 99 7"), (2, asked), (3, "Define entropy briefly."),
             (4, "Compare mountain rivers with desert rivers")]
    texts = ["Table 1 2 3 4 5 6 7 8 9 10 11 12", "See 4 8 15 16 23 42 99 7 there",
             "Note: " + asked.replace("12 minutes", "17 minutes"), "Now define entropy briefly, please.",
             "define the entropy briefly", "and then Compare mountain rivers with desert rivers"]
    found = decontamination.leaked_questions(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id): r.words for r in found}
    assert got.keys() == {(1, 1), (2, 2), (3, 3), (5, 4)}
    assert got[2, 2] == asked.split().index("minutes") - 1 and got[3, 3] == 3


# ---------------------------------------------------------------- shards


def test_curve_visits_every_cell_by_single_steps(spark):
    cells = spark.range(64).select(*[
        F.shiftright("id", 2 * i).bitwiseAND(F.lit(3)).alias(f"x{i}") for i in range(3)])
    rows = cells.select("*", sharding.hilbert_index([F.col(f"x{i}") for i in range(3)], 2).alias(
        "h")).orderBy("h").collect()
    assert [r.h for r in rows] == list(range(64))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_hold_equal_counts(odd_docs, no_docs):
    rows = sharding.curve_shards(odd_docs, ["rank", "score"], ["doc_id", "text"], 4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [3, 3, 3, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.curve_shards(no_docs, ["rank", "score"], ["doc_id"], 4).count() == 0


def test_text_is_ordered_by_whole_values(spark):
    values = [f"a long shared beginning {i}" for i in range(4)] * 25
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(200, "zebra")] * 4,
                                 "doc_id long, source string")
    rows = sharding.curve_shards(docs, ["source"], ["doc_id"], 4).collect()
    of_shard = [{r.source for r in rows if r.shard == i} for i in range(4)]
    assert all(max(a) <= min(b) for a, b in zip(of_shard, of_shard[1:]))
    assert max(map(len, of_shard)) <= 3


# ---------------------------------------------------------------- nearest neighbours


def test_neighbours_in_one_leaf_are_exact(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 8)).round(2)
    vectors[50:90] = vectors[10]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(900, None), (920, [0.0] * 8), (940, [None] + [1.0] * 7), (960, [math.nan] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = {}
    for q in range(0, 200, 20):
        score = np.einsum("ij,j->i", vectors, vectors[q])
        order = sorted((i for i in range(200) if i != q), key=lambda i: (-round(score[i], 9), i))
        want[q] = order[:20]
    assert got == want
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_search_of_all_leaves_is_exact_with_repeated_rows_and_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 8))
    vectors[200:900] = vectors[10]  # more copies than a part of a tree holds
    rows = spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    table = rows.union(rows).union(rows)
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, search_share=1.0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    assert sorted(got) == list(range(0, 1500, 100))
    for q, found in got.items():
        score = np.einsum("ij,j->i", vectors, vectors[q])
        order = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(score[i], 9), i))
        assert [found[i] for i in sorted(found)] == order[:20]


def test_large_leaves_are_split_and_small_ones_share_a_part():
    first, pieces = neighbours.deal_leaves(np.array([[3, 4, 25, 1], [0, 10, 1, 0]]), 10)
    assert first.tolist() == [[0, 0, 1, 4], [5, 5, 6, 6]]
    assert pieces.tolist() == [[1, 1, 3, 1], [1, 1, 1, 1]]


def test_search_through_many_leaves_finds_clustered_neighbours():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 4000)] + 0.2 * rng.normal(size=(4000, 16))
    longest = np.linalg.norm(vectors, axis=1).max()
    forest = neighbours.fit_forest(vectors, len(vectors), longest, trees=4, leaf_rows=64)
    leaves = neighbours.leaves_of(forest.placed(vectors, query=False), forest)
    points = forest.placed(vectors[:50], query=True)
    hits = 0
    for q in range(50):
        margins = forest.planes @ points[q] - forest.cuts
        reached = set(neighbours.searched_leaves(margins, forest.levels, 64))
        best = np.argsort(-(vectors @ vectors[q]))[:20]
        hits += sum(any((t, leaf) in reached for t, leaf in enumerate(leaves[i])) for i in best)
    assert hits / 1000 > 0.9


# ---------------------------------------------------------------- language model


def test_model_is_a_distribution_and_prefers_its_own_language(spark, odd_docs, no_docs):
    rng = random.Random(5)
    words = ["stone", "river", "under", "green", "walks", "slowly"]
    texts = [" ".join(rng.choices(words, k=30)) for _ in range(60)] + ["qzx vvk jjw pqx " * 5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = {r.doc_id: r for r in language_model.score_documents(docs, F.col("doc_id") < 50).collect()}
    assert scored[55].bits_per_byte < 1 < 4 < scored[60].bits_per_byte
    assert scored[60].n_known == 1 and scored[55].n_known == 31
    grams, n = language_model.tally(language_model.gram_keys(texts[:50]))
    contexts = np.append(np.unique(grams >> 8), [0x7A7A7A7A7A7A, 0x7A7A7A7A7A20])  # two are new
    every = (contexts[:, None] << 8 | np.arange(256)).ravel()
    counts = np.zeros(len(every), np.int64)
    counts[np.searchsorted(np.sort(every), grams)] = n
    rows = list(zip(np.sort(every).tolist(), counts.tolist(), counts.tolist()))
    tree = language_model.learn_tree(spark.createDataFrame(rows, "key long, n long, uses long"))
    total = tree.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "value")).alias("p"))
    sums = [r.p for r in total.collect()]
    assert len(sums) == len(contexts) and np.allclose(sums, 1, atol=1e-4)
    rows = language_model.score_documents(odd_docs, F.lit(True)).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 for r in rows)
    untrained = language_model.score_documents(odd_docs, F.lit(False)).collect()
    assert all(abs(r.bits_per_byte - 8) < 1e-4 and r.n_known == 0 for r in untrained)
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0


def test_model_tells_all_contexts_of_six_bytes_apart(spark):
    rng = random.Random(8)
    # Made-up words of six letters and a seventh that only all six together determine.
    words = ["".join("abcdef"[c] for c in (*w, sum(w) % 6)) for w in product(range(6), repeat=6)]
    texts = [" ".join(rng.sample(words, len(words))) for _ in range(4)]
    right = rng.sample(words, 2000)
    wrong = [w[:6] + "bcdefa"["abcdef".index(w[6])] for w in right]
    docs = spark.createDataFrame(
        list(enumerate([*texts, " ".join(right), " ".join(wrong)])), "doc_id long, text string")
    bits = {r.doc_id: r.bits_per_byte for r in language_model.score_documents(
        docs, F.col("doc_id") < 4).collect()}
    assert bits[4] < bits[5] - 0.3


# ---------------------------------------------------------------- archive revisits


def test_revisits_resolve_like_a_scan_in_order(spark):
    rng = random.Random(6)
    rows = []
    for i in range(500):
        url = rng.choice(["http://A.example/x?b=1&a=2#t", "https://www.a.example:443/x/?a=2&b=1"] * 4
                         + ["http://b.example/", "http://c.example/?", None])
        at = rng.choice([datetime(2024, 1, 1 + rng.randrange(28), rng.randrange(24)), None])
        headers = rng.choice([None, {}, {"ETag": rng.choice(["1", "2"])}, {"Content-Type": "x"},
                              {"Last-Modified": rng.choice(["d1", "d2"]), "Date": str(i)}])
        rows.append((i, url, at, rng.choice([200, 304, 304, 304, 500]), headers))
    records = spark.createDataFrame(
        rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}

    def key(url):
        return "a.example/x?a=2&b=1" if "/x" in url else url.split("/")[2]

    latest, checked = {}, set()
    for i, url, at, status, headers in sorted(
            (r for r in rows if r[1] and r[2] and r[3] != 500),
            key=lambda r: (r[2], r[3] != 200, r[0])):
        headers = {k.lower(): v for k, v in (headers or {}).items()}
        if status == 200:
            latest[key(url)] = i, headers
            continue
        checked.add(i)
        response, old = latest.get(key(url), (None, {}))
        validator = next((v for v in ("etag", "last-modified") if v in old and v in headers), None)
        outcome = ("missing" if response is None else
                   "resolved" if validator is None or old[validator] == headers[validator] else "changed")
        assert (got[i].outcome, got[i].url_key) == (outcome, key(url))
        if outcome == "resolved":
            permitted = {k: v for k, v in headers.items() if k != "content-type"}
            assert got[i].response_id == response and got[i].headers == old | permitted
    assert len(got) == sum(r[3] == 304 for r in rows)
    assert all(got[i].outcome == "missing" for i in set(got) - checked)
    assert revisits.resolve_revisits(records.where("false")).count() == 0
