"""Nearest neighbours by largest inner product, through a forest of random-projection trees.

Each tree halves the vectors again and again by their position along a random direction. A
query enters all trees at once: the leaves of every tree are taken together, ordered by how far
the query lies on the other side of the splits above them, until ``SEARCH_SHARE`` of all leaves
are reached. The vectors of these leaves are then ranked by their exact inner product.

The trees are fitted on at most about ``SAMPLE_ROWS`` vectors; every vector is indexed. The leaves
of a tree are dealt into parts that a task can hold. A query is sent once to each part with leaves
it reaches, not once to each leaf, so what is sent grows with the table. A leaf too large for one
part is split over several, and no candidate is left out.

Vectors that are null or all zero, hold null or non-finite components, or differ in length from
most take no part. With fewer candidates than asked for, all found are returned. Rows that
repeat an id are searched and found under that id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 20
TREES = 4
LEAF_ROWS = 512
SEARCH_SHARE = 0.33
SAMPLE_ROWS = 1 << 15
# Parts of a tree, unless they would hold more than PART_VALUES vector components.
TREE_PARTS = 8
PART_VALUES = 1 << 22
# Vectors placed in the trees at once, queries compared at once, and matches held for them.
BLOCK_ROWS = 256
BLOCK_QUERIES = 1024
HELD_SCORES = 1 << 18


@dataclass
class Forest:
    """Trees in heap order: ``planes[t, node]`` and ``cuts[t, node]`` split inner nodes."""

    planes: np.ndarray
    cuts: np.ndarray
    levels: int
    longest: float

    def placed(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors as points whose angle to a query falls as the inner product grows."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            return np.hstack([vectors / norms, np.zeros_like(norms)])
        rest = np.sqrt(np.maximum(self.longest**2 - norms**2, 0))
        return np.hstack([vectors, rest]) / self.longest


def fit_forest(
    vectors: np.ndarray, rows: int, longest: float, trees: int = TREES, leaf_rows: int = LEAF_ROWS
) -> Forest:
    """Trees for ``rows`` vectors, their splits taken from the sample ``vectors``."""
    wanted = math.ceil(math.log2(max(1, rows / leaf_rows)))
    levels = min(wanted, max(0, int(math.log2(max(1, len(vectors) / 8)))))
    rng = np.random.default_rng(5)
    inner = (1 << levels) - 1
    planes = rng.normal(size=(trees, inner, vectors.shape[1] + 1))
    planes /= np.linalg.norm(planes, axis=2, keepdims=True)
    forest = Forest(planes, np.zeros((trees, inner)), levels, longest)
    points = forest.placed(vectors, query=False)
    for t in range(trees):
        node = np.zeros(len(points), dtype=np.int64)
        for level in range(levels):
            along = np.einsum("ij,ij->i", points, planes[t][node])
            for k in range((1 << level) - 1, (2 << level) - 1):
                inside = along[node == k]
                forest.cuts[t, k] = np.median(inside) if len(inside) else 0.0
            node = 2 * node + 1 + (along > forest.cuts[t][node])
    return forest


def leaves_of(points: np.ndarray, forest: Forest) -> np.ndarray:
    """The leaf of each point in each tree: (points, trees)."""
    out = np.zeros((len(points), len(forest.planes)), dtype=np.int64)
    for t, (planes, cuts) in enumerate(zip(forest.planes, forest.cuts)):
        for _ in range(forest.levels):
            node = out[:, t]
            out[:, t] = 2 * node + 1 + (
                np.einsum("ij,ij->i", points, planes[node]) > cuts[node])
    return out


def nearest_leaves(margins: np.ndarray, levels: int, visits: int) -> np.ndarray:
    """Which leaves each query searches, from its distances to all splits: (queries, trees, leaves).

    These are the ``visits`` leaves for which it lies least on the other side of the splits above.
    """
    away = np.zeros((*margins.shape[:2], 1))
    for level in range(levels):
        margin = margins[:, :, (1 << level) - 1:(2 << level) - 1]
        above, square = margin > 0, margin * margin
        away = np.stack([away + square * above, away + square * ~above], axis=-1).reshape(
            *margins.shape[:2], -1)
    flat = away.reshape(len(margins), -1)
    found = np.zeros(flat.shape, dtype=bool)
    np.put_along_axis(found, np.argpartition(flat, visits - 1, axis=1)[:, :visits], True, axis=1)
    return found.reshape(away.shape)


def searched_leaves(margins: np.ndarray, levels: int, visits: int) -> list[tuple[int, int]]:
    """(tree, leaf) pairs that one query searches, leaves numbered as in ``leaves_of``."""
    tree, leaf = np.nonzero(nearest_leaves(margins[None], levels, visits)[0])
    return list(zip(tree.tolist(), (leaf + (1 << levels) - 1).tolist()))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as double-precision rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable_vector(vector: str) -> Column:
    """Whether a vector holds only finite components, not all of them zero."""
    value = F.col(vector)
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(value, lambda x: x != 0), F.lit(False))


def deal_leaves(rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First part and number of parts of each leaf, from the ``rows`` it holds: (trees, leaves).

    Neighbouring leaves share a part of at most ``most`` rows; a larger leaf has several of its own.
    """
    first, pieces = np.zeros_like(rows), np.maximum(1, -(-rows // most))
    parts = 0
    for t, tree in enumerate(rows.tolist()):
        held = most + 1
        for leaf, n in enumerate(tree):
            if held + n > most:
                first[t, leaf], held = parts, 0
                parts += int(pieces[t, leaf])
            else:
                first[t, leaf] = parts - 1
            held += n
    return first, pieces


def best_of(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Indices of each query's k best matches: highest score, then smallest id, each once."""
    order = np.lexsort((found, -score, query))
    q, f, s = query[order], found[order], score[order]
    fresh = np.append(True, (q[1:] != q[:-1]) | (f[1:] != f[:-1]) | (s[1:] != s[:-1]))[:len(q)]
    order, q = order[fresh], q[fresh]
    first = np.searchsorted(q, q)
    return order[np.arange(len(q)) - first < k]


def part_matches(
    queries: np.ndarray, q: np.ndarray, reached: np.ndarray,
    ids: np.ndarray, v: np.ndarray, ends: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of a part for each query, from the leaves it ``reached``: query, id, score.

    ``ends`` are the bounds of the part's leaves among its vectors ``v``, which go by id in a leaf.
    Each query keeps its k best so far, and only scores near the last of them or above are held.
    """
    least = np.finfo(float).min
    floor = np.full(len(q), least)
    row, column, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    fresh, size = [], 0
    blocks = [(leaf, a, min(a + LEAF_ROWS, ends[leaf + 1])) for leaf in range(len(ends) - 1)
              for a in range(ends[leaf], ends[leaf + 1], LEAF_ROWS)]
    for n, (leaf, a, b) in enumerate(blocks, 1):
        asking = np.flatnonzero(reached[:, leaf])
        rough = q[asking] @ v[a:b].T
        own, past = (np.searchsorted(ids[a:b], queries[asking], side) for side in ("left", "right"))
        for i in np.flatnonzero(own < past):
            rough[i, own[i]:past[i]] = -np.inf
        new = np.flatnonzero(floor[asking] == least) if b - a > k else []
        if len(new):
            near = np.partition(rough[new], -k, axis=1)[:, -k]
            floor[asking[new]] = np.maximum(near - 1e-9 * (1 + np.abs(near)), least)
        i, j = np.nonzero(rough >= floor[asking, None])
        fresh.append((asking[i], a + j))
        size += len(i)
        if size > HELD_SCORES or n == len(blocks):
            i, j = map(np.concatenate, zip(*fresh))
            exact = [np.einsum("ij,ij->i", q[i[c:c + 16384]], v[j[c:c + 16384]])
                     for c in range(0, len(i), 16384)]
            row, column = np.append(row, i), np.append(column, j)
            score = np.concatenate([score, *exact])
            kept = best_of(row, ids[column], score, k)
            row, column, score = row[kept], column[kept], score[kept]
            last = np.flatnonzero(np.bincount(row, minlength=len(q)) == k)
            near = score[np.searchsorted(row, last, "right") - 1]
            floor[last] = np.maximum(floor[last], near - 1e-9 * (1 + np.abs(near)))
            fresh, size = [], 0
    return queries[row], ids[column], score


def search_parts(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Matches of each part, whose rows come together: first its vectors by leaf, then queries."""
    part, vectors, held = None, [], None
    for batch in batches:
        parts, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((parts[1:] != parts[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(parts)]):
            if a == b:
                continue
            if parts[a] != part:
                part, vectors, held = parts[a], [], None
            rows = batch.slice(a, b - a)
            ids, v = rows.column(3).to_numpy(), matrix(rows.column(5))
            if not asks[a]:
                vectors.append((rows.column(2).to_numpy(), ids, v))
                continue
            if not vectors and held is None:
                continue
            if held is None:
                leaf, found, stored = map(np.concatenate, zip(*vectors))
                # A row repeated in full is found once.
                again = np.flatnonzero((leaf[1:] == leaf[:-1]) & (found[1:] == found[:-1])) + 1
                again = again[(stored[again] == stored[again - 1]).all(axis=1)]
                held = [np.delete(x, again, axis=0) for x in (leaf, found, stored)]
                vectors = []
            leaf, found, stored = held
            bits = np.array([np.frombuffer(r, np.uint8) for r in rows.column(4).to_pylist()])
            reached = np.unpackbits(bits, axis=1)
            ends = np.searchsorted(leaf, np.arange(reached.shape[1] + 1))
            for at in range(0, len(ids), BLOCK_QUERIES):
                some = slice(at, at + BLOCK_QUERIES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in part_matches(
                        ids[some], v[some], reached[some], found, stored, ends, k)],
                    names=["query_id", "vec_id", "score"])


def nearest(
    table: DataFrame, queries: Column, k: int = NEIGHBOURS, search_share: float = SEARCH_SHARE,
    row_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where ``queries``."""
    kind = "float" if table.schema[vector].dataType.simpleString() == "array<float>" else "double"
    rows = table.where(usable_vector(vector)).select(
        F.col(row_id).cast("long").alias("id"), F.col(vector).cast(f"array<{kind}>").alias("vector"),
        queries.alias("asks"))
    norm = F.sqrt(F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x))
    stats = rows.agg(F.count("*").alias("n"), F.max(norm).alias("longest"),
                     F.mode(F.size("vector")).alias("length")).first()
    if not stats["n"]:
        return table.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == stats["length"])
    rate = min(1 << 20, math.ceil((1 << 20) * SAMPLE_ROWS / stats["n"]))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < rate).select(
        "id", "vector").toArrow().sort_by("id")
    forest = fit_forest(matrix(sample["vector"]).reshape(-1, stats["length"]), stats["n"],
                        stats["longest"])
    trees, leaves = len(forest.planes), 1 << forest.levels
    visits = math.ceil(search_share * trees * leaves)

    def placed(batches: Iterator[pa.RecordBatch], query: bool):
        """Blocks of rows with their points in the forest."""
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                yield batch, forest.placed(matrix(batch.column("vector")), query)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.zeros((trees, leaves), dtype=np.int64)
        for _, points in placed(batches, query=False):
            for t, leaf in enumerate(leaves_of(points, forest).T - leaves + 1):
                rows[t] += np.bincount(leaf, minlength=leaves)
        tree, leaf = np.nonzero(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(tree), pa.array(leaf), pa.array(rows[tree, leaf])], names=["tree", "leaf", "n"])

    counts = rows.select("vector").mapInArrow(count, "tree long, leaf long, n long").groupBy(
        "tree", "leaf").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros((trees, leaves), dtype=np.int64)
    held[counts["tree"].to_numpy(), counts["leaf"].to_numpy()] = counts["n"].to_numpy()
    first, pieces = deal_leaves(held, max(LEAF_ROWS, min(
        math.ceil(stats["n"] / TREE_PARTS), PART_VALUES // stats["length"])))
    # Each part's tree and its range of leaves.
    spans = [(t, part + piece, int(at[0]), int(at[-1]) + 1)
             for t in range(trees) for part in np.unique(first[t])
             for at in [np.flatnonzero(first[t] == part)] for piece in range(pieces[t, at[0]])]
    start = {part: begin for _, part, begin, _ in spans}

    def entries(batch: pa.RecordBatch, row, part, leaf, reached) -> pa.RecordBatch:
        row, part = pa.array(row), np.broadcast_to(part, len(row)).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(np.full(len(row), leaf is None)),
             pa.nulls(len(row), pa.int32()) if leaf is None else pa.array(leaf.astype(np.int32)),
             batch.column("id").take(row),
             pa.nulls(len(row), pa.binary()) if reached is None else pa.array(reached, pa.binary()),
             batch.column("vector").take(row)],
            names=["part", "asks", "leaf", "id", "reached", "vector"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.array([start[p] for p in range(len(start))])
        for batch, points in placed(batches, query=False):
            spread = batch.column("spread").to_numpy()
            for t, leaf in enumerate(leaves_of(points, forest).T - leaves + 1):
                part = first[t, leaf]
                inside = leaf - begins[part]
                yield entries(batch, np.arange(len(leaf)), part + spread % pieces[t, leaf], inside, None)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in placed(batches, query=True):
            margins = np.einsum("td,qd->qt", forest.planes.reshape(-1, points.shape[1]), points,
                                optimize=True).reshape(len(points), *forest.cuts.shape) - forest.cuts
            reached = nearest_leaves(margins, forest.levels, visits)
            for t, part, begin, end in spans:
                asked = reached[:, t, begin:end]
                row = np.flatnonzero(asked.any(axis=1))
                yield entries(batch, row, part, None,
                              [bits.tobytes() for bits in np.packbits(asked[row], axis=1)])

    schema = f"part int, asks boolean, leaf int, id long, reached binary, vector array<{kind}>"
    # The id decides which piece of a large leaf holds a row.
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("spread")
    dealt = rows.select("id", "vector", spread).mapInArrow(index, schema).unionByName(
        rows.where("asks").select("id", "vector").mapInArrow(ask, schema))
    matches = dealt.repartition("part").sortWithinPartitions("part", "asks", "leaf", "id").mapInArrow(
        lambda batches: search_parts(batches, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k) \
        .dropDuplicates(["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")


def vector_neighbours(spark, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(table, F.col("vec_id") % 20 == 0)
