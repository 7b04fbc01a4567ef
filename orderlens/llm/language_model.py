"""How likely texts are under a context-tree model of the corpus's bytes.

A text is read as its lower-cased words, each closed by a blank, and a final end mark. Every
byte is predicted bit by bit from the bytes before it. For each context, of no byte up to
``DEPTH`` bytes, a Krichevsky-Trofimov estimate predicts the bit from what followed there in
the corpus; context-tree weighting mixes the estimates of all depths, each weighted by how
well stopping at that depth would have coded the training texts.

All training bytes are counted and all their contexts are told apart, so the model grows with the
corpus. Where a text's context is new, the longest context known for the bit predicts it. The tree
is kept as a table with the log-probability of every byte after its context. The contexts of
``TOP`` bytes part the tree into subtrees, which tasks work out apart; only the few shorter
contexts are mixed in one place.

Beside it stands a plain word-frequency score. Words that make up a large share of the corpus and
the most used bytes in context are sent to every task, all others are joined to their values.

Null and empty texts hold only the end mark. Repeated rows and repeated ids stay separate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored
from orderlens.llm.text_blocks import SpanHasher, in_fold, text_blocks, word_spans

DEPTH = 6
TOP = 3
WORD_SHARE = 1 << 17
# Bytes in context that are sent to every task: at most so many of the most used ones.
SENT_GRAMS = 2 << 20
BLOCK = 2 << 20
# Keys that a counting task holds before it merges them, or passes them on if that gains little.
HELD_KEYS = 2 << 20
# Keys of whole subtrees that are worked out together.
TREE_KEYS = 1 << 18
END_MARK = b"\n"
# Kinds of counted keys; new grams are those of texts that the model does not learn from.
WORD, GRAM, NEW_GRAM = 0, 1, 2
# Words have negative keys, bytes with their context have others.
WORD_BIT = np.int64(-(1 << 63))


class Nodes(NamedTuple):
    """Counts of a bit after each context of one length and each start of the byte, and the
    node's place among those of the next shorter length."""

    zeros: np.ndarray
    ones: np.ndarray
    parent: np.ndarray


class Mix(NamedTuple):
    """Probability of a one at each node: the part settled by it and shorter contexts, the weight
    left to longer ones, and the whole probability if no longer context is known."""

    settled: np.ndarray
    left: np.ndarray
    final: np.ndarray


def byte_stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes to predict, each text after DEPTH end marks, and each text's first position."""
    pad = END_MARK * DEPTH
    parts = []
    for t in texts:
        words = t.encode("utf-8", "replace").lower().split()
        parts.append(pad + b" ".join(words) + (b" " if words else b"") + END_MARK)
    starts = np.cumsum([0, *map(len, parts)])
    return np.frombuffer(b"".join(parts), dtype=np.uint8), starts


def predicted(size: int, starts: np.ndarray) -> np.ndarray:
    """Which positions of a byte stream are predicted, that is, are no padding."""
    real = np.ones(size, dtype=bool)
    real[(starts[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return real


def gram_keys(texts: list[str]) -> np.ndarray:
    """Each byte with the DEPTH bytes before it, packed with the newest byte lowest."""
    data, starts = byte_stream(texts)
    keys = np.zeros(len(data), dtype=np.int64)
    for back in range(DEPTH + 1):
        keys[back:] |= data[:len(data) - back].astype(np.int64) << (8 * back)
    return keys[predicted(len(data), starts)]


def tally(keys: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their total counts."""
    if n is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else keys[:0]
    if n is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, the end of each text counted as a word, and the text it is in."""
    data, starts, ends, owner = word_spans(texts)
    words = SpanHasher(data).spans(starts, ends).view(np.int64)
    return (np.concatenate([words, np.zeros(len(texts), np.int64)]) | WORD_BIT,
            np.concatenate([owner, np.arange(len(texts))]))


def corpus_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(key, n, uses): counts of words and of bytes with their context.

    ``n`` counts ``usable`` rows only, ``uses`` all rows. Words of other rows are left out.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {WORD: [], GRAM: [], NEW_GRAM: []}

        def passed_on(kind: int) -> pa.RecordBatch:
            keys, uses = held[kind].pop()
            uses = uses.astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(uses * (kind != NEW_GRAM)), pa.array(uses)],
                names=["key", "n", "uses"])

        for part, texts in text_blocks(batches, text, BLOCK):
            usable = part.column(part.schema.get_field_index("usable")).to_pylist()
            known = [t for t, u in zip(texts, usable) if u]
            new = [t for t, u in zip(texts, usable) if not u]
            if known:
                held[WORD].append(tally(word_hashes(known)[0]))
                held[GRAM].append(tally(gram_keys(known)))
            if new:
                held[NEW_GRAM].append(tally(gram_keys(new)))
            for kind, parts in held.items():
                if sum(len(k) for k, _ in parts) > HELD_KEYS:
                    held[kind] = [tally(*map(np.concatenate, zip(*parts)))]
                    if len(held[kind][0][0]) > HELD_KEYS // 2:
                        yield passed_on(kind)
        for kind, parts in held.items():
            if parts:
                held[kind] = [tally(*map(np.concatenate, zip(*parts)))]
                yield passed_on(kind)

    found = docs.select("usable", text).mapInArrow(count, "key long, n long, uses long")
    return found.groupBy("key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    steps = np.ones_like(x)
    for i in range(8):
        steps = steps * (x + i)
    y = x + 8
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi)
            + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps))


_TABLED = np.arange(1 << 16, dtype=float)
_LOG_GAMMA = {shift: log_gamma(_TABLED + shift) for shift in (0.5, 1.0)}


def log_gamma_of(n: np.ndarray, shift: float) -> np.ndarray:
    """``log_gamma(n + shift)`` of counts; small ones are looked up."""
    table = _LOG_GAMMA[shift]
    out = table[np.minimum(n, len(table) - 1)]
    large = np.flatnonzero(n >= len(table))
    out[large] = log_gamma(n[large] + shift)
    return out


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability that a Krichevsky-Trofimov estimator gives to bits with these counts."""
    return (log_gamma_of(zeros, 0.5) + log_gamma_of(ones, 0.5) - log_gamma_of(zeros + ones, 1.0)
            - math.log(math.pi))


def weigh(levels: list[Nodes], apart: np.ndarray | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Each level's weights of stopping there, and how well the first level codes the bits (log).

    ``levels`` run from short to long contexts. ``apart`` says how well the extensions of the last
    level code the bits; None if it has none.
    """
    stops = []
    for nodes in reversed(levels):
        own = log_kt(nodes.zeros, nodes.ones)
        if apart is None:
            weighted, stop = own, np.ones_like(own)
        else:
            weighted = np.logaddexp(own, apart) - math.log(2)
            stop = np.exp(own - math.log(2) - weighted)
        stops.append(stop)
        if nodes is not levels[0]:
            size = int(nodes.parent.max(initial=-1)) + 1
            apart = np.bincount(nodes.parent, weighted, size)
    return stops[::-1], weighted


def mix_down(levels: list[Nodes], stops: list[np.ndarray], above: Mix) -> Mix:
    """The mix at the nodes of the last level; ``above`` is that over the first level."""
    for nodes, stop in zip(levels, stops):
        settled, left, final = (part[nodes.parent] for part in above)
        total = nodes.zeros + nodes.ones
        here = left * (nodes.ones + 0.5) / (total + 1)
        above = Mix(settled + stop * here, left * (1 - stop),
                    np.where(total > 0, settled + here, final))
    return above


def shorter(keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with contexts cut to ``depth`` bytes, and each key's place among them."""
    return np.unique(keys & ((1 << (8 * (depth + 1))) - 1), return_inverse=True)


class Subtrees:
    """The contexts of TOP to DEPTH bytes of some grams; ``n`` may be 0 for new ones."""

    def __init__(self, keys: np.ndarray, n: np.ndarray):
        order = np.argsort(keys)
        self.order, self.grams = order, [(keys[order], n[order], None)]
        for depth in range(DEPTH - 1, TOP - 1, -1):
            keys, n, _ = self.grams[0]
            short, place = shorter(keys, depth)
            total = np.bincount(place, n, len(short)).astype(np.int64)
            self.grams[0] = keys, n, place
            self.grams.insert(0, (short, total, None))

    def bit(self, bit: int) -> tuple[np.ndarray, list[Nodes], np.ndarray]:
        """Keys of the first level's nodes for a bit of the byte, all levels, each gram's node."""
        levels, node = [], None
        for keys, n, place in self.grams:
            start = keys >> (8 - bit)
            first = np.flatnonzero(np.append(True, start[1:] != start[:-1]))
            ones = np.add.reduceat(n * ((keys >> (7 - bit)) & 1), first)
            if node is None:
                head = keys[first]
                names = (head >> 8 << 8) | (1 << bit) | ((head & 255) >> (8 - bit))
                parent = np.arange(len(first))
            else:
                parent = node[place[first]]
            levels.append(Nodes(np.add.reduceat(n, first) - ones, ones, parent))
            node = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))
        return names, levels, node


def subtree_roots(keys: np.ndarray, n: np.ndarray) -> list[np.ndarray]:
    """Key, code length (log), zeros and ones of every node with a context of TOP bytes."""
    tree, found = Subtrees(keys, n), []
    for bit in range(8):
        names, levels, _ = tree.bit(bit)
        found.append((names, weigh(levels, None)[1], levels[0].zeros, levels[0].ones))
    return [np.concatenate(parts) for parts in zip(*found)]


def mix_top(
    keys: np.ndarray, weighted: np.ndarray, zeros: np.ndarray, ones: np.ndarray
) -> tuple[np.ndarray, Mix]:
    """Keys and mix of the nodes with contexts one byte shorter than those of the subtrees."""
    levels, apart, names = [], None, None
    for depth in range(TOP - 1, -1, -1):
        keys, place = shorter(keys, depth)
        if apart is None:
            names, apart = keys, np.bincount(place, weighted, len(keys))
        else:
            levels[0] = levels[0]._replace(parent=place)
        zeros, ones = (np.bincount(place, c, len(keys)).astype(np.int64) for c in (zeros, ones))
        levels.insert(0, Nodes(zeros, ones, np.zeros(len(keys), np.int64)))
    start = Mix(np.zeros(1), np.ones(1), np.full(1, 0.5))
    return names, mix_down(levels, weigh(levels, apart)[0], start)


def gram_log10(keys: np.ndarray, n: np.ndarray, names: np.ndarray, top: Mix) -> np.ndarray:
    """log10 probability of each gram's last byte after the bytes before it."""
    tree, out = Subtrees(keys, n), np.zeros(len(keys))
    for bit in range(8):
        roots, levels, node = tree.bit(bit)
        at = np.searchsorted(names, roots & ((1 << (8 * TOP)) - 1))
        levels[0] = levels[0]._replace(parent=at)
        one = mix_down(levels, weigh(levels, None)[0], top).final[node]
        is_one = (tree.grams[-1][0] >> (7 - bit)) & 1 == 1
        out[tree.order] += np.log10(np.clip(np.where(is_one, one, 1 - one), 1e-12, 1))
    return out


def whole_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Key, n and uses of the grams in blocks that part no subtree; they come in its order."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append([batch.column(i).to_numpy() for i in range(4)])
        one_subtree = held[0][3][0] == held[-1][3][-1]
        if sum(len(part[0]) for part in held) >= TREE_KEYS and not one_subtree:
            rows = [np.concatenate(parts) for parts in zip(*held)]
            end = np.searchsorted(rows[3], rows[3][-1])
            yield [column[:end] for column in rows[:3]]
            held = [[column[end:] for column in rows]]
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)][:3]


def learn_tree(grams: DataFrame) -> DataFrame:
    """(key, uses, value): log10 probability of every counted byte after its context."""
    subtree = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * TOP)) - 1))
    placed = grams.select("key", "n", "uses", subtree.alias("subtree")).repartition(
        "subtree").sortWithinPartitions("subtree")

    def roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, _ in whole_subtrees(batches):
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, subtree_roots(keys, n))),
                    names=["key", "weighted", "zeros", "ones"])

    found = placed.mapInArrow(roots, "key long, weighted double, zeros long, ones long").toArrow()
    names, top = mix_top(*(column.to_numpy() for column in found.columns))

    def values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n, uses in whole_subtrees(batches):
            if len(keys):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(uses), pa.array(gram_log10(keys, n, names, top))],
                    names=["key", "uses", "value"])

    return placed.mapInArrow(values, "key long, uses long, value double")


def looked_up(
    keys: np.ndarray, owner: np.ndarray, table: tuple[np.ndarray, np.ndarray], size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number and sum of the values found for each owner, then the keys not found, with owners."""
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    known, value = table
    if not len(known):
        return np.zeros(size, np.int64), np.zeros(size), keys, owner
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    hit = known[at] == keys
    return (np.bincount(owner[hit], minlength=size), np.bincount(owner[hit], value[at[hit]], size),
            keys[~hit], owner[~hit])


def sorted_table(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys in order, with their values."""
    found = values.select("key", "value").toArrow()
    keys, value = found["key"].to_numpy(), found["value"].to_numpy()
    order = np.argsort(keys)
    return keys[order], value[order].astype(np.float32)


def most_used(grams: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the grams, those with the most uses, by classes of similar use."""
    size = F.floor(F.log2("uses") * 16)
    left, least = most, None
    for row in sorted(grams.groupBy(size.alias("size")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return grams.where(size >= least) if least is not None else grams.limit(0)


def score_documents(docs: DataFrame, usable: Column, text: str = "text") -> DataFrame:
    """Every row's ``doc_id`` with its probability under the model of the ``usable`` rows.

    Adds ``n_bytes`` (predicted bytes), ``bits_per_byte``, ``score`` (log10 probability),
    ``n_tokens``, ``n_known``, ``train_tokens`` and the word-frequency ``base_score``.
    """
    flagged = docs.select(text, F.coalesce(usable, F.lit(False)).alias("usable"))
    counts = stored(corpus_counts(flagged, text), "language-model")
    is_word = F.col("key") < 0
    totals = {r["word"]: r for r in counts.groupBy(is_word.alias("word")).agg(
        F.sum("uses").alias("uses"), F.count("key").alias("distinct")).collect()}
    train_tokens, vocabulary = (
        (totals[True]["uses"], totals[True]["distinct"]) if True in totals else (0, 0))
    words = counts.where(is_word).select("key", "uses", F.log10(F.col("n") + 1).alias("value"))
    grams = stored(learn_tree(counts.where(~is_word)), "language-model")
    common_words = sorted_table(words.where(F.col("uses") >= train_tokens / WORD_SHARE))
    common_grams = sorted_table(most_used(grams, SENT_GRAMS))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, BLOCK):
            size = len(texts)
            n_bytes = np.diff(byte_stream(texts)[1]) - DEPTH
            _, score, gram, gram_owner = looked_up(
                gram_keys(texts), np.repeat(np.arange(size), n_bytes), common_grams, size)
            word, owner = word_hashes(texts)
            n_tokens = np.bincount(owner, minlength=size)
            n_known, logs, word, owner = looked_up(word, owner, common_words, size)
            rare, owner = np.concatenate([gram, word]), np.concatenate([gram_owner, owner])
            order = np.argsort(owner, kind="stable")
            edges = np.searchsorted(owner[order], np.arange(size + 1))
            yield pa.RecordBatch.from_arrays(
                [part.column(part.schema.get_field_index("doc_id")), pa.array(n_bytes),
                 pa.array(score), pa.array(n_tokens), pa.array(n_known), pa.array(logs),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(rare[order]))],
                names=["doc_id", "n_bytes", "score", "n_tokens", "n_known", "logs", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    coded = stored(
        docs.select("doc_id", text).mapInArrow(
            apply, f"doc_id {id_type}, n_bytes long, score double, n_tokens long, n_known long, "
                   "logs double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "language-model")
    found = coded.select("row", F.explode("rare").alias("key")).join(
        words.unionByName(grams).select("key", "value"), "key").select(
        "row", F.when(is_word, 0.0).otherwise(F.col("value")).alias("score"),
        is_word.cast("long").alias("n_known"),
        F.when(is_word, F.col("value")).otherwise(0.0).alias("logs"))
    known = coded.select("row", "score", "n_known", "logs").unionByName(found).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("score", "n_known", "logs")])
    unit = math.log10(train_tokens + vocabulary + 1)
    return coded.drop("score", "n_known", "logs", "rare").join(known, "row").select(
        "doc_id", "n_bytes",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"), "score",
        "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.lit(unit)).alias("base_score"))


def document_likelihoods(spark, base_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them.

    Documents whose id hashes to remainder 2 of 7 are held out of the counts.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = in_fold("doc_id", 7, 2)
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")
