"""Byte-level BPE over a pair occurrence index: encode and decode whole documents.

A task gathers the distinct words of its texts and merges all of them together. An index
maps each adjacent pair that can merge to all its positions. The pairs are applied in
ascending rank: every position of a rank merges in one numpy step, and the pairs that its
neighbours now form are entered into the index. A merge only ever creates pairs of higher
rank than its own, so one ascending sweep gives the same tokens as merging word by word.

Null and empty texts have no tokens and decode to the empty text.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.expressions import beside_others
from orderlens.llm.text_blocks import text_blocks

# Split pattern published with this family of byte-level vocabularies. \s is spelled as the
# White_Space property, which leaves out the information separators U+001C to U+001F.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
ENCODE_BYTES = 4 << 20
_NONE = np.int32(2**31 - 1)


@dataclass
class Vocabulary:
    """Token ids of single bytes, ranked merges, every token's bytes, and special tokens."""

    byte_ids: np.ndarray
    pairs: np.ndarray  # left id << 32 | right id, sorted
    ranks: np.ndarray  # rank of each entry of pairs
    merged: np.ndarray  # resulting id by rank
    token_bytes: np.ndarray  # all tokens' bytes, end to end
    token_ends: np.ndarray  # token i ends at token_ends[i + 1]
    special: dict[str, int]


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in ascending order.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE ``tokenizer.json``; by default the one in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        tokens[i] = token.encode() if token in special else bytes(letters[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(pairs)
    byte_ids = np.zeros(256, dtype=np.int32)
    for c, b in letters.items():
        byte_ids[b] = vocab[c]
    return Vocabulary(
        byte_ids, pairs[order], order.astype(np.int32),
        np.array([vocab[a + b] for a, b in merges], dtype=np.int32),
        np.frombuffer(b"".join(tokens), dtype=np.uint8),
        np.cumsum([0, *map(len, tokens)]), special)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (by sorting, which suits the many short arrays here)."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def merge_words(
    data: np.ndarray, starts: np.ndarray, v: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of words that lie end to end in ``data``, and the first token of each word.

    ``starts`` holds each word's first byte and, last, the length of ``data``.
    """
    n = len(data)
    ids = np.append(v.byte_ids[data], np.int32(-1)).astype(np.int64)
    after = np.arange(1, n + 2)
    after[starts[1:] - 1] = n  # position n stands for "no neighbour"
    before = np.arange(-1, n)
    before[starts[:-1]] = n
    after[n] = before[n] = n
    live = np.ones(n + 1, dtype=bool)
    rank_at = np.full(n + 1, _NONE, dtype=np.int32)
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    active: list[int] = []

    def enter(at: np.ndarray) -> None:
        """Look up the pairs that begin at ``at`` and add their positions to the index."""
        key = (ids[at] << 32) | ids[after[at]]
        found = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        rank = np.where((v.pairs[found] == key) & (after[at] < n), v.ranks[found], _NONE)
        rank_at[at] = rank
        keep = rank != _NONE
        at, rank = at[keep], rank[keep]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(np.diff(rank)) + 1
        heads = rank[np.concatenate(([0], cuts))].tolist()
        edges = [0, *cuts.tolist(), len(at)]
        for r, a, b in zip(heads, edges, edges[1:]):
            if r not in index:
                heapq.heappush(active, r)
            index[r].append(at[a:b])

    if n:
        for begin in range(0, n, 1 << 20):
            enter(np.arange(begin, min(n, begin + (1 << 20))))
    while active:
        r = heapq.heappop(active)
        lists = index.pop(r)
        at = distinct(np.concatenate(lists)) if len(lists) > 1 else lists[0]
        at = at[live[at] & (rank_at[at] == r)]
        if not len(at):
            continue
        if ids[at[0]] == ids[after[at[0]]]:
            # Of a run of overlapping pairs, every second one merges, from the left.
            at = np.sort(at)
            joined = np.concatenate(([False], after[at[:-1]] == at[1:]))
            run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        gone = after[at]
        live[gone] = False
        ids[at] = v.merged[r]
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        left = left[left < n]
        enter(distinct(np.concatenate((at, left))))
    kept = np.flatnonzero(live[:n])
    return ids[kept].astype(np.int32), np.searchsorted(kept, starts)


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + length]``, end to end."""
    ends = np.cumsum(length)
    shift = np.repeat(start - (ends - length), length)
    return values[shift + np.arange(ends[-1] if len(ends) else 0)]


def word_bytes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(words), dtype=np.uint8),
            np.cumsum([0, *map(len, words)]))


def special_splitter(v: Vocabulary):
    """Pattern that finds special tokens written in a text, or None without any."""
    names = sorted(v.special, key=len, reverse=True)
    return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None


def encode_texts(texts: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and where each text's ids begin and end."""
    pattern, special = regex.compile(SPLIT), special_splitter(v)
    known: dict[str, int] = defaultdict(itertools.count().__next__)
    used = []
    for t in texts:
        parts = special.split(t) if special and any(s in t for s in v.special) else [t]
        words = [w for p in parts for w in ([p] if p in v.special else pattern.findall(p))]
        used.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    data, starts = word_bytes([w.encode("utf-8", "replace") for w in known])
    ids, first = merge_words(data, starts, v)
    begin, length = first[:-1].copy(), np.diff(first)
    for s, i in v.special.items():
        if s in known:
            begin[known[s]], length[known[s]] = len(ids), 1
            ids = np.append(ids, np.int32(i))
    everything = np.concatenate([*used, np.zeros(0, np.int64)])
    per_word = np.concatenate(([0], np.cumsum(length[everything])))
    ends = np.cumsum([0, *map(len, used)])
    return gather(ids, begin[everything], length[everything]), per_word[ends]


def decode_ids(ids: np.ndarray, edges: np.ndarray, v: Vocabulary) -> list[str]:
    """The text of each stretch of ids; broken UTF-8 becomes replacement characters."""
    begin = v.token_ends[ids]
    length = v.token_ends[ids + 1] - begin
    data = gather(v.token_bytes, begin, length).tobytes()
    at = np.concatenate(([0], np.cumsum(length)))[edges].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def encode_and_decode(docs: DataFrame, v: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` of every whole text and ``decoded``, the ids' text again."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, ENCODE_BYTES):
            ids, edges = encode_texts(texts, v)
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, lists, pa.array(decode_ids(ids, edges, v), pa.string())],
                names=[*part.schema.names, "token_ids", "decoded"])

    docs = docs.drop("token_ids", "decoded")
    schema = T.StructType([*docs.schema, T.StructField("token_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(apply, schema)


def with_ids(docs: DataFrame, v: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids``, and ``round_trip``: whether they give the text again.

    Columns of these two names are replaced, all others stay as they are.
    """
    added = {"token_ids": "array<int>", "round_trip": "boolean"}
    rows = docs.drop(*added).withColumns({c: F.lit(None).cast(t) for c, t in added.items()})
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return beside_others(
        rows, lambda d: encode_and_decode(d, v).withColumn("round_trip", same),
        ("doc_id", "text", *added))


def document_encodings(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of its decoded text."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return with_digests(encode_and_decode(docs, load_vocabulary(vocabulary)))


def with_digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the comma-joined ids and the decoded text."""
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
