"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's fingerprint holds, for each of 64 bits, what most of its word shingles' hashes
have there. Two documents are linked when their fingerprints differ in at most ``max_bits``
bits; linked documents form classes.

Links are found through deletion variants. A fingerprint is cut into so few segments that
one segment of any linked pair differs in at most one bit. Each segment is looked up with
every bit in turn allowed to differ, by an equality join against the segments as they are,
and the pairs found are checked in full. A segment value that very many fingerprints share
is not paired out: its fingerprints, and those that reach it, are instead grouped by the
whole-fingerprint variants with up to ``max_bits / 2`` bits changed. Two fingerprints are
linked exactly if they have such a variant in common, and a variant has few neighbours.

Texts that are null, empty or blank have fingerprint zero and are linked like any other.
Repeated rows and repeated or null document ids stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.components import component_roots
from orderlens.llm.expressions import beside_others
from orderlens.llm.storage import stored
from orderlens.llm.text_blocks import text_blocks

SEED = 42
# Segment values with more fingerprints than this go through whole-fingerprint variants.
SHARED_SEGMENT = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of one text as a signed integer."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    k = min(shingle_words, len(words))
    spans = zip((ends - size).tolist(), ends[k - 1:].tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans])
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8)
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(rows), 1 << 16):
        set_bits += np.unpackbits(rows[i:i + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(rows)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with ``fingerprint`` (long) of every whole text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            values = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, values], names=[*part.schema.names, "fingerprint"])

    docs = docs.drop("fingerprint")
    return docs.mapInArrow(
        apply, T.StructType([*docs.schema, T.StructField("fingerprint", T.LongType())]))


def _flips(bits: int, changed: int) -> list[int]:
    """Signed 64-bit masks with up to ``changed`` of the low ``bits`` bits set."""
    masks = {0}
    for _ in range(changed):
        masks |= {m ^ (1 << i) for m in masks for i in range(bits)}
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks)


def _variant(segment: int, value: Column):
    return lambda flip: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(flip).alias("value"))


def linked_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect the distinct fingerprints of ``prints`` (column p).

    Every edge is a true link, and fingerprints linked by at most ``max_bits`` differing
    bits are connected through edges. ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    segments = max_bits // 2 + 1
    width = 64 // segments
    widths = [width] * (segments - 1) + [64 - width * (segments - 1)]
    parts, probes = [], []
    for i, w in enumerate(widths):
        value = F.shiftrightunsigned("p", i * width).bitwiseAND(F.lit((1 << w) - 1))
        parts.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        flips = F.array(*[F.lit(m).cast("long") for m in _flips(w, 1)])
        probes.append(F.transform(flips, _variant(i, value)))
    index = prints.select("p", F.explode(F.array(*parts)).alias("k")).select("p", "k.*")
    probe = prints.select("p", F.explode(F.concat(*probes)).alias("k")).select("p", "k.*")
    counted = index.groupBy("segment", "value").agg(F.count("p").alias("n"))
    shared = stored(counted.where(F.col("n") > SHARED_SEGMENT), "simhash")
    few = index.join(shared, ["segment", "value"], "left_anti").withColumnRenamed("p", "q")
    pairs = probe.join(few, ["segment", "value"]).where(
        (F.col("p") < F.col("q")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= max_bits)
    ).select(F.col("p").alias("a"), F.col("q").alias("b"))
    crowded = probe.join(shared, ["segment", "value"], "left_semi").select("p").distinct()
    near = F.array(*[F.lit(m).cast("long") for m in _flips(64, max_bits // 2)])
    groups = crowded.select(
        "p", F.explode(F.transform(near, lambda m: F.col("p").bitwiseXOR(m))).alias("variant")
    ).groupBy("variant").agg(F.collect_list("p").alias("members")).where(F.size("members") > 1)
    stars = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
    return pairs.unionByName(stars.where("a <> b"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, text: str = "text"
) -> DataFrame:
    """``docs`` with ``fingerprint``, ``component_id`` and ``stays``.

    ``component_id`` is the smallest doc_id of the document's class. ``stays`` marks one row
    of each class, the one with that id (of equal ids, the first row).
    """
    docs = docs.drop("fingerprint", "component_id", "stays", "_row")
    rows = stored(with_fingerprints(docs, shingle_words, text)
                  .withColumn("_row", F.monotonically_increasing_id()), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("_row")))
    prints = stored(rows.groupBy(F.col("fingerprint").alias("p")).agg(first.alias("first")),
                    "simhash")
    roots = component_roots(linked_pairs(prints.select("p"), max_bits))
    classes = prints.join(roots.toDF("p", "root"), "p", "left").select(
        "p", F.coalesce("root", "p").alias("root"), "first")
    chosen = classes.groupBy("root").agg(F.min("first").alias("first"))
    of_print = classes.select("p", "root").join(chosen, "root").select(
        F.col("p").alias("fingerprint"), F.col("first.doc_id").alias("component_id"),
        F.col("first._row").alias("_kept"))
    return rows.join(of_print, "fingerprint").select(
        *docs.columns, "fingerprint", "component_id",
        (F.col("_row") == F.col("_kept")).alias("stays"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every class of near duplicates, columns unchanged."""
    return beside_others(docs, lambda d: near_duplicates(d).where("stays"))


def document_classes(spark, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = near_duplicates(docs)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
