"""Reading documents in bounded blocks inside a task, and hashing their words with numpy.

Tasks receive Arrow batches of whole documents. ``text_blocks`` regroups them so that the
numpy work of one step covers many short documents but never much more than ``max_bytes``
of text; a single longer document is one block by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
# Odd multiplier of the polynomial word hash (arithmetic modulo 2**64).
HASH_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of each batch with at most ``max_bytes`` of text (or one document), and the
    slice's texts with null read as empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        sizes = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            part = batch.slice(start, stop - start)
            yield part, [t or "" for t in column.slice(start, stop - start).to_pylist()]
            start = stop


def powers(n: int, base: int = HASH_BASE) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_INVERSE = pow(HASH_BASE, -1, 1 << 64)


class SpanHasher:
    """Hashes of any spans of one symbol array in constant time per span.

    A prefix sum of ``symbol * base**position`` gives a span's polynomial; multiplying by
    the inverse power removes its position. The result is finally mixed, so that all its
    bits depend on all symbols.
    """

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.prefix = np.zeros(n + 1, dtype=np.uint64)
        terms = (symbols.astype(np.uint64) + np.uint64(1)) * powers(n)
        np.cumsum(terms, out=self.prefix[1:])
        self.inverse = powers(n + 1, _INVERSE)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        raw = (self.prefix[end] - self.prefix[start]) * self.inverse[start]
        return mix(raw)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: bytes with A-Z lowered, starts, ends, and each word's text index.

    Words are runs of bytes other than ASCII white space.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b"\n".join(data).lower() + b"\n", dtype=np.uint8)
    inside = ~((joined == 0x20) | ((joined >= 0x09) & (joined <= 0x0D)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside))))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([len(d) + 1 for d in data])
    return joined, starts, ends, np.searchsorted(offsets, starts, "right")


def in_fold(doc_id: str, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the document id's decimal text leaves ``remainder``; null ids: no."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % F.lit(modulus) == F.lit(remainder), F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, usable: Column | None = None
) -> DataFrame:
    """At most about ``max_rows`` labelled documents (text, y), the same ones on every run.

    Rows are kept by a hash of the document id, at the rate that the number of labels gives;
    rows without a label do not count.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("_y"))
    if usable is not None:
        known = known.where(usable)
    total = known.count()
    if total > max_rows:
        rate = int((1 << 20) * max_rows / total)
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate)
    return docs.select("doc_id", "text").join(known, "doc_id").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("_y").alias("y"))
