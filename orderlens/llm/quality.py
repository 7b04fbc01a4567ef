"""Document quality from a small convolutional network over bytes, written in numpy.

A document's bytes are cut into chunks that overlap by one filter width, so that every
window of the whole text is seen. Each filter slides over a chunk and keeps its strongest
response; the responses are averaged over the document's chunks and a logistic layer turns
them into one probability. Filters look at raw bytes: case, punctuation and markup count.

Texts that are null or empty are one chunk of padding and get the score that it earns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.expressions import beside_others
from orderlens.llm.text_blocks import in_fold, labelled_sample, text_blocks

CHUNK = 128
WIDTH = 6
FILTERS = 16
# Chunks that one numpy step works on; bounds the memory of a step.
STEP = 512
# Documents below this probability of being good count as poor.
THRESHOLD = 0.7
TRAINING_ROWS = 6_000


@dataclass
class ConvNet:
    """Filter weights by offset and byte, filter biases, output weights and bias."""

    filters: np.ndarray
    filter_bias: np.ndarray
    out: np.ndarray
    out_bias: float


def chunk_bytes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks (rows of CHUNK + WIDTH - 1 bytes, zero-padded) and each one's text index."""
    data = [t.encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data])
    counts = np.maximum(1, -(-sizes // CHUNK))
    owner = np.repeat(np.arange(len(data)), counts)
    first = np.cumsum(counts) - counts
    begin = (np.arange(len(owner)) - first[owner]) * CHUNK
    padded = np.frombuffer(b"".join(data) + bytes(CHUNK + WIDTH), dtype=np.uint8)
    at = begin[:, None] + np.arange(CHUNK + WIDTH - 1)
    base = (np.cumsum(sizes) - sizes)[owner]
    inside = at < sizes[owner][:, None]
    return np.where(inside, padded[np.minimum(at + base[:, None], len(padded) - 1)], 0), owner


def responses(chunks: np.ndarray, net: ConvNet) -> np.ndarray:
    """Response of every filter at every window: (chunks, CHUNK, filters)."""
    total = net.filters[0][chunks[:, :CHUNK]]
    for j in range(1, WIDTH):
        total += net.filters[j][chunks[:, j:j + CHUNK]]
    return total


def score_texts(texts: list[str], net: ConvNet) -> np.ndarray:
    """Probability of good quality for each text."""
    chunks, owner = chunk_bytes(texts)
    pooled = np.concatenate([
        responses(chunks[i:i + STEP], net).max(axis=1) for i in range(0, len(chunks), STEP)])
    pooled = np.maximum(pooled + net.filter_bias, 0)
    means = np.add.reduceat(pooled, np.searchsorted(owner, np.arange(len(texts))), axis=0)
    logit = (means / np.bincount(owner)[:, None]) @ net.out + net.out_bias
    return 1.0 / (1.0 + np.exp(-np.clip(logit.astype(float), -35, 35)))


def strongest(chunks: np.ndarray, net: ConvNet) -> tuple[np.ndarray, np.ndarray]:
    """Place and value of every filter's strongest response in each chunk."""
    r = responses(chunks, net)
    where = r.argmax(axis=1)
    return where, np.take_along_axis(r, where[:, None, :], 1)[:, 0]


def fit_network(
    texts: list[str], labels: np.ndarray, epochs: int = 8, batch: int = 16, rate: float = 0.01
) -> ConvNet:
    """Train with Adam on small batches, in a fixed shuffled order.

    Without any text, every document's probability is a half.
    """
    rng = np.random.default_rng(11)
    net = ConvNet(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                  np.zeros(FILTERS, np.float32),
                  rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    if len(texts) == 0:
        net.out[:] = 0
        return net
    params = [net.filters, net.filter_bias, net.out, np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step, filter_ids = 0, np.arange(FILTERS)
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for begin in range(0, len(order), batch):
            picked = order[begin:begin + batch]
            chunks, owner = chunk_bytes([texts[i] for i in picked])
            found = [strongest(chunks[at:at + STEP], net) for at in range(0, len(chunks), STEP)]
            where, top = map(np.concatenate, zip(*found))
            top = top + net.filter_bias
            active = top > 0
            counts = np.bincount(owner)[:, None]
            pooled = np.add.reduceat(
                np.where(active, top, 0), np.searchsorted(owner, np.arange(len(picked)))) / counts
            logit = np.clip(pooled @ params[2] + params[3][0], -35, 35)
            error = (1 / (1 + np.exp(-logit)) - labels[picked]) / len(picked)
            back = np.where(active, (error[:, None] * params[2] / counts)[owner], 0)
            rows = np.arange(len(chunks))[:, None]
            filters = np.stack([
                np.bincount((chunks[rows, where + j].astype(int) * FILTERS + filter_ids).ravel(),
                            back.ravel(), 256 * FILTERS) for j in range(WIDTH)])
            gradients = [filters.reshape(net.filters.shape), back.sum(axis=0), error @ pooled,
                         error.sum()]
            step += 1
            now = rate * (1 - epoch / epochs)
            for p, g, (m, v) in zip(params, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net.out_bias = float(params[3][0])
    return net


def train(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    max_rows: int = TRAINING_ROWS,
) -> ConvNet:
    """Fit on at most about ``max_rows`` of the documents that ``labels.quality`` marks.

    The bounded sample is trained in one task; only the network's weights return.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows, usable)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "y": []}), *frames])
        rows = rows.sort_values(["doc_id", "text"])
        net = fit_network(rows["text"].tolist(), rows["y"].to_numpy(float))
        flat = np.concatenate([net.filters.ravel(), net.filter_bias, net.out, [net.out_bias]])
        yield pd.DataFrame({"weights": [flat.astype(np.float32).tobytes()]})

    fitted = sample.repartition(1).mapInPandas(fit, "weights binary").first()
    if fitted is None:
        return fit_network([], np.zeros(0))
    flat = np.frombuffer(fitted["weights"], np.float32)
    size = WIDTH * 256 * FILTERS
    return ConvNet(flat[:size].reshape(WIDTH, 256, FILTERS), flat[size:size + FILTERS],
                   flat[size + FILTERS:-1], float(flat[-1]))


def score(docs: DataFrame, net: ConvNet, text: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) for every row, its whole text read."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            values = pa.array(score_texts(texts, net), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, values], names=[*part.schema.names, "quality"])

    docs = docs.drop("quality")
    schema = T.StructType([*docs.schema, T.StructField("quality", T.DoubleType())])
    return docs.mapInArrow(apply, schema)


def keep_good(docs: DataFrame, labels: DataFrame, reject_below: float = THRESHOLD) -> DataFrame:
    """The documents that do not count as poor, columns unchanged; all if none has a label."""
    net = train(docs, labels)
    if not net.out.any():
        return docs
    return beside_others(docs, lambda d: score(d, net).where(F.col("quality") >= reject_below))


def document_quality(spark, base_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones.

    Documents whose id hashes to remainder 2 of 4 are held out of the training.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = in_fold("doc_id", 4, 2)
    scored = score(docs, train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
