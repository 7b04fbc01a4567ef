"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are the words, word pairs and one-word-apart pairs (skip-grams) of a text, hashed
into ``2**bits`` coordinates and counted once per text. FTRL-proximal keeps a learning rate
per coordinate, and its L1 term leaves most weights at exactly zero, so the model is a short
list of (coordinate, weight) pairs that is sent to every task. Its length is bounded by the
number of coordinates.

Texts that are null, empty or blank have no features and get the score of the bias alone.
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
from orderlens.llm.text_blocks import (
    SpanHasher, in_fold, labelled_sample, mix, text_blocks, word_spans,
)

THRESHOLD = 0.7
TRAINING_ROWS = 16_000


@dataclass
class FtrlParams:
    bits: int = 18
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.0
    epochs: int = 3


@dataclass
class ToxicityModel:
    """Non-zero weights: sorted coordinates, their weights, and the bias."""

    bits: int
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def feature_coordinates(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed coordinates of all n-grams and skip-grams, and the text that each belongs to."""
    data, starts, ends, owner = word_spans(texts)
    words = SpanHasher(data).spans(starts, ends)
    found, owners = [words], [owner]
    for apart, salt in ((1, 3), (2, 5)):
        if len(words) > apart:
            same = owner[:-apart] == owner[apart:]
            pair = mix(words[:-apart] * np.uint64(salt) + words[apart:])
            found.append(pair[same])
            owners.append(owner[:-apart][same])
    shift = np.uint64(64 - bits)
    return (np.concatenate(found) >> shift).astype(np.int64), np.concatenate(owners)


def fit_ftrl(texts: list[str], labels: np.ndarray, p: FtrlParams) -> ToxicityModel:
    """Train on texts with 0/1 labels, one text at a time in a fixed shuffled order."""
    size = 1 << p.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    rows = []
    for begin in range(0, len(texts), 500):
        part = texts[begin:begin + 500]
        coordinate, owner = feature_coordinates(part, p.bits)
        keys = np.unique(owner * size + coordinate)
        cuts = np.searchsorted(keys, np.arange(len(part) + 1) * size)
        coordinate = (keys % size).astype(np.int32)
        rows += [np.append(coordinate[a:b], np.int32(size)) for a, b in zip(cuts, cuts[1:])]

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * p.l1) / ((p.beta + np.sqrt(n[i])) / p.alpha + p.l2)
        w[np.abs(zi) <= p.l1] = 0.0
        return w

    order = np.random.default_rng(7)
    for _ in range(p.epochs):
        for k in order.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            sigma = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / p.alpha
            z[i] += g - sigma * w
            n[i] += g * g
    w = weights(np.arange(size + 1))
    kept = np.flatnonzero(w[:size])
    return ToxicityModel(p.bits, kept, w[kept], float(w[size]))


def train(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None,
    max_rows: int = TRAINING_ROWS, params: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Fit on at most about ``max_rows`` of the documents that ``labels.toxic`` marks.

    The bounded sample is trained in one task; only the sparse weights return. Without any
    labelled document every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows, usable)

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "y": []}), *frames])
        rows = rows.sort_values(["doc_id", "text"])
        m = fit_ftrl(rows["text"].tolist(), rows["y"].to_numpy(float), params)
        yield pd.DataFrame({"coordinate": np.append(m.coordinates, -1),
                            "weight": np.append(m.weights, m.bias)})

    fitted = sample.repartition(1).mapInPandas(fit, "coordinate long, weight double").toPandas()
    fitted = fitted.sort_values("coordinate")
    bias = fitted["weight"][fitted["coordinate"] == -1].sum()
    fitted = fitted[fitted["coordinate"] >= 0]
    return ToxicityModel(params.bits, fitted["coordinate"].to_numpy(np.int64),
                         fitted["weight"].to_numpy(float), float(bias))


def score_texts(texts: list[str], model: ToxicityModel) -> np.ndarray:
    """Probability of label 1 for each text."""
    coordinate, owner = feature_coordinates(texts, model.bits)
    table = np.zeros(1 << model.bits, dtype=np.float32)
    table[model.coordinates] = model.weights
    hit = np.flatnonzero(table[coordinate])
    keys = np.unique((owner[hit].astype(np.int64) << model.bits) + coordinate[hit])
    total = np.bincount(keys >> model.bits, table[keys & ((1 << model.bits) - 1)], len(texts))
    return 1.0 / (1.0 + np.exp(-np.clip(total + model.bias, -35, 35)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) for every row, its whole text read."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            values = pa.array(score_texts(texts, model), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*part.columns, values], names=[*part.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType())])
    return docs.mapInArrow(apply, schema)


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose toxicity stays below ``threshold``, columns unchanged."""
    model = train(docs, labels)
    return beside_others(docs, lambda d: score(d, model).where(F.col("toxicity") < threshold))


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Documents whose id hashes to remainder 1 of 3 are held out of the training.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    held_out = in_fold("doc_id", 3, 1)
    scored = score(docs, train(docs, labels, ~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
