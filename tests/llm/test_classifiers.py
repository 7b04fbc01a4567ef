"""The toxicity and quality classifiers on texts made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import quality, toxicity
from orderlens.llm.toxicity import FtrlParams


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents with a label; a made-up insult marks label 1 of toxic, noise label 0 of quality."""
    rng = random.Random(1)
    words = [a + b for a in "ba re mi to su ka le no".split() for b in "n r l s t".split()]
    docs, labels = [], []
    for i in range(600):
        toxic, good = i % 3 == 0, i % 4 != 0
        text = rng.choices(words, k=40)
        if toxic:
            text[rng.randrange(30)] = "zorgface"
        text = " ".join(text) if good else " ".join(w + "%%$#" for w in text)
        docs.append((i, text))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def accuracy(scored, labels, label, score):
    rows = scored.where("doc_id % 5 = 0").join(
        labels.select("doc_id", F.col(label).alias("y")), "doc_id").select(score, "y").collect()
    return sum((s >= 0.5) == bool(y) for s, y in rows) / len(rows)


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.train(docs.where("doc_id % 5 <> 0"), labels, params=FtrlParams(l1=1.0))
    assert 0 < len(model.coordinates) < 1 << model.bits
    assert accuracy(toxicity.score(docs, model), labels, "toxic", "toxicity") > 0.95


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    net = quality.train(docs.where("doc_id % 5 <> 0"), labels)
    assert accuracy(quality.score(docs, net), labels, "quality", "quality") > 0.95


def test_long_texts_are_read_to_the_end(labelled, spark):
    docs, labels = labelled
    model = toxicity.train(docs, labels, params=FtrlParams(l1=1.0))
    calm = "ban ren mil " * 20_000
    rows = spark.createDataFrame([(1, calm), (2, calm + "zorgface")], "doc_id long, text string")
    calm_score, end_score = [r.toxicity for r in toxicity.score(rows, model).collect()]
    assert end_score > calm_score


@pytest.mark.parametrize("module,name", [(toxicity, "toxicity"), (quality, "quality")])
def test_odd_rows_get_a_score(module, name, labelled, odd_docs, no_docs):
    docs, labels = labelled
    model = module.train(docs, labels)
    scored = module.score(odd_docs, model)
    assert scored.columns == [*odd_docs.columns, name]
    rows = scored.collect()
    assert len(rows) == odd_docs.count() and all(0 <= r[name] <= 1 for r in rows)
    assert module.score(no_docs, model).count() == 0


def test_without_labels_nothing_is_rejected(labelled, odd_docs):
    labels = labelled[1].where("false")
    assert toxicity.keep_clean(odd_docs, labels).count() == odd_docs.count()
    assert quality.keep_good(odd_docs, labels).count() == odd_docs.count()


def test_documents_that_count_as_poor_are_dropped(labelled, monkeypatch):
    docs, labels = labelled
    undecided = quality.ConvNet(
        np.zeros((quality.WIDTH, 256, quality.FILTERS), np.float32),
        np.zeros(quality.FILTERS, np.float32), np.ones(quality.FILTERS, np.float32), 0.0)
    monkeypatch.setattr(quality, "train", lambda docs, labels: undecided)
    assert 0.3 < quality.score(docs, undecided).first().quality < quality.THRESHOLD
    assert quality.keep_good(docs, labels).count() == 0
