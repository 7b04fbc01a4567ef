"""Cleaning stages keep the columns that they are given. All texts are made up for the test."""

import random

import pytest

from orderlens.llm import bpe, decontamination, quality, simhash, toxicity

CLASHING = ["toxicity", "quality", "fingerprint", "component_id", "stays", "_row", "decoded", "others", "words",
            "item_id", "text_hash", "_id"]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    good, poor, rude = ("river stone walks under green trees".split(), "@@ ## %% 00 == ~~".split(),
                        "vile rotten nasty filthy".split())
    docs, labels = [], []
    for i in range(240):
        words = rng.choices(poor if i % 4 == 1 else good, k=40) + rng.choices(rude, k=8) * (i % 4 == 2)
        docs.append((i, " ".join(words), *[f"{c}-{i}" for c in CLASHING]))
        labels.append((i, int(i % 4 != 1), int(i % 4 == 2)))
    docs.append((500, docs[0][1], *["copy"] * len(CLASHING)))
    docs.append((501, None, *[None] * len(CLASHING)))
    schema = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return (spark.createDataFrame(docs, schema),
            spark.createDataFrame(labels, "doc_id long, quality long, toxic long"),
            spark.createDataFrame([(1, docs[3][1])], "item_id long, text string"))


def test_stages_keep_all_columns(tables):
    docs, labels, benchmark = tables
    before = {r.doc_id: r for r in docs.collect()}
    kept = {
        "quality": quality.keep_good(docs, labels), "toxicity": toxicity.keep_clean(docs, labels),
        "copies": simhash.keep_one_of_each(docs),
        "benchmark": decontamination.keep_uncontaminated(docs, benchmark),
        "ids": bpe.with_ids(docs, bpe.load_vocabulary()).drop("token_ids", "round_trip")}
    ids = {}
    for stage, frame in kept.items():
        assert frame.columns == docs.columns, stage
        rows = frame.collect()
        assert all(r == before[r.doc_id] for r in rows), stage
        ids[stage] = {r.doc_id for r in rows}
    known = set(range(240))
    assert ids["quality"] & known == {i for i in known if i % 4 != 1}
    assert ids["toxicity"] & known == {i for i in known if i % 4 != 2}
    assert ids["copies"] == before.keys() - {500}
    assert ids["benchmark"] == before.keys() - {3}
    assert ids["ids"] == before.keys()
