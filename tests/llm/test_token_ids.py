"""Compressed id files against the tokenizers library, on odd and random texts."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from orderlens.llm import token_ids
from orderlens.session import new_work_dir


@pytest.fixture(scope="module")
def tokenizer():
    return token_ids.load_tokenizer()


def random_texts(n=600):
    rng = random.Random(7)
    pieces = ["'", "'s", "'LL", "ve", "s", " ", "  ", "\n", "\x1c", " ", "a", "Be", "tion", "7", "42",
              "é", "é", "ß", "ΑΣ", "İ", "日本", "🙂", "!", "...", "-", "²", "Ⅷ", "́", "\0",
              "<|endoftext|>", "<|ENDOFTEXT|>"]
    return ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(n)]


def test_ids_match_the_library(tokenizer):
    texts = random_texts()
    encoder = token_ids.Encoder(tokenizer, token_ids.letter_classes())
    want = [e.ids + [token_ids.END_ID] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time from memory
        ids, edges = encoder.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == want


def test_code_lengths_are_the_best_within_the_limit():
    for counts, longest in (([1, 1, 2, 3, 5, 8], 3), ([1, 1, 1, 40], 2), ([1, 2, 4, 8, 16], 5)):
        got = token_ids.code_lengths(np.array(counts), longest)
        best = min(sum(c * n for c, n in zip(counts, lengths))
                   for lengths in product(range(1, longest + 1), repeat=len(counts))
                   if sum(2.0**-n for n in lengths) <= 1)
        assert got.max() <= longest and sum(2.0**-got) <= 1
        assert (got * counts).sum() == best


def test_files_give_back_every_document(spark, odd_docs, no_docs, tokenizer):
    docs = odd_docs.withColumn("ids", odd_docs["rank"]).withColumn("part", odd_docs["score"])
    path = new_work_dir(spark, "test-ids")
    token_ids.write_ids(docs, path, tokenizer)
    read = token_ids.read_ids(spark, path)
    rows = sorted(read.collect(), key=lambda r: r.start)
    wanted = sorted(
        ((r.doc_id is not None, r.doc_id or 0, tokenizer.encode(
            r.text or "", add_special_tokens=False).ids + [token_ids.END_ID]) for r in docs.collect()))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.token_ids) for r in rows) == wanted
    assert [r.doc_id for r in rows] == sorted(
        (r.doc_id for r in rows), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == np.cumsum([0, *[len(r.token_ids) for r in rows]])[:-1].tolist()
    by_start = {r.start: r for r in rows}
    for r in token_ids.with_checksums(read).collect():
        ids = by_start[r.start].token_ids
        assert r.n_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())

    path = new_work_dir(spark, "test-ids")
    token_ids.write_ids(no_docs, path, tokenizer)
    assert token_ids.read_ids(spark, path).count() == 0
