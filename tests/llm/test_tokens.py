"""Encoding and counting against the tokenizers library, on odd and random texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from orderlens.llm import bpe, token_counts


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def random_texts(n=400):
    rng = random.Random(4)
    pieces = ["'", "'s", "'ll", "ve", " ", "  ", "\n", "\t", "\x1c", " ", "　", "a", "Be", "tion",
              "7", "42", "é", "ß", "日本", "🙂", "!", "...", "-", "²", "Ⅷ", "́", "<|endoftext|>"]
    return ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(n)]


def test_ids_counts_and_decoded_texts_match_the_library(library):
    v, table, texts = bpe.load_vocabulary(), token_counts.letter_classes(), random_texts()
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    ids, edges = bpe.encode_texts(texts, v)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == want
    assert token_counts.count_texts(texts, v, table).tolist() == [len(w) for w in want]
    assert bpe.decode_ids(ids, edges, v) == [
        library.decode(w, skip_special_tokens=False) for w in want]


def test_odd_rows(library, odd_docs, no_docs):
    v = bpe.load_vocabulary()
    for r in bpe.encode_and_decode(odd_docs, v).collect():
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
    for r in token_counts.count_tokens(odd_docs, v).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    assert bpe.encode_and_decode(no_docs, v).count() == 0
    assert token_counts.count_tokens(no_docs, v).count() == 0
