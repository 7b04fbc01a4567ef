"""Token counts from a finite-state transducer that reads texts in parallel chunks.

The transducer splits text into words as the tokenizer does and, on the arc that closes a
word, emits that word's number of tokens. Its arcs depend on the letter class of a character
and on whether white space or a contraction follows, so it needs only eight states.

A text is read in fixed chunks. For each chunk a map from every possible entry state to the
exit state is worked out, all chunks at once; a parallel prefix scan composes these maps, so
that each chunk's real entry state is known without reading the text in sequence. The counts
on the closing arcs are compiled for the distinct words that occur, from the ranked merges.

Null and empty texts have no tokens. A text of any length is counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.bpe import (
    ENCODE_BYTES, Vocabulary, gather, load_vocabulary, merge_words, special_splitter,
)
from orderlens.llm.text_blocks import BLOCK_BYTES, SpanHasher, text_blocks

LETTER, NUMBER, SPACE, LAST_WHITE, WHITE, OTHER, SHORT, LONG, END = range(9)
(CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_WHITE, AFTER_SPACE, ONE_LEFT, TWO_LEFT) = range(8)
STATES, CLASSES, CHUNK = 8, 9, 256
# A word longer than this in a model's context is still counted; the limit is only reported.
TOKEN_LIMIT = 512


def transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a new word begins, for state * CLASSES + class."""
    opens = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: AFTER_SPACE, LAST_WHITE: CLOSED,
             WHITE: IN_WHITE, OTHER: IN_OTHER, SHORT: ONE_LEFT, LONG: TWO_LEFT, END: CLOSED}
    goes_on = {IN_LETTERS: {LETTER}, IN_NUMBERS: {NUMBER}, IN_WHITE: {WHITE},
               IN_OTHER: {OTHER, SHORT, LONG}}
    after_space = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SHORT: IN_OTHER,
                   LONG: IN_OTHER}
    to = np.zeros((STATES, CLASSES), dtype=np.uint8)
    begins = np.ones((STATES, CLASSES), dtype=bool)
    for s in range(STATES):
        for c in range(CLASSES):
            to[s, c] = opens[c]
            if c in goes_on.get(s, ()):
                to[s, c], begins[s, c] = s, False
            elif s == AFTER_SPACE and c in after_space:
                to[s, c], begins[s, c] = after_space[c], False
            elif s in (ONE_LEFT, TWO_LEFT) and c != END:
                to[s, c], begins[s, c] = (CLOSED if s == ONE_LEFT else ONE_LEFT), False
    return to.ravel(), begins.ravel()


def letter_classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    out = np.full(0x110000, OTHER, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", WHITE)):
        for m in regex.finditer(pattern, every):
            out[ord(m[0][0]):ord(m[0][-1]) + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


def classify(chars: np.ndarray, stops: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The transducer's input: each character's class with what follows it taken in."""
    kind = table[chars]
    kind[stops] = END
    white = kind == WHITE
    nonwhite_next = np.append(~white[1:] & (kind[1:] != END), False)
    kind[white & nonwhite_next] = LAST_WHITE
    kind[white & nonwhite_next & (chars == ord(" "))] = SPACE
    at = np.flatnonzero((chars[:-2] == ord("'")) & (kind[:-2] == OTHER))
    one, two = chars[at + 1], chars[at + 2]
    open_next = kind[at + 1] != END
    kind[at[np.isin(one, [ord(c) for c in "stmd"]) & open_next]] = SHORT
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
    long |= (one == ord("l")) & (two == ord("l"))
    kind[at[long & open_next & (kind[at + 2] != END)]] = LONG
    return kind


def word_starts(kind: np.ndarray) -> np.ndarray:
    """Positions at which a word begins (or a text ends), by composed chunk maps."""
    to, begins = transitions()
    rows = -(-len(kind) // CHUNK)
    grid = np.full(rows * CHUNK, END, dtype=np.uint8)
    grid[:len(kind)] = kind
    grid = np.ascontiguousarray(grid.reshape(rows, CHUNK).T)
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (rows, 1))
    for column in grid:
        maps = to[maps * np.uint8(CLASSES) + column[:, None]]
    apart = 1
    while apart < rows:  # each pass doubles the stretch of chunks that a map covers
        maps[apart:] = np.take_along_axis(maps[apart:], maps[:-apart], axis=1)
        apart *= 2
    state = np.concatenate(([CLOSED], maps[:-1, CLOSED])).astype(np.uint8)
    found = np.empty((CHUNK, rows), dtype=bool)
    for j, column in enumerate(grid):
        arc = state * np.uint8(CLASSES) + column
        found[j] = begins[arc]
        state = to[arc]
    return np.flatnonzero(found.T.ravel()[:len(kind)])


def hashed_words(
    pieces: list[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's hash and piece, the pieces' bytes, and each word's first byte and length."""
    joined = "\n".join(pieces) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
    stops = np.cumsum([len(p) + 1 for p in pieces]) - 1
    starts = word_starts(classify(chars, stops, table))
    ends = np.append(starts[1:], len(chars))
    real = np.ones(len(starts), dtype=bool)
    real[np.searchsorted(starts, stops)] = False
    starts, ends = starts[real], ends[real]
    size = 1 + (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
    offset = np.concatenate(([0], np.cumsum(size)))
    data = np.frombuffer(joined.encode("utf-8", "replace"), dtype=np.uint8)
    return (SpanHasher(chars).spans(starts, ends), np.searchsorted(stops, starts),
            data, offset[starts], offset[ends] - offset[starts])


def count_texts(texts: list[str], v: Vocabulary, table: np.ndarray) -> np.ndarray:
    """Number of tokens of each text."""
    special = special_splitter(v)
    pieces, owner, total = [], [], np.zeros(len(texts), dtype=np.int64)
    for i, t in enumerate(texts):
        parts = [t]
        if special and any(s in t for s in v.special):
            parts = special.split(t)
            total[i] = len(parts) // 2
            parts = parts[::2]
        pieces += parts
        owner += [i] * len(parts)
    owner = np.array(owner)
    seen, data, lengths, read = [], [], [], []
    sizes = np.cumsum([len(p) for p in pieces])
    begin = 0
    while begin < len(pieces):
        before = sizes[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
        word, piece, text, first, length = hashed_words(pieces[begin:stop], table)
        distinct, example = np.unique(word, return_index=True)
        seen.append(distinct)
        data.append(gather(text, first[example], length[example]))
        lengths.append(length[example])
        read.append((word, owner[begin + piece]))
        begin = stop
    if not read:
        return total
    # Compile the closing arcs: one token count for each distinct word of the task's texts.
    distinct, example = np.unique(np.concatenate(seen), return_index=True)
    length = np.concatenate(lengths)
    start = np.cumsum(length) - length
    flat = gather(np.concatenate(data), start[example], length[example])
    _, first = merge_words(flat, np.concatenate(([0], np.cumsum(length[example]))), v)
    tokens = np.diff(first)
    for word, text_of in read:
        emitted = tokens[np.searchsorted(distinct, word)] if len(word) else np.zeros(0)
        total += np.bincount(text_of, emitted, len(texts)).astype(np.int64)
    return total


def count_tokens(docs: DataFrame, v: Vocabulary, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of every whole text."""
    table = letter_classes()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, ENCODE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(count_texts(texts, v, table), pa.int64())],
                names=[*part.schema.names, "n_tokens"])

    docs = docs.drop("n_tokens")
    return docs.mapInArrow(
        apply, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, load_vocabulary(vocabulary)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
