"""Token ids of a whole corpus in compressed files: canonical Huffman codes over global counts.

Texts become ids of a lower-casing BPE vocabulary with word ends. All ids of the corpus are
counted, and the counts give one prefix code for all files, with no code longer than ``LONGEST``
bits unless there are too many ids for that. The lengths of the codes say everything about a
canonical code, so they are all that the code book stores.

The files hold the documents in ascending order of ``doc_id`` (null first, equal ids by their text),
each with its bits and the bit offset of every block of ``BLOCK`` ids. Blocks are independent: a task
decodes all blocks of its documents side by side, with one table look-up an id.

Null and empty texts have the end id only. Repeated rows stay separate. An empty table gives files
without rows. Only the id and text columns are read, so other columns may have any name.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.bpe import byte_letters, gather, special_splitter
from orderlens.llm.storage import stored
from orderlens.llm.text_blocks import SpanHasher, text_blocks
from orderlens.llm.token_counts import NUMBER, OTHER, WHITE, letter_classes
from orderlens.session import new_work_dir

END_ID = 2
LONGEST = 18
BLOCK = 256
# Slots in which a task remembers the ids of words, and ids that it remembers before it starts anew.
SLOT_BITS = 21
KNOWN_IDS = 1 << 24
# Ids that are packed or unpacked together, unless one document has more.
STEP_IDS = 1 << 20
# Code points end here; special tokens take the numbers after them.
CODE_POINTS = 0x110000
# Letters after an apostrophe that are a word of their own with it.
SHORT_ENDINGS, LONG_ENDINGS = "stmd", ("re", "ve", "ll")


# ---------------------------------------------------------------- texts to ids


def lowered(text: str) -> str:
    """The text composed (NFC) and in lower case, letter by letter."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def word_bounds(chars: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of every word; white space belongs to none.

    Words are runs of letters, runs of other signs, single digits, and endings such as 's.
    """
    kind = kinds[chars]
    begins = np.append(True, kind[1:] != kind[:-1]) | (kind == NUMBER)
    at = np.flatnonzero(chars[:-1] == ord("'"))
    at = at[(at == 0) | (kind[at - 1] != OTHER)]
    one, two = chars[at + 1], chars[np.minimum(at + 2, len(chars) - 1)]
    short = np.isin(one, [ord(c) for c in SHORT_ENDINGS])
    long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in LONG_ENDINGS])
    begins[at[short | long] + 1] = False
    begins[at[short] + 2] = True
    begins[at[long] + 3] = True
    edges = np.append(np.flatnonzero(begins), len(chars))
    real = kind[edges[:-1]] != WHITE
    return edges[:-1][real], edges[1:][real]


class Encoder:
    """Ids of texts. Words are told apart by hashes; the ids of earlier words are remembered."""

    def __init__(self, tokenizer: Tokenizer, kinds: np.ndarray):
        self.model = tokenizer.model
        added = tokenizer.get_added_tokens_decoder()
        self.special = {token.content: i for i, token in added.items()}
        self.splitter = special_splitter(self)
        # Every special token is a word by itself, as a digit is.
        self.kinds = np.append(kinds, np.full(len(self.special), NUMBER, np.uint8))
        self.letters = {b: c for c, b in byte_letters().items()}
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(1 << SLOT_BITS, np.uint64)
        self.places = np.zeros(1 << SLOT_BITS, np.int64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def characters(self, texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """All texts, each closed by a line end, as one string and as numbers; each text's end."""
        parts, ends, marks, size = [], [], [], 0
        for text in texts:
            if self.splitter and any(s in text for s in self.special):
                pieces = self.splitter.split(text)
                for i, piece in enumerate(pieces):
                    if i % 2:
                        marks.append((size, list(self.special).index(piece)))
                    parts.append("\0" if i % 2 else lowered(piece))
                    size += len(parts[-1])
            else:
                parts.append(lowered(text))
                size += len(parts[-1])
            parts.append("\n")
            size += 1
            ends.append(size)
        joined = "".join(parts)
        chars = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")
        if marks:
            chars = chars.copy()
            for at, which in marks:
                chars[at] = CODE_POINTS + which
        return joined, chars, np.array(ends, dtype=np.int64)

    def word_ids(self, word: str, first: int) -> list[int]:
        if first >= CODE_POINTS:
            return [list(self.special.values())[first - CODE_POINTS]]
        if not (word.isascii() and word.isalnum()):  # these letters stand for themselves
            word = word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(word)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each closed by the end id, and where each text begins."""
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        joined, chars, text_ends = self.characters(texts)
        starts, ends = word_bounds(chars, self.kinds)
        word = SpanHasher(chars).spans(starts, ends)
        slot = (word >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        place = self.places[slot]
        new = np.flatnonzero(self.hashes[slot] != word)
        if len(new):
            hashes, example, which = np.unique(word[new], return_index=True, return_inverse=True)
            example = new[example]
            found = [self.word_ids(joined[a:b], first) for a, b, first in zip(
                starts[example].tolist(), ends[example].tolist(), chars[starts[example]].tolist())]
            length = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((i for word in found for i in word), np.int32, int(length.sum()))
            known = len(self.length)
            self.begin = np.append(self.begin, len(self.ids) + np.cumsum(length) - length)
            self.length, self.ids = np.append(self.length, length), np.append(self.ids, ids)
            place[new] = known + which
            at = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            self.places[at] = known + np.arange(len(hashes))
            self.hashes[at] = hashes
        length = self.length[place]
        per_word = np.concatenate(([0], np.cumsum(length)))
        edges = per_word[np.searchsorted(starts, np.append(0, text_ends))]
        ids = gather(self.ids, self.begin[place], length)
        return np.insert(ids, edges[1:], END_ID), edges + np.arange(len(edges))


def binary_column(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The stretches of some bytes between ``edges``."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
        None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_column`` for a column without nulls, which may be a slice."""
    edges = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[edges[0]:edges[-1]], edges.astype(np.int64) - edges[0]


def id_width(tokenizer: Tokenizer) -> np.dtype:
    """The smallest unsigned integer that holds every id."""
    return np.min_scalar_type(max(END_ID, tokenizer.get_vocab_size() - 1))


def encoded(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """(doc_id, tie, n_tokens, ids) of every row, the ids as bytes of ``id_width``.

    ``tie`` orders rows of equal ``doc_id`` by their text.
    """
    kinds, width = letter_classes(), id_width(tokenizer)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer, kinds)
        for part, texts in text_blocks(batches, text):
            ids, edges = encoder.encode(texts)
            packed = binary_column(ids.astype(width), edges * width.itemsize)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.diff(edges)), packed],
                names=["doc_id", "tie", "n_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64(text).alias("tie"), F.col(text))
    return rows.mapInArrow(apply, f"doc_id {id_type}, tie long, n_tokens long, ids binary")


def small_batches(batches: Iterable[pa.RecordBatch], n_ids: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``STEP_IDS`` ids, or one document."""
    for batch in batches:
        sizes = np.cumsum(batch.column(batch.schema.get_field_index(n_ids)).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + STEP_IDS, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def id_counts(rows: DataFrame, width: np.dtype) -> DataFrame:
    """(id, n): how often each id occurs in the ``ids`` of all rows."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in small_batches(batches, "n_tokens"):
            n = np.bincount(column_bytes(batch.column(1))[0].view(width), minlength=len(total))
            n[:len(total)] += total
            total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    return rows.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))


# ---------------------------------------------------------------- the prefix code


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Lengths of the best prefix code with no code over ``longest`` bits (package-merge).

    ``counts`` are positive and ascend. Each round pairs the cheapest packages and merges the
    pairs with the single ids; how often an id is among the cheapest 2n - 2 is its length.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    single, packages = [np.ones(n, bool)], counts
    for _ in range(longest - 1):
        even = len(packages) // 2 * 2
        weights = np.concatenate((counts, packages[0:even:2] + packages[1:even:2]))
        order = np.argsort(weights, kind="stable")
        single.append(order < n)
        packages = weights[order]
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for is_single in reversed(single):
        ids = int(np.count_nonzero(is_single[:taken]))
        lengths[:ids] += 1
        taken = 2 * (taken - ids)
    return lengths


class Code(NamedTuple):
    """A canonical code: each id's bits, left-aligned in 64, and length; the decoding table."""

    bits: np.ndarray
    length: np.ndarray
    table: np.ndarray  # for every next ``longest`` bits: id << 6 | length
    longest: int


def canonical_code(ids: np.ndarray, lengths: np.ndarray) -> Code:
    """The code whose codes ascend by length, then id."""
    order = np.lexsort((ids, lengths))
    ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
    longest = int(lengths.max(initial=1))
    share = np.int64(1) << (longest - lengths)
    table = np.repeat((ids << 6) | lengths, share)
    size = int(ids.max(initial=-1)) + 1
    bits, length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    bits[ids] = (np.cumsum(share) - share).astype(np.uint64) << np.uint64(64 - longest)
    length[ids] = lengths
    return Code(bits, length, np.append(table, np.zeros((1 << longest) - len(table), np.int64)),
                longest)


def pack(ids: np.ndarray, edges: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all documents, each document's first byte, and each id's bit in its document."""
    length = code.length[ids]
    at = np.concatenate(([0], np.cumsum(length)))
    first_byte = np.concatenate(([0], np.cumsum((np.diff(at[edges]) + 7) // 8)))
    in_doc = at[:-1] - np.repeat(at[edges[:-1]], np.diff(edges))
    at = in_doc + np.repeat(first_byte[:-1] * 8, np.diff(edges))
    word, shift = at >> 6, (at & 63).astype(np.uint64)
    out = np.zeros((int(first_byte[-1]) >> 3) + 2, np.uint64)
    if len(ids):
        bits = code.bits[ids]
        heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        out[word[heads]] = np.bitwise_or.reduceat(bits >> shift, heads)
        over = np.flatnonzero((at & 63) + length > 64)
        out[word[over] + 1] |= bits[over] << (np.uint64(64) - shift[over])
    return out.byteswap().view(np.uint8)[:first_byte[-1]], first_byte, in_doc


def unpack(
    data: np.ndarray, first_bit: np.ndarray, n: np.ndarray, code: Code
) -> np.ndarray:
    """The ids of independent blocks, end to end; each begins at a bit and has ``n`` ids."""
    words = np.zeros(len(data) // 8 + 2, np.uint64)
    words.view(np.uint8)[:len(data)] = data
    words = words.byteswap()
    order = np.argsort(-n, kind="stable")
    at, place = first_bit[order], (np.cumsum(n) - n)[order]
    open_blocks = len(n) - np.searchsorted(n[order][::-1], np.arange(int(n.max(initial=0))), "right")
    ids = np.zeros(int(n.sum()), np.int32)
    shift_down = np.uint64(64 - code.longest)
    for step, m in enumerate(open_blocks.tolist()):  # one id of every block that has more
        word, shift = at[:m] >> 6, (at[:m] & 63).astype(np.uint64)
        bits = (words[word] << shift) | (words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift))
        entry = code.table[(bits >> shift_down).astype(np.int64)]
        ids[place[:m] + step] = entry >> 6
        at[:m] += entry & 63
    return ids


# ---------------------------------------------------------------- files


def write_ids(
    docs: DataFrame, path: str, tokenizer: Tokenizer, text: str = "text", longest: int = LONGEST
) -> None:
    """Encode every document and write ``path``/codes and the code book ``path``/lengths."""
    rows = stored(encoded(docs, tokenizer, text), "token-ids", compression="zstd")
    width = id_width(tokenizer)
    counted = id_counts(rows, width).orderBy("n", "id").toArrow()  # at most one row an id of the vocabulary
    ids, n = counted["id"].to_numpy(), counted["n"].to_numpy()
    lengths = code_lengths(n, max(longest, int(len(n)).bit_length()))
    code = canonical_code(ids, lengths)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "n_tokens"):
            size = batch.column(2).to_numpy()
            edges = np.concatenate(([0], np.cumsum(size)))
            data, first, in_doc = pack(column_bytes(batch.column(3))[0].view(width), edges, code)
            blocks = -(-size // BLOCK)
            to = np.concatenate(([0], np.cumsum(blocks)))
            step = np.arange(to[-1]) - np.repeat(to[:-1], blocks)
            offsets = in_doc[np.repeat(edges[:-1], blocks) + step * BLOCK]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(size), part)), pa.array(before + edges[:-1]),
                 batch.column(2), binary_column(data, first),
                 pa.ListArray.from_arrays(pa.array(to, pa.int32()), pa.array(offsets))],
                names=["doc_id", "part", "start", "n_tokens", "code", "blocks"])
            before += int(edges[-1])

    id_type, keys = docs.schema["doc_id"].dataType.simpleString(), ["doc_id", "tie"]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        compress, f"doc_id {id_type}, part long, start long, n_tokens long, code binary, "
                  "blocks array<long>").write.parquet(f"{path}/codes")
    docs.sparkSession.createDataFrame(
        pa.table({"id": ids, "length": lengths})).coalesce(1).write.parquet(f"{path}/lengths")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files that ``write_ids`` wrote.

    ``start`` is the number of ids of all documents before it.
    """
    lengths = spark.read.parquet(f"{path}/lengths").toArrow()  # at most one row an id
    code = canonical_code(lengths["id"].to_numpy(), lengths["length"].to_numpy())
    files = spark.read.parquet(f"{path}/codes")
    sizes = sorted(files.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row a file
    before = dict(zip([part for part, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist()))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "n_tokens"):
            part, start, size = (batch.column(i).to_numpy() for i in (1, 2, 3))
            data, first = column_bytes(batch.column(4))
            blocks = -(-size // BLOCK)
            full = np.full(int(blocks.sum()), BLOCK)
            full[np.cumsum(blocks) - 1] = size - (blocks - 1) * BLOCK
            bits = batch.column(5).flatten().to_numpy() + np.repeat(first[:-1] * 8, blocks)
            ids = unpack(data, bits, full, code)
            edges = np.concatenate(([0], np.cumsum(size)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(start + [before[p] for p in part.tolist()], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))],
                names=["doc_id", "start", "token_ids"])

    id_type = files.schema["doc_id"].dataType.simpleString()
    return files.select("doc_id", "part", "start", "n_tokens", "code", "blocks").mapInArrow(
        expand, f"doc_id {id_type}, start long, token_ids array<int>")


def with_checksums(read: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            edges = lists.offsets.to_numpy().astype(np.int64)
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(edges)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    id_type = read.schema["doc_id"].dataType.simpleString()
    return read.select("doc_id", "start", "token_ids").mapInArrow(
        check, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """A BPE ``tokenizer.json`` with word ends; by default the one in ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_ids(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's ids, as read back from compressed files."""
    path = new_work_dir(spark, "token-id-files")
    write_ids(spark.read.parquet(f"{base_dir}/documents.parquet"), path, load_tokenizer(vocabulary))
    return with_checksums(read_ids(spark, path))
