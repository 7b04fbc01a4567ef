"""Shards of documents that lie close together in several metadata columns at once.

Each column is cut into equal-count cells. A Hilbert curve runs through all combinations of
cells and moves to a neighbouring cell at every step, so a run of the curve spans a narrow
range of every column. Documents are ordered along the curve and cut into runs of equal row
count; a reader that filters on any of the columns can then skip most shards' files by their
statistics. Everything is done with Spark SQL functions.

Null values fall in the lowest cell. Repeated rows are separate rows. Row counts of shards
differ by one at most; with fewer rows than shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.llm.expressions import bind
from orderlens.operators.ranking import exact_row_number

BITS = 4
SHARDS = 16


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of the point with the given cells (0 to 2**bits - 1).

    The standard transform: from the highest bit down, undo each step's rotation or
    reflection, then Gray-encode and interleave the bits.
    """
    n = len(cells)
    steps = F.array(*[
        F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i"))
        for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        q, i = step["q"], step["i"]
        low = q - F.lit(1)
        first, own = F.get(x, F.lit(0)), F.get(x, i)
        swapped = first.bitwiseXOR(own).bitwiseAND(low)
        reflect = own.bitwiseAND(q) != 0
        return F.transform(x, lambda value, j: F.when(
            reflect, F.when(j == 0, value.bitwiseXOR(low)).otherwise(value)
        ).when((j == 0) | (j == i), F.when(i == 0, value).otherwise(value.bitwiseXOR(swapped))
               ).otherwise(value))

    def interleave(gray: Column) -> Column:
        last = F.get(gray, F.lit(n - 1))
        flip = F.aggregate(
            F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
            lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        order = F.array(*[
            F.struct(F.lit(b).alias("b"), F.lit(i).alias("i"))
            for b in range(bits - 1, -1, -1) for i in range(n)])
        return bind(flip, lambda flipped: F.aggregate(
            order, F.lit(0).cast("long"),
            lambda h, o: h * 2 + F.call_function(
                "shiftright", F.get(gray, o["i"]).bitwiseXOR(flipped), o["b"]
            ).bitwiseAND(F.lit(1))))

    def gray_code(x: Column) -> Column:
        return F.transform(x, lambda _, j: F.aggregate(
            F.slice(x, F.lit(1), j + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn)
    return bind(turned, lambda x: bind(gray_code(x), interleave))


def text_cuts(docs: DataFrame, column: str, tie_break: list[str], cells: int) -> list[str]:
    """The values of a text column that end its equal-count cells, by whole values."""
    ranked = exact_row_number(
        docs.select(F.col(column).alias("_text"), F.struct(*tie_break).alias("_tie")),
        [F.col("_text").asc_nulls_first(), F.col("_tie")], name="_rank", group_size="_rows")
    ends = ranked.where(f"_rank * {cells}L div _rows > (_rank - 1) * {cells}L div _rows")
    return [r["_text"] for r in ends.orderBy("_rank").collect()[:-1]]


def curve_position(
    docs: DataFrame, columns: list[str], tie_break: list[str], bits: int = BITS
) -> Column:
    """Hilbert index over equal-count cells of ``columns``, cut points taken from all rows."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    text = [c for c in columns if isinstance(docs.schema[c].dataType, T.StringType)]
    values = {c: F.col(c) if c in text else F.col(c).cast("double") for c in columns}
    numbers = [F.percentile_approx(v, shares).alias(c) for c, v in values.items() if c not in text]
    cuts = docs.agg(*numbers).first().asDict() if numbers else {}
    cuts |= {c: text_cuts(docs, c, tie_break, 1 << bits) for c in text}
    cells = [sum([F.when(v > F.lit(cut), 1).otherwise(0) for cut in cuts[c] or []], F.lit(0))
             for c, v in values.items()]
    return hilbert_index(cells, bits)


def curve_shards(
    docs: DataFrame, columns: list[str], tie_break: list[str], shards: int = SHARDS
) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    ``tie_break`` orders documents of one cell combination.
    """
    docs = docs.drop("shard", "slot", "_curve", "_rank", "_rows")
    placed = docs.withColumn("_curve", curve_position(docs, columns, tie_break))
    ranked = exact_row_number(placed, [F.col("_curve"), *map(F.col, tie_break)],
                              name="_rank", group_size="_rows")
    shard = F.expr(f"(_rank - 1) * {shards}L div _rows").cast("int")
    slot = F.expr(f"_rank - 1 - (shard * _rows + {shards - 1}) div {shards}L")
    return ranked.withColumn("shard", shard).withColumn("slot", slot.cast("long")).drop(
        "_curve", "_rank", "_rows")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write \
        .partitionBy("shard").parquet(path)


def document_shards(spark, base_dir: str) -> DataFrame:
    """Every document's shard of 16 along a curve through language, source and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = curve_shards(docs, ["lang", "source", "size"], ["doc_id", "text_crc32", "size"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
