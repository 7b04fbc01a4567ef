"""Data-quality checks as Spark jobs: required values, text lengths, keys and references.

Parquet files carry no constraints, so declared NOT NULL columns, varchar limits, primary
keys and references are checked here. Each check is one aggregation (or one aggregation per
relation) whose partial step runs on the map side, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def count_nulls(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, null_rows) per listed column, zero counts included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("null_rows").cast("bigint").alias("null_rows"),
    )


def rows_missing_required(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows that lack at least one required value."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.filter(cond)


def text_length(c) -> Column:
    """Length in characters, trailing blanks ignored (blank-padded text compares that way)."""
    return F.char_length(F.rtrim(_c(c)))


def count_over_length(df: DataFrame, table_name: str, limits: Iterable[tuple[str, int]]):
    """(table_name, column_name, over_limit_rows, max_length) per limited text column."""
    limits = list(limits)
    aggs = []
    for col, n in limits:
        over = text_length(col) > F.lit(n)
        aggs += [
            F.count_if(over).alias(f"{col}__n"),
            F.max(F.when(over, text_length(col))).alias(f"{col}__max"),
        ]
    agg = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(col).alias("column_name"),
            F.col(f"{col}__n").cast("bigint").alias("over_limit_rows"),
            F.col(f"{col}__max").cast("int").alias("max_length"),
        )
        for col, _ in limits
    ])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def key_text(parts: Sequence[Column]) -> Column:
    """Key parts as decimal or right-trimmed text joined by '|'; null when a part is null."""
    texts = [F.rtrim(p.cast("string")) for p in parts]
    return F.concat_ws("|", *texts) if len(texts) > 1 else texts[0]


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[Column]) -> DataFrame:
    """Key values held by more than one row, plus one row counting rows with a null key part.

    ``keys`` are column expressions (e.g. ``rtrim(customer_id)`` for blank-padded ids).
    """
    has_null = None
    for k in keys:
        has_null = k.isNull() if has_null is None else has_null | k.isNull()
    keyed = df.select(F.when(~has_null, key_text(keys)).alias("key_text"))
    return (
        keyed.groupBy("key_text")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | F.col("key_text").isNull())
        .select(F.lit(table_name).alias("table_name"), "key_text", "rows")
    )


def orphan_counts(child: DataFrame, ref: Column, parent: DataFrame, key: Column, relation: str):
    """One row: child rows whose non-null ``ref`` matches no parent ``key``, and null refs.

    Child references are first counted per value (a partial aggregate, so a hot value costs
    one row per task), then matched against the distinct parent keys.
    """
    refs = child.groupBy(ref.alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(key.alias("_key")).distinct().withColumn("_hit", F.lit(True))
    j = refs.join(keys, refs["_ref"] == keys["_key"], "left")
    return j.agg(
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
            F.lit(0),
        ).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("null_rows"),
    ).select(F.lit(relation).alias("relation"), "orphan_rows", "null_rows")
