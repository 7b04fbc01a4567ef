"""Table profiling and result previews: column types and fill counts, table shapes, heads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, position, data_type, non_null_rows) for every column.

    One aggregation counts the non-null values of all columns at once.
    """
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").cast("bigint").alias("non_null_rows"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count, column_count) of one table."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).alias("column_count"),
    )


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows of a result in the given order."""
    return df.orderBy(*order_by).limit(n)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
