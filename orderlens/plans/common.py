"""Shared building blocks of the analyses: line measures and pre-aggregated line totals.

Aggregating lines to the grain a report needs *before* joining dimensions keeps the big
fact table out of most joins: the partial aggregate combines rows on the map side, so the
shuffle carries one row per key and task, and a hot product or customer cannot overload one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import discount_amount, gross_amount, net_amount
from orderlens.operators.model import Model


def with_measures(lines: DataFrame) -> DataFrame:
    """Add ``gross``, ``net`` and ``disc`` to order lines."""
    return lines.select(
        "*",
        gross_amount().alias("gross"),
        net_amount().alias("net"),
        discount_amount().alias("disc"),
    )


def sum_as(col: str | Column, dtype: str, name: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(dtype).alias(name)


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id: line count, quantity, gross, net and discount of its (distinct) lines."""
    m = with_measures(lines)
    return m.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum("disc").alias("disc"),
    )


def product_totals(lines: DataFrame) -> DataFrame:
    """Per product_id: quantity, gross, net and discount over all its lines."""
    m = with_measures(lines)
    return m.groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.sum("disc").alias("disc"),
    )


def totals_per_product(m: Model) -> DataFrame:
    """``product_totals`` of all lines, read from storage if the model has them."""
    if "totals_per_product" in m.current:
        return m.current["totals_per_product"]
    return product_totals(m.lines)


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products that belong to a known category: product_id, category_id, category_name."""
    return products.select("product_id", "category_id").join(
        categories.select("category_id", "category_name"), "category_id"
    )


def sort_desc(c: str) -> Column:
    """Descending with nulls first, the order relational reports print."""
    return F.col(c).desc_nulls_first()


def sort_asc(c: str) -> Column:
    """Ascending with nulls last."""
    return F.col(c).asc_nulls_last()
