"""Small helpers for columns and column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often it is used.

    Inside lambdas Spark would otherwise evaluate the whole expression for every element.
    """
    return F.element_at(F.transform(F.array(value), lambda bound: use(bound)), 1)


def beside_others(
    docs: DataFrame, use: Callable[[DataFrame], DataFrame], used: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """``use`` applied to the ``used`` columns, and then all columns of ``docs`` as they were.

    The other columns travel as one, so they may have the names that ``use`` gives to its own.
    """
    others = [c for c in docs.columns if c not in used]
    packed = [F.struct(*[docs[f"`{c}`"] for c in others]).alias("others")] if others else []
    return use(docs.select(*used, *packed)).select(*[
        F.col("others").getField(c).alias(c) if c in others else F.col(c) for c in docs.columns])
