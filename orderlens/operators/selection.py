"""Equal-count tiles of several measures at once, without sorting the table.

A tile ends at the row of a certain rank, so k tiles need the k - 1 rows at these ranks. They are found
by selection: a sample of rows brackets each wanted rank between two of its rows, all rows are counted
against the brackets, and the next sample comes from inside them. A bracket holds a small part of the
rows before it, so two or three rounds leave few enough to read them all. Every other row is then
compared with the rows found. The table is read a few times but never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import checkpointed

SAMPLE_ROWS = 20_000
# With fewer sampled rows for each wanted rank, brackets would not shrink.
LEAST_SAMPLE = 200


def ascending(column: str) -> Column:
    """A key that orders rows by ``column`` ascending, nulls last."""
    return F.struct(F.col(column).isNull().alias("last"), F.col(column).alias("value"))


def descending(column: str) -> Column:
    """A key that orders rows by a numeric ``column`` descending, nulls first."""
    return F.struct(F.col(column).isNotNull().alias("last"), (-F.col(column)).alias("value"))


class _Target:
    """A wanted rank of one measure, and the rows between which it lies."""

    def __init__(self, measure: str, rank: int):
        self.measure, self.rank = measure, rank
        self.low = self.high = self.found = None
        self.below = self.size = 0

    def inside(self, literal) -> Column:
        parts = [F.lit(True)]
        if self.low is not None:
            parts.append(F.col(self.measure) > literal(self.measure, self.low))
        if self.high is not None:
            parts.append(F.col(self.measure) <= literal(self.measure, self.high))
        return reduce(lambda a, b: a & b, parts)

    def below_it(self, literal) -> Column:
        if self.low is None:
            return F.lit(0)
        return F.count_if(F.col(self.measure) <= literal(self.measure, self.low))

    def holds(self, key) -> bool:
        key = _sortable(key)
        return (self.low is None or key > _sortable(self.low)) and (
            self.high is None or key <= _sortable(self.high))

    def placed(self, below: int, size: int, n: int) -> None:
        """Take the counts of a new bracket; start anew if, against all odds, it misses the rank."""
        if below < self.rank <= below + size:
            self.below, self.size = below, size
        else:
            self.low = self.high = None
            self.below, self.size = 0, n

    def narrow(self, keys: list, complete: bool) -> None:
        """Find the row, or a closer bracket, among the sampled keys inside the bracket."""
        wanted = self.rank - self.below
        if complete:
            self.found = keys[wanted - 1]
            return
        middle = wanted * len(keys) / self.size
        margin = 4 * math.sqrt(len(keys)) / 2 + 2  # four standard errors of a sampled rank
        low, high = math.floor(middle - margin), math.ceil(middle + margin)
        self.low = keys[low] if low >= 0 else self.low
        self.high = keys[high] if high < len(keys) else self.high


def exact_tiles(
    df: DataFrame, orders: Mapping[str, Column], tie_break: str, k: int,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """``df`` with one column per entry of ``orders``: its ntile(k) by that key, then ``tie_break``.

    ``tie_break`` must be unique and not null. Tile sizes differ by one at most, larger ones first.
    """
    names = {name: f"_key_{i}" for i, name in enumerate(orders)}
    rows = checkpointed(df).withColumns({
        names[name]: F.struct(key.alias("key"), F.col(tie_break).alias("tie"))
        for name, key in orders.items()})
    types = {key: rows.schema[key].dataType for key in names.values()}

    def literal(measure: str, key) -> Column:
        parts = types[measure]
        inner = parts["key"].dataType
        return F.struct(
            F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(inner, key[0])]).alias("key"),
            F.lit(key[1]).cast(parts["tie"].dataType).alias("tie"))

    n = rows.count()
    ends = [i * (n // k) + min(i, n % k) for i in range(1, k)]
    targets = [_Target(key, rank) for key in names.values() for rank in ends if 0 < rank < n]
    for target in targets:
        target.size = n
    sample_rows = max(sample_rows, LEAST_SAMPLE * len(targets))
    searched = targets
    while searched:
        inside = reduce(or_, [t.inside(literal) for t in searched])
        size = min(n, sum(t.size for t in searched))
        complete = size <= sample_rows
        kept = F.pmod(F.xxhash64(tie_break, F.lit(size)), F.lit(1 << 30)) < F.lit(
            int((1 << 30) * min(1.0, sample_rows / size)))
        sample = rows.where(inside if complete else inside & kept).select(*names.values()).collect()
        ordered = {key: sorted((r[key] for r in sample), key=_sortable) for key in types}
        for t in searched:
            keys = [key for key in ordered[t.measure] if t.holds(key)]
            t.narrow(keys, complete)
        searched = [t for t in searched if t.found is None]
        if searched:
            counts = rows.agg(*[c.alias(f"{i}{part}") for i, t in enumerate(searched) for part, c in (
                ("size", F.count_if(t.inside(literal))), ("below", t.below_it(literal)))]).first()
            for i, t in enumerate(searched):
                t.placed(counts[f"{i}below"], counts[f"{i}size"], n)
    tiles = {}
    for name, key in names.items():
        past = [(F.col(key) > literal(key, t.found)).cast("int") for t in targets if t.measure == key]
        tiles[name] = (reduce(lambda a, b: a + b, past, F.lit(1))).cast("int")
    return rows.withColumns(tiles).drop(*names.values())


def _sortable(key) -> tuple:
    (last, value), tie = key
    return last, value is not None, value if value is not None else 0, tie
