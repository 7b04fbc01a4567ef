"""Exact ranking at scale: row numbers and equal-count tiles without one-task windows.

``F.ntile`` or ``F.row_number`` over a window with no (or a coarse) partition key moves every
row of a group into a single task. The operators here compute the same numbers with range
partitioning instead:

1. Range-partition the rows on (group keys, order keys) and sort each range. The order keys
   end in a unique tie-break, so the order is total and the ranges split even heavy ties.
2. Tag every row with its range id and its position inside the range, and checkpoint that
   frame, so every later branch of the plan sees the same ranges (a recomputed sample could
   choose different bounds).
3. Count rows per (group, range) -- at most one row per range and group -- and prefix-sum the
   counts per group. A row's rank is its range's offset plus its position in the range.

Work is spread over all ranges; the only small frame is the per-range counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID, _POS = "_rank_range", "_rank_pos"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` worked out once and kept in the shared checkpoint folder."""
    from orderlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def exact_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rn",
    group_size: str | None = None,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``name`` = row_number() over (partition by ``partition_by`` order by ``order_by``).

    ``order_by`` must make the order total (end it with a unique key). When ``group_size`` is
    given, the number of rows in the row's group is added under that name.
    """
    spark = df.sparkSession
    groups = list(partition_by)
    n_ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    ranged = (
        df.repartitionByRange(n_ranges, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(_PID, F.spark_partition_id())
        # The id packs the partition index above bit 33 and the row position below it.
        .withColumn(
            _POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )
    ranged = checkpointed(ranged)

    stats = ranged.groupBy(*groups, _PID).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(_POS).alias("_first")
    )
    w_prefix = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cols = [
        *groups, _PID, "_first",
        F.coalesce(F.sum("_cnt").over(w_prefix), F.lit(0)).alias("_offset"),
    ]
    if group_size:
        cols.append(F.sum("_cnt").over(Window.partitionBy(*groups)).alias(group_size))
    stats = stats.select(*cols)
    if not groups:
        # One row per range: bounded by the range count, safe to broadcast.
        stats = F.broadcast(stats)
    # Group keys may be null, and a null group is still a group: join null-safely.
    stats = stats.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
                         *[c for c in stats.columns if c not in groups])
    cond = ranged[_PID] == stats[_PID]
    for i, g in enumerate(groups):
        cond = cond & ranged[g].eqNullSafe(stats[f"_g{i}"])
    joined = ranged.join(stats, cond, "inner")
    rn = (F.col("_offset") + ranged[_POS] - F.col("_first") + F.lit(1)).cast("long")
    out_cols = [ranged[c] for c in df.columns] + [rn.alias(name)]
    if group_size:
        out_cols.append(F.col(group_size).cast("long").alias(group_size))
    return joined.select(*out_cols)


def tile_of(rank: Column, n: Column, k: int) -> Column:
    """Equal-count tile (1..k) of 1-based ``rank`` among ``n`` rows, as ``NTILE(k)`` assigns it.

    With q = n div k and r = n mod k the first r tiles hold q + 1 rows, the rest q.
    """
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    big = r * (q + F.lit(1))
    return F.when(
        rank <= big, F.floor((rank - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    ).otherwise(r + F.floor((rank - F.lit(1) - big) / q) + F.lit(1)).cast("int")


def exact_ntile(
    df: DataFrame,
    order_by: Sequence[Column],
    k: int = 5,
    name: str = "tile",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = ntile(k) over (partition by ``partition_by`` order by ``order_by``)."""
    ranked = exact_row_number(df, order_by, partition_by, name="_rn", group_size="_n")
    return ranked.withColumn(name, tile_of(F.col("_rn"), F.col("_n"), k)).drop("_rn", "_n")


def top_k(df: DataFrame, order_by: Sequence[Column], k: int = 10) -> DataFrame:
    """Global top-k: each task keeps its best k rows, then one merge of at most k per task."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int = 1,
    name: str = "rn",
) -> DataFrame:
    """Best ``n`` rows of each group.

    The filtered ``row_number`` plans as a partial per-group limit before the shuffle, so a
    large group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def rerank(df: DataFrame, metrics: Sequence[str], tie_break: Sequence[Column]) -> DataFrame:
    """One copy of a small ranked result per metric, with position by that metric (desc).

    Meant for already-limited results such as a top-ten list.
    """
    parts = []
    for metric in metrics:
        w = Window.orderBy(F.col(metric).desc_nulls_first(), *tie_break)
        parts.append(
            df.select(
                F.lit(metric).alias("metric"),
                F.row_number().over(w).alias("position"),
                *df.columns,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
