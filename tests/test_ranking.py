"""The distributed ranking operators against Spark's single-window answers."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import exact_ntile, exact_row_number, tile_of


def _frame(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; a null group and heavy value ties
        # (only five distinct scores) are included on purpose.
        r = rng.random()
        grp = "hot" if r < 0.34 else (None if r < 0.40 else f"g{rng.randrange(7)}")
        score = rng.choice([None, 1, 2, 3, 4, 5]) if i % 11 else None
        rows.append((i, grp, score))
    return spark.createDataFrame(rows, "id long, grp string, score int")


def test_row_number_matches_single_window(spark):
    df = _frame(spark)
    order = [F.col("score").desc_nulls_first(), F.col("id").asc()]
    got = exact_row_number(df, order, ["grp"], name="rn", group_size="n", num_ranges=5)
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.select(
        "id", F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("n"),
    )
    assert sorted(got.select("id", "rn", "n").collect()) == sorted(want.collect())


def test_global_ntile_matches_single_window(spark):
    for n in (1, 4, 5, 13, 600):
        df = _frame(spark, n=n, seed=n)
        order = [F.col("score").asc_nulls_last(), F.col("id").asc()]
        got = exact_ntile(df, order, 5, "tile").select("id", "tile")
        want = df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("tile"))
        assert sorted(got.collect()) == sorted(want.collect()), n


def test_grouped_ntile_matches_single_window(spark):
    df = _frame(spark)
    order = [F.col("score").asc_nulls_last(), F.col("id").asc()]
    got = exact_ntile(df, order, 4, "tile", partition_by=["grp"]).select("id", "tile")
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.select("id", F.ntile(4).over(w).alias("tile"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_tile_of_sizes(spark):
    # n = 7, k = 3: tiles of 3, 2 and 2 rows.
    df = spark.range(1, 8).select(tile_of(F.col("id"), F.lit(7), 3).alias("t"))
    assert [r.t for r in df.orderBy("t").collect()] == [1, 1, 1, 2, 2, 3, 3]
