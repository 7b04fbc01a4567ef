"""Connected components of a graph given as edges, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); equal roots: connected.

    In each round every node joins its neighbour (or itself) of the smallest hash, with a
    new hash per round, and edges are rewritten to the nodes joined. A constant share of the
    nodes disappears per round whatever the graph's shape, so rounds grow with the logarithm
    of the largest component. Neighbour minima are pre-aggregated before the shuffle, so a
    node with very many edges burdens no single task.
    """
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "components")
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = roots.withColumn("root", F.col("node"))
    step = 0
    while not edges.isEmpty():
        step += 1
        order = F.struct(F.xxhash64("to", F.lit(step)), F.col("to"))
        ends = edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.col("b").alias("to")),
            F.struct(F.col("b").alias("node"), F.col("a").alias("to")),
            F.struct(F.col("a").alias("node"), F.col("a").alias("to")),
            F.struct(F.col("b").alias("node"), F.col("b").alias("to")),
        )).alias("e")).select("e.*")
        joined = stored(
            ends.groupBy("node").agg(F.min(order).alias("m"))
            .select("node", F.col("m.to").alias("to")), "components")
        edges = stored(
            edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "components")
        roots = stored(
            roots.join(joined.toDF("root", "to"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root")), "components")
    return roots
