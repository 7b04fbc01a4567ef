"""Reporting-line walks over a parent-pointer table, as iterated joins.

Each round joins the newest (employee, manager) pairs to the manager's own manager and keeps
only pairs not seen before, so the walk ends after as many rounds as the longest reporting
line, cycles included (a pair can be found only once). Every round's new pairs are
checkpointed, so the plan of each round reads files instead of re-running earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _checkpoint(df: DataFrame) -> DataFrame:
    from orderlens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_pairs(
    nodes: DataFrame, node_col: str = "employee_id", parent_col: str = "reports_to",
    max_rounds: int | None = None,
) -> DataFrame:
    """(employee_id, manager_id, depth) for every manager reached by following parents.

    ``depth`` is the length of the shortest path (1 for the direct parent). A parent that is
    not itself a node ends the chain. A node is its own ancestor only through a cycle.
    """
    ids = nodes.select(F.col(node_col).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    edges = (
        nodes.select(F.col(node_col).alias("child"), F.col(parent_col).alias("parent"))
        .filter(F.col("child").isNotNull() & F.col("parent").isNotNull())
        .join(ids, F.col("parent") == F.col("_id"), "left_semi")
        .distinct()
    )
    frontier = _checkpoint(
        edges.select(
            F.col("child").alias("employee_id"), F.col("parent").alias("manager_id"),
            F.lit(1).alias("depth"),
        )
    )
    found = frontier
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        step = (
            frontier.join(edges, frontier["manager_id"] == edges["child"])
            .select(
                frontier["employee_id"], edges["parent"].alias("manager_id"),
                (frontier["depth"] + F.lit(1)).alias("depth"),
            )
            .distinct()
            .join(found.select("employee_id", "manager_id"), ["employee_id", "manager_id"],
                  "left_anti")
        )
        step = _checkpoint(step)
        if step.isEmpty():
            break
        found = found.unionByName(step)
        frontier = step
        rounds += 1
    return found.select(
        F.col("employee_id").cast("bigint").alias("employee_id"),
        F.col("manager_id").cast("bigint").alias("manager_id"),
        F.col("depth").cast("int").alias("depth"),
    )
