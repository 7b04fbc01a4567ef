"""Staff hierarchy reports: reporting chains and whole-team sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import NET_SUM
from orderlens.operators.graph import ancestor_pairs
from orderlens.operators.model import Model
from orderlens.plans.common import order_totals


def staff_reporting_chain(m: Model) -> DataFrame:
    """Every direct and indirect manager of each employee, with the shortest distance."""
    return ancestor_pairs(m.raw.staff_members, "employee_id", "reports_to")


def manager_team_sales(m: Model) -> DataFrame:
    """Per staff member: team size, distinct orders and net of the whole team.

    A team is the member plus everyone reporting to them directly or not. Orders without lines
    do not count. Orders are first
    summed per employee (one row per employee), so the team join only sees staff-sized data.
    """
    staff = m.raw.staff_members.select("employee_id").filter(F.col("employee_id").isNotNull())
    chain = staff_reporting_chain(m)
    membership = (
        chain.select(F.col("employee_id").alias("member"), F.col("manager_id").alias("leader"))
        .unionByName(staff.select(F.col("employee_id").alias("member"),
                                  F.col("employee_id").alias("leader")))
        .distinct()
    )
    per_order = m.orders.select("order_id", "employee_id").join(
        order_totals(m.lines).select("order_id", "net"), "order_id"
    )
    per_employee = per_order.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net")
    )
    teams = membership.join(
        per_employee, membership["member"] == per_employee["employee_id"], "left"
    ).groupBy("leader").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("team_orders"),
        F.sum("net").alias("team_net"),
    )
    return teams.select(
        F.col("leader").cast("bigint").alias("employee_id"),
        F.col("team_size").cast("int").alias("team_size"),
        F.col("team_orders").cast("bigint").alias("team_orders"),
        F.col("team_net").cast(NET_SUM).alias("team_net"),
    )
