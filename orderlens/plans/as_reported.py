"""Monthly sales as they stood at every month-end close.

An order's version is valid from the close at which it is first known to the one at which a newer
version is. Instead of repeating it for all closes in between, it adds its figures at the first and takes
them back at the last; adding up these changes in order of closes gives every close's figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import NET_SUM, month_start, net_amount
from orderlens.operators.model import distinct_lines


def first_close(loaded_at: str = "loaded_at"):
    """The month-end at which a row loaded then is first known."""
    return F.last_day(F.to_date(loaded_at))


def order_states(sales_orders: DataFrame) -> DataFrame:
    """(order_id, sales_month, valid_from, valid_to): an order's state from one close until another.

    ``valid_to`` is null for the newest state. States that no close sees are left out.
    """
    versions = sales_orders.select("order_id", "order_date", "loaded_at").dropDuplicates(
        ["order_id", "loaded_at"])
    newer = F.lead(first_close()).over(Window.partitionBy("order_id").orderBy("loaded_at"))
    return versions.select(
        "order_id", month_start().alias("sales_month"), first_close().alias("valid_from"),
        newer.alias("valid_to")).where("valid_to is null or valid_from < valid_to")


def changes(states: DataFrame, figures: dict) -> DataFrame:
    """Each state's figures added at its first close and taken back at its last."""
    def signed(close: str, sign: int) -> DataFrame:
        return states.where(F.col(close).isNotNull()).select(
            "sales_month", F.col(close).alias("closed_on"),
            *[(F.lit(sign) * figure).alias(name) for name, figure in figures.items()])

    return signed("valid_from", 1).unionByName(signed("valid_to", -1)).groupBy(
        "sales_month", "closed_on").agg(*[F.sum(name).alias(name) for name in figures])


def monthly_sales_as_reported(order_lines: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Orders and net sales of every sales month at every month-end close.

    The closes run from the month of the earliest load to that of the latest.
    """
    states = order_states(sales_orders).where("sales_month is not null")
    lines = distinct_lines(order_lines).select(
        "order_id", first_close().alias("known_from"), net_amount().alias("net")).groupBy(
        "order_id", "known_from").agg(F.sum("net").alias("net"), F.count("net").alias("lines"))
    with_lines = states.join(lines, "order_id").withColumn(
        "valid_from", F.greatest("valid_from", "known_from")).where(
        "valid_to is null or valid_from < valid_to")
    nothing = F.lit(0).cast("long")
    orders = changes(states, {"orders": F.lit(1).cast("long")})
    sales = changes(with_lines, {"net": F.col("net"), "lines": F.col("lines")})
    moved = orders.select("*", F.lit(None).cast(NET_SUM).alias("net"), nothing.alias("lines")).unionByName(
        sales.select("sales_month", "closed_on", nothing.alias("orders"), F.col("net").cast(NET_SUM), "lines"))

    loads = reduce(DataFrame.unionByName, [t.agg(
        F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last"))
        for t in (order_lines, sales_orders)]).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    closes = loads.select(F.explode(F.sequence(
        F.trunc(F.to_date("first"), "month"), F.trunc(F.to_date("last"), "month"),
        F.expr("interval 1 month"))).alias("month")).select(F.last_day("month").alias("closed_on"))
    # One row for each month and close: as many as there are months, squared.
    grid = moved.groupBy("sales_month").agg(F.min("closed_on").alias("since")).join(
        F.broadcast(closes), F.col("closed_on") >= F.col("since")).drop("since")
    so_far = Window.partitionBy("sales_month").orderBy("closed_on")
    figures = moved.groupBy("sales_month", "closed_on").agg(
        *[F.sum(c).alias(c) for c in ("orders", "net", "lines")])
    standing = grid.join(figures, ["sales_month", "closed_on"], "left").select(
        "sales_month", "closed_on", *[F.sum(c).over(so_far).alias(c) for c in ("orders", "net", "lines")])
    return standing.where("orders > 0").select(
        "sales_month", "closed_on", F.col("orders").cast("bigint").alias("orders"),
        F.when(F.col("lines") > 0, F.col("net")).cast(NET_SUM).alias("net"))
