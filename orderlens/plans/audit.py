"""Load-latency audit: how many rows arrived more than a week after their order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import month_start
from orderlens.operators.model import Model


def utc_date(timestamp: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _audit(rows: DataFrame, table_name: str, days: int) -> DataFrame:
    delay = F.datediff(utc_date("loaded_at"), F.col("order_date"))
    dated = rows.filter(F.col("order_date").isNotNull()).select(
        month_start().alias("month"), delay.alias("delay")
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > F.lit(days)).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    ).select(F.lit(table_name).alias("table_name"), "month", "rows", "late_rows",
             "max_delay_days")


def late_arrival_audit(m: Model, days: int = 7) -> DataFrame:
    """Per table and order month: dated rows, rows loaded more than ``days`` late, max delay.

    Order versions are the distinct sales_orders rows; lines are distinct lines dated by
    their current order. Dates of ``loaded_at`` are UTC dates.
    """
    versions = m.raw.sales_orders.select("order_id", "order_date", "loaded_at").distinct()
    lines = m.lines.select("order_id", "loaded_at").join(
        m.orders.select("order_id", "order_date"), "order_id"
    )
    return _audit(versions, "sales_orders", days).unionByName(
        _audit(lines, "order_lines", days)
    )
