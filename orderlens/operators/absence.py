"""Times in which customers stayed away: gaps between order dates that last for months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import clean_customer_id


def first_day_beyond(day: Column, months: int) -> Column:
    """The first date whose date ``months`` calendar months earlier lies after ``day``.

    Going back clamps to a month's end, so 28 February gives 1 September for six months: from
    29, 30 and 31 August one arrives at 28 February.
    """
    following = F.date_add(day, 1)
    moved = F.add_months(following, months)
    return F.when(F.day(moved) == F.day(following), moved).otherwise(F.date_add(moved, 1))


def long_absences(orders: DataFrame, months: int = 6) -> DataFrame:
    """One row per time that a customer passed ``months`` months without an order.

    ``orders`` has one row per order. ``alert_date`` is the day on which the time was up, and
    ``returned_on`` the customer's next order date, null if there is none. Time runs up to the
    latest order date of all orders. Orders without a customer or a date do not count otherwise.

    Orders are reduced to distinct dates first, so a customer has at most one row a day.
    """
    latest = orders.agg(F.max("order_date")).first()[0]
    days = (
        orders.select(clean_customer_id("customer_id").alias("customer_id"),
                      F.col("order_date").alias("last_order_date"))
        .dropna().distinct()
    )
    by_customer = Window.partitionBy("customer_id").orderBy("last_order_date")
    alert, back = F.col("alert_date"), F.col("returned_on")
    return (
        days.withColumn("returned_on", F.lead("last_order_date").over(by_customer))
        .withColumn("alert_date", first_day_beyond(F.col("last_order_date"), months))
        .filter((alert <= F.lit(latest).cast("date")) & (back.isNull() | (back > alert)))
        .select("customer_id", "last_order_date", "alert_date", "returned_on")
    )
