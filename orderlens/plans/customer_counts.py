"""Exact numbers of distinct customers over any run of months, from stored bitmaps.

Distinct counts of single months can't be added, as a customer may order in several. So each
month keeps a bitmap with one bit per customer, cut into pieces of 32,768 customers. The
customers of a run of months are the bits set in any of its bitmaps, whatever the run, and no
order is read again. Customers get their bit for good when they first order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.measures import month_start
from orderlens.operators.ranking import exact_row_number
from orderlens.sources.sinks import publish_table, read_published

NUMBERS, BITMAPS = "customer_numbers", "customer_months"


def _number_customers(spark: SparkSession, customers: DataFrame, root: str) -> DataFrame:
    """Publish and return a number from 1 for every customer; known ones keep theirs."""
    known = read_published(spark, root, NUMBERS)
    taken = 0
    if known is not None:
        taken = known.agg(F.max("number")).first()[0] or 0
        customers = customers.join(known, "customer_id", "left_anti")
    numbered = exact_row_number(customers, [F.col("customer_id").asc()], name="number").select(
        "customer_id", (F.col("number") + taken).cast("long").alias("number"))
    publish_table(numbered if known is None else known.unionByName(numbered), root, NUMBERS)
    return read_published(spark, root, NUMBERS)


def store_customer_months(orders: DataFrame, root: str) -> None:
    """Store the bitmap of each month in ``orders``, in place of any stored before.

    ``orders`` has one row per order and holds all orders of the months that it names. Orders
    without a customer or a date do not count.
    """
    spark = orders.sparkSession
    ordered = orders.select(month_start().alias("month"), "customer_id").dropna().distinct()
    numbers = _number_customers(spark, ordered.select("customer_id").distinct(), root)
    number = F.col("number")
    months = (
        ordered.join(numbers, "customer_id")
        .groupBy("month", F.bitmap_bucket_number(number).alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    )
    stored = read_published(spark, root, BITMAPS)
    if stored is not None:
        replaced = ordered.select("month").distinct()
        months = months.unionByName(stored.join(replaced, "month", "left_anti"))
    publish_table(months, root, BITMAPS)


def distinct_customers(
    spark: SparkSession, root: str, spans: Sequence[int] = (1, 3, 12),
) -> DataFrame:
    """Distinct customers over the last 1, 3 and 12 months (``spans``) up to each month.

    ``month`` is the first day of the run's last month, which is no later than the last month
    stored. Runs without a customer have no row.
    """
    bitmaps = read_published(spark, root, BITMAPS)
    last = F.lit(bitmaps.agg(F.max("month")).first()[0]).cast("date")
    span = F.explode(F.array(*[F.lit(s) for s in spans]))
    ends = F.explode(F.sequence(F.lit(0), F.col("months") - 1))
    return (
        bitmaps.select("*", span.alias("months")).select("*", ends.alias("later"))
        .withColumn("month", F.add_months("month", F.col("later")))
        .filter(F.col("month") <= last)
        .groupBy("month", "months", "piece").agg(F.bitmap_or_agg("bits").alias("bits"))
        .groupBy("month", "months").agg(F.sum(F.bitmap_count("bits")).alias("customers"))
    )
