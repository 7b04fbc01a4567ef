"""Shipping and carrier analyses over current order headers.

Only the shipping summaries exclude unshipped orders; carrier shares and per-customer order
counts cover all orders, so the parts of the logistics report describe different order sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import MONEY_SUM, days_between, ratio_round_half_up
from orderlens.operators.model import Model
from orderlens.plans.common import sum_as
from orderlens.plans.customers import orders_per_customer


def shipped_orders(m: Model) -> DataFrame:
    """Current orders with a ship date, with ``days`` from order to shipment (may be < 0)."""
    return m.orders.filter(F.col("shipped_date").isNotNull()).withColumn(
        "days", days_between("shipped_date", "order_date")
    )


def shipping_summary(m: Model) -> DataFrame:
    """Total freight, number of shipped orders and their mean days to ship (2 decimals)."""
    return shipped_orders(m).agg(
        sum_as("freight", MONEY_SUM, "total_shipping_cost"),
        F.count(F.lit(1)).alias("total_shipping_quantity"),
        ratio_round_half_up(F.sum("days"), F.count("days")).alias("avg_shipping_time"),
    )


def ordering_customer_count(m: Model) -> DataFrame:
    """Distinct account customer ids with at least one order row (versions do not matter)."""
    return _known_customers(m, m.raw.sales_orders.select(F.rtrim("customer_id").alias("customer_id")))


def current_customer_count(m: Model) -> DataFrame:
    """Distinct account customer ids that the current version of an order names."""
    return _known_customers(m, orders_per_customer(m).select("customer_id"))


def _known_customers(m: Model, ordered: DataFrame) -> DataFrame:
    ids = m.raw.customer_accounts.select("customer_id").distinct()
    return ids.join(ordered.distinct(), "customer_id", "left_semi").agg(
        F.count(F.lit(1)).alias("total_customers")
    )


def shipper_share(m: Model) -> DataFrame:
    """Orders per carrier name and each carrier's share of carried orders (2 decimals).

    The per-carrier frame has one row per carrier, so its grand total is a tiny window.
    """
    per = (
        m.orders.join(
            m.carriers.select(F.col("shipper_id").alias("ship_via"), "company_name"), "ship_via"
        )
        .groupBy(F.col("company_name").alias("shipping_company"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    total = F.sum("total_orders").over(Window.partitionBy())
    return per.select(
        "shipping_company", "total_orders",
        ratio_round_half_up(F.col("total_orders") * F.lit(100), total).alias("order_percentage"),
    )


def carrier_delivery_times(m: Model) -> DataFrame:
    """Per carrier: shipped orders, mean days to ship, orders shipped late, and freight."""
    per = (
        shipped_orders(m)
        .groupBy(F.col("ship_via").alias("shipper_id"))
        .agg(
            F.count(F.lit(1)).alias("shipped_orders"),
            F.sum("days").alias("_days"),
            F.count("days").alias("_n_days"),
            F.count(
                F.when(F.col("shipped_date") > F.col("required_date"), 1)
            ).alias("late_orders"),
            F.sum("freight").alias("_freight"),
        )
    )
    return per.join(m.carriers.select("shipper_id", "company_name"), "shipper_id").select(
        "shipper_id", "company_name", "shipped_orders",
        ratio_round_half_up("_days", "_n_days").alias("avg_days"),
        "late_orders", F.col("_freight").cast(MONEY_SUM).alias("freight"),
    )


def carrier_shipping_curve(m: Model) -> DataFrame:
    """Share of each carrier's orders still waiting to ship after so many days.

    A mean over shipped orders leaves out those still waiting and so looks too good. Here an
    order not yet shipped counts as waiting up to the latest date that any order names, and as
    unknown from then on (the Kaplan-Meier estimate). There is one row per carrier and number of
    days after which an order shipped: ``waiting`` orders until then, ``shipped`` on that day and
    the ``share_waiting`` afterwards. Orders without a date, or shipped before it, are left out.

    Orders are counted per carrier and day first, so a window holds at most one row a day.
    """
    orders = m.orders
    end = F.lit(orders.agg(F.greatest(F.max("order_date"), F.max("shipped_date"))).first()[0])
    per_day = (
        orders.select(
            F.col("ship_via").alias("shipper_id"),
            days_between(F.coalesce("shipped_date", end.cast("date")), "order_date").alias("days"),
            F.col("shipped_date").isNotNull().cast("int").alias("shipped"),
        )
        .filter(F.col("days") >= 0)
        .groupBy("shipper_id", "days")
        .agg(F.count(F.lit(1)).alias("ended"), F.sum("shipped").alias("shipped"))
    )
    by_carrier = Window.partitionBy("shipper_id")
    longest_first = by_carrier.orderBy(F.desc("days"))
    left = 1 - F.col("shipped") / F.col("waiting")
    # Nobody waits after the day on which all that waited shipped; its logarithm has no value.
    share = F.when(left > 0, F.exp(F.sum(F.log(left)).over(by_carrier.orderBy("days")))).otherwise(0.0)
    curve = (
        per_day.withColumn("waiting", F.sum("ended").over(longest_first))
        .withColumn("share_waiting", share)
        .filter(F.col("shipped") > 0)
    )
    return curve.join(m.carriers.select("shipper_id", "company_name"), "shipper_id").select(
        "shipper_id", "company_name", "days", "waiting", "shipped", "share_waiting")
