"""Approximate summaries computed in one pass with mergeable sketches.

* distinct customers per month: HyperLogLog++ (``approx_count_distinct``) with 1% relative
  standard error; the estimate does not depend on row order or partitioning.
* percentiles: the Greenwald-Khanna summary behind ``percentile_approx`` with accuracy
  10,000, i.e. a rank error of at most n/10,000; values are always taken from the input.
* top products: the per-product unit totals are a partial (map-side) aggregate whose state
  is one counter per product and task, so a product holding a tenth of all lines costs one
  row per task; the totals are exact, so the one-percent threshold is applied exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import days_between, month_start
from orderlens.operators.model import Model
from orderlens.plans.customers import customer_monetary

PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(m: Model, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month."""
    orders = m.orders.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return orders.groupBy(month_start().alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def approx_customer_spend_percentiles(m: Model) -> DataFrame:
    """Approximate deciles (10 to 90) of customer net spend."""
    levels = [p / 100 for p in range(10, 100, 10)]
    spend = customer_monetary(m).filter(F.col("monetary").isNotNull())
    q = spend.agg(F.percentile_approx("monetary", levels, PERCENTILE_ACCURACY).alias("q"))
    return q.select(
        F.posexplode("q").alias("i", "monetary")
    ).select(((F.col("i") + 1) * 10).cast("int").alias("percentile"),
             F.col("monetary").cast("decimal(38,4)").alias("monetary"))


def approx_delivery_days_percentiles(m: Model) -> DataFrame:
    """Per carrier: shipped orders, and approximate median and 90th percentile of days to ship."""
    shipped = m.orders.filter(
        F.col("shipped_date").isNotNull() & F.col("order_date").isNotNull()
    ).select(F.col("ship_via").alias("shipper_id"),
             days_between("shipped_date", "order_date").alias("days"))
    per = shipped.groupBy("shipper_id").agg(
        F.count(F.lit(1)).alias("shipped_orders"),
        F.percentile_approx("days", [0.5, 0.9], PERCENTILE_ACCURACY).alias("q"),
    )
    return per.join(m.carriers.select("shipper_id", "company_name"), "shipper_id").select(
        "shipper_id", "company_name", "shipped_orders",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def approx_top_products(m: Model, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units, and always the best seller.

    Counts positive quantities of distinct lines.
    """
    lines = m.lines.filter(F.col("quantity").isNotNull() & (F.col("quantity") > 0))
    per = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = per.agg(F.sum("units").alias("_t"), F.max("units").alias("_most"))
    return (
        per.crossJoin(F.broadcast(total))
        .filter((F.col("units") >= F.col("_t") * F.lit(share)) | (F.col("units") == F.col("_most")))
        .select("product_id", F.col("units").cast("bigint").alias("units"))
    )
