"""Web-shop forecasts on customers made up for the test and on the small tables."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from orderlens.plans import jobs
from orderlens.plans.web_shop import web_customer_forecast, web_orders_of
from orderlens.sources.tables import SCHEMAS
from tests.conftest import data_root

END = date(2024, 12, 31)


def shop(spark, buyers):
    """One order per entry: customer and days before the end."""
    rows = [(i, c, END - timedelta(days=d), 1, None) for i, (c, d) in enumerate(buyers)]
    return spark.createDataFrame(rows + rows[:3], SCHEMAS["web_orders"])


def test_silence_weighs_more_for_frequent_buyers(spark):
    buyers = []
    for i in range(40):
        gone = 183 if i % 2 else i % 7
        buyers += [(f"WEEK{i} ", d) for d in range(gone, 1400, 7)]
        buyers += [(f"HALF{i}", d) for d in range(183 if i % 2 else i, 1400, 180 + i % 9)]
    buyers += [("ONCE", 900), ("NEW", 0), (None, 5)]
    rows = web_customer_forecast(shop(spark, buyers)).collect()
    assert {r.as_of for r in rows} == {date(2023, 12, 31), END}
    new = {r.customer_id: r for r in rows if r.as_of == END}
    assert len(new) == 82 and all(r.actual_orders is None for r in new.values())
    assert new["WEEK1"].buys_again < 0.1 < new["HALF1"].buys_again
    assert new["WEEK2"].buys_again > 0.8 and 25 < new["WEEK2"].forecast_orders < 60
    old = {r.customer_id: r for r in rows if r.as_of != END}
    assert old["ONCE"].actual_orders == 0 and "NEW" not in old and old["WEEK0"].actual_orders == 53
    assert all(0 <= r.buys_again <= 1 and r.forecast_orders >= 0 for r in rows)


def test_no_orders(spark):
    assert web_customer_forecast(spark.createDataFrame([], SCHEMAS["web_orders"])).count() == 0


def test_forecast_beats_last_years_orders(spark):
    base = os.path.join(data_root(), "sf0.01")
    rows = jobs.web_customer_forecast(spark, base).where("actual_orders is not null")
    as_of = F.lit(rows.first().as_of)
    orders = web_orders_of(spark.read.parquet(f"{base}/web_orders.parquet")).where(F.col("order_date") <= as_of)
    before = orders.groupBy("customer_id").agg(
        F.count_if(F.col("order_date") > F.add_months(as_of, -12)).alias("year"),
        (F.max("order_date") >= F.add_months(as_of, -6)).cast("int").alias("half"))
    bought = (F.col("actual_orders") > 0).cast("int")
    r = rows.join(before, "customer_id").agg(
        F.avg(F.pow(F.col("buys_again") - bought, 2)).alias("model"),
        F.avg(F.pow(F.col("half") - bought, 2)).alias("rule"),
        F.sum(F.abs(F.col("forecast_orders") - F.col("actual_orders"))).alias("error"),
        F.sum(F.abs(F.col("year") - F.col("actual_orders"))).alias("repeated")).first()
    assert r.model < 0.7 * r.rule and r.error < 0.9 * r.repeated
