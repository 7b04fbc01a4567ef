"""Forecasts of units sold per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.model import Model
from orderlens.plans.products import category_month_sales

YEAR = 12


def category_sales_forecast(m: Model) -> DataFrame:
    """Units per category for the twelve months up to the latest order month and the twelve after.

    Each stretch of twelve months is forecast from the months before it only, so the first one
    shows how good the method was. ``actual_units`` is null for months still to come.
    """
    last = m.orders.agg(F.trunc(F.max("order_date"), "month").alias("last"))
    # From here on a row stands for one category and month, however many lines were sold.
    sales = category_month_sales(m).select(
        "category_id", "month", F.coalesce("quantity", F.lit(0)).alias("units")).crossJoin(last)
    months = sales.select("category_id", "last").distinct().select(
        "category_id", F.explode(F.sequence(F.lit(1 - YEAR), F.lit(YEAR))).alias("ahead"), "last",
    ).select(
        "category_id", F.add_months("last", F.col("ahead")).alias("month"),
        (F.col("ahead") <= 0).alias("past"),
        F.when(F.col("ahead") <= 0, YEAR).otherwise(0).alias("held_back"),
        F.pmod(F.col("ahead") - 1, F.lit(YEAR)).alias("slot"),
    )
    level, season = _yearly_level_and_season(sales)
    found = months.join(sales.select("category_id", "month", "units"), ["category_id", "month"], "left")
    found = found.join(level, ["category_id", "held_back"], "left").join(
        season, ["held_back", "slot"], "left")
    return found.select(
        "category_id", "month",
        F.when(F.col("past"), F.coalesce("units", F.lit(0))).cast("bigint").alias("actual_units"),
        F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast_units"),
    )


def _yearly_level_and_season(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each category's expected units in the next year, and each month's share of a year.

    Years are counted back from the latest month, once with the last twelve months held back.
    The next year is the latest one plus the mean yearly change since the oldest whole year.
    Shares are those of all categories together, which small categories alone would not show.
    """
    age = F.months_between("last", "month").cast("int") - F.col("held_back")
    history = sales.withColumn("held_back", F.explode(F.array(F.lit(0), F.lit(YEAR)))).select(
        "category_id", "held_back", "units", age.alias("age")).filter("age >= 0")
    years = history.groupBy("held_back").agg(
        F.greatest(F.lit(1), F.floor((F.max("age") + 1) / YEAR)).alias("years"))
    history = history.join(years, "held_back").withColumn("year", F.floor(F.col("age") / YEAR)).filter(
        F.col("year") < F.col("years"))

    def units_in(year):
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("units"))), F.lit(0))

    change = F.coalesce(
        F.try_divide(F.col("latest") - F.col("oldest"), F.col("years") - 1), F.lit(0.0))
    level = history.groupBy("category_id", "held_back", "years").agg(
        units_in(F.lit(0)).alias("latest"), units_in(F.col("years") - 1).alias("oldest"),
    ).select("category_id", "held_back",
             F.greatest(F.lit(0.0), F.col("latest") + change).alias("level"))
    slot = (YEAR - 1 - F.pmod("age", F.lit(YEAR))).alias("slot")
    by_slot = history.groupBy("held_back", slot).agg(F.sum("units").alias("units"))
    total = history.groupBy("held_back").agg(F.sum("units").alias("total"))
    share = F.greatest(F.lit(0.0), F.try_divide("units", "total"))
    return level, by_slot.join(total, "held_back").select("held_back", "slot", share.alias("share"))
