"""Forecasts for web-shop customers from a purchase-and-dropout model.

Every customer is taken to buy at a rhythm of its own and, after any purchase, to stop for good with a
chance that grows with the length of that rhythm. Time between purchases varies around the rhythm
with one regularity for all. How common each rhythm is and how soon customers stop are fitted by
maximum likelihood over all customers.

A customer's purchases enter the model as three numbers: how many there were, the days between the
first and last, and the days since. The fit reads them as counts per class of similar customers, whose
number does not grow with the table, and the forecasts come from a table by rhythm and days since the
last purchase. Several orders on one day are one purchase.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import clean_customer_id, subtract_months

# Mean days between purchases that a customer may have.
RHYTHMS = np.geomspace(1.5, 900, 48)
YEAR = 365
# Classes of similar customers double in size after so many steps.
STEPS = 6
ROUNDS = 150


class BuyingModel(NamedTuple):
    """Share of each rhythm, chance to stop after a purchase, the regularity of purchases, and for each
    rhythm and number of silent days: chance of that silence, chance of a purchase in the next year,
    and number of purchases expected in it."""

    share: np.ndarray
    stops: np.ndarray
    regularity: float
    silence: np.ndarray
    buys: np.ndarray
    expected: np.ndarray


def gap_chances(regularity: float, days: int) -> np.ndarray:
    """Chance of every number of days, from 0, between two purchases, for each rhythm."""
    day = np.arange(days + 1)
    rate = regularity / RHYTHMS[:, None]
    log = (regularity - 1) * np.log(np.maximum(day, 1)) - rate * day + regularity * np.log(rate)
    chance = np.exp(log - math.lgamma(regularity))
    chance[:, 0] = 0
    # What lies beyond the days looked at stays a long silence.
    return chance / np.maximum(chance.sum(axis=1, keepdims=True), 1)


def posterior(x: np.ndarray, span: np.ndarray, silent: np.ndarray, m: BuyingModel) -> np.ndarray:
    """Chance of each rhythm for customers with ``x`` repeat purchases within ``span`` days."""
    k = m.regularity
    log = np.log(np.maximum(m.share, 1e-12)) + x[:, None] * (
        np.log1p(-m.stops) - k * np.log(RHYTHMS)) - k * span[:, None] / RHYTHMS
    log += np.log(np.maximum(m.silence[:, silent].T, 1e-300))
    chance = np.exp(log - log.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def fit(classes: pd.DataFrame, regularity: float, longest: int) -> BuyingModel:
    """Fit the shares and the daily chance to stop to classes of similar customers."""
    n, x, span = (classes[c].to_numpy(float) for c in ("n", "x", "span"))
    silent = classes["silent"].round().astype(int).to_numpy()
    gaps = gap_chances(regularity, longest + YEAR)
    silence = np.clip(1 - np.cumsum(gaps, axis=1), 0, 1)
    share, daily = np.full(len(RHYTHMS), 1 / len(RHYTHMS)), 1 / 1000
    nothing = np.zeros(0)
    for _ in range(ROUNDS):
        stops = -np.expm1(-daily * RHYTHMS)
        quiet = stops[:, None] + (1 - stops[:, None]) * silence
        m = BuyingModel(share, stops, regularity, quiet, nothing, nothing)
        weight = posterior(x, span, silent, m) * n[:, None]
        stopped = (weight * (stops[:, None] / np.maximum(quiet[:, silent], 1e-300)).T).sum()
        daily = stopped / max((weight * RHYTHMS * (x + 1)[:, None]).sum(), 1e-9)
        share = weight.sum(axis=0) / n.sum()

    # Purchases expected within t days of one, then those expected after so many silent days.
    after = np.zeros((len(RHYTHMS), YEAR + 1))
    for t in range(1, YEAR + 1):
        after[:, t] = (1 - stops) * (gaps[:, 1:t + 1] * (1 + after[:, t - 1::-1])).sum(axis=1)
    soon, expected = np.zeros((2, len(RHYTHMS), longest + 1))
    for t in range(1, YEAR + 1):
        next_gap = gaps[:, t:t + longest + 1]
        soon += next_gap
        expected += next_gap * (1 + after[:, YEAR - t, None])
    still = (1 - stops[:, None]) / np.maximum(quiet[:, :longest + 1], 1e-300)
    return m._replace(share=share, buys=np.clip(soon * still, 0, 1), expected=expected * still)


def web_orders_of(raw_orders: DataFrame) -> DataFrame:
    """Orders with a known customer, each once."""
    return raw_orders.where("customer_id is not null").distinct().withColumn(
        "customer_id", clean_customer_id())


def histories(orders: DataFrame, as_of: str) -> DataFrame:
    """Per customer up to a date: orders, repeat purchases, their span, and the silent days since."""
    days = orders.where(F.col("order_date") <= F.lit(as_of).cast("date")).groupBy(
        "customer_id", "order_date").agg(F.count("*").alias("orders"))
    gap = F.datediff("order_date", F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")))
    return days.withColumn("gap", gap.cast("double")).groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), (F.count("*") - 1).alias("x"), F.sum("gap").alias("gaps"),
        F.sum(F.col("gap") * F.col("gap")).alias("squares"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("span"),
        F.datediff(F.lit(as_of).cast("date"), F.max("order_date")).alias("silent"))


def learn(customers: DataFrame) -> BuyingModel:
    """Fit the model to all customers of ``histories``."""
    several = customers.where("x >= 3")
    variance = (F.col("squares") - F.col("gaps") * F.col("gaps") / F.col("x")) / (F.col("x") - 1)
    mean = F.col("gaps") / F.col("x")
    spread = several.agg(F.sum(variance / (mean * mean) * F.col("x")) / F.sum("x")).first()[0]
    regularity = 1.0 if spread is None else min(max(1 / max(spread, 0.02), 1.0), 50.0)

    def step(c: str):
        return F.floor(F.log2(F.col(c) + 1) * STEPS)

    classes = customers.groupBy(step("x"), step("span"), step("silent")).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(c) for c in ("x", "span", "silent")]).toPandas()
    longest = customers.agg(F.max("silent")).first()[0]
    return fit(classes, regularity, longest)


def forecasts(customers: DataFrame, m: BuyingModel) -> DataFrame:
    """``buys_again`` and ``forecast_orders`` over the next year for every customer."""

    @F.pandas_udf("buys double, purchases double")
    def forecast(x: pd.Series, span: pd.Series, silent: pd.Series) -> pd.DataFrame:
        silent = silent.to_numpy(int)
        chance = posterior(x.to_numpy(float), span.to_numpy(float), silent, m)
        return pd.DataFrame({"buys": (chance * m.buys[:, silent].T).sum(axis=1),
                             "purchases": (chance * m.expected[:, silent].T).sum(axis=1)})

    return customers.withColumn("next", forecast("x", "span", "silent")).select(
        "customer_id", F.least(F.col("next.buys"), F.lit(1.0)).alias("buys_again"),
        (F.col("next.purchases") * F.col("orders") / (F.col("x") + 1)).alias("forecast_orders"))


def web_customer_forecast(raw_orders: DataFrame) -> DataFrame:
    """Each customer's chance of any order and number of orders over twelve months, twice.

    The newer forecast starts at the latest order date. The older one starts twelve months before,
    learns only from orders up to then, and has what the customers then ordered beside it.
    """
    orders = web_orders_of(raw_orders)
    dates = orders.agg(F.max("order_date").alias("latest")).select(
        subtract_months("latest", 12).cast("string"), F.col("latest").cast("string")).first()
    parts = []
    for as_of in dates:
        customers = histories(orders, as_of or "1970-01-01")
        found = (forecasts(customers, learn(customers)) if as_of else customers.select(
            "customer_id", F.lit(0.0).alias("buys_again"), F.lit(0.0).alias("forecast_orders")))
        if as_of == dates[0]:
            later = orders.where(F.col("order_date") > F.lit(as_of).cast("date")).groupBy(
                "customer_id").agg(F.count("*").alias("actual_orders"))
            found = found.join(later, "customer_id", "left").na.fill(0, ["actual_orders"])
        else:
            found = found.withColumn("actual_orders", F.lit(None).cast("long"))
        parts.append(found.select(F.lit(as_of).cast("date").alias("as_of"), "*"))
    return parts[0].unionByName(parts[1])
