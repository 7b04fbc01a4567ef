"""Customer segments and churn scores learned from order histories with Spark ML.

Both jobs build one feature row per customer with grouped aggregations (a shuffle on
customer id, combined map-side), then fit distributed estimators: k-means and logistic
regression in ``pyspark.ml`` run as iterative tree-aggregations over the partitioned
feature rows, so neither the rows nor a per-customer group ever pass through the driver.
Only the fitted coefficients and the k cluster centres do.
"""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import days_between, subtract_months
from orderlens.functions.segments import churn_status
from orderlens.operators.model import Model
from orderlens.plans.common import order_totals
from orderlens.plans.customers import DEFAULT_AS_OF, rfm_inputs

RFM_FEATURES = ("log_recency", "log_frequency", "log_monetary")
CHURN_FEATURES = (
    "log_recency", "log_frequency", "log_monetary", "log_tenure", "log_mean_gap",
    "orders_last_quarter",
)


def _log1p_nonneg(c: str):
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


# ---------------------------------------------------------------- RFM clusters


def cluster_rfm(rfm: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Cluster rows with ``recency``, ``frequency`` and ``monetary`` columns by k-means.

    Each measure is log-scaled (order counts and spend are heavy-tailed) and standardised,
    so no single measure dominates the distance. Adds ``cluster`` (k-means id) and
    ``value_rank``: clusters ranked by the mean of (frequency + monetary - recency) in
    standard units, 1 for the most recent, frequent and valuable group.
    """
    # Customers without any dated order count as the least recent.
    oldest = rfm.agg(F.max("recency")).first()[0] or 0
    features = (
        rfm.withColumn("log_recency", F.log1p(F.greatest(
            F.coalesce("recency", F.lit(oldest)).cast("double"), F.lit(0.0))))
        .withColumn("log_frequency", _log1p_nonneg("frequency"))
        .withColumn("log_monetary", _log1p_nonneg("monetary"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(RFM_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed,
               maxIter=max_iter),
    ])
    fitted = pipeline.fit(features)
    centres = fitted.stages[-1].clusterCenters()
    # k centres, each three standard-unit coordinates: recency, frequency, monetary.
    order = sorted(range(len(centres)), key=lambda i: -(centres[i][1] + centres[i][2] - centres[i][0]))
    rank_of = {cluster: rank + 1 for rank, cluster in enumerate(order)}
    rank_col = F.create_map(*[x for c, r in rank_of.items() for x in (F.lit(c), F.lit(r))])
    scored = fitted.transform(features)
    return scored.select(
        *rfm.columns,
        F.col("cluster").cast("int").alias("cluster"),
        rank_col[F.col("cluster")].cast("int").alias("value_rank"),
    )


def rfm_cluster_segments(m: Model, as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Customers grouped by k-means over their recency, frequency and monetary values."""
    return cluster_rfm(rfm_inputs(m, as_of), k=k)


# ---------------------------------------------------------------- churn propensity


def _dated_orders(m: Model) -> DataFrame:
    """Current orders of known customers with a date, with each order's net amount."""
    net = order_totals(m.lines).select("order_id", "net")
    return (
        m.orders.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .join(m.customers.select("customer_id"), "customer_id")
        .join(net, "order_id", "left")
        .select("customer_id", "order_id", "order_date", F.coalesce("net", F.lit(0)).alias("net"))
    )


def history_features(orders: DataFrame, at: str) -> DataFrame:
    """Per customer, from orders dated strictly before the date ``at`` (yyyy-mm-dd).

    recency (days since the last order), frequency (orders), monetary (net), tenure (days
    since the first order), mean gap between orders and orders in the last quarter.
    """
    at_col = F.to_date(F.lit(at))
    past = orders.filter(F.col("order_date") < at_col).withColumn("_at", at_col)
    per = past.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("net").alias("monetary"),
        F.count(F.when(F.col("order_date") >= subtract_months("_at", 3), 1)).alias(
            "orders_last_quarter"
        ),
    ).withColumn("_at", at_col)
    return per.select(
        "customer_id", "last_order_date",
        days_between("_at", "last_order_date").alias("recency"),
        "frequency",
        F.col("monetary").cast("double").alias("monetary"),
        days_between("_at", "first_order_date").alias("tenure"),
        (days_between("last_order_date", "first_order_date") / F.greatest(F.col("frequency") - 1, F.lit(1)))
        .alias("mean_gap"),
        F.col("orders_last_quarter").cast("double").alias("orders_last_quarter"),
    )


def _with_model_inputs(df: DataFrame) -> DataFrame:
    out = df
    for name, src in (("log_recency", "recency"), ("log_frequency", "frequency"),
                      ("log_monetary", "monetary"), ("log_tenure", "tenure"),
                      ("log_mean_gap", "mean_gap")):
        out = out.withColumn(name, _log1p_nonneg(src))
    return out


def _latest_date(orders: DataFrame):
    """The latest order date: one scalar, from a global aggregate."""
    return orders.agg(F.max("order_date")).first()[0]


def churn_training_rows(orders: DataFrame, latest, months: int = 6) -> DataFrame:
    """Features at the cut-off ``latest - months`` with the six-month churn label.

    A customer with orders before the cut-off is labelled 1 (churned) when none of its
    orders falls on or after the cut-off -- the same rule as the churn report, applied at the
    latest order date -- so the features never see the period the label is taken from.
    """
    cut = orders.sparkSession.range(1).select(
        subtract_months(F.lit(latest), months).cast("string")
    ).first()[0]
    feats = history_features(orders, cut)
    later = orders.filter(F.col("order_date") >= F.to_date(F.lit(cut))).select("customer_id").distinct()
    return _with_model_inputs(
        feats.join(later.withColumn("_active", F.lit(1)), "customer_id", "left")
        .withColumn("label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0))
        .drop("_active")
    )


def fit_churn_model(train: DataFrame, seed: int = 7):
    """Standardise the features and fit a regularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100,
                           regParam=0.01, probabilityCol="_probability"),
    ]).fit(train)


def holdout_auc(rows: DataFrame, seed: int = 7, holdout: float = 0.2) -> float | None:
    """Area under the ROC curve on a random held-out share of the labelled rows."""
    train, test = rows.randomSplit([1.0 - holdout, holdout], seed=seed)
    labels = {r.label for r in train.select("label").distinct().collect()}
    if len(labels) < 2 or test.isEmpty():
        return None
    model = fit_churn_model(train, seed)
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
    )
    return float(evaluator.evaluate(model.transform(test)))


SCORE_SCHEMA = (
    "customer_id string, last_order_date date, recency int, frequency bigint, monetary double, "
    "tenure int, customer_status string, churn_probability double, holdout_auc double"
)


def churn_propensity_scores(m: Model, months: int = 6, seed: int = 7) -> DataFrame:
    """Each ordering customer's learned probability of churning in the next ``months``.

    The model is trained on histories cut ``months`` before the latest order date and
    labelled by the six-month rule; it then scores every customer's full history as of the
    latest order date. ``holdout_auc`` reports the model's accuracy on held-out customers.
    """
    orders = _dated_orders(m).persist(StorageLevel.MEMORY_AND_DISK)
    latest = _latest_date(orders)
    if latest is None:
        return orders.sparkSession.createDataFrame([], SCORE_SCHEMA)
    train = churn_training_rows(orders, latest, months).persist(StorageLevel.MEMORY_AND_DISK)
    auc = holdout_auc(train, seed)
    labels = {r.label for r in train.select("label").distinct().collect()}
    # Score as of the day after the latest order, so that day's orders are history.
    day_after = (latest + datetime.timedelta(days=1)).isoformat()
    current = _with_model_inputs(history_features(orders, day_after)).withColumn(
        "_latest", F.to_date(F.lit(latest.isoformat()))
    )
    if len(labels) == 2:
        scored = fit_churn_model(train, seed).transform(current)
        probability = vector_to_array("_probability")[1]
    else:
        scored = current
        probability = F.lit(next(iter(labels), None)).cast("double")
    train.unpersist()
    return scored.select(
        "customer_id", "last_order_date", F.col("recency").cast("int"),
        F.col("frequency").cast("bigint"), "monetary", F.col("tenure").cast("int"),
        churn_status("last_order_date", "_latest", months).alias("customer_status"),
        probability.alias("churn_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )
